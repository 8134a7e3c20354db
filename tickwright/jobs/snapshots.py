"""Daily snapshots of provider data: quotes, scores and the catalogue."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff

from tickwright.operators.rows import Symbols, get_latest_records, select_symbols
from tickwright.sinks.snapshots import SnapshotStore
from tickwright.sources import payloads as provider

MIN_DAYS_LISTED = 750
MAX_DAYS_LISTED = 100_000
HISTORY_DAYS = 1_250

_FETCH_KEYS = ["snapshot_date", "symbol"]


def quote_snapshots(folder: str) -> SnapshotStore:
    """Return the quote snapshot store in `folder`."""
    return SnapshotStore(
        folder, "snapshot_date date, symbol string, ts timestamp_ntz, quote double"
    )


def score_snapshots(folder: str) -> SnapshotStore:
    """Return the score snapshot store in `folder`."""
    fields = [
        f"{name} {'timestamp_ntz' if name.endswith('_ts') else 'double'}"
        for name in provider.SCORE_FIELDS
    ]
    return SnapshotStore(
        folder, f"snapshot_date date, symbol string, {', '.join(fields)}"
    )


def catalogue_snapshots(folder: str) -> SnapshotStore:
    """Return the catalogue snapshot store in `folder`."""
    schema = """payload_id bigint, entry_no int, snapshot_date date, symbol string, status string,
        migration_ts timestamp_ntz, validation_ts timestamp_ntz"""
    return SnapshotStore(folder, schema)


def filter_long_listed_quotes(
    fetches: DataFrame,
    min_days_listed: int = MIN_DAYS_LISTED,
    history_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Return the last `history_days` of each fetched quote history that goes back at least `min_days_listed` days."""
    days_listed, age_days = (
        datediff("snapshot_date", col(name).cast("date")) for name in ("first_ts", "ts")
    )
    quotes = provider.quote_rows(fetches).filter(
        days_listed.between(min_days_listed, MAX_DAYS_LISTED)
        & (age_days <= history_days)
    )
    return get_latest_records(quotes, [*_FETCH_KEYS, "ts"], ["entry_no"], ["quote"])


def save_quote_snapshots(
    payloads: DataFrame,
    products: Symbols,
    folder: str,
    snapshot_date: dt.date | None = None,
    min_days_listed: int = MIN_DAYS_LISTED,
    history_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Save quote snapshots for one date or all dates, and return all saved snapshots.

    Each snapshot applies `filter_long_listed_quotes` to the latest fetch per product on that date.
    """
    histories = provider.check_quote_histories(
        _filter_by_log_date(payloads, snapshot_date)
    ).report(folder)
    fetches = _get_latest_fetches(histories, products, ["logged_at", "body"])
    store = quote_snapshots(folder)
    dates = _get_fetch_dates(payloads, "quotes", snapshot_date)
    store.save(filter_long_listed_quotes(fetches, min_days_listed, history_days), dates)
    return store.load(payloads.sparkSession)


def save_score_snapshots(
    payloads: DataFrame,
    products: Symbols,
    folder: str,
    snapshot_date: dt.date | None = None,
) -> DataFrame:
    """Save the full score history from the latest fetch per product and date, and return all saved snapshots."""
    histories = provider.check_score_histories(
        _filter_by_log_date(payloads, snapshot_date)
    ).report(folder)
    scores = provider.score_rows(_get_latest_fetches(histories, products, ["body"]))
    store = score_snapshots(folder)
    dates = _get_fetch_dates(payloads, "scores", snapshot_date)
    store.save(
        get_latest_records(
            scores, [*_FETCH_KEYS, "eod_ts"], ["entry_no"], provider.SCORE_FIELDS[1:]
        ),
        dates,
    )
    return store.load(payloads.sparkSession)


def save_catalogue_snapshots(
    payloads: DataFrame, folder: str, snapshot_date: dt.date | None = None
) -> DataFrame:
    """Return catalogue snapshots for one date or all dates, building and saving only the missing ones."""
    spark = payloads.sparkSession
    store = catalogue_snapshots(folder)
    saved_dates = store.dates(spark)
    if snapshot_date not in saved_dates:
        pending = _filter_by_log_date(payloads, snapshot_date).filter(
            ~col("logged_at").cast("date").isin(saved_dates)
        )
        pages = provider.check_catalogue_pages(pending).report(folder)
        store.save(provider.catalogue_rows(provider.once_each(pages)))
    return store.load(spark, snapshot_date)


def _get_latest_fetches(
    histories: DataFrame, products: Symbols, columns: list[str]
) -> DataFrame:
    dated = histories.withColumn("snapshot_date", col("logged_at").cast("date"))
    return select_symbols(
        get_latest_records(dated, _FETCH_KEYS, ["logged_at", "payload_id"], columns),
        products,
    )


def _get_fetch_dates(
    payloads: DataFrame, endpoint: str, snapshot_date: dt.date | None
) -> list[dt.date]:
    """Return the snapshot dates to overwrite, even if the run produces no rows for them."""
    dates = (
        payloads.filter(col("endpoint") == endpoint)
        .select(col("logged_at").cast("date"))
        .distinct()
    )
    return [snapshot_date] if snapshot_date else [date for (date,) in dates.collect()]


def _filter_by_log_date(payloads: DataFrame, log_date: dt.date | None) -> DataFrame:
    return (
        payloads
        if log_date is None
        else payloads.filter(col("logged_at").cast("date") == log_date)
    )
