"""Keep the stored daily quotes up to date."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tickwright.functions.numbers import nan_to_null
from tickwright.operators.panel import QUOTE_KEYS, deduplicate_quotes
from tickwright.operators.rows import (
    get_distinct_symbols,
    get_latest_records,
    select_symbols,
)
from tickwright.sinks.upsert import UpsertTable
from tickwright.sources.payloads import check_quote_histories, once_each, quote_rows
from tickwright.workspace import materialize


def quote_store(folder: str) -> UpsertTable:
    """Return the quotes table in `folder`, keyed by symbol and date."""
    return UpsertTable(
        folder, "symbol string, quote_date date, quote double", QUOTE_KEYS
    )


def create_quote_store(daily_quotes: DataFrame, folder: str) -> None:
    """Initialize the store with deduplicated daily quotes if it does not already exist."""
    store = quote_store(folder)
    if not store.exists(daily_quotes.sparkSession):
        store.upsert(
            deduplicate_quotes(daily_quotes).withColumn(
                "quote", nan_to_null(col("quote"))
            )
        )


def refresh_quote_store(payloads: DataFrame, folder: str) -> DataFrame:
    """Upsert the most recently fetched quote per symbol and date, writing only new or changed rows.

    Returns the full table with an `origin` column giving each row's merge outcome: inserted, replaced or kept.
    """
    spark = payloads.sparkSession
    store = quote_store(folder)
    keys = list(QUOTE_KEYS)
    fetched = quote_rows(
        once_each(check_quote_histories(payloads).report(folder))
    ).filter(col("quote").isNotNull())
    fetched_with_date = fetched.withColumn("quote_date", col("ts").cast("date"))
    incoming = get_latest_records(
        fetched_with_date, keys, ["logged_at", "payload_id", "entry_no"], ["quote"]
    )

    fetched_symbols = get_distinct_symbols(payloads.filter(col("endpoint") == "quotes"))
    existing = select_symbols(store.read(spark), fetched_symbols).select(
        *keys, col("quote").alias("stored_quote"), lit("replaced").alias("origin")
    )
    merged = materialize(
        incoming.join(existing, keys, "left").fillna({"origin": "inserted"})
    )
    store.upsert(
        merged.filter(~col("quote").eqNullSafe(col("stored_quote"))).select(
            *keys, "quote"
        )
    )
    return (
        store.read(spark)
        .join(merged.select(*keys, "origin"), keys, "left")
        .fillna({"origin": "kept"})
    )
