"""Build a panel of daily quotes (symbol, quote_date, quote) on a shared calendar.

Quote versions are first deduplicated with an aggregation. This leaves at most one row per symbol and date, so both
per-symbol windows and the broadcast calendar table are bounded by the calendar length. The aggregation and the
windows share one shuffle by symbol, whose partition count scales with the number of quotes.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lag,
    last,
    lead,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from tickwright.functions.numbers import finite
from tickwright.functions.times import is_weekday
from tickwright.operators.rows import (
    all_not_null,
    explode_variants,
    get_latest_records,
    select_symbols,
    union_by_name,
    filter_time_range,
)
from tickwright.operators.skew import partition_by_load

QUOTE_KEYS = ("symbol", "quote_date")


def symbol_date_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by date."""
    return Window.partitionBy("symbol").orderBy("quote_date")


def deduplicate_quotes(daily_quotes: DataFrame) -> DataFrame:
    """Keep the last loaded quote per symbol and date, regardless of its value. The result is partitioned by symbol.

    Most days have one version, so map-side aggregation would buffer a whole input split without reducing the shuffle.
    Only hot symbols are pre-aggregated. The input is counted first, so it should be a stored table.
    """
    versions = daily_quotes.filter(all_not_null(QUOTE_KEYS)).select(
        *QUOTE_KEYS, "seq", "quote"
    )
    partitioned = partition_by_load(
        versions,
        "symbol",
        lambda hot_df: get_latest_records(
            hot_df, QUOTE_KEYS, ["seq"], ["seq", "quote"]
        ),
    )
    return get_latest_records(partitioned, QUOTE_KEYS, ["seq"], ["quote"])


def get_valid_quotes(daily_quotes: DataFrame) -> DataFrame:
    """Deduplicate quotes and keep the finite, positive ones. A day is dropped if its latest version is invalid."""
    return deduplicate_quotes(daily_quotes).filter(finite(col("quote")) > 0)


def filter_weekdays(df: DataFrame, date_col: str = "quote_date") -> DataFrame:
    """Keep rows dated Monday to Friday."""
    return df.filter(is_weekday(col(date_col)))


def filter_completed_days(
    quotes: DataFrame, as_of: dt.date, days: int | None = None
) -> DataFrame:
    """Keep quotes before the incomplete day `as_of`, optionally limited to the last `days` days."""
    return filter_time_range(
        quotes,
        None if days is None else as_of - dt.timedelta(days=days),
        as_of,
        "quote_date",
    )


def asof_join_quotes(df: DataFrame, quotes: DataFrame, on_or_after: bool) -> DataFrame:
    """As-of join each distinct (`symbol`, `day`) in `df` to the nearest quote, with nulls where there is no match.

    If `on_or_after` is true, match the symbol's first quote on or after that day; otherwise, the last one before it.
    """
    quote_struct = struct(*quotes.drop("symbol").columns).alias("nearest")
    keyed_quotes = quotes.select("symbol", col("quote_date").alias("day"), quote_struct)
    combined = union_by_name([df.select("symbol", "day").distinct(), keyed_quotes])
    sort_cols = [col("day"), col("nearest").isNotNull()]
    fill_window = Window.partitionBy("symbol").orderBy(
        *[column.desc() if on_or_after else column for column in sort_cols]
    )
    filled = combined.withColumn(
        "found", last("nearest", ignorenulls=True).over(fill_window)
    )
    return filled.filter(col("nearest").isNull()).select("symbol", "day", "found.*")


def aggregate_quote_dates(quotes: DataFrame) -> DataFrame:
    """Return one row with `dates`, the sorted array of distinct quote dates across all symbols."""
    return quotes.agg(sort_array(collect_set("quote_date")).alias("dates"))


def build_shared_calendar(quotes: DataFrame) -> DataFrame:
    """Return each quoted date with its zero-based `day_no` and the calendar's `last_day_no`, marked for broadcast."""
    calendar = aggregate_quote_dates(quotes).select(
        posexplode("dates").alias("day_no", "quote_date"),
        (size("dates") - 1).alias("last_day_no"),
    )
    return broadcast(calendar)


def with_calendar_index(quotes: DataFrame) -> DataFrame:
    """Add each quote's index in the shared calendar, preserving the input partitioning."""
    return quotes.join(build_shared_calendar(quotes), "quote_date")


def explode_calendar_days(
    df: DataFrame, calendar: DataFrame, first_day_no: Column, last_day_no: Column
) -> DataFrame:
    """Explode each row over a range of calendar days. `days_after` is the offset from the row's original day."""
    return (
        df.withColumns({"from_no": first_day_no, "to_no": last_day_no})
        .withColumn("grid_no", explode(sequence("from_no", "to_no")))
        .withColumns(
            {"days_after": col("grid_no") - col("day_no"), "day_no": col("grid_no")}
        )
        .drop("from_no", "to_no", "grid_no", "quote_date")
        .join(calendar.select("day_no", "quote_date"), "day_no")
    )


def day_before_next_quote() -> Column:
    """Return the last calendar day on which the row is its symbol's latest quote. Requires `with_calendar_index`."""
    return coalesce(lead("day_no").over(symbol_date_window()) - 1, col("last_day_no"))


def align_to_calendar(quotes: DataFrame) -> DataFrame:
    """Return one row per symbol and calendar date, with the original, forward-filled and back-filled quotes.

    Each quote is exploded over the days up to the next one, so the dense panel is never shuffled or sorted.
    """
    first_day_no = when(lag("day_no").over(symbol_date_window()).isNull(), 0).otherwise(
        col("day_no")
    )
    sparse_panel = with_calendar_index(quotes).withColumn(
        "next_quote", lead("quote").over(symbol_date_window())
    )
    quote = col("quote")
    days_after = col("days_after")
    return explode_calendar_days(
        sparse_panel,
        build_shared_calendar(quotes),
        first_day_no,
        day_before_next_quote(),
    ).select(
        *QUOTE_KEYS,
        when(days_after == 0, quote).alias("quote"),
        when(days_after >= 0, quote).alias("forward_quote"),
        when(days_after <= 0, quote)
        .otherwise(col("next_quote"))
        .alias("backward_quote"),
    )


def column_names(symbols: Sequence[str]) -> dict[str, str]:
    """Map each symbol to a column name: its lowercase ticker, plus the risk suffix if the ticker is not unique."""
    tickers = {symbol: symbol.partition(".")[0].lower() for symbol in symbols}
    duplicates = {
        ticker
        for ticker in tickers.values()
        if list(tickers.values()).count(ticker) > 1
    }
    return {
        symbol: symbol.lower().replace(".", "_") if name in duplicates else name
        for symbol, name in tickers.items()
    }


def build_wide_panel(quotes: DataFrame, symbols: Sequence[str]) -> DataFrame:
    """Pivot quotes to one column per symbol and one row per date on which any of `symbols` has a quote."""
    columns = [
        F.max(when(col("symbol") == symbol, col("quote"))).alias(name)
        for symbol, name in column_names(symbols).items()
    ]
    return select_symbols(quotes, symbols).groupBy("quote_date").agg(*columns)


def get_head_and_tail(quotes: DataFrame, head: int, tail: int) -> DataFrame:
    """Return each symbol's first `head` and last `tail` quotes, with `row_no` counted from the respective `edge`."""
    unbounded_window = symbol_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = quotes.withColumns(
        {
            "no": row_number().over(symbol_date_window()),
            "rows": count("*").over(unbounded_window),
        }
    )
    edges = {
        "head": {"row_no": col("no"), "wanted": lit(head)},
        "tail": {
            "row_no": (col("rows") - col("no") + 1).cast("int"),
            "wanted": lit(tail),
        },
    }
    edge_rows = explode_variants(numbered, "edge", edges).filter(
        col("row_no") <= col("wanted")
    )
    return edge_rows.select("symbol", "edge", "row_no", "quote_date", "quote")
