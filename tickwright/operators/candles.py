"""Build OHLC candles from intraday product quotes (ticker, ts, quote)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, timestamp_add

from tickwright.functions.times import (
    TimeLike,
    bucket_start,
    time_literal,
    window_start,
)
from tickwright.operators.bars import common_bucket_size, ohlc, roll_up
from tickwright.operators.rows import build_sort_key, filter_time_range

RESOLUTIONS = ("1m", "5m", "15m", "30m", "1h", "4h", "1d", "1w", "1mn")

# Trailing spans as (count, calendar unit); `ALL` has no lower bound.
SPANS = {
    "1D": (1, "DAY"),
    "1W": (1, "WEEK"),
    "1M": (1, "MONTH"),
    "3M": (3, "MONTH"),
    "6M": (6, "MONTH"),
    "1Y": (1, "YEAR"),
    "2Y": (2, "YEAR"),
    "ALL": None,
}


def select_span(
    quotes: DataFrame,
    start: TimeLike | None = None,
    end: TimeLike | None = None,
    span: str = "ALL",
    as_of: TimeLike | None = None,
) -> DataFrame:
    """Filter quotes to [`start`, `end`) if either bound is given, otherwise to the trailing `span` before `as_of`."""
    if span not in SPANS:
        raise ValueError(f"Spans are {', '.join(SPANS)}, not {span!r}.")
    if start is not None or end is not None or SPANS[span] is None:
        return filter_time_range(quotes, start, end)
    if as_of is None:
        raise ValueError(f"The trailing span {span} needs an as_of time.")
    count, unit = SPANS[span]
    return filter_time_range(quotes, end=as_of).filter(
        col("ts") >= timestamp_add(unit, lit(-count), time_literal(as_of))
    )


def build_candles(
    quotes: DataFrame,
    resolutions: Sequence[str] = RESOLUTIONS,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Build one candle per ticker, resolution and non-empty bucket. `tie_breakers` order quotes with equal timestamps."""
    base_candles = (
        quotes.withColumn(
            "bucket", window_start(col("ts"), common_bucket_size(resolutions))
        )
        .groupBy("ticker", "bucket")
        .agg(*ohlc("quote", build_sort_key(["ts", *tie_breakers])))
        .withColumnRenamed("bucket", "ts")
    )
    return roll_up(
        base_candles,
        "resolution",
        {size: bucket_start(col("ts"), size) for size in resolutions},
        "ticker",
    )
