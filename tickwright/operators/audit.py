"""Data quality checks for a tick feed: gaps between ticks, spreads and missing hours."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    floor,
    hour,
    lit,
    max_by,
    percentile_approx,
    sequence,
    sqrt,
    struct,
    try_divide,
)

from tickwright.functions.market import is_market_open
from tickwright.functions.times import hour_start, window_start
from tickwright.operators.quantiles import interpolate_quantile
from tickwright.operators.rows import filter_time_range
from tickwright.operators.slices import SLICE_COL, slice_window

QUARTILES = {"p25_ms": 0.25, "p50_ms": 0.5, "p75_ms": 0.75}

_GAP_SLICE_MS = 100


def count_gaps(gaps: DataFrame) -> DataFrame:
    """Count the `frequency` of each non-null `gap_ms` value per symbol."""
    return (
        gaps.filter(col("gap_ms").isNotNull())
        .groupBy("symbol", "gap_ms")
        .agg(count("*").alias("frequency"))
    )


def gap_statistics(gap_counts: DataFrame) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max, exact quartiles and mode of each symbol's gaps.

    Gaps are ranked within duration slices, so a window holds at most 100,000 distinct values at microsecond precision.
    """
    gap = col("gap_ms")
    frequency = col("frequency")
    sliced = gap_counts.withColumn(SLICE_COL, floor(gap / _GAP_SLICE_MS))
    symbol_window = Window.partitionBy("symbol")
    slice_stats = sliced.groupBy(SLICE_COL, "symbol").agg(
        (
            F.sum(F.sum(frequency)).over(symbol_window.orderBy(SLICE_COL))
            - F.sum(frequency)
        ).alias("shorter"),
        F.sum(F.sum(frequency)).over(symbol_window).alias("size"),
        F.sum(F.sum(gap * frequency)).over(symbol_window).alias("span_ms"),
    )
    ranked = (
        sliced.withColumn(
            "last_rank", F.sum(frequency).over(slice_window(["symbol"], [gap]))
        )
        .join(slice_stats, [SLICE_COL, "symbol"])
        .withColumn("last_rank", col("shorter") + col("last_rank"))
    )
    mean = col("span_ms") / col("size")
    return ranked.groupBy("symbol").agg(
        F.max("size").alias("gaps"),
        F.max(mean).alias("mean_ms"),
        sqrt(
            try_divide(
                F.sum(frequency * (gap - mean) * (gap - mean)), F.max("size") - 1
            )
        ).alias("std_ms"),
        F.min(gap).alias("min_ms"),
        *[
            interpolate_quantile("gap_ms", quantile).alias(name)
            for name, quantile in QUARTILES.items()
        ],
        F.max(gap).alias("max_ms"),
        max_by(gap, struct(frequency, -gap)).alias("mode_ms"),
        F.max(frequency).alias("mode_count"),
    )


def approximate_gap_quartiles(gaps: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Compute each symbol's exact `gap_ms` count, min and max, and quartiles with rank error about 1 / `accuracy`."""
    quartiles = percentile_approx("gap_ms", list(QUARTILES.values()), accuracy)
    return (
        gaps.filter(col("gap_ms").isNotNull())
        .groupBy("symbol")
        .agg(
            count("*").alias("gaps"),
            F.min("gap_ms").alias("min_ms"),
            *[quartiles[index].alias(name) for index, name in enumerate(QUARTILES)],
            F.max("gap_ms").alias("max_ms"),
        )
    )


def hourly_spread(bars: DataFrame) -> DataFrame:
    """Compute the mean spread over book rows per symbol and UTC hour of day, from bars of one hour or less."""
    return bars.groupBy("symbol", hour("ts").alias("hour_of_day")).agg(
        (F.sum(col("spread") * col("volume")) / F.sum("volume")).alias("mean_spread"),
        F.sum("volume").alias("book_rows"),
    )


def generate_market_hours(
    symbols: DataFrame, first_day: dt.date, last_day: dt.date
) -> DataFrame:
    """Generate one row per symbol and market hour (`hour_start`) from `first_day` to `last_day` inclusive."""
    return (
        symbols.select(
            "symbol", explode(sequence(lit(first_day), lit(last_day))).alias("day")
        )
        .withColumn("hour", explode(sequence(lit(0), lit(23))))
        .select("symbol", hour_start(col("day"), col("hour")).alias("hour_start"))
        .filter(is_market_open(col("hour_start")))
    )


def find_missing_hours(
    ticks: DataFrame, symbols: DataFrame, first_day: dt.date, last_day: dt.date
) -> DataFrame:
    """Return each symbol's market hours that are missing bid or ask ticks, with `has_bid` and `has_ask` flags."""
    if last_day < first_day:
        raise ValueError("The last day lies before the first.")
    observed_hours = (
        filter_time_range(ticks, first_day, last_day + dt.timedelta(days=1))
        .withColumn("hour_start", window_start(col("ts"), "1h"))
        .groupBy("symbol", "hour_start")
        .agg(
            bool_or(col("side") == "BID").alias("has_bid"),
            bool_or(col("side") == "ASK").alias("has_ask"),
        )
    )
    return (
        generate_market_hours(symbols, first_day, last_day)
        .join(observed_hours, ["symbol", "hour_start"], "left")
        .fillna(False, ["has_bid", "has_ask"])
        .filter(~(col("has_bid") & col("has_ask")))
    )
