"""Build OHLC bars (symbol, ts, open, high, low, close, spread, volume) from a book with `mid` and `spread`.

Only the finest-grained bars are aggregated directly from the book. Coarser bars are rolled up from those.
"""

import datetime as dt
import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    timestamp_add,
    when,
    zeroifnull,
)

from tickwright.functions.market import (
    SESSION_START_HOUR,
    latest_business_day,
    session_date,
    session_offset_hours,
)
from tickwright.functions.times import (
    CALENDAR_MONTH,
    SECONDS_PER_UNIT,
    bucket_start,
    size_in_seconds,
    window_start,
)
from tickwright.operators.rows import (
    explode_variants,
    explode_values,
    get_shuffle_partitions,
)
from tickwright.operators.slices import SLICE_COL, slice_by_time, slice_window
from tickwright.workspace import materialize

BAR_PRICES = ("open", "high", "low", "close", "spread")
SESSION_SIZES = {"D": "1d", "W": "1w"}
FILL_MODES = ("keep", "fill", "drop")

# Maximum number of buckets per symbol in one window partition or array when filling empty bars.
_BUCKETS_PER_RUN = 10_000


def ohlc(value_col: str, order: Column | str) -> list[Column]:
    """Return the open, high, low and close aggregate expressions for `value_col`."""
    return [
        min_by(value_col, order).alias("open"),
        F.max(value_col).alias("high"),
        F.min(value_col).alias("low"),
        max_by(value_col, order).alias("close"),
    ]


def common_bucket_size(sizes: Iterable[str]) -> str:
    """Return the largest bucket size that evenly divides one day and each of `sizes`."""
    durations = [size_in_seconds(size) for size in sizes if size != CALENDAR_MONTH]
    return f"{math.gcd(SECONDS_PER_UNIT['d'], *durations)}s"


def time_bars(book: DataFrame, size: str) -> DataFrame:
    """Build one bar per symbol and non-empty bucket. `spread` is the mean over book rows; `volume` is their count."""
    buckets = book.withColumn("bucket", window_start(col("ts"), size)).groupBy(
        "symbol", "bucket"
    )
    return buckets.agg(*_bar_aggregates()).withColumnRenamed("bucket", "ts")


def bars_and_gap_counts(book: DataFrame, size: str) -> tuple[DataFrame, DataFrame]:
    """Return `time_bars` and the `frequency` of each symbol's `gap_ms`, materialized in one pass over the book."""
    groups = book.withColumn("bucket", window_start(col("ts"), size)).groupingSets(
        [["symbol", "bucket"], ["symbol", "gap_ms"]], "symbol", "bucket", "gap_ms"
    )
    aggregated = materialize(
        groups.agg(*_bar_aggregates()).withColumnRenamed("bucket", "ts")
    )
    gap_counts = aggregated.filter(col("gap_ms").isNotNull()).select(
        "symbol", "gap_ms", col("volume").alias("frequency")
    )
    return aggregated.filter(col("ts").isNotNull()).drop("gap_ms"), gap_counts


def roll_up(
    bars: DataFrame, label_col: str, buckets: Mapping[str, Column], key: str = "symbol"
) -> DataFrame:
    """Roll up bars by each named bucket expression, storing the bucket in `ts` and its name in `label_col`."""
    measures = {
        "open": min_by("open", "ts"),
        "high": F.max("high"),
        "low": F.min("low"),
        "close": max_by("close", "ts"),
        "spread": F.sum(col("spread") * col("volume")) / F.sum("volume"),
        "volume": F.sum("volume"),
    }
    return (
        explode_variants(
            bars,
            label_col,
            {name: {"bucket": bucket} for name, bucket in buckets.items()},
        )
        .groupBy(key, label_col, "bucket")
        .agg(
            *[
                measure.alias(name)
                for name, measure in measures.items()
                if name in bars.columns
            ]
        )
        .withColumnRenamed("bucket", "ts")
    )


def multi_size_bars(book: DataFrame, sizes: Sequence[str]) -> DataFrame:
    """Build bars of several sizes, labelled by `bar_size`, in one pass over the book."""
    buckets = {size: bucket_start(col("ts"), size) for size in sizes}
    return roll_up(time_bars(book, common_bucket_size(sizes)), "bar_size", buckets)


def session_bars(book: DataFrame, start_hour: int = SESSION_START_HOUR) -> DataFrame:
    """Build daily (`D`) and weekly (`W`) bars. Sessions start at `start_hour`; weeks start with Monday's session."""
    offset_hours = session_offset_hours(start_hour)
    buckets = {
        name: bucket_start(col("ts"), size, offset_hours)
        for name, size in SESSION_SIZES.items()
    }
    return roll_up(time_bars(book, "1h"), "bar_size", buckets)


def business_day_bars(
    book: DataFrame,
    calendars: Mapping[str, Iterable[dt.date]],
    start_hour: int = SESSION_START_HOUR,
) -> DataFrame:
    """Build daily bars per holiday calendar. Weekend and holiday sessions roll into the previous business day."""
    session = session_date(col("ts"), start_hour)
    buckets = {
        name: latest_business_day(session, holidays)
        for name, holidays in calendars.items()
    }
    return roll_up(time_bars(book, "1h"), "calendar", buckets).withColumnRenamed(
        "ts", "business_date"
    )


def resample(
    book: DataFrame,
    frequency: str,
    start_hour: int = SESSION_START_HOUR,
    holidays: Iterable[dt.date] = (),
) -> DataFrame:
    """Resample the book into bars at `frequency`: a size such as `5m`, sessions (`D`, `24H` or `W`), business days
    (`B`), or custom business days that observe `holidays` (`C`). The frequency `tick` returns the book unchanged.
    """
    if frequency == "tick":
        return book
    if frequency in ("B", "C"):
        daily_bars = business_day_bars(
            book, {frequency: holidays if frequency == "C" else ()}, start_hour
        )
        return daily_bars.select(
            "symbol",
            col("business_date").cast("timestamp_ntz").alias("ts"),
            *BAR_PRICES,
            "volume",
        )
    if (session := "D" if frequency.upper() == "24H" else frequency) in SESSION_SIZES:
        return (
            session_bars(book, start_hour)
            .filter(col("bar_size") == session)
            .drop("bar_size")
        )
    if frequency == CALENDAR_MONTH:
        return multi_size_bars(book, [frequency]).drop("bar_size")
    return time_bars(book, frequency)


def fill_empty_bars(
    bars: DataFrame, size: str, modes: Sequence[str] = FILL_MODES
) -> DataFrame:
    """Gap-fill bars between each symbol's first and last bucket, once per `fill_mode`. Empty buckets have volume 0.

    `keep` leaves their prices null, `fill` forward-fills each price from the last observed bar, and `drop` omits them.
    """
    if not set(modes) <= set(FILL_MODES):
        raise ValueError(f"Fill modes are {', '.join(FILL_MODES)}, not {list(modes)}.")
    bucket_seconds = size_in_seconds(size)
    grid = _explode_to_buckets(bars, bucket_seconds)
    is_observed = col("step") == 0
    mode = col("fill_mode")
    return (
        explode_values(grid, "fill_mode", modes)
        .filter(is_observed | (mode != "drop"))
        .select(
            "symbol",
            "fill_mode",
            timestamp_add("SECOND", col("step") * bucket_seconds, col("ts")).alias(
                "ts"
            ),
            *[
                when(is_observed | (mode == "fill"), col(name)).alias(name)
                for name in BAR_PRICES
            ],
            when(is_observed, col("volume")).otherwise(0).alias("volume"),
        )
    )


def _explode_to_buckets(bars: DataFrame, bucket_seconds: int) -> DataFrame:
    """Explode each bar into one row per bucket until the symbol's next bar, numbered from 0 in `step`."""
    run_size = f"{bucket_seconds * _BUCKETS_PER_RUN}s"
    sliced = slice_by_time(materialize(bars), run_size)
    next_start = (
        lead(F.min("ts"))
        .over(Window.partitionBy("symbol").orderBy(SLICE_COL))
        .alias("next_start")
    )
    n_buckets = (
        (coalesce("next_ts", "next_start") - col("ts")).cast("long") / bucket_seconds
    ).cast("long")
    run_start = bucket_start(
        timestamp_add("SECOND", col("run") * bucket_seconds, "ts"), run_size
    )
    return (
        sliced.withColumn("next_ts", lead("ts").over(slice_window(["symbol"], ["ts"])))
        .join(
            sliced.groupBy(SLICE_COL, "symbol").agg(next_start), [SLICE_COL, "symbol"]
        )
        .withColumn("last_step", zeroifnull(n_buckets - 1))
        .withColumn(
            "run", explode(sequence(lit(0), "last_step", lit(_BUCKETS_PER_RUN)))
        )
        .repartition(get_shuffle_partitions(bars), "symbol", run_start)
        .withColumn(
            "step",
            explode(
                sequence("run", least(col("run") + _BUCKETS_PER_RUN - 1, "last_step"))
            ),
        )
    )


def _bar_aggregates() -> list[Column]:
    return [
        *ohlc("mid", "ts"),
        avg("spread").alias("spread"),
        count("*").alias("volume"),
    ]
