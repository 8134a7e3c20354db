"""Ordered window operations on groups that are too large for one task.

A window partitioned by symbol sends all of a hot symbol's rows to one task. Here each group is split into consecutive
slices, identified by `SLICE_COL`. The window runs within each slice, and one summary row per slice carries state
between slices. Summaries are joined back on the window's partition keys, so the large side is shuffled only once.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    first,
    lag,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    timestamp_add,
    when,
)

from tickwright.functions.times import size_in_seconds, window_start
from tickwright.operators.rows import build_sort_key
from tickwright.operators.skew import find_hot_keys
from tickwright.workspace import materialize

SLICE_COL = "slice"
OPENING_COL = "opening"

# Pages that end within this many rows are fetched by a single task using offset and limit.
_MAX_GATHERED_ROWS = 10_000


def slice_by_time(df: DataFrame, interval: str, column: str = "ts") -> DataFrame:
    """Assign rows to fixed-duration time slices."""
    return df.withColumn(SLICE_COL, window_start(col(column), interval))


def slice_by_load(
    df: DataFrame,
    load_df: DataFrame,
    keys: Sequence[str],
    interval: str,
    rows_per_slice: int,
) -> DataFrame:
    """Assign rows to time slices by `ts`, subdividing by the row count in `load_df`, down to one second.

    `load_df` is `df` or a cheaper proxy for it. With one row per key and timestamp, a slice holds at most
    about sqrt(interval * rows_per_slice / timestamp resolution) rows, even during a burst.
    """
    hot_slices = find_hot_keys(
        slice_by_time(load_df, interval), [SLICE_COL, *keys], rows_per_slice
    )
    width = ceil(size_in_seconds(interval) / col("parts"))
    offset = (col("ts") - col(SLICE_COL)).cast("long")
    subslice_start = when(
        col("parts").isNotNull(),
        timestamp_add("SECOND", offset - offset % width, col(SLICE_COL)),
    )
    sliced = slice_by_time(df, interval).join(hot_slices, [SLICE_COL, *keys], "left")
    return sliced.select(
        *df.columns, coalesce(subslice_start, SLICE_COL).alias(SLICE_COL)
    )


def slice_by_range(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition rows into slices of roughly equal size, regardless of the value distribution.

    Boundaries are sampled, so the result is materialized to keep them stable across later steps and retries.
    """
    return materialize(
        df.repartitionByRange(*keys, *order).withColumn(SLICE_COL, spark_partition_id())
    )


def slice_window(keys: Sequence[str], order: Sequence[Column | str]) -> WindowSpec:
    """Return a window partitioned by slice and `keys`.

    The slice comes first because Spark sorts fastest on a high-cardinality leading column.
    """
    return Window.partitionBy(SLICE_COL, *keys).orderBy(*order)


def repartition_by_slice(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by slice and `keys`.

    A window alone would reuse an existing partitioning by key and leave a hot key in one task.
    """
    return df.repartition(SLICE_COL, *keys)


def last_non_null_aggs(order: Sequence[str], columns: Sequence[str]) -> list[Column]:
    """Return aggregate expressions for each column's last non-null value."""
    return _non_null_aggs(max_by, order, columns)


def get_closing_values(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each column's last non-null value per group and slice."""
    return df.groupBy(*keys, SLICE_COL).agg(*last_non_null_aggs(order, columns))


def build_opening_struct(keys: Sequence[str], columns: Sequence[str]) -> Column:
    """Build a struct of the last non-null values from all preceding slices. Apply to `get_closing_values` output."""
    return struct(
        *[_last_from_preceding_slices(keys, name).alias(name) for name in columns]
    )


def compute_openings_by_day(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute `OPENING_COL` for each time slice when there are too many slice summaries for one task.

    The summaries are themselves sliced by day, so each window covers one day's slices or one group's days.
    """
    closings = get_closing_values(df, keys, order, columns).withColumnRenamed(
        SLICE_COL, "start"
    )
    closings_by_day = repartition_by_slice(
        closings.withColumn(SLICE_COL, col("start").cast("date")), keys
    )
    daily_openings = get_closing_values(
        closings_by_day, keys, ["start"], columns
    ).withColumn(OPENING_COL, build_opening_struct(keys, columns))
    shifted = closings_by_day.withColumns(
        {name: lag(name).over(slice_window(keys, ["start"])) for name in columns}
    )
    filled = forward_fill_from_openings(
        shifted, daily_openings, keys, ["start"], columns
    )
    return filled.select(
        *keys, col("start").alias(SLICE_COL), struct(*columns).alias(OPENING_COL)
    )


def forward_fill_from_openings(
    df: DataFrame,
    openings: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Forward-fill within each slice, seeded from its `OPENING_COL` struct, which is kept in the output."""
    running_window = slice_window(keys, order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        df.withColumns(
            {
                name: last(name, ignorenulls=True).over(running_window)
                for name in columns
            }
        )
        .join(
            openings.select(*keys, SLICE_COL, OPENING_COL), [SLICE_COL, *keys], "left"
        )
        .withColumns(
            {name: coalesce(name, f"{OPENING_COL}.{name}") for name in columns}
        )
    )


def forward_fill(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Forward-fill nulls within each group of a sliced DataFrame, with no limit on the age of the value."""
    df = repartition_by_slice(df, keys)
    openings = get_closing_values(df, keys, order, columns).withColumn(
        OPENING_COL, build_opening_struct(keys, columns)
    )
    return forward_fill_from_openings(df, openings, keys, order, columns).drop(
        OPENING_COL, SLICE_COL
    )


def forward_and_backward_fill(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Fill nulls as in `forward_fill`, then backward-fill leading nulls with each column's first non-null value."""
    first_values = struct(*_non_null_aggs(min_by, order, columns)).alias("firsts")
    boundary_values = df.groupBy(*keys, SLICE_COL).agg(
        first_values, *last_non_null_aggs(order, columns)
    )
    group_window = _preceding_slices_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    opening_fields = [
        coalesce(
            _last_from_preceding_slices(keys, name),
            first(f"firsts.{name}", ignorenulls=True).over(group_window),
        ).alias(name)
        for name in columns
    ]
    openings = boundary_values.withColumn(OPENING_COL, struct(*opening_fields))
    return forward_fill_from_openings(df, openings, keys, order, columns).drop(
        OPENING_COL, SLICE_COL
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    weight: Column,
    output_col: str,
    total_col: str = "",
) -> DataFrame:
    """Add each group's running sum of `weight` to a sliced DataFrame, plus the group total if `total_col` is set."""
    preceding_sum = coalesce(
        F.sum("slice_weight").over(_preceding_slices_window(keys)), lit(0)
    ).alias("weight_before")
    totals = (
        [F.sum("slice_weight").over(Window.partitionBy(*keys)).alias(total_col)]
        if total_col
        else []
    )
    offsets = (
        df.groupBy(*keys, SLICE_COL)
        .agg(F.sum(weight).alias("slice_weight"))
        .select(*keys, SLICE_COL, preceding_sum, *totals)
    )
    running_window = slice_window(keys, order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        repartition_by_slice(df, keys)
        .withColumn(output_col, F.sum(weight).over(running_window))
        .join(offsets, [SLICE_COL, *keys], "left")
        .withColumn(output_col, col(output_col) + col("weight_before"))
        .drop("weight_before", SLICE_COL)
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    output_col: str,
    total_col: str = "",
) -> DataFrame:
    """Add one-based row numbers per group to a sliced DataFrame, plus the group's row count if `total_col` is set."""
    return with_running_total(df, keys, order, lit(1), output_col, total_col)


def get_page(
    df: DataFrame, order: Sequence[Column | str], page_no: int, page_size: int
) -> DataFrame:
    """Return one page of the sorted rows. `page_no` is zero-based."""
    if page_no < 0 or page_size < 1:
        raise ValueError("Pages count from 0 and hold at least one row.")
    offset = page_no * page_size
    if offset + page_size <= _MAX_GATHERED_ROWS:
        return df.orderBy(*order).offset(offset).limit(page_size)
    ranked = with_row_number(slice_by_range(df, [], order), [], order, "place")
    return (
        ranked.filter(col("place").between(offset + 1, offset + page_size))
        .orderBy("place")
        .select(*df.columns)
    )


def _non_null_aggs(
    agg_func: Callable[..., Column], order: Sequence[str], columns: Sequence[str]
) -> list[Column]:
    return [
        agg_func(name, when(col(name).isNotNull(), build_sort_key(order))).alias(name)
        for name in columns
    ]


def _last_from_preceding_slices(keys: Sequence[str], column: str) -> Column:
    return last(column, ignorenulls=True).over(_preceding_slices_window(keys))


def _preceding_slices_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
