"""Exact quantiles from value counts. Spark's `percentile` would hold all of a group's values in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from tickwright.operators.slices import with_running_total, slice_by_range


def rank_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the `frequency`, cumulative count (`last_rank`) and group `size` for each distinct value in a group.

    Nulls keep their frequency but are excluded from rank and size.
    """
    value_counts = slice_by_range(
        df.groupBy(*keys, value_col).agg(count("*").alias("frequency")),
        keys,
        [value_col],
    )
    weight = when(col(value_col).isNull(), 0).otherwise(col("frequency"))
    return with_running_total(
        value_counts, keys, [value_col], weight, "last_rank", "size"
    )


def interpolate_quantile(value_col: str, quantile: float) -> Column:
    """Build an aggregate over `rank_values` output that interpolates at zero-based position quantile * (size - 1)."""

    def value_at(position: Column) -> Column:
        return F.min(when(col("last_rank") > position, col(value_col)))

    position = quantile * (col("size") - 1)
    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    fraction = F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(
        (1 - fraction) * lower + fraction * upper
    )


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each group's `row_count` and the median of each column as `median_<column>`, ignoring nulls."""
    unpivoted = df.unpivot(list(keys), list(columns), "measure", "value")
    median_aggs = [
        F.max(when(col("measure") == name, col("median"))).alias(f"median_{name}")
        for name in columns
    ]
    return (
        rank_values(unpivoted, [*keys, "measure"], "value")
        .groupBy(*keys, "measure")
        .agg(
            F.sum("frequency").alias("row_count"),
            interpolate_quantile("value", 0.5).alias("median"),
        )
        .groupBy(*keys)
        .agg(F.max("row_count").alias("row_count"), *median_aggs)
    )
