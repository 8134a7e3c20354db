"""Execution quality metrics from the analytics feeds: how closely investors' orders replicate the trader's."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    percentile_approx,
    row_number,
    try_element_at,
    when,
)

from tickwright.operators.quantiles import compute_exact_medians
from tickwright.operators.rows import all_not_null, union_by_name

MEASURES = ("latency", "divergence")


def extract_relative_volatility(leverage: DataFrame) -> DataFrame:
    """Extract volatility relative to EURUSD per product and timestamp from the last element of the feed's array."""
    last_value = try_element_at("relative_volatilities", lit(-1))
    return leverage.select(
        "ticker", "ts", "periods", last_value.alias("relative_volatility")
    )


def filter_complete_orders(orders: DataFrame) -> DataFrame:
    """Keep replicated orders that have an instrument and non-null volume, latency and divergence."""
    return _drop_missing_instruments(orders).filter(
        all_not_null(["usd_volume", *MEASURES])
    )


def compute_execution_medians(orders: DataFrame) -> DataFrame:
    """Compute exact median latency and divergence per ticker and instrument, and rank the instruments by each.

    A value is included even if the order's other measure is null. Ranks are ascending, with ties broken by instrument.
    """
    medians = compute_exact_medians(
        _drop_missing_instruments(orders), ["ticker", "instrument"], MEASURES
    )
    rank_cols = {
        f"{name}_place": row_number().over(
            Window.partitionBy("ticker").orderBy(
                F.round(f"median_{name}", 6).asc_nulls_last(), "instrument"
            )
        )
        for name in MEASURES
    }
    return medians.withColumnRenamed("row_count", "order_count").withColumns(rank_cols)


def compute_approx_execution_medians(
    orders: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Estimate median latency and divergence per instrument across products, with rank error of about 1 / `accuracy`."""
    medians = [
        percentile_approx(name, 0.5, accuracy).alias(f"median_{name}")
        for name in MEASURES
    ]
    return (
        _drop_missing_instruments(orders)
        .groupBy("instrument")
        .agg(count("*").alias("order_count"), *medians)
    )


def join_fixed_and_real_divergence(
    fixed_df: DataFrame, real_df: DataFrame
) -> DataFrame:
    """Combine both daily profit differences per ticker and timestamp, using each feed's highest `line_id`."""
    feeds = {"fixed_difference": fixed_df, "real_difference": real_df}
    latest_values = [
        max_by("profit_difference", when(col("feed") == name, col("line_id"))).alias(
            name
        )
        for name in feeds
    ]
    records = union_by_name(
        df.withColumn("feed", lit(name)) for name, df in feeds.items()
    )
    return records.groupBy("ticker", "ts").agg(*latest_values)


def _drop_missing_instruments(orders: DataFrame) -> DataFrame:
    return orders.filter(col("instrument") != "")
