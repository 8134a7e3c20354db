"""Queries over the product catalogue and the instrument list."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    count_if,
    last_day,
    sort_array,
    theta_sketch_agg,
    theta_sketch_estimate,
    xxhash64,
)

from tickwright.functions.market import risk_suffix_of, ticker_of
from tickwright.functions.times import from_epoch_millis, is_weekday
from tickwright.operators.rows import explode_matching_labels, union_by_name

ACTIVE, DELETED = "ACTIVE", "DELETED"


def get_watchlist_symbols(instruments: DataFrame, watchlist: str) -> DataFrame:
    """Return the symbols of the instruments on the given watchlist."""
    return instruments.filter(array_contains("watchlists", watchlist)).select("symbol")


def filter_products_by_status(
    products: DataFrame, statuses: Iterable[str] | None = None
) -> DataFrame:
    """Filter the catalogue to the given statuses, or return all rows if `statuses` is None."""
    return (
        products
        if statuses is None
        else products.filter(col("status").isin(list(statuses)))
    )


def find_products(products: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Return the products matching each named condition, with ticker, risk suffix and epoch times as timestamps."""
    symbol = col("symbol")
    distinct_products = products.select(
        "symbol", "status", "migration_ms", "validation_ms"
    ).distinct()
    return explode_matching_labels(distinct_products, "selection", conditions).select(
        "selection",
        symbol,
        ticker_of(symbol).alias("ticker"),
        risk_suffix_of(symbol).alias("risk_suffix"),
        "status",
        from_epoch_millis(col("migration_ms")).alias("migration_ts"),
        from_epoch_millis(col("validation_ms")).alias("validation_ts"),
    )


def summarize_universe(products: DataFrame, daily_quotes: DataFrame) -> DataFrame:
    """Return one row with product counts by status, distinct statuses, and counts of quoted products and weekdays."""
    combined = union_by_name(
        [
            products.select(col("symbol").alias("product"), "status").distinct(),
            daily_quotes.select(col("symbol").alias("quoted_product")).distinct(),
            daily_quotes.select("quote_date")
            .filter(is_weekday(col("quote_date")))
            .distinct(),
        ]
    )
    return combined.agg(
        count("product").alias("total_products"),
        count_if(col("status") == ACTIVE).alias("active_products"),
        count_if(col("status") == DELETED).alias("deleted_products"),
        sort_array(collect_set("status")).alias("statuses"),
        count("quoted_product").alias("panel_products"),
        count("quote_date").alias("panel_weekdays"),
    )


def monthly_product_counts(
    daily_quotes: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Return each month's quote row count and approximate distinct product count (about 1% error at 14 bits).

    The theta sketch retains the smallest hashes, so duplicates and row order do not affect its estimate.
    """
    approx_count = theta_sketch_estimate(
        theta_sketch_agg(xxhash64("symbol"), precision_bits)
    )
    return daily_quotes.groupBy(last_day("quote_date").alias("period_end")).agg(
        count("*").alias("quote_rows"), approx_count.alias("approx_products")
    )
