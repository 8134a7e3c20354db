"""Derive the current state of conditional orders from their raise, update and cancel requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, max_by, struct, when

from tickwright.operators.skew import with_group_minimum

ORDER_KEYS = ("account_id", "order_id")
ORDER_VALUES = ("amount", "quote", "stop_loss", "take_profit")


def get_active_orders(requests: DataFrame) -> DataFrame:
    """Return the orders that were raised and not subsequently cancelled, with their current values.

    The first raise creates an order; earlier requests and later raises are ignored. An update overwrites only its
    non-null fields. Using two aggregations instead of a sequential replay avoids sending all of an order's requests
    to a single task.
    """
    endpoint = col("endpoint")
    sort_key = struct("logged_at", "payload_id")

    def initial_value(name: str) -> Column:
        return F.max(when(endpoint == "raise", col(name))).alias(name)

    def last_non_null(name: str) -> Column:
        return max_by(name, when(col(name).isNotNull(), sort_key)).alias(name)

    return (
        with_group_minimum(
            requests, ORDER_KEYS, when(endpoint == "raise", sort_key), "raised"
        )
        .filter(
            when(endpoint == "raise", sort_key == col("raised")).otherwise(
                sort_key > col("raised")
            )
        )
        .groupBy(*ORDER_KEYS)
        .agg(
            initial_value("symbol"),
            initial_value("order_type"),
            *[last_non_null(name) for name in ORDER_VALUES],
            count_if(endpoint == "update").alias("updates"),
            F.max("logged_at").alias("changed_at"),
            bool_or(endpoint == "cancel").alias("is_cancelled"),
        )
        .filter(~col("is_cancelled"))
        .drop("is_cancelled")
    )
