"""Maintain the table of active conditional orders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trunc

from tickwright.operators.orders import ORDER_KEYS, get_active_orders
from tickwright.operators.rows import all_not_null
from tickwright.sinks.append import AppendTable
from tickwright.sinks.upsert import UpsertTable
from tickwright.sources.orders import (
    CONDITIONAL_ENDPOINTS,
    validate_orders,
    parse_orders,
)
from tickwright.workspace import materialize

_ORDER_SCHEMA = """account_id bigint, order_id bigint, symbol string, order_type string, amount decimal(18,2),
    quote double, stop_loss double, take_profit double"""


def order_table(folder: str) -> UpsertTable:
    """Return the active orders table in `folder`."""
    return UpsertTable(
        f"{folder}/orders",
        f"{_ORDER_SCHEMA}, updates bigint, changed_at timestamp_ntz",
        ORDER_KEYS,
    )


def apply_order_requests(payloads: DataFrame, folder: str) -> DataFrame:
    """Apply a batch of logged requests as inserts, updates and deletes, and return all active orders.

    Requests are persisted, and each affected order is rebuilt from its full history. Batches can therefore arrive
    out of order or be replayed without reactivating a cancelled order.
    """
    spark = payloads.sparkSession
    orders = order_table(folder)
    keys = list(ORDER_KEYS)
    schema = f"{_ORDER_SCHEMA}, payload_id bigint, logged_at timestamp_ntz, endpoint string, logged_month date"
    history = AppendTable(
        f"{folder}/requests", schema, ("payload_id",), ("logged_month",)
    )

    requests = parse_orders(
        validate_orders(
            payloads.filter(all_not_null(keys)), CONDITIONAL_ENDPOINTS
        ).report(folder)
    )
    requests = requests.withColumn(
        "logged_month", trunc(col("logged_at").cast("date"), "month")
    )
    requests = materialize(requests.drop("order_kind", "side"))
    history.append_new(requests)

    affected_keys = materialize(requests.select(*keys).distinct())
    active_orders = materialize(
        get_active_orders(history.read(spark).join(affected_keys, keys, "left_semi"))
    )
    orders.upsert(
        active_orders, deletions=affected_keys.join(active_orders, keys, "left_anti")
    )
    return orders.read(spark)
