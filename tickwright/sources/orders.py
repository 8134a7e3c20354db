"""Validate and parse the log of order requests sent to the provider."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tickwright.functions import json
from tickwright.operators.rows import with_columns_evaluated_once
from tickwright.sources.payloads import Checked, once_each

MARKET_SIDES = {"buy": "BUY", "sell": "SELL"}
ORDER_ENDPOINTS = (*MARKET_SIDES, "raise", "update")
CONDITIONAL_ENDPOINTS = ("raise", "update", "cancel")

# Maps a conditional buy order's trigger to its order kind.
BUY_TRIGGERS = {"LESS_THAN_EQUAL": "buy_limit", "GREATER_THAN_EQUAL": "buy_stop"}

_REQUEST_SCHEMA = """productName string, side string, type string, amount variant, quote double,
    thresholdParameters struct<quoteStopLoss: double, quoteTakeProfit: double>"""


def validate_orders(
    payloads: DataFrame, endpoints: tuple[str, ...] = ORDER_ENDPOINTS
) -> Checked:
    """Validate that each request body is a JSON object. Cancel requests do not require a body."""
    body, endpoint = col("body"), col("endpoint")
    is_object = json.starts_with(body, "{") & json.is_one_value(body)
    return Checked(
        "order",
        payloads.filter(endpoint.isin(*endpoints)),
        (endpoint == "cancel") | is_object,
    )


def parse_orders(requests: DataFrame) -> DataFrame:
    """Parse each valid request into one typed row. Missing fields and invalid numeric values become null."""
    body = col("request")
    endpoint = col("endpoint")
    side, trigger = body["side"], body["type"]

    order_kind = when(endpoint.isin(*MARKET_SIDES), "market").when(
        endpoint != "raise", endpoint
    )
    for name, conditional_kind in BUY_TRIGGERS.items():
        order_kind = order_kind.when(
            (side == "BUY") & (trigger == name), conditional_kind
        )
    for name, market_side in MARKET_SIDES.items():
        side = when(endpoint == name, market_side).otherwise(side)

    return once_each(
        with_columns_evaluated_once(
            requests, {"request": json.parse(col("body"), _REQUEST_SCHEMA)}
        ).select(
            "payload_id",
            "logged_at",
            "account_id",
            "order_id",
            "endpoint",
            order_kind.otherwise("other").alias("order_kind"),
            trigger.alias("order_type"),
            side.alias("side"),
            body["productName"].alias("symbol"),
            json.as_number(body["amount"], "decimal(18,2)").alias("amount"),
            body["quote"].alias("quote"),
            body["thresholdParameters"]["quoteStopLoss"].alias("stop_loss"),
            body["thresholdParameters"]["quoteTakeProfit"].alias("take_profit"),
        )
    )
