"""Decode live quote feed messages (seq, received_at, message)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, schema_of_variant, when

from tickwright.functions import json
from tickwright.functions.times import from_epoch_millis
from tickwright.operators.rows import (
    Symbols,
    all_not_null,
    with_columns_evaluated_once,
    select_symbols,
)

ARRIVAL_ORDER = ("received_at", "seq")
QUOTE_SCHEMA = "seq bigint, received_at timestamp_ntz, symbol string, ts timestamp_ntz, quote double"

_MESSAGE_SCHEMA = "productName variant, quote double, timestamp bigint"


def decode_quotes(
    messages: DataFrame, subscription: Symbols | None = None
) -> DataFrame:
    """Decode quotes for the subscribed products from a batch or streaming DataFrame.

    A quote is a JSON object with a string `productName`, a numeric `quote` and a 13-digit `timestamp`. Blank,
    truncated and heartbeat messages are dropped.
    """
    product_name = col("body.productName")
    has_valid_name = json.is_one_value(col("message")) & (
        schema_of_variant(product_name) == "STRING"
    )
    fields = {
        "symbol": when(has_valid_name, product_name.cast("string")),
        "millis": col("body.timestamp"),
        "quote": col("body.quote"),
    }
    quotes = with_columns_evaluated_once(
        messages.withColumn("body", json.parse(col("message"), _MESSAGE_SCHEMA)), fields
    ).filter(all_not_null(fields) & col("millis").between(10**12, 10**13 - 1))
    return select_symbols(quotes, subscription).select(
        "seq",
        "received_at",
        "symbol",
        from_epoch_millis(col("millis")).alias("ts"),
        "quote",
    )
