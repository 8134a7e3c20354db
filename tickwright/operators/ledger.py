"""Daily holdings, profit and timing metrics derived from market orders."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    concat,
    count,
    desc,
    element_at,
    greatest,
    lag,
    lead,
    lit,
    log,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from tickwright.operators.panel import symbol_date_window, asof_join_quotes
from tickwright.operators.rows import get_distinct_symbols, select_symbols
from tickwright.operators.skew import salted_join
from tickwright.operators.slices import SLICE_COL, slice_by_range, slice_window
from tickwright.workspace import materialize

TRADING_COST, PERFORMANCE_FEE = 0.002, 0.2

_HOLDING_KEYS = ["account_id", "symbol"]


def filter_market_orders(orders: DataFrame) -> DataFrame:
    """Keep market orders with a symbol and a positive amount, adding the submission date as `day`."""
    market_orders = orders.filter(
        (col("order_kind") == "market")
        & col("symbol").isNotNull()
        & (col("amount") > 0)
    )
    day = col("logged_at").cast("date").alias("day")
    return market_orders.select(
        *_HOLDING_KEYS,
        "side",
        col("amount").cast("double"),
        day,
        "logged_at",
        "payload_id",
    )


def build_daily_ledger(
    orders: DataFrame,
    quotes: DataFrame,
    cost: float = TRADING_COST,
    fee: float = PERFORMANCE_FEE,
) -> DataFrame:
    """Compute units, market value and profit before and after the fee per account, product and quote date.

    Rows start at the first purchase. Orders fill at the first quote on or after their date, and sales are capped at
    the units held. `cost` is a fraction of the traded value, and `fee` a fraction of the profit's high-water mark.
    """
    quotes = materialize(select_symbols(quotes, get_distinct_symbols(orders)))
    fill_prices = asof_join_quotes(orders, quotes, on_or_after=True).filter(
        col("quote").isNotNull()
    )
    holdings = materialize(
        _compute_holding_states(
            orders.dropna(subset="account_id").join(fill_prices, ["symbol", "day"]),
            cost,
        )
    )

    first_days = holdings.groupBy("symbol").agg(
        F.min(col("states")[0]["since"]).alias("first_day")
    )
    valuation_quotes = (
        quotes.join(first_days, "symbol")
        .filter(col("quote_date") >= col("first_day"))
        .drop("first_day")
    )
    states_to_date = F.filter(
        "states", lambda state: state["since"] <= col("quote_date")
    )
    market_value = col("state.units") * col("quote")
    high_water_mark = F.max("profit").over(
        Window.partitionBy(*_HOLDING_KEYS).orderBy("quote_date")
    )
    return (
        salted_join(holdings, {"symbol": valuation_quotes})
        .filter(col("quote_date") >= col("states")[0]["since"])
        .withColumn("state", element_at(states_to_date, -1))
        .select(
            *_HOLDING_KEYS,
            "quote_date",
            "state.units",
            market_value.alias("market_value"),
            "state.cash",
        )
        .withColumn("profit", col("market_value") + col("cash"))
        .withColumn("performance_fee", fee * greatest(high_water_mark, lit(0.0)))
        .withColumn("net_profit", col("profit") - col("performance_fee"))
        .drop("cash")
    )


def compute_order_timing(
    orders: DataFrame, quotes: DataFrame, horizon: int
) -> DataFrame:
    """Compute amount-weighted mean log returns over `horizon` quotes before and after orders, per product and side.

    Both are anchored at the last quote before the order date. `timing_gain` is the post-order return in excess of
    the product's average, negated for sales.
    """
    quote = col("quote")
    return_cols = {
        "before": log(quote / lag(quote, horizon).over(symbol_date_window())),
        "after": log(lead(quote, horizon).over(symbol_date_window()) / quote),
    }
    returns = materialize(
        select_symbols(quotes, get_distinct_symbols(orders)).withColumns(return_cols)
    )
    daily_orders = orders.groupBy("symbol", "side", "day").agg(
        count("*").alias("orders"), F.sum("amount").alias("amount")
    )
    has_returns = col("before").isNotNull() & col("after").isNotNull()
    weight = when(has_returns, col("amount"))
    excess_return = col("return_after") - col("usual_return")
    return (
        daily_orders.join(
            asof_join_quotes(orders, returns, on_or_after=False), ["symbol", "day"]
        )
        .groupBy("symbol", "side")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum(when(has_returns, col("orders")).otherwise(0)).alias(
                "measured_orders"
            ),
            *[
                (F.sum(weight * col(name)) / F.sum(weight)).alias(f"return_{name}")
                for name in ("before", "after")
            ],
        )
        .join(
            returns.groupBy("symbol").agg(avg("after").alias("usual_return")),
            "symbol",
            "left",
        )
        .withColumn(
            "timing_gain",
            when(col("side") == "BUY", excess_return).otherwise(-excess_return),
        )
    )


def _compute_holding_states(fills: DataFrame, cost: float) -> DataFrame:
    """Build `states`, a chronological array of (`since`, `units`, `cash`), for each holding with a purchase.

    A batch of consecutive fills at one quote changes a holding's value from v to max(v + net, floor), where floor is
    the maximum suffix sum of the signed amounts. Batches can thus be aggregated in parallel, even for a hot account.
    """
    batch_keys = [*_HOLDING_KEYS, "quote_date", "quote"]
    amount = col("amount")
    signed_amount = when(col("side") == "BUY", amount).otherwise(-amount)
    suffix_sum = F.sum(signed_amount).over(
        slice_window(batch_keys, [desc("logged_at"), desc("payload_id")])
    )
    batches = (
        slice_by_range(fills, _HOLDING_KEYS, ["logged_at", "payload_id"])
        .withColumns(
            {
                "net": signed_amount,
                "bought": greatest(signed_amount, lit(0.0)),
                "floor": suffix_sum,
            }
        )
        .groupBy(SLICE_COL, *batch_keys)
        .agg(
            F.sum("net").alias("net"),
            F.sum("bought").alias("bought"),
            F.max("floor").alias("floor"),
        )
    )

    def apply_batch(states: Column, batch: Column) -> Column:
        units, cash = (
            zeroifnull(try_element_at(states, lit(-1))[name])
            for name in ("units", "cash")
        )
        prev_value = units * batch["quote"]
        new_value = greatest(prev_value + batch["net"], batch["floor"], lit(0.0))
        cash += (prev_value + batch["bought"] - new_value) * (1 - cost) - batch[
            "bought"
        ] * (1 + cost)
        state = struct(
            batch["quote_date"].alias("since"),
            (new_value / batch["quote"]).alias("units"),
            cash.alias("cash"),
        )
        return when(
            (size(states) > 0) | (batch["bought"] > 0), concat(states, array(state))
        ).otherwise(states)

    sorted_batches = sort_array(
        collect_list(struct("quote_date", SLICE_COL, "quote", "net", "bought", "floor"))
    )
    states = aggregate(
        sorted_batches,
        array().cast("array<struct<since: date, units: double, cash: double>>"),
        apply_batch,
    )
    return (
        batches.groupBy(*_HOLDING_KEYS)
        .agg(states.alias("states"), F.sum("bought").alias("bought"))
        .filter("bought > 0")
    )
