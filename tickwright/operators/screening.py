"""Product screens: named sets of range rules over metrics (symbol, metric, metric_period, metric_value)."""

import datetime as dt
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    desc,
    desc_nulls_last,
    floor,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    try_divide,
    when,
)

from tickwright.functions.numbers import finite, nan_to_null
from tickwright.operators.panel import filter_completed_days
from tickwright.operators.rows import (
    explode_variants,
    get_latest_records,
    select_symbols,
    create_local_dataframe,
    union_by_name,
    filter_time_range,
)
from tickwright.operators.slices import with_row_number, slice_by_range
from tickwright.sources.tables import SCHEMAS

FULL_HISTORY_PERIOD = "actual"
PERIOD_MONTHS = {"1m": 1, "3m": 3, "6m": 6, "12m": 12, "2y": 24}

# Provider-supplied metrics, mapped to their catalogue or score columns.
PRODUCT_METRICS = {
    "investors": "investors",
    "trades": "trades",
    "trader_equity": "trader_equity",
    "current_investment_usd": "current_investment_usd",
    "divergence": "divergence",
    "var": "value_at_risk",
}
SCORE_METRICS = {
    "Ex": "ex",
    "Mc": "mc",
    "Rs": "rs",
    "Ra": "ra",
    "Os": "os",
    "Cs": "cs",
    "R+": "rp",
    "R-": "rm",
    "Dc": "dc",
    "La": "la",
    "Pf": "pf",
    "Sc": "cp",
    "d-score": "ds",
}

# Values are rounded to this many decimals before comparison, so a return of 4.9999999999 meets a bound of 5.
COMPARISON_DECIMALS = 6

_METRIC_KEYS = ["metric", "metric_period"]


class Rule(NamedTuple):
    """An inclusive range for one metric and period. A bound of None means unbounded."""

    metric: str
    min_value: float | None
    max_value: float | None
    metric_period: str = FULL_HISTORY_PERIOD


def create_rules_table(
    spark: SparkSession, screens: Mapping[str, Iterable[Rule]]
) -> DataFrame:
    """Convert screens defined at runtime to a DataFrame with the `screen_rules` schema."""
    rules = [
        (screen, *rule)
        for screen, screen_rules in screens.items()
        for rule in screen_rules
    ]
    return create_local_dataframe(spark, SCHEMAS["screen_rules"], rules)


def get_required_history_days(rules: Iterable[Rule]) -> int | None:
    """Return the days of quote history needed to evaluate the rules, or None if they need the full history."""
    periods = {
        period
        for metric, _, _, period in rules
        if metric not in PRODUCT_METRICS | SCORE_METRICS
    }
    if FULL_HISTORY_PERIOD in periods:
        return None
    return 31 * max((PERIOD_MONTHS.get(period, 0) for period in periods), default=0)


def compute_quote_metrics(quotes: DataFrame, as_of: dt.date) -> DataFrame:
    """Compute percentage return, maximum drawdown and their ratio per trailing period, plus days since first quote.

    All periods end at `as_of`, so they share the same minimum subsequent quote and one window covers all six drawdowns.
    """
    forward_window = (
        Window.partitionBy("symbol")
        .orderBy(desc("quote_date"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    trough_ratios = filter_completed_days(quotes, as_of).withColumn(
        "fall", F.min("quote").over(forward_window) / col("quote")
    )

    period_filters = {
        name: col("quote_date") >= add_months(lit(as_of), -n)
        for name, n in PERIOD_MONTHS.items()
    }
    period_filters[FULL_HISTORY_PERIOD] = lit(True)
    period_aggs = [
        struct(
            min_by("quote", when(in_period, col("quote_date"))).alias("first_quote"),
            F.min(when(in_period, col("fall"))).alias("worst_fall"),
        ).alias(f"period_{name}")
        for name, in_period in period_filters.items()
    ]
    symbol_stats = trough_ratios.groupBy("symbol").agg(
        max_by("quote", "quote_date").alias("last_quote"),
        F.min("quote_date").alias("listed_on"),
        *period_aggs,
    )
    period_stats = explode_variants(
        symbol_stats,
        "metric_period",
        {name: {"period": col(f"period_{name}")} for name in period_filters},
    )

    return_pct = 100 * (col("last_quote") / col("period.first_quote") - 1)
    drawdown_pct = 100 * (col("period.worst_fall") - 1)
    days_listed = when(
        col("metric_period") == FULL_HISTORY_PERIOD, datediff(lit(as_of), "listed_on")
    )
    ratio = try_divide(return_pct, F.abs(drawdown_pct))
    metric_exprs = {
        "return": return_pct,
        "drawdown": drawdown_pct,
        "return_drawdown": ratio,
        "days_listed": days_listed,
    }
    return _unpivot_metrics(period_stats, metric_exprs)


def compute_all_metrics(
    products: DataFrame, scores: DataFrame, quotes: DataFrame, as_of: dt.date
) -> DataFrame:
    """Return all metrics available to rules: quote metrics, catalogue metrics and the latest scores."""
    product_metrics = products.select("symbol", *PRODUCT_METRICS.values()).distinct()
    known_scores = filter_time_range(scores, end=as_of, column="eod_ts")
    latest_scores = get_latest_records(
        known_scores, ["symbol"], ["eod_ts", "seq"], list(SCORE_METRICS.values())
    )
    provider_metrics = [
        _unpivot_metrics(
            df.withColumn("metric_period", lit(FULL_HISTORY_PERIOD)),
            {metric: col(column) for metric, column in columns.items()},
        )
        for df, columns in (
            (product_metrics, PRODUCT_METRICS),
            (latest_scores, SCORE_METRICS),
        )
    ]
    return union_by_name([compute_quote_metrics(quotes, as_of), *provider_metrics])


def apply_screens(
    metrics: DataFrame, rules: DataFrame, products: DataFrame
) -> DataFrame:
    """Return (screen, symbol) for catalogued products that pass all of a screen's rules. Missing values fail."""
    ranges = (
        rules.groupBy("screen", *_METRIC_KEYS)
        .agg(
            F.max(nan_to_null(col("min_value"))).alias("low"),
            F.min(nan_to_null(col("max_value"))).alias("high"),
        )
        .withColumn("ranges", count("*").over(Window.partitionBy("screen")))
    )
    value = F.round(finite(col("metric_value")), COMPARISON_DECIMALS)
    return (
        metrics.join(ranges, _METRIC_KEYS)
        .filter(
            value.between(
                coalesce("low", lit(float("-inf"))), coalesce("high", lit(float("inf")))
            )
        )
        .groupBy("screen", "symbol")
        .agg((count("*") == F.max("ranges")).alias("meets_all"))
        .filter("meets_all")
        .transform(select_symbols, products)
        .select("screen", "symbol")
    )


def count_screen_members(members: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the members of each screen, including screens with no matches."""
    counts = members.groupBy("screen").agg(count("*").alias("members"))
    return (
        rules.select("screen")
        .distinct()
        .join(counts, "screen", "left")
        .fillna({"members": 0})
    )


def list_screens_per_product(members: DataFrame) -> DataFrame:
    """Return the sorted list and count of matching screens for each product that passes at least one."""
    return members.groupBy("symbol").agg(
        sort_array(collect_list("screen")).alias("screens"),
        count("*").alias("screen_count"),
    )


def rank_members(
    members: DataFrame,
    metrics: DataFrame,
    metric: str = "return",
    period: str = "12m",
    descending: bool = True,
    page_size: int = 50,
) -> DataFrame:
    """Rank each screen's members by a metric, with nulls last and ties broken by symbol.

    Adds a one-based `place` and a zero-based `page_no`.
    """
    if page_size < 1:
        raise ValueError("A page holds at least one product.")
    metric_values = metrics.filter(
        (col("metric") == metric) & (col("metric_period") == period)
    )
    member_metrics = members.join(
        metric_values.select("symbol", "metric_value"), "symbol", "left"
    ).withColumn(
        "sort_value", F.round(nan_to_null(col("metric_value")), COMPARISON_DECIMALS)
    )
    order = [
        (desc_nulls_last if descending else asc_nulls_last)("sort_value"),
        asc("symbol"),
    ]
    ranked = with_row_number(
        slice_by_range(member_metrics, ["screen"], order), ["screen"], order, "place"
    )
    page_no = floor((col("place") - 1) / page_size)
    return ranked.select(
        "screen", "symbol", "place", page_no.alias("page_no"), "metric_value"
    )


def select_pages(
    ranked: DataFrame, page_no: int = 0, onwards: bool = True
) -> DataFrame:
    """Return page `page_no` of each screen, plus all later pages if `onwards` is true."""
    return ranked.filter(
        col("page_no") >= page_no if onwards else col("page_no") == page_no
    )


def _unpivot_metrics(df: DataFrame, metric_exprs: Mapping[str, Column]) -> DataFrame:
    metrics = explode_variants(
        df,
        "metric",
        {
            name: {"metric_value": expr.cast("double")}
            for name, expr in metric_exprs.items()
        },
    )
    return metrics.filter(col("metric_value").isNotNull()).select(
        "symbol", *_METRIC_KEYS, "metric_value"
    )
