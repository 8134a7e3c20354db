"""Queries on the product catalogue, the daily quote panel and returns."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickwright.operators import catalogue, panel, returns
from tickwright.operators.history_audit import audit_histories
from tickwright.operators.periods import get_period_closes
from tickwright.operators.rows import filter_time_range
from tickwright.plans.defaults import (
    AS_OF,
    FOLLOWED_PRODUCTS,
    RESEARCH_START,
    read_quotes,
    read_weekday_quotes,
)
from tickwright.sources.tables import read_table

PANEL_PRODUCTS = (*FOLLOWED_PRODUCTS, "YQZA.4.3")


def universe_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product counts by status and the dimensions of the quote panel."""
    products, daily_quotes = (
        read_table(spark, data_dir, name) for name in ("products", "daily_quotes")
    )
    return catalogue.summarize_universe(products, daily_quotes)


def quote_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each product's stored quotes for superseded and invalid values, gaps, stale prices and price jumps."""
    return audit_histories(
        read_table(spark, data_dir, "daily_quotes"),
        read_table(spark, data_dir, "products"),
    )


def approx_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of quoted products per month, to track universe growth."""
    return catalogue.monthly_product_counts(read_table(spark, data_dir, "daily_quotes"))


def find_products(spark: SparkSession, data_dir: str, search: str = "QX") -> DataFrame:
    """List products by status and by symbol substring, with ticker, risk suffix and parsed timestamps."""
    filters = {
        "active": col("status") == catalogue.ACTIVE,
        "deleted": col("status") == catalogue.DELETED,
        "all": lit(True),
        "search": col("symbol").contains(search),
    }
    return catalogue.find_products(read_table(spark, data_dir, "products"), filters)


def recent_active_quotes(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, days: int = 240
) -> DataFrame:
    """Return quotes for all active products over the `days` completed days before `as_of`."""
    active_products = catalogue.filter_products_by_status(
        read_table(spark, data_dir, "products"), [catalogue.ACTIVE]
    )
    return panel.filter_completed_days(
        read_quotes(spark, data_dir, active_products), as_of, days
    )


def align_quote_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align all products to a shared calendar, with raw, forward-filled and back-filled quotes."""
    return panel.align_to_calendar(read_quotes(spark, data_dir))


def wide_quote_panel(
    spark: SparkSession, data_dir: str, symbols: Sequence[str] = PANEL_PRODUCTS
) -> DataFrame:
    """Pivot quotes to one row per date and one column per selected product."""
    return panel.build_wide_panel(read_quotes(spark, data_dir, symbols), symbols)


def period_last(
    spark: SparkSession, data_dir: str, timeframes: Sequence[str] = ("W", "M")
) -> DataFrame:
    """Return each product's closing quote per week (ending Friday) and per month."""
    return get_period_closes(read_weekday_quotes(spark, data_dir), timeframes).drop(
        "period_no"
    )


def last_n_rows(
    spark: SparkSession, data_dir: str, head: int = 5, tail: int = 21
) -> DataFrame:
    """Return the first `head` and last `tail` quotes for each product."""
    return panel.get_head_and_tail(read_quotes(spark, data_dir), head, tail)


def log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's daily log returns on the shared weekday calendar."""
    return returns.compute_log_returns(read_weekday_quotes(spark, data_dir))


def shift_returns(spark: SparkSession, data_dir: str, periods: int = 1) -> DataFrame:
    """Lag log returns by `periods` dates on the shared calendar, or lead them if `periods` is negative."""
    return returns.compute_log_returns(read_weekday_quotes(spark, data_dir), periods)


def return_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build quote, log return, past return and future return features for each product and weekday."""
    return returns.build_return_features(read_weekday_quotes(spark, data_dir))


def simple_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily simple returns and cumulative compounded returns for each product."""
    return returns.compute_simple_returns(read_weekday_quotes(spark, data_dir))


def momentum_factor(
    spark: SparkSession,
    data_dir: str,
    lookbacks: Sequence[int] = returns.LOOKBACK_MONTHS,
    start: dt.date = RESEARCH_START,
) -> DataFrame:
    """Compute monthly momentum for each product and lookback period."""
    quotes = filter_time_range(
        read_weekday_quotes(spark, data_dir), start, column="quote_date"
    )
    return returns.compute_momentum_factor(quotes, lookbacks)


def total_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's return since inception using four methods as a cross-check."""
    return returns.compute_total_return(read_weekday_quotes(spark, data_dir))
