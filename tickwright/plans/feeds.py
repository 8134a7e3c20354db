"""Queries on per-product files: the intraday quote archive and the analytics feeds."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickwright.jobs.feeds import load_feeds
from tickwright.operators import candles, execution
from tickwright.plans.defaults import AS_OF
from tickwright.sources.archive import DEFAULT_SUFFIX, scan_quote_archive
from tickwright.sources.feeds import scan_feed, split_nested_records
from tickwright.sources.lines import filter_by_folders
from tickwright.sources.tables import read_table
from tickwright.workspace import new_run_folder


def load_quote_archive(
    spark: SparkSession,
    data_dir: str,
    suffix: str = DEFAULT_SUFFIX,
    year: int | None = None,
    month: int | None = None,
) -> DataFrame:
    """Load intraday quotes for one risk suffix, optionally filtered to a single month."""
    return scan_quote_archive(
        _read_feed_lines(spark, data_dir), suffix, year, month
    ).drop("file_path", "line_id")


def quote_candles(
    spark: SparkSession,
    data_dir: str,
    resolutions: Sequence[str] = candles.RESOLUTIONS,
    start: str | None = None,
    end: str | None = None,
    span: str = "ALL",
    as_of: dt.date = AS_OF,
    tickers: Sequence[str] | None = None,
    suffix: str = DEFAULT_SUFFIX,
) -> DataFrame:
    """Build candles for all or selected products, between `start` and `end` if given, else over a trailing span."""
    lines = filter_by_folders(
        _read_feed_lines(spark, data_dir),
        None if tickers is None else map(str.upper, tickers),
    )
    quotes = candles.select_span(
        scan_quote_archive(lines, suffix), start, end, span, as_of
    )
    return candles.build_candles(
        quotes, resolutions, tie_breakers=["file_path", "line_id"]
    )


def load_analytics_feeds(
    spark: SparkSession,
    data_dir: str,
    feeds: Sequence[str] | None = None,
    tickers: Sequence[str] | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Write one typed table per analytics feed and return a summary of line counts per file."""
    return load_feeds(
        _read_feed_lines(spark, data_dir),
        folder or new_run_folder(spark, "feeds"),
        feeds,
        tickers,
    )


def parse_nested_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split feed lines of any schema into fields, keeping an unquoted list as a single field."""
    return split_nested_records(_read_feed_lines(spark, data_dir))


def relative_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's time series of volatility relative to EURUSD."""
    return execution.extract_relative_volatility(
        _read_feed(spark, data_dir, "AVG_LEVERAGE")
    )


def order_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return replicated orders with non-null volume, latency and investor divergence."""
    return execution.filter_complete_orders(
        _read_feed(spark, data_dir, "ORDER_DIVERGENCE")
    )


def execution_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median latency and divergence per product and instrument, each ranked in ascending order."""
    return execution.compute_execution_medians(
        _read_feed(spark, data_dir, "ORDER_DIVERGENCE")
    )


def approx_execution_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median latency and divergence per instrument over the orders of all products."""
    return execution.compute_approx_execution_medians(
        _read_feed(spark, data_dir, "ORDER_DIVERGENCE")
    )


def return_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's quotes before and after adjusting for average investor divergence."""
    return _read_feed(spark, data_dir, "RETURN_DIVERGENCE")


def monthly_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's time series of average and monthly investor divergence."""
    return _read_feed(spark, data_dir, "MONTHLY_DIVERGENCE")


def daily_fixed_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records of the daily profit impact of fixed divergence."""
    return _read_feed(spark, data_dir, "DAILY_FIXED_DIVERGENCE")


def daily_real_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records of the daily profit impact of real divergence."""
    return _read_feed(spark, data_dir, "DAILY_REAL_DIVERGENCE")


def daily_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the daily profit impacts of fixed and real divergence."""
    lines = _read_feed_lines(spark, data_dir)
    fixed = scan_feed(lines, "DAILY_FIXED_DIVERGENCE")
    real = scan_feed(lines, "DAILY_REAL_DIVERGENCE")
    return execution.join_fixed_and_real_divergence(fixed, real)


def _read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")


def _read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return scan_feed(_read_feed_lines(spark, data_dir), feed).drop("line_id")
