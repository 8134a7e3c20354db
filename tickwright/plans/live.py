"""Streaming queries that process all available input and return the persisted results.

Rerunning a query with the same `folder` processes only the files added since the previous run.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickwright.operators import catalogue
from tickwright.plans.defaults import FOLLOWED_PRODUCTS
from tickwright.sources.tables import read_table, stream_table
from tickwright.streaming import quote_bars, quotes, tick_bars, tick_ingest
from tickwright.workspace import new_run_folder


def stream_quotes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Parse and store live quotes for all active products, and return the quote log."""
    folder = folder or new_run_folder(spark, "live-quotes")
    active_products = catalogue.filter_products_by_status(
        read_table(spark, data_dir, "products"), [catalogue.ACTIVE]
    )
    quotes.start_quote_log(
        _stream_quote_messages(spark, data_dir), active_products, folder
    ).awaitTermination()
    return quotes.read_quote_log(spark, folder)


def stream_quote_panel(
    spark: SparkSession,
    data_dir: str,
    symbols: Sequence[str] = FOLLOWED_PRODUCTS,
    folder: str | None = None,
) -> DataFrame:
    """Return the latest quote for every subscribed product as of each message."""
    folder = folder or new_run_folder(spark, "live-panel")
    quotes.start_quote_log(
        _stream_quote_messages(spark, data_dir), symbols, folder
    ).awaitTermination()
    return quotes.build_quote_panel(quotes.read_quote_log(spark, folder), symbols)


def stream_quote_board(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the latest quote for each product in the feed."""
    folder = folder or new_run_folder(spark, "live-board")
    quotes.start_latest_quotes(
        _stream_quote_messages(spark, data_dir), folder
    ).awaitTermination()
    return quotes.latest_quotes_table(folder).read(spark)


def stream_recent_ticks(
    spark: SparkSession,
    data_dir: str,
    length: int = quotes.DEFAULT_TICK_BUFFER_SIZE,
    folder: str | None = None,
) -> DataFrame:
    """Return the latest `length` live quotes per product, with their minimum and maximum."""
    folder = folder or new_run_folder(spark, "recent-ticks")
    quotes.start_recent_ticks(
        _stream_quote_messages(spark, data_dir), folder, length
    ).awaitTermination()
    return quotes.read_recent_ticks(spark, folder)


def stream_quote_bars(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Aggregate live quotes into minute bars, dropping messages that arrive more than ten minutes late."""
    folder = folder or new_run_folder(spark, "quote-bars")
    quote_bars.start_quote_bars(
        _stream_quote_messages(spark, data_dir), folder
    ).awaitTermination()
    return quote_bars.read_quote_bars(spark, folder)


def stream_tick_bars(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally aggregate FX ticks into hourly bars, updating existing bars when late ticks arrive."""
    folder = folder or new_run_folder(spark, "tick-bars")
    ticks = stream_table(spark, data_dir, "fx_ticks")
    instruments = read_table(spark, data_dir, "fx_instruments")
    tick_bars.start_tick_bars(ticks, instruments, folder).awaitTermination()
    return tick_bars.read_tick_bars(spark, folder)


def stream_tick_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest tick logs incrementally and return whether each symbol and hour has both bid and ask ticks."""
    folder = folder or new_run_folder(spark, "live-ticks")
    tick_ingest.start_tick_ingest(
        stream_table(spark, data_dir, "tick_lines"), folder
    ).awaitTermination()
    return tick_ingest.read_hour_status(spark, folder)


def _stream_quote_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "quote_messages")
