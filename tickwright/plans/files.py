"""Jobs that read raw downloaded files instead of the tables in a data directory."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickwright.jobs import bars, feeds, tick_ingest
from tickwright.sources import archive, ticks
from tickwright.sources.feeds import read_feed_lines
from tickwright.sources.lines import stream_lines
from tickwright.sources.tables import read_table
from tickwright.sources.ticks import TickFileFilter
from tickwright.streaming.tick_ingest import read_hour_status, start_tick_ingest
from tickwright.workspace import new_run_folder


def read_tick_log_files(
    spark: SparkSession,
    root: str,
    symbol: str | None = None,
    date_prefix: str = "",
    hour: int | None = None,
    delimiter: str = ",",
    extension: str = ticks.LOG_EXTENSION,
    strict: bool = False,
) -> DataFrame:
    """Parse the selected hourly tick logs into typed rows, flagging malformed lines."""
    lines = TickFileFilter(date_prefix, hour, symbol).logs(root, extension).lines(spark)
    return ticks.scan_tick_logs(lines, delimiter, extension, strict)


def read_tick_csv_files(
    spark: SparkSession,
    root: str,
    symbol: str | None = None,
    date_prefix: str = "",
    hour: int | None = None,
) -> DataFrame:
    """Read the selected hourly tick CSV files into one typed DataFrame."""
    return ticks.scan_tick_csv(
        TickFileFilter(date_prefix, hour, symbol).csv_files(root).lines(spark)
    ).drop("seq")


def ingest_tick_files(
    spark: SparkSession,
    root: str,
    first_day: dt.date,
    last_day: dt.date,
    folder: str,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Incrementally load hourly tick logs missing from the tick store in `folder` and return the store."""
    return tick_ingest.ingest_tick_files(
        spark, root, symbols, first_day, last_day, folder
    )


def follow_tick_files(
    spark: SparkSession, root: str, folder: str, every: str | None = None
) -> DataFrame:
    """Stream new tick logs into the store, once or at an interval; return bid/ask completeness per symbol and hour."""
    start_tick_ingest(
        stream_lines(spark, root, f"*{ticks.LOG_EXTENSION}"), folder, every
    ).awaitTermination()
    return read_hour_status(spark, folder)


def tick_csv_files_to_bars(
    spark: SparkSession,
    root: str,
    minute_folder: str,
    hour_folder: str,
    symbol: str | None = None,
    date_prefix: str = "",
    data_dir: str | None = None,
) -> DataFrame:
    """Aggregate hourly tick CSV files into CSV bars per symbol.

    Price precision comes from the instruments table in `data_dir`, if given.
    """
    lines = TickFileFilter(date_prefix, symbol=symbol).csv_files(root).lines(spark)
    instruments = read_table(spark, data_dir, "fx_instruments") if data_dir else None
    return bars.build_bars_from_csv_lines(
        lines, instruments, bars.BarFolders(minute_folder, hour_folder, "csv")
    )


def read_quote_archive_files(
    spark: SparkSession,
    root: str,
    suffix: str = archive.DEFAULT_SUFFIX,
    year: int | None = None,
    month: int | None = None,
    ticker: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Read intraday quotes for one risk suffix, optionally for a single month; report corrupt files in `folder`."""
    folder = folder or new_run_folder(spark, "reports")
    return archive.read_quote_archive(
        spark, root, folder, suffix, year, month, ticker
    ).drop("file_path", "line_id")


def load_feed_files(
    spark: SparkSession,
    root: str,
    folder: str,
    names: Sequence[str] | None = None,
    tickers: Sequence[str] | None = None,
) -> DataFrame:
    """Write one typed table per analytics feed from product folders and return a summary of line counts per file."""
    return feeds.load_feeds(
        read_feed_lines(spark, root, names, tickers), folder, names, tickers
    )
