"""Queries on raw hourly tick files."""

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tickwright.jobs.bars import BarFolders, build_bars_from_csv_lines
from tickwright.jobs.tick_ingest import ingest_tick_lines
from tickwright.operators import catalogue
from tickwright.plans.defaults import FIRST_TICK_DAY, LAST_TICK_DAY, WATCHLIST
from tickwright.sources import ticks
from tickwright.sources.tables import read_table
from tickwright.sources.ticks import TickFileFilter
from tickwright.workspace import new_run_folder

FILE_REQUESTS = {
    "all": TickFileFilter(),
    "month": TickFileFilter("2021-05-"),
    "hour": TickFileFilter("2021-06-", hour=2),
}


def ingest_ticks(
    spark: SparkSession,
    data_dir: str,
    watchlist: str = WATCHLIST,
    first_day: dt.date = FIRST_TICK_DAY,
    last_day: dt.date = LAST_TICK_DAY,
    folder: str | None = None,
) -> DataFrame:
    """Ingest a watchlist's tick logs and return the tick store, skipping non-trading and already stored hours."""
    symbols = catalogue.get_watchlist_symbols(
        read_table(spark, data_dir, "fx_instruments"), watchlist
    )
    lines = read_table(spark, data_dir, "tick_lines")
    return ingest_tick_lines(
        lines, symbols, first_day, last_day, folder or new_run_folder(spark, "ticks")
    )


def scan_tick_logs(
    spark: SparkSession,
    data_dir: str,
    delimiter: str = ",",
    extension: str = ticks.LOG_EXTENSION,
    strict: bool = False,
) -> DataFrame:
    """Parse tick log lines into typed rows, flagging malformed lines."""
    return ticks.scan_tick_logs(
        read_table(spark, data_dir, "tick_lines"), delimiter, extension, strict
    )


def scan_tick_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored hourly tick CSV files into a single typed DataFrame."""
    return ticks.scan_tick_csv(read_table(spark, data_dir, "tick_lines")).drop("seq")


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union ticks from all log and CSV files without deduplicating, recording the source format in `delivery`."""
    return ticks.scan_all_ticks(read_table(spark, data_dir, "tick_lines"))


def select_tick_files(
    spark: SparkSession,
    data_dir: str,
    requests: Mapping[str, TickFileFilter] = FILE_REQUESTS,
) -> DataFrame:
    """List each symbol's bid and ask files that match the date prefix and hour filters in `requests`."""
    return ticks.select_tick_files(read_table(spark, data_dir, "tick_lines"), requests)


def tick_csv_to_bars(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Aggregate hourly tick CSV files into minute and hourly bars per symbol, write them as CSV and return the stored bars."""
    output_folders = BarFolders.below(folder or new_run_folder(spark, "bars"), "csv")
    lines, instruments = (
        read_table(spark, data_dir, name) for name in ("tick_lines", "fx_instruments")
    )
    return build_bars_from_csv_lines(lines, instruments, output_folders)
