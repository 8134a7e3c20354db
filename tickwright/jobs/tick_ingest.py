"""Load downloaded hourly tick logs into the tick store."""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, when

from tickwright.operators.rows import Symbols, select_symbols
from tickwright.reporting import log_problem_rows
from tickwright.sinks.append import AppendTable
from tickwright.sources.lines import (
    FileSelector,
    build_folder_globs,
    with_line_numbers,
    read_file_lines,
)
from tickwright.sources.ticks import (
    CSV_PATH,
    FILE_KEYS,
    FILE_SCHEMA,
    TICK_FIELDS,
    filter_trading_hour_logs,
    parse_ticks,
    with_file_keys,
)
from tickwright.workspace import materialize, scratch_tables

_HOUR_KEYS = ["symbol", "file_date", "file_hour"]


@dataclass(frozen=True)
class TickStore:
    """Tables of ticks (partitioned by symbol and date), rejected lines and fully loaded logs."""

    folder: str

    @property
    def ticks(self) -> AppendTable:
        schema = f"{FILE_SCHEMA}, line_no bigint, ts timestamp_ntz, price double, size double"
        return AppendTable(
            f"{self.folder}/ticks",
            schema,
            (*FILE_KEYS, "line_no"),
            ("symbol", "file_date"),
        )

    @property
    def rejected_lines(self) -> AppendTable:
        schema = "file_path string, line_no bigint, line_text string"
        return AppendTable(
            f"{self.folder}/rejected_lines", schema, ("file_path", "line_no")
        )

    @property
    def loaded_logs(self) -> AppendTable:
        return AppendTable(f"{self.folder}/loaded_logs", FILE_SCHEMA, FILE_KEYS)


def find_pending_logs(
    files: DataFrame,
    watchlist: Symbols | None,
    start_date: dt.date,
    end_date: dt.date,
    store: TickStore,
) -> DataFrame:
    """Return the logs in `files` that still need loading for a watchlist and an inclusive date range.

    Excludes non-trading hours, hours with both BID and ASK CSV files, and logs that are already fully loaded.
    """
    complete_csv_hours = (
        with_file_keys(files, CSV_PATH)
        .groupBy(*_HOUR_KEYS)
        .agg(
            (bool_or(col("side") == "BID") & bool_or(col("side") == "ASK")).alias(
                "is_complete"
            )
        )
        .filter("is_complete")
    )
    return (
        select_symbols(filter_trading_hour_logs(files), watchlist)
        .filter(col("file_date").between(start_date, end_date))
        .join(complete_csv_hours, _HOUR_KEYS, "left_anti")
        .join(store.loaded_logs.read(files.sparkSession), list(FILE_KEYS), "left_anti")
    )


def ingest_tick_files(
    spark: SparkSession,
    root: str,
    watchlist: Sequence[str] | None,
    start_date: dt.date,
    end_date: dt.date,
    store_folder: str,
) -> DataFrame:
    """Load pending gzip logs under `root` one day at a time and return all stored ticks. No other logs are opened."""
    store = TickStore(store_folder)
    files = FileSelector(root, build_folder_globs(watchlist)).paths(spark)
    pending = materialize(find_pending_logs(files, None, start_date, end_date, store))
    for (file_date,) in sorted(pending.select("file_date").distinct().collect()):
        paths = [
            path
            for (path,) in pending.filter(col("file_date") == file_date)
            .select("file_path")
            .collect()
        ]
        _store_ticks(
            filter_trading_hour_logs(
                with_line_numbers(read_file_lines(spark, root, paths))
            ),
            store,
        )
    return store.ticks.read(spark)


def ingest_tick_lines(
    lines: DataFrame,
    watchlist: Symbols | None,
    start_date: dt.date,
    end_date: dt.date,
    store_folder: str,
) -> DataFrame:
    """Load pending logs from a DataFrame of decompressed lines and return all stored ticks."""
    store = TickStore(store_folder)
    pending = find_pending_logs(
        lines.select("file_path").distinct(), watchlist, start_date, end_date, store
    )
    _store_ticks(
        with_line_numbers(lines.join(materialize(pending), "file_path")), store
    )
    return store.ticks.read(lines.sparkSession)


def _store_ticks(log_lines: DataFrame, store: TickStore) -> None:
    """Parse log lines and append the valid ticks and rejected lines to the store.

    Logs are marked as loaded last, so a restart rereads exactly those that may have been partially written.
    """
    with scratch_tables(log_lines.sparkSession) as persist:
        parsed = persist(
            parse_ticks(log_lines).withColumn(
                "line_text", when(~col("is_valid"), col("line_text"))
            )
        )
        ticks = parsed.filter("is_valid")
        rejected = parsed.filter(~col("is_valid"))
        store.ticks.append_new(ticks.select(*FILE_KEYS, "line_no", *TICK_FIELDS))
        if log_problem_rows(rejected, "log lines are not ticks", "file_path"):
            store.rejected_lines.append_new(
                rejected.select("file_path", "line_no", "line_text")
            )
        store.loaded_logs.append_new(ticks.select(*FILE_KEYS).distinct())
