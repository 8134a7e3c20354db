"""Aggregate ticks into minute and hour bar tables."""

import datetime as dt
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from tickwright.functions.times import bucket_start
from tickwright.operators import audit
from tickwright.operators.bars import bars_and_gap_counts, roll_up, time_bars
from tickwright.operators.book import (
    SIDES,
    book_with_gaps,
    merge_bid_ask,
    with_mid_and_spread,
)
from tickwright.operators.rows import Symbols, select_symbols, union_by_name
from tickwright.reporting import log_problem_rows, write_report
from tickwright.sinks.bars import BAR_SCHEMA, BarStore
from tickwright.sources.ticks import scan_tick_csv
from tickwright.workspace import materialize, run_concurrent_writes, scratch_tables


@dataclass(frozen=True)
class BarFolders:
    """Locations, file format and schema of the minute and hour bar tables."""

    minute_folder: str
    hour_folder: str
    file_format: str = "parquet"
    schema: str = BAR_SCHEMA

    @classmethod
    def below(
        cls, folder: str, file_format: str = "parquet", schema: str = BAR_SCHEMA
    ) -> "BarFolders":
        """Create an instance that uses the `minute` and `hour` subfolders of `folder`."""
        return cls(f"{folder}/minute", f"{folder}/hour", file_format, schema)

    def append(self, bars_1m: DataFrame, **constants: object) -> None:
        """Append minute bars and their hourly rollups, skipping existing bars. `constants` become literal columns."""
        bars_1h = roll_up(bars_1m, "bar_size", {"1h": bucket_start(col("ts"), "1h")})
        literal_cols = {name: lit(value) for name, value in constants.items()}
        tables = zip((bars_1m, bars_1h), self._stores().values())
        run_concurrent_writes(
            bars_1m.sparkSession,
            [
                partial(store.append, bars.withColumns(literal_cols))
                for bars, store in tables
            ],
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the union of both bar tables with an added `bar_size` column."""
        bars = union_by_name(
            store.read(spark).withColumn("bar_size", lit(size))
            for size, store in self._stores().items()
        )
        return bars.select(
            "symbol", "bar_size", *bars.drop("symbol", "bar_size").columns
        )

    def _stores(self) -> dict[str, BarStore]:
        folders = {"1m": self.minute_folder, "1h": self.hour_folder}
        return {
            size: BarStore(folder, self.file_format, self.schema)
            for size, folder in folders.items()
        }


def minute_bars(ticks: DataFrame, instruments: DataFrame | None) -> DataFrame:
    """Build and materialize minute bars from separate bid and ask ticks."""
    return materialize(
        time_bars(with_mid_and_spread(merge_bid_ask(ticks), instruments), "1m")
    )


def build_bars(
    ticks: DataFrame,
    instruments: DataFrame | None,
    watchlist: Symbols | None,
    output: BarFolders,
    report_folder: str,
    month: str | None = None,
) -> DataFrame:
    """Merge and audit a watchlist's ticks, append to both bar tables and return all stored bars.

    `month` (`yyyy-MM`) limits the bars to one month; earlier ticks still supply its opening prices. The audit
    writes the `gaps` and `hourly_spread` reports.
    """
    start, end = _month_bounds(month) if month else (None, None)
    book = book_with_gaps(select_symbols(ticks, watchlist), start, end)
    bars_1m, gap_counts = bars_and_gap_counts(
        with_mid_and_spread(book, instruments), "1m"
    )

    audits = {
        "gaps": audit.gap_statistics(gap_counts),
        "hourly_spread": audit.hourly_spread(bars_1m),
    }
    # The reports are too small to saturate the cluster, so write them concurrently with the bars.
    report_writes = [
        partial(write_report, df, report_folder, name) for name, df in audits.items()
    ]
    run_concurrent_writes(
        ticks.sparkSession, [partial(output.append, bars_1m), *report_writes]
    )
    return output.read(ticks.sparkSession)


def build_bars_from_csv_lines(
    lines: DataFrame, instruments: DataFrame | None, output: BarFolders
) -> DataFrame:
    """Build bars from the lines of hourly tick CSV files, append to both bar tables and return all stored bars.

    Symbols missing the bid or ask side cannot form a book and are skipped with a warning.
    """
    with scratch_tables(lines.sparkSession) as stage:
        ticks = stage(scan_tick_csv(lines).drop("file_date", "file_hour"))
        sides = ticks.groupBy("symbol").agg(collect_set("side").alias("sides"))
        log_problem_rows(
            sides.filter(F.size("sides") < len(SIDES)),
            "symbols lack a side and get no bars",
            "symbol",
        )
        output.append(minute_bars(ticks, instruments))
    return output.read(lines.sparkSession)


def _month_bounds(month: str) -> tuple[dt.date, dt.date]:
    start = dt.date.fromisoformat(f"{month}-01")
    return start, (start + dt.timedelta(days=31)).replace(day=1)
