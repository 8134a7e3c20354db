"""Readers for hourly tick files, one file per symbol, side and hour.

Downloaded logs are `SYM/SYM_SIDE_yyyy-MM-dd_HH.log.gz` with lines `epoch_ms,price,size`. Stored CSV files are
`SYM/SYM-SIDE-yyyy-MM-dd-H.csv` with a header and ISO timestamps. Symbol and side are always parsed from the path
because CSV headers say `ask` for both sides.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    collect_set,
    count,
    format_string,
    get,
    lit,
    octet_length,
    regexp_replace,
    size,
    split,
    struct,
    when,
)

from tickwright.functions import text
from tickwright.functions.market import is_market_open
from tickwright.functions.times import hour_start
from tickwright.operators.rows import (
    all_not_null,
    with_columns_evaluated_once,
    explode_matching_labels,
    union_by_name,
)
from tickwright.reporting import log
from tickwright.sources.lines import FileSelector, build_folder_globs, with_line_numbers
from tickwright.workspace import escape_glob, materialize

LOG_EXTENSION = ".log.gz"
FILE_KEYS = ("symbol", "side", "file_date", "file_hour")
FILE_SCHEMA = "symbol string, side string, file_date date, file_hour int"
TICK_FIELDS = ("ts", "price", "size")

# Log lines of at most this many bytes are transfer artifacts, not ticks.
SHORT_LINE_BYTES = 9

# Path patterns capture the symbol, side, date and hour, in that order.
CSV_PATH = text.anchor_pattern(
    rf"([^/]+)/\1-(BID|ASK)-({text.ISO_DATE})-(1?\d|2[0-3])\.csv"
)


def log_path_pattern(extension: str = LOG_EXTENSION) -> str:
    """Return the regex that matches a tick log path."""
    return text.anchor_pattern(
        rf"([^/]+)/\1_(BID|ASK)_({text.ISO_DATE})_([01]\d|2[0-3]){text.escape_regex(extension)}"
    )


def get_missing_log_files(missing_hours: DataFrame) -> DataFrame:
    """Return the `side` and `file_path` of each missing log, based on each hour's `has_bid` and `has_ask` flags."""
    hour = col("hour_start")
    path_parts = [
        "symbol",
        "symbol",
        "side",
        hour.cast("date").cast("string"),
        F.hour(hour),
    ]
    missing_sides = explode_matching_labels(
        missing_hours, "side", {"BID": ~col("has_bid"), "ASK": ~col("has_ask")}
    )
    path = format_string(f"%s/%s_%s_%s_%02d{LOG_EXTENSION}", *path_parts)
    return missing_sides.select("symbol", "side", hour, path.alias("file_path"))


def with_file_keys(df: DataFrame, *path_patterns: str) -> DataFrame:
    """Parse the `FILE_KEYS` from `file_path`, dropping rows whose path matches no pattern or has an invalid date."""
    path = col("file_path")
    path_parts = coalesce(
        *[
            when(
                path.rlike(pattern),
                split(regexp_replace(path, pattern, "$1/$2/$3/$4"), "/"),
            )
            for pattern in path_patterns
        ]
    )
    symbol, side, day, hour = (
        get("path_parts", index) for index in range(len(FILE_KEYS))
    )
    key_columns = dict(
        zip(FILE_KEYS, (symbol, side, day.try_cast("date"), hour.try_cast("int")))
    )
    keyed_df = with_columns_evaluated_once(
        df.withColumn("path_parts", path_parts), key_columns
    )
    return keyed_df.filter(col("file_date").isNotNull()).drop("path_parts")


def file_hour_start() -> Column:
    """Return the start of the hour that a file covers."""
    return hour_start(col("file_date"), col("file_hour"))


def filter_trading_hour_logs(df: DataFrame) -> DataFrame:
    """Keep rows from logs that cover a trading hour, and add their `FILE_KEYS`."""
    return with_file_keys(df, log_path_pattern()).filter(
        is_market_open(file_hour_start())
    )


def parse_ticks(
    lines: DataFrame,
    parse_time: Callable[[Column], Column] = text.parse_epoch_millis,
    delimiter: str = ",",
) -> DataFrame:
    """Add `is_valid` and the `TICK_FIELDS`, which are null unless the line is exactly a timestamp and two numbers."""
    fields = split(text.trim_line(col("line_text")), text.escape_regex(delimiter))
    parsers = dict(zip(TICK_FIELDS, (parse_time, text.parse_number, text.parse_number)))
    parsed = {
        name: parse(get("fields", index))
        for index, (name, parse) in enumerate(parsers.items())
    }
    is_valid = all_not_null(TICK_FIELDS) & (size("fields") == len(TICK_FIELDS))
    validated = {
        "is_valid": is_valid,
        **{name: when(is_valid, col(name)) for name in TICK_FIELDS},
    }
    return with_columns_evaluated_once(
        lines.withColumn("fields", fields).withColumns(parsed), validated
    ).drop("fields")


def scan_tick_logs(
    lines: DataFrame,
    delimiter: str = ",",
    extension: str = LOG_EXTENSION,
    strict: bool = False,
) -> DataFrame:
    """Parse each log line that is long enough to be a tick. With `strict`, an invalid line fails the job."""
    logs = with_file_keys(
        with_line_numbers(lines.filter(col("file_path").endswith(extension))),
        log_path_pattern(extension),
    )
    ticks = parse_ticks(
        logs.filter(octet_length("line_text") > SHORT_LINE_BYTES), delimiter=delimiter
    )
    if strict:
        error_message = format_string(
            "Invalid tick in %s, line %d", "file_path", "line_no"
        )
        ticks = ticks.filter(assert_true("is_valid", error_message).isNull())
    return ticks.select(
        "file_path", "line_no", "symbol", "side", "is_valid", *TICK_FIELDS
    )


def scan_tick_csv(lines: DataFrame) -> DataFrame:
    """Parse valid CSV lines into ticks, reading fields by position. `seq` orders the rows by file, then line."""
    csv_lines = with_file_keys(
        lines.filter(col("file_path").endswith(".csv")), CSV_PATH
    )
    ticks = parse_ticks(csv_lines, text.parse_utc_time).filter("is_valid")
    return ticks.select(
        *FILE_KEYS, *TICK_FIELDS, struct("file_path", "line_id").alias("seq")
    )


def scan_all_ticks(lines: DataFrame) -> DataFrame:
    """Union the valid ticks from logs and CSV files, keeping duplicates. `delivery` identifies the source format."""
    ticks_by_format = {
        "log": parse_ticks(with_file_keys(lines, log_path_pattern())).filter(
            "is_valid"
        ),
        "csv": scan_tick_csv(lines),
    }
    return union_by_name(
        df.select(lit(name).alias("delivery"), "symbol", "side", *TICK_FIELDS)
        for name, df in ticks_by_format.items()
    )


@dataclass(frozen=True)
class TickFileFilter:
    """A filter on tick files by ISO date prefix, hour and symbol, each of which is optional."""

    date_prefix: str = ""
    hour: int | None = None
    symbol: str | None = None

    def matches(self) -> Column:
        """Return a predicate on the `FILE_KEYS`. Hours compare as numbers, so 2 never matches 20 or part of a date."""
        condition = col("file_date").cast("string").startswith(self.date_prefix)
        if self.hour is not None:
            condition &= col("file_hour") == self.hour
        if self.symbol is not None:
            condition &= col("symbol") == self.symbol
        return condition

    def logs(self, root: str, extension: str = LOG_EXTENSION) -> FileSelector:
        """Return a selector for the matching logs under `root`."""
        hour_glob = "??" if self.hour is None else f"{self.hour:02d}"
        return self._files(
            root, f"*_{self._date_glob()}_{hour_glob}{escape_glob(extension)}"
        )

    def csv_files(self, root: str) -> FileSelector:
        """Return a selector for the matching CSV files under `root`."""
        return self._files(
            root,
            f"*-{{BID,ASK}}-{self._date_glob()}-{'*' if self.hour is None else self.hour}.csv",
        )

    def _date_glob(self) -> str:
        return escape_glob(self.date_prefix) + "????-??-??"[len(self.date_prefix) :]

    def _files(self, root: str, file_glob: str) -> FileSelector:
        return FileSelector(
            root,
            build_folder_globs(None if self.symbol is None else [self.symbol]),
            file_glob,
        )


def select_tick_files(
    lines: DataFrame, file_filters: Mapping[str, TickFileFilter]
) -> DataFrame:
    """Return the files that match each named filter, with their line counts. Warn if a filter matches no files."""
    files = with_file_keys(
        lines.groupBy("file_path").agg(count("*").alias("line_count")),
        log_path_pattern(),
        CSV_PATH,
    )
    conditions = {
        name: file_filter.matches() for name, file_filter in file_filters.items()
    }
    matched_files = materialize(explode_matching_labels(files, "request", conditions))
    matched_filter_names = matched_files.agg(collect_set("request")).first()[0]
    for name in sorted(set(file_filters) - set(matched_filter_names)):
        log.warning("No tick file for request %s: %s", name, file_filters[name])
    return matched_files.select("request", "file_path", *FILE_KEYS, "line_count")
