"""The intraday quote archive: `TICKER/quotes/yyyy-MM/TICKER.SUFFIX_yyyy-MM-dd.csv.gz`, lines `epoch_ms,quote`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, split

from tickwright.functions import text
from tickwright.operators.rows import all_not_null, with_columns_evaluated_once
from tickwright.reporting import report_problems
from tickwright.sources.lines import FileSelector, build_folder_globs
from tickwright.workspace import escape_glob

DEFAULT_SUFFIX = "4.1"
FIRST_ARCHIVE_YEAR = 2011


def is_archive_file(
    suffix: str, year: int | None = None, month: int | None = None
) -> Column:
    """Check whether `file_path` is an archive file with exactly this risk suffix and, if given, this year and month."""
    month_pattern = r"\d{4}-\d\d"
    if year is not None or month is not None:
        if (
            year is None
            or month is None
            or year < FIRST_ARCHIVE_YEAR
            or not 1 <= month <= 12
        ):
            raise ValueError(
                f"Give a year from {FIRST_ARCHIVE_YEAR} and a month from 1 to 12, or neither."
            )
        month_pattern = f"{year}-{month:02d}"
    name_pattern = rf"\1\.{text.escape_regex(suffix)}_\d{{4}}-\d\d-\d\d\.csv\.gz"
    return col("file_path").rlike(
        text.anchor_pattern(f"([^/]+)/quotes/{month_pattern}/{name_pattern}")
    )


def scan_quote_archive(
    lines: DataFrame,
    suffix: str = DEFAULT_SUFFIX,
    year: int | None = None,
    month: int | None = None,
) -> DataFrame:
    """Parse each valid quote line into a row with its `file_path` and `line_id`. Skip headers and malformed lines."""
    path_parts = split("file_path", "/")
    split_lines = lines.filter(is_archive_file(suffix, year, month)).withColumn(
        "fields", split(text.trim_line(col("line_text")), ",", 2)
    )
    parsed_columns = {
        "ts": text.parse_epoch_millis(get("fields", 0)),
        "quote": text.parse_number(get("fields", 1)),
    }
    return (
        with_columns_evaluated_once(split_lines, parsed_columns)
        .filter(all_not_null(parsed_columns))
        .select(
            get(path_parts, 0).alias("ticker"),
            get(path_parts, 2).alias("archive_month"),
            *parsed_columns,
            "file_path",
            "line_id",
        )
    )


def read_quote_archive(
    spark: SparkSession,
    root: str,
    report_folder: str,
    suffix: str = DEFAULT_SUFFIX,
    year: int | None = None,
    month: int | None = None,
    ticker: str | None = None,
) -> DataFrame:
    """Run `scan_quote_archive` over gzip files, listing only matching folders and opening only matching files.

    A corrupt file does not fail the read: quotes before the corruption are kept and it is reported in `damaged_files`.
    """
    file_filter = is_archive_file(suffix, year, month)
    month_glob = "/quotes/*" if year is None else f"/quotes/{year}-{month:02d}"
    folder_globs = build_folder_globs(
        None if ticker is None else [ticker.upper()], month_glob
    )
    files = FileSelector(root, folder_globs, f"*.{escape_glob(suffix)}_*.csv.gz")
    report_problems(
        files.damaged(spark).filter(file_filter),
        "archive files are damaged",
        report_folder,
        "damaged_files",
    )
    return scan_quote_archive(files.lines(spark, skip_damage=True), suffix, year, month)
