"""Per-product analytics feeds: headerless files `TICKER/FEED` whose lines start with epoch milliseconds."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    length,
    lit,
    regexp_count,
    replace,
    size,
    split,
    substr,
    substring_index,
    when,
)

from tickwright.functions import json, text
from tickwright.sources.lines import FileSelector, build_folder_globs, with_line_numbers


class FieldSpec(NamedTuple):
    """The regex a field must match for its line to be a valid record, and the parser for its value."""

    pattern: str
    parse: Callable[[Column], Column]


_ANY_TEXT = "[^,]*+"
_TEXT = FieldSpec(_ANY_TEXT, lambda field: field)
_COUNT = FieldSpec(_ANY_TEXT, text.parse_count)
_NUMBER = FieldSpec(_ANY_TEXT, text.parse_number)
_NUMBER_LIST = FieldSpec(
    json.padded_pattern(json.array_pattern(json.NUMBER)),
    lambda field: from_json(field, "array<double>"),
)

# The fields that follow the timestamp in each feed.
FEEDS = {
    "AVG_LEVERAGE": {"periods": _COUNT, "relative_volatilities": _NUMBER_LIST},
    "ORDER_DIVERGENCE": {
        "instrument": _TEXT,
        "usd_volume": _NUMBER,
        "latency": _NUMBER,
        "divergence": _NUMBER,
    },
    "RETURN_DIVERGENCE": {"quote": _NUMBER, "quote_after_avg_divergence": _NUMBER},
    "MONTHLY_DIVERGENCE": {
        "average_divergence": _NUMBER,
        "monthly_divergence": _NUMBER,
    },
    "DAILY_FIXED_DIVERGENCE": {"profit_difference": _NUMBER},
    "DAILY_REAL_DIVERGENCE": {"profit_difference": _NUMBER},
}

_NESTED_LIST = json.array_pattern(f"{json.SCALAR}|{json.array_pattern(json.SCALAR)}")


def normalize_feed_names(feeds: Iterable[str] | None = None) -> list[str]:
    """Uppercase and validate the given feed names. Return all feeds by default."""
    names = list(FEEDS) if feeds is None else [feed.upper() for feed in feeds]
    if unknown := sorted(set(names) - set(FEEDS)):
        raise ValueError(
            f"Unknown feed {', '.join(unknown)}: the feeds are {', '.join(FEEDS)}."
        )
    return names


def is_feed_file(
    feeds: Iterable[str] | None = None, tickers: Iterable[str] | None = None
) -> Column:
    """Check whether `file_path` matches the given feeds and tickers. Both arguments are case-insensitive."""
    matches_feed = col("file_path").rlike(
        text.anchor_pattern(f"[^/]++/(?:{'|'.join(normalize_feed_names(feeds))})")
    )
    return (
        matches_feed
        if tickers is None
        else matches_feed
        & _ticker_from_path().isin([ticker.upper() for ticker in tickers])
    )


def read_feed_lines(
    spark: SparkSession,
    root: str,
    feeds: Iterable[str] | None = None,
    tickers: Iterable[str] | None = None,
) -> DataFrame:
    """Read the lines of the selected feed files in the product folders under `root`."""
    # Glob the feed files directly to avoid also listing each product's quote archive.
    file_globs = build_folder_globs(
        None if tickers is None else map(str.upper, tickers),
        f"/{{{','.join(normalize_feed_names(feeds))}}}",
    )
    return FileSelector(root, file_globs).lines(spark)


def scan_feed(lines: DataFrame, feed: str) -> DataFrame:
    """Parse each feed record into a typed row with its `line_id`. Invalid numbers become null; the record is kept."""
    (feed,) = normalize_feed_names([feed])
    field_specs = FEEDS[feed]
    line = text.trim_line(col("line_text"))
    return (
        lines.filter(
            col("file_path").endswith(f"/{feed}")
            & is_feed_file([feed])
            & _is_record(line, feed)
        )
        .withColumn("fields", split(line, ",", len(field_specs) + 1))
        .select(
            _ticker_from_path().alias("ticker"),
            text.parse_epoch_millis(get("fields", 0)).alias("ts"),
            *[
                field.parse(get("fields", index)).alias(name)
                for index, (name, field) in enumerate(field_specs.items(), 1)
            ],
            "line_id",
        )
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add `ticker`, `feed`, `outcome` (record, blank or rejected) and `ts` (records only) to feed file lines."""
    line, feed = col("line"), col("feed")
    outcome = when(line.isNull() | (line == ""), "blank")
    for name in FEEDS:
        outcome = outcome.when((feed == name) & _is_record(line, name), "record")
    record_time = when(
        col("outcome") == "record",
        text.parse_epoch_millis(substring_index(line, ",", 1)),
    )
    return (
        lines.withColumns(
            {
                "ticker": _ticker_from_path(),
                "feed": substring_index("file_path", "/", -1),
            }
        )
        .withColumn("line", text.trim_line(col("line_text")))
        .withColumn("outcome", outcome.otherwise("rejected"))
        .withColumn("ts", record_time)
        .drop("line")
    )


def split_nested_records(lines: DataFrame) -> DataFrame:
    """Split the lines of any feed on commas, keeping an unquoted list or list of lists as one field.

    The list spans the first `[` to the last `]`, with single quotes replaced by double quotes. `list_values` counts
    its scalars. If it is malformed or shares its field with other text, `fields` and `list_values` are null.
    """
    line, prefix, list_text, suffix = (
        col(name) for name in ("line", "before", "listed", "after")
    )
    list_length = length(line) - length(prefix) - length(suffix)
    is_valid_list = (
        prefix.rlike(r"(?:\A|,)\z")
        & suffix.rlike(r"\A(?:,|\z)")
        & list_text.rlike(text.anchor_pattern(_NESTED_LIST))
    )
    leading_fields = split(prefix, ",")
    trailing_fields = split(suffix, ",")
    fields_with_list = concat(
        F.slice(leading_fields, 1, size(leading_fields) - 1),
        array(list_text),
        F.slice(trailing_fields, 2, size(trailing_fields) - 1),
    )
    return (
        with_line_numbers(
            lines.filter(col("file_path").rlike(text.anchor_pattern("[^/]*+/[^/]*+")))
        )
        .withColumn("line", text.trim_line(col("line_text")))
        .filter(line != "")
        .withColumns(
            {
                "before": substring_index(line, "[", 1),
                "after": substring_index(line, "]", -1),
            }
        )
        .withColumn(
            "listed",
            replace(substr(line, length(prefix) + 1, list_length), lit("'"), lit('"')),
        )
        .withColumn("has_sound_list", is_valid_list)
        .select(
            "file_path",
            "line_no",
            when(~line.contains("["), split(line, ","))
            .when(col("has_sound_list"), fields_with_list)
            .alias("fields"),
            when(
                col("has_sound_list"), regexp_count(list_text, lit(json.SCALAR))
            ).alias("list_values"),
        )
    )


def _ticker_from_path() -> Column:
    return substring_index("file_path", "/", 1)


def _is_record(line: Column, feed: str) -> Column:
    return line.rlike(
        text.anchor_pattern(
            ",".join([r"\d{13}", *(field.pattern for field in FEEDS[feed].values())])
        )
    )
