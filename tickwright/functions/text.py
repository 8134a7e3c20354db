"""Strict parsing of delimited text. Spark's casts alone would accept padding, `NaN`, `1d` and hexadecimal."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    lit,
    raise_error,
    regexp_extract,
    when,
)

from tickwright.functions.numbers import finite
from tickwright.functions.times import from_epoch_millis

ASCII_WHITE_SPACE = " \t\n\v\f\r"
DECIMAL_NUMBER = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?"
ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
UTC_TIME = rf"({ISO_DATE} \d\d:\d\d:\d\d(?:\.\d{{6}})?)\+00:00"


def anchor_pattern(pattern: str) -> str:
    """Anchor a regex at both ends. Avoids `$`, which would allow a trailing newline."""
    return rf"\A(?:{pattern})\z"


def escape_regex(text: str) -> str:
    """Escape `text` so a regex matches it literally."""
    return "".join(char if char.isalnum() else f"\\{char}" for char in text)


def trim_line(line: Column) -> Column:
    """Strip leading and trailing ASCII whitespace."""
    return btrim(line, lit(ASCII_WHITE_SPACE))


def parse_number(text: Column, strict: bool = False) -> Column:
    """Parse a finite decimal such as `5`, `5.`, `-.5` or `5e3`. Invalid input returns null, or raises if `strict`."""
    number = when(
        text.rlike(anchor_pattern(DECIMAL_NUMBER)), finite(text.try_cast("double"))
    )
    if not strict:
        return number
    return coalesce(
        number, when(text.isNotNull(), raise_error(concat(lit("Not a number: "), text)))
    )


def parse_count(text: Column) -> Column:
    """Parse one to nine digits as an integer; null for invalid input."""
    return when(text.rlike(anchor_pattern(r"\d{1,9}")), text.try_cast("int"))


def parse_epoch_millis(text: Column) -> Column:
    """Parse 13-digit epoch milliseconds as a timestamp; null for invalid input."""
    return from_epoch_millis(
        when(text.rlike(anchor_pattern(r"\d{13}")), text.try_cast("long"))
    )


def parse_utc_time(text: Column) -> Column:
    """Parse a timestamp in `yyyy-MM-dd HH:mm:ss[.ffffff]+00:00` format; null for invalid input."""
    return regexp_extract(text, anchor_pattern(UTC_TIME), 1).try_cast("timestamp_ntz")
