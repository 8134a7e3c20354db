"""Strict JSON helpers: regex validation and schema-based parsing.

On its own, `from_json` accepts `NaN` as a number, partially parses truncated documents and ignores trailing content.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    lit,
    md5,
    regexp_replace,
    schema_of_variant,
    try_variant_get,
    when,
)

# JSON grammar tokens (RFC 8259). Possessive quantifiers keep stack usage constant on long inputs.
WHITESPACE = r"[ \t\n\r]*+"
INTEGER = r"-?(?:0|[1-9]\d*+)"
NUMBER = rf"{INTEGER}(?:\.\d++)?(?:[eE][+-]?\d++)?"
STRING = r'"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
NUMBER_OR_NULL = rf"{NUMBER}|null"
SCALAR = rf"{STRING}|{NUMBER}|true|false|null"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def padded_pattern(pattern: str) -> str:
    """Wrap `pattern` in optional JSON whitespace."""
    return rf"{WHITESPACE}(?:{pattern}){WHITESPACE}"


def array_pattern(element: str) -> str:
    """Build a regex for a JSON array of zero or more items matching `element`."""
    return rf"\[(?:{padded_pattern(element)}(?:,{padded_pattern(element)})*+|{WHITESPACE})\]"


def tuple_pattern(*elements: str) -> str:
    """Build a regex for a fixed-length JSON array whose items match `elements` in order."""
    return rf"\[{','.join(padded_pattern(element) for element in elements)}\]"


def is_one_value(text: Column) -> Column:
    """Return whether the entire string is exactly one JSON value; false for null.

    The input is wrapped in an array with its own hash appended as a sentinel. Any trailing content either breaks the
    syntax or shifts the sentinel, and the input cannot forge the sentinel because it cannot contain its own hash.
    """
    sentinel = md5(text)
    values = from_json(
        concat(lit("["), text, lit(',"'), sentinel, lit('"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return coalesce(F.slice(values, 2, 2) == array(sentinel), lit(False))


def starts_with(text: Column, bracket: str) -> Column:
    """Return whether a JSON value starts with `bracket`: `{` for an object or `[` for an array."""
    return text.rlike(rf"\A{WHITESPACE}\{bracket}")


def parse(text: Column, schema: str) -> Column:
    """Parse JSON with `schema`. Missing or mistyped fields are null; duplicate keys use the last compatible value."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def has_array(text: Column, key: str) -> Column:
    """Return whether the value is an object whose last occurrence of `key` is an array.

    The field is also parsed as a string so that an earlier duplicate key cannot satisfy the check.
    """
    return parse(text, f"{key} array<string>")[key].isNotNull() & starts_with(
        parse(text, f"{key} string")[key], "["
    )


def parse_array_elements(text: Column, key: str | None = None) -> Column:
    """Return the elements of a top-level array, or the array under `key`, as strings; null if there is no such array.

    Elements can then be parsed individually, so a malformed one does not affect the rest. String elements that look
    like JSON are prefixed with an underscore.
    """
    escaped = regexp_replace(text, r'([\[,]\s*+")(?=\s*+[{\[\\])', "$1_")
    return (
        parse(escaped, "array<string>")
        if key is None
        else parse(escaped, f"{key} array<string>")[key]
    )


def as_number(value: Column, data_type: str) -> Column:
    """Cast a variant to `data_type`; null if it is non-numeric or out of range."""
    is_number = schema_of_variant(value).rlike("^(?:BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, try_variant_get(value, "$", data_type))
