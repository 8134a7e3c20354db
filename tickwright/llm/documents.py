"""Native Spark text expressions and helpers for joining results back to documents."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    lit,
    md5,
    octet_length,
    replace,
    sequence,
    size,
    split,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

# Words are delimited by spaces and by these characters.
_CONTROL_SPACES = "\t\n\x0b\x0c\r"
# Limits for broadcasting a table to avoid shuffling text: row count and JSON-serialized size in bytes.
_MAX_BROADCAST_ROWS = 500_000
_MAX_BROADCAST_BYTES = 64 << 20

NewColumns = Callable[[Column], Mapping[str, Column]]


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` references it for every array element."""
    return transform(array(value), func)[0]


def normalize_whitespace(text: Column) -> Column:
    """Replace each whitespace character with a space. Null becomes an empty string."""
    non_null_text = coalesce(text, lit(""))
    return reduce(
        lambda acc, char: replace(acc, lit(char), lit(" ")),
        _CONTROL_SPACES,
        non_null_text,
    )


def split_into_words(text: Column) -> Column:
    """Split text into words. Null becomes an empty array."""
    return array_remove(split(normalize_whitespace(text), " "), "")


def has_word(text: Column) -> Column:
    """Return whether the text contains a non-whitespace character, or false if it is null."""
    return coalesce(text.rlike(r"[^\x20\x09-\x0D]"), lit(False))


def lines(text: Column) -> Column:
    """Split text on line feeds."""
    return split(text, "\n")


def remove_lines(text: Column, line_nos: Column) -> Column:
    """Remove the lines at the given zero-based line numbers. If `line_nos` is null, the text is unchanged."""

    def join_remaining_lines(text_lines: Column) -> Column:
        remaining_line_nos = array_except(
            sequence(lit(0), size(text_lines) - 1), line_nos
        )
        return array_join(
            transform(remaining_line_nos, lambda line_no: text_lines[line_no]), "\n"
        )

    return when(line_nos.isNull(), text).otherwise(
        bind_once(lines(text), join_remaining_lines)
    )


def fingerprint(text: Column) -> Column:
    """Return a 128-bit hash to shuffle in place of the text; 64 bits would collide among the lines of a web crawl."""
    return unhex(md5(text))


def document_key(*other_columns: str) -> Column:
    """Return a key that identifies documents even with null or duplicate ids. It sorts by id, nulls first."""
    return struct("doc_id", xxhash64("text", *other_columns).alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_derived_columns(
    df: DataFrame, value: Column, derive_columns: NewColumns
) -> DataFrame:
    """Add columns derived from a single expensive expression."""
    temp_col = unique_column_name(df, "value")
    return (
        df.withColumn(temp_col, value)
        .withColumns(dict(derive_columns(col(temp_col))))
        .drop(temp_col)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is within the limits; larger ones use a shuffle join.

    Spark's auto-broadcast threshold ignores that the other side holds full texts, which are expensive to shuffle.
    """
    n_bytes = zeroifnull(F.sum(octet_length(to_json(struct("*")))))
    is_small = (
        df.count() <= _MAX_BROADCAST_ROWS
        and df.agg(n_bytes).first()[0] <= _MAX_BROADCAST_BYTES
    )
    return broadcast(df) if is_small else df


def with_lookup(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, derive_columns: NewColumns
) -> DataFrame:
    """Left join `lookup_df` and add columns derived from the matching row, which is null if there is no match.

    `join_key` is matched against the first column of `lookup_df`, which must be materialized. If it is too large to
    broadcast, Spark splits the rows of a skewed key across several tasks.
    """
    key_col = unique_column_name(df, "wanted")
    match_col = unique_column_name(df, "found")
    matches = broadcast_if_small(lookup_df).select(
        lookup_df[0].alias(key_col), struct("*").alias(match_col)
    )
    joined = df.withColumn(key_col, join_key).join(matches, key_col, "left")
    return joined.withColumns(dict(derive_columns(col(match_col)))).drop(
        key_col, match_col
    )
