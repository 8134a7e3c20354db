"""Quality rules, all in native expressions: counts within a text, and lines that recur across a host's documents."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tickwright.llm.documents import (
    document_key,
    has_word,
    bind_once,
    lines,
    normalize_whitespace,
    with_derived_columns,
    with_lookup,
    remove_lines,
    split_into_words,
)
from tickwright.workspace import materialize, scratch_tables

_SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class BoilerplateThresholds:
    """When a line is boilerplate, and when a document has too little left without its boilerplate.

    A host's limit is `max_share` of its documents, but at least `always_allowed` and at most `never_above`.
    """

    max_share: float = 0.005
    always_allowed: int = 4
    never_above: int = 1000
    min_chars_left: int = 40
    min_share_left: float = 0.25


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    limits: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """`with_text_statistics` and `remove_frequent_lines` together. A document is `kept` if it fails neither."""
    judged = remove_frequent_lines(with_text_statistics(docs), host, limits)
    return judged.withColumn("kept", ~col("base_failed") & ~col("depleted"))


def remove_frequent_lines(
    docs: DataFrame,
    host: str = "source",
    limits: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """Remove from `text` the lines that too many documents of its host hold.

    Adds `n_chars_before`, `n_lines_removed` and whether the document is `depleted` by the limits.

    Lines are compared in lower case, with each number as 0 and single spaces between words. Blank lines stay. Copies
    and repeated rows count as one document, so being copied does not turn a text into boilerplate. Null is a host like
    any other. Only a document that lost a line can be depleted, so null and empty texts pass unchanged.
    """
    key = document_key(host)
    normalised = array_join(
        split_into_words(regexp_replace(lower("line"), "[0-9]+", "0")), " "
    )
    with scratch_tables(docs.sparkSession) as keep:
        held = keep(
            docs.select(key.alias("document"), xxhash64(host).alias("host"), "text")
            .select(
                "document",
                "host",
                posexplode(lines(col("text"))).alias("line_no", "line"),
            )
            .filter(has_word(col("line")))
            .withColumns({"n_chars": length("line"), "line": xxhash64(normalised)})
        )
        removed = collect_set(struct("line_no", "n_chars")).alias("lines")
        boilerplate = held.join(
            _find_frequent_lines(held, limits), ["line", "host"], "left_semi"
        )
        removals = materialize(boilerplate.groupBy("document").agg(removed))

    def columns(removal: Column) -> dict[str, Column]:
        lost = aggregate(
            removal["lines"], lit(0), lambda total, line: total + line["n_chars"] + 1
        )
        before = col("n_chars_before")
        too_little = before - lost < greatest(
            lit(limits.min_chars_left), limits.min_share_left * before
        )
        return {
            "text": remove_lines(col("text"), removal["lines"]["line_no"]),
            "n_lines_removed": zeroifnull(array_size(removal["lines"])).cast("long"),
            "depleted": coalesce(too_little, lit(False)),
        }

    return with_lookup(
        docs.withColumn("n_chars_before", length("text")), key, removals, columns
    )


def with_text_statistics(
    docs: DataFrame,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    window_words: int = 5,
) -> DataFrame:
    """Add counts within each text, all 0 for null, and `base_failed`: too few words, or too many repeated ones.

    The counts are `n_words`, `word_chars` (code points in words), `n_symbols` (markup characters), `n_dup_lines`
    (lines with a word that equal an earlier line) and `n_repeat_words` (words in windows that occur more than once).
    """
    text = coalesce("text", lit(""))

    def word_counts(all_words: Column) -> Column:
        n_words = size(all_words).cast("long")

        def judged(repeated: Column) -> Column:
            failed = (n_words < min_words) | (
                100 * repeated > max_repeat_percent * n_words
            )
            return struct(
                n_words.alias("all"), repeated.alias("repeated"), failed.alias("failed")
            )

        return bind_once(
            _count_repeated_words(all_words, window_words).cast("long"), judged
        )

    def columns(counts: Column) -> dict[str, Column]:
        return {
            "n_words": counts["all"],
            "word_chars": length(replace(normalize_whitespace(text), lit(" "))).cast(
                "long"
            ),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)).cast("long"),
            "n_dup_lines": bind_once(
                F.filter(lines(text), has_word), _count_duplicates
            ).cast("long"),
            "n_repeat_words": counts["repeated"],
            "base_failed": counts["failed"],
        }

    return with_derived_columns(
        docs, bind_once(split_into_words(text), word_counts), columns
    )


def _find_frequent_lines(held: DataFrame, limits: BoilerplateThresholds) -> DataFrame:
    n_documents = count_distinct("document.text_hash")
    limit = least(limits.max_share * n_documents, lit(limits.never_above))
    counts = held.groupBy("line", "host").agg(n_documents.alias("n_documents"))
    return (
        counts.filter(col("n_documents") > limits.always_allowed)
        .join(held.groupBy("host").agg(limit.alias("limit")), "host")
        .filter(col("n_documents") > col("limit"))
    )


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_repeated_words(all_words: Column, width: int) -> Column:
    """How many words lie in a window that occurs twice. Sorting finds them, so a long text costs n log n."""

    def starts_of_repeats(ordered: Column) -> Column:
        def has_twin(window: Column, place: Column) -> Column:
            return window["words"].isin(
                get(ordered, place - 1)["words"], get(ordered, place + 1)["words"]
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        reaches = transform(
            starts,
            lambda start, place: least(lit(width), get(starts, place + 1) - start),
        )
        return aggregate(reaches, lit(0), lambda total, reach: total + reach)

    def count(windows: Column) -> Column:
        placed = transform(
            windows,
            lambda window, start: struct(window.alias("words"), start.alias("start")),
        )
        return when(
            _count_duplicates(windows) > 0,
            bind_once(bind_once(sort_array(placed), starts_of_repeats), covered),
        )

    starts = sequence(lit(1), size(all_words) - width + 1)
    windows = transform(
        starts, lambda start: concat_ws(" ", F.slice(all_words, start, width))
    )
    return zeroifnull(when(size(all_words) > width, bind_once(windows, count)))
