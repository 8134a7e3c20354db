"""Removing lines that equal or nearly equal an earlier line, by a deletion-neighbourhood join in native expressions.

A *variant* of a line has a gap at which one character, or none, was deleted. Two lines are within one edit exactly if
they share a variant, and within k edits if they share one with k gaps. As the gap's place is part of the variant, all
holders of a variant are near each other, so each needs comparing only with the earliest and no pairs are formed.

A line has two variants per character, too many to shuffle for a whole corpus. So they are reached in three steps:
the gap is placed in a half of the line, then in a block of that half, then at a character. Each step hashes the text
outside the *region* that it chose. If no other line has that hash, no variant in the region can have a partner.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_size,
    ceil,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    inline,
    least,
    left,
    levenshtein,
    lit,
    log2,
    overlay,
    posexplode,
    reverse,
    sequence,
    shiftright,
    sqrt,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tickwright.llm.documents import (
    broadcast_if_small,
    document_key,
    fingerprint,
    has_word,
    bind_once,
    lines,
    with_lookup,
    remove_lines,
)
from tickwright.operators.skew import aggregate_for_skew_join
from tickwright.workspace import Materializer, materialize, scratch_tables

# Marks a gap within a line, which cannot hold this character itself.
_GAP_MARKER = "\n"


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_chars: int = 10
) -> DataFrame:
    """Remove from `text` each line within `max_edits` of an earlier line of any document; add `n_lines_removed`.

    An edit inserts, deletes or replaces one code point. Lines come in the order of `doc_id`, null first, and then of
    their place in the text; the earlier line counts even if it is removed itself. Lines under `min_chars`, which one
    edit would give another meaning, match only exactly. Each edit beyond the first multiplies the work by the length
    of a line.

    Blank lines stay, and null and empty texts pass unchanged. Rows that repeat both id and text are one document and
    get the same result; different texts under one id are ordered by their hash.
    """
    if max_edits < 0:
        raise ValueError(f"max_edits must not be negative, not {max_edits}.")
    texts = docs.select(document_key().alias("document"), "text")
    line = col("line")
    halves = when(
        (F.length(line) >= min_chars) & lit(max_edits > 0),
        _half_regions(line, max_edits)["key"],
    )

    with scratch_tables(docs.sparkSession) as keep:
        occurrences = keep(
            texts.select(
                "document", posexplode(lines(col("text"))).alias("line_no", "line")
            )
            .filter(has_word(line))
            .select(
                _line_position(),
                fingerprint(line).alias("content"),
                halves.alias("halves"),
            )
        )
        first, halves = F.min("place").alias("first"), F.first("halves").alias("halves")
        distinct = keep(
            occurrences.groupBy("content").agg(
                first, halves, count("*").alias("copies")
            )
        )
        repeated = occurrences.join(distinct.filter(col("copies") > 1), "content")
        exact = repeated.filter(col("place") != col("first")).select("place")
        removed = exact.union(
            _find_near_duplicate_lines(texts, distinct, max_edits, keep)
        )
        removals = materialize(_group_line_numbers_by_document(removed))

    def columns(removal: Column) -> dict[str, Column]:
        return {
            "text": remove_lines(col("text"), removal["line_nos"]),
            "n_lines_removed": zeroifnull(array_size(removal["line_nos"])).cast("long"),
        }

    return with_lookup(docs, document_key(), removals, columns)


def _find_near_duplicate_lines(
    texts: DataFrame, distinct: DataFrame, max_edits: int, keep: Materializer
) -> DataFrame:
    """The first `place` of each distinct line that is near, but not equal to, an earlier one."""
    halves = distinct.select(
        col("first").alias("place"), explode("halves").alias("key")
    )
    shared_halves = keep(_filter_shared_regions(halves))
    suspects = keep(
        _lookup_lines(texts, keep(_group_line_numbers_by_document(shared_halves)))
    )

    regions = suspects.select("place", inline(_half_regions(col("line"), max_edits)))
    regions = regions.join(shared_halves, ["place", "key"], "left_semi")
    blocks = keep(
        _refine_regions(
            regions, ceil(sqrt(F.length("inside") - col("deleted") + 1)).cast("int")
        )
    )
    variants = keep(
        _refine_regions(_filter_shared_regions(blocks), lit(1)).select("key", "place")
    )

    earliest = aggregate_for_skew_join(
        variants, ["key"], F.min("place").alias("earlier"), count("*").alias("holders")
    )
    candidates = variants.join(earliest.filter(col("holders") > 1), "key").filter(
        col("earlier") < col("place")
    )
    return (
        candidates.select("place", "earlier")
        .distinct()
        .join(suspects.toDF("earlier", "earlier_line"), "earlier")
        .join(suspects, "place")
        .filter(_is_within_edit_distance(col("line"), col("earlier_line"), max_edits))
        .select("place")
    )


def _line_position() -> Column:
    return struct("document", "line_no").alias("place")


def _group_line_numbers_by_document(places: DataFrame) -> DataFrame:
    return places.groupBy("place.document").agg(
        collect_set("place.line_no").alias("line_nos")
    )


def _lookup_lines(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Each wanted `place` once, with its `line`."""

    def chosen(parts: Column) -> Column:
        return transform(
            "line_nos",
            lambda number: struct(number.alias("line_no"), parts[number].alias("line")),
        )

    holders = texts.join(broadcast_if_small(wanted), "document")
    found = holders.select("document", inline(bind_once(lines(col("text")), chosen)))
    return found.select(_line_position(), "line").distinct()


def _filter_shared_regions(regions: DataFrame) -> DataFrame:
    counts = aggregate_for_skew_join(regions, ["key"], count("*").alias("holders"))
    return regions.join(counts.filter(col("holders") > 1), "key", "left_semi")


def _half_regions(line: Column, n_gaps: int) -> Column:
    """The regions that place a line's last gap in either half; the gaps before the last are written out."""
    stems = array(line)
    for _ in range(n_gaps - 1):
        stems = array_distinct(flatten(transform(stems, _single_gap_variants)))

    def halves_of(stem: Column) -> Column:
        def split(deleted: int, length: Column) -> Column:
            return _split_region(
                lit(0).cast("long"),
                stem,
                lit(deleted),
                length,
                shiftright(length - deleted, 1) + 1,
            )

        return bind_once(
            F.length(stem), lambda length: concat(split(0, length), split(1, length))
        )

    return flatten(transform(stems, halves_of))


def _single_gap_variants(line: Column) -> Column:
    def at(position: Column) -> Column:
        return array(
            *[overlay(line, lit(_GAP_MARKER), position, deleted) for deleted in (0, 1)]
        )

    return flatten(transform(sequence(lit(1), F.length(line) + 1), at))


def _refine_regions(regions: DataFrame, width: Column) -> DataFrame:
    sized = regions.withColumns({"length": F.length("inside"), "width": width})
    return sized.select(
        "place",
        inline(
            _split_region(*map(col, ("key", "inside", "deleted", "length", "width")))
        ),
    )


def _split_region(
    key: Column, inside: Column, deleted: Column, length: Column, width: Column
) -> Column:
    """Cut a region into parts of `width` places for the gap. With a width of 1, a part's key is that of a variant."""
    last_place = length - deleted

    def part(start: Column) -> Column:
        stop = least(start + width - 1, last_place) + deleted
        outside = xxhash64(
            key,
            last_place,
            start,
            substr(inside, lit(1), start),
            substr(inside, stop + 1),
        )
        narrower = substr(inside, start + 1, stop - start)
        return struct(
            outside.alias("key"), narrower.alias("inside"), deleted.alias("deleted")
        )

    return transform(sequence(lit(0), last_place, width), part)


def _is_within_edit_distance(line: Column, other: Column, max_edits: int) -> Column:
    """The edit distance test. Equal ends are cut off first, as `levenshtein` is quadratic in what it is given."""

    def reversed_rests(pair: Column) -> Column:
        def longer(known: Column, step: Column) -> Column:
            agree = left(pair[0], known + step) == left(pair[1], known + step)
            return when(agree, known + step).otherwise(known)

        bits = sequence(log2(F.length(pair[0]) + 1).cast("int"), lit(0), lit(-1))
        common = aggregate(
            bits, lit(0), lambda known, bit: longer(known, F.pow(2, bit).cast("int"))
        )
        return bind_once(
            common,
            lambda length: transform(
                pair, lambda text: reverse(substr(text, length + 1))
            ),
        )

    middles = bind_once(bind_once(array(line, other), reversed_rests), reversed_rests)
    return bind_once(middles, lambda pair: levenshtein(pair[0], pair[1])) <= max_edits
