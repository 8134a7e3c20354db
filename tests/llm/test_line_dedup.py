"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
from functools import cache

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect,
    documents,
    random_text,
    split_words,
    with_clashing_columns,
)
from tickwright.llm.line_dedup import remove_repeated_lines


@cache
def is_within(a: str, b: str, edits: int) -> bool:
    if not (a and b and edits):
        return a == b or not (a and b) and len(a + b) <= edits
    if a[0] == b[0]:
        return is_within(a[1:], b[1:], edits)
    return any(
        is_within(*suffixes, edits - 1)
        for suffixes in ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    )


def brute_force_line_dedup(
    texts: list[str | None], max_edits: int, min_chars: int
) -> list[str | None]:
    seen_lines, results = [], []
    for text in texts:
        retained_lines = []
        for line in (text or "").split("\n"):
            edit_limits = (
                max_edits if min(len(line), len(seen_line)) >= min_chars else 0
                for seen_line in seen_lines
            )
            if not (
                split_words(line)
                and any(
                    is_within(line, *candidate)
                    for candidate in zip(seen_lines, edit_limits)
                )
            ):
                retained_lines.append(line)
            seen_lines += [line] * bool(split_words(line))
        results.append(text and "\n".join(retained_lines))
    return results


@pytest.mark.parametrize(("max_edits", "min_chars"), [(0, 10), (1, 10), (1, 1), (2, 4)])
def test_line_dedup_matches_brute_force(spark, max_edits, min_chars, many_partitions):
    rng = random.Random(10)
    base_lines = [
        "".join(rng.choices("ab é🙂", k=rng.randint(1, 30))) for _ in range(45)
    ]

    def make_variant() -> str:
        line = rng.choice(base_lines)
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(line))
            line = (
                line[:pos]
                + rng.choice(["", "a", "z", "漢"])
                + line[pos + rng.randint(0, 1) :]
            )
        return line

    texts = [
        "\n".join(make_variant() for _ in range(6)) for _ in range(60)
    ] + EDGE_CASE_TEXTS * 2
    deduplicated_df = remove_repeated_lines(
        with_clashing_columns(documents(spark, enumerate(texts))), max_edits, min_chars
    )
    assert [
        row["text"] for row in collect(deduplicated_df, clashing=True)
    ] == brute_force_line_dedup(texts, max_edits, min_chars)


def test_handles_long_texts_and_duplicate_or_null_ids(spark):
    long_text = random_text(random.Random(11), 30_000)
    two_edit_variant = f"?{long_text[1:-1]}?"
    rows = [
        (1, long_text),
        (1, long_text),
        (2, f"{long_text[:90_000]}!{long_text[90_000:]}"),
        (3, two_edit_variant),
        (4, "menu\n" * 50_000),
    ]
    deduplicated_rows = collect(
        remove_repeated_lines(documents(spark, [*rows, (None, "menu")]))
    )
    expected = [
        ("menu", 0),
        (long_text, 0),
        (long_text, 0),
        ("", 1),
        (two_edit_variant, 0),
        ("", 50_000),
    ]
    assert [
        (row["text"], row["n_lines_removed"]) for row in deduplicated_rows
    ] == expected
