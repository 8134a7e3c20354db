"""Test per-host boilerplate removal and compare text statistics with a pure-Python reference."""

import random
from collections import Counter

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect,
    documents,
    random_text,
    split_words,
    with_clashing_columns,
)
from tickwright.llm.quality import (
    BoilerplateThresholds,
    apply_quality_rules,
    remove_frequent_lines,
    with_text_statistics,
)


def reference_text_statistics(text: str | None) -> dict:
    words = split_words(text)
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    non_blank_lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(non_blank_lines) - len(set(non_blank_lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 10 or 100 * n_repeat_words > 20 * len(words),
    }


def test_text_statistics_match_reference(spark):
    rng = random.Random(7)
    noisy_texts = [
        "".join(rng.choices(["a ", "b ", "#\n", "\t", "é<\r\n"], k=rng.randint(1, 90)))
        for _ in range(150)
    ]
    threshold_text = f"a b c d e {random_text(rng, 40)} a b c d e"
    texts = [
        *EDGE_CASE_TEXTS,
        *noisy_texts,
        "x " * 5,
        "x " * 6,
        threshold_text,
        random_text(rng, 100_000) + " la" * 100_000,
    ]
    stats_df = with_text_statistics(
        with_clashing_columns(documents(spark, enumerate(texts)))
    )
    for row, text in zip(collect(stats_df, clashing=True), texts, strict=True):
        assert row.items() >= reference_text_statistics(text).items()


def test_removes_boilerplate_per_host_and_rejects_depleted_documents(
    spark, many_partitions
):
    rng = random.Random(8)
    banner = (
        "We use {} cookies to make this site work, and we ask you to accept all of them"
    )
    bodies = [random_text(rng, 30) for _ in range(6)]
    same_host_rows = [(i, f"{banner.format(i)}\n\n{bodies[i]}", None) for i in range(4)]
    depleted_row = (4, f"  {banner.format(77).upper()}\r\nshort", None)
    other_host_row = (5, f"{banner.format(1)}\n{bodies[4]}", "blog")
    duplicate_rows = [(10 + i, bodies[5], "blog") for i in range(20)]
    rows = [
        *same_host_rows,
        same_host_rows[3],
        depleted_row,
        other_host_row,
        *duplicate_rows,
        (None, None, None),
        (40, "", None),
    ]

    result_rows = collect(
        apply_quality_rules(with_clashing_columns(documents(spark, rows))),
        clashing=True,
    )
    assert [
        (row["text"], row["n_lines_removed"], row["depleted"], row["kept"])
        for row in result_rows
    ] == [
        (None, 0, False, False),
        *[(f"\n{bodies[i]}", 1, False, True) for i in (0, 1, 2, 3, 3)],
        ("short", 1, True, False),
        (other_host_row[1], 0, False, True),
        *[(bodies[5], 0, False, True)] * 20,
        ("", 0, False, False),
    ]


def test_boilerplate_threshold_scales_with_host_size_up_to_cap(spark):
    rng = random.Random(9)

    def make_host_rows(host: str, n_docs: int, n_with_footer: int) -> list[tuple]:
        return [
            (None, random_text(rng, 20) + "\nfooter" * (i < n_with_footer), host)
            for i in range(n_docs)
        ]

    rows = (
        make_host_rows("at", 100, 10)
        + make_host_rows("above", 100, 11)
        + make_host_rows("huge", 400, 21)
    )
    removed_by_host = Counter()
    for row in collect(
        remove_frequent_lines(
            documents(spark, rows),
            limits=BoilerplateThresholds(max_share=0.1, never_above=20),
        )
    ):
        removed_by_host[row["source"]] += row["n_lines_removed"]
    assert removed_by_host == {"at": 0, "above": 11, "huge": 21}
