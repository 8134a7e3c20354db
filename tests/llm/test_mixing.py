"""Test source mixing: compare targets with a reference water-filling algorithm and check sampling guarantees."""

import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect,
    documents,
    random_text,
    split_words,
    with_clashing_columns,
)
from tickwright.llm.mixing import cyclic_weights, mix_sources, repeat_documents


def reference_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    targets, uncapped_sources = {}, set(sizes)
    while uncapped_sources:
        budget_per_weight = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped_sources
        )
        capped_sources = {
            source
            for source in uncapped_sources
            if budget_per_weight * weights[source] > max_epochs * sizes[source]
        }
        if not capped_sources:
            return targets | {
                source: budget_per_weight * weights[source]
                for source in uncapped_sources
            }
        targets |= {source: max_epochs * sizes[source] for source in capped_sources}
        uncapped_sources -= capped_sources
    return targets


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    counts = {"B": 4, "a": 600, "b": 60, "c": 130, "é": 15, None: 80}
    sources = [source for source, count in counts.items() for _ in range(count)]
    base_rows = [
        (doc_id, random_text(rng, rng.randint(1, 40)), source)
        for doc_id, source in enumerate(sources)
    ]
    return [
        *base_rows,
        base_rows[10],
        (5000, None, "void"),
        *[(None, text, "a") for text in EDGE_CASE_TEXTS],
    ]


def test_redistributes_excess_budget_and_samples_each_source_near_target(
    spark, rows, many_partitions
):
    docs = with_clashing_columns(documents(spark, rows))
    mixed_rows = collect(
        mix_sources(docs, cyclic_weights(docs, (5, 2, 1))), clashing=True
    )

    sizes, sampled_sizes = Counter(), Counter()
    for row in mixed_rows:
        assert row["size"] == len(split_words(row["text"]))
        sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["size"] * row["copies"]
    weights = {"B": 5, "a": 2, "b": 1, "c": 5, "void": 2, "é": 1, None: 5}
    targets = reference_targets(sizes, weights, sizes.total(), 3)
    assert len(mixed_rows) == len(rows)
    assert {source for source in sizes if targets[source] == 3 * sizes[source]} == {
        "B",
        "void",
        "é",
        None,
    }
    for row in mixed_rows:
        source = row["source"]
        assert (row["source_size"], row["target"]) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert abs(sampled_sizes[source] - targets[source]) <= 40
        assert (
            abs(row["copies"] - targets[source] / sizes[source]) < 1
            if row["size"]
            else row["copies"] == 0
        )


def test_sampling_depends_on_seed_but_not_partitioning(spark, rows):
    def count_sampled_ids(docs, seed):
        mixed_df = mix_sources(docs, {"a": 1}, 20_000, seed=seed)
        return Counter(row["doc_id"] for row in collect(repeat_documents(mixed_df)))

    docs = documents(spark, rows)
    baseline = count_sampled_ids(docs, 1)
    assert (
        baseline
        == count_sampled_ids(docs.repartition(7), 1)
        != count_sampled_ids(docs, 2)
    )
    assert {baseline[doc_id] for doc_id in range(11, 604)} == {1, 2}
    assert not any(baseline[doc_id] for doc_id in range(604, 889))


def test_max_epochs_caps_copies_despite_excess_budget(spark):
    docs = documents(spark, [(1, "a b", "x"), (2, "word " * 200_000, "y")])
    assert [
        row["copies"]
        for row in collect(mix_sources(docs, {"x": 1, "y": 9}, 1e9, max_epochs=2))
    ] == [2, 2]
