"""Test the Jaccard join and connected components against brute-force implementations."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect,
    documents,
    replace_random_words,
    reference_connected_components,
    random_text,
    split_words,
    with_clashing_columns,
)
from tickwright.llm.components import connected_components
from tickwright.llm.jaccard import (
    JaccardJoinConfig,
    choose_banding,
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from tickwright.operators.rows import create_local_dataframe


def brute_force_similar_pairs(texts: list[str | None]) -> dict[tuple[int, int], float]:
    words_by_doc = {
        doc_id: words
        for doc_id, text in enumerate(texts)
        if (words := split_words(text))
    }
    shingles = {
        doc_id: {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))}
        for doc_id, w in words_by_doc.items()
    }
    overlaps = {
        (a, b): len(shingles[a] & shingles[b]) for a, b in combinations(shingles, 2)
    }
    similarities = {
        (a, b): overlap / (len(shingles[a]) + len(shingles[b]) - overlap)
        for (a, b), overlap in overlaps.items()
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    base_text = random_text(rng, 150)
    long_text = random_text(rng, 60_000)
    threshold_text = random_text(rng, 12)
    chain = [random_text(rng, 80)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 1))
    corpus = (
        [replace_random_words(rng, base_text, rng.randint(0, 4)) for _ in range(120)]
        + chain
        + [long_text, replace_random_words(rng, long_text, 9)]
    )
    corpus += [random_text(rng, rng.randint(1, 60)) for _ in range(60)] + [
        threshold_text,
        f"{threshold_text} two more",
        "a  b\nc",
        "a b c",
    ]
    corpus += EDGE_CASE_TEXTS * 2
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize("block_texts", [512, 11])
def test_clusters_and_link_counts_match_brute_force_at_any_block_size(
    spark, texts, block_texts, many_partitions
):
    edges = brute_force_similar_pairs(texts)
    clusters = reference_connected_components(range(len(texts)), edges)
    degrees = Counter(node for edge in edges for node in edge)
    clusters_df = cluster_near_duplicates(
        documents(spark, enumerate(texts)), JaccardJoinConfig(block_texts=block_texts)
    )
    assert 0.8 in edges.values()
    assert [tuple(row.values()) for row in collect(clusters_df)] == [
        (doc_id, clusters[doc_id], degrees[doc_id]) for doc_id in clusters
    ]


def test_pairs_identify_each_text_by_its_lowest_doc_id(spark, texts):
    pairs_df, membership_df = find_similar_pairs(
        documents(spark, enumerate(texts)), JaccardJoinConfig(block_texts=30)
    )
    text_ids = [texts.index(text) if split_words(text) else None for text in texts]
    expected = [
        (a, b, similarity)
        for (a, b), similarity in brute_force_similar_pairs(texts).items()
        if (text_ids[a], text_ids[b]) == (a, b)
    ]
    assert sorted(tuple(row.values()) for row in collect(pairs_df)) == expected
    assert [row["text_id"] for row in collect(membership_df)] == text_ids


@pytest.mark.parametrize("ids_repeat", [True, False])
def test_keeps_one_document_per_cluster(spark, ids_repeat):
    rng = random.Random(3)
    text = random_text(rng, 100)
    other_text = random_text(rng, 100)
    rows = [(4, text), (5, other_text), (None, text), (7, None), (8, ""), (9, "")]
    rows += zip(
        (4, 5) if ids_repeat else (14, 15), (text, replace_random_words(rng, text, 1))
    )
    deduplicated_rows = collect(
        drop_near_duplicates(with_clashing_columns(documents(spark, rows))),
        clashing=True,
    )
    expected = [(None, text), (4, text), (5, other_text), (7, None), (8, ""), (9, "")]
    assert [(row["doc_id"], row["text"]) for row in deduplicated_rows] == expected


def test_banding_maximizes_rows_per_band_at_target_recall():
    assert choose_banding(0.8, 0.9999, 192) == (31, 6)
    assert choose_banding(1.0, 0.99, 64) == (1, 64)
    with pytest.raises(ValueError, match="cannot reach"):
        choose_banding(0.1, 0.9999, 20)


def test_connected_components_handles_long_paths_and_hubs(spark):
    shuffled = random.Random(4).sample(range(200, 500), 300)
    edges = [
        *zip(range(199), range(1, 200)),
        *zip(shuffled, shuffled[1:]),
        *[(999, leaf) for leaf in range(600, 700)],
    ]
    components_df = connected_components(
        create_local_dataframe(
            spark, "a bigint, b bigint", [*edges, (5, 5), (5, None), edges[0]]
        )
    )
    expected = {
        node: root
        for node, root in reference_connected_components(range(1000), edges).items()
        if node != root
    }
    assert sorted(map(tuple, components_df.collect())) == sorted(expected.items())
