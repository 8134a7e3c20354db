"""Test the pivot-permutation index against a brute-force similarity search."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    collect,
    reference_connected_components,
    with_clashing_columns,
)
from tickwright.llm.pivot_index import (
    PivotIndexConfig,
    measure_recall,
    cluster_near_duplicate_vectors,
)
from tickwright.operators.rows import create_local_dataframe


def make_vectors(spark, rows):
    return with_clashing_columns(
        create_local_dataframe(
            spark, "vec_id bigint, embedding array<double>", rows
        ).repartition(3)
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@pytest.mark.parametrize("block_size", [1024, 16])
def test_near_duplicate_clusters_match_brute_force_at_any_block_size(
    spark, block_size, many_partitions
):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(150, 48))
    near_duplicates = centres[[0] * 80 + [1, 1, 2, 3]] + 0.1 * rng.normal(size=(84, 48))
    matrix = rng.permutation(
        np.vstack([centres, near_duplicates, centres[[0, 0, 4]], 7 * centres[[5]]])
    )
    edges = [
        tuple(pair)
        for pair in np.argwhere(
            np.triu(normalize_rows(matrix) @ normalize_rows(matrix).T >= 0.9, 1)
        ).tolist()
    ]
    roots = reference_connected_components(range(len(matrix)), edges)
    degrees = Counter(node for edge in edges for node in edge)

    clusters_df = cluster_near_duplicate_vectors(
        make_vectors(spark, enumerate(matrix.tolist())),
        PivotIndexConfig(block_size=block_size),
    )
    expected = [
        (vec_id, degrees[vec_id], root, root == vec_id)
        for vec_id, root in roots.items()
    ]
    assert [tuple(row.values()) for row in collect(clusters_df)] == expected


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(2)
    base_vectors = normalize_rows(rng.normal(size=(1500, 64)))
    noise = rng.normal(size=(1500, 64))
    orthogonal_vectors = normalize_rows(
        noise - base_vectors * np.sum(base_vectors * noise, axis=1, keepdims=True)
    )
    cosines = np.where(np.arange(1500) < 1000, 0.900001, 0.899999)[:, None]
    vectors_df = make_vectors(
        spark,
        enumerate(
            np.vstack(
                [
                    base_vectors,
                    cosines * base_vectors
                    + np.sqrt(1 - cosines**2) * orthogonal_vectors,
                ]
            ).tolist()
        ),
    )

    n_links = np.array(
        [row["n_links"] for row in collect(cluster_near_duplicate_vectors(vectors_df))]
    )
    assert n_links[:1000].mean() > 0.99 and not n_links[1000:1500].any()
    assert (
        0.2
        < measure_recall(vectors_df, PivotIndexConfig(posted=1), query_every=2)
        < 0.7
    )


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e200, 2e200]),
        (22, [1e-200, 2e-200]),
        (23, [1.0, 2.0, 0.0]),
    ]
    result_rows = collect(
        cluster_near_duplicate_vectors(
            make_vectors(
                spark,
                [*enumerate(invalid_vectors * 2), *valid_rows, (None, [1.0, 2.0])],
            )
        )
    )
    assert [tuple(row.values()) for row in result_rows] == [
        *[(vec_id, 0, vec_id, True) for vec_id in [None, *range(14)]],
        *[(vec_id, 3, 20, vec_id == 20) for vec_id in (20, 20, 21, 22)],
        (23, 0, 23, True),
    ]
