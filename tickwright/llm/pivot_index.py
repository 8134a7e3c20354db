"""Near-duplicate detection for embeddings using a pivot-permutation index.

A vector's signature is the ordered list of its nearest pivots, and the vector is added to the posting lists of the
first few. Two vectors in the same list are a candidate pair if their signatures share enough pivots, and are linked
if their cosine similarity also meets the threshold.

Pivots are seeded random directions, so the probability of finding a pair depends only on its angle. If they were
sampled from the data, a large near-duplicate cluster would supply many pivots and its members would be split across
them.
"""

import math
from dataclasses import dataclass
from functools import lru_cache
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tickwright.llm.arrays import (
    build_inverted_index,
    to_list_array,
    to_matrix,
    count_shared_keys,
)
from tickwright.llm.documents import broadcast_if_small, fingerprint
from tickwright.llm.tiles import (
    Links,
    replicate_to_tiles,
    deduplicate_by_content,
    cluster_linked_members,
)
from tickwright.operators.skew import aggregate_for_skew_join
from tickwright.workspace import materialize

_MIN_PIVOTS = 256
# Per-task memory limits, in floats: the pivot matrix for one embedding dimension, and the vector-pivot score matrix.
_MAX_PIVOT_FLOATS = 1 << 24
_MAX_SCORE_FLOATS = 1 << 21


@dataclass(frozen=True)
class PivotIndexConfig:
    """Similarity threshold and search parameters. `block_size` limits task size and does not affect results."""

    threshold: float = 0.9
    described: int = 24
    posted: int = 10
    min_shared: int = 4
    max_pivots: int = 65_536
    seed: int = 0
    block_size: int = 1024

    def __post_init__(self) -> None:
        if not 1 <= self.posted <= self.described <= _MIN_PIVOTS:
            raise ValueError(
                f"A vector is posted under 1 or more of the up to {_MIN_PIVOTS} pivots that describe it."
            )

    def pivot_count(self, n_vectors: int) -> int:
        """Return the number of pivots. Square-root scaling balances ranking cost against posting list length."""
        return min(16 * math.isqrt(n_vectors), self.max_pivots)

    def compare(self, left: pa.Table, right: pa.Table, pair_mask: np.ndarray) -> Links:
        """Return the links between two blocks of a posting list. A pair is emitted only for its first shared list."""
        signatures = [to_matrix(block["pivots"]) for block in (left, right)]
        is_indexed = np.arange(self.described) < self.posted
        earlier_list_masks = [
            is_indexed & (pivots < left["pivot"][0].as_py()) for pivots in signatures
        ]
        is_candidate = pair_mask & (
            _count_shared_pivots(signatures, earlier_list_masks) == 0
        )
        is_candidate &= (
            _count_shared_pivots(signatures, [pivots >= 0 for pivots in signatures])
            >= self.min_shared
        )
        rows = np.flatnonzero(is_candidate.any(axis=1))
        columns = np.flatnonzero(is_candidate.any(axis=0))
        similarity = _cosine_similarities(
            to_matrix(left["embedding"])[rows], to_matrix(right["embedding"])[columns]
        )
        i, j = np.nonzero(
            is_candidate[np.ix_(rows, columns)] & (similarity >= self.threshold)
        )
        return rows[i], columns[j], similarity[i, j]


def cluster_near_duplicate_vectors(
    vectors: DataFrame, config: PivotIndexConfig = PivotIndexConfig()
) -> DataFrame:
    """Cluster near-duplicate embeddings into connected components, returning one row per input row.

    `vectors` must have `vec_id` and `embedding` columns. The output has `vec_id`, `n_links` (the number of direct
    links), `component_id` (the smallest id in the component) and `kept`.

    Cosine similarity is computed in double precision. Identical vectors and duplicate rows are linked to each other;
    vectors of different dimensions never are. A row is kept with no links if its id is null, or if its vector is null,
    all zeros, or contains a null or non-finite value.
    """
    members = materialize(_fingerprint_vectors(vectors))
    items = materialize(
        _with_nearest_pivots(
            deduplicate_by_content(members, "embedding"),
            config.pivot_count(members.count()),
            config,
        )
    )
    indexed_pivot = explode(F.slice("pivots", 1, config.posted))
    postings = items.withColumns({"length": size("embedding"), "pivot": indexed_pivot})
    block_counts = aggregate_for_skew_join(
        postings,
        ["length", "pivot"],
        ceil(count("*") / config.block_size).alias("parts"),
    )
    oversized_lists = broadcast_if_small(
        materialize(block_counts.filter(col("parts") > 1))
    )
    postings = postings.join(oversized_lists, ["length", "pivot"], "left").fillna(
        {"parts": 1}
    )

    def build_block_key(part: Column) -> Column:
        return struct("pivot", "length", part.alias("part"))

    block_key = build_block_key(pmod(xxhash64("item"), col("parts")))
    candidate_blocks = transform(sequence(lit(0), col("parts") - 1), build_block_key)
    tiles = replicate_to_tiles(
        postings, block_key, candidate_blocks, "embedding", "pivots", "pivot"
    )
    clusters = cluster_linked_members(members, items, tiles, config.compare)
    is_representative = col("id").eqNullSafe(col("class_id")).alias("kept")
    return clusters.select(
        col("id").alias("vec_id"),
        "n_links",
        col("class_id").alias("component_id"),
        is_representative,
    )


def measure_recall(
    vectors: DataFrame,
    config: PivotIndexConfig = PivotIndexConfig(),
    query_every: int = 20,
) -> float:
    """Return the index's link recall, using the rows whose id is divisible by `query_every` as queries.

    Ground truth comes from a blockwise brute-force comparison with all rows. Returns 1 if there are no true links.
    """
    rows = materialize(_fingerprint_vectors(vectors).dropna())
    is_query = col("id") % query_every == 0
    n_blocks = [
        rows.filter(is_query).count() // config.block_size + 1,
        rows.count() // config.block_size + 1,
    ]
    block_ids = [pmod(xxhash64("id"), lit(n)) for n in n_blocks]
    all_block_ids = [explode(sequence(lit(0), lit(n - 1))) for n in n_blocks]
    queries = rows.filter(is_query).select(
        "embedding", lit(True), block_ids[0], all_block_ids[1]
    )
    replicated = queries.union(
        rows.select("embedding", lit(False), all_block_ids[0], block_ids[1])
    ).toDF("embedding", "asks", "a", "b")

    def count_links(tile: pa.Table) -> pa.Table:
        query_mask = tile["asks"].to_numpy()
        matrix = to_matrix(tile["embedding"])
        return pa.table(
            {
                "n_links": [
                    np.count_nonzero(
                        _cosine_similarities(matrix[query_mask], matrix[~query_mask])
                        >= config.threshold
                    )
                ]
            }
        )

    def sum_links(counts: DataFrame) -> int:
        return counts.agg(F.sum("n_links")).first()[0] or 0

    tiles = replicated.withColumn("length", size("embedding")).groupBy(
        "a", "b", "length"
    )
    n_true_links = (
        sum_links(tiles.applyInArrow(count_links, "n_links bigint"))
        - rows.filter(is_query).count()
    )
    query_results = (
        cluster_near_duplicate_vectors(vectors, config)
        .withColumnRenamed("vec_id", "id")
        .filter(is_query)
    )
    return sum_links(query_results) / n_true_links if n_true_links > 0 else 1.0


def _fingerprint_vectors(vectors: DataFrame) -> DataFrame:
    """Select `id`, `embedding` and a `content` fingerprint, which is null for rows that cannot be linked."""
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    content_hash = when(is_valid, fingerprint(col("embedding").cast("string")))
    return vectors.select(
        col("vec_id").cast("long").alias("id"),
        content_hash.alias("content"),
        "embedding",
    )


def _with_nearest_pivots(
    items: DataFrame, n_pivots: int, config: PivotIndexConfig
) -> DataFrame:
    """Add `pivots`, the indices of each vector's nearest pivots, nearest first. All tasks generate the same pivots."""

    def compute_signatures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        @lru_cache(maxsize=1)
        def generate_pivots(dim: int) -> np.ndarray:
            shape = (max(_MIN_PIVOTS, min(n_pivots, _MAX_PIVOT_FLOATS // dim)), dim)
            directions = np.random.default_rng(config.seed).standard_normal(
                shape, np.float32
            )
            return directions / np.linalg.norm(directions, axis=1, keepdims=True)

        for batch in batches:
            dims = pc.list_value_length(batch).to_numpy()
            signatures = np.zeros((len(batch), config.described), np.int32)
            for dim in np.unique(dims).tolist():
                pivots = generate_pivots(dim)
                row_indices = np.flatnonzero(dims == dim)
                chunk_size = max(1, _MAX_SCORE_FLOATS // len(pivots))
                for rows in np.split(
                    row_indices, range(chunk_size, len(row_indices), chunk_size)
                ):
                    scores = (
                        _rescale_rows(to_matrix(batch.take(rows))).astype(np.float32)
                        @ pivots.T
                    )
                    signatures[rows] = _top_k_indices(scores, config.described)
            yield to_list_array(
                signatures.ravel(), np.full(len(batch), config.described)
            )

    return items.withColumn(
        "pivots", arrow_udf(compute_signatures, "array<int>")("embedding")
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    top_k = np.argpartition(scores, -k, axis=1)[:, -k:]
    return np.take_along_axis(
        top_k, np.argsort(-np.take_along_axis(scores, top_k, axis=1), axis=1), axis=1
    )


def _count_shared_pivots(
    signatures: list[np.ndarray], masks: list[np.ndarray]
) -> np.ndarray:
    """Count the shared pivots of each vector pair across two blocks, using only the pivots selected by `masks`."""
    inverted_indexes = (
        build_inverted_index(np.nonzero(mask)[0], pivots[mask], len(pivots))
        for pivots, mask in zip(signatures, masks)
    )
    return count_shared_keys(*inverted_indexes)


def _rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and rescale rows so squared norms cannot overflow or underflow. Powers of two avoid rounding."""
    doubles = vectors.astype(np.float64)
    return np.ldexp(doubles, -np.frexp(np.abs(doubles).max(axis=1, keepdims=True))[1])


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = _rescale_rows(left)
    right = _rescale_rows(right)
    return (
        left
        @ right.T
        / np.sqrt(np.outer(np.square(left).sum(axis=1), np.square(right).sum(axis=1)))
    )
