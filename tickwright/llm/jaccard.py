"""Jaccard similarity join on documents' word n-gram sets, using MinHash LSH banding.

Exact duplicates are collapsed first. Texts that share a band hash are candidates, and each candidate pair is verified
on its full n-gram sets, so no link falls below the threshold. Texts that share buckets are assigned to the same block
where possible. Each text is replicated once per block that holds one of its candidates, not per band or per candidate.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    pmod,
    struct,
    when,
    xxhash64,
)

from tickwright.llm.arrays import (
    Fields,
    build_inverted_index,
    to_list_array,
    map_texts,
    to_matrix,
    count_shared_keys,
    hash_words,
)
from tickwright.llm.documents import (
    broadcast_if_small,
    fingerprint,
    unique_column_name,
    has_word,
)
from tickwright.llm.tiles import (
    Links,
    replicate_to_tiles,
    deduplicate_by_content,
    cluster_linked_members,
    find_linked_pairs,
)
from tickwright.operators.skew import aggregate_for_skew_join
from tickwright.workspace import materialize, scratch_tables

# 2**64 divided by the golden ratio: an odd multiplier that mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def choose_banding(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return the (bands, rows) that minimize false positives while reaching `recall` for pairs at `threshold`."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must lie in (0, 1] and the recall in (0, 1).")
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if 1 - math.pow(1 - threshold**rows, bands) >= recall:
                return bands, rows
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}."
    )


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Similarity and LSH parameters. The block sizes bound per-task memory and do not affect results."""

    gram_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    seed: int = 0
    block_texts: int = 512
    block_grams: int = 500_000

    def gram_hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of every n-gram. A text shorter than n words counts as one n-gram."""
        text_indices, word_hashes = hash_words(texts)
        padded_indices = np.pad(text_indices, (0, self.gram_words), constant_values=-1)
        padded_hashes = np.pad(word_hashes, (0, self.gram_words))
        ngram_hashes = np.zeros_like(word_hashes)
        for offset in range(self.gram_words):
            window = slice(offset, offset + len(text_indices))
            is_same_text = padded_indices[window] == text_indices
            ngram_hashes = _combine_hashes(
                ngram_hashes, padded_hashes[window] * is_same_text
            )
        is_ngram_start = is_same_text | (np.diff(text_indices, prepend=-1) > 0)
        return text_indices[is_ngram_start], ngram_hashes[is_ngram_start]

    def sketch(self, texts: pa.Array) -> Fields:
        """Compute each text's n-gram count and MinHash band hashes."""
        text_indices, ngram_hashes = self.gram_hashes(texts)
        starts = np.flatnonzero(np.diff(text_indices, prepend=-1))
        shape = choose_banding(self.threshold, self.recall, self.max_hashes)
        multipliers = (
            np.random.default_rng(self.seed).integers(0, 1 << 32, shape, np.uint32) | 1
        )
        base_hashes = (ngram_hashes >> 32).astype(np.uint32) | 1
        bands = np.zeros((len(multipliers), len(starts)), np.uint64)
        for (band, _), multiplier in np.ndenumerate(multipliers):
            bands[band] = _combine_hashes(
                bands[band], np.minimum.reduceat(base_hashes * multiplier, starts)
            )
        n_grams = np.bincount(text_indices, minlength=len(texts))
        return {
            "n_grams": n_grams,
            "bands": to_list_array(
                bands.T.ravel().view(np.int64), (n_grams > 0) * len(bands)
            ),
        }

    def compare(self, left: pa.Table, right: pa.Table, pair_mask: np.ndarray) -> Links:
        """Return the pairs from two blocks that share a band and whose Jaccard similarity meets the threshold."""
        is_candidate = pair_mask & (
            to_matrix(left["bands"])[:, None] == to_matrix(right["bands"])
        ).any(axis=2)
        blocks = [left] if left is right else [left, right]
        indexes = [
            build_inverted_index(
                *self.gram_hashes(block["text"].combine_chunks()), len(block)
            )
            for block in blocks
        ]
        overlap = count_shared_keys(indexes[0], indexes[-1])
        similarity = overlap / (
            np.bincount(indexes[0].members)[:, None]
            + np.bincount(indexes[-1].members)
            - overlap
        )
        left_indices, right_indices = np.nonzero(
            is_candidate & (similarity >= self.threshold)
        )
        return left_indices, right_indices, similarity[left_indices, right_indices]


def cluster_near_duplicates(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Cluster near-duplicate documents, returning `doc_id`, `class_id` and `n_links` for each input row.

    `class_id` is the smallest id in the row's connected component, and `n_links` counts its direct links.
    Exact duplicates and repeated rows link to each other. A row with no words or a null id has no links and forms a
    singleton cluster. Rows that share an id are each compared by their own text.
    """
    return cluster_linked_members(
        *_build_candidate_tiles(docs, config), config.compare
    ).select(col("id").alias("doc_id"), "class_id", "n_links")


def find_similar_pairs(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return the similar pairs of distinct texts and a membership table that expands them to exact duplicates.

    Pairs have `id_a`, `id_b` and `similarity`, and identify each text by its smallest id. The membership table maps
    each row's `doc_id` to that `text_id`, which is null for rows with no words or a null id.
    """
    members, items, tiles = _build_candidate_tiles(docs, config)
    text_ids = items.select("item.content", col("item.id").alias("text_id"))
    membership = members.join(text_ids, "content", "left").select(
        col("id").alias("doc_id"), "text_id"
    )
    return find_linked_pairs(tiles, config.compare), membership


def drop_near_duplicates(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each cluster. Rows with the same id and text are deduplicated."""
    key_col = unique_column_name(docs, "key")
    members, items, tiles = _build_candidate_tiles(docs, config)
    clusters = cluster_linked_members(members, items, tiles, config.compare)
    duplicates = materialize(
        clusters.filter(col("id") != col("class_id")).select(
            struct("id", "content").alias(key_col)
        )
    )
    keyed = docs.withColumn(
        key_col,
        struct(
            col("doc_id").cast("long").alias("id"), _content_hash().alias("content")
        ),
    )
    # Only rows that share an id need this deduplication, so skip the text shuffle when ids are unique.
    if not members.groupBy("id").count().filter(col("count") > 1).isEmpty():
        keyed = keyed.dropDuplicates([key_col])
    return keyed.join(broadcast_if_small(duplicates), key_col, "left_anti").drop(
        key_col
    )


def _combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    mixed = (hashes + values) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> 29)


def _content_hash() -> Column:
    return fingerprint(col("text"))


def _build_candidate_tiles(
    docs: DataFrame, config: JaccardJoinConfig
) -> tuple[DataFrame, DataFrame, GroupedData]:
    """Return all rows, their distinct texts, and tiles that cover each candidate pair exactly once."""
    can_link = col("doc_id").isNotNull() & has_word(col("text"))
    texts = docs.select(
        col("doc_id").cast("long").alias("id"),
        when(can_link, _content_hash()).alias("content"),
        "text",
    )
    sketch = map_texts(
        col("text"),
        lambda slices: map(config.sketch, slices),
        "n_grams bigint, bands array<bigint>",
    )
    members = materialize(
        texts.withColumn("sketch", sketch).select("id", "content", "sketch.*")
    )
    items = materialize(deduplicate_by_content(members, "n_grams", "bands"))
    routes = broadcast_if_small(_route_candidates(items, config))
    candidates = texts.select(struct("id", "content").alias("item"), "text").join(
        routes, "item"
    )
    tiles = replicate_to_tiles(
        candidates.dropDuplicates(["item"]),
        col("block"),
        col("partners"),
        "text",
        "bands",
    )
    return members, items, tiles


def _route_candidates(items: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Return the items that share an LSH bucket, each with its `bands`, its `block` and its candidates' blocks."""
    with scratch_tables(items.sparkSession) as persist:
        entries = items.select("item", "n_grams", explode("bands").alias("bucket"))
        buckets = aggregate_for_skew_join(
            entries,
            ["bucket"],
            count("*").alias("size"),
            F.min("item.id").alias("first"),
        )
        entries = persist(
            entries.join(buckets.filter(col("size") > 1).drop("size"), "bucket")
        )
        assignments = persist(
            entries.select("item", "bucket").join(
                _assign_blocks(entries, config), "item"
            )
        )
        bucket_blocks = aggregate_for_skew_join(
            assignments, ["bucket"], collect_set("block").alias("blocks")
        )
        candidate_blocks = array_distinct(flatten(collect_list("blocks"))).alias(
            "partners"
        )
        routes = (
            assignments.join(bucket_blocks, "bucket")
            .groupBy("item", "block")
            .agg(candidate_blocks)
        )
        return materialize(routes.join(items.drop("n_grams"), "item"))


def _assign_blocks(entries: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Assign each item a `block` by grouping on the smallest id in its buckets and salting oversized groups."""
    item_groups = entries.groupBy("item", "n_grams").agg(F.min("first").alias("home"))
    n_blocks = ceil(
        greatest(count("*") / config.block_texts, F.sum("n_grams") / config.block_grams)
    )
    block_counts = aggregate_for_skew_join(
        item_groups, ["home"], n_blocks.alias("parts")
    )
    block = xxhash64("home", pmod(xxhash64("item"), col("parts")))
    return item_groups.join(block_counts, "home").select("item", block.alias("block"))
