"""Blockwise candidate comparison that avoids materializing every pair in a large group of near-duplicates.

An *item* is one distinct content value, keyed by a struct of its lowest `id` and its `content` fingerprint. Items are
partitioned into blocks of bounded size, and a *tile* is a pair of blocks. Each task compares the two blocks of a tile
and emits one row per linked item.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    struct,
    zeroifnull,
)

from tickwright.llm.components import connected_components
from tickwright.workspace import materialize

_ITEM_SCHEMA = "struct<id: bigint, content: binary>"

Links = tuple[np.ndarray, np.ndarray, np.ndarray]
# Takes two blocks and a mask of candidate pairs; returns the left index, right index and similarity of each link.
BlockComparator = Callable[[pa.Table, pa.Table, np.ndarray], Links]


def deduplicate_by_content(members: DataFrame, *columns: str) -> DataFrame:
    """Return one `item` per `content` with its `copies` count and `columns`, ignoring null ids and null content."""
    return (
        members.dropna(subset=["id", "content"])
        .groupBy("content")
        .agg(
            F.min("id").alias("id"),
            count("*").alias("copies"),
            *[first(name).alias(name) for name in columns],
        )
        .select(struct("id", "content").alias("item"), "copies", *columns)
    )


def replicate_to_tiles(
    items: DataFrame, block: Column, paired_blocks: Column, *columns: str
) -> GroupedData:
    """Replicate each item's `columns` to every tile that pairs its block with one in the `paired_blocks` array."""
    replicas = items.select(
        "item",
        "copies",
        *columns,
        block.alias("block"),
        explode(paired_blocks).alias("partner"),
    )
    side_flags = {
        "is_left": col("block") <= col("partner"),
        "is_right": col("block") >= col("partner"),
    }
    tile_keys = {
        "left": least("block", "partner"),
        "right": greatest("block", "partner"),
    }
    return (
        replicas.withColumns(side_flags | tile_keys)
        .drop("block", "partner")
        .groupBy("left", "right")
    )


def find_linked_pairs(tiles: GroupedData, compare: BlockComparator) -> DataFrame:
    """Return each pair of linked items as `id_a`, `id_b` and `similarity`, with the lower id first."""

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        tile, (a, b, similarity) = _compare_blocks(tile, compare)
        ids = pc.struct_field(tile["item"], "id").to_numpy()
        return pa.table(
            {
                "id_a": ids[np.minimum(a, b)],
                "id_b": ids[np.maximum(a, b)],
                "similarity": similarity,
            }
        )

    return tiles.applyInArrow(
        find_tile_pairs, "id_a bigint, id_b bigint, similarity double"
    )


def cluster_linked_members(
    members: DataFrame, items: DataFrame, tiles: GroupedData, compare: BlockComparator
) -> DataFrame:
    """Return each member's `id`, `content`, degree (`n_links`) and connected component's lowest id (`class_id`)."""

    def summarise_tile(tile: pa.Table) -> pa.Table:
        tile, (a, b, _) = _compare_blocks(tile, compare)
        src, dst = np.append(a, b), np.append(b, a)
        n_links = np.bincount(src, tile["copies"].to_numpy()[dst], len(tile)).astype(
            np.int64
        )
        roots = np.arange(len(tile))
        while (roots[a] != roots[b]).any():
            np.minimum.at(roots, src, roots[roots[dst]])
        summary = pa.table(
            {"item": tile["item"], "root": tile["item"].take(roots), "n_links": n_links}
        )
        return summary.filter(n_links > 0)

    summaries = materialize(
        tiles.applyInArrow(
            summarise_tile, f"item {_ITEM_SCHEMA}, root {_ITEM_SCHEMA}, n_links bigint"
        )
    )
    roots = connected_components(summaries.select("item", "root")).withColumnRenamed(
        "node", "item"
    )
    link_counts = summaries.groupBy("item").agg(F.sum("n_links").alias("n_links"))
    clusters = (
        items.join(link_counts, "item", "left")
        .join(roots, "item", "left")
        .select(
            "item.content",
            (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
            coalesce("root.id", "item.id").alias("class_id"),
        )
        .filter(col("n_links") > 0)
    )
    return members.join(clusters, "content", "left").select(
        "id",
        "content",
        zeroifnull("n_links").alias("n_links"),
        coalesce("class_id", "id").alias("class_id"),
    )


def _compare_blocks(tile: pa.Table, compare: BlockComparator) -> tuple[pa.Table, Links]:
    """Return the tile sorted by item and the links between its rows. A self-comparison yields each pair once."""
    tile = tile.take(
        pc.sort_indices(
            tile.flatten(), [("item.id", "ascending"), ("item.content", "ascending")]
        )
    )
    left_indices, right_indices = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
    )
    pair_mask = np.ones((len(left_indices), len(right_indices)), bool)
    if not pair_mask.size:
        return tile, (left_indices[:0], right_indices[:0], np.zeros(0))
    if len(left_indices) == len(tile):
        return tile, compare(tile, tile, np.triu(pair_mask, 1))
    a, b, similarity = compare(
        tile.take(left_indices), tile.take(right_indices), pair_mask
    )
    return tile, (left_indices[a], right_indices[b], similarity)
