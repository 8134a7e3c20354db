"""Partition documents into size-balanced shards that co-locate linked documents, using balanced label propagation.

Linked documents start evenly distributed. Each pass moves them to the shard that holds most of their neighbours,
subject to its quota (based on Ugander and Backstrom, 2013). Unlinked documents are then used to balance the shards.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    least,
    lit,
    log2,
    octet_length,
    shiftright,
    size,
    spark_partition_id,
    stack,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tickwright.llm.documents import (
    broadcast_if_small,
    fingerprint,
    unique_column_name,
    with_lookup,
)
from tickwright.operators.rows import get_shuffle_partitions
from tickwright.operators.skew import aggregate_for_skew_join
from tickwright.operators.slices import SLICE_COL, with_row_number, with_running_total
from tickwright.workspace import Materializer, materialize, scratch_tables


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    n_shards: int = 16,
    slack: float = 0.01,
    max_passes: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Add each row's `size` (UTF-8 bytes plus 1, so 1 for null), `shard` and `slot` (consecutive from 0 per shard).

    `links` has two id columns; duplicate links and links to null or unknown ids are ignored. Moves fill a shard to at
    most `slack` above the mean size, so larger groups remain split. Slots follow a seeded random order. Rows that
    share an id are treated as linked, as are identical texts with a null id.
    """
    if n_shards < 1:
        raise ValueError(f"There must be at least one shard, not {n_shards}.")
    node_col = unique_column_name(docs, "node")
    node_key = _node_key(coalesce(col("doc_id"), xxhash64("text")), seed)
    keyed_docs = docs.withColumns(
        {"size": zeroifnull(octet_length("text")).cast("long") + 1, node_col: node_key}
    )
    links = (
        links.toDF("a", "b")
        .dropna()
        .select(_node_key(col("a"), seed), _node_key(col("b"), seed))
    )

    with scratch_tables(docs.sparkSession) as checkpoint:
        nodes = checkpoint(keyed_docs.select(col(node_col).alias("node"), "size"))
        duplicate_keys = (
            nodes.groupBy("node")
            .count()
            .filter(col("count") > 1)
            .select(col("node").alias(node_col))
        )
        if not duplicate_keys.isEmpty():
            keyed_docs, duplicate_links = _assign_unique_nodes(
                keyed_docs, materialize(duplicate_keys), node_col
            )
            nodes, links = keyed_docs.select(
                col(node_col).alias("node"), "size"
            ), links.union(duplicate_links)
        edges = checkpoint(_to_symmetric_edges(links))
        nodes = checkpoint(
            nodes.join(
                edges.groupBy("node").agg(count("*").alias("degree")), "node", "left"
            )
        )
        total_size, mean_size = nodes.agg(F.sum("size"), avg("size")).fillna(0).first()

        assigned = checkpoint(
            _assign_balanced_shards(
                nodes.filter(col("degree").isNotNull()), np.zeros(n_shards)
            )
        )
        assigned = _propagate_labels(
            assigned,
            edges,
            np.full(n_shards, (1 + slack) * total_size / n_shards),
            max_passes,
            checkpoint,
        )
        # Assign small documents last to even out the imbalance left by the large ones.
        for size_filter in (col("size") > mean_size, col("size") <= mean_size):
            unlinked = nodes.filter(col("degree").isNull() & size_filter)
            assigned = assigned.unionByName(
                checkpoint(
                    _assign_balanced_shards(
                        unlinked, _compute_shard_loads(assigned, n_shards)
                    )
                )
            )
        slots = with_row_number(
            _assign_range_slices(assigned), ["shard"], ["node"], "place"
        )
        slots = materialize(
            slots.select("node", "shard", (col("place") - 1).alias("slot"))
        )

    return with_lookup(
        keyed_docs,
        col(node_col),
        slots,
        lambda row: {"shard": row["shard"], "slot": row["slot"]},
    ).drop(node_col)


def build_exact_duplicate_links(docs: DataFrame) -> DataFrame:
    """Link each exact duplicate of a text to the copy with the lowest id. Null texts are treated as empty."""
    hashed = materialize(
        docs.select("doc_id", fingerprint(coalesce("text", lit(""))).alias("content"))
    )
    groups = aggregate_for_skew_join(
        hashed,
        ["content"],
        F.min("doc_id").alias("first"),
        count("*").alias("n_copies"),
    )
    duplicates = hashed.join(groups.filter(col("n_copies") > 1), "content")
    return duplicates.filter(col("doc_id") != col("first")).select("doc_id", "first")


def write_shards(sharded_docs: DataFrame, output_dir: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by shard and sorted by slot."""
    sharded_docs.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)


def _node_key(doc_id: Column, seed: int) -> Column:
    """Hash a document id to its graph node key, which is also its sort key in the seeded random order."""
    return xxhash64(lit(seed), doc_id.cast("long"))


def _assign_unique_nodes(
    docs: DataFrame, duplicate_keys: DataFrame, node_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return `docs` with unique keys in `node_col`, and links from rows that shared a key to the first such row.

    Duplicates are numbered within their existing partitions, so a hot key is never shuffled to a single task.
    """
    duplicate_keys = broadcast_if_small(duplicate_keys)
    packed = docs.join(duplicate_keys, node_col, "left_semi").select(
        node_col, xxhash64("text"), struct("*")
    )
    packed = materialize(
        packed.toDF("hub", "text_hash", "row").withColumn(
            SLICE_COL, spark_partition_id()
        )
    )
    first_hashes = aggregate_for_skew_join(
        packed, ["hub"], F.min("text_hash").alias("first_hash")
    )
    numbered = with_row_number(
        packed, ["hub", "text_hash"], ["text_hash"], "copy"
    ).join(first_hashes, "hub")
    is_first = (col("text_hash") == col("first_hash")) & (col("copy") == 1)
    unique_key = when(is_first, col("hub")).otherwise(
        xxhash64("hub", "text_hash", "copy")
    )
    rekeyed = materialize(
        numbered.select("hub", col("row").withField(node_col, unique_key).alias("row"))
    )
    unique_docs = docs.join(duplicate_keys, node_col, "left_anti")
    return unique_docs.unionByName(rekeyed.select("row.*")), rekeyed.select(
        "hub", col("row")[node_col]
    )


def _to_symmetric_edges(links: DataFrame) -> DataFrame:
    """Return deduplicated edges in both directions, excluding self-loops."""
    pairs = links.toDF("a", "b").filter(col("a") != col("b"))
    return pairs.select(
        stack(lit(2), "a", "b", "b", "a").alias("node", "neighbour")
    ).distinct()


def _assign_range_slices(nodes: DataFrame, *leading_keys: Column) -> DataFrame:
    """Assign range slices ordered by `leading_keys` and node, so running totals avoid a single-task sort."""
    top_bits = shiftright("node", 62 - get_shuffle_partitions(nodes).bit_length())
    return nodes.withColumn(
        SLICE_COL, struct(*leading_keys, top_bits) if leading_keys else top_bits
    )


def _compute_shard_loads(assigned: DataFrame, n_shards: int) -> np.ndarray:
    sizes = dict(assigned.groupBy("shard").sum("size").collect())
    return np.array([sizes.get(shard, 0) for shard in range(n_shards)], float)


def _assign_balanced_shards(nodes: DataFrame, loads: np.ndarray) -> DataFrame:
    """Assign each node a `shard` by water-filling, which brings the least-loaded shards up to an equal load."""
    total_size = nodes.agg(F.sum("size")).first()[0] or 0
    target_load = np.min(
        (total_size + np.cumsum(np.sort(loads))) / np.arange(1, len(loads) + 1)
    )
    upper_bounds = np.append(np.cumsum(np.maximum(target_load - loads, 0))[:-1], np.inf)
    shard = size(
        F.filter(
            lit(upper_bounds.tolist()),
            lambda bound: bound <= col("so_far") - col("size") / 2,
        )
    )
    cumulative = with_running_total(
        _assign_range_slices(nodes), [], ["node"], col("size"), "so_far"
    )
    return cumulative.select(*nodes.columns, shard.alias("shard"))


def _propagate_labels(
    assigned: DataFrame,
    edges: DataFrame,
    capacities: np.ndarray,
    max_passes: int,
    checkpoint: Materializer,
) -> DataFrame:
    for _ in range(max_passes):
        free_capacity = lit(
            (capacities - _compute_shard_loads(assigned, len(capacities))).tolist()
        )[col("target")]
        proposals = checkpoint(_propose_moves(assigned, edges, free_capacity))
        if proposals.isEmpty():
            break
        moves = checkpoint(
            _apply_move_quotas(
                checkpoint(_filter_conflicting_moves(proposals, edges)), free_capacity
            )
        )
        if moves.isEmpty():
            break
        reassigned = assigned.join(moves, "node", "left").withColumn(
            "shard", coalesce("target", "shard")
        )
        assigned = checkpoint(reassigned.drop("target"))
    return assigned


def _propose_moves(
    assigned: DataFrame, edges: DataFrame, free_capacity: Column
) -> DataFrame:
    """Return the nodes whose move to a `target` shard would reduce the edge cut, with their `gain` and `priority`.

    `crowd` is the minimum degree among the node's neighbours in the target shard.
    """
    neighbours = edges.join(
        assigned.select("node", "shard", "degree").toDF("neighbour", "target", "crowd"),
        "neighbour",
    )
    votes = neighbours.groupBy("node", "target").agg(
        count("*").alias("votes"), F.min("crowd").alias("crowd")
    )
    current_votes = F.max(
        when(col("target") == col("shard"), col("votes")).otherwise(0)
    )
    best = F.max(struct("votes", free_capacity, "target", "crowd"))
    priority = struct(
        col("size") <= free_capacity,
        col("gain") / col("degree"),
        -col("degree"),
        "node",
    )
    return (
        votes.join(assigned, "node")
        .groupBy("node", "shard", "size", "degree")
        .agg(
            best["target"].alias("target"),
            best["crowd"].alias("crowd"),
            (best["votes"] - current_votes).alias("gain"),
        )
        .filter(col("gain") > 0)
        .withColumn("priority", priority)
    )


def _filter_conflicting_moves(proposals: DataFrame, edges: DataFrame) -> DataFrame:
    """Keep moves whose gain stays positive after higher-priority neighbours move, to prevent endless swapping."""

    def gain_contribution(shard_col: str) -> Column:
        return (col(shard_col) == col("target")).cast("int") - (
            col(shard_col) == col("shard")
        ).cast("int")

    neighbour_moves = proposals.select(
        col("node").alias("neighbour"),
        struct("shard", "target", "priority").alias("other"),
    )
    gain_deltas = (
        edges.join(neighbour_moves, "neighbour")
        .join(proposals, "node")
        .filter(col("other.priority") > col("priority"))
        .select(
            "node",
            (
                gain_contribution("other.target") - gain_contribution("other.shard")
            ).alias("gain"),
        )
    )
    gains = (
        gain_deltas.union(proposals.select("node", "gain"))
        .groupBy("node")
        .agg(F.sum("gain").alias("gain"))
    )
    return proposals.select("node", "shard", "target", "size", "crowd").join(
        gains.filter(col("gain") > 0), "node"
    )


def _apply_move_quotas(proposals: DataFrame, free_capacity: Column) -> DataFrame:
    """Return the `node` and `target` of the moves within quota, prioritised by gain per byte.

    Two shards may swap equal numbers of bytes, and a shard's free capacity is split proportionally among its source
    shards. Moves towards a high-degree node rank lower, so an oversized group does not split groups that would fit.
    """
    flow_keys = ["shard", "target"]
    flows = proposals.groupBy(*flow_keys).agg(F.sum("size").alias("wanted"))
    swap_bytes = least("wanted", zeroifnull("offered"))
    inflow_share = col("wanted") / F.sum("wanted").over(Window.partitionBy("target"))
    paired_flows = flows.join(
        flows.toDF("target", "shard", "offered"), flow_keys, "left"
    )
    quotas = paired_flows.withColumn("quota", swap_bytes + free_capacity * inflow_share)
    ranked = _assign_range_slices(
        proposals, floor(log2(col("size") / col("gain") * col("crowd")))
    )
    ranked = with_running_total(ranked, flow_keys, ["node"], col("size"), "so_far")
    return (
        ranked.join(quotas, flow_keys)
        .filter(col("so_far") <= col("quota"))
        .select("node", "target")
    )
