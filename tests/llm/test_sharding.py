"""Tests for sharding: balanced sizes, contiguous slots, and few cross-shard links."""

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect,
    documents,
    random_text,
    with_clashing_columns,
)
from tickwright.llm.sharding import (
    assign_shards,
    build_exact_duplicate_links,
    write_shards,
)
from tickwright.operators.rows import create_local_dataframe


def assert_balanced_and_contiguous(
    rows: list[dict], n_shards: int, tolerance: float
) -> None:
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        assert row["size"] == len((row["text"] or "").encode()) + 1
        shard_sizes[row["shard"]] += row["size"]
        slots_by_shard[row["shard"]].append(row["slot"])
    assert sorted(shard_sizes) == list(range(n_shards))
    assert all(
        abs(size * n_shards / shard_sizes.total() - 1) < tolerance
        for size in shard_sizes.values()
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_duplicates_are_colocated_unless_group_exceeds_shard_size(
    spark, many_partitions
):
    rng = random.Random(14)
    unique_texts = [random_text(rng, rng.randint(5, 60)) for _ in range(1200)]
    hot_text = random_text(rng, 35)
    texts = (
        unique_texts
        + unique_texts[:60]
        + unique_texts[:10] * 3
        + [hot_text] * 700
        + EDGE_CASE_TEXTS
    )
    rows = [
        *enumerate(texts),
        (3, texts[3]),
        (4, "another text"),
        (None, "no id"),
        (None, None),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    sharded = collect(
        assign_shards(docs, build_exact_duplicate_links(docs), n_shards=8),
        clashing=True,
    )

    assert len(sharded) == len(rows)
    assert_balanced_and_contiguous(sharded, 8, 0.03)
    shards_by_text = defaultdict(set)
    for row in sharded:
        shards_by_text[row["text"]].add(row["shard"])
    assert {
        text
        for text, shards in shards_by_text.items()
        if len(shards) > 1 and text is not None
    } == {hot_text}


def test_skewed_id_is_split_across_shards(spark):
    rng = random.Random(17)
    rows = [(doc_id, random_text(rng, 20)) for doc_id in range(600)]
    rows += (
        [rows[0]] * 600
        + [(1, random_text(rng, 20)) for _ in range(300)]
        + [(None, rows[2][1])] * 300
    )
    docs = documents(spark, rows)
    empty_links = create_local_dataframe(spark, "a bigint, b bigint")
    first, second = (
        collect(assign_shards(df, empty_links, 8, max_passes=1))
        for df in (docs, docs.repartition(5))
    )

    assert Counter((row["doc_id"], row["text"]) for row in first) == Counter(rows)
    assert_balanced_and_contiguous(first, 8, 0.03)
    assert {tuple(row.values()) for row in first} == {
        tuple(row.values()) for row in second
    }


def test_communities_are_colocated_when_every_document_is_linked(spark):
    rng = random.Random(15)
    links = [
        (doc_id, doc_id - doc_id % 20 + rng.randrange(20))
        for doc_id in range(800)
        for _ in range(4)
    ]
    docs = documents(spark, [(doc_id, "x" * 50) for doc_id in range(800)])
    links_df = create_local_dataframe(
        spark, "a int, b int", [*links, (1, None), (1, 10**6)]
    )
    sharded = collect(
        assign_shards(docs, links_df, n_shards=4, slack=0.05, max_passes=5)
    )

    assert_balanced_and_contiguous(sharded, 4, 0.16)
    assert sum(
        sharded[a]["shard"] != sharded[b]["shard"] for a, b in links
    ) < 0.15 * len(links)


def test_shards_are_deterministic_and_written_in_slot_order(spark, tmp_path):
    rng = random.Random(16)
    docs = documents(
        spark,
        [
            *[(doc_id, random_text(rng, 1)) for doc_id in range(200)],
            (200, "long " * 200_000),
        ],
    )
    first, second = (
        assign_shards(df, build_exact_duplicate_links(df), n_shards=3)
        for df in (docs, docs.repartition(5))
    )
    assert collect(first) == collect(second)

    write_shards(first, str(tmp_path / "shards"))
    written_slots = [
        pq.read_table(shard_dir)["slot"].to_pylist()
        for shard_dir in (tmp_path / "shards").glob("shard=*")
    ]
    assert sum(map(len, written_slots)) == 201 and all(
        slots == list(range(len(slots))) for slots in written_slots
    )
