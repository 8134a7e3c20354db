"""Test the predefined corpus queries and the pipeline on sample, synthetic and empty tables."""

import random
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, length, lit

import corpus_pipeline
from tests.compare import assert_same_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect,
    documents,
    replace_random_words,
    random_text,
    with_clashing_columns,
)
from tickwright.llm import queries, queries_sql
from tickwright.llm.piece_codec import decode_pieces
from tickwright.workspace import materialize

LEADING_COLUMNS = {
    queries.source_mix: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    queries.url_verdicts: "page_id bigint, host string, path string, rule string, verdict string",
    queries.jaccard_classes: "doc_id bigint, class_id bigint, n_links bigint",
    queries.ppm_scores: "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double",
    queries.embedding_duplicates: "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    queries.quality_verdicts: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean",
    queries.token_counts: "doc_id bigint, n_tokens bigint",
    queries.balanced_shards: "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, "
    "grown_shard int",
    queries.deduplicated_lines: "doc_id bigint, text string, n_lines_removed bigint",
    queries.piece_ids: "doc_id bigint, token_ids array<int>",
    corpus_pipeline.run: "doc_id bigint, source string, token_ids array<int>",
}


@pytest.fixture(scope="module")
def empty_corpus(sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents", "embeddings", "pages", "labels"):
        pq.write_table(
            pq.read_table(f"{sample_dir}/{name}.parquet").slice(0, 0),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.mark.parametrize("query", LEADING_COLUMNS, ids=lambda query: query.__name__)
def test_empty_input_returns_empty_result_with_expected_schema(
    spark, empty_corpus, query
):
    result_df = query(spark, empty_corpus)
    assert ", ".join(f"{name} {dtype}" for name, dtype in result_df.dtypes).startswith(
        LEADING_COLUMNS[query]
    )
    assert result_df.collect() == []


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (queries.jaccard_classes, {"n_links": 0}),
        (queries.ppm_scores, {"n_tokens": 1, "n_known": 1}),
        (queries.token_counts, {"n_tokens": 0, "token_score": 0.0}),
        (queries.piece_ids, {"token_ids": [], "round_trips": True}),
        (queries.source_mix, {"size": 0, "target": 0.0, "taken": 0}),
        (queries.balanced_shards, {"size": 1, "text_crc32": 0, "law": "bytes"}),
    ],
)
def test_preserves_rows_when_all_texts_are_null_or_empty(
    spark, tmp_path, query, expected
):
    documents(spark, [(None, None, None), (1, None), (2, "")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect(query(spark, str(tmp_path)).select(*expected)) == [expected] * 3


def test_quality_verdicts_match_reference_sql(spark, sample_dir):
    connection = duckdb.connect(config={"temp_directory": ""})
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(queries_sql.QUALITY_VERDICTS).to_arrow_table()
    assert_same_table(queries.quality_verdicts(spark, sample_dir).toArrow(), expected)


def test_mean_page_bad_share_approximates_document_label_rate(spark, sample_dir):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()
    bad_label_rate = ((labels.quality == 0) | (labels.toxic == 1)).mean()
    (mean_bad_share,) = (
        queries.url_verdicts(spark, sample_dir).agg(avg("bad_share")).first()
    )
    assert mean_bad_share == pytest.approx(bad_label_rate, abs=0.12)


def test_each_pipeline_stage_produces_expected_output(spark):
    rng = random.Random(17)
    clean_texts = [random_text(rng, 100) for _ in range(12)]
    rows = [
        (doc_id, f"Share this page\n{text}", "ab"[doc_id // 6])
        for doc_id, text in enumerate(clean_texts)
    ]
    unique_text = random_text(rng, 100)
    rows += [
        rows[0],
        (20, "spam " * 50_000, "a"),
        (21, clean_texts[1], "a"),
        (22, f"{clean_texts[2]}!\n{unique_text}", None),
    ]
    rows += [
        (23, replace_random_words(rng, clean_texts[3], 1), "b"),
        *[(None, text, None) for text in EDGE_CASE_TEXTS],
    ]
    extra_columns = {
        "n_chars": length("text").cast("long"),
        "kept": lit("mine"),
        "size": lit("mine"),
    }
    docs = with_clashing_columns(documents(spark, rows)).withColumns(extra_columns)

    results, input_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""))
        results.append(collect(docs, clashing=True))
        assert docs.dtypes == input_dtypes
        for row in results[-1]:
            assert (row["n_chars"], row["kept"], row["size"]) == (
                len(row["text"]),
                "mine",
                "mine",
            )
    filtered_ids, line_dedup_ids, doc_dedup_ids, mixed_ids = (
        [row["doc_id"] for row in result] for result in results
    )

    assert filtered_ids == [0, *range(12), 21, 22, 23]
    assert line_dedup_ids == [0, *range(12), 22, 23]
    assert doc_dedup_ids == [*range(12), 22]
    assert Counter(row["source"] for row in results[-1]) == {"a": 8, "b": 3, None: 2}
    decoded_rows = collect(
        decode_pieces(corpus_pipeline.STAGES[-1][1](spark, docs, ""))
    )
    assert [row["text"] for row in decoded_rows] == [
        unique_text if doc_id == 22 else clean_texts[doc_id] for doc_id in mixed_ids
    ]
