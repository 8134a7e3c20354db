"""Convert raw documents to token ids for a training mix: filter, deduplicate, mix and encode.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; all but the last preserve the schema of `docs`.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from tickwright.llm.documents import has_word
from tickwright.llm.jaccard import drop_near_duplicates
from tickwright.llm.line_dedup import remove_repeated_lines
from tickwright.llm.mixing import cyclic_weights, mix_sources, repeat_documents
from tickwright.llm.piece_codec import encode_pieces
from tickwright.llm.quality import apply_quality_rules
from tickwright.llm.queries import MAX_EPOCHS, SOURCE_WEIGHTS, read_corpus_table
from tickwright.session import build_session
from tickwright.workspace import materialize

_READ_COLUMNS = ("doc_id", "text", "source")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and keep documents that pass the quality rules. Null and empty texts are dropped."""
    return _restore_columns(
        apply_quality_rules(_pack_passthrough_columns(docs)).filter("kept"),
        docs,
        col("n_lines_removed") > 0,
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and drop documents that lose all their words."""
    is_changed = col("n_lines_removed") > 0
    deduplicated_df = remove_repeated_lines(_pack_passthrough_columns(docs))
    return _restore_columns(
        deduplicated_df.filter(~is_changed | has_word(col("text"))), docs, is_changed
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Texts without words are not clustered."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, emitting each document zero to three times. Copies keep the original id."""
    mixed_df = mix_sources(
        _pack_passthrough_columns(docs),
        cyclic_weights(docs, SOURCE_WEIGHTS),
        max_epochs=MAX_EPOCHS,
    )
    return _restore_columns(repeat_documents(mixed_df), docs, lit(False))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row of the mix as SentencePiece token ids. A null text produces no tokens."""
    return encode_pieces(docs).select(
        "doc_id", "source", "token_ids", "n_tokens", "round_trips"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("source_mix", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing intermediate results as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Pack passthrough columns into a struct so that operator columns with the same name cannot overwrite them."""
    passthrough_columns = [
        _quoted_col(name) for name in docs.columns if name not in _READ_COLUMNS
    ]
    return docs.select(*_READ_COLUMNS, struct(*passthrough_columns).alias("others"))


def _restore_columns(
    result_df: DataFrame, docs: DataFrame, is_changed: Column
) -> DataFrame:
    """Restore the columns of `docs`, recomputing `n_chars` for rows whose text changed."""
    columns = {
        name: col(name) if name in _READ_COLUMNS else col("others")[name]
        for name in docs.columns
    }
    if "n_chars" in columns:
        columns["n_chars"] = when(is_changed, length("text")).otherwise(
            columns["n_chars"]
        )
    return result_df.select(*[column.alias(name) for name, column in columns.items()])


def _quoted_col(name: str) -> Column:
    return col("`{}`".format(name.replace("`", "``")))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("source", help="the data folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids as Parquet")
    options = parser.parse_args()
    run(build_session(), options.source).write.parquet(options.output)
