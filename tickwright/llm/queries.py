"""Queries that run each corpus operator with production settings on a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, regexp_extract, zeroifnull

from tickwright.llm.additive_models import with_scores
from tickwright.llm.jaccard import cluster_near_duplicates
from tickwright.llm.line_dedup import remove_repeated_lines
from tickwright.llm.mixing import cyclic_weights, mix_sources
from tickwright.llm.piece_codec import encode_pieces
from tickwright.llm.pivot_index import cluster_near_duplicate_vectors
from tickwright.llm.ppm import code_length_bits, train_ppm
from tickwright.llm.quality import apply_quality_rules
from tickwright.llm.sharding import assign_shards, build_exact_duplicate_links
from tickwright.llm.token_counts import count_tokens
from tickwright.llm.url_reputation import UrlRule, classify_urls
from tickwright.llm.word_model import train_word_model
from tickwright.workspace import escape_glob

SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the table at `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{escape_glob(str(data_dir))}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document (`taken`), with weights 5, 2 and 1 cycled over the sorted sources."""
    docs = read_corpus_table(spark, data_dir)
    mixed = mix_sources(
        docs, cyclic_weights(docs, SOURCE_WEIGHTS), max_epochs=MAX_EPOCHS
    )
    n_sampled_words = (col("copies") * col("size")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "copies"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to its host's reputation.

    The trailing number in a page's URL path is its `doc_id`, the join key to the labels table. A page counts as a bad
    outcome if its document is labelled as low quality or toxic.
    """
    pages, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("pages", "labels")
    )
    doc_id = regexp_extract("url", r"^[^?#]*/(\d+)(/|\.html)?([?#]|\z)", 1).try_cast(
        "long"
    )
    labelled = pages.select("url", doc_id.alias("doc_id")).join(
        labels.select("doc_id", "quality", "toxic"), "doc_id"
    )
    outcomes = labelled.withColumn(
        "is_bad", (col("quality") == 0) | (col("toxic") == 1)
    )
    classified = classify_urls(pages, outcomes, URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "bad_share", "bad_share_bound"
    )


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, using a Jaccard threshold of 0.8 on sets of word 5-grams."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir))


def ppm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under PPM and word unigram models, both trained with a 1/7 holdout."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 7
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", fold.eqNullSafe(2))
    train_docs = docs.filter(~col("held_out"))
    word_model, n_training_tokens = train_word_model(train_docs)
    return with_scores(docs, word_model, train_ppm(train_docs)).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(n_training_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        code_length_bits(col("score")).alias("code_bits"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count, connected component and `kept` flag, using a cosine threshold of 0.9."""
    return cluster_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and `kept` flag, using `source` as the host column."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    flagged = apply_quality_rules(read_corpus_table(spark, data_dir))
    return flagged.select(
        "doc_id", *count_cols, "base_failed", "kept", "n_lines_removed"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing lines within edit distance 1 of an earlier line."""
    return remove_repeated_lines(read_corpus_table(spark, data_dir)).select(
        "doc_id", "text", "n_lines_removed"
    )


def token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count."""
    return count_tokens(read_corpus_table(spark, data_dir), model_path).select(
        "doc_id", "n_tokens", "token_score"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, co-locating exact duplicates. Null text has size 0."""
    checksum = zeroifnull(crc32(col("text").cast("binary")))
    docs = read_corpus_table(spark, data_dir).withColumn("text_crc32", checksum)
    size_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    sharded = assign_shards(docs, build_exact_duplicate_links(docs), n_shards=16)
    return sharded.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def piece_ids(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to the original text."""
    encoded = encode_pieces(read_corpus_table(spark, data_dir), model_path)
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trips")
