"""Counting and scoring for language models whose score is a sum over the integer keys of a text.

These models grow with the corpus, so they are kept as DataFrames. A bounded number of the most frequent keys is
broadcast, so most scoring happens map-side; the remaining keys are joined against the model. The broadcast limit
does not affect the result.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, log2

from tickwright.llm.arrays import Fields, to_list_array, map_texts, iter_text_slices
from tickwright.llm.documents import document_key, with_lookup
from tickwright.workspace import materialize, scratch_tables

_KEYS_PER_TASK = 2_000_000
# Keys below this count are cheaper to join than to broadcast to every executor.
_MIN_BROADCAST_COUNT = 4

# Takes texts and yields (text indices, keys) arrays in reading order, in chunks of bounded size.
KeyExtractor = Callable[[pa.Array], Iterator[tuple[np.ndarray, np.ndarray]]]


@dataclass(frozen=True)
class AdditiveModel:
    """A key extractor, per-key training `counts`, and a function that adds weight columns to a DataFrame of `key`s."""

    keys_of: KeyExtractor
    counts: DataFrame
    weigh: Callable[[DataFrame], DataFrame]


def count_keys(docs: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Return each `key` with its count `n` across all texts. Tasks pre-aggregate counts up to their memory limit."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(tables)
            .group_by("key", use_threads=False)
            .aggregate([("n", "sum")])
        )
        return pa.table({"key": sums["key"], "n": sums["n_sum"]})

    def count_partition_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for texts in iter_text_slices(batch["text"] for batch in batches):
            for _, keys in extract_keys(texts):
                buffer.append(
                    pa.table(
                        list(np.unique(keys, return_counts=True)), names=["key", "n"]
                    )
                )
                if sum(map(len, buffer)) > _KEYS_PER_TASK:
                    buffer = [merge_counts(buffer)]
                    if len(buffer[0]) > _KEYS_PER_TASK // 2:
                        yield from buffer.pop().to_batches()
        if buffer:
            yield from merge_counts(buffer).to_batches()

    partial_counts = docs.select("text").mapInArrow(
        count_partition_keys, "key bigint, n bigint"
    )
    return materialize(partial_counts.groupBy("key").agg(F.sum("n").alias("n")))


def with_scores(
    docs: DataFrame, *models: AdditiveModel, max_broadcast_keys: int = 1_500_000
) -> DataFrame:
    """Add each model's weight columns, summed over the whole text. Null text is scored as an empty string."""
    model_scores = [
        _sum_weights_by_document(docs, model, max_broadcast_keys) for model in models
    ]
    scores = model_scores[0]
    for next_scores in model_scores[1:]:
        scores = materialize(scores.join(next_scores, "document"))
    return with_lookup(
        docs,
        document_key(),
        scores,
        lambda match: {name: match[name] for name in scores.columns[1:]},
    )


def _sum_weights_by_document(
    docs: DataFrame, model: AdditiveModel, max_broadcast_keys: int
) -> DataFrame:
    frequent_weights = model.weigh(
        _select_frequent_keys(model.counts, max_broadcast_keys)
    )
    weight_types = {
        name: dtype for name, dtype in frequent_weights.dtypes if name != "key"
    }
    weights_bc = docs.sparkSession.sparkContext.broadcast(frequent_weights.toArrow())
    extract_keys = model.keys_of

    def sum_frequent(slices: Iterator[pa.Array]) -> Iterator[Fields]:
        key_index = pd.Index(weights_bc.value["key"].to_numpy())
        # Missing keys get position -1, which selects the appended zero weight.
        weights = {
            name: np.append(weights_bc.value[name].to_numpy(), 0.0)
            for name in weight_types
        }
        for texts in slices:
            sums = {name: np.zeros(len(texts)) for name in weight_types}
            rare_keys = []
            n_rare = np.zeros(len(texts), np.int64)
            for text_indices, keys in extract_keys(texts):
                positions = key_index.get_indexer(keys)
                for name, total in sums.items():
                    total += np.bincount(
                        text_indices, weights[name][positions], len(texts)
                    )
                is_rare = positions < 0
                rare_keys.append(keys[is_rare])
                n_rare += np.bincount(text_indices[is_rare], minlength=len(texts))
            yield sums | {"rare_keys": to_list_array(np.concatenate(rare_keys), n_rare)}

    schema = ", ".join(
        [*(f"{name} double" for name in weight_types), "rare_keys array<bigint>"]
    )
    partial_sums = docs.select(
        document_key().alias("document"),
        map_texts(col("text"), sum_frequent, schema).alias("sums"),
    )
    with scratch_tables(docs.sparkSession) as persist:
        partial_sums = persist(
            partial_sums.select("document", "sums.*").dropDuplicates(["document"])
        )
        weights_bc.unpersist()
        rare_occurrences = partial_sums.select(
            "document", explode("rare_keys").alias("key")
        )
        rare_weights = rare_occurrences.join(
            persist(model.weigh(rare_occurrences.select("key").distinct())), "key"
        )
        terms = partial_sums.select("document", *weight_types).union(
            rare_weights.select("document", *weight_types)
        )
        totals = [
            F.sum(name).cast(dtype).alias(name) for name, dtype in weight_types.items()
        ]
        return materialize(terms.groupBy("document").agg(*totals))


def _select_frequent_keys(counts: DataFrame, max_keys: int) -> DataFrame:
    """Return up to `max_keys` of the most frequent keys. The cutoff comes from a histogram with at most 256 bins."""
    binned = counts.where(col("n") >= _MIN_BROADCAST_COUNT).withColumn(
        "level", floor(4 * log2("n"))
    )
    n_keys = 0
    for level, bin_count in sorted(
        binned.groupBy("level").count().collect(), reverse=True
    ):
        n_keys += bin_count
        if n_keys > max_keys:
            return binned.where(col("level") > level).select("key")
    return binned.select("key")
