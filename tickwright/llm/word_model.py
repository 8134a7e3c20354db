"""A word unigram model with add-one (Laplace) smoothing, used as a baseline for other language models."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log10, zeroifnull

from tickwright.llm.additive_models import AdditiveModel, count_keys
from tickwright.llm.arrays import hash_words

_END_OF_TEXT = 0


def train_word_model(docs: DataFrame) -> tuple[AdditiveModel, int]:
    """Train a unigram model on all texts and return it with the total token count N.

    Tokens are ASCII-lowercased words plus one end-of-text token per text. `with_scores` adds `n_tokens`, `n_known`
    and `base_score`, the sum of log10((count + 1) / (N + distinct tokens + 1)).
    """
    counts = count_keys(docs, _iter_token_hashes)
    n_tokens, vocab_size = counts.agg(zeroifnull(F.sum("n")), count("*")).first()

    def compute_weights(keys: DataFrame) -> DataFrame:
        return keys.join(counts, "key", "left").select(
            "key",
            lit(1).cast("long").alias("n_tokens"),
            col("n").isNotNull().cast("long").alias("n_known"),
            log10((zeroifnull("n") + 1) / (n_tokens + vocab_size + 1)).alias(
                "base_score"
            ),
        )

    return AdditiveModel(_iter_token_hashes, counts, compute_weights), n_tokens


def _iter_token_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    word_rows, hashes = hash_words(pc.ascii_lower(texts))
    row_indices = np.arange(len(texts))
    end_offsets = np.searchsorted(word_rows, row_indices, "right")
    yield np.insert(word_rows, end_offsets, row_indices), np.insert(
        hashes.view(np.int64), end_offsets, _END_OF_TEXT
    )
