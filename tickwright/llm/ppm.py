"""Byte-level PPM language model (prediction by partial matching: Cleary and Witten, 1984; method C: Moffat, 1990).

Each symbol is coded in the longest context where it was observed. A context with T observations of D distinct symbols
gives a symbol probability count / (T + D) and escapes with probability D / (T + D). After an escape, symbols observed
in the longer context are excluded from the shorter context's T. Below the empty context, the model falls back to a
uniform distribution over the symbols not yet excluded.

The context trie is stored as a DataFrame. An *edge* packs a context and its next symbol into one integer after a
leading sentinel 1 bit, so dropping the last symbol gives the context and dropping the first gives the edge of the
next shorter context.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    inline,
    lit,
    log10,
    shiftright,
    struct,
    zeroifnull,
)

from tickwright.llm.additive_models import AdditiveModel, count_keys
from tickwright.workspace import materialize, scratch_tables

# The alphabet is the 256 byte values plus a boundary symbol, which terminates each text and pads its initial context.
_BOUNDARY, _N_SYMBOLS, _SYMBOL_BITS = 256, 257, 9
_MAX_ORDER = 5
_SYMBOLS_PER_BATCH = 1 << 20


def train_ppm(docs: DataFrame, order: int = 4, fold_case: bool = True) -> AdditiveModel:
    """Train a PPM model on all texts, with contexts of up to `order` UTF-8 bytes. `fold_case` lowercases ASCII letters.

    `with_scores` adds `score`, the log10 probability of a text including its terminator; see also `code_length_bits`.
    Null texts are treated as empty, and duplicate rows are counted each time. With no training data, the model is
    uniform over all symbols.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"The order must lie between 0 and {_MAX_ORDER}, not {order}.")
    extract_ngrams = partial(_iter_ngrams, order=order, fold_case=fold_case)
    counts = count_keys(docs, extract_ngrams)
    trie = _compute_trie_weights(counts, order)

    def score_ngrams(ngrams: DataFrame) -> DataFrame:
        edges = [_edge_key(length) for length in range(order + 1)]
        nodes = ngrams.select(
            "key", explode(array(*edges, *map(_context_key, edges))).alias("node")
        )
        score = zeroifnull(F.sum("weight")) - math.log10(_N_SYMBOLS)
        return nodes.join(trie, "node", "left").groupBy("key").agg(score.alias("score"))

    return AdditiveModel(extract_ngrams, counts, score_ngrams)


def code_length_bits(score: Column) -> Column:
    """Convert a log10 probability to a code length in bits."""
    return -score / math.log10(2)


def _iter_ngrams(
    texts: pa.Array, order: int, fold_case: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (row indices, packed n-grams). Each n-gram is a symbol and the `order` symbols before it."""
    encoded = (
        (pc.ascii_lower(texts) if fold_case else texts)
        .cast(pa.large_binary())
        .to_pylist()
    )
    end_offsets = np.cumsum([len(text) for text in encoded])
    symbols = np.insert(
        np.frombuffer(b"".join(encoded), np.uint8).astype(np.int16),
        end_offsets,
        _BOUNDARY,
    )
    sizes = np.diff(end_offsets, prepend=0) + 1
    pad_positions = np.repeat(np.cumsum(sizes) - sizes, order)
    symbols = np.insert(symbols, pad_positions, _BOUNDARY)
    row_indices = np.insert(
        np.repeat(np.arange(len(texts), dtype=np.int32), sizes), pad_positions, -1
    )
    for start in range(order, len(symbols), _SYMBOLS_PER_BATCH):
        stop = min(start + _SYMBOLS_PER_BATCH, len(symbols))
        ngrams = np.zeros(stop - start, np.int64)
        for lag in range(order, -1, -1):
            ngrams <<= _SYMBOL_BITS
            ngrams |= symbols[start - lag : stop - lag]
        non_padding_mask = row_indices[start:stop] >= 0
        yield row_indices[start:stop][non_padding_mask], ngrams[non_padding_mask]


def _edge_key(context_length: int) -> Column:
    """Return the edge key for the last symbol of the n-gram in `key`, given `context_length` symbols of context."""
    sentinel_bit = 1 << _SYMBOL_BITS * (context_length + 1)
    return col("key") % sentinel_bit + sentinel_bit


def _context_key(edge: Column) -> Column:
    """Return the node key of an edge's context, negated so that contexts and edges can share a table."""
    return -shiftright(edge, _SYMBOL_BITS)


def _compute_trie_weights(counts: DataFrame, order: int) -> DataFrame:
    """Compute the `weight` that each trie `node` (a context or an edge) adds to an n-gram's log10 probability.

    A context contributes its escape probability and the exclusion correction for the next shorter context. An edge
    cancels both and replaces the shorter context's probability with its own. An n-gram can therefore be scored by
    summing the weights of its nodes that exist in the trie.
    """
    context_window = Window.partitionBy(_context_key(col("edge")))
    edge_pairs = [
        struct(_edge_key(length).alias("edge"), _edge_key(length - 1).alias("shorter"))
        for length in range(order + 1)
    ]
    with scratch_tables(counts.sparkSession) as write_scratch:
        edges = write_scratch(
            counts.select(inline(array(*edge_pairs)), "n")
            .groupBy("edge", "shorter")
            .agg(F.sum("n").alias("n"))
            .withColumn("mass", F.sum(col("n") + 1).over(context_window))
        )
        backoff_edges = edges.select("edge", "n", "mass").toDF(
            "shorter", "shorter_n", "shorter_mass"
        )
        joined = edges.join(backoff_edges, "shorter", "left").fillna(
            {"shorter_n": 1, "shorter_mass": _N_SYMBOLS}
        )

        remaining_mass = greatest(
            col("shorter_mass") - F.sum("shorter_n").over(context_window), lit(1)
        )
        escape = log10(
            count("*").over(context_window)
            / col("mass")
            * col("shorter_mass")
            / remaining_mass
        )
        joined = joined.withColumns(
            {
                "escape": escape,
                "is_first": col("edge") == F.min("edge").over(context_window),
            }
        )
        log_ratio = log10(col("n") / col("mass")) - log10(
            col("shorter_n") / col("shorter_mass")
        )
        edge_weights = joined.select("edge", log_ratio - col("escape"))
        context_weights = joined.filter("is_first").select(
            _context_key(col("edge")), "escape"
        )
        return materialize(edge_weights.union(context_weights).toDF("node", "weight"))
