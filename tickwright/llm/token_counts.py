"""Count tokens without generating token ids, using dynamic programming over a trie of pre-tokens.

The best segmentation of a prefix does not depend on what follows it. Each task therefore inserts its distinct
pre-tokens into a trie, runs one forward step per node, and records the count and score at each terminal node.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickwright.llm.arrays import Fields, map_texts
from tickwright.llm.documents import with_derived_columns
from tickwright.llm.pieces import START_STEP, PieceAutomaton, read_model, memoize_batch

# Sentinel key under which a terminal trie node stores its pre-token; all other keys are characters.
_TERMINAL = ""


def count_tokens(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add the SentencePiece token count (`n_tokens`) and natural log probability (`token_score`) of each full text.

    Both are 0 for null and empty texts. Requires no shuffle.
    """
    model = read_model(model_path)

    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[Fields]:
        automaton = PieceAutomaton(model)
        get_terminal_counts = memoize_batch(partial(terminal_counts, automaton))
        for texts in batches:
            unique_pre_tokens, inverse, offsets = automaton.pre_tokens(texts)
            row_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
            pre_token_stats = (
                np.array(get_terminal_counts(unique_pre_tokens), float).reshape(-1, 2).T
            )
            counts, scores = (
                np.bincount(row_indices, values[inverse], len(texts))
                for values in pre_token_stats
            )
            yield {
                "n_tokens": counts.astype(np.int64),
                "token_score": scores.astype(float),
            }

    stats = map_texts(
        col("text"), count_batch_tokens, "n_tokens bigint, token_score double"
    )
    return with_derived_columns(
        docs,
        stats,
        lambda value: {name: value[name] for name in ("n_tokens", "token_score")},
    )


def terminal_counts(
    automaton: PieceAutomaton, pre_tokens: Sequence[str]
) -> dict[str, tuple[int, float]]:
    """Return the token count and score of each pre-token, running one forward step per distinct prefix."""
    root = {}
    for pre_token in pre_tokens:
        node = root
        for character in pre_token:
            node = node.get(character) or node.setdefault(character, {})
        node[_TERMINAL] = pre_token

    stats, path, stack = {}, [START_STEP], [root]
    while stack:
        if not stack[-1]:
            del stack[-1], path[-1]
            continue
        character, child = stack[-1].popitem()
        if character == _TERMINAL:
            _, score, _, n_tokens = path[-1]
            stats[child] = (n_tokens, score)
        else:
            automaton.extend(path, character)
            stack.append(child)
    return stats
