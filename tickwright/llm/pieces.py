"""Viterbi segmentation using an Aho-Corasick automaton built from a SentencePiece vocabulary.

For a unigram model, the segmentation is the path with the highest total log probability. A BPE model only ranks its
pieces, so probabilities are derived from the ranks using Zipf's law. That alone does not reproduce the segmentation
a language model was trained on. For BPE, a piece may therefore follow another only if applying the merges to their
concatenation yields exactly those two pieces, which makes the best path match the model's own segmentation.
"""

import math
import os
import re
from collections.abc import Callable, Sequence
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece

SPACE_MARKER = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"

_UNKNOWN_PENALTY = 10.0
_BIGRAM_BUCKETS = 1 << 22
# Per-task entry limit for the piece-pair cache and the pre-token result cache.
_MAX_CACHE_SIZE = 400_000

# Best path for a prefix: (automaton state, score, last piece, token count).
LatticeStep = tuple[int, float, str, int]
START_STEP: LatticeStep = (0, 0.0, "", 0)
_NO_PATH: LatticeStep = (0, -math.inf, "", 0)


def read_model(path: str | None = None) -> bytes:
    """Read a model file, by default `DEFAULT_MODEL` in `$TOKENIZER_DIR`. Executors receive the bytes, not the path."""
    return Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()


class PieceAutomaton:
    """Matches all pieces ending at each character. Uses sentencepiece only to load the model and normalise text."""

    def __init__(self, model_file: bytes) -> None:
        self.model = model = sentencepiece.SentencePieceProcessor(
            model_proto=model_file
        )
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        self._ids = dict(zip(model.id_to_piece(normal_ids), normal_ids))
        self._scores = dict(zip(self._ids, model.get_score(normal_ids)))
        self._characters = {piece for piece in self._ids if len(piece) == 1}
        self._may_follow = None
        if not _is_unigram(model):
            self._may_follow = lru_cache(_MAX_CACHE_SIZE)(
                partial(_is_valid_bpe_pair, self._scores)
            )
            zipf_weights = 1 / np.arange(1, len(normal_ids) + 1)
            self._scores = dict(
                zip(self._ids, np.log(zipf_weights / zipf_weights.sum()).tolist())
            )
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        byte_ids = model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        self._byte_ids = byte_ids if all(model.is_byte(byte_ids)) else None
        unknown_pattern = f"[^{re.escape(''.join(set(''.join(self._ids))))}]"
        self._unknown_runs = (
            None
            if self._byte_ids
            else re.compile(f"({unknown_pattern}){unknown_pattern}+")
        )
        self._is_joinable = np.zeros(_BIGRAM_BUCKETS, bool)
        bigrams = "".join(
            {first + second for piece in self._ids for first, second in pairwise(piece)}
        )
        self._is_joinable[_hash_bigrams(bigrams)[::2]] = True
        self._link_states()

    def pre_tokens(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Normalise and split texts, returning the distinct pre-tokens, their indices in order, and per-text offsets.

        Texts are split between characters that are never adjacent in any piece, so segmentation is unaffected.
        Models without byte fallback treat a run of unknown characters as one token, so only the first is kept.
        """
        normalised = self.model.normalize(texts.cast(pa.large_binary()).to_pylist())
        if self._unknown_runs:
            normalised = [
                self._unknown_runs.sub(r"\1", text.decode()).encode()
                for text in normalised
            ]
        data = b"".join(normalised)
        char_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
        text_offsets = np.cumsum([0, *map(len, normalised)])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[
            char_offsets[1:][~self._is_joinable[_hash_bigrams(data.decode())]]
        ] = is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        parts = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        encoded = parts.dictionary_encode()
        return (
            encoded.dictionary.to_pylist(),
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, text_offsets),
        )

    def extend(self, lattice: list[LatticeStep], characters: str) -> None:
        """Extend the Viterbi lattice in place by one step per character. Ties go to the longer piece."""
        children = self._children
        outputs = self._outputs
        is_valid_pair = self._may_follow
        state = lattice[-1][0]
        for character in characters:
            while (next_state := children[state].get(character)) is None and state:
                state = self._failures[state]
            state = next_state or 0

            best, output = _NO_PATH, outputs[state]
            while output:
                piece, offset, piece_score, output = output
                _, score, prev_piece, n_ids = lattice[offset]
                score += piece_score
                if score > best[1] and (
                    is_valid_pair is None or is_valid_pair(prev_piece, piece)
                ):
                    best = (state, score, piece, n_ids + 1)
                    if is_valid_pair:
                        break  # BPE merging is deterministic, so no other piece can be valid here.
            if character not in self._characters:
                _, score, _, n_ids = lattice[-1]
                if score + self._unknown_score > best[1]:
                    best = (
                        state,
                        score + self._unknown_score,
                        character,
                        n_ids + len(self.ids_of(character)),
                    )
            lattice.append(best)

    def ids_of(self, piece: str) -> list[int]:
        """Return a piece's ids. Out-of-vocabulary characters fall back to byte ids if available, else the unknown id."""
        if piece in self._ids:
            return [self._ids[piece]]
        return (
            [self._byte_ids[byte] for byte in piece.encode()]
            if self._byte_ids
            else [self.model.unk_id()]
        )

    def _link_states(self) -> None:
        """Build the trie of piece prefixes breadth-first, with a failure link to each state's longest proper suffix.

        Outputs form a linked list of (piece, negated length, score, next shorter output).
        """
        states = {"": 0}
        self._children, self._failures, self._outputs = [{}], [0], [None]
        for prefix in sorted(
            {piece[: end + 1] for piece in self._ids for end in range(len(piece))},
            key=len,
        ):
            suffix = prefix[1:]
            while suffix not in states:
                suffix = suffix[1:]
            next_output = self._outputs[states[suffix]]
            self._children[states[prefix[:-1]]][prefix[-1]] = states[prefix] = len(
                states
            )
            self._children.append({})
            self._failures.append(states[suffix])
            is_piece = prefix in self._ids
            self._outputs.append(
                (prefix, -len(prefix), self._scores[prefix], next_output)
                if is_piece
                else next_output
            )


def memoize_batch(
    compute: Callable[[list[str]], dict],
) -> Callable[[Sequence[str]], list]:
    """Wrap `compute` in a bounded cache. For each batch of distinct pre-tokens, only cache misses are computed."""
    cache = {}

    def get_or_compute(pre_tokens: Sequence[str]) -> list:
        if len(cache) > _MAX_CACHE_SIZE:
            cache.clear()
        cache.update(
            compute([pre_token for pre_token in pre_tokens if pre_token not in cache])
        )
        return [cache[pre_token] for pre_token in pre_tokens]

    return get_or_compute


def _is_valid_bpe_pair(merge_scores: dict[str, float], before: str, piece: str) -> bool:
    """Return whether BPE merges on `before + piece` (highest score first, leftmost on ties) yield those two pieces."""
    parts = list(before + piece)
    get_score = merge_scores.get
    no_merge = -math.inf
    scores = [get_score(first + second, no_merge) for first, second in pairwise(parts)]
    while scores and (best_score := max(scores)) > no_merge:
        i = scores.index(best_score)
        parts[i] += parts.pop(i + 1)
        del scores[i]
        if i:
            scores[i - 1] = get_score(parts[i - 1] + parts[i], no_merge)
        if i < len(scores):
            scores[i] = get_score(parts[i] + parts[i + 1], no_merge)
    return parts == ([before, piece] if before else [piece])


def _hash_bigrams(text: str) -> np.ndarray:
    """Hash each character bigram. Collisions are harmless: they only produce longer pre-tokens."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return (code_points[:-1] * np.uint32(2053) + code_points[1:]) & np.uint32(
        _BIGRAM_BUCKETS - 1
    )


def _is_unigram(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Probe for n-best encoding, which only unigram models support; sentencepiece does not expose the model type."""
    try:
        model.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return False
    return True
