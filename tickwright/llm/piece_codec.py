"""SentencePiece encoding and decoding. Both are narrow transformations and need no shuffle."""

from array import array
from collections.abc import Callable
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, size

from tickwright.llm.arrays import Fields, to_list_array, map_texts
from tickwright.llm.documents import with_derived_columns
from tickwright.llm.pieces import (
    SPACE_MARKER,
    START_STEP,
    PieceAutomaton,
    read_model,
    memoize_batch,
)


def encode_pieces(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Tokenize each text in full, adding `token_ids`, `n_tokens` and `round_trips` (whether decoding restores it).

    Null and empty texts produce no ids, and no BOS or EOS token is added. The round trip fails if normalisation
    changes the text, if the model cannot represent a character, or if the text contains U+2581, the SentencePiece
    space marker.
    """
    model_bytes = read_model(model_path)

    def encode(batches: Iterator[pa.Array]) -> Iterator[Fields]:
        automaton = PieceAutomaton(model_bytes)
        decode = _build_decoder(automaton.model)
        encode_cached = memoize_batch(
            lambda misses: {
                pre_token: _viterbi_encode(automaton, pre_token) for pre_token in misses
            }
        )
        for texts in batches:
            distinct, indices, offsets = automaton.pre_tokens(texts)
            packed = _concat_byte_parts(
                pa.array(encode_cached(distinct), pa.binary()).take(indices),
                np.diff(offsets),
            )
            ids = to_list_array(
                np.frombuffer(b"".join(packed), np.int32),
                np.array([len(row) // 4 for row in packed]),
            )
            yield {"ids": ids, "round_trips": pc.equal(decode(ids), texts)}

    def build_columns(encoded: Column) -> dict[str, Column]:
        n_tokens = size(encoded["ids"]).cast("long")
        return {
            "token_ids": encoded["ids"],
            "n_tokens": n_tokens,
            "round_trips": encoded["round_trips"],
        }

    return with_derived_columns(
        docs,
        map_texts(col("text"), encode, "ids array<int>, round_trips boolean"),
        build_columns,
    )


def decode_pieces(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's `token_ids` into a `text` column.

    A null array decodes to an empty string, and control tokens are skipped. Null or out-of-range ids decode as the
    unknown piece, and invalid UTF-8 bytes as U+FFFD.
    """
    model_bytes = read_model(model_path)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(
            _build_decoder(
                sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
            ),
            batches,
        )

    return encoded.withColumn("text", arrow_udf(decode, "string")("token_ids"))


def _viterbi_encode(automaton: PieceAutomaton, pre_token: str) -> bytes:
    """Run the Viterbi forward pass, backtrack the best path and return its token ids packed as 32-bit integers."""
    lattice, ids = [START_STEP], array("i")
    automaton.extend(lattice, pre_token)
    end = len(pre_token)
    while end:
        piece = lattice[end][2]
        ids.extend(automaton.ids_of(piece)[::-1])
        end -= len(piece)
    return ids[::-1].tobytes()


def _build_decoder(
    model: sentencepiece.SentencePieceProcessor,
) -> Callable[[pa.ListArray], pa.Array]:
    def piece_to_bytes(piece_id: int, piece: str) -> bytes:
        if model.is_byte(piece_id):
            return bytes([int(piece[1:-1], 16)])
        is_special = model.is_control(piece_id) or model.is_unknown(piece_id)
        return (
            model.decode([piece_id]) if is_special else piece.replace(SPACE_MARKER, " ")
        ).encode()

    bytes_by_id = pa.array(
        [
            piece_to_bytes(piece_id, model.id_to_piece(piece_id))
            for piece_id in range(len(model))
        ]
    )
    dummy_prefix = b" " if model.normalize("a").startswith(SPACE_MARKER) else b""

    def decode(id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(bytes_by_id)), ids, model.unk_id())
        texts = _concat_byte_parts(
            bytes_by_id.take(ids), id_lists.value_lengths().fill_null(0).to_numpy()
        )
        return pa.array(
            [
                text.removeprefix(dummy_prefix).decode(errors="replace")
                for text in texts
            ],
            pa.string(),
        )

    return decode


def _concat_byte_parts(parts: pa.Array, lengths: np.ndarray) -> list[bytes]:
    return pc.binary_join(to_list_array(parts, lengths), b"").to_pylist()
