"""Test encoding, decoding and token counting against the sentencepiece package for BPE and unigram models."""

import math
import random
import struct

import pytest
import sentencepiece

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect,
    documents,
    random_text,
    with_clashing_columns,
)
from tickwright.llm.piece_codec import decode_pieces, encode_pieces
from tickwright.llm.pieces import PieceAutomaton, read_model
from tickwright.llm.token_counts import count_tokens, terminal_counts
from tickwright.operators.rows import create_local_dataframe


def build_synthetic_unigram_model(byte_fallback: bool = True) -> bytes:
    """Serialize a unigram model protobuf field by field, assigning random scores to substrings of synthetic words."""

    def serialize_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def serialize_piece(text: str, score: float, piece_type: int) -> bytes:
        return serialize_field(
            1,
            serialize_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    rng = random.Random(12)
    words = [f"▁{word}" for word in random_text(rng, 80).split()]
    substrings = sorted(
        {
            word[i : i + size]
            for word in words
            for i in range(len(word))
            for size in range(1, 6)
        }
    )
    normal_type, unknown_type, byte_type = 1, 2, 6
    pieces = [serialize_piece("<unk>", 0, unknown_type)]
    pieces += [
        serialize_piece(f"<0x{value:02X}>", 0, byte_type)
        for value in range(256)
        if byte_fallback
    ]
    pieces += [
        serialize_piece(text, -rng.randint(8, 64) / 8, normal_type)
        for text in substrings
    ]
    unigram_field = b"\x18\x01"
    byte_fallback_field = bytes([0x98, 0x02, byte_fallback])
    keep_whitespace_field = b"\x20\x00"
    return (
        b"".join(pieces)
        + serialize_field(2, unigram_field + byte_fallback_field)
        + serialize_field(3, keep_whitespace_field)
    )


@pytest.fixture(scope="module", params=["bpe", "unigram"])
def model_path(request, tmp_path_factory):
    path = tmp_path_factory.mktemp("model") / "pieces.model"
    path.write_bytes(
        read_model() if request.param == "bpe" else build_synthetic_unigram_model()
    )
    return str(path)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(13)
    alphabet = [
        *"aeinst .,;-=()\n\t\r01",
        "  ",
        "the",
        "ing",
        "ß",
        "привет",
        "漢",
        "𝔘",
        "<s>",
        "<0x41>",
    ]
    noisy_texts = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 80))) for _ in range(400)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *noisy_texts,
        " " * 70,
        "the" * 30_000,
        *(random_text(rng, 2000) for _ in range(5)),
    ]


def test_token_ids_match_sentencepiece_and_round_trip(spark, model_path, texts):
    processor = sentencepiece.SentencePieceProcessor(model_file=model_path)
    encoded_df = encode_pieces(
        with_clashing_columns(documents(spark, enumerate(texts))), model_path
    )
    rows = collect(decode_pieces(encoded_df, model_path), clashing=True)
    for row, text in zip(rows, texts, strict=True):
        ids = processor.encode(text or "")
        assert (row["token_ids"], row["n_tokens"], row["round_trips"], row["text"]) == (
            ids,
            len(ids),
            True,
            text or "",
        )


def test_token_counts_match_sentencepiece(spark, model_path, texts):
    processor = sentencepiece.SentencePieceProcessor(model_file=model_path)
    rows = [*enumerate(texts), (None, "kalo " * 500_000), (None, "kalo " * 500_000)]
    result_rows = collect(
        count_tokens(with_clashing_columns(documents(spark, rows)), model_path),
        clashing=True,
    )
    assert len(result_rows) == len(rows)
    assert [row["n_tokens"] for row in result_rows] == [
        len(processor.encode(row["text"] or "")) for row in result_rows
    ]


def test_consecutive_unknown_characters_form_one_token_without_byte_fallback(
    spark, texts, tmp_path
):
    path = tmp_path / "pieces.model"
    path.write_bytes(build_synthetic_unigram_model(byte_fallback=False))
    processor = sentencepiece.SentencePieceProcessor(model_file=str(path))
    docs = documents(spark, enumerate(texts))
    expected = processor.encode([text or "" for text in texts])

    decoded_rows = collect(decode_pieces(encode_pieces(docs, str(path)), str(path)))
    assert [row["token_ids"] for row in decoded_rows] == expected
    assert [row["text"] for row in decoded_rows] == [
        processor.decode(ids) for ids in expected
    ]
    assert [row["n_tokens"] for row in collect(count_tokens(docs, str(path)))] == list(
        map(len, expected)
    )


def test_shared_prefix_is_scored_once():
    automaton = PieceAutomaton(build_synthetic_unigram_model())
    extend_calls = []
    original_extend = automaton.extend
    automaton.extend = lambda path, character: (
        extend_calls.append(character),
        original_extend(path, character),
    )
    terminals = terminal_counts(automaton, ["▁kalo", "▁kami", "▁ka", "▁kaloren"])

    assert len(extend_calls) == len("▁ka" + "lo" + "mi" + "ren")
    for pre_token, (n_tokens, score) in terminals.items():
        ids = automaton.model.encode(pre_token[1:])
        assert (n_tokens, score) == (
            len(ids),
            math.fsum(automaton.model.get_score(ids)),
        )


def test_handles_invalid_token_ids_and_literal_whitespace_marker(spark):
    # Deliberately malformed input: out-of-range ids, a null id and a lone continuation byte.
    ids = [None, [], [1, 264, 2], [None, 10**6], [131]]
    token_ids_df = create_local_dataframe(
        spark, "row int, token_ids array<int>", enumerate(ids)
    )
    assert [row["text"] for row in collect(decode_pieces(token_ids_df))] == [
        "",
        "",
        "a",
        "⁇  ⁇ ",
        "\ufffd",
    ]
    assert [
        row["round_trips"]
        for row in collect(encode_pieces(documents(spark, [(1, "a▁b")])))
    ] == [False]
