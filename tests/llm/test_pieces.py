"""Tests for SentencePiece encoding parity with the reference library and round-trip decoding."""

import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from sunledger.llm import viterbi
from sunledger.llm.pieces import (
    DEFAULT_MODEL,
    SPACE_MARKER,
    SentencePieceCodec,
    decode_pieces,
    encode_pieces,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_sorted_rows,
    make_corpus,
    make_random_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def codec(model):
    return SentencePieceCodec(model)


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model)


@settings(max_examples=500, deadline=None)
@given(st.text() | st.text("aeinrst -=\n", max_size=80))
def test_encoding_matches_library_and_round_trips(codec, library, text):
    ids = codec.encode(pa.array([text]))
    assert ids.to_pylist() == [library.encode(text)]
    assert codec.decode(ids).to_pylist() == [text.replace(SPACE_MARKER, " ")]


@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=4), st.floats(-9, -0.1)),
    st.text("ab", max_size=12),
)
def test_viterbi_finds_optimal_unigram_segmentation(scores, text):
    scores = {"a": -3.5, "b": -4.5, **scores}
    pieces = {
        piece: (piece_id, score)
        for piece_id, (piece, score) in enumerate(scores.items())
    }

    def best_score(suffix: str) -> float:
        prefixes = (piece for piece in scores if suffix.startswith(piece))
        return max(
            (scores[prefix] + best_score(suffix[len(prefix) :]) for prefix in prefixes),
            default=0.0,
        )

    search, window, ids = (
        viterbi.ViterbiSearch(pieces, False, [], -1),
        viterbi.LatticeWindow(),
        [],
    )
    for char in text + viterbi.END_SENTINEL:
        committed, window = search.step(window, char)
        ids += committed
    segmentation = [list(scores)[piece_id] for piece_id in ids]
    assert "".join(segmentation) == text
    assert sum(map(scores.get, segmentation)) == pytest.approx(best_score(text))


def make_unigram_model(scores: dict[str, float]) -> bytes:
    """Build a synthetic unigram model without byte fallback, serialized in protobuf wire format."""

    def serialize_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def serialize_piece(text: str, score: float, piece_type: int = 1) -> bytes:
        return serialize_field(
            1,
            serialize_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    return serialize_piece("<unk>", 0, piece_type=2) + b"".join(
        serialize_piece(*entry) for entry in scores.items()
    )


def test_unigram_model_ids_match_library():
    rng = random.Random(0)
    alphabet = f"abc{SPACE_MARKER}"
    pieces = [
        *alphabet,
        *("".join(rng.choices(alphabet, k=rng.randint(2, 4))) for _ in range(40)),
    ]
    # Multiples of 1/64 sum exactly in floating point, so both encoders see the same ties.
    model = make_unigram_model({piece: -rng.randint(100, 400) / 64 for piece in pieces})
    texts = [
        "".join(rng.choices("aabbcc  xy", k=rng.randrange(40))) for _ in range(2000)
    ]
    expected = SentencePieceProcessor(model_proto=model).encode(texts)
    assert SentencePieceCodec(model).encode(pa.array(texts)).to_pylist() == expected


def test_cache_overflow_does_not_change_ids(model, library, monkeypatch):
    monkeypatch.setattr(viterbi, "MAX_STEPS", 7)
    codec = SentencePieceCodec(model)
    for text in (make_random_text(900, seed) for seed in range(3)):
        assert codec.encode(pa.array([text])).to_pylist() == [library.encode(text)]


def test_lattice_window_stays_bounded_on_long_repetitive_text(model, library):
    codec = SentencePieceCodec(model)
    texts = [unit * 3001 for unit in ("a", " ", "-", "=", "the")]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)
    max_piece_length = max(
        len(library.id_to_piece(piece_id)) for piece_id in range(len(library))
    )
    assert (
        max(len(window.text) for window in codec._encoder._windows)
        <= 2 * max_piece_length
    )


def test_edge_case_rows_round_trip(spark, library):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "<s> </s> <unk> <0x41>"),
        (2, "   indented" + " " * 5000),
    ]
    encoded_df = encode_pieces(with_conflicting_columns(make_corpus(spark, rows)))
    expected = [(doc_id, library.encode(text or "")) for doc_id, text, *_ in rows]
    assert to_sorted_rows(encoded_df) == to_sorted_rows(
        (doc_id, ids, len(ids), True) for doc_id, ids in expected
    )
    assert to_sorted_rows(decode_pieces(encoded_df)) == to_sorted_rows(
        (doc_id, text or "") for doc_id, text, *_ in rows
    )


def test_round_trip_flag_is_false_for_lossy_encoding(spark):
    assert (
        not encode_pieces(make_corpus(spark, [(1, f"a{SPACE_MARKER}b")]))
        .first()
        .round_trip
    )


def test_decode_handles_null_special_and_invalid_ids(spark, library):
    word_ids = library.encode("word")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    rows = [
        (1, None),
        (2, [1, None, *word_ids, 2]),
        (3, [*word_ids, -1]),
        (4, [invalid_byte_id]),
    ]
    decoded_df = decode_pieces(
        spark.createDataFrame(rows, "doc_id long, ids array<int>")
    )
    assert to_sorted_rows(decoded_df) == [
        (1, ""),
        (2, "word"),
        (3, library.decode([*word_ids, 0])),
        (4, "\ufffd"),
    ]
