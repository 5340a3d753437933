"""Tests for transducer parity with the SentencePiece library and lossless encode/decode round trips."""

from __future__ import annotations

import os
import random
import struct
from pathlib import Path

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from martsmith.errors import MartsmithError
from martsmith.llm import queries, tokenization
from martsmith.llm.piece_model import PieceKind, PieceModel
from martsmith.llm.piece_transducer import PieceTransducer
from tests.comparison import collect_sorted_rows
from tests.llm.made_up import prose, with_clashing_columns

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  spaces ",
    " " * 53 + "x",
    "\n\t\r\x00",
    "<s><0x41></s>",
    "ﬁ①😀\U0010ffff",
    "=" * 77,
]
EDGE_CASE_TEXTS += [
    "日本語のテキスト",
    "Привет, мир",
    "a" * 3001,
    "if(x){\n\treturn y->z;}",
    prose(0, 50_000),
]


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return tokenization.load_model()


@pytest.fixture(scope="module")
def transducer(model) -> PieceTransducer:
    return PieceTransducer(model)


@pytest.fixture(scope="module")
def library() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        str(Path(os.environ["TOKENIZER_DIR"], tokenization.DEFAULT_MODEL))
    )


def field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a single field in protobuf wire format."""

    def encode_varint(n: int) -> bytes:
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, bytes):
        return encode_varint(field_number * 8 + 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(field_number * 8 + 5) + struct.pack("<f", value)
    return encode_varint(field_number * 8) + encode_varint(value)


def build_unigram_model(
    normaliser_spec: bytes, kind: PieceKind = PieceKind.NORMAL
) -> bytes:
    """Build a serialized unigram model with synthetic scores and no byte-fallback pieces."""
    rng = random.Random(0)
    vocab = [
        "▁",
        "a",
        "b",
        "f",
        "i",
        "1",
        "▁a",
        "ab",
        "ba",
        "aba",
        "▁ab",
        "fi",
        "bz",
        "a▁b",
    ]
    pieces = [
        ("<unk>", 0.0, PieceKind.UNKNOWN),
        *((text, -rng.uniform(1, 6), kind) for text in vocab),
    ]
    entries = (
        field(1, text.encode()) + field(2, score) + field(3, int(piece_kind))
        for text, score, piece_kind in pieces
    )
    return (
        b"".join(field(1, entry) for entry in entries)
        + field(2, field(3, 1))
        + field(3, normaliser_spec)
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.text() | st.text(" \n▁=-*eant"))
def test_shortest_path_encoding_matches_sentencepiece_bpe(transducer, library, text):
    assert transducer.encode([text]).to_pylist() == [library.encode(text)]


def test_encoding_of_concatenated_pieces_matches_sentencepiece_bpe(
    model, transducer, library
):
    rng, texts = random.Random(0), [
        piece.text for piece in model.pieces if piece.kind == PieceKind.NORMAL
    ]
    texts += ["".join(rng.choices(texts, k=4)) for _ in range(5000)]
    assert transducer.encode(texts).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("rules", ["identity", "nmt_nfkc"])
def test_unigram_model_selects_most_likely_segmentation_after_normalisation(rules):
    normaliser_spec = sentencepiece.SentencePieceNormalizer(
        rule_name=rules
    ).serialized_normalizer_spec()
    model_proto = build_unigram_model(
        normaliser_spec + field(3, 1) + field(4, 1) + field(5, 1)
    )
    unigram_transducer = PieceTransducer(PieceModel.parse(model_proto))
    reference = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aaabbb  zﬁ①Ａ\t　é", k=rng.randrange(12)))
        for _ in range(2000)
    ]
    for text, ids, expected in zip(
        texts, unigram_transducer.encode(texts).to_pylist(), reference.encode(texts)
    ):
        assert unigram_transducer.normalise(text) == reference.normalize(text)
        assert sum(map(reference.get_score, ids)) == pytest.approx(
            sum(map(reference.get_score, expected))
        )
        assert reference.decode(ids) == reference.decode(expected)


def test_rejects_model_with_user_defined_pieces():
    with pytest.raises(MartsmithError, match="user-defined"):
        PieceModel.parse(build_unigram_model(b"", PieceKind.USER_DEFINED))


def test_edge_case_texts_round_trip(corpus, model, library):
    encoded = tokenization.encode(corpus(*EDGE_CASE_TEXTS), model)
    expected = [
        (doc_id, library.encode(text), True)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert collect_sorted_rows(encoded, "doc_id", "ids", "round_trip") == expected
    assert collect_sorted_rows(
        tokenization.decode(encoded.drop("text"), model), "doc_id", "text"
    ) == list(enumerate(EDGE_CASE_TEXTS))


def test_decoding_arbitrary_ids_matches_sentencepiece(frame, model, library):
    rng = random.Random(0)
    id_sequences = [
        [rng.randrange(rng.choice([3, 270, 32_000])) for _ in range(rng.randrange(6))]
        for _ in range(500)
    ]
    encoded = frame(
        "n int, ids array<int>", *enumerate([*id_sequences, None, [None, -1, 32_000]])
    )
    decoded = [
        text
        for _, text in collect_sorted_rows(
            tokenization.decode(encoded, model), "n", "text"
        )
    ]
    assert decoded == [*map(library.decode, id_sequences), None, " ⁇ " * 3]


def test_handles_duplicate_rows_nulls_column_name_collisions_and_empty_input(
    frame, corpus, model
):
    docs = frame(
        "doc_id long, text string", (1, "a"), (1, "a"), (None, None), (2, "a▁b")
    )
    encoded = tokenization.encode(
        with_clashing_columns(docs, "ids", "n_tokens", "other"), model
    )
    assert collect_sorted_rows(encoded, "n_tokens", "round_trip", "other") == [
        (None, None, "other"),
        *[(1, True, "other")] * 2,
        (2, False, "other"),
    ]
    assert tokenization.decode(tokenization.encode(corpus(), model), model).isEmpty()


def test_report_token_ids_match_sentencepiece(
    spark, medium_data, sample_texts, library
):
    expected = sorted(
        (doc_id, library.encode(text), True) for doc_id, text in sample_texts.items()
    )
    assert (
        collect_sorted_rows(
            queries.token_ids(spark, medium_data), "doc_id", "ids", "round_trip"
        )
        == expected
    )
