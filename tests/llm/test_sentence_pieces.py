from __future__ import annotations

import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from pricetide.llm import queries
from pricetide.llm.byte_bpe import resolve_tokenizer_path
from pricetide.llm.corpus import read_table
from pricetide.llm.sentence_pieces import (
    PIECE_MODEL_FILE,
    Encoder,
    decode_ids,
    encode_documents,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_ids_df,
    generate_text,
)
from tests.support import get_executed_plan, collect_sorted, df_from_tuples

FRAGMENTS = [
    *" \n=-.aeé😀",
    "  ",
    "the",
    "inter",
    "national",
    "ing",
    "=" * 9,
    "aaaaaaa",
]


@pytest.fixture(scope="module")
def model_path() -> str:
    return resolve_tokenizer_path(PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library(model_path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def encoder(model_path) -> Encoder:
    return Encoder(Path(model_path).read_bytes())


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join) | st.text())
@settings(deadline=None, database=None, max_examples=500)
def test_bpe_encoding_matches_sentencepiece(encoder, library, text):
    assert encoder.encode([text]).to_pylist() == [library.encode(text)]


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_encoding_matches_sentencepiece(model_path, byte_fallback):
    # Reuse the vocabulary as a unigram model, with synthetic scores that sum without floating-point error.
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    model = model_pb2.ModelProto.FromString(Path(model_path).read_bytes())
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = (
        model.trainer_spec.UNIGRAM,
        byte_fallback,
    )
    if not byte_fallback:
        del model.pieces[3:259]
    rng = random.Random(0)
    for piece in model.pieces:
        piece.score = -rng.randrange(200, 900) / 64
    texts = [
        generate_text(1, 300),
        generate_text(2, 300).replace(" ", ""),
        "a🙃🙃b 🙃",
        "a" * 301,
    ]
    serialized = model.SerializeToString()
    assert Encoder(serialized).encode(texts).to_pylist() == SentencePieceProcessor(
        model_proto=serialized
    ).encode(texts)


def test_stream_emits_pieces_with_bounded_lookahead(encoder):
    n_read = n_emitted = 0

    def iter_characters():
        nonlocal n_read
        for n_read, character in enumerate("".join(generate_text(1, 5000).split()), 1):
            yield character

    for piece in encoder.stream(iter_characters()):
        assert n_read - n_emitted <= 2 * encoder.max_piece_length
        n_emitted += len(piece)
    assert n_emitted == n_read


def test_edge_case_round_trip_matches_sentencepiece(spark, model_path, library):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 200_000), "a▁b"]
    encoded_df = encode_documents(documents(spark, texts), model_path)
    actual = collect_sorted(
        encoded_df.withColumn("text", decode_ids(spark, "ids", model_path))
    )
    expected_ids = library.encode([text or "" for text in texts])
    assert actual == [
        (n, ids, texts[n] != "a▁b", library.decode(ids) if ids else "")
        for n, ids in enumerate(expected_ids)
    ]


def test_decodes_edge_case_token_ids(spark, model_path, library):
    word_ids = library.encode("word")
    ids_df = df_from_tuples(
        spark,
        "n int, ids array<int>",
        enumerate([None, [], [1, *word_ids, 2], [*word_ids, None, -1], [258]]),
    )
    actual = collect_sorted(ids_df.select("n", decode_ids(spark, "ids", model_path)))
    assert [text for _, text in actual] == [
        None,
        "",
        "word",
        library.decode([*word_ids, 0, 0]),
        "�",
    ]


def test_preserves_edge_case_ids_and_handles_empty_input(spark, model_path):
    assert encode_documents(make_edge_case_ids_df(spark), model_path).count() == 6
    assert encode_documents(documents(spark, []), model_path).collect() == []


def test_sample_matches_sentencepiece_without_shuffle(spark, data_dir, library):
    sample_dir = str(data_dir / "sf0.001")
    encoded_df = queries.sentence_piece_ids(spark, sample_dir)
    expected_ids = [
        (n, library.encode(text))
        for n, text in collect_sorted(
            read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    ]
    assert collect_sorted(encoded_df) == [
        (n, len(ids), ids, True) for n, ids in expected_ids
    ] and "Exchange" not in get_executed_plan(encoded_df)
