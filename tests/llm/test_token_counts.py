from __future__ import annotations

from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from pricetide.llm import queries
from pricetide.llm.byte_bpe import ByteBpe, read_byte_bpe, resolve_tokenizer_path
from pricetide.llm.corpus import read_table
from pricetide.llm.token_counts import count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_ids_df,
    generate_text,
)
from tests.support import collect_sorted

FRAGMENTS = [
    *"  \n\t'''stdmS1²!é\xa0\x85\x1c ࢏😀\0",
    "re",
    "ve",
    "ll",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]


@pytest.fixture(scope="module")
def tokenizer(bpe_path) -> ByteBpe:
    return ByteBpe(read_byte_bpe(bpe_path))


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=10).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
@settings(deadline=None, database=None, max_examples=1000)
def test_encoded_pre_tokens_match_library_ids(tokenizer, library_ids, texts):
    pre_tokens = tokenizer.pre_tokens(pa.array(texts))
    token_ids = [
        tokenizer.ids(pre_token)
        for pre_token in pre_tokens.vocabulary.take(pre_tokens.codes).to_pylist()
    ]
    assert [
        sum(token_ids[start:end], []) for start, end in pairwise(pre_tokens.bounds)
    ] == list(map(library_ids, texts))


@pytest.mark.parametrize("n_frequent", [0, 40, 400_000])
def test_token_counts_match_library_for_any_join_split(
    spark, bpe_path, library_ids, as_if_large, n_frequent
):
    texts = [
        *EDGE_CASE_TEXTS,
        "1\n2\n13\n14",
        " a" * 1024,
        " a" * 1025,
        generate_text(1, 200_000),
        *[generate_text(2, 50)] * 3,
    ]
    counts = [len(library_ids(text)) for text in texts]
    expected = [
        (doc_id, len((texts[doc_id] or "").encode()), count, count > 1024)
        for doc_id, count in enumerate(counts)
    ]
    assert (
        collect_sorted(
            count_tokens(documents(spark, texts), bpe_path, n_frequent=n_frequent)
        )
        == expected
    )


def test_handles_edge_case_ids_invalid_utf8_and_empty_input(spark, bpe_path):
    assert collect_sorted(count_tokens(make_edge_case_ids_df(spark), bpe_path)) == [
        (1, 8, 2, False),
        (2, 8, 2, False),
    ]
    # The text is deliberately invalid UTF-8.
    invalid_utf8_df = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a\xff").cast("string").alias("text")
    )
    assert collect_sorted(count_tokens(invalid_utf8_df, bpe_path)) == [(0, 4, 2, False)]
    assert count_tokens(documents(spark, []), bpe_path).collect() == []


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError):
        read_byte_bpe(resolve_tokenizer_path("word_bpe_49k.json"))


def test_sample_data_token_counts_match_library(spark, data_dir, library_ids):
    input_dir = str(data_dir / "sf0.001")
    texts = collect_sorted(read_table(spark, input_dir, "documents"), "doc_id", "text")
    counts_df = queries.document_token_counts(spark, input_dir)
    assert collect_sorted(counts_df, "doc_id", "n_tokens") == [
        (doc_id, len(library_ids(text))) for doc_id, text in texts
    ]
