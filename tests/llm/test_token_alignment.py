from __future__ import annotations

import hashlib
from collections import Counter
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pricetide.llm import queries
from pricetide.llm.byte_bpe import resolve_tokenizer_path
from pricetide.llm.corpus import read_table
from pricetide.llm.memo import BatchMemoCache
from pricetide.llm.sentence_pieces import PIECE_MODEL_FILE
from pricetide.llm.token_alignment import (
    ID_BITS,
    Aligner,
    align_documents,
    read_tokenizer,
    token_groups,
)
from pricetide.llm.token_links import (
    count_token_links,
    compute_link_support,
    count_links_per_document,
)
from tests.llm.support import (
    EDGE_CASE_ID_TEXTS,
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_ids_df,
    generate_text,
)
from tests.support import collect_sorted

TEXTS = [
    *EDGE_CASE_TEXTS,
    "a▁b",
    "  a  b   c ",
    "<0x41> <unk>",
    "=" * 3001,
    "abab" * 900,
    generate_text(0, 20_000),
    "word",
]


@pytest.fixture(scope="module")
def paths(bpe_path) -> tuple[str, str]:
    return bpe_path, resolve_tokenizer_path(PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def aligner(paths) -> Aligner:
    return Aligner(tuple(map(read_tokenizer, paths)))


@pytest.fixture(scope="module")
def plain_groups(paths):
    """Return a reference aligner that groups the libraries' tokens by byte offset, without anchors or windows."""
    bpe_tokenizer = Tokenizer.from_file(paths[0])
    sp_tokenizer = SentencePieceProcessor(model_file=paths[1])
    bpe_tokenizer.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    non_printable = [byte for byte in range(256) if byte not in printable]
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + n): byte for n, byte in enumerate(non_printable)
    }

    def get_piece_bytes(token_id: int) -> bytes:
        piece = sp_tokenizer.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if sp_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def align_text(text: str | None) -> list[tuple[list[int], list[int]]]:
        encoding = bpe_tokenizer.encode(f" {text}", add_special_tokens=False)
        tokenizations = (
            [
                (token_id, bytes(map(char_to_byte.get, token)))
                for token_id, token in zip(encoding.ids, encoding.tokens)
            ],
            [
                (token_id, get_piece_bytes(token_id))
                for token_id in sp_tokenizer.encode(text or "")
            ],
        )
        if not text or any(
            b"".join(token_bytes for _, token_bytes in tokens) != f" {text}".encode()
            for tokens in tokenizations
        ):
            return []
        end_offsets = [
            list(accumulate(len(token_bytes) for _, token_bytes in tokens))
            for tokens in tokenizations
        ]
        boundaries = np.intersect1d(*end_offsets)
        groups = [([], []) for _ in boundaries]
        for n, tokens in enumerate(tokenizations):
            for (token_id, _), group_index in zip(
                tokens, np.searchsorted(boundaries, end_offsets[n])
            ):
                groups[group_index][n].append(token_id)
        return groups

    return align_text


def expected_report(groups_by_id: dict[int, list]) -> list[tuple]:
    links_by_doc = {
        n: Counter(pair for group in groups for pair in product(*group))
        for n, groups in groups_by_id.items()
    }
    doc_freq = Counter(
        pair for doc_links in links_by_doc.values() for pair in doc_links
    )
    max_doc_freq = Counter()
    for (a, _), n in doc_freq.items():
        max_doc_freq[a] = max(max_doc_freq[a], n)
    report = []
    for doc_id, groups in sorted(groups_by_id.items()):
        doc_links = links_by_doc[doc_id]
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        sizes = (
            *(sum(len(group[n]) for group in groups) for n in (0, 1)),
            len(groups),
            doc_links.total(),
        )
        n_best = sum(
            n
            for pair, n in doc_links.items()
            if doc_freq[pair] == max_doc_freq[pair[0]]
        )
        count_sum = sum(n * doc_freq[pair] for pair, n in doc_links.items())
        report.append(
            (
                doc_id,
                *sizes,
                n_best,
                count_sum,
                serialized and hashlib.sha256(serialized.encode()).hexdigest(),
            )
        )
    return report


def collect_groups(aligned_df) -> dict[int, list]:
    rows = aligned_df.select("doc_id", token_groups("alignment")).collect()
    return {doc_id: list(map(tuple, groups)) for doc_id, groups in rows}


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(" \n\r\tathe'sé한😀=1.▁\xa0\x00") | st.text(), min_size=1, max_size=4
    )
)
def test_windowed_alignment_matches_full_text_alignment(aligner, plain_groups, texts):
    ids, offsets = aligner.align(pa.array(texts))
    expected = [
        [entry for a, b in plain_groups(text) for entry in (*a, *(~n for n in b))]
        for text in texts
    ]
    assert [
        alignment.tolist() for alignment in np.split(ids, offsets[1:-1])
    ] == expected


def test_caches_repeated_words_and_anchors_only_on_shared_word_starts(paths):
    aligner = Aligner(tuple(map(read_tokenizer, paths)))
    for _ in range(2):
        aligner.align(
            pa.array(["unbelievably tokenized " * 99 + "tokenized", "tokenized"])
        )
    assert len(aligner.windows.keys) == 2
    # Byte-level BPE emits a token for each of the three extra spaces; SentencePiece emits one for all three.
    aligner.align(pa.array(["a    b"]))
    assert [len(key) // 4 for key in aligner.windows.keys[2:].to_pylist()] == [2, 4, 2]


def test_full_cache_returns_correct_values_and_retains_hot_keys():
    def to_uppercase(keys: pa.Array) -> pa.Array:
        compute_counts.update(keys.to_pylist())
        return pa.array([key.upper() for key in keys.to_pylist()], pa.large_binary())

    compute_counts = Counter()
    cache = BatchMemoCache(to_uppercase, max_bytes=2000)
    for batch_index in range(200):
        keys = [
            "common",
            *(f"rare {batch_index} {n}" for n in range(batch_index % 5)),
            *["x" * 5000] * (batch_index == 150),
        ]
        assert cache(pa.array(keys)).to_pylist() == [
            key.upper().encode() for key in keys
        ]
    assert compute_counts["common"] == 1 and len(cache.keys) < 70


def test_aligns_edge_case_texts_in_both_directions(spark, paths, plain_groups):
    docs = documents(spark, TEXTS)
    expected = dict(enumerate(map(plain_groups, TEXTS)))
    assert collect_groups(align_documents(docs, *paths)) == expected
    expected_swapped = {
        doc_id: [group[::-1] for group in groups] for doc_id, groups in expected.items()
    }
    assert collect_groups(align_documents(docs, *paths[::-1])) == expected_swapped


def test_counts_links_in_large_group_without_materializing_them():
    ids = np.array([7] * 200_000 + [8] + [~3] * 300_000 + [7, ~3], np.int32)
    _, pairs, n_links = count_links_per_document(ids, np.array([0, len(ids)]))
    assert dict(zip(pairs, n_links)) == {
        7 << ID_BITS | 3: 200_000 * 300_000 + 1,
        8 << ID_BITS | 3: 300_000,
    }


@pytest.mark.parametrize("n_common", [0, 200, 10**6])
def test_link_support_is_independent_of_broadcast_size(
    spark, paths, plain_groups, n_common
):
    texts = [*TEXTS, *(generate_text(n % 20, 40) for n in range(30))]
    aligned_df = align_documents(documents(spark, texts), *paths).checkpoint()
    support_df = compute_link_support(
        aligned_df, count_token_links(aligned_df).checkpoint(), n_common
    )
    expected = expected_report(dict(enumerate(map(plain_groups, texts))))
    assert collect_sorted(support_df) == [(row[0], *row[4:7]) for row in expected]


def test_pairs_missing_from_reference_corpus_have_zero_support(spark, paths):
    counts_df = count_token_links(
        align_documents(documents(spark, ["the", "the the"]), *paths)
    )
    assert collect_sorted(
        compute_link_support(
            align_documents(documents(spark, ["the cat"]), *paths), counts_df
        )
    ) == [(0, 2, 1, 2)]


def test_handles_edge_case_ids(spark, paths, plain_groups):
    expected = {
        doc_id: plain_groups(text) for doc_id, text in EDGE_CASE_ID_TEXTS.items()
    }
    assert (
        collect_groups(align_documents(make_edge_case_ids_df(spark), *paths))
        == expected
    )


@pytest.mark.parametrize(
    "texts", [[], [None, ""], TEXTS], ids=["no rows", "no tokens", "odd texts"]
)
def test_small_table_report_matches_reference(spark, tmp_path, plain_groups, texts):
    documents(spark, texts).drop("notes").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = expected_report(dict(enumerate(map(plain_groups, texts))))
    assert collect_sorted(queries.token_alignments(spark, str(tmp_path))) == expected


def test_sample_report_matches_reference(spark, data_dir, plain_groups):
    sample_dir = str(data_dir / "sf0.001")
    texts = collect_sorted(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    report_df = queries.token_alignments(spark, sample_dir)
    assert report_df.columns == [
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    ]
    assert collect_sorted(report_df) == expected_report(
        {doc_id: plain_groups(text) for doc_id, text in texts}
    )
