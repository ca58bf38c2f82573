from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricetide.llm import queries
from pricetide.llm.corpus import read_table
from pricetide.llm.packing import (
    PackingConfig,
    assemble_sequences,
    best_fit,
    pack_documents,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_ids_df,
    generate_text,
)
from tests.support import collect_sorted


def expected_chunks(doc_id: int, token_ids: list[int], size: int) -> list[tuple]:
    boundaries = [0, *range((len(token_ids) - 1) % size + 1, len(token_ids) + 1, size)]
    spans = enumerate(zip(boundaries, boundaries[1:]))
    return [
        (doc_id, n, start, end - start, np.array(token_ids[start:end], "<u4").tobytes())
        for n, (start, end) in spans
    ]


def lengths_by_sequence(chunks_df) -> list[list[int]]:
    """Return the chunk lengths of each sequence, asserting that offsets are contiguous from 0."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in collect_sorted(
        chunks_df, "sequence_id", "offset", "length"
    ):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    return list(sequences.values())


@pytest.mark.parametrize(
    "lengths, capacity, sequences",
    [
        ([6, 7, 3, 4], PackingConfig(10), [0, 1, 1, 0]),
        ([1, 1, 1, 1, 1], PackingConfig(10, documents=2), [0, 0, 1, 1, 2]),
        ([8, 5, 5, 3, 1], PackingConfig(10, attention=0.4), [0, 1, 2, 1, 1]),
        # The last chunk fits both open sequences: the second has fewer tokens left, the first less attention budget.
        ([7, 4, 4, 1], PackingConfig(10, weights=(1, 0, 0)), [0, 1, 1, 1]),
        ([7, 4, 4, 1], PackingConfig(10, weights=(1, 0, 1)), [0, 1, 1, 0]),
        ([7, 4, 4, 1], PackingConfig(10, weights=(1, 0, 1), rule="dot"), [0, 1, 1, 1]),
    ],
)
def test_best_fit_matches_known_assignments(lengths, capacity, sequences):
    assert best_fit(np.array(lengths), capacity)[0].tolist() == sequences


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 16), max_size=40),
    st.builds(
        PackingConfig,
        st.just(16),
        st.sampled_from([2, 4, 16]),
        st.sampled_from([0.25, 0.5, 1.0]),
        st.tuples(*[st.integers(0, 3)] * 3),
        st.sampled_from(["norm", "dot"]),
    ),
)
def test_best_fit_matches_brute_force(lengths, capacity):
    limits = (16, capacity.documents, capacity.attention * 16**2)
    sequences = []
    expected = []

    def compute_utilization(chunk_lengths: list[int]) -> list[float]:
        return [
            used / limit
            for used, limit in zip(
                (
                    sum(chunk_lengths),
                    len(chunk_lengths),
                    sum(n * n for n in chunk_lengths),
                ),
                limits,
            )
        ]

    for length in lengths:
        candidates = [(np.inf, len(sequences))]
        for sequence_id, chunk_lengths in enumerate(sequences):
            if (
                min(
                    residual := [
                        1 - utilization
                        for utilization in compute_utilization([*chunk_lengths, length])
                    ]
                )
                >= 0
            ):
                multipliers = (
                    residual
                    if capacity.rule == "norm"
                    else compute_utilization([length])
                )
                candidates.append(
                    (
                        sum(map(np.prod, zip(capacity.weights, residual, multipliers))),
                        sequence_id,
                    )
                )
        sequence_id = min(candidates)[1]
        sequences += [[]] * (sequence_id == len(sequences))
        expected.append([sequence_id, sum(sequences[sequence_id])])
        sequences[sequence_id].append(length)
    assert best_fit(np.array(lengths, int), capacity).T.tolist() == expected


def test_short_documents_fill_sequences(spark, bpe_path):
    chunks_df = pack_documents(documents(spark, [None, "word"] * 9000), bpe_path, 0)
    assert (
        sorted(map(sum, lengths_by_sequence(chunks_df)))
        == [27_000 % 2048] + [2048] * 13
    )


def test_packs_each_token_once_within_capacity_limits(spark, bpe_path, library_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        generate_text(0, 20_000),
        *(generate_text(n % 30, n % 30) for n in range(90)),
    ]
    docs = documents(spark, texts)
    capacity = PackingConfig(64, documents=3, attention=0.5)
    chunks_df = pack_documents(docs, bpe_path, 7, capacity, pool_pieces=500)
    expected = [
        chunk
        for n, text in enumerate(texts)
        for chunk in expected_chunks(n, [*library_ids(text), 7], 64)
    ]
    assert (
        collect_sorted(chunks_df, "doc_id", "piece", "start", "length", "ids")
        == expected
    )
    for lengths in lengths_by_sequence(chunks_df):
        assert sum(lengths) <= 64 and len(lengths) <= 3
        assert len(lengths) == 1 or sum(length**2 for length in lengths) <= 0.5 * 64**2
    assert collect_sorted(
        pack_documents(docs.repartition(5), bpe_path, 7, capacity, pool_pieces=500)
    ) == collect_sorted(chunks_df)


def test_handles_edge_case_ids_and_empty_input(spark, bpe_path, library_ids):
    token_ids = np.array(
        [*library_ids("same row"), 0, *library_ids("two more"), 0], "<u4"
    )
    sequences_df = assemble_sequences(
        pack_documents(make_edge_case_ids_df(spark), bpe_path, 0)
    )
    assert collect_sorted(sequences_df) == [(0, [1, 2], [3, 3], token_ids.tobytes())]
    assert pack_documents(documents(spark, []), bpe_path, 0).collect() == []


def test_sample_sequence_count_is_near_optimal(spark, data_dir, library_ids):
    sample_dir = str(data_dir / "sf0.01")
    chunks_df = queries.packed_pieces(spark, sample_dir)
    texts = collect_sorted(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    expected = [
        chunk
        for n, text in texts
        for chunk in expected_chunks(n, [*library_ids(text), 0], 2048)
    ]
    assert collect_sorted(chunks_df, *chunks_df.columns[:5]) == [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected
    ]
    sequence_lengths = list(map(sum, lengths_by_sequence(chunks_df)))
    assert (
        max(sequence_lengths) <= 2048
        and len(sequence_lengths) <= 1.005 * sum(sequence_lengths) / 2048 + 1
    )
