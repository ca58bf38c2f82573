from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricetide.llm import bwt, queries
from pricetide.llm.anchors import Segments
from pricetide.llm.repeated_passages import (
    RepeatSearchConfig,
    find_repeats,
    remove_repeats,
)
from tests.llm.support import (
    EDGE_CASE_ID_TEXTS,
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_ids_df,
    generate_text,
)
from tests.support import collect_sorted


def brute_force_passages(
    texts: list[str | None], length: int
) -> list[tuple[list[dict], bytes]]:
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + length] for data in encoded for i in range(len(data) - length + 1)
    )
    results = []
    for data in encoded:
        repeat_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if window_counts[data[i : i + length]] > 1:
                repeat_mask[i : i + length] = b"\1" * length
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", repeat_mask)
        ]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_repeated in zip(data, repeat_mask)
                    if not is_repeated
                ),
            )
        )
    return results


def assert_equals_brute_force(
    spark, texts: list[str | None], config: RepeatSearchConfig
) -> None:
    actual = collect_sorted(
        find_repeats(documents(spark, texts), config), "doc_id", "spans", "kept"
    )
    assert actual == [
        (n, *result)
        for n, result in enumerate(brute_force_passages(texts, config.min_length))
    ]


@given(
    st.lists(st.text("ab\0", max_size=40), min_size=1, max_size=4), st.integers(1, 45)
)
@settings(deadline=None, database=None)
def test_bwt_merge_produces_sorted_suffixes(shards, depth):
    transforms, suffix_arrays = zip(
        *(bwt.transform(np.frombuffer(shard.encode(), np.uint8)) for shard in shards)
    )
    interleave, lcp = bwt.merge(transforms, depth)
    suffixes = [
        shard[i : i + depth]
        for shard, suffix_array in zip(shards, suffix_arrays)
        for i in suffix_array
    ]
    merged = [suffixes[row] for row in interleave]
    assert merged == sorted(suffixes)
    for previous, current, lcp_length in zip(merged, merged[1:], lcp[1:]):
        assert previous[:lcp_length] == current[:lcp_length] and (
            lcp_length == depth
        ) == (previous == current)


def test_bwt_merge_skips_resolved_rows_in_later_passes(monkeypatch):
    original_refine, row_counts = bwt._refine, []
    monkeypatch.setattr(
        bwt,
        "_refine",
        lambda *args: row_counts.append(len(args[1])) or original_refine(*args),
    )
    shared_passages = [generate_text(n, 3 * n) for n in range(1, 15)]
    shards = (
        "".join(
            passage + generate_text(100 * shard + n, 60)
            for n, passage in enumerate(shared_passages)
        )
        for shard in (1, 2, 3)
    )
    bwt.merge(
        [bwt.transform(np.frombuffer(shard.encode(), np.uint8))[0] for shard in shards],
        200,
    )
    assert (
        len(row_counts) == 6
        and row_counts == sorted(set(row_counts), reverse=True)
        and row_counts[-1] < row_counts[0] / 4
    )


@given(
    st.lists(st.text("ab", max_size=80), min_size=1, max_size=4),
    st.integers(1, 24),
    st.integers(0, 12),
)
@settings(deadline=None, database=None)
def test_each_window_has_one_content_defined_anchor(texts, anchor_bytes, extra_bytes):
    window_size = anchor_bytes + extra_bytes
    anchor_by_window = {}
    window_starts = []
    segments = Segments.of(pa.array(texts), window_size, anchor_bytes)
    for text_index, start, end, anchor in zip(
        segments.text, segments.start, segments.end, segments.anchor
    ):
        for i in range(start, end - window_size + 1):
            window_starts.append((text_index, i))
            assert (
                anchor_by_window.setdefault(
                    texts[text_index][i : i + window_size], anchor
                )
                == anchor
            )
    assert window_starts == [
        (n, i)
        for n, text in enumerate(texts)
        for i in range(len(text) - window_size + 1)
    ]


def test_injected_repeats_match_brute_force(spark):
    passage = generate_text(0, 80)
    min_length_passage = "".join(f"{n:04d}" for n in range(50))
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(n, 30 + n)} {passage[n:]} {generate_text(-n, 40)}"
            for n in range(1, 12)
        ),
        *[generate_text(20, 100)] * 3,
        f"A{min_length_passage}B",
        f"C{min_length_passage}D",
        f"E{min_length_passage[::-1][:199]}F",
        f"G{min_length_passage[::-1][:199]}H",
        # A repeated passage split across adjacent documents must not match.
        generate_text(30, 60) + min_length_passage[:100],
        min_length_passage[100:] + generate_text(31, 60),
        f"{generate_text(32, 60)} {generate_text(33, 9)} {generate_text(32, 60)}",
        f"{generate_text(34, 30_000)} {passage}",
    ]
    assert_equals_brute_force(spark, texts, RepeatSearchConfig())


def test_splits_skewed_anchors_without_missing_repeats(spark, as_if_large):
    rng = random.Random(3)
    texts = [
        "".join([*rng.choices("ab", k=25), "a shared middle", *rng.choices("ab", k=25)])
        for _ in range(60)
    ]
    assert_equals_brute_force(
        spark,
        texts,
        RepeatSearchConfig(min_length=22, anchor_share=0.4, max_anchor_bytes=80),
    )


def test_removal_preserves_utf8_boundaries_and_other_columns(spark):
    docs = documents(
        spark, ["1 é shared part é", "2 © shared part è", None, "untouched"]
    )
    cleaned_df = remove_repeats(docs, RepeatSearchConfig(min_length=10))
    assert cleaned_df.columns == docs.columns
    assert collect_sorted(cleaned_df, "doc_id", "text", "n_chars", "spans") == [
        (0, "1 ", 2, "extra"),
        (1, "2 ", 2, "extra"),
        (2, None, 0, "extra"),
        (3, "untouched", 9, "extra"),
    ]


def test_ignores_duplicate_id_rows_and_handles_empty_input(spark):
    repeats_df = find_repeats(
        make_edge_case_ids_df(spark), RepeatSearchConfig(min_length=4)
    )
    assert collect_sorted(repeats_df, "doc_id", "kept") == [
        (n, text.encode()) for n, text in EDGE_CASE_ID_TEXTS.items()
    ]
    assert find_repeats(documents(spark, [])).collect() == []


def test_rejects_invalid_config():
    with pytest.raises(ValueError):
        RepeatSearchConfig(min_length=0)


def test_sample_digests_match_brute_force(spark, data_dir):
    table = (
        pq.read_table(data_dir / "sf0.001" / "documents.parquet")
        .sort_by("doc_id")
        .to_pydict()
    )
    expected = [
        (
            n,
            len(text.encode()),
            len(text.encode()) - len(cleaned_bytes),
            len(spans),
            hashlib.sha256(cleaned_bytes).hexdigest(),
        )
        for n, text, (spans, cleaned_bytes) in zip(
            table["doc_id"], table["text"], brute_force_passages(table["text"], 200)
        )
    ]
    assert (
        collect_sorted(queries.repeated_bytes(spark, str(data_dir / "sf0.001")))
        == expected
    )
