"""Tests for the corpus pipeline. All texts and email addresses are synthetic."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from pricetide.llm.corpus import DOCUMENT_COLUMNS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_df,
    generate_text,
)
from tests.support import collect_sorted

STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_applies_every_stage(spark, tmp_path, library_ids):
    clean_text = generate_text(1, 200)
    passage = generate_text(2, 60)
    expected_by_input = {
        clean_text: clean_text,
        f"{clean_text} again": None,
        "buy now " * 100: None,
        "too short": None,
        f"{generate_text(3, 80)}1{passage}": f"{generate_text(3, 80)}1",
        f"{passage}2{generate_text(4, 80)}": f"2{generate_text(4, 80)}",
        f"{generate_text(5, 80)} ann@example.com": f"{generate_text(5, 80)} [EMAIL]",
    }
    documents(spark, expected_by_input).drop("notes").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    chunks_df = corpus_pipeline.run(spark, str(tmp_path))
    actual = [
        (n, np.frombuffer(ids, "<u4").tolist())
        for n, ids in collect_sorted(chunks_df, "doc_id", "ids")
    ]
    assert actual == [
        (n, [*library_ids(text), 0])
        for n, text in enumerate(expected_by_input.values())
        if text
    ]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).drop("notes").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert (
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "sequences")).collect()
        == []
    )


@pytest.mark.parametrize("name", STAGES)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, name):
    long_text = generate_text(1, 50_000)
    duplicate_text = generate_text(2, 60)
    texts_by_id = {
        **dict(enumerate(EDGE_CASE_TEXTS)),
        20: long_text,
        21: duplicate_text,
    }
    result_df = STAGES[name](
        spark,
        make_documents_df(
            spark, [*texts_by_id.items(), (21, duplicate_text), (None, duplicate_text)]
        ),
        "unused",
    )
    if name == "packing":
        assert collect_sorted(result_df.select("doc_id").distinct()) == [
            (n,) for n in texts_by_id
        ]
        return
    expected = {
        "quality_rules": [
            (None, duplicate_text),
            (20, long_text),
            (21, duplicate_text),
            (21, duplicate_text),
        ],
        "repeated_passages": list({**texts_by_id, 10: "", 11: ""}.items()),
    }
    assert tuple(result_df.columns) == DOCUMENT_COLUMNS
    assert collect_sorted(result_df, "doc_id", "text") == expected.get(
        name, list(texts_by_id.items())
    )
