from __future__ import annotations

import re
from itertools import combinations
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pricetide.llm import queries, queries_sql
from pricetide.llm.quality_rules import (
    QualityRules,
    evaluate_quality_rules,
    filter_by_quality,
)
from pricetide.llm.suffixes import build_lcp_array, build_suffix_array
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_ids_df,
    generate_text,
    run_reference_sql,
)
from tests.support import assert_same_rows, get_executed_plan, collect_sorted


def brute_force_metrics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]

    def find_repeated_ngram_positions(n: int) -> set[int]:
        starts_by_ngram = {}
        for start in range(len(words) - n + 1):
            starts_by_ngram.setdefault(tuple(words[start : start + n]), []).append(
                start
            )
        return {
            start + offset
            for starts in starts_by_ngram.values()
            if len(starts) > 1
            for start in starts
            for offset in range(n)
        }

    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(find_repeated_ngram_positions(3)),
        sum(len(words[position]) for position in find_repeated_ngram_positions(5)),
    )


@given(st.lists(st.integers(1, 3), max_size=60))
@settings(deadline=None, database=None)
def test_suffix_and_lcp_arrays_match_naive_sort(symbols):
    symbols = [*symbols, 0]
    suffixes = sorted(symbols[start:] for start in range(len(symbols)))
    suffix_array = build_suffix_array(np.array(symbols))
    assert [symbols[start:] for start in suffix_array] == suffixes
    lcp_lengths = [len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])]
    assert build_lcp_array(np.array(symbols), suffix_array).tolist() == [
        0,
        *lcp_lengths,
    ]


def test_metrics_match_brute_force(spark):
    rng = np.random.default_rng(1)
    small_vocabulary_texts = [
        "".join(rng.choice(["a ", "bb ", "é\n", "#\n", "\n"], n))
        for n in range(0, 120, 3)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *small_vocabulary_texts,
        generate_text(1, 200_000),
        generate_text(2, 90) * 2,
        generate_text(2, 90) * 2,
    ]
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "covered_chars",
    ]
    evaluated_df = evaluate_quality_rules(documents(spark, texts))
    assert collect_sorted(evaluated_df, "doc_id", *metric_columns) == [
        (n, *brute_force_metrics(text)) for n, text in enumerate(texts)
    ]


def test_maximal_repeats_match_brute_force(spark):
    def compute_repeat_stats(text: str) -> tuple[int, int]:
        spans = combinations(range(len(text) + 1), 2)
        repeats = {
            (start, end)
            for start, end in spans
            if text.find(text[start:end]) != text.rfind(text[start:end])
        }
        maximal_lengths = [
            end - start
            for start, end in repeats
            if repeats.isdisjoint([(start - 1, end), (start, end + 1)])
        ]
        return max(maximal_lengths, default=0), sum(
            length >= 5 for length in maximal_lengths
        )

    rng = np.random.default_rng(2)
    texts = ["".join(rng.choice([*"aab"], n)) for n in range(80)]
    evaluated_df = evaluate_quality_rules(documents(spark, map(" ".join, texts)))
    expected = [(n, *compute_repeat_stats(text)) for n, text in enumerate(texts)]
    assert (
        collect_sorted(evaluated_df, "doc_id", "longest_repeat", "n_maximal_repeats")
        == expected
    )


def test_maximal_repeats_match_known_values(spark):
    texts = ["x a b c d e f y a b c d e f z", "a a a a a a a", "a b c", "a b x a b"]
    evaluated_df = evaluate_quality_rules(documents(spark, texts))
    assert collect_sorted(
        evaluated_df,
        "doc_id",
        "longest_repeat",
        "n_maximal_repeats",
        "covered_fraction",
    ) == [
        (0, 6, 2, 12 / 15),
        (1, 6, 2, 1.0),
        (2, 0, 0, 0.0),
        (3, 2, 0, 0.0),
    ]


def test_each_threshold_rejects_independently(spark):
    def make_text_with_repeat(n_repeated: int, n_unique: int) -> str:
        passage = [f"p{n:04d}" for n in range(n_repeated)]
        return " ".join([*passage, *(f"o{n:04d}" for n in range(n_unique)), *passage])

    cases = {
        make_text_with_repeat(0, 49): (True, False),
        make_text_with_repeat(0, 50): (False, True),
        make_text_with_repeat(20, 60): (False, True),
        make_text_with_repeat(25, 50): (False, False),
        make_text_with_repeat(26, 50): (True, False),
        make_text_with_repeat(500, 4000): (False, True),
        make_text_with_repeat(501, 4000): (False, False),
        make_text_with_repeat(0, 60) + "#" * 7: (False, False),
    }
    docs = documents(spark, cases)
    expected = [(n, *flags) for n, flags in enumerate(cases.values())]
    assert (
        collect_sorted(evaluate_quality_rules(docs), "doc_id", "base_failed", "kept")
        == expected
    )
    filtered_df = filter_by_quality(docs)
    assert filtered_df.columns == docs.columns and collect_sorted(
        filtered_df, "doc_id", "kept"
    ) == [(n, "extra") for n in (1, 2, 5)]


def test_preserves_edge_case_ids_and_handles_empty_input(spark):
    assert evaluate_quality_rules(make_edge_case_ids_df(spark)).count() == 6
    assert (
        filter_by_quality(
            make_edge_case_ids_df(spark), QualityRules(min_words=2)
        ).count()
        == 4
    )
    assert evaluate_quality_rules(documents(spark, [])).collect() == []


def test_sample_matches_sql_without_shuffle(spark, data_dir):
    evaluated_df = queries.quality_verdicts(spark, str(data_dir / "sf0.01"))
    expected = run_reference_sql(data_dir / "sf0.01", queries_sql.BASE_QUALITY_MEASURES)
    assert_same_rows(collect_sorted(evaluated_df, *evaluated_df.columns[:7]), expected)
    assert (
        "Exchange" not in get_executed_plan(evaluated_df)
        and get_executed_plan(evaluated_df).count("ArrowEvalPython") == 1
    )
