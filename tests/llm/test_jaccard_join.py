from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pytest

from pricetide.llm import jaccard_join, queries, queries_sql
from pricetide.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_ids_df,
    generate_text,
    run_reference_sql,
)
from tests.support import assert_same_rows, connected_components, collect_sorted


def build_shingle_sets(texts: list[str | None], n: int) -> list[set]:
    word_lists = [(text or "").encode().lower().split() for text in texts]
    return [
        {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))}
        for words in word_lists
    ]


def brute_force_pairs(
    shingle_sets: list[set], threshold: str
) -> list[tuple[int, int, float]]:
    non_empty = [(n, shingles) for n, shingles in enumerate(shingle_sets) if shingles]
    pairs = (
        (a, b, Fraction(len(x & y), len(x) + len(y) - len(x & y)))
        for (a, x), (b, y) in combinations(non_empty, 2)
    )
    return [
        (a, b, float(similarity))
        for a, b, similarity in pairs
        if similarity >= Fraction(threshold)
    ]


def groups(shingle_sets: list[set], threshold: str) -> list[tuple]:
    components = connected_components(
        range(len(shingle_sets)),
        [pair[:2] for pair in brute_force_pairs(shingle_sets, threshold)],
    )
    return sorted(
        (n, len(shingle_sets[n]), min(component))
        for component in components
        for n in component
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def generate_small_vocabulary_texts() -> list[str]:
    """Generate heavily overlapping texts, so many similar pairs fall outside the initial candidates."""
    rng = random.Random(5)
    return [
        " ".join(rng.sample("abcdefghijklmnopqr", rng.randint(4, 10)))
        for _ in range(150)
    ]


def test_groups_match_brute_force_for_edge_case_and_edited_texts(spark):
    edit_chain = [generate_text(7, 150)]
    for step in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, step))
    long_text = generate_text(8, 60_000)
    near_duplicates = [
        apply_random_edits(generate_text(n % 4, 120), n % 7, n) for n in range(40)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two\twords ",
        "éa b",
        "Éa b",
        *near_duplicates,
        *edit_chain,
        long_text,
        apply_random_edits(long_text, 300, 1),
    ]
    groups_df = find_near_duplicate_groups(documents(spark, texts))
    assert collect_sorted(groups_df, "doc_id", "n_shingles", "component_id") == groups(
        build_shingle_sets(texts, 5), "0.8"
    )


def test_finds_similar_pairs_outside_initial_candidates(spark, as_if_large):
    texts = generate_small_vocabulary_texts()
    groups_df = find_near_duplicate_groups(
        documents(spark, texts),
        SimilarityConfig(words=1, threshold=0.7, sketch_cells=8),
    )
    assert collect_sorted(groups_df, "doc_id", "n_shingles", "component_id") == groups(
        build_shingle_sets(texts, 1), "0.7"
    )


def test_similar_pairs_match_brute_force_including_threshold_ties(spark):
    texts = generate_small_vocabulary_texts()
    shingle_sets = build_shingle_sets(texts, 1)
    pairs_df, members_df = find_similar_pairs(
        documents(spark, texts), SimilarityConfig(words=1, threshold=0.7, n_orders=4)
    )
    expected = [
        pair
        for pair in brute_force_pairs(shingle_sets, "0.7")
        if all(shingle_sets.index(shingle_sets[n]) == n for n in pair[:2])
    ]
    assert any(similarity == 0.7 for _, _, similarity in expected)
    assert_same_rows(collect_sorted(pairs_df), expected)
    assert collect_sorted(members_df, "doc_id", "class_id") == [
        (n, shingle_sets.index(shingles)) for n, shingles in enumerate(shingle_sets)
    ]


def test_large_near_duplicate_group_needs_few_verifications(spark, monkeypatch):
    pair_counts = []
    original_verified = jaccard_join._PrefixIndex.verified

    def verified_spy(index, pairs):
        pair_counts.append(pairs.count())
        return original_verified(index, pairs)

    monkeypatch.setattr(jaccard_join._PrefixIndex, "verified", verified_spy)
    docs = documents(
        spark,
        [
            None,
            "",
            *(apply_random_edits(generate_text(1, 300), 1, n) for n in range(1000)),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and collect_sorted(
        deduplicated_df, "doc_id"
    ) == [(0,), (1,), (2,)]
    assert sum(pair_counts) < 25 * 1000


@pytest.mark.parametrize(("words", "threshold"), [(3, "0.9"), (5, "0.8")])
def test_extra_prefix_orderings_prune_most_candidates_for_templated_texts(
    spark, monkeypatch, words, threshold
):
    input_counts = []
    output_counts = []
    original_filter = jaccard_join._PrefixIndex.in_every_order

    def filter_spy(index, pairs):
        filtered_df = original_filter(index, pairs).checkpoint()
        input_counts.append(pairs.count())
        output_counts.append(filtered_df.count())
        return filtered_df

    monkeypatch.setattr(jaccard_join._PrefixIndex, "in_every_order", filter_spy)
    rng = random.Random(2)
    texts = [
        " ".join(f"w{n}" + rng.choice("xyz") * (n % 15 == 7) for n in range(300))
        for _ in range(300)
    ]
    groups_df = find_near_duplicate_groups(
        documents(spark, texts), SimilarityConfig(words, float(threshold))
    )
    assert collect_sorted(groups_df, "doc_id", "n_shingles", "component_id") == groups(
        build_shingle_sets(texts, words), threshold
    )
    n_pairs = 300 * 299 // 2
    assert sum(output_counts) < n_pairs / 10 and sum(input_counts) > n_pairs / 2


def test_handles_edge_case_ids_and_empty_input(spark):
    assert collect_sorted(find_near_duplicate_groups(make_edge_case_ids_df(spark))) == [
        (1, 1, 1, 1),
        (2, 1, 2, 2),
    ]
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_rejects_invalid_config():
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0)


def test_sample_matches_sql(spark, data_dir):
    groups_df = queries.shingle_groups(spark, str(data_dir / "sf0.01"))
    assert_same_rows(
        collect_sorted(groups_df),
        run_reference_sql(data_dir / "sf0.01", queries_sql.SHINGLE_GROUPS),
    )
