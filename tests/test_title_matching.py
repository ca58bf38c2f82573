"""Check title matching against a brute-force pairwise comparison."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import combinations
from random import Random

import pytest

from pricetide import schemas
from pricetide.operators import listings, similarity
from pricetide.operators.titles import TitleIndex
from tests.support import (
    START,
    assert_same_rows,
    connected_components,
    df_from_dicts,
    collect_sorted,
    df_from_tuples,
)


def build_unit_vectors(titles: dict, corpus: dict) -> dict:
    def count_tokens(title):
        return Counter(re.findall(r"\w\w+", (title or "").lower()))

    doc_freq = Counter(
        token for title in corpus.values() for token in count_tokens(title)
    )
    vectors = {}
    for listing, title in titles.items():
        tfidf = {
            token: tf * (math.log((1 + len(corpus)) / (1 + doc_freq[token])) + 1)
            for token, tf in count_tokens(title).items()
        }
        vectors[listing] = {
            token: weight / math.hypot(*tfidf.values())
            for token, weight in tfidf.items()
        }
    return vectors


def cosine(left: dict, right: dict) -> float:
    return round(
        sum(weight * right.get(token, 0.0) for token, weight in left.items()), 9
    )


def brute_force_similar_pairs(titles: dict, min_cosine: float = 0.8) -> list[tuple]:
    vectors = build_unit_vectors(titles, titles)
    scored_pairs = (
        (a, b, cosine(vectors[a], vectors[b]))
        for a, b in combinations(sorted(titles), 2)
    )
    return [pair for pair in scored_pairs if pair[2] >= min_cosine]


def generate_small_vocabulary_titles(n_titles: int, seed: int) -> dict:
    """Generate titles in which most tokens are frequent, including single-word, repetitive and very long titles."""
    rng = Random(seed)
    vocabulary = [f"w{i}" for i in range(60)]
    weights = [1 / (1 + rank) for rank in range(60)]
    lengths = [0, 1, 2, 3, 3, 4, 4, 5, 6, 8, 35, 90]
    return {
        listing: " ".join(rng.choices(vocabulary, weights, k=rng.choice(lengths)))
        or None
        for listing in range(n_titles)
    }


def make_titles_df(spark, titles: dict):
    return df_from_tuples(spark, "listing bigint, text string", titles.items())


@pytest.mark.parametrize("min_cosine", [0.8, 0.55])
def test_similar_titles_match_brute_force(spark, min_cosine):
    titles = generate_small_vocabulary_titles(600, seed=1)
    pairs_df = listings.find_similar_titles(make_titles_df(spark, titles), min_cosine)
    assert_same_rows(
        collect_sorted(pairs_df), brute_force_similar_pairs(titles, min_cosine)
    )


def test_approximate_matching_has_high_recall_and_finds_all_exact_duplicates(spark):
    titles = generate_small_vocabulary_titles(400, seed=2)
    expected_scores = {
        (a, b): score for a, b, score in brute_force_similar_pairs(titles)
    }
    actual_pairs = collect_sorted(
        listings.find_similar_titles_approx(make_titles_df(spark, titles)),
        "product_a",
        "product_b",
    )
    assert (
        {pair for pair, score in expected_scores.items() if score == 1}
        <= set(actual_pairs)
        <= set(expected_scores)
    )
    assert len(set(actual_pairs)) == len(actual_pairs) >= 0.95 * len(expected_scores)


def test_title_variants_are_clustered_without_generating_all_pairs(spark):
    rng = Random(3)
    tags = [f"tag{i}" for i in range(14)]
    titles = {
        i: "acme acme acme x100 x100 x100 fan fan fan " + " ".join(rng.sample(tags, 6))
        for i in range(800)
    }
    titles |= {
        800 + i: f"item{i % 500} item{i % 500} " + " ".join(rng.sample(tags, 9))
        for i in range(900)
    }
    titles |= {1700 + i: f"acme acme acme acme tag{i}" for i in range(5)}
    pairs = [(a, b) for a, b, _ in brute_force_similar_pairs(titles)]

    expected = [
        (listing, min(cluster), len(cluster))
        for cluster in connected_components(titles, pairs)
        for listing in cluster
    ]
    assert collect_sorted(
        listings.cluster_titles(make_titles_df(spark, titles))
    ) == sorted(expected)
    assert (
        similarity.find_spanning_edges(
            TitleIndex.of(make_titles_df(spark, titles)).vectors, 0.8
        ).count()
        < len(pairs) / 20
    )


def test_new_listings_match_most_similar_known_listing(spark):
    known_titles = {
        f"k{i}": title
        for i, title in generate_small_vocabulary_titles(600, seed=4).items()
    }
    new_titles = {
        f"n{i}": title and title + " unseen" * (i % 9 == 0)
        for i, title in generate_small_vocabulary_titles(150, seed=5).items()
    }
    known_vectors = build_unit_vectors(known_titles, known_titles)
    expected = []
    for product, vector in build_unit_vectors(new_titles, known_titles).items():
        neg_cosine, best_match = min(
            (-cosine(vector, known_vector), known_id)
            for known_id, known_vector in known_vectors.items()
        )
        expected.append(
            (
                product,
                new_titles[product],
                *((best_match, -neg_cosine) if neg_cosine <= -0.8 else (None, None)),
            )
        )

    def make_rows(titles):
        return [
            {"id": i, "dt": START, "productid": product, "title": title}
            for i, (product, title) in enumerate(titles.items())
        ]

    staged_df = df_from_dicts(
        spark,
        schemas.STAGED_OFFER,
        make_rows(new_titles) * 2 + make_rows(known_titles)[:5],
    )
    assert_same_rows(
        collect_sorted(
            listings.match_new_listings(
                staged_df,
                df_from_dicts(spark, schemas.WAREHOUSE_OFFER, make_rows(known_titles)),
            )
        ),
        expected,
    )


def test_deduplication_keeps_cheapest_listing_among_transitive_matches(spark):
    offers = [
        ("1", "aa bb cc dd ee ff", 300),
        ("2", "aa bb cc dd ee ff gg", 200),
        ("3", "aa bb cc dd ee ff gg hh", 100),
        ("4", "소형 제습기 20L", 500),
        ("5", "소형 제습기 20l", 500),
        ("6", "a !", 50),
    ]
    deduplicated_df = listings.dedupe_listings(
        df_from_tuples(
            spark, "productid string, title string, last_price bigint", offers
        )
    )
    assert collect_sorted(
        deduplicated_df, "productid", "cluster_id", "cluster_size"
    ) == [("3", "1", 3), ("4", "4", 2), ("6", "6", 1)]
