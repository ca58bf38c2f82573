from __future__ import annotations

import numpy as np
import pytest

from pricetide.llm import cover_tree, embedding_duplicates, queries, queries_sql
from pricetide.llm.cover_tree import CoverTree, find_close_node_pairs
from pricetide.llm.embedding_duplicates import (
    EmbeddingSearchConfig,
    find_near_duplicate_vectors,
    find_similar_vector_pairs,
)
from tests.llm.support import run_reference_sql, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    connected_components,
    collect_sorted,
    df_from_tuples,
)


def embeddings(spark, rows):
    return with_conflicting_columns(
        df_from_tuples(spark, "vec_id long, embedding array<double>", rows).repartition(
            3
        )
    )


def normalize(points: np.ndarray) -> np.ndarray:
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def generate_mixed_points(n_dimensions: int) -> np.ndarray:
    """Generate scattered points, a tight cluster, a cluster as wide as the threshold, and exact and scaled duplicates."""
    rng = np.random.default_rng(n_dimensions)
    scattered = normalize(rng.normal(size=(120, n_dimensions)))
    noise = rng.normal(size=(2, 60, n_dimensions)) / np.sqrt(n_dimensions)
    clusters = scattered[0] + 0.02 * noise[0], scattered[1] + 0.25 * noise[1]
    return rng.permutation(
        np.vstack(
            [scattered, *clusters, scattered[:6], scattered[:3], 3 * scattered[4:9]]
        )
    )


def brute_force_pairs(points: np.ndarray) -> list[tuple[int, int]]:
    return list(
        map(
            tuple,
            np.argwhere(
                np.triu(normalize(points) @ normalize(points).T >= 0.95, 1)
            ).tolist(),
        )
    )


def build_tree(points: np.ndarray, first_id: int = 0) -> CoverTree:
    return CoverTree.build(
        first_id + np.arange(len(points)), normalize(points), np.zeros(len(points))
    )


def find_pairs_by_traversal(points: np.ndarray) -> list[tuple[int, int]]:
    """Return the similar pairs found by dual-tree traversal within and across two shards."""
    first_tree = build_tree(points[:100])
    second_tree = build_tree(points[100:], 100)
    pairs = [
        (min(pair), max(pair))
        for left, right in (
            (first_tree, first_tree),
            (first_tree, second_tree),
            (second_tree, second_tree),
        )
        for nodes in find_close_node_pairs(left, right, 0.95)
        for a, b in left.point_pairs(right, *nodes)
        for pair in zip(left.ids[a], right.ids[b])
    ]
    return sorted(pair for pair in pairs if pair[0] != pair[1])


def test_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = build_tree(generate_mixed_points(3))
    for node in np.flatnonzero(tree.radius > 1e-5):
        children = tree.first_child[node] + np.arange(tree.n_children[node])
        child_scale = 2.0 ** np.floor(np.log2(tree.radius[node] - 5e-7))
        centres = tree.points[tree.first[children]]
        distances = np.linalg.norm(centres[:, None] - centres, axis=2)[
            np.triu_indices(len(children), 1)
        ]
        assert (
            tree.first[children[0]] == tree.first[node]
            and tree.size[children].sum() == tree.size[node]
        )
        assert (
            tree.radius[children].max() <= child_scale + 1e-7
            and distances.min() > child_scale - 1e-7
        )


@pytest.mark.parametrize("n_dimensions", [2, 3, 8, 24, 64])
def test_traversal_returns_each_similar_pair_once(n_dimensions):
    points = generate_mixed_points(n_dimensions)
    assert find_pairs_by_traversal(points) == brute_force_pairs(points)


@pytest.mark.parametrize("n_dimensions", [24, 64, 1024])
def test_near_threshold_cosines_are_compared_in_double_precision(n_dimensions):
    rng = np.random.default_rng(n_dimensions)
    base = normalize(rng.normal(size=(200, n_dimensions)))
    orthogonal = rng.normal(size=(200, n_dimensions))
    orthogonal = normalize(
        orthogonal - base * np.sum(base * orthogonal, axis=1, keepdims=True)
    )
    cosines = 0.95 + np.resize([1e-12, -1e-12], (200, 1))
    points = np.vstack([base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal])
    assert find_pairs_by_traversal(points) == [(n, n + 200) for n in range(0, 200, 2)]


def test_traversal_prunes_on_low_dimensional_manifold(monkeypatch):
    comparison_counts = []
    original_child_pairs = cover_tree._child_pairs

    def spy_child_pairs(left, right, a, b, reach):
        comparison_counts.append((left.n_children[a] * right.n_children[b]).sum())
        return original_child_pairs(left, right, a, b, reach)

    monkeypatch.setattr(cover_tree, "_child_pairs", spy_child_pairs)
    rng = np.random.default_rng(0)
    tree = build_tree(rng.normal(size=(3000, 3)) @ rng.normal(size=(3, 64)))
    list(find_close_node_pairs(tree, tree, 0.999))
    assert sum(comparison_counts) < 0.03 * 3000**2


@pytest.mark.parametrize("n_dimensions, shard_vectors", [(3, 12), (64, 100)])
def test_counts_and_groups_match_brute_force(spark, n_dimensions, shard_vectors):
    points = generate_mixed_points(n_dimensions)
    pairs = brute_force_pairs(points)
    degrees = np.bincount(np.ravel(pairs), minlength=len(points))
    expected = [
        (n, degrees[n], min(component), n == min(component))
        for component in connected_components(range(len(points)), pairs)
        for n in component
    ]
    config = EmbeddingSearchConfig(shard_vectors=shard_vectors, n_landmarks=30)
    assert collect_sorted(
        find_near_duplicate_vectors(
            embeddings(spark, enumerate(points.tolist())), config
        )
    ) == sorted(expected)


@pytest.fixture
def sent(monkeypatch) -> list[tuple[int, int]]:
    """Record the number of trees and points shuffled to each tier's tiles, starting with the top tier."""
    tier_stats = []
    original_visit_tiles = embedding_duplicates._visit_tiles

    def spy_visit_tiles(trees_df, *args):
        tier_stats.append(
            tuple(trees_df.selectExpr("count(*)", "sum(size(tree.ids))").first())
        )
        return original_visit_tiles(trees_df, *args)

    monkeypatch.setattr(embedding_duplicates, "_visit_tiles", spy_visit_tiles)
    return tier_stats


def test_shuffles_far_fewer_trees_than_shard_pairs(spark, sent):
    points = np.random.default_rng(0).normal(size=(40 * 40, 32))
    find_similar_vector_pairs(
        embeddings(spark, enumerate(points.tolist())),
        EmbeddingSearchConfig(shard_vectors=40, n_landmarks=30),
    )
    assert sum(n_trees for n_trees, _ in sent) < 40 * 41 / 2 / 3


@pytest.mark.parametrize("n_vectors", [2000, 8000])
def test_shuffle_volume_is_linear_for_small_high_dimensional_clusters(
    spark, sent, n_vectors
):
    rng = np.random.default_rng(1)
    centres = normalize(rng.normal(size=(n_vectors // 20, 64)))
    points = centres[rng.integers(len(centres), size=n_vectors)] + rng.normal(
        scale=0.025, size=(n_vectors, 64)
    )
    # Limit each task to a single shard so that tiling cannot mask the shuffle volume.
    config = EmbeddingSearchConfig(shard_vectors=200, held_values=1)
    pairs_df, _ = find_similar_vector_pairs(
        embeddings(spark, enumerate(points.tolist())), config
    )
    assert collect_sorted(pairs_df, "a", "b") == brute_force_pairs(points)
    assert sum(n_points for _, n_points in sent) < 1.5 * n_vectors


def test_pairs_are_reported_between_equivalence_classes(spark):
    rows = [
        (1, [3.0, 4.0]),
        (2, [1.0, 0.0]),
        (3, [3.0, 4.0]),
        (4, [-1.0, 0.0]),
        (5, [0.0, 2.0]),
    ]
    pairs_df, members_df = find_similar_vector_pairs(
        embeddings(spark, rows), EmbeddingSearchConfig(min_cosine=0.6, shard_vectors=2)
    )
    assert_same_rows(collect_sorted(pairs_df), [(1, 2, 0.6), (1, 5, 0.8)])
    assert collect_sorted(members_df) == [(1, 1), (2, 2), (3, 1), (4, 4), (5, 5)]


def test_invalid_vectors_have_no_matches(spark, as_if_large):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ] * 2
    valid_rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0, 0.0]),
        (23, [1.0, 1.0, -0.0]),
    ]
    edge_case_id_rows = [(None, [1.0, 1.0]), (20, [1e300, 1e300]), (21, None)]
    result_df = find_near_duplicate_vectors(
        embeddings(
            spark, [*enumerate(invalid_vectors), *valid_rows, *edge_case_id_rows]
        )
    )
    expected_matches = [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 1, 22, True),
        (23, 1, 22, False),
    ]
    assert collect_sorted(result_df) == [
        *((n, 0, n, True) for n in range(len(invalid_vectors))),
        *expected_matches,
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(embeddings(spark, [])).collect() == []


def test_sample_matches_reference_sql(spark, data_dir):
    result_df = queries.embedding_groups(spark, str(data_dir / "sf0.01"))
    assert_same_rows(
        collect_sorted(result_df),
        run_reference_sql(data_dir / "sf0.01", queries_sql.EMBEDDING_GROUPS),
    )
