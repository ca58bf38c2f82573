"""Exact near-duplicate search over embeddings, using dual-tree traversal of cover trees.

1. Identical vectors are deduplicated into equivalence classes, and each class is processed once.
2. The classes are sorted to preserve locality and split into equal-sized shards. A traversal therefore loads at
   most two shards, however dense the region is.
3. Each shard is indexed as a `CoverTree` and summarized by a few covering nodes: its clusters if the data is
   clustered, otherwise its root. These nodes are balls, which are sharded and indexed recursively until one tree remains.
4. The traversal starts with a self-join of that tree. The candidate pairs from each tier select the nodes to traverse
   in the tier below. Pairs of trees are distributed across tasks in tiles. Each tree is pruned to the nodes a tile
   needs and sent to that tile once, regardless of how many of the tile's pairs it belongs to.

The search is exact, so its cost depends on the data distribution. If the embeddings are clustered or lie near a
low-dimensional manifold, most are only sent to their own shard's tile. No exact index helps with uniformly distributed
high-dimensional vectors: the cost is then quadratic in the row count, as with blocked matrix multiplication, but is
still balanced across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    exists,
    forall,
    lit,
    sort_array,
    when,
    xxhash64,
)

from pricetide.functions.numbers import integer_divide
from pricetide.llm.arrays import sizes_to_offsets, concat_ranges
from pricetide.llm.corpus import deduplicate_by_id
from pricetide.llm.cover_tree import CoverTree, find_close_node_pairs
from pricetide.llm.groups import connected_components, add_component_id
from pricetide.llm.tasks import Chunks, Columns, map_chunks, map_partitions
from pricetide.scaling.checkpoints import pin, checkpoint_with_metrics
from pricetide.scaling.components import find_min_connected_nodes
from pricetide.scaling.joins import prepare_lookup
from pricetide.scaling.numbering import add_row_numbers
from pricetide.scaling.scratch import SaveFn, scratch_tables
from pricetide.session import get_parallelism

_TREE = (
    "ids array<long>, points array<double>, first array<long>, size array<long>, radius array<double>, "
    "first_child array<long>, n_children array<long>, copies array<long>"
)
_PAIR = "a long, b long, cosine double"
_TALLY = "class_id long, n_links long, linked_to long"
_BALL = "id long, copies long, radius double, vector array<double>"
_NEED = "a long, b long, node long"
# Ensures that even a single-point node is treated as a ball rather than a point.
_LEAST_NODE_RADIUS = 1e-9
# Maximum radius of a cluster node, and the minimum average cluster size for summarizing trees by their clusters.
_CLUSTER_RADIUS, _LEAST_CLUSTER_POINTS = 0.5, 4
# Oversample by this many landmarks so that even a tiny sample is not empty.
_SPARE_DRAWS = 64
# Ratio of streamed shards to cached shards in a tile.
_TILE_LENGTH = 4


@dataclass(frozen=True)
class EmbeddingSearchConfig:
    """Vectors match if their cosine similarity is at least `min_cosine`. Other settings only affect partitioning."""

    min_cosine: float = 0.95
    # Maximum number of vectors, and of total coordinates, per shard.
    shard_vectors: int = 4096
    shard_values: int = 1 << 20
    # Maximum total coordinates in the shards a task caches while streaming the shards they are paired with.
    held_values: int = 1 << 23
    # Target size of the sample used to sort the vectors. The actual sample can be up to about twice as large.
    n_landmarks: int = 1024

    def __post_init__(self):
        if not -1 <= self.min_cosine <= 1 or self.n_landmarks < 1:
            raise ValueError(
                f"min_cosine must be in [-1, 1] and n_landmarks positive: {self}"
            )


@dataclass(frozen=True)
class _Shard:
    """A cover tree and the number of identical vectors that each of its points represents."""

    tree: CoverTree
    copies: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, points: np.ndarray, radii: np.ndarray, copies: np.ndarray
    ) -> _Shard:
        order = np.argsort(ids)
        tree = CoverTree.build(ids[order], points[order], radii[order])
        return cls(tree, copies[order][np.searchsorted(ids[order], tree.ids)])

    @classmethod
    def read(cls, row: pa.StructScalar) -> _Shard:
        ids, points, *node_arrays, copies = (
            values.values.to_numpy() for values in row.values()
        )
        return cls(CoverTree(ids, points.reshape(len(ids), -1), *node_arrays), copies)

    def as_row(self) -> pa.StructArray:
        arrays = {
            field.name: getattr(self.tree, field.name).ravel()
            for field in fields(self.tree)
        }
        return pa.StructArray.from_arrays(
            [[values] for values in (*arrays.values(), self.copies)],
            [*arrays, "copies"],
        )

    def pruned_to(self, nodes: np.ndarray) -> _Shard:
        tree = self.tree
        if len(indices := concat_ranges(tree.first[nodes], tree.size[nodes])) == len(
            tree.ids
        ):
            return self
        return self.build(
            *(
                values[indices]
                for values in (tree.ids, tree.points, tree.point_radii(), self.copies)
            )
        )


@dataclass(frozen=True)
class _Tier:
    """Pinned `trees` of up to `shard_size` points, each represented in the tier above by its cover at `radius`.

    A node's id in the tier above is `shard_size` times its shard id, plus the index of its first point.
    """

    trees: DataFrame
    shard_size: int
    radius: float


_ShardVisitor = Callable[..., Iterator[Columns]]


def find_near_duplicate_vectors(
    embeddings: DataFrame, config: EmbeddingSearchConfig = EmbeddingSearchConfig()
) -> DataFrame:
    """Return one row per vector with `vec_id`, `n_links` (the number of other matching vectors), `component_id` and `kept`.

    `component_id` is the smallest id in the connected component, and `kept` is true only for that vector. Cosine
    similarity is computed in double precision, and the threshold is inclusive. Edges are counted per pair of nodes
    rather than enumerated, so two shards of a dense cluster are resolved at their roots.

    A vector that is null, empty or zero, or has a null or non-finite element, has no matches. Vectors of different
    lengths never match. Rows with a null id are dropped, and duplicate ids are deduplicated by keeping the greatest
    `embedding`. Other columns are ignored, and empty input produces an empty result.
    """
    with scratch_tables(embeddings.sparkSession) as save:
        members, classes = _classes(embeddings, save)
        edge_counts = save(_traverse(classes, config, _count_edges, _TALLY))
        degrees = save(
            edge_counts.groupBy("class_id").agg(F.sum("n_links").alias("n_links"))
        )
        edges = edge_counts.where(col("class_id") != col("linked_to")).select(
            "class_id", "linked_to"
        )
        labeled = add_component_id(
            members.join(degrees, "class_id", "left"),
            "class_id",
            save(connected_components(edges)),
        )
        degree = coalesce("n_links", lit(0)) + col("copies") - 1
        is_canonical = col("vec_id") == col("component_id")
        return pin(
            labeled.select(
                "vec_id",
                degree.alias("n_links"),
                "component_id",
                is_canonical.alias("kept"),
            )
        )


def find_similar_vector_pairs(
    embeddings: DataFrame, config: EmbeddingSearchConfig = EmbeddingSearchConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return the matching pairs and class memberships, using the same rules as `find_near_duplicate_vectors`.

    The first DataFrame has every matching pair of classes of identical vectors, as `a` < `b` with their `cosine`. The
    second maps each `vec_id` to its `class_id`, the smallest id in its class. The pair count is quadratic in cluster size.
    """
    with scratch_tables(embeddings.sparkSession) as save:
        members, classes = _classes(embeddings, save)
        pairs = _traverse(classes, config, _emit_edges, _PAIR).where(
            col("a") < col("b")
        )
        return pin(pairs), pin(members.select("vec_id", "class_id"))


def _classes(embeddings: DataFrame, save: SaveFn) -> tuple[DataFrame, DataFrame]:
    """Return class members (`vec_id`, `class_id`, `copies`) and classes of valid vectors (`id`, `copies`, `vector`)."""
    vectors = deduplicate_by_id(
        embeddings.select(col("vec_id").cast("long"), "embedding"),
        "vec_id",
        "embedding",
    )
    vectors = vectors.select(
        "vec_id", col("embedding").cast("array<double>").alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    valid_vectors = vectors.where(
        is_finite & exists("vector", lambda value: value != 0)
    )
    classes = save(
        valid_vectors.groupBy("vector").agg(
            F.min("vec_id").alias("id"), count("*").alias("copies")
        )
    )
    members = vectors.join(
        prepare_lookup(classes.where(col("copies") > 1)), "vector", "left"
    )
    class_id = coalesce("id", "vec_id")
    copies = coalesce("copies", lit(1))
    return (
        members.select("vec_id", class_id.alias("class_id"), copies.alias("copies")),
        classes,
    )


def _traverse(
    classes: DataFrame, config: EmbeddingSearchConfig, visit: _ShardVisitor, schema: str
) -> DataFrame:
    """Call `visit` on every pair of shards that may contain a match."""
    results = [classes.sparkSession.createDataFrame([], schema).limit(0)]
    for length, n_classes in (
        classes.groupBy(F.size("vector")).count().where(col("count") > 1).collect()
    ):
        balls = _order_by_landmarks(
            classes.where(F.size("vector") == length),
            n_classes,
            length,
            config.n_landmarks,
        )
        results.append(_traverse_tier(balls, n_classes, length, config, visit, schema))
    return reduce(DataFrame.union, results)


def _traverse_tier(
    balls: DataFrame,
    n_balls: int,
    length: int,
    config: EmbeddingSearchConfig,
    visit: _ShardVisitor,
    schema: str,
) -> DataFrame:
    """Build trees over `balls`, recurse into the tiers above to find candidate node pairs, and visit those pairs."""
    spark = balls.sparkSession
    shard_size = max(min(config.shard_values // length, config.shard_vectors), 2)
    (trees, n_clusters), n_shards = _build_shard_trees(
        balls, shard_size, length
    ), math.ceil(n_balls / shard_size)
    is_clustered = n_shards > 1 and n_clusters * _LEAST_CLUSTER_POINTS <= n_balls
    tier = _Tier(trees, shard_size, _CLUSTER_RADIUS if is_clustered else math.inf)
    if n_shards == 1:
        required_nodes = spark.range(1).select("id", "id", "id").toDF("a", "b", "node")
    else:
        nodes = _covering_nodes(tier)
        n_nodes = n_clusters if is_clustered else n_shards
        required_nodes = pin(
            _traverse_tier(
                nodes,
                n_nodes,
                length,
                config,
                partial(_emit_required_nodes, size=shard_size),
                _NEED,
            )
        )
    # Use smaller tiles for a small tier so that every task gets work.
    shards_per_band = (
        n_balls // shard_size // math.isqrt(2 * _TILE_LENGTH * get_parallelism(spark))
        + 1
    )
    n_held = max(min(config.held_values // (shard_size * length), shards_per_band), 1)
    return _visit_tiles(
        _select_required_subtrees(required_nodes, tier, n_held),
        n_held,
        visit,
        config.min_cosine,
        schema,
    )


def _order_by_landmarks(
    classes: DataFrame, n_classes: int, length: int, n_landmarks: int
) -> DataFrame:
    """Add a zero-based `place`, sorting vectors by their two nearest landmarks. Landmarks are in cover tree order."""
    sample_df = classes.where(
        xxhash64("id") % max(n_classes // (n_landmarks + _SPARE_DRAWS), 1) == 0
    )
    sample = sample_df.toArrow().sort_by("id")
    points = _normalize_vectors(sample["vector"].combine_chunks(), length)
    tree = CoverTree.build(sample["id"].to_numpy(), points, np.zeros(len(points)))
    landmarks = classes.sparkSession.sparkContext.broadcast(
        tree.points.astype(np.float32)
    )

    def assign_landmarks(chunk: pa.RecordBatch) -> Columns:
        cosines = (
            _normalize_vectors(chunk["vector"], length).astype(np.float32)
            @ landmarks.value.T
        )
        nearest = cosines.argmax(axis=1)
        cosines[np.arange(len(nearest)), nearest] = -np.inf
        return (
            chunk["id"],
            chunk["copies"],
            np.zeros(len(nearest)),
            chunk["vector"],
            nearest,
            cosines.argmax(axis=1),
        )

    with_landmarks = pin(
        map_chunks(classes, assign_landmarks, f"{_BALL}, nearest long, next long")
    )
    return add_row_numbers(with_landmarks, "place", ["nearest", "next", "id"], after=-1)


def _build_shard_trees(
    balls: DataFrame, shard_size: int, length: int
) -> tuple[DataFrame, int]:
    """Build one `tree` per `shard` of consecutive `place` values. Return the pinned trees and total cluster count."""

    def build_tree(table: pa.Table) -> pa.Table:
        ids, radii, copies = (
            table[name].to_numpy() for name in ("id", "radius", "copies")
        )
        shard = _Shard.build(
            ids,
            _normalize_vectors(table["vector"].combine_chunks(), length),
            radii,
            copies,
        )
        n_clusters = len(shard.tree.cover(_CLUSTER_RADIUS))
        return pa.table(
            {
                "shard": table["shard"][:1],
                "tree": shard.as_row(),
                "n_clusters": [n_clusters],
            }
        )

    shard_id = integer_divide(col("place"), lit(shard_size)).alias("shard")
    shards = balls.select(shard_id, "id", "copies", "radius", "vector")
    shards = shards.repartition(get_parallelism(balls.sparkSession), "shard").groupBy(
        "shard"
    )
    trees = shards.applyInArrow(
        build_tree, f"shard long, tree struct<{_TREE}>, n_clusters long"
    )
    return checkpoint_with_metrics(trees, F.sum("n_clusters"))


def _covering_nodes(tier: _Tier) -> DataFrame:
    """Return the covering nodes as balls for the tier above, each with its row number in `place`."""
    shard_size, radius = tier.shard_size, tier.radius

    def emit_covering_nodes(chunks: Chunks) -> Iterator[Columns]:
        for shard_id, shard in _deserialize_shards(chunks):
            nodes = shard.tree.cover(radius)
            starts = shard.tree.first[nodes]
            radii = shard.tree.radius[nodes] + _LEAST_NODE_RADIUS
            yield shard_id * shard_size + starts, np.ones_like(starts), radii, list(
                shard.tree.points[starts]
            )

    return add_row_numbers(
        pin(
            map_partitions(
                tier.trees.select("shard", "tree"), emit_covering_nodes, _BALL
            )
        ),
        "place",
        ["id"],
        after=-1,
    )


def _select_required_subtrees(
    required_nodes: DataFrame, tier: _Tier, n_held: int
) -> DataFrame:
    """Return one row per tile and `shard`, with its pruned `tree` and `partners` (paired shard ids <= its own)."""
    shard_size, radius = tier.shard_size, tier.radius

    def prune_trees(chunks: Chunks) -> Iterator[Columns]:
        for *metadata, node_starts, shard in _deserialize_shards(chunks):
            if shard:
                full_shard = shard
                cover = shard.tree.cover(radius)
            else:
                pruned_shard = full_shard.pruned_to(
                    cover[np.isin(full_shard.tree.first[cover], node_starts)]
                )
                yield *([value] for value in metadata), pruned_shard.as_row()

    tile_row, tile_col = (
        integer_divide(col(side), lit(n))
        for side, n in (("a", n_held), ("b", n_held * _TILE_LENGTH))
    )
    shard_id = integer_divide(col("node"), lit(shard_size))
    requests = required_nodes.groupBy(
        tile_row.alias("band"), tile_col.alias("stretch"), shard_id.alias("shard")
    ).agg(
        sort_array(collect_set(when(shard_id == col("b"), col("a")))).alias("partners"),
        collect_set(col("node") % shard_size).alias("firsts"),
    )
    # Tree rows have a null `band`, so each tree sorts before the requests for it.
    combined = requests.unionByName(
        tier.trees.select("shard", "tree"), allowMissingColumns=True
    )
    combined = combined.repartition(
        get_parallelism(required_nodes.sparkSession), "shard"
    ).sortWithinPartitions("shard", "band")
    return map_partitions(
        combined,
        prune_trees,
        f"band long, stretch long, shard long, partners array<long>, tree struct<{_TREE}>",
    )


def _visit_tiles(
    parts: DataFrame, n_held: int, visit: _ShardVisitor, min_cosine: float, schema: str
) -> DataFrame:
    """Visit the shard pairs from `_select_required_subtrees`. Tiles are sorted so each shard follows its partners."""

    def visit_partition(chunks: Chunks) -> Iterator[Columns]:
        for (band, _), tile_shards in groupby(
            _deserialize_shards(chunks), itemgetter(0, 1)
        ):
            cached_shards = {}
            for *_, shard_id, partner_ids, shard in tile_shards:
                if shard_id // n_held == band:
                    cached_shards[shard_id] = shard
                for partner_id in partner_ids:
                    yield from visit(cached_shards[partner_id], shard, min_cosine)

    tiles = parts.repartition(get_parallelism(parts.sparkSession), "band", "stretch")
    return map_partitions(
        tiles.sortWithinPartitions("band", "stretch", "shard"), visit_partition, schema
    )


def _deserialize_shards(chunks: Chunks) -> Iterator[tuple]:
    """Yield each row's non-tree values followed by its deserialized shard, or None if `tree` is null."""
    for chunk in chunks:
        shards = (
            _Shard.read(tree) if tree.is_valid else None for tree in chunk["tree"]
        )
        yield from zip(*chunk.drop_columns("tree").to_pydict().values(), shards)


def _emit_required_nodes(
    left: _Shard, right: _Shard, min_cosine: float, size: int
) -> Iterator[Columns]:
    """Yield the shard pairs `a` <= `b` in the tier below that may contain a match, with one row per `node` involved."""
    for low_ids, high_ids, _ in _emit_edges(left, right, min_cosine):
        required_nodes = [
            np.tile(low_ids // size, 2),
            np.tile(high_ids // size, 2),
            np.concatenate([low_ids, high_ids]),
        ]
        yield tuple(np.unique(required_nodes, axis=1))


def _emit_edges(left: _Shard, right: _Shard, min_cosine: float) -> Iterator[Columns]:
    left_tree, right_tree = left.tree, right.tree
    for node_pairs in find_close_node_pairs(left_tree, right_tree, min_cosine):
        for a, b in left_tree.point_pairs(right_tree, *node_pairs):
            cosines = np.einsum("ij,ij->i", left_tree.points[a], right_tree.points[b])
            yield np.minimum(left_tree.ids[a], right_tree.ids[b]), np.maximum(
                left_tree.ids[a], right_tree.ids[b]
            ), cosines


def _count_edges(left: _Shard, right: _Shard, min_cosine: float) -> Iterator[Columns]:
    """Yield each class matched in this shard pair, its number of matching vectors and its local component's root."""
    shards = [left] if left is right else [left, right]
    ids = np.concatenate([s.tree.ids for s in shards])
    copies = np.concatenate([s.copies for s in shards])
    cum_copies = sizes_to_offsets(copies)
    right_offset = len(ids) - len(right.copies)
    # Each node is a contiguous range of points, so difference arrays only need updating at its two endpoints.
    degree_deltas, merge_deltas, self_match_deltas = np.zeros(
        (3, len(ids) + 1), np.int64
    )
    roots = np.arange(len(ids))
    for a, b in find_close_node_pairs(left.tree, right.tree, min_cosine):
        left_range = left.tree.first[a]
        right_range = right.tree.first[b] + right_offset
        left_range = (left_range, left_range + left.tree.size[a])
        right_range = (right_range, right_range + right.tree.size[b])
        is_distinct = left_range[0] != right_range[0]
        _add_to_ranges(
            degree_deltas,
            left_range,
            cum_copies[right_range[1]] - cum_copies[right_range[0]],
        )
        _add_to_ranges(
            degree_deltas,
            right_range,
            (cum_copies[left_range[1]] - cum_copies[left_range[0]]) * is_distinct,
        )
        _add_to_ranges(self_match_deltas, left_range, 1 - is_distinct)
        for start, end in (left_range, right_range):
            _add_to_ranges(merge_deltas, (start, end - 1), 1)
        roots = find_min_connected_nodes(
            len(ids), roots[left_range[0]], roots[right_range[0]]
        )[roots]
    connected_to_next = np.flatnonzero(np.cumsum(merge_deltas))
    roots = find_min_connected_nodes(
        len(ids), roots[connected_to_next], roots[connected_to_next + 1]
    )[roots]
    degrees = np.cumsum(degree_deltas)[:-1] - np.cumsum(self_match_deltas)[:-1] * copies
    yield ids[degrees > 0], degrees[degrees > 0], ids[roots[degrees > 0]]


def _add_to_ranges(
    deltas: np.ndarray, ranges: tuple[np.ndarray, np.ndarray], amounts: np.ndarray | int
) -> None:
    np.add.at(deltas, ranges[0], amounts)
    np.subtract.at(deltas, ranges[1], amounts)


def _normalize_vectors(vectors: pa.ListArray, length: int) -> np.ndarray:
    points = vectors.flatten().to_numpy().reshape(-1, length)
    # Scaling by a power of two is exact, and prevents overflow and underflow for very large or small vectors.
    points = np.ldexp(points, -np.frexp(np.abs(points).max(axis=1, keepdims=True))[1])
    return points / np.linalg.norm(points, axis=1, keepdims=True)
