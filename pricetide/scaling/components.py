"""Connected components by iterative graph contraction.

Each task finds the components of its own edges and picks a local root for each. A node that appears
in several tasks links their local roots; those links are the edges of the next, smaller graph.
Roots are chosen by a hash that is reseeded on every iteration, so even a long chain shrinks by a
constant fraction each time. High-degree nodes need no special handling: their edges may span any
number of tasks, and each chunk of edges emits only one row per node.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    first,
    lit,
    row_number,
    xxhash64,
)

from pricetide.scaling.checkpoints import checkpoint_with_metrics
from pricetide.scaling.joins import (
    estimate_byte_size,
    apply_join_hint,
    checkpoint_with_size,
)
from pricetide.schemas import columns
from pricetide.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Number of edges a task holds in memory at a time.
CHUNK_EDGES = 1_000_000


def label_components(
    nodes_df: DataFrame,
    node_col: str,
    edges_df: DataFrame,
    chunk_edges: int = CHUNK_EDGES,
) -> DataFrame:
    """Add a `component` column holding a representative node of each row's connected component.

    `edges_df` has two non-null columns of the same type as `nodes_df[node_col]`. An isolated node is its own component.
    """
    roots_df, n_bytes = _find_roots_with_size(edges_df, chunk_edges)
    roots_df = apply_join_hint(roots_df.toDF(node_col, "component"), n_bytes)
    return nodes_df.join(roots_df, node_col, "left").withColumn(
        "component", coalesce("component", node_col)
    )


def find_component_roots(
    edges_df: DataFrame, chunk_edges: int = CHUNK_EDGES
) -> DataFrame:
    """Return checkpointed `node` and `root` for each edge endpoint. Nodes share a root if and only if they are connected."""
    return _find_roots_with_size(edges_df, chunk_edges)[0]


def _find_roots_with_size(
    edges_df: DataFrame, chunk_edges: int
) -> tuple[DataFrame, int]:
    """Return the component roots and their size in bytes. Each table is checkpointed once and measured in the same pass."""
    edges_df = edges_df.toDF("a", "b")
    node_type = edges_df.schema["a"].dataType
    level_dfs = []
    for level in count():
        # Co-locate edges that share a node where partition size allows, so that more of them contract. Sorting
        # makes a retried task produce the same chunks.
        sorted_df = edges_df.hint("rebalance", "a").sortWithinPartitions("a", "b")
        ranked_df = sorted_df.select(
            "a", "b", xxhash64(lit(level), "a"), xxhash64(lit(level), "b")
        )
        contracted_df = ranked_df.mapInArrow(
            partial(_contract_edges, chunk_edges=chunk_edges),
            columns(node=node_type, local_root=node_type),
        )
        # A node has one row per chunk it appears in. The first row determines its root.
        node_window = Window.partitionBy("node").orderBy("local_root")
        root_cols = {
            "root": first("local_root").over(node_window),
            "turn": row_number().over(node_window),
        }
        links_roots = col("local_root") != col("root")
        is_first = col("turn") == 1
        contracted_df = contracted_df.withColumns(root_cols)
        contracted_df, n_links, n_bytes = checkpoint_with_metrics(
            contracted_df,
            count_if(links_roots),
            estimate_byte_size(contracted_df.select("node", "root"), is_first),
        )
        level_dfs.append(contracted_df.where(is_first).select("node", "root"))
        if not n_links:
            break
        edges_df = (
            contracted_df.where(links_roots)
            .select(col("root").alias("a"), col("local_root").alias("b"))
            .distinct()
        )

    roots_df = level_dfs.pop()
    while level_dfs:
        joined_df = level_dfs.pop().join(
            apply_join_hint(roots_df.toDF("root", "top"), n_bytes), "root", "left"
        )
        roots_df, n_bytes = checkpoint_with_size(
            joined_df.select("node", coalesce("top", "root").alias("root"))
        )
    return roots_df, n_bytes


def _contract_edges(
    batches: Iterable[pa.RecordBatch], chunk_edges: int
) -> Iterator[pa.RecordBatch]:
    chunk, n_edges = [], 0
    for batch in batches:
        chunk.append(batch)
        n_edges += batch.num_rows
        if n_edges >= chunk_edges:
            yield _find_local_roots(pa.Table.from_batches(chunk))
            chunk, n_edges = [], 0
    if n_edges:
        yield _find_local_roots(pa.Table.from_batches(chunk))


def _find_local_roots(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in a chunk of edges to the lowest-ranked node of its local component."""
    a, b, rank_a, rank_b = edges.columns
    endpoints = pa.concat_arrays(a.chunks + b.chunks).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), dtype=np.int64)
    ranks[codes] = np.concatenate([rank_a.to_numpy(), rank_b.to_numpy()])
    rank_order = np.argsort(ranks)
    nodes = endpoints.dictionary.take(rank_order)
    root_indices = find_min_connected_nodes(
        len(nodes), *np.argsort(rank_order)[codes].reshape(2, -1)
    )
    return pa.record_batch(
        [nodes, nodes.take(root_indices)], names=["node", "local_root"]
    )


def find_min_connected_nodes(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in the component of each node in `range(n_nodes)`. Runs within a single task."""
    roots = np.arange(n_nodes)
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
    return roots
