"""Cover trees over a shard of unit vectors, with dual-tree traversal for similarity search.

Each tree level halves the radius. A node's children are centres chosen from its points, starting with its own
centre. They are further apart than the new radius and together cover all its points within that radius (Beygelzimer,
Kakade and Langford, "Cover Trees for Nearest Neighbor", 2006). Levels with only a self-child are skipped.

A point with a nonzero radius represents a ball, which lets a tree index the nodes of other trees.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from pricetide.llm.arrays import (
    split_into_blocks,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)

# Tolerance applied to every bound. Distances come from dot products, so small ones are only accurate to about 1e-8.
_SLACK = 1e-6
_CENTRE_BLOCK = 256
# Minimum number of child pairs to compare by matrix multiplication. Fewer pairs are compared individually.
_DENSE_PAIRS = 256
_DENSE_BLOCK = 1 << 18
_SPARSE_BLOCK = 1 << 12
# Large-radius nodes with at most this many children are expanded eagerly: they prune too little to justify
# revisiting their children pair by pair.
_FEW_CHILDREN = 4

Pairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class CoverTree:
    """Cover tree rooted at node 0. Each node covers `size` consecutive points, starting with its centre at `first`."""

    ids: np.ndarray
    points: np.ndarray
    first: np.ndarray
    size: np.ndarray
    # Actual maximum distance from the node's centre to its points, including their own radii.
    radius: np.ndarray
    # Children are stored consecutively. A leaf is its own only child.
    first_child: np.ndarray
    n_children: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, radii: np.ndarray) -> CoverTree:
        """Build a cover tree. Requires at least one point."""
        order = np.arange(len(ids))
        spans = [(0, len(ids))]
        nodes = []
        for node, (first, size) in enumerate(spans):
            members = order[first : first + size]
            if size == 1:
                nodes.append((radii[members[0]], node, 1))
                continue
            distances = _cosines_to_distances(points[members] @ points[members[0]])
            assignments = _assign_children(points[members], distances.max())
            sizes = np.bincount(assignments)
            nodes.append(((distances + radii[members]).max(), len(spans), len(sizes)))
            spans.extend(
                zip((first + sizes_to_offsets(sizes)).tolist(), sizes.tolist())
            )
            members[:] = members[np.argsort(assignments, kind="stable")]
        return cls(
            ids[order],
            points[order],
            *map(np.array, zip(*spans)),
            *map(np.array, zip(*nodes)),
        )

    def cover(self, max_radius: float) -> np.ndarray:
        """Partition the points into the topmost nodes that are leaves or have a radius of at most `max_radius`."""
        nodes, cover_nodes = np.zeros(1, np.int64), []
        while len(nodes):
            should_expand = (self.radius[nodes] > max_radius) & (self.size[nodes] > 1)
            cover_nodes.append(nodes[~should_expand])
            nodes = concat_ranges(
                self.first_child[nodes[should_expand]],
                self.n_children[nodes[should_expand]],
            )
        return np.concatenate(cover_nodes)

    def point_radii(self) -> np.ndarray:
        """Return the radius of each point."""
        leaves = np.flatnonzero(self.size == 1)
        return self.radius[leaves[np.argsort(self.first[leaves])]]

    def below(self, node: int, reach: float) -> np.ndarray:
        """Return the node's children, expanding by one level any with few children and a radius above `reach`."""
        children = self.first_child[node] + np.arange(self.n_children[node])
        should_expand = (self.radius[children] > reach) & (
            self.n_children[children] <= _FEW_CHILDREN
        )
        starts = np.where(should_expand, self.first_child[children], children)
        return concat_ranges(
            starts, np.where(should_expand, self.n_children[children], 1)
        )

    def point_pairs(
        self, other: CoverTree, left_nodes: np.ndarray, right_nodes: np.ndarray
    ) -> Iterator[Pairs]:
        """Expand node pairs into point pairs, in batches of bounded size."""
        pair_indices = parent_indices(self.size[left_nodes])
        left_points = concat_ranges(self.first[left_nodes], self.size[left_nodes])
        paired_nodes = right_nodes[pair_indices]
        for block in split_into_blocks(other.size[paired_nodes], _SPARSE_BLOCK):
            sizes = other.size[paired_nodes[block]]
            left = np.repeat(left_points[block], sizes)
            right = concat_ranges(other.first[paired_nodes[block]], sizes)
            yield (
                (left[left <= right], right[left <= right])
                if other is self
                else (left, right)
            )


def find_close_node_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[Pairs]:
    """Yield node pairs whose point pairs all meet `min_cosine`, covering each matching point pair exactly once.

    A node pair is pruned if its covering radii rule out any match, accepted if they guarantee that all points match,
    and otherwise expanded into its child pairs. Two balls match if any points inside them could. A self-join yields
    each pair in one direction only, and includes pairs of a node with itself.
    """
    max_distance = math.sqrt(2 - 2 * min_cosine)
    root = np.zeros(1, np.int64)
    stack = [iter([_with_cosines(left, right, root, root)])]
    while stack:
        if (batch := next(stack[-1], None)) is None:
            stack.pop()
            continue
        a, b, cosines = batch
        distances = _cosines_to_distances(cosines)
        radii = left.radius[a] + right.radius[b]
        is_candidate = distances - radii <= max_distance + _SLACK
        if left is right:
            is_candidate &= left.first[a] <= right.first[b]
        is_leaf_pair = (left.size[a] == 1) & (right.size[b] == 1)
        is_match = is_candidate & np.where(
            is_leaf_pair,
            (radii > 0) | (cosines >= min_cosine),
            distances + radii < max_distance - _SLACK,
        )
        if is_match.any():
            yield a[is_match], b[is_match]
        if (should_expand := is_candidate & ~is_match & ~is_leaf_pair).any():
            stack.append(
                _child_pairs(
                    left,
                    right,
                    a[should_expand],
                    b[should_expand],
                    max_distance + 2 * _SLACK,
                )
            )


def _child_pairs(
    left: CoverTree, right: CoverTree, a: np.ndarray, b: np.ndarray, reach: float
) -> Iterator[tuple]:
    """Yield the nodes' child pairs with the cosine similarity of their centres, in batches of bounded size."""
    n_pairs = left.n_children[a] * right.n_children[b]
    is_dense = n_pairs >= _DENSE_PAIRS
    for left_parent, right_parent in zip(a[is_dense], b[is_dense]):
        yield from _pairs_within_distance(
            left,
            right,
            left.below(left_parent, reach),
            right.below(right_parent, reach),
            reach,
        )
    a = a[~is_dense]
    b = b[~is_dense]
    n_pairs = n_pairs[~is_dense]
    for block in split_into_blocks(n_pairs, _SPARSE_BLOCK):
        left_parent = np.repeat(a[block], n_pairs[block])
        right_parent = np.repeat(b[block], n_pairs[block])
        row, column = np.divmod(
            concat_ranges(0, n_pairs[block]), right.n_children[right_parent]
        )
        yield _with_cosines(
            left,
            right,
            left.first_child[left_parent] + row,
            right.first_child[right_parent] + column,
        )


def _pairs_within_distance(
    left: CoverTree, right: CoverTree, a: np.ndarray, b: np.ndarray, reach: float
) -> Iterator[tuple]:
    # With r = a's radius + reach and s = b's radius, distance <= r + s becomes cosine + rs + r^2/2 + s^2/2 >= 1.
    # Appending three coordinates therefore lets a single matrix multiplication evaluate the bound.
    r, s = left.radius[a] + reach, right.radius[b]
    rows = np.column_stack(
        [left.points[left.first[a]], r, r * r / 2, np.ones(len(a))]
    ).astype(np.float32)
    columns = np.column_stack(
        [right.points[right.first[b]], s, np.ones(len(b)), s * s / 2]
    ).astype(np.float32)
    # The product is only used for pruning, so float32 is enough if the threshold allows for worst-case rounding error.
    threshold = np.float32(1 - 4 * rows.shape[1] * np.finfo(np.float32).eps)
    tile_size = math.isqrt(_DENSE_BLOCK)
    for row_start in range(0, len(a), tile_size):
        tiles = [
            rows[row_start : row_start + tile_size]
            @ columns[offset : offset + tile_size].T
            >= threshold
            for offset in range(0, len(b), tile_size)
        ]
        row, column = np.divmod(np.flatnonzero(np.hstack(tiles)), len(b))
        for offset in range(0, len(row), _SPARSE_BLOCK):
            block = slice(offset, offset + _SPARSE_BLOCK)
            yield _with_cosines(
                left, right, a[row_start + row[block]], b[column[block]]
            )


def _with_cosines(
    left: CoverTree, right: CoverTree, a: np.ndarray, b: np.ndarray
) -> tuple:
    return (
        a,
        b,
        np.einsum("ij,ij->i", left.points[left.first[a]], right.points[right.first[b]]),
    )


def _assign_children(points: np.ndarray, spread: float) -> np.ndarray:
    """Assign each point to the first centre covering it. The radius is the largest power of two below `spread`."""
    if spread < _SLACK:
        return np.arange(len(points))
    radius = 2.0 ** math.floor(math.log2(spread - _SLACK / 2))
    assignments = np.full(len(points), -1)
    n_centres = 0
    while len(unassigned := np.flatnonzero(assignments < 0)):
        coverage = (
            points[unassigned[:_CENTRE_BLOCK]] @ points[unassigned].T
            >= 1 - radius**2 / 2
        )
        uncovered = np.ones(len(unassigned), bool)
        for i, covered in enumerate(coverage):
            if uncovered[i]:
                covered[i] = True
                newly_covered = np.flatnonzero(covered & uncovered)
                assignments[unassigned[newly_covered]], uncovered[newly_covered] = (
                    n_centres,
                    False,
                )
                n_centres += 1
    return assignments


def _cosines_to_distances(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
