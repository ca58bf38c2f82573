"""Compute per-shard Burrows-Wheeler transforms (BWTs) and merge them by interleave refinement.

The merged suffix order preserves the order within each shard, so it is fully described by an interleave: the
source shard of each merged row. Holt and McMillan ("Merging of multi-string BWTs with applications", 2014)
refine an interleave sorted by the first `h` symbols into one sorted by `h + 1`. This module uses prefix
doubling instead, composing the BWTs' next-suffix mappings, so a depth of 200 takes six passes rather than 200.
As in Egidi and Manzini ("Lightweight BWT and LCP merging via the Gap algorithm", 2017), the pass that separates
two adjacent rows bounds the length of their longest common prefix (LCP), and rows with no remaining ties are
resolved and skipped by later passes.

The merge reads only the BWTs, never the texts or the suffix arrays.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from pricetide.llm.arrays import sizes_to_offsets, run_start_mask
from pricetide.llm.suffixes import build_suffix_array

_HEAD_BYTES = 8
# Up to this depth, prefixes are short enough to use their bit-packed symbols directly as ranks.
_SPELLED_DEPTH = 3


def transform(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT and suffix array of UTF-8 bytes with a sentinel appended."""
    # UTF-8 never contains byte 255, so adding one frees 0 for the sentinel.
    symbols = np.concatenate([data + 1, np.zeros(_HEAD_BYTES, np.uint8)])
    prefixes = np.ndarray(len(data) + 1, ">u8", symbols, strides=(1,)).astype(np.uint64)
    suffix_array = build_suffix_array(prefixes, _HEAD_BYTES)
    return symbols[suffix_array - 1], suffix_array


def merge(bwts: Sequence[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge BWTs with fewer than 2**27 rows in total, ordering rows by the first `depth` symbols of their suffixes.

    Rows are indexed globally across all BWTs. Returns the row indices in merged order and, for each row, the
    greatest depth checked at which it still matched the previous row. This is a lower bound on their LCP length,
    and equals `depth` if and only if they share that many symbols.
    """
    offsets = sizes_to_offsets([len(bwt) for bwt in bwts])
    # Inverse LF mapping: the k-th row starting with a symbol is followed in the text by the k-th row ending with it.
    next_row = np.concatenate(
        [np.argsort(bwt, kind="stable") + offset for bwt, offset in zip(bwts, offsets)]
    )
    first_column = np.concatenate(bwts)[next_row]
    next_row[offsets[:-1]] = offsets[:-1]

    # `ranks` orders rows by their first `prefix_len` symbols, and `jump` advances a row by that many symbols.
    ranks = first_column.astype(np.int64)
    jump = next_row
    prefix_len = 1
    depth_bits = list(f"{depth:b}"[1:])
    while depth_bits and prefix_len <= _SPELLED_DEPTH:
        ranks = ranks << 8 * prefix_len | ranks[jump]
        jump = jump[jump]
        prefix_len = 2 * prefix_len
        if depth_bits.pop(0) == "1":
            ranks = ranks << 8 | first_column[jump]
            jump = next_row[jump]
            prefix_len = prefix_len + 1
    interleave = np.arange(offsets[-1])
    lcp = np.zeros(offsets[-1], np.int32)
    tied = _refine(interleave, interleave.copy(), ranks.copy(), ranks, lcp, prefix_len)
    for bit in depth_bits:
        # A resolved row's jump pointer is stale, but its rank is unique, so any row that points to it is resolved too.
        rows = interleave[tied]
        mid_rows = jump[rows]
        keys = ranks[rows] * len(ranks) + ranks[mid_rows]
        next_jump = jump[mid_rows]
        prefix_len = 2 * prefix_len
        if bit == "1":
            keys = keys << 8 | first_column[next_jump]
            next_jump = next_row[next_jump]
            prefix_len = prefix_len + 1
        jump[rows] = next_jump
        tied = _refine(interleave, tied, keys, ranks, lcp, prefix_len)
    return interleave, lcp


def _refine(
    interleave: np.ndarray,
    tied: np.ndarray,
    keys: np.ndarray,
    names: np.ndarray,
    common: np.ndarray,
    depth: int,
) -> np.ndarray:
    """Split the blocks at the `tied` positions of the interleave by `keys`, and return the positions still tied.

    A row's rank in `names` is the start position of its block, so ranks in other blocks are unaffected.
    """
    # Rows move only within a block, where each shard's rows form one sorted run. NumPy's stable sort is a
    # natural merge sort, so it detects and merges these runs.
    order = np.argsort(keys, kind="stable")
    rows = interleave[tied[order]]
    is_block_start = run_start_mask(keys[order])
    interleave[tied], names[rows] = rows, np.maximum.accumulate(tied * is_block_start)
    common[tied[~is_block_start]] = depth
    return tied[~(is_block_start & np.append(is_block_start[1:], True))]
