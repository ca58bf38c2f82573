"""Suffix array and longest common prefix (LCP) array construction for a single chunk."""

from __future__ import annotations

import numpy as np

from pricetide.llm.arrays import run_start_mask

# Symbol comparison budget per iteration of `build_lcp_array`, across all suffixes.
_SYMBOLS_PER_STEP = 1 << 20


def build_suffix_array(prefix_keys: np.ndarray, prefix_length: int = 1) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only the suffixes that are still tied.

    `prefix_keys[i]` encodes the first `prefix_length` symbols of suffix `i`. The last symbol must be unique.
    """
    suffix_array = np.argsort(prefix_keys)
    rank = np.empty(len(prefix_keys), np.int64)
    slots = np.arange(len(prefix_keys))
    suffixes = suffix_array
    keys = prefix_keys[suffix_array]
    while len(slots):
        is_group_start = run_start_mask(keys)
        rank[suffixes] = np.maximum.accumulate(slots * is_group_start)
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] * len(prefix_keys) + rank[suffixes + prefix_length]
        sort_order = np.argsort(keys, kind="stable")
        suffixes = suffixes[sort_order]
        keys = keys[sort_order]
        suffix_array[slots] = suffixes
        prefix_length *= 2
    return suffix_array


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length between each suffix in `suffix_array` and its predecessor.

    Only adjacent suffixes preceded by different symbols are compared. Any other pair's LCP is one less than that
    of the pair starting one position earlier. This takes O(n log n) comparisons even on highly repetitive text
    (Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array", 2009).
    """
    positions = np.arange(len(symbols))
    is_irreducible = symbols[suffix_array[1:] - 1] != symbols[suffix_array[:-1] - 1]
    suffixes = suffix_array[1:][is_irreducible]
    predecessors = suffix_array[:-1][is_irreducible]
    match_ends, n_matched = positions.copy(), 0
    while len(suffixes):
        offsets = np.arange(
            n_matched,
            n_matched + max(1, min(n_matched, _SYMBOLS_PER_STEP // len(suffixes))),
        )
        mismatches = symbols.take(
            suffixes[:, None] + offsets, mode="clip"
        ) != symbols.take(predecessors[:, None] + offsets, mode="clip")
        has_mismatch = mismatches.any(axis=1)
        match_ends[suffixes[has_mismatch]] += n_matched + mismatches[
            has_mismatch
        ].argmax(axis=1)
        suffixes = suffixes[~has_mismatch]
        predecessors = predecessors[~has_mismatch]
        n_matched = n_matched + len(offsets)
    return (np.maximum.accumulate(match_ends) - positions)[suffix_array]
