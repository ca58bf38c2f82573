"""Content-defined partition keys that route identical text windows to the same task.

A window's anchor is a hash of the bytes starting at its minimizer, the position with the smallest short hash.
The minimizer depends only on the window's content, so identical windows have the same anchor at any offset.
Consecutive windows usually share a minimizer and are shuffled together as one segment (Schleimer, Wilkerson and
Aiken, "Winnowing", 2003).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pricetide.llm.arrays import GOLDEN_RATIO_64, to_byte_buffer, run_start_mask, mix64

_WORD_BYTES = 8
_BLOCK_WINDOWS = 1 << 14
_POSITION_MASK = np.uint64((1 << 24) - 1)
# All windows of a periodic text share one anchor, so segments are split after about this many windows.
_MAX_SEGMENT_WINDOWS = 1024


@dataclass(frozen=True)
class Segments:
    """Runs of consecutive windows that share an anchor. Every window of every text belongs to exactly one segment."""

    # Index of the source text, and the byte range that the windows cover within it.
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    # Number of minimizer positions in the segment. If it is 1, the segment has no duplicate windows.
    n_places: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, window_bytes: int, anchor_bytes: int) -> Segments:
        """Segment non-null texts using sliding windows of `window_bytes`, hashing `anchor_bytes` bytes per anchor."""
        data, offsets = to_byte_buffer(texts)
        padded = np.concatenate([data, np.zeros(window_bytes + _WORD_BYTES, np.uint8)])
        words = np.ndarray(len(data) + window_bytes, "<u8", padded, strides=(1,))
        if anchor_bytes < _WORD_BYTES:
            words = words & np.uint64(256**anchor_bytes - 1)
        start, minimizer_pos = _select_minimizers(
            words, offsets, n_choices=window_bytes - anchor_bytes + 1
        )

        text_idx = np.searchsorted(offsets, start, "right") - 1
        end = np.minimum(
            start + np.diff(start, append=len(data)) + window_bytes - 1,
            offsets[text_idx + 1],
        )
        fits_window = end - start >= window_bytes
        text_idx = text_idx[fits_window]
        start = start[fits_window]
        end = end[fits_window]
        minimizer_pos = minimizer_pos[fits_window]
        start = start - offsets[text_idx]
        end = end - offsets[text_idx]

        anchor = np.zeros(len(minimizer_pos), np.uint64)
        last_word_offset = max(anchor_bytes - _WORD_BYTES, 0)
        for word_offset in (*range(0, last_word_offset, _WORD_BYTES), last_word_offset):
            anchor = mix64(anchor + words[minimizer_pos + word_offset])

        run_starts = np.flatnonzero(
            run_start_mask(anchor)
            | run_start_mask(text_idx)
            | run_start_mask(start // _MAX_SEGMENT_WINDOWS)
        )
        n_positions = np.diff(run_starts, append=len(anchor))
        return cls(
            text_idx[run_starts],
            start[run_starts],
            end[run_starts + n_positions - 1],
            anchor[run_starts].view(np.int64),
            n_positions,
        )


def _select_minimizers(
    words: np.ndarray, offsets: np.ndarray, n_choices: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and minimizer position of each window where a text begins or the minimizer changes."""
    starts = [np.empty(0, np.int64)]
    positions = [np.empty(0, np.int64)]
    prev_position = -1
    local_positions = np.arange(_BLOCK_WINDOWS + n_choices, dtype=np.uint64)
    for block_start in range(0, offsets[-1], _BLOCK_WINDOWS):
        block_end = min(block_start + _BLOCK_WINDOWS, offsets[-1])
        block = words[block_start : block_end + n_choices - 1]
        # Pack the position into the low bits, so the minimum key is the leftmost occurrence of the minimum hash.
        min_keys = (
            block * GOLDEN_RATIO_64 & ~_POSITION_MASK | local_positions[: len(block)]
        )
        width = 1
        while width < n_choices:
            step = min(width, n_choices - width)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            width = width + step
        changed = run_start_mask(min_keys)
        changed[0] = int(min_keys[0] & _POSITION_MASK) + block_start != prev_position
        changed[
            offsets[slice(*np.searchsorted(offsets, (block_start, block_end)))]
            - block_start
        ] = True
        window_indices = np.flatnonzero(changed)
        starts.append(window_indices + block_start)
        positions.append(
            (min_keys[window_indices] & _POSITION_MASK).astype(np.int64) + block_start
        )
        prev_position = int(min_keys[-1] & _POSITION_MASK) + block_start
    return np.concatenate(starts), np.concatenate(positions)
