"""NumPy helpers for runs, ranges and ragged arrays."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

# Odd 64-bit multipliers with well-mixed bits: the golden ratio and the two SplitMix64 finalizer constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def split_into_blocks(sizes: np.ndarray, block_size: int) -> list[slice]:
    """Group consecutive lists into blocks of about `block_size` elements, without splitting any list."""
    block_starts = np.flatnonzero(
        run_start_mask(sizes_to_offsets(sizes)[1:] // block_size)
    )
    return [
        slice(start, end)
        for start, end in pairwise([*block_starts.tolist(), len(sizes)])
    ]


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each list of whole numbers or flags."""
    return np.diff(sizes_to_offsets(values)[offsets])


def list_maxima(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the maximum of each list of non-negative numbers, or 0 for an empty list."""
    return np.where(
        np.diff(offsets) > 0, np.maximum.reduceat(np.append(values, 0), offsets[:-1]), 0
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flattened values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that flags the first value and each value that differs from the previous one."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    values = np.sort(values)
    run_starts = np.flatnonzero(run_start_mask(values))
    return values[run_starts], np.diff(run_starts, append=len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ values >> np.uint64(30)) * _SPLITMIX_MULTIPLIERS[0]
    values = (values ^ values >> np.uint64(27)) * _SPLITMIX_MULTIPLIERS[1]
    return values ^ values >> np.uint64(31)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null strings or binaries, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(
    data: np.ndarray | bytes, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from bytes and offsets. Inverse of `to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_string_array(
    data: np.ndarray | bytes, offsets: np.ndarray
) -> pa.LargeStringArray:
    """Like `to_binary_array`, but return strings. Offsets must fall on UTF-8 character boundaries."""
    return to_binary_array(data, offsets).view(pa.large_string())


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened code points of non-null strings, their byte offsets, and the strings' code point offsets."""
    data, text_byte_offsets = to_byte_buffer(texts)
    char_byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    return (
        code_points,
        char_byte_offsets,
        np.searchsorted(char_byte_offsets, text_byte_offsets),
    )
