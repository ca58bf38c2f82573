"""Dictionary encoding and hashing of the words in a batch of texts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from pricetide.llm.arrays import (
    to_string_array,
    sizes_to_offsets,
    to_byte_buffer,
    list_sums,
    parent_indices,
    concat_ranges,
    mix64,
    value_counts,
)


@dataclass(frozen=True)
class EncodedTexts:
    """Dictionary-encoded texts, where text `i` consists of `vocabulary[codes[bounds[i] : bounds[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedTexts:
        """Encode texts as words, splitting on ASCII whitespace (space, and tab through carriage return)."""
        parts = pc.ascii_split_whitespace(texts)
        return cls._encode(parts, pc.greater(pc.binary_length(parts.flatten()), 0))

    @classmethod
    def lines_of(cls, texts: pa.Array) -> EncodedTexts:
        """Encode texts as lines, skipping blank lines."""
        parts = pc.split_pattern(texts, "\n")
        return cls._encode(
            parts,
            pc.greater(pc.binary_length(pc.ascii_ltrim_whitespace(parts.flatten())), 0),
        )

    @classmethod
    def cut_at(cls, texts: pa.Array, split_offsets: np.ndarray) -> EncodedTexts:
        """Split and encode `to_byte_buffer(texts)` at ascending offsets, which must include all text boundaries."""
        data, text_offsets = to_byte_buffer(texts)
        encoded = to_string_array(data, split_offsets).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(split_offsets, text_offsets),
        )

    @classmethod
    def _encode(cls, parts: pa.ListArray, mask: pa.BooleanArray) -> EncodedTexts:
        encoded = parts.flatten().filter(mask).dictionary_encode()
        offsets = sizes_to_offsets(mask.to_numpy(zero_copy_only=False))[
            parts.offsets.to_numpy()
        ]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def lengths(self) -> np.ndarray:
        """Return the length of each word in code points."""
        return pc.utf8_length(self.vocabulary).to_numpy()[self.codes]

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return list_sums(values, self.bounds)

    def frequencies(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, code and frequency of each text's distinct words, in text order."""
        keys, counts = value_counts(parent_indices(self.counts) << 32 | self.codes)
        return keys >> 32, keys & 0xFFFFFFFF, counts

    def n_repeats(self) -> np.ndarray:
        """Count the duplicate words in each text, excluding first occurrences."""
        return self.counts - np.bincount(
            self.frequencies()[0], minlength=len(self.counts)
        )

    def replaced(
        self, replace_word: Callable[[str], bytes]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace all words, calling `replace_word` once per distinct word. Returns the `to_byte_buffer` format."""
        replacements = pa.array(
            list(map(replace_word, self.vocabulary.to_numpy(zero_copy_only=False))),
            pa.large_binary(),
        )
        return self.replaced_by(replacements)

    def replaced_by(self, replacements: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Replace all words as in `replaced`, using precomputed bytes for each vocabulary entry."""
        data, word_offsets = to_byte_buffer(replacements.take(self.codes))
        return data, word_offsets[self.bounds]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Unlike codes, hashes are stable across chunks."""
        distinct_words = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
        )[self.codes]


def hash_shingles(
    hashes: np.ndarray, counts: np.ndarray, n: int, pad: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every `n`-word shingle and the number of shingles per text.

    With `pad`, a text of 1 to `n - 1` words yields a single shingle, hashed as if `n` were its word count.
    """
    offsets = sizes_to_offsets(counts + n - 1)
    padded = np.zeros(offsets[-1] + n, np.uint64)
    padded[concat_ranges(offsets[:-1], counts)] = hashes
    shingle_hashes = np.zeros(offsets[-1], np.uint64)
    for position, weight in enumerate(
        mix64(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    ):
        shingle_hashes += padded[position : position + len(shingle_hashes)] * weight
    n_shingles = np.maximum(counts - n + 1, np.minimum(counts, int(pad)))
    return shingle_hashes[concat_ranges(offsets[:-1], n_shingles)], n_shingles
