"""Align two tokenizations of the same text, to transfer labels or logits between tokenizers.

Both tokenizers encode the whole text. Byte offsets where both have a token boundary split the tokens into *groups*,
and every source token in a group is *linked* to every target token in that group.

Most tokenizers include the preceding space in the first token of a word. An offset where both do so is an *anchor*.
Anchors split the two id sequences into short windows that are aligned independently. Because words repeat, window
alignments are cached by their ids and rarely need to be computed.

An *alignment* stores each group's source ids followed by its target ids, encoded as `-1 - id`. It has more entries
than the text has words, so it is stored as 32-bit integers in a single Zstandard frame. `token_groups` decodes it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor
from zstandard import ZstdCompressor, ZstdDecompressor

from pricetide.llm.arrays import (
    to_binary_array,
    to_list_array,
    split_into_blocks,
    sizes_to_offsets,
    to_byte_buffer,
    list_sums,
    run_start_mask,
)
from pricetide.llm.byte_bpe import ID_BYTES, Encoder, read_byte_bpe
from pricetide.llm.corpus import deduplicate_by_id, select_texts
from pricetide.llm.memo import BatchMemoCache
from pricetide.llm.tasks import Chunks, Columns, map_chunks
from pricetide.llm.words import EncodedTexts
from pricetide.llm.workers import cache_per_worker

# Maximum bit width of a token id from either tokenizer.
ID_BITS = 20

_SPACE_MARK = "▁"
_MAX_IDS_PER_BLOCK = 1 << 18
_ALIGNMENT_SCHEMA = (
    "doc_id long, n_source long, n_target long, n_groups long, alignment binary"
)

FlatIds = tuple[np.ndarray, np.ndarray]


def align_documents(docs: DataFrame, source_path: str, target_path: str) -> DataFrame:
    """Return one row per document: `doc_id`, token counts `n_source` and `n_target`, `n_groups` and `alignment`.

    Each path may point to a byte-level BPE (`.json`) or a SentencePiece model. Both encode the text with a leading
    space and treat special token strings as plain text. The alignment needs no shuffle.

    Null and empty texts have no tokens, nor do texts that fail a byte-exact round trip through either tokenizer.
    Long texts are not truncated. Rows with a null id are dropped, and duplicate ids are deduplicated by keeping
    the greatest text. Other columns are ignored, and empty input returns an empty result.
    """
    aligner = cache_per_worker(
        docs.sparkSession,
        Aligner,
        (read_tokenizer(source_path), read_tokenizer(target_path)),
    )
    return map_chunks(
        select_texts(deduplicate_by_id(docs)),
        partial(_align_chunk, aligner=aligner),
        _ALIGNMENT_SCHEMA,
    )


def token_groups(alignment: Column | str) -> Column:
    """Decode an alignment into an array of groups, each with `source_ids` and `target_ids`."""

    def decode_groups(alignments: pa.Array) -> pa.Array:
        ids, offsets = flatten_alignments(alignments)
        starts, n_source, n_target = locate_groups(ids)
        id_lists = to_list_array(
            ids[ids >= 0], sizes_to_offsets(n_source)
        ), to_list_array(~ids[ids < 0], sizes_to_offsets(n_target))
        groups = pa.StructArray.from_arrays(id_lists, ["source_ids", "target_ids"])
        return to_list_array(groups, np.searchsorted(starts, offsets))

    return arrow_udf(
        decode_groups, "array<struct<source_ids: array<int>, target_ids: array<int>>>"
    )(alignment)


def read_tokenizer(path: str) -> str | bytes:
    """Read a tokenizer definition in the format `Aligner` expects."""
    return (
        read_byte_bpe(path, special_tokens=False)
        if path.endswith(".json")
        else Path(path).read_bytes()
    )


def flatten_alignments(alignments: pa.Array) -> FlatIds:
    """Decompress alignments into a flat array of entries and per-alignment offsets."""
    decompress = ZstdDecompressor().decompress
    buffers = [decompress(frame) if frame else b"" for frame in alignments.to_pylist()]
    return np.frombuffer(b"".join(buffers), "<i4"), sizes_to_offsets(
        [len(buffer) // ID_BYTES for buffer in buffers]
    )


def locate_groups(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start index and the source and target id counts of each group in `flatten_alignments` output."""
    run_starts = np.flatnonzero(run_start_mask(ids < 0))
    run_lengths = np.diff(run_starts, append=len(ids))
    return run_starts[::2], run_lengths[::2], run_lengths[1::2]


def iter_alignment_blocks(
    chunks: Chunks,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the `doc_id` values and `flatten_alignments` output of aligned documents in bounded-size blocks."""
    for chunk in chunks:
        for block in split_into_blocks(
            pc.add(chunk["n_source"], chunk["n_target"]).to_numpy() + 1,
            _MAX_IDS_PER_BLOCK,
        ):
            yield chunk["doc_id"][block], *flatten_alignments(chunk["alignment"][block])


class Aligner:
    """Per-worker aligner that holds both tokenizers and caches recent window alignments in `windows`."""

    def __init__(self, definitions: tuple[str | bytes, str | bytes]):
        self._sides = [_TokenizerAdapter(definition) for definition in definitions]
        self.windows = BatchMemoCache(self._align_windows)

    def align(self, texts: pa.Array) -> FlatIds:
        """Align non-null texts and return entries and offsets in the `flatten_alignments` format."""
        prefixed = pc.replace_substring_regex(
            texts, "(?s)^(.)", r" \1", max_replacements=1
        )
        encodings = [side.encode(texts, prefixed) for side in self._sides]
        is_lossless = np.logical_and(
            *(
                side.spells(*encoding, prefixed)
                for side, encoding in zip(self._sides, encodings)
            )
        )
        valid_encodings = [
            (
                ids[is_lossless.repeat(np.diff(offsets))],
                sizes_to_offsets(np.diff(offsets) * is_lossless),
            )
            for ids, offsets in encodings
        ]
        (source, source_offsets), (target, _) = valid_encodings
        window_keys, anchors, window_offsets = self._cut(source, target, at_words=True)
        encoded_keys = to_binary_array(
            window_keys, ID_BYTES * window_offsets
        ).dictionary_encode()
        # Every text starts at an anchor because both tokenizers see a leading space.
        windows = EncodedTexts(
            encoded_keys.dictionary,
            encoded_keys.indices.to_numpy(),
            np.searchsorted(anchors, source_offsets),
        )
        entries, byte_offsets = windows.replaced_by(self.windows(windows.vocabulary))
        return entries.view(np.int32), byte_offsets // ID_BYTES

    def _align_windows(self, window_keys: pa.Array) -> pa.Array:
        """Reorder each window's cache key (its source ids followed by its target ids) into alignment groups."""
        data, offsets = to_byte_buffer(window_keys)
        ids = data.view(np.int32)
        return to_binary_array(
            self._cut(ids[ids >= 0], ~ids[ids < 0], at_words=False)[0], offsets
        )

    def _cut(
        self, source: np.ndarray, target: np.ndarray, at_words: bool
    ) -> tuple[np.ndarray, ...]:
        """Split two tokenizations of the same bytes at shared token starts, or shared word starts if `at_words`.

        Returns the segments' entries (source ids first in each) and the segment offsets into `source` and the entries.
        """
        starts = [
            side.starts(ids, at_words)
            for side, ids in zip(self._sides, (source, target))
        ]
        offset_counts = np.bincount(np.concatenate([offsets for _, offsets in starts]))
        source_splits, target_splits = (
            indices[offset_counts[offsets] == len(starts)]
            for indices, offsets in starts
        )
        is_source = np.tile([True, False], len(source_splits) - 1).repeat(
            np.diff([source_splits, target_splits]).ravel("F")
        )
        entries = np.empty(len(is_source), np.int32)
        entries[is_source], entries[~is_source] = source, ~target
        return entries, source_splits, source_splits + target_splits


class _TokenizerAdapter:
    """Common interface to byte-level BPE and SentencePiece tokenizers and their token bytes."""

    def __init__(self, definition: str | bytes):
        if isinstance(definition, str):
            self._encoder = Encoder(definition)
            token_bytes = self._encoder.tokenizer.spellings()
        else:
            self._encoder = model = SentencePieceProcessor(model_proto=definition)
            token_bytes = [
                (
                    bytes.fromhex(piece[3:5])
                    if model.is_byte(token_id)
                    else piece.replace(_SPACE_MARK, " ").encode()
                )
                for token_id, piece in enumerate(
                    map(model.id_to_piece, range(len(model)))
                )
            ]
        if len(token_bytes) > 1 << ID_BITS:
            raise ValueError(
                f"a vocabulary may have {1 << ID_BITS} entries, not {len(token_bytes)}"
            )
        self._spellings = pa.array(token_bytes, pa.large_binary())
        self._is_spaced = np.array([token.startswith(b" ") for token in token_bytes])
        self._lengths = pc.binary_length(self._spellings).to_numpy()

    def encode(self, texts: pa.Array, prefixed: pa.Array) -> FlatIds:
        """Return token ids and offsets for the space-prefixed texts. SentencePiece adds the space itself."""
        if isinstance(self._encoder, Encoder):
            ids, offsets = self._encoder.encode(prefixed)
            return ids.view(np.int32), offsets
        ids = pa.array(
            self._encoder.encode(texts.to_pylist(), num_threads=1), pa.list_(pa.int32())
        )
        return ids.values.to_numpy(), ids.offsets.to_numpy()

    def spells(
        self, ids: np.ndarray, offsets: np.ndarray, texts: pa.Array
    ) -> np.ndarray:
        """Check whether each id sequence decodes to exactly the bytes of its text."""
        data, token_offsets = to_byte_buffer(self._spellings.take(ids))
        is_equal = pc.equal(
            to_binary_array(data, token_offsets[offsets]), texts.cast(pa.large_binary())
        )
        return is_equal.to_numpy(zero_copy_only=False)

    def starts(
        self, ids: np.ndarray, words_only: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token indices and byte offsets, including the end; only space-prefixed tokens if `words_only`."""
        indices = np.flatnonzero(
            np.append(self._is_spaced.take(ids) | (not words_only), True)
        )
        return indices, sizes_to_offsets(self._lengths.take(ids))[indices]


def _align_chunk(chunk: pa.RecordBatch, aligner: Callable[[], Aligner]) -> Columns:
    ids, offsets = aligner().align(chunk["text"])
    n_source = list_sums(ids >= 0, offsets)
    n_groups = list_sums(run_start_mask(ids < 0), offsets) // 2
    compress = ZstdCompressor(level=1).compress
    frames = [
        compress(ids[start:end].astype("<i4").tobytes())
        for start, end in pairwise(offsets)
    ]
    return chunk["doc_id"], n_source, np.diff(offsets) - n_source, n_groups, frames
