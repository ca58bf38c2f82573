"""SentencePiece encoding and decoding, with a streaming Viterbi encoder.

The encoder reads one character at a time. For each boundary in a sliding window, it stores the last piece of the
best path to that boundary. Future pieces can only start within the maximum piece length of the current position.
Once the paths to all of those boundaries converge on an earlier boundary, everything before it is final, so its
ids are emitted and the window advances.

Unigram models score each piece by its log probability. BPE models have merge ranks instead, but a piece sequence
is the BPE encoding if and only if re-merging the characters of each adjacent pair reproduces that pair: any merge
across a boundary would also rank best within those two pieces. Valid transitions score 0 and all others score
-inf, so the same search matches the ids of the `sentencepiece` library for both model types.
"""

from __future__ import annotations

import math
import sys
from array import array
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from pricetide.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    to_byte_buffer,
    to_code_points,
)
from pricetide.llm.corpus import select_texts
from pricetide.llm.memo import MemoCache
from pricetide.llm.tasks import Columns, map_chunks
from pricetide.llm.words import EncodedTexts
from pricetide.llm.workers import cache_per_worker

PIECE_MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁"

_IMPOSSIBLE_SCORE = -math.inf
# In a unigram model, an out-of-vocabulary character scores this far below the least likely piece.
_UNKNOWN_PENALTY = 10
_BIGRAM_BUCKETS = 1 << 22


def encode_documents(docs_df: DataFrame, model_path: str) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `ids` and `round_trip` (whether the ids decode to the original text).

    No BOS or EOS id is added, and control piece strings are treated as plain text. Out-of-vocabulary characters use
    byte fallback, or the unknown id if the model has no byte pieces. Text that is changed by normalization or
    contains a literal `SPACE_MARK` does not round-trip. User-defined pieces are not prioritized.

    Null or empty text produces no ids, and long texts are not truncated. Rows are encoded independently, so null
    and duplicate document ids pass through. Score ties go to the path with the longer last piece. Other columns
    are ignored, and empty input produces empty output. Runs as a single scan with no shuffle.
    """
    model_proto = Path(model_path).read_bytes()
    get_encoder, get_decoder = (
        cache_per_worker(docs_df.sparkSession, factory, model_proto)
        for factory in (Encoder, Decoder)
    )

    def encode(chunk: pa.RecordBatch) -> Columns:
        ids = get_encoder().encode(chunk["text"].to_pylist())
        return chunk["doc_id"], ids, pc.equal(get_decoder().decode(ids), chunk["text"])

    return map_chunks(
        select_texts(docs_df), encode, "doc_id long, ids array<int>, round_trip boolean"
    )


def decode_ids(spark: SparkSession, ids: Column | str, model_path: str) -> Column:
    """Decode a column of token id arrays to text. Null arrays decode to null.

    Control ids are dropped. Null and out-of-range ids decode as the unknown piece, and invalid UTF-8 as U+FFFD.
    """
    get_decoder = cache_per_worker(spark, Decoder, Path(model_path).read_bytes())

    def decode(id_lists: pa.Array) -> pa.Array:
        return get_decoder().decode(id_lists)

    return arrow_udf(decode, "string")(ids)


class Encoder:
    """Per-worker Viterbi encoder for a serialized SentencePiece model."""

    def __init__(self, model_proto: bytes):
        self._model = processor = SentencePieceProcessor(model_proto=model_proto)
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        piece_ids = [
            piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in reserved_checks)
        ]
        self._ids = dict(zip(processor.id_to_piece(piece_ids), piece_ids))
        self._scores = dict(zip(self._ids, processor.get_score(piece_ids)))
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._prefixes = {
            piece[:end] for piece in self._ids for end in range(len(piece) + 1)
        }
        self.max_piece_length = max(map(len, self._ids))
        # Infer the model type: unigram log probabilities are fractional, while BPE merge ranks are integers.
        is_unigram = any(score % 1 for score in self._scores.values())
        self._weights = MemoCache(
            self._log_probability if is_unigram else self._merge_weight,
            max_bytes=48 << 20,
        )
        self._steps = MemoCache(self._step, max_bytes=12 << 20)
        self._encoded = MemoCache(self._packed_ids, max_bytes=128 << 20)
        self._known = np.zeros(sys.maxunicode + 1, bool)
        self._joinable = np.zeros(_BIGRAM_BUCKETS, bool)
        code_points, _, piece_bounds = to_code_points(pa.array(list(self._ids)))
        self._known[code_points] = True
        self._joinable[
            np.delete(_bigram_buckets(code_points), piece_bounds[1:-1] - 1)
        ] = True

    def encode(self, texts: Iterable[str]) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        runs = self._runs(
            pa.array(list(map(self._model.normalize, texts)), pa.large_string())
        )
        packed_ids, byte_offsets = runs.replaced(self._encoded.__getitem__)
        return to_list_array(packed_ids.view(np.int32), byte_offsets // 4)

    def _runs(self, texts: pa.Array) -> EncodedTexts:
        """Split texts at boundaries no piece can span. All paths converge there, so each run's ids can be cached."""
        code_points, offsets, text_bounds = to_code_points(texts)
        is_known = self._known.take(code_points)
        is_run_start = np.ones(len(offsets), bool)
        is_run_start[1:-1] = ~self._joinable.take(_bigram_buckets(code_points)) & (
            is_known[:-1] | is_known[1:]
        )
        is_run_start[text_bounds] = True
        return EncodedTexts.cut_at(texts, offsets[is_run_start])

    def stream(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield the pieces of a normalized text once further input can no longer change them."""
        steps, weights = self._steps, self._weights
        # One (last piece, path score) entry per boundary, starting at the end of the last emitted piece.
        window = [("", 0.0)]
        prefix = ""
        flush_threshold = self.max_piece_length
        for character in characters:
            prefix, candidates = steps[prefix + character]
            best_score = _IMPOSSIBLE_SCORE
            best_piece = character
            for piece, start in candidates:
                prev_piece, score = window[start]
                score += weights[prev_piece, piece]
                if score > best_score:
                    best_score, best_piece = score, piece
                    if best_score == 0:
                        break
            window.append((best_piece, best_score))
            if len(window) > flush_threshold:
                convergence_point = _find_convergence_point(window, len(prefix))
                yield from _backtrack_path(window, convergence_point)
                del window[:convergence_point]
                flush_threshold = max(self.max_piece_length, 2 * len(window))
        yield from _backtrack_path(window, len(window) - 1)

    def _packed_ids(self, run: str) -> bytes:
        ids = array("i")
        for piece in self.stream(run):
            if piece in self._ids:
                ids.append(self._ids[piece])
                continue
            fallback_ids = self._model.piece_to_id(
                [f"<0x{byte:02X}>" for byte in piece.encode()]
            )
            if self._model.is_byte(fallback_ids[0]):
                ids.extend(fallback_ids)
            elif not ids or ids[-1] != self._model.unk_id():
                ids.append(self._model.unk_id())
        return ids.tobytes()

    def _step(self, text: str) -> tuple[str, list[tuple[str, int]]]:
        """Return the longest suffix of `text` that is a piece prefix, and the candidate last pieces, longest first."""
        suffixes = [text[start:] for start in range(len(text) + 1)]
        candidates = [
            (sys.intern(suffix), -len(suffix))
            for suffix in suffixes
            if suffix in self._ids or len(suffix) == 1
        ]
        return (
            next(suffix for suffix in suffixes if suffix in self._prefixes),
            candidates,
        )

    def _log_probability(self, pair: tuple[str, str]) -> float:
        return self._scores.get(pair[1], self._unknown_score)

    def _merge_weight(self, pair: tuple[str, str]) -> float:
        """Return 0 if merging the pair's characters by rank, leftmost first, reproduces the pair, otherwise -inf."""
        parts = list("".join(pair))
        while ranks := [
            self._scores.get(left + right, _IMPOSSIBLE_SCORE)
            for left, right in pairwise(parts)
        ]:
            if (best_rank := max(ranks)) == _IMPOSSIBLE_SCORE:
                break
            merge_index = ranks.index(best_rank)
            parts[merge_index] += parts.pop(merge_index + 1)
        return 0.0 if parts == [piece for piece in pair if piece] else _IMPOSSIBLE_SCORE


class Decoder:
    """Per-worker decoder backed by an id-to-bytes lookup table for a serialized SentencePiece model."""

    def __init__(self, model_proto: bytes):
        processor = SentencePieceProcessor(model_proto=model_proto)
        self._surfaces = pa.array(
            [
                _piece_surface_bytes(processor, piece_id)
                for piece_id in range(len(processor))
            ],
            pa.binary(),
        )
        self._unknown = processor.unk_id()
        self._added_prefix = (
            b" " if processor.normalize("a").startswith(SPACE_MARK) else b""
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().fill_null(self._unknown).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)), flat_ids, self._unknown
        )
        data, piece_offsets = to_byte_buffer(self._surfaces.take(flat_ids))
        text_offsets = piece_offsets[
            sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        texts = (
            data[start:end].tobytes().removeprefix(self._added_prefix)
            for start, end in pairwise(text_offsets)
        )
        null_mask = ids.is_null().to_numpy(zero_copy_only=False)
        return pa.array(
            [text.decode(errors="replace") for text in texts],
            pa.string(),
            mask=null_mask,
        )


def _bigram_buckets(code_points: np.ndarray) -> np.ndarray:
    """Hash each pair of adjacent code points to a bucket. A collision only causes a missed split."""
    return (code_points[:-1] * np.uint32(2053) + code_points[1:]) & np.uint32(
        _BIGRAM_BUCKETS - 1
    )


def _find_convergence_point(window: list[tuple[str, float]], prefix_length: int) -> int:
    """Return the latest boundary shared by the paths to all boundaries where a piece can still start."""
    boundary = len(window) - 1
    earliest = boundary - prefix_length
    reachable = set(range(earliest, boundary + 1))
    while boundary > earliest:
        if boundary in reachable:
            reachable.add(predecessor := boundary - len(window[boundary][0]))
            earliest = min(earliest, predecessor)
        boundary -= 1
    return earliest


def _backtrack_path(window: list[tuple[str, float]], boundary: int) -> list[str]:
    pieces = []
    while boundary:
        pieces.append(piece := window[boundary][0])
        boundary -= len(piece)
    return pieces[::-1]


def _piece_surface_bytes(processor: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = processor.id_to_piece(piece_id)
    if processor.is_byte(piece_id):
        return bytes.fromhex(piece[3:5])
    if processor.is_control(piece_id) or processor.is_unknown(piece_id):
        return processor.decode([piece_id]).encode()
    return piece.replace(SPACE_MARK, " ").encode()
