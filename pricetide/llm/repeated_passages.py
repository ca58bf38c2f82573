"""Exact substring deduplication with suffix arrays: find every long byte string that repeats in the corpus.

Repeats correspond to suffix array intervals with a common prefix of `min_length` bytes. A corpus-wide suffix
array is too large for a single task, so the work is partitioned instead:

1. Key each window of `min_length` bytes by its anchor (see `anchors`), so identical windows share a key. A window
   whose anchor occurs once is unique, so only its hashes are shuffled.
2. Extract the remaining windows as segments and deduplicate them, keeping a copy count. A passage shared by
   a third of all documents then costs no more than any other.
3. In each task, distribute the segments round-robin across shards, build each shard's Burrows-Wheeler transform,
   and merge the transforms (see `bwt`). Spreading an anchor's segments across shards leaves few long repeats
   per shard, which keeps sorting fast and defers the long prefix comparisons to the merge.
4. Exclude skewed anchors, whose distinct segments are too large for one task, from the merge. Process their
   segments recursively with longer, more selective anchors, up to the full window length.

Anchors are only used for partitioning. Window equality is always determined by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
)

from pricetide.llm.anchors import Segments
from pricetide.llm.arrays import (
    to_binary_array,
    split_into_blocks,
    sizes_to_offsets,
    to_byte_buffer,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from pricetide.llm.bwt import merge, transform
from pricetide.llm.corpus import (
    deduplicate_by_id,
    rewrite_texts,
    without_broadcast,
    select_texts,
)
from pricetide.llm.tasks import CHUNK_BYTES, Chunks, Columns, map_chunks, map_partitions
from pricetide.scaling.checkpoints import pin
from pricetide.scaling.joins import apply_join_hint, checkpoint_with_size
from pricetide.scaling.scratch import SaveFn, scratch_tables
from pricetide.session import get_parallelism

_SHARDS = 4
# Target bytes per merge batch; anchor groups are never split. Larger batches would not fit in the CPU cache.
_MERGE_BYTES = 1 << 15


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Repeat search settings. Only `min_length` affects the result; the others control partitioning."""

    min_length: int = 200
    # Longer anchors reduce the segments to merge, but increase the anchors to count.
    anchor_share: float = 0.4
    # Skew threshold: maximum total bytes of distinct segments per anchor in a merge.
    max_anchor_bytes: int = 1 << 20

    def __post_init__(self):
        if self.min_length < 1 or not 0 < self.anchor_share <= 1:
            raise ValueError(
                f"min_length must be positive and anchor_share in (0, 1]: {self}"
            )

    @property
    def anchor_bytes(self) -> int:
        """Length of a window's anchor, in bytes."""
        return self.min_length - int(self.min_length * (1 - self.anchor_share))


def find_repeats(
    docs_df: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_bytes`, the repeated `spans`, and the remaining bytes as `kept`.

    A byte is repeated if it is part of a `min_length`-byte substring that also occurs at another position, in the
    same or any other document. All occurrences count, including overlapping ones. Spans are the maximal runs of
    repeated bytes, as sorted half-open [`start`, `end`) ranges. Their boundaries may split a multi-byte character.

    Null text is treated as empty, texts shorter than `min_length` have no spans, and long texts are not truncated.
    Rows with a null id are dropped, and rows are deduplicated by id, keeping the greatest text. Other columns are
    ignored, and empty input produces empty output.
    """
    texts_df = select_texts(deduplicate_by_id(docs_df))
    joined_df = texts_df.join(
        without_broadcast(_find_repeated_spans(texts_df, config)), "doc_id", "left"
    )
    text_bytes = col("text").cast("binary")
    spans = col("spans")
    return joined_df.select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        coalesce(spans, array()).alias("spans"),
        coalesce(
            _strip_spans(when(spans.isNotNull(), text_bytes), spans), text_bytes
        ).alias("kept"),
    )


def remove_repeats(
    docs_df: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Remove repeated spans from each document, preserving all columns. The rules of `find_repeats` apply.

    A character is removed if any of its bytes is in a span. Texts without repeats, including nulls, are unchanged.
    """

    def strip_repeats(text: Column, spans: Column) -> Column:
        return _strip_spans(text.cast("binary"), spans, whole_characters=True).cast(
            "string"
        )

    docs_df = deduplicate_by_id(docs_df)
    return rewrite_texts(
        docs_df, _find_repeated_spans(select_texts(docs_df), config), strip_repeats
    )


def _strip_spans(
    text_bytes: Column, spans: Column, whole_characters: bool = False
) -> Column:
    def strip_row(value: bytes | None, row_spans: list[dict] | None) -> bytes | None:
        if row_spans is None:
            return None
        starts = [0, *(span["end"] for span in row_spans)]
        ends = [*(span["start"] for span in row_spans), None]
        parts = [value[start:end] for start, end in zip(starts, ends)]
        return b"".join(
            part.decode(errors="ignore").encode() if whole_characters else part
            for part in parts
        )

    def strip_batch(values: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            (
                strip_row(value.as_py(), row_spans.as_py())
                for value, row_spans in zip(values, span_lists)
            ),
            pa.binary(),
        )

    return arrow_udf(strip_batch, "binary")(text_bytes, spans)


def _find_repeated_spans(texts_df: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    """Return a checkpointed DataFrame of `doc_id` and `spans` for documents that contain repeats."""
    initial_copies = lit(1).cast("long").alias("copies")
    keyed_df = texts_df.select(
        col("doc_id").alias("key"), col("text").cast("binary"), initial_copies
    )
    with scratch_tables(texts_df.sparkSession) as save:
        return pin(
            save(
                _merge_overlapping_spans(
                    _find_covering_spans(keyed_df, config, save)
                ).toDF("doc_id", "spans")
            )
        )


def _find_covering_spans(
    texts_df: DataFrame, config: RepeatSearchConfig, save: SaveFn
) -> DataFrame:
    """Return (`key`, `start`, `end`) spans covering the repeated windows in (`key`, `text`, `copies`) rows."""
    segments_df = save(_candidate_segments(texts_df, config, save))
    distinct_df = save(
        segments_df.groupBy("segment", "anchor", "text").agg(
            F.sum("copies").alias("copies")
        )
    )
    distinct_df = distinct_df.withColumnRenamed("segment", "key")

    span_dfs = []
    if config.anchor_bytes < config.min_length:
        anchor_sizes_df = distinct_df.groupBy("anchor").agg(
            F.sum(F.length("text")).alias("n_bytes")
        )
        skewed_anchors_df, n_bytes = checkpoint_with_size(
            anchor_sizes_df.where(col("n_bytes") > config.max_anchor_bytes).select(
                "anchor"
            )
        )
        if n_bytes:
            skewed_anchors_df = apply_join_hint(skewed_anchors_df, n_bytes)
            longer_anchor_config = replace(
                config, anchor_share=1 - (1 - config.anchor_share) / 4
            )
            skewed_segments_df = distinct_df.join(
                skewed_anchors_df, "anchor", "left_semi"
            ).select("key", "text", "copies")
            span_dfs.append(
                _find_covering_spans(
                    save(skewed_segments_df.hint("rebalance", "key")),
                    longer_anchor_config,
                    save,
                )
            )
            distinct_df = distinct_df.join(skewed_anchors_df, "anchor", "left_anti")

    partitioned_df = distinct_df.repartition(
        get_parallelism(texts_df.sparkSession), "anchor"
    ).sortWithinPartitions("anchor")
    merge_partition = partial(_merge_segments, length=config.min_length)
    span_dfs.append(
        map_partitions(
            partitioned_df, merge_partition, "key binary, start long, end long"
        )
    )
    relative_spans_df = save(reduce(DataFrame.union, span_dfs)).toDF(
        "segment", "from", "to"
    )
    start = col("start") + col("from")
    end = col("start") + col("to")
    return segments_df.join(relative_spans_df, "segment").select(
        "key", start.alias("start"), end.alias("end")
    )


def _candidate_segments(
    texts_df: DataFrame, config: RepeatSearchConfig, save: SaveFn
) -> DataFrame:
    """Return the segments whose anchor occurs more than once. `segment` is a 128-bit hash of the segment's `text`."""
    key_ddl = f"key {texts_df.schema['key'].dataType.simpleString()}"

    def count_anchors(chunk: pa.RecordBatch) -> Columns:
        segments = Segments.of(chunk["text"], config.min_length, config.anchor_bytes)
        return (
            chunk["key"].take(segments.text),
            segments.anchor,
            segments.n_places * chunk["copies"].to_numpy()[segments.text],
        )

    def extract_segments(chunks: Chunks) -> Iterator[Columns]:
        for chunk in chunks:
            segments = Segments.of(
                chunk["text"], config.min_length, config.anchor_bytes
            )
            candidates = np.flatnonzero(
                np.isin(segments.anchor, chunk["anchors"].flatten().to_numpy())
            )
            (data, offsets), sizes = (
                to_byte_buffer(chunk["text"]),
                segments.end - segments.start,
            )
            for indices in (
                candidates[block]
                for block in split_into_blocks(sizes[candidates], CHUNK_BYTES)
            ):
                row_indices = segments.text[indices]
                starts = segments.start[indices]
                content = to_binary_array(
                    data[concat_ranges(offsets[row_indices] + starts, sizes[indices])],
                    sizes_to_offsets(sizes[indices]),
                )
                hashes = [
                    blake2b(value, digest_size=16).digest()
                    for value in content.to_numpy(zero_copy_only=False)
                ]
                yield chunk["key"].take(row_indices), chunk["copies"].take(
                    row_indices
                ), starts, segments.anchor[indices], hashes, content

    with scratch_tables(texts_df.sparkSession) as save_temp:
        anchors_df = save_temp(
            map_chunks(texts_df, count_anchors, f"{key_ddl}, anchor long, n long")
        )
        repeated_anchors_df = save_temp(
            anchors_df.groupBy("anchor")
            .agg(F.sum("n").alias("n"))
            .where("n > 1")
            .select("anchor")
        )
        anchors_df = anchors_df.join(repeated_anchors_df, "anchor", "left_semi")
        anchors_by_key_df = save(
            anchors_df.groupBy("key").agg(collect_set("anchor").alias("anchors"))
        )
    schema = (
        f"{key_ddl}, copies long, start long, anchor long, segment binary, text binary"
    )
    return map_partitions(
        texts_df.join(anchors_by_key_df, "key"), extract_segments, schema
    )


def _merge_segments(chunks: Chunks, length: int) -> Iterator[Columns]:
    """Merge segments in batches of complete anchor groups. The input must be sorted by anchor."""
    pending = []
    for chunk in chunks:
        batch = pa.concat_batches([*pending, chunk])
        anchor_starts = np.flatnonzero(run_start_mask(batch["anchor"].to_numpy()))
        split_points = anchor_starts[
            run_start_mask(
                to_byte_buffer(batch["text"])[1][anchor_starts] // _MERGE_BYTES
            )
        ].tolist()
        yield from (
            _find_repeated_runs(batch[start:end], length)
            for start, end in pairwise(split_points)
        )
        pending = [batch[split_points[-1] :]]
    yield from (_find_repeated_runs(batch, length) for batch in pending)


def _find_repeated_runs(segments: pa.RecordBatch, length: int) -> Columns:
    """Return the key, start and end of each run of repeated windows in `segments`."""
    rows_by_shard = [
        np.arange(shard, len(segments), _SHARDS) for shard in range(_SHARDS)
    ]
    segments = segments.take(np.concatenate(rows_by_shard))
    data, offsets = to_byte_buffer(segments["text"])
    shard_offsets = offsets[
        sizes_to_offsets([len(shard_rows) for shard_rows in rows_by_shard])
    ]
    transforms, suffix_arrays = zip(
        *(transform(data[start:end]) for start, end in pairwise(shard_offsets))
    )
    interleave, lcp = merge(transforms, length)

    # Weight each suffix that starts a full window by its segment's copy count. The first row of each shard is
    # its sentinel, which maps to a position past the end of the data.
    positions = np.concatenate(
        [
            np.append(len(data), suffix_array[1:] + base)
            for suffix_array, base in zip(suffix_arrays, shard_offsets)
        ]
    )
    positions = positions[interleave]
    n_windows = np.diff(offsets) - length + 1
    weights = np.zeros(len(data) + 1, np.int64)
    weights[concat_ranges(offsets[:-1], n_windows)] = segments["copies"].to_numpy()[
        parent_indices(n_windows)
    ]
    window_indices = np.flatnonzero(weights[positions] > 0)
    positions = positions[window_indices]
    interval_ids = np.cumsum(lcp < length)[window_indices]
    is_repeated = np.zeros(len(data) + 1, bool)
    is_repeated[positions] = (
        np.bincount(interval_ids, weights[positions])[interval_ids] > 1
    )

    window_starts = np.flatnonzero(is_repeated)
    segment_indices = np.searchsorted(offsets, window_starts, "right") - 1
    run_starts = np.flatnonzero(
        run_start_mask(window_starts - np.arange(len(window_starts)))
        | run_start_mask(segment_indices)
    )
    start = window_starts[run_starts] - offsets[segment_indices[run_starts]]
    return (
        segments["key"].take(segment_indices[run_starts]),
        start,
        start + np.diff(run_starts, append=len(window_starts)) + length - 1,
    )


def _merge_overlapping_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted array per key. Its size is bounded by one text's length."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans_df.withColumn(
        "opens", coalesce(col("start") > prev_max_end, lit(True))
    )
    grouped_runs = flagged_df.withColumn(
        "run", count_if("opens").over(window_spec)
    ).groupBy("key", "run")
    merged_df = grouped_runs.agg(
        struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("span")
    )
    return merged_df.groupBy("key").agg(sort_array(collect_list("span")))
