"""Co-occurrence statistics for source and target token ids in a corpus of aligned documents.

A corpus has far more links than tokens, so links are never exploded into rows. Each task pre-aggregates its links
and only distinct id pairs are shuffled. To join the counts back to documents, a bounded number of the most common
pairs are broadcast. The rest use a shuffle join, which is not skewed because the hot keys were broadcast.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, log2, shiftleft, shiftright

from pricetide.llm.arrays import (
    to_byte_buffer,
    list_sums,
    parent_indices,
    concat_ranges,
    value_counts,
)
from pricetide.llm.corpus import without_broadcast
from pricetide.llm.tasks import Chunks, Columns, map_partitions
from pricetide.llm.token_alignment import ID_BITS, iter_alignment_blocks, locate_groups

_ID_MASK = (1 << ID_BITS) - 1
_PAIR_MASK = (1 << 2 * ID_BITS) - 1
# Above this many links (e.g. a long run of one character), a group's ids are deduplicated before the cross product.
_LARGE_GROUP_LINKS = 256
_MAX_BUFFERED_PAIRS = 1_000_000
_ALIGNMENT_COLUMNS = ["doc_id", "n_source", "n_target", "alignment"]


def count_token_links(aligned: DataFrame) -> DataFrame:
    """Return one row per linked `(source_id, target_id)` pair in the output of `align_documents`.

    `n_documents` is the pair's document frequency. `is_best` flags the most frequent pair for each source id,
    including ties. Documents without tokens contribute nothing, and empty input returns an empty result.
    """
    partial_counts = map_partitions(
        aligned.select(_ALIGNMENT_COLUMNS), _count_pairs, "pair long, n long"
    )
    counts = (
        partial_counts.groupBy("pair")
        .agg(F.sum("n").alias("n_documents"))
        .select(
            shiftright("pair", ID_BITS).cast("int").alias("source_id"),
            col("pair").bitwiseAND(_ID_MASK).cast("int").alias("target_id"),
            "n_documents",
        )
    )
    # Window partitions are bounded: even a frequent source id has at most one row per target id.
    max_count = F.max("n_documents").over(Window.partitionBy("source_id"))
    return counts.withColumn("is_best", col("n_documents") == max_count)


def compute_link_support(
    aligned: DataFrame, counts: DataFrame, n_common: int = 2_000_000
) -> DataFrame:
    """Score each aligned document's links against stored `count_token_links` output from this or another corpus.

    Returns one row per `doc_id` with `n_links`, `n_best` (links flagged `is_best`) and `count_sum` (the sum of the
    links' pair counts). Pairs missing from `counts` count as 0, and documents without tokens get zeros. `n_common`
    caps the number of broadcast pairs (16 bytes each) and does not affect the result.
    """
    pair_key = shiftleft(col("source_id").cast("long"), ID_BITS) + col("target_id")
    counts = counts.select(
        pair_key.alias("key"), "n_documents", col("is_best").cast("long")
    )
    common = aligned.sparkSession.sparkContext.broadcast(_top_pairs(counts, n_common))
    subtotals = map_partitions(
        aligned.select(_ALIGNMENT_COLUMNS),
        partial(_document_link_subtotals, common=common),
        "doc_id long, pair long, n_links long, n_best long, count_sum long",
    )
    # Subtotals of broadcast pairs have a null pair. Give each its own negative join key to avoid null-key skew.
    join_key = coalesce("pair", col("doc_id").bitwiseOR(-(1 << 63)))

    def sum_metric(subtotal_col: str, per_link_col: str) -> Column:
        return F.sum(coalesce(subtotal_col, col("n_links") * col(per_link_col))).alias(
            subtotal_col
        )

    grouped = subtotals.join(
        without_broadcast(counts), join_key == col("key"), "left"
    ).groupBy("doc_id")
    return grouped.agg(
        F.sum("n_links").alias("n_links"),
        sum_metric("n_best", "is_best"),
        sum_metric("count_sum", "n_documents"),
    )


def hash_alignment_groups(aligned: DataFrame) -> DataFrame:
    """Return `doc_id` and `groups_sha256`, the hash of its groups serialized as `a1,a2|b1;a3|b2,b3` ('' if none)."""
    return map_partitions(
        aligned.select(_ALIGNMENT_COLUMNS), _digest, "doc_id long, groups_sha256 string"
    )


def count_links_per_document(
    ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, packed pair and link count of each document's distinct pairs, in document order."""
    starts, n_source, n_target = locate_groups(ids)
    doc_keys = parent_indices(np.diff(np.searchsorted(starts, offsets))) << 2 * ID_BITS
    is_large = n_source * n_target > _LARGE_GROUP_LINKS
    fanout = np.where(is_large, 0, n_target).repeat(n_source)
    source_keys = doc_keys.repeat(n_source) | ids[ids >= 0].astype(np.int64) << ID_BITS
    small_group_keys = (
        source_keys.repeat(fanout)
        | ~ids[concat_ranges((starts + n_source).repeat(n_source), fanout)]
    )

    large_group_links = []
    for group in np.flatnonzero(is_large):
        entries, n = value_counts(
            ids[starts[group] :][: n_source[group] + n_target[group]].astype(np.int64)
        )
        keys = (
            doc_keys[group]
            | entries[entries >= 0, None] << ID_BITS
            | ~entries[entries < 0]
        )
        large_group_links.append(
            (keys.ravel(), np.outer(n[entries >= 0], n[entries < 0]).ravel())
        )
    distinct_keys, n_links = value_counts(
        np.concatenate([small_group_keys, *(keys for keys, _ in large_group_links)])
    )
    for keys, n in large_group_links:
        n_links[np.searchsorted(distinct_keys, keys)] += n - 1
    return distinct_keys >> 2 * ID_BITS, distinct_keys & _PAIR_MASK, n_links


def _count_pairs(chunks: Chunks) -> Iterator[Columns]:
    buffer = []
    for _, ids, offsets in iter_alignment_blocks(chunks):
        buffer.append(count_links_per_document(ids, offsets)[1])
        if sum(map(len, buffer)) > _MAX_BUFFERED_PAIRS:
            yield value_counts(np.concatenate(buffer))
            buffer.clear()
    if buffer:
        yield value_counts(np.concatenate(buffer))


def _top_pairs(counts: DataFrame, n_common: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `n_common` top pairs in key order and their `2 * count + is_best`, followed by a sentinel."""
    # A log2 histogram finds the frequency cutoff without sending each partition's top candidates to a single task.
    log2_bucket = floor(log2("n_documents"))
    running_total, min_bucket = 0, 64
    for bucket, n in sorted(
        counts.groupBy(log2_bucket).count().collect(), reverse=True
    ):
        if (running_total := running_total + n) <= n_common:
            min_bucket = bucket
    selected = (
        counts.where(log2_bucket >= min_bucket)
        .select("key", 2 * col("n_documents") + col("is_best"))
        .toArrow()
    )
    pairs, packed_stats = (
        column.to_numpy() for column in selected.sort_by("key").columns
    )
    return np.append(pairs, _PAIR_MASK + 1), np.append(packed_stats, 0)


def _document_link_subtotals(chunks: Chunks, common: Broadcast) -> Iterator[Columns]:
    """Yield each document's subtotals for broadcast pairs and the link count of each remaining pair."""
    common_pairs, packed_stats = common.value
    for doc_ids, ids, offsets in iter_alignment_blocks(chunks):
        doc_indices, pairs, n_links = count_links_per_document(ids, offsets)
        positions = np.searchsorted(common_pairs, pairs)
        is_common, stats = common_pairs[positions] == pairs, packed_stats[positions]
        weights, pair_offsets = n_links * is_common, np.searchsorted(
            doc_indices, np.arange(len(offsets))
        )
        subtotals = (
            list_sums(weights * value, pair_offsets)
            for value in (1, stats & 1, stats >> 1)
        )
        yield doc_ids, pa.nulls(len(doc_ids)), *subtotals
        rare = np.flatnonzero(~is_common)
        yield doc_ids.take(doc_indices[rare]), pairs[rare], n_links[rare], pa.nulls(
            len(rare)
        ), pa.nulls(len(rare))


def _digest(chunks: Chunks) -> Iterator[Columns]:
    # Lookup entry 3 * id + k is the id prefixed by separator k: within a side, between sides, or between groups.
    separators = ",|;"
    lookup = pa.array([], pa.string())
    for doc_ids, ids, offsets in iter_alignment_blocks(chunks):
        is_target = ids < 0
        indices = len(separators) * np.where(is_target, ~ids, ids) + np.diff(
            is_target.view(np.int8), prepend=1
        ) % len(separators)
        if (n_ids := indices.max(initial=0) // len(separators) + 1) * len(
            separators
        ) > len(lookup):
            lookup = pa.array(
                [
                    f"{sep}{token_id}"
                    for token_id in range(1 << int(n_ids).bit_length())
                    for sep in separators
                ]
            )
        data, byte_offsets = to_byte_buffer(lookup.take(indices))
        serialized_docs = (
            data[start + 1 : end] for start, end in pairwise(byte_offsets[offsets])
        )
        yield doc_ids, [
            hashlib.sha256(doc).hexdigest() if len(doc) else ""
            for doc in serialized_docs
        ]
