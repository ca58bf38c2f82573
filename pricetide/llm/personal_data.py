"""Detect personal data (PII) by bootstrapping: learn context patterns from known entities to find new ones.

The seeds are the entities that `identifiers` recognizes by format, plus any supplied by the caller. A pattern is
the few words before or after a mention, and an instance is a mentioned string. Together they form a bipartite graph
whose two sides are scored alternately, as in Pantel and Pennacchiotti ("Espresso", 2006):

* A pattern's confidence is the mean score of its distinct instances, so duplicate documents add no evidence.
* An instance's score is the confidence of its best trusted pattern times a decay factor. Seeds score 1.

For example, "call me on" is learned from international phone numbers and finds local ones, which in turn yield
"my extension is". Common words like "the" also precede many seeds. They are filtered out by corpus-wide frequency:
a minimum fraction of a pattern's occurrences must be adjacent to an identifier-like string.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    md5,
    shiftright,
    sort_array,
    struct,
    unhex,
)

from pricetide.llm.arrays import to_string_array, to_byte_buffer, value_counts
from pricetide.llm.corpus import deduplicate_by_id, rewrite_texts, select_texts
from pricetide.llm.identifiers import KINDS, LEARNED, PREFILTER_PATTERN, find_mentions
from pricetide.llm.tasks import Chunks, Columns, map_chunks, map_partitions
from pricetide.llm.words import EncodedTexts, hash_shingles
from pricetide.scaling.checkpoints import pin, save_with_metrics
from pricetide.scaling.joins import prepare_stored_lookup
from pricetide.scaling.scratch import SaveFn, scratch_tables

# Marks the position of the instance within a pattern.
PATTERN_PLACEHOLDER = "_"

_WORDS_BEFORE, _WORDS_AFTER = (1, 2, 3), (2, 3)
# Scores never decrease. They converge when an iteration finds no new instance and adds less than this to their sum.
_CONVERGENCE_TOLERANCE = 0.05
# Lowercases ASCII letters and replaces ASCII punctuation with spaces, so that patterns ignore case and punctuation.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 else ord(chr(byte).lower() if chr(byte).isalnum() else " ")
    for byte in range(256)
)
# A Bloom filter drops most phrases before the shuffle. It has one 64-bit word per pattern, within these bounds.
_MIN_FILTER_WORDS = 1 << 18
_MAX_FILTER_WORDS = 1 << 23
_MAX_BUFFERED_PHRASES = 500_000


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting a pattern, and settings for score propagation."""

    # Minimum number of distinct seeds or accepted instances that a pattern must occur next to.
    min_support: int = 3
    min_confidence: float = 0.6
    # Minimum fraction of a pattern's corpus occurrences that must be adjacent to an identifier-like string.
    min_selectivity: float = 0.2
    # Fraction of a pattern's confidence propagated to its instances. Values below 1 limit inference chain length.
    decay: float = 0.9
    # If None, iterate until the scores converge.
    max_iterations: int | None = None


def find_personal_data(
    docs: DataFrame,
    known_entities: DataFrame | None = None,
    config: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return each document's `doc_id` and personal data `spans`, sorted by start offset and then by `KINDS` order.

    A span has `start` and `end` offsets in code points, a `kind`, a `score` and the `pattern` that gave that score.
    Spans matching a known format are always included, with score 1 and no pattern. Every mention of a learned instance
    is tagged, regardless of context. `known_entities` can supply additional seeds in a `value` column.

    Null or empty text has no spans, and long text is not truncated. Rows with a null id are dropped, and the rest are
    deduplicated by id, keeping the greatest text. Other columns are ignored, and empty input produces no rows.
    """
    texts = select_texts(deduplicate_by_id(docs))
    doc_spans = texts.select("doc_id").join(
        prepare_stored_lookup(_detect_spans(texts, known_entities, config)),
        "doc_id",
        "left",
    )
    return doc_spans.withColumn("spans", coalesce("spans", array()))


def redact(
    docs: DataFrame,
    known_entities: DataFrame | None = None,
    config: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Replace each personal data span with `[KIND]`, keeping all columns. See `find_personal_data` for the rules.

    Overlapping spans are merged and take the kind of the first. Text without spans, including null, is unchanged.
    """

    def mask_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            (
                _mask_spans(text.as_py(), doc_spans.as_py())
                for text, doc_spans in zip(texts, spans)
            ),
            pa.string(),
        )

    docs = deduplicate_by_id(docs)
    mask_udf = arrow_udf(mask_batch, "string")
    return rewrite_texts(
        docs, _detect_spans(select_texts(docs), known_entities, config), mask_udf
    )


def _mask_spans(text: str | None, spans: list[dict] | None) -> str | None:
    if spans is None:
        return None
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += text[cursor : span["start"]], f"[{span['kind'].upper()}]"
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]


def _detect_spans(
    texts: DataFrame, known_entities: DataFrame | None, config: BootstrapConfig
) -> DataFrame:
    """Return checkpointed `doc_id` and `spans` for the documents with at least one span."""
    with scratch_tables(texts.sparkSession) as save:
        schema = "doc_id long, start long, end long, kind string, value string, patterns array<string>"
        mentions = save(
            map_partitions(texts, _extract_mentions, schema).withColumn(
                "value", _instance_key()
            )
        )
        seeds = mentions.where(col("kind").isNotNull()).select("value")
        if known_entities is not None:
            seeds = seeds.union(known_entities.select(_instance_key()).dropna())
        seeds = save(
            seeds.distinct().withColumns(
                {"score": lit(1.0), "pattern": lit(None).cast("string")}
            )
        )
        scores = _score_instances(
            _build_pattern_graph(texts, mentions, config, save), seeds, config, save
        )

        spans = (
            mentions.drop("patterns")
            .join(scores, "value")
            .withColumn("kind", coalesce("kind", lit(LEARNED)))
        )
        kind_rank = array_position(lit(list(KINDS)), col("kind"))
        sortable_span = struct(
            "start",
            kind_rank,
            struct("start", "end", "kind", "score", "pattern").alias("span"),
        )
        return pin(
            save(
                spans.groupBy("doc_id").agg(
                    sort_array(collect_list(sortable_span))["span"].alias("spans")
                )
            )
        )


def _instance_key() -> Column:
    """Hash a mentioned string of any length into a fixed-size join key."""
    return unhex(md5(col("value").cast("string"))).alias("value")


def _build_pattern_graph(
    texts: DataFrame, mentions: DataFrame, config: BootstrapConfig, save: SaveFn
) -> DataFrame:
    """Return distinct (`pattern`, `value`) edges for the patterns that meet the support and selectivity thresholds."""
    edges = save(
        mentions.select(explode("patterns").alias("pattern"), "value")
        .groupBy("pattern", "value")
        .count()
    )
    patterns = edges.groupBy("pattern").agg(
        F.sum("count").alias("n_mentions"), F.count("*").alias("n_instances")
    )
    frequent_patterns = patterns.where(col("n_instances") >= config.min_support)
    frequent_patterns = save(
        map_chunks(
            frequent_patterns,
            _add_phrase_hash,
            "pattern string, n_mentions long, n_instances long, phrase long",
        )
    )

    bloom_filter = texts.sparkSession.sparkContext.broadcast(
        _build_phrase_filter(frequent_patterns)
    )
    partial_counts = map_partitions(
        texts.select("text"),
        partial(_count_phrases, wanted=bloom_filter),
        "phrase long, n long",
    )
    pattern_counts = frequent_patterns.join(
        partial_counts.groupBy("phrase").agg(F.sum("n").alias("n")), "phrase"
    )
    selective_patterns = pattern_counts.where(
        col("n_mentions") >= config.min_selectivity * col("n")
    )
    return save(
        edges.select("pattern", "value").join(
            save(selective_patterns.select("pattern", "n_instances")), "pattern"
        )
    )


def _score_instances(
    edges: DataFrame, seeds: DataFrame, config: BootstrapConfig, save: SaveFn
) -> DataFrame:
    """Return `value`, `score` and `pattern` for the seeds and all instances reachable through trusted patterns."""
    scores, total_score = seeds, (n_scored := seeds.count())
    # Smooth with one negative pseudo-count so that a pattern with little evidence cannot reach full confidence.
    confidence = F.round(F.sum("score") / (col("n_instances") + 1), 9)
    is_trusted = (col("support") >= config.min_support) & (
        col("confidence") >= config.min_confidence
    )
    for _ in islice(count(), config.max_iterations):
        evidence = edges.join(scores.select("value", "score"), "value").groupBy(
            "pattern", "n_instances"
        )
        trusted_patterns = save(
            evidence.agg(
                confidence.alias("confidence"), F.count("*").alias("support")
            ).where(is_trusted)
        )
        candidates = edges.join(trusted_patterns, "pattern").withColumn(
            "score", config.decay * col("confidence")
        )
        candidates = candidates.select(*seeds.columns).union(seeds)
        best_scores = candidates.groupBy("value").agg(
            F.max(struct("score", "pattern")).alias("best")
        )
        prev_total_score = total_score
        prev_n_scored = n_scored
        metrics = coalesce(F.sum("score"), lit(0.0)), F.count("*")
        scores, total_score, n_scored = save_with_metrics(
            save, best_scores.select("value", "best.*"), *metrics
        )
        if (
            n_scored == prev_n_scored
            and total_score - prev_total_score < _CONVERGENCE_TOLERANCE
        ):
            break
    return scores


def _extract_mentions(chunks: Chunks) -> Iterator[Columns]:
    for chunk in chunks:
        candidates = chunk.filter(
            pc.match_substring_regex(chunk["text"], PREFILTER_PATTERN)
        )
        rows = [
            (doc_id, *mention)
            for doc_id, text in zip(*candidates.to_pydict().values())
            for mention in _iter_mention_contexts(text)
        ]
        if rows:
            yield tuple(zip(*rows))


def _iter_mention_contexts(text: str) -> Iterator[tuple]:
    """Yield each `find_mentions` match with its string and the patterns from its nearest words, at any distance."""
    if not (mentions := list(find_mentions(text))):
        return
    normalized = text.encode().translate(_NORMALIZATION_TABLE).decode()
    is_word_char = np.frombuffer(normalized.encode("utf-32-le"), np.uint32) != ord(" ")
    word_starts, word_ends = (
        np.flatnonzero(np.diff(is_word_char, prepend=False, append=False))
        .reshape(-1, 2)
        .T.copy()
    )
    for start, end, kind in mentions:
        left_end, right_start = word_starts.searchsorted(start), word_ends.searchsorted(
            end, "right"
        )
        left_context = [
            normalized[word_starts[i] : min(word_ends[i], start)]
            for i in range(left_end)[-max(_WORDS_BEFORE) :]
        ]
        right_context = [
            normalized[max(word_starts[i], end) : word_ends[i]]
            for i in range(right_start, len(word_ends))[: max(_WORDS_AFTER)]
        ]
        patterns = [
            [*left_context[-n:], PATTERN_PLACEHOLDER]
            for n in _WORDS_BEFORE
            if n <= len(left_context)
        ]
        patterns += [
            [PATTERN_PLACEHOLDER, *right_context[:n]]
            for n in _WORDS_AFTER
            if n <= len(right_context)
        ]
        yield start, end, kind, text[start:end], list(map(" ".join, patterns))


def _normalize_words(texts: pa.Array) -> EncodedTexts:
    data, offsets = to_byte_buffer(texts)
    return EncodedTexts.of(
        to_string_array(data.tobytes().translate(_NORMALIZATION_TABLE), offsets)
    )


def _add_phrase_hash(chunk: pa.RecordBatch) -> Columns:
    words = _normalize_words(chunk["pattern"])
    phrase_hashes, _ = hash_shingles(
        words.hashes(), words.counts, max(_WORDS_BEFORE + _WORDS_AFTER), pad=True
    )
    return *chunk.columns, phrase_hashes.view(np.int64)


def _build_phrase_filter(patterns: DataFrame) -> np.ndarray:
    n_words = min(
        max(1 << patterns.count().bit_length(), _MIN_FILTER_WORDS), _MAX_FILTER_WORDS
    )
    word_idx = shiftright("phrase", 6).bitwiseAND(n_words - 1)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), col("phrase").bitwiseAND(63).cast("int")
    )
    indices, masks = patterns.groupBy(word_idx).agg(bit_or(bit_mask)).toArrow().columns
    bloom_filter = np.zeros(n_words, np.int64)
    bloom_filter[indices.to_numpy()] = masks.to_numpy()
    return bloom_filter


def _count_phrases(chunks: Chunks, wanted: Broadcast) -> Iterator[Columns]:
    """Count phrases that pass the Bloom filter `wanted`, flushing when the buffer fills up or the partition ends."""
    counts = Counter()
    for chunk in chunks:
        words = _normalize_words(chunk["text"])
        word_hashes, ngram_sizes = words.hashes(), {*_WORDS_BEFORE, *_WORDS_AFTER}
        phrase_hashes = np.concatenate(
            [hash_shingles(word_hashes, words.counts, n)[0] for n in ngram_sizes]
        ).view(np.int64)
        bits = wanted.value[(phrase_hashes >> 6) & (len(wanted.value) - 1)] >> (
            phrase_hashes & 63
        )
        matched_hashes, match_counts = value_counts(phrase_hashes[bits & 1 == 1])
        counts.update(dict(zip(matched_hashes.tolist(), match_counts.tolist())))
        if len(counts) > _MAX_BUFFERED_PHRASES:
            yield list(counts), list(counts.values())
            counts.clear()
    yield list(counts), list(counts.values())
