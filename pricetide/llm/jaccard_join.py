"""Exact Jaccard self-join on word shingles, using prefix filtering with multiple global orderings.

Two sufficiently similar sets must share a prefix token under any global token ordering. A pair that fails this test
under any one of several orderings can therefore be pruned without verification (Rong et al.,
"Efficient and Scalable Processing of String Similarity Join", 2013).

* The primary ordering puts rare shingles first, using a fixed-size sketch of corpus-wide counts. Its prefixes form
  the inverted index used for candidate generation, so boilerplate does not produce candidate pairs.
* The secondary orderings also put rare shingles first, but bucket the counts by powers of two, and each breaks ties
  with its own hash. Under each ordering, a candidate pair must share a prefix token and still be able to reach the
  required overlap given the mismatched prefix tokens. This prunes templated texts whose rare shingles partly overlap.
* Only the remaining candidates' texts are reread and verified on their full shingle sets.

Documents with identical sets form an equivalence class and are processed once. Near duplicates can still produce a
quadratic number of pairs, so `find_near_duplicate_groups` first verifies a linear number of likely pairs, and then
only the candidates that are not already connected. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_min,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    element_at,
    explode,
    greatest,
    lead,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    row_number,
    struct,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_128_digest

from pricetide.llm.arrays import sizes_to_offsets, run_start_mask, mix64
from pricetide.llm.corpus import deduplicate_by_id, without_broadcast, select_texts
from pricetide.llm.groups import connected_components, add_component_id
from pricetide.llm.tasks import Chunks, Columns, map_chunks, sum_over_partitions
from pricetide.llm.words import EncodedTexts, hash_shingles
from pricetide.scaling.checkpoints import pin, save_with_metrics
from pricetide.scaling.joins import tiled_join
from pricetide.scaling.scratch import SaveFn, scratch_tables

# For hot tokens: the approximate bucket size for chaining documents, and the tile size for cross joining them.
_CHAIN_ROWS, _TILE_ROWS = 256, 64
_LIKELY_PARTNERS = 3
# Frequency levels are the ranks of the sketch's buckets, scaled to 16 bits.
_LEVELS = 1 << 16
# A token's sort key in a secondary ordering is the binary exponent of its count, followed by `_TIE_BITS` hash bits.
_TIE_BITS, _MAX_POWER = 26, 31


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their sets of `words`-word shingles have a Jaccard similarity of at least `threshold`.

    The other settings only affect how many candidates are verified.
    """

    words: int = 5
    threshold: float = 0.8
    n_orders: int = 3
    sketch_cells: int = 1 << 20

    def __post_init__(self):
        if self.words < 1 or not 0.001 <= self.threshold <= 1 or self.n_orders < 2:
            raise ValueError(
                f"words must be positive, threshold in [0.001, 1] and n_orders at least 2: {self}"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as a fraction, so that ties are decided in whole numbers."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_shingles`, `class_id` and `component_id`.

    `class_id` is the smallest id with an identical shingle set, and `component_id` is the smallest id in the connected
    component. A document's set consists of its distinct shingles after ASCII lowercasing; a text with too few words
    forms a single shingle. The similarity threshold is inclusive.

    A null or blank text has an empty set and no matches. Long texts are not truncated. Rows with a null id are
    dropped, and duplicate ids are deduplicated by keeping the greatest text. Other columns are ignored, and empty
    input produces an empty result.
    """
    return _compute_groups(select_texts(deduplicate_by_id(docs)), similarity)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each group from `find_near_duplicate_groups`, with all its columns."""
    docs = deduplicate_by_id(docs)
    duplicates = (
        _compute_groups(select_texts(docs), similarity)
        .where(col("doc_id") != col("component_id"))
        .select("doc_id")
    )
    keyed_docs = docs.select("doc_id", struct("*").alias("row"))
    return keyed_docs.join(without_broadcast(duplicates), "doc_id", "left_anti").select(
        "row.*"
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return the matching pairs and class memberships, using the same rules as `find_near_duplicate_groups`.

    The first DataFrame has every matching pair of classes, as `a` < `b` with their `jaccard`. The second has each
    document's `doc_id`, `n_shingles` and `class_id`. Unlike the grouped output, the pair count is quadratic in group size.
    """
    with scratch_tables(docs.sparkSession) as save:
        index = _PrefixIndex(select_texts(deduplicate_by_id(docs)), similarity, save)
        edges = index.verified(
            index.crossing_pairs(index.postings.withColumn("group", col("doc_id")))
        )
        ordered_pairs = edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b"), "jaccard"
        )
        return pin(ordered_pairs), pin(index.members)


def _compute_groups(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    with scratch_tables(texts.sparkSession) as save:
        index = _PrefixIndex(texts, similarity, save)
        likely_pairs = index.likely_pairs()
        components = save(
            connected_components(index.verified(likely_pairs).select("a", "b"))
        )
        members = add_component_id(index.members, "class_id", components)

        # Tokens with at most two documents are already fully covered by the likely pairs.
        frequent_postings = add_component_id(
            index.postings.where(col("n_documents") > 2), "doc_id", components, "group"
        )
        cross_edges = index.verified(
            index.crossing_pairs(save(frequent_postings)).join(
                likely_pairs, ["low", "high"], "left_anti"
            )
        )
        if not cross_edges.isEmpty():
            cross_edges = add_component_id(
                add_component_id(cross_edges, "a", components, "a"),
                "b",
                components,
                "b",
            )
            members = add_component_id(
                members,
                "component_id",
                save(connected_components(cross_edges.select("a", "b"))),
            )
        return pin(members.select("doc_id", "n_shingles", "class_id", "component_id"))


class _PrefixIndex:
    """An index of a corpus's equivalence classes and their prefixes under each ordering.

    A posting pairs a class with one token of its primary prefix. Its `room` is the maximum size of a set the class
    could match if this were their first shared token, which combines the length filter and the positional filter.
    """

    def __init__(self, texts: DataFrame, similarity: SimilarityConfig, save: SaveFn):
        self._texts = texts
        self._similarity = similarity
        self._save = save
        levels = texts.sparkSession.sparkContext.broadcast(
            _frequency_levels(texts, similarity)
        )
        schema = "doc_id long, n_shingles long, digest binary, prefix array<long>, further array<array<int>>"
        self._profiles = save(
            map_chunks(
                texts, partial(_profiles, similarity=similarity, levels=levels), schema
            )
        )
        with scratch_tables(texts.sparkSession) as save_temp:
            self.members = save(self._classes(self._profiles, save_temp))
            duplicates = without_broadcast(
                self.members.where(col("doc_id") != col("class_id"))
            )
            distinct_profiles = save_temp(
                self._profiles.drop("digest", "further").join(
                    duplicates, "doc_id", "left_anti"
                )
            )
            self.postings = save(self._shared_postings(distinct_profiles, save_temp))

    def likely_pairs(self) -> DataFrame:
        """Return the pair for each two-document token, plus a few pairs per document from more frequent tokens.

        Pairs with token hubs rank first. Neighbours by set size are the fallback in case a hub does not match.
        """
        salt = pmod(xxhash64("doc_id", "token"), ceil(col("n_documents") / _CHAIN_ROWS))
        next_entry = lead(_posting_entry()).over(
            Window.partitionBy("token", salt).orderBy("size", "doc_id")
        )
        candidates = self.postings.select(
            _posting_entry().alias("own"),
            "n_documents",
            array("hub", next_entry).alias("others"),
        )
        candidates = _apply_size_filter(
            candidates.select("*", posexplode("others").alias("choice", "other"))
        )
        hub_count = count_if(col("choice") == 0)
        scored_pairs = candidates.groupBy("a", "b").agg(
            hub_count.alias("votes"), F.min("n_documents").alias("n")
        )
        rank = row_number().over(
            Window.partitionBy("a").orderBy(desc("votes"), xxhash64("a", "b"))
        )
        top_pairs = scored_pairs.withColumn("rank", rank).where(
            (col("rank") <= _LIKELY_PARTNERS) | (col("n") == 2)
        )
        return self._save(_deduplicate_pairs(top_pairs))

    def crossing_pairs(self, postings: DataFrame) -> DataFrame:
        """Return all pairs that share a token but not a `group`, without generating pairs within a token's largest group."""
        group_sizes = postings.groupBy("token", "group").count()
        largest_groups = group_sizes.groupBy("token").agg(
            max_by("group", "count").alias("largest"), count("*").alias("n")
        )
        multi_group_postings = postings.join(
            self._save(largest_groups.where(col("n") > 1)), "token"
        )
        is_minority = col("group") != col("largest")
        entries = self._save(
            multi_group_postings.select(
                "token", _posting_entry("group", is_minority.alias("stray"))
            )
        )
        minority_entries = entries.toDF("token", "own").where("own.stray")
        pairs = tiled_join(
            minority_entries, entries.toDF("token", "other"), "token", _TILE_ROWS
        )
        return _deduplicate_pairs(
            _apply_size_filter(
                pairs.where(
                    ~col("other.stray") | (col("own.group") < col("other.group"))
                )
            )
        )

    def in_every_order(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs (`a`, `b`) that pass the prefix filter under every secondary ordering."""
        (numerator, denominator), sizes = self._similarity.ratio, (
            col("of_a.n_shingles"),
            col("of_b.n_shingles"),
        )

        def passes_prefix_filter(left: Column, right: Column) -> Column:
            max_overlap = least(
                sizes[0] - _min_missing_tokens(left, right),
                sizes[1] - _min_missing_tokens(right, left),
            )
            return (
                (numerator + denominator) * max_overlap
                >= numerator * (sizes[0] + sizes[1])
            ) & (_intersection_size(left, right) > 0)

        prefixes = _join_pair_values(
            pairs, self._profiles.select("doc_id", struct("n_shingles", "further"))
        )
        return prefixes.where(
            array_min(zip_with("of_a.further", "of_b.further", passes_prefix_filter))
        ).select("a", "b")

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return `a`, `b` and `jaccard` for the pairs that pass all secondary prefix filters and meet the threshold."""
        pairs, n_pairs = save_with_metrics(
            self._save,
            self.in_every_order(self._save(pairs.select("a", "b"))),
            count("*"),
        )
        if not n_pairs:
            return pairs.withColumn("jaccard", lit(1.0))
        candidate_ids = pairs.select(
            explode(array("a", "b")).alias("doc_id")
        ).distinct()
        texts = self._texts.join(
            without_broadcast(candidate_ids), "doc_id", "left_semi"
        )
        shingle_sets = map_chunks(
            texts,
            partial(_compute_shingle_sets, similarity=self._similarity),
            "doc_id long, tokens array<long>",
        )
        overlap = _intersection_size(col("of_a"), col("of_b"))
        total_size = F.size("of_a").cast("long") + F.size("of_b")
        with scratch_tables(pairs.sparkSession) as save_temp:
            paired_sets = _join_pair_values(pairs, save_temp(shingle_sets))
            counts = self._save(
                paired_sets.select(
                    "a", "b", overlap.alias("n"), total_size.alias("total")
                )
            )
        (numerator, denominator), union_size = self._similarity.ratio, col(
            "total"
        ) - col("n")
        return counts.where(denominator * col("n") >= numerator * union_size).select(
            "a", "b", (col("n") / union_size).alias("jaccard")
        )

    @staticmethod
    def _classes(profiles: DataFrame, save: SaveFn) -> DataFrame:
        classes = profiles.where(col("n_shingles") > 0).groupBy("digest")
        classes = save(
            classes.agg(F.min("doc_id").alias("first"), count("*").alias("n")).where(
                col("n") > 1
            )
        )
        members = profiles.join(classes, "digest", "left")
        return members.select(
            "doc_id", "n_shingles", coalesce("first", "doc_id").alias("class_id")
        )

    def _shared_postings(self, profiles: DataFrame, save: SaveFn) -> DataFrame:
        """Return the postings that can form a candidate pair, each with its token's `n_documents` and `hub`."""
        (numerator, denominator), size = self._similarity.ratio, col("size")
        with_size = profiles.withColumnRenamed("n_shingles", "size")
        tokens = with_size.select(
            "doc_id", size, posexplode("prefix").alias("at", "token")
        )
        shared_tokens = save(
            tokens.groupBy("token").count().where(col("count") > 1).select("token")
        )
        max_match_size = (
            call_function(
                "div", (size - col("at")) * (numerator + denominator), lit(numerator)
            )
            - size
        )
        postings = save(
            tokens.join(shared_tokens, "token", "left_semi").withColumn(
                "room", max_match_size
            )
        )
        # A token's hub is the document with that token earliest in its prefix: among near duplicates, the least edited one.
        token_stats = postings.groupBy("token").agg(
            count("*").alias("n_documents"),
            F.min("size").alias("smallest"),
            min_by(_posting_entry(), struct("at", "doc_id")).alias("hub"),
        )
        return (
            postings.join(save(token_stats), "token")
            .where(col("room") >= col("smallest"))
            .drop("at", "smallest")
        )


def _posting_entry(*extra_cols: Column | str) -> Column:
    return struct("doc_id", "size", "room", *extra_cols).alias("entry")


def _apply_size_filter(candidates: DataFrame) -> DataFrame:
    """Keep the pairs whose `own` and `other` entries are within each other's size bound, adding their ids as `a` and `b`."""
    within_bounds = (col("own.size") <= col("other.room")) & (
        col("other.size") <= col("own.room")
    )
    id_cols = {"a": col("own.doc_id"), "b": col("other.doc_id")}
    return candidates.withColumns(id_cols).where(within_bounds & (col("a") != col("b")))


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Return one row per unordered pair, with its `low` and `high` id."""
    pairs = pairs.groupBy(
        least("a", "b").alias("low"), greatest("a", "b").alias("high")
    ).agg(F.min("b").alias("b"))
    return pairs.withColumn(
        "a", when(col("b") == col("low"), col("high")).otherwise(col("low"))
    )


def _join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Join an (id, value) table to both sides of each pair, adding `of_a` and `of_b`."""
    # Hubs are on side `b`, so join it last, when rows are wide enough for Spark to detect the skew.
    for side in "ab":
        pairs = pairs.join(without_broadcast(values.toDF(side, f"of_{side}")), side)
    return pairs


def _intersection_size(left: Column, right: Column) -> Column:
    return F.size(array_intersect(left, right)).cast("long")


def _min_missing_tokens(left: Column, right: Column) -> Column:
    """Count tokens only in prefix `left` that sort before the end of prefix `right`, and so cannot be in the right set."""
    return F.size(
        F.filter(
            array_except(left, right), lambda sort_key: sort_key < element_at(right, -1)
        )
    )


def _frequency_levels(
    texts: DataFrame, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the scaled rank and the binary exponent of each sketch bucket's shingle count."""

    def count_shingles(chunks: Chunks) -> np.ndarray:
        counts = np.zeros(similarity.sketch_cells, np.int64)
        for chunk in chunks:
            np.add.at(
                counts,
                _sketch_buckets(
                    _hash_shingles(chunk["text"], similarity)[0], len(counts)
                ),
                1,
            )
        return counts.astype(np.float32)

    counts = sum_over_partitions(texts.select("text"), count_shingles)
    nonzero_counts = np.sort(counts[counts > 0])
    levels = (
        np.searchsorted(nonzero_counts, counts) * _LEVELS // max(len(nonzero_counts), 1)
    )
    return levels.astype(np.uint16), np.minimum(np.frexp(counts)[1], _MAX_POWER).astype(
        np.uint8
    )


def _profiles(
    chunk: pa.RecordBatch, similarity: SimilarityConfig, levels: Broadcast
) -> Columns:
    """Compute each set's size, digest and prefixes. Sort key collisions in a secondary ordering only add candidates."""
    (numerator, denominator), rows = similarity.ratio, []
    seeds = mix64(np.arange(1, similarity.n_orders, dtype=np.uint64))[:, None]
    for tokens in _iter_shingle_sets(chunk["text"], similarity):
        buckets, prefix_length = (
            _sketch_buckets(tokens, similarity.sketch_cells),
            len(tokens) * (denominator - numerator) // denominator + 1,
        )
        token_levels, exponents = (table[buckets] for table in levels.value)
        prefix = tokens[np.argsort(token_levels, kind="stable")[:prefix_length]].view(
            np.int64
        )
        tiebreakers = (mix64(tokens ^ seeds) >> np.uint64(64 - _TIE_BITS)).astype(
            np.int32
        )
        secondary_prefixes = np.sort(
            exponents.astype(np.int32) << _TIE_BITS | tiebreakers
        )[:, :prefix_length]
        rows.append(
            (len(tokens), xxh3_128_digest(tokens), prefix, list(secondary_prefixes))
        )
    return chunk["doc_id"], *zip(*rows)


def _compute_shingle_sets(
    chunk: pa.RecordBatch, similarity: SimilarityConfig
) -> Columns:
    return chunk["doc_id"], [
        tokens.view(np.int64)
        for tokens in _iter_shingle_sets(chunk["text"], similarity)
    ]


def _iter_shingle_sets(
    texts: pa.Array, similarity: SimilarityConfig
) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingle hashes in sorted order."""
    hashes, sizes = _hash_shingles(texts, similarity)
    for tokens in np.split(hashes, sizes_to_offsets(sizes)[1:-1]):
        tokens.sort()
        yield tokens[run_start_mask(tokens)]


def _hash_shingles(
    texts: pa.Array, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    words = EncodedTexts.of(pc.ascii_lower(texts))
    return hash_shingles(words.hashes(), words.counts, similarity.words, pad=True)


def _sketch_buckets(tokens: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((tokens >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).view(
        np.int64
    )
