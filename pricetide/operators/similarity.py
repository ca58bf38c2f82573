"""Find title vectors with high cosine similarity without comparing all pairs.

Vectors are indexed into *blocks* so that similar vectors are guaranteed to share one, and only entries
in the same block are compared. With tokens ordered rarest first, the cosine of two vectors is at most the
product of their suffix norms from the first shared token (prefix filtering: Bayardo, Ma and Srikant,
"Scaling Up All Pairs Similarity Search", 2007). Only a title's rarest few tokens therefore need indexing.
If even those are common, the first two shared tokens form the blocking key instead.

An index entry has a `block` key, an upper `bound` on its contribution to the cosine, and a `seeks` flag
that marks it as a probe. Two entries are compared only if at least one of them is a probe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_intersect,
    bit_or,
    bitwise_not,
    call_function,
    col,
    count,
    explode,
    flatten,
    getbit,
    greatest,
    hypot,
    inline,
    least,
    lit,
    log,
    map_keys,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from pricetide.operators.normalize import union_batches
from pricetide.operators.titles import TitleVectors
from pricetide.scaling.checkpoints import pin
from pricetide.scaling.joins import (
    TILE_ROWS,
    apply_join_hint,
    prepare_lookup,
    checkpoint_with_size,
    tiled_join,
)
from pricetide.session import get_parallelism

# Minimum cosine similarity for near-duplicate titles, and the decimal places it is rounded to before comparison.
MIN_COSINE = 0.8
COSINE_DIGITS = 9

# Tuning only; results do not depend on these. A token in more than `COMMON_TOKEN_THRESHOLD` listings gets
# two-token blocks, except in titles of over `SHORT_TITLE_THRESHOLD` tokens, which would need too many of them.
COMMON_TOKEN_THRESHOLD = 64
SHORT_TITLE_THRESHOLD = 24

_LEADER_PASSES = 3
_MAX_CARRIED_TOKENS = 6
_ROUNDING_TOLERANCE = 1e-8


def build_prefix_index(vectors: TitleVectors, min_cosine: float) -> DataFrame:
    """Build index entries so that every pair of vectors with similarity of at least `min_cosine` shares a block."""
    threshold = min_cosine - _ROUNDING_TOLERANCE
    terms = col("terms")

    def build_term_entries(first: Column, position: Column) -> Column:
        needs_second_token = (first.df > COMMON_TOKEN_THRESHOLD) & (
            size(terms) <= SHORT_TITLE_THRESHOLD
        )
        single_token_entry = _block_entry(
            xxhash64(first.token),
            first.rest,
            ~needs_second_token | (first.weight >= threshold),
        )
        two_token_entries = transform(
            F.slice(
                terms,
                position + 2,
                when(needs_second_token, SHORT_TITLE_THRESHOLD).otherwise(0),
            ),
            lambda second: _block_entry(
                xxhash64(first.token, second.token),
                hypot(first.weight, second.rest),
                lit(True),
            ),
        )
        return array_append(two_token_entries, single_token_entry)

    prefix = F.filter(terms, lambda term: term.rest >= threshold)
    entries = flatten(transform(prefix, build_term_entries))
    return vectors.rows.select("bag", inline(entries)).where(col("bound") >= threshold)


def sample_candidate_pairs(
    vectors: TitleVectors, min_cosine: float, n_blocks: int, tokens_per_block: int
) -> DataFrame:
    """Generate candidate pairs `(a, b)` with `a < b` using locality-sensitive hashing.

    Each vector gets `n_blocks` blocks, and similar vectors share one with high probability. A blocking
    key combines a few tokens, each sampled in proportion to its squared weight by weighted MinHash
    (Moulton and Jiang, "Maximally Consistent Sampling", 2018). Identical vectors always produce the
    same samples, and titles with a cosine of 0.8 agree on about two out of three.

    Each entry also stores its rarest tokens and a 64-bit mask of all its tokens. A token missing from the other
    entry's mask adds nothing to the cosine, which gives an upper bound that prunes most false positives.
    """

    def sample_token(seed: int) -> Column:
        uniform = (shiftrightunsigned(xxhash64("runner", lit(seed)), 11) + 1) / 2.0**53
        return min_by("runner", -log(uniform) / (col("weight") * col("weight")))

    def get_value_at(position: int, value: Column) -> Column:
        return F.max(when(col("place") == position, value))

    def compute_overlap_bound(side: str, other_side: str) -> Column:
        missing_weights = (
            when(
                getbit(f"{other_side}.mask", f"{side}.bit{position}") == 0,
                col(f"{side}.share{position}"),
            ).otherwise(0.0)
            for position in range(_MAX_CARRIED_TOKENS)
        )
        return 1 - sum(missing_weights)

    bit = pmod(F.hash("token"), lit(64))
    sketch = struct(
        bit_or(call_function("shiftleft", lit(1).cast("long"), bit)).alias("mask"),
        *(
            get_value_at(position, bit).alias(f"bit{position}")
            for position in range(_MAX_CARRIED_TOKENS)
        ),
        *(
            get_value_at(position, col("weight") ** 2).alias(f"share{position}")
            for position in range(_MAX_CARRIED_TOKENS)
        ),
    )
    entries = pin(
        vectors.rows.select("bag", posexplode("terms").alias("place", "term"))
        .select(
            "bag",
            "place",
            "term.*",
            explode(sequence(lit(1), lit(n_blocks))).alias("block_no"),
        )
        .withColumn("runner", xxhash64("token", "block_no"))
        .groupBy("bag", "block_no")
        .agg(xxhash64(*map(sample_token, range(tokens_per_block))), sketch)
        .drop("block_no")
    )
    pairs = tiled_join(
        entries.toDF("a", "block", "of_a"), entries.toDF("b", "block", "of_b"), "block"
    )
    can_reach_threshold = (
        compute_overlap_bound("of_a", "of_b") * compute_overlap_bound("of_b", "of_a")
        >= (min_cosine - _ROUNDING_TOLERANCE) ** 2
    )
    return pairs.where((col("a") < col("b")) & can_reach_threshold).select("a", "b")


def find_candidates_within(entries: DataFrame, min_cosine: float) -> DataFrame:
    """Self-join the index to find candidate bag pairs `(a, b)` with `a < b`. The result may contain duplicates."""
    pairs = _join_on_block(entries.where("seeks"), entries, min_cosine)
    candidates = pairs.where(
        (col("a") < col("b")) | (~col("b_seeks") & (col("a") != col("b")))
    )
    return candidates.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))


def find_candidates_between(
    left: DataFrame, right: DataFrame, min_cosine: float
) -> DataFrame:
    """Join the `left` and `right` indexes to find candidate bag pairs `(a, b)`. The result may contain duplicates."""
    # Left probes match any right entry in their block. Other left entries match only right probes, via an inverted key.
    block = col("block")
    inverted_block = bitwise_not("block")
    left = left.withColumn("block", when(col("seeks"), block).otherwise(inverted_block))
    right = right.withColumn(
        "block",
        explode(
            when(col("seeks"), array(block, inverted_block)).otherwise(array(block))
        ),
    )
    return _join_on_block(left, right, min_cosine).select("a", "b")


def verified(
    candidates: DataFrame, left: TitleVectors, right: TitleVectors, min_cosine: float
) -> DataFrame:
    """Return distinct `(a, b, cosine)` rows for candidates whose `left` and `right` vectors reach `min_cosine`."""
    # Candidates are small but expensive to score, so repartition explicitly to stop Spark sizing tasks by input bytes.
    distinct_candidates = candidates.repartition(
        get_parallelism(candidates.sparkSession), "a", "b"
    ).distinct()
    pairs = distinct_candidates.join(left.weights("a", "of_a"), "a").join(
        right.weights("b", "of_b"), "b"
    )
    shared_tokens = array_intersect(map_keys("of_a"), map_keys("of_b"))
    dot_product = aggregate(
        shared_tokens,
        lit(0.0),
        lambda acc, token: acc + col("of_a")[token] * col("of_b")[token],
    )
    cosine = F.round(dot_product, COSINE_DIGITS)
    return pairs.select("a", "b", cosine.alias("cosine")).where(
        col("cosine") >= min_cosine
    )


def find_spanning_edges(vectors: TitleVectors, min_cosine: float) -> DataFrame:
    """Return edges `(a, b)` with the same connected components as the full similarity graph, but often far fewer edges.

    A large block mostly contains variants of one title. Entries similar to the block's leader are
    connected through it, so they are compared only with the rest of the block, not with each other.
    """
    entries = pin(build_prefix_index(vectors, min_cosine))
    edge_batches, candidate_batches = [], []
    for _ in range(_LEADER_PASSES):
        blocks = (
            entries.where("seeks")
            .groupBy("block")
            .agg(count("*").alias("size"), _block_leader().alias("leader"))
        )
        leaders, n_bytes = checkpoint_with_size(
            blocks.where(col("size") > TILE_ROWS).drop("size")
        )
        if not n_bytes:
            break
        with_leader = entries.join(apply_join_hint(leaders, n_bytes), "block", "left")
        leader_candidates = with_leader.where(col("leader").isNotNull()).select(
            col("leader").alias("a"), col("bag").alias("b")
        )
        leader_edges = pin(verified(leader_candidates, vectors, vectors, min_cosine))
        scored = pin(
            with_leader.join(
                prepare_lookup(leader_edges.toDF("leader", "bag", "cosine")),
                ["leader", "bag"],
                "left",
            )
        )
        matched = scored.where(col("cosine").isNotNull()).select(*entries.columns)
        entries = scored.where(col("cosine").isNull()).select(*entries.columns)
        edge_batches.append(leader_edges)
        candidate_batches.append(find_candidates_between(matched, entries, min_cosine))
    candidates = union_batches(
        find_candidates_within(entries, min_cosine), *candidate_batches
    )
    return union_batches(
        verified(candidates, vectors, vectors, min_cosine), *edge_batches
    ).drop("cosine")


def _block_entry(block: Column, bound: Column, is_probe: Column) -> Column:
    return struct(block.alias("block"), bound.alias("bound"), is_probe.alias("seeks"))


def _block_leader() -> Column:
    """Select the bag with the least weight in rarer tokens, which is the block's most generic title variant."""
    return max_by("bag", struct("bound", "bag"))


def _join_on_block(left: DataFrame, right: DataFrame, min_cosine: float) -> DataFrame:
    left = left.select("block", col("bag").alias("a"), col("bound").alias("a_bound"))
    right = right.select(
        "block", col("bag").alias("b"), "bound", col("seeks").alias("b_seeks")
    )
    pairs = tiled_join(left, right, "block")
    return pairs.where(
        col("a_bound") * col("bound") >= min_cosine - _ROUNDING_TOLERANCE
    )
