"""Sample sources to target mixture weights, with a cap on the number of epochs per source.

The budget is allocated by water-filling. Each source gets a share proportional to its weight, capped at `max_epochs`
times its size. The excess is redistributed by weight across the other sources until none exceeds its cap.

A target of 2.4 times a source's size includes every document twice and samples some a third time, using first-fit
in a seeded random order. The first document that overflows the target is located from histograms of the sampling
hashes, ten bits at a time, so no source is ever sorted or collected and the plan has one row per source. One cutoff
is accurate enough for a large source; a small source needs further rounds over its smaller documents.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from pricetide.llm.corpus import deduplicate_by_id, sanitize_text
from pricetide.scaling.checkpoints import pin, checkpoint_with_metrics
from pricetide.scaling.joins import (
    prepare_stored_lookup,
    estimate_byte_size,
    apply_join_hint,
    checkpoint_with_size,
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_DRAW_BITS, _STEP_BITS = 60, 10


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings: the budget as a `share` of the total corpus size, the per-source epoch cap and the seed."""

    share: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0
    # Stop sampling a source once its shortfall is at most this fraction of its target.
    tolerance: float = 0.001

    def __post_init__(self):
        if not (0 <= self.share < math.inf and 0 < self.max_epochs < math.inf):
            raise ValueError(
                f"share and max_epochs must be finite, and at least and above 0: {self}"
            )


def compute_document_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Return each document's `doc_id`, `source` and `size`, checkpointed. `size` defaults to the word count.

    Null or empty text has size 0, and long text is not truncated. Rows with a null id are dropped, and the rest are
    deduplicated by id, keeping the row with the greatest text. Other columns are ignored.
    """
    return pin(
        deduplicate_by_id(docs).select(
            col("doc_id").cast("long"), "source", _size_column(size)
        )
    )


def plan_mix(
    sizes: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Build a checkpointed sampling plan with one row per `source`, holding its `source_size`, `weight` and `target`.

    `sizes` is the output of `compute_document_sizes`. Each document is included `epochs` times, plus once more if its
    size and its sampling hash under `seed` fall within one of the source's `cuts`. The result deviates from the target
    by at most the tolerance, or else by half the size of the smallest unselected document.

    `weights` has `source` and `weight` columns. Null is treated as a regular source, duplicate sources have their
    weights summed, and unlisted sources get weight 0. If every weighted source reaches its cap, the remaining budget
    is unused. Empty input produces an empty plan.
    """
    source_sizes = sizes.groupBy(_source_key()).agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy(_source_key()).agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    sources, total_size, n_invalid = checkpoint_with_metrics(
        source_sizes.join(source_weights, "key", "left").fillna(0.0, "weight"),
        F.sum("source_size"),
        count_if((col("weight") < 0) | (col("weight") == math.inf)),
    )
    if n_invalid:
        raise ValueError(f"{n_invalid} sources have a negative or infinite weight")
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    sources = water_fill(
        sources, config.share * (total_size or 0), config.max_epochs
    ).withColumn("epochs", epochs)
    remaining = col("target") - col("epochs") * col("source_size")
    slack = config.tolerance * col("target")
    candidates = sizes.where(col("size") > 0).select(
        _source_key(), _sampling_hash(lit(config.seed)).alias("draw"), "size"
    )
    cutoffs = _first_fit(
        candidates,
        sources.select("key", remaining.alias("wanted"), slack.alias("slack")),
    )
    plan = sources.join(cutoffs, "key", "left").withColumn("seed", lit(config.seed))
    return pin(
        plan.select(
            "key.source", "source_size", "weight", "target", "epochs", "cuts", "seed"
        )
    )


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Allocate `budget` as a `target` column on checkpointed `sources`, which has `source_size` and `weight`.

    Each iteration runs one aggregation, clamping the sources that reach their caps at the current allocation rate.
    """
    cap = max_epochs * col("source_size").cast("double")
    weight = col("weight")
    budget_per_weight, n_clamped = 0.0, None
    while True:
        is_clamped = cap <= budget_per_weight * weight
        prev_n_clamped = n_clamped
        metrics = (
            count_if(is_clamped),
            F.sum(when(is_clamped, cap)),
            F.sum(when(~is_clamped, weight)),
        )
        n_clamped, clamped_budget, unclamped_weight = sources.agg(*metrics).first()
        if n_clamped == prev_n_clamped or not unclamped_weight:
            return sources.withColumn("target", least(cap, budget_per_weight * weight))
        budget_per_weight = max(
            budget_per_weight, (budget - (clamped_budget or 0)) / unclamped_weight
        )


def compute_copy_counts(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the plan's `source_size`, `target` and number of `copies` to the output of `compute_document_sizes`."""
    planned = _apply_plan(sizes.withColumn("key", _source_key()), plan)
    return planned.select(*sizes.columns, "source_size", "target", "copies")


def mix_documents(
    docs: DataFrame, plan: DataFrame, size: Column | None = None
) -> DataFrame:
    """Apply `plan` and return one row per sampled copy of each document, with all input columns.

    `epoch` is the zero-based copy index, and `turn` is a seeded random sort key for the training order. Both
    overwrite existing columns of the same name. Nulls, duplicate ids and `size` are handled as in
    `compute_document_sizes`. Texts are not shuffled unless there are too many sources to broadcast the plan.
    """
    keyed_docs = deduplicate_by_id(docs).select(
        col("doc_id").cast("long"),
        _source_key(),
        _size_column(size),
        struct("*").alias("row"),
    )
    sampled = _apply_plan(keyed_docs, plan).where(col("copies") > 0)
    copies = sampled.withColumn("epoch", explode(sequence(lit(0), col("copies") - 1)))
    sort_key = xxhash64(_sampling_hash(col("seed")), "epoch")
    row = col("row").withField("epoch", col("epoch")).withField("turn", sort_key)
    return copies.select(row.alias("row")).select("row.*")


def _size_column(size: Column | None) -> Column:
    size = (
        regexp_count(sanitize_text(), lit(_WORD_PATTERN))
        if size is None
        else greatest(size, lit(0))
    )
    return size.cast("long").alias("size")


def _source_key() -> Column:
    """Build a null-safe join key by wrapping `source` in a struct."""
    return struct(col("source").cast("string").alias("source")).alias("key")


def _sampling_hash(seed: Column) -> Column:
    return shiftrightunsigned(xxhash64(seed.cast("long"), "doc_id"), 64 - _DRAW_BITS)


def _apply_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    joined = docs.join(
        prepare_stored_lookup(plan.withColumn("key", _source_key()).drop("source")),
        "key",
    )
    has_extra_copy = exists(
        "cuts", lambda cutoff: _is_within_cutoff(cutoff, _sampling_hash(col("seed")))
    )
    return joined.withColumn(
        "copies", col("epochs") + when(has_extra_copy, 1).otherwise(0)
    )


def _is_within_cutoff(cutoff: Column, sampling_hash: Column) -> Column:
    return (sampling_hash < cutoff["draw"]) & (col("size") <= cutoff["size"])


def _first_fit(candidates: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute the cutoffs (`cuts`) that fill each source's remaining budget (`wanted`) to within its `slack`.

    Each round advances to the next overflow among the documents small enough to fit. When none remain, the smallest
    document is still selected if that brings the total closer to the target.
    """
    remaining, rounds = col("wanted"), []
    sources = sources.where(remaining > col("slack"))
    while True:
        sources = sources.join(
            candidates.groupBy("key").agg(F.min("size").alias("smallest")), "key"
        )
        capacity_cols = dict.fromkeys(
            ["wanted", "room"], greatest(remaining, "smallest")
        )
        rounds.append(
            _find_next_overflows(
                candidates,
                sources.where(col("smallest") < 2 * remaining).withColumns(
                    capacity_cols
                ),
            )
        )
        sources = rounds[-1].where(
            (remaining > col("slack")) & (remaining < col("cut.size"))
        )
        if sources.isEmpty():
            return (
                reduce(DataFrame.union, rounds)
                .groupBy("key")
                .agg(sort_array(collect_list("cut")).alias("cuts"))
            )
        unselected = candidates.join(prepare_stored_lookup(sources), "key").where(
            ~_is_within_cutoff(col("cut"), col("draw"))
        )
        candidates = pin(unselected.select(*candidates.columns))


def _find_next_overflows(candidates: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each source's cutoff (`cut`) before the first overflowing document and its remaining budget (`wanted`).

    Only documents no larger than `room` are considered. Each pass extends the known prefix of the overflowing
    document's hash, using a histogram of at most 1,024 bins per source. The search ends when the prefix identifies
    a single document, which is the last one if all of them fit.
    """
    remaining = col("wanted")
    size = col("size")
    prefix_window = Window.partitionBy("key").orderBy("prefix")
    state_cols = ["key", "wanted", "slack", "room"]
    state, n_bytes = checkpoint_with_size(
        sources.select(*state_cols, lit(0).alias("prefix"))
    )
    for shift in reversed(range(0, _DRAW_BITS, _STEP_BITS)):
        matching = candidates.join(
            apply_join_hint(state.select(*state_cols, "prefix"), n_bytes), "key"
        )
        matching = matching.where(
            (shiftright("draw", shift + _STEP_BITS) == col("prefix"))
            & (size <= col("room"))
        )
        bins = matching.groupBy(*state_cols, shiftright("draw", shift).alias("prefix"))
        bins = bins.agg(F.sum(size).alias("size"), count("*").alias("n")).withColumns(
            {
                "wanted": remaining - (F.sum(size).over(prefix_window) - size),
                "is_last": lead(size).over(prefix_window).isNull(),
            }
        )
        boundary_bins = bins.where(
            (remaining >= 0) & ((remaining < size) | col("is_last"))
        )
        state, n_bytes, max_bin_count = checkpoint_with_metrics(
            boundary_bins, estimate_byte_size(boundary_bins), F.max("n")
        )
        if (max_bin_count or 0) <= 1:
            break
    fits = (size <= remaining).cast("long")
    cutoff = struct(
        shiftleft(col("prefix") + fits, shift).alias("draw"), col("room").alias("size")
    )
    return state.select(
        "key", (remaining - fits * size).alias("wanted"), "slack", cutoff.alias("cut")
    )
