"""Stagewise additive model that estimates a listing's fair price from its attributes.

Log price is fitted in stages, from coarse features to fine-grained ones. For each of its feature
values (`trait`), a stage learns the mean residual of the earlier stages over the listings with that
value. A listing's estimate is adjusted by the precision-weighted average of these means, so
rare or unseen values fall back on the coarser stages.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    count,
    exp,
    explode,
    flatten,
    greatest,
    lit,
    percentile_approx,
    transform,
    try_divide,
    when,
    xxhash64,
)

from pricetide.functions.text import strip_tags, tokens
from pricetide.learning.holdout import is_held_out, deterministic_sum
from pricetide.operators.filters import SERIES_ORDER, filter_valid_prices
from pricetide.operators.normalize import union_batches
from pricetide.scaling.checkpoints import pin, checkpoint_with_metrics
from pricetide.scaling.joins import (
    prepare_stored_lookup,
    apply_join_hint,
    checkpoint_with_size,
)
from pricetide.scaling.picks import collect_scalar
from pricetide.scaling.variants import get_latest_values
from pricetide.schemas import DOUBLE, INT, LONG, columns
from pricetide.sources.tables import TableSpec, Store
from pricetide.sources.writes import full_refresh

log = logging.getLogger(__name__)

FEATURE_COLUMNS = [
    "title",
    "keyword",
    "brand",
    "maker",
    "category1",
    "category2",
    "category3",
    "category4",
    "mall_name",
]

# Stage 0 is the intercept: a single row whose effect is the mean log price.
FAIR_PRICE_MODEL = TableSpec(
    "fair_price_model", columns(stage=INT, trait=LONG, effect=DOUBLE, weight=DOUBLE)
)

# The log price variance assumed for a feature value seen once, and the weight of the zero-effect prior.
_PRIOR_VARIANCE = 0.1
_PRIOR_WEIGHT = 0.5

_STAGES = range(1, 4)


def learn_fair_price(store: Store, observations: DataFrame) -> DataFrame:
    """Fit and store the model, then return each held-out listing's predicted `fair_price` and actual price."""
    prices = filter_valid_prices(observations, "product_id").select(
        "product_id", *SERIES_ORDER, "lprice", *FEATURE_COLUMNS
    )
    latest = get_latest_values(prices, "product_id", SERIES_ORDER)
    training_median = percentile_approx(when(~is_held_out(), col("lprice")), 0.5)
    listings, median = checkpoint_with_metrics(
        add_features(latest).select("product_id", "lprice", "traits"), training_median
    )
    model = full_refresh(
        store.ensure_table(FAIR_PRICE_MODEL), fit(listings.where(~is_held_out()))
    )

    metrics = (
        avg(F.abs(F.log(estimate / col("lprice"))))
        for estimate in (col("fair_price"), lit(median))
    )
    predictions, model_error, baseline_error = checkpoint_with_metrics(
        predict(model, listings.where(is_held_out())), *metrics
    )
    log.info(
        "held-out mean log error: %s, against %s for the training median",
        model_error,
        baseline_error,
    )
    return predictions


def add_features(listings: DataFrame) -> DataFrame:
    """Add a `traits` column with one array of hashed features per stage."""
    return listings.withColumn("traits", array(*_features_by_stage()))


def fit(train_df: DataFrame) -> DataFrame:
    """Fit on checkpointed `(product_id, lprice, traits)` examples and return the rows of `FAIR_PRICE_MODEL`."""
    mean_log_price = try_divide(deterministic_sum(F.log("lprice")), count("*"))
    intercept_df, intercept = checkpoint_with_metrics(
        train_df.agg(lit(0).alias("stage"), mean_log_price.alias("effect")),
        F.min("effect"),
    )
    residual = F.log("lprice") - col("estimate")
    n = count("*")
    effect = deterministic_sum(residual) / n
    variance = greatest(
        deterministic_sum(residual * residual) / n - effect * effect, lit(0.0)
    )
    agg_exprs = [
        effect.alias("effect"),
        (1 / (variance + _PRIOR_VARIANCE / n)).alias("weight"),
    ]

    stage_models = [intercept_df]
    estimates = train_df.withColumn("estimate", lit(intercept).cast("double"))
    for stage in _STAGES:
        effects = (
            _explode_features(estimates, stage)
            .groupBy("trait")
            .agg(lit(stage).alias("stage"), *agg_exprs)
        )
        effects, n_bytes = checkpoint_with_size(effects)
        stage_models.append(effects)
        if stage + 1 in _STAGES:
            estimates = pin(
                _refine(estimates, apply_join_hint(effects, n_bytes), stage)
            )
    return union_batches(*stage_models)


def predict(model: DataFrame, listings: DataFrame) -> DataFrame:
    """Replace each listing's `traits` with its predicted `fair_price`, or null if the training set was empty."""
    intercept = collect_scalar(model.where(col("stage") == 0), F.min("effect"))
    matched = listings.select(
        "product_id", explode(flatten("traits")).alias("trait")
    ).join(prepare_stored_lookup(model), "trait")
    stage_adjustments = matched.groupBy("product_id", "stage").agg(
        _step().alias("step")
    )
    adjustments = stage_adjustments.groupBy("product_id").agg(
        deterministic_sum(col("step")).alias("move")
    )
    fair_price = exp(lit(intercept) + coalesce("move", lit(0.0)))
    return (
        listings.join(adjustments, "product_id", "left")
        .withColumn("fair_price", fair_price)
        .drop("traits", "move")
    )


def _features_by_stage() -> list[Column]:
    def hash_cols(*names: str) -> Column:
        return xxhash64(
            lit("/".join(names)), *(coalesce(name, lit("")) for name in names)
        )

    title_tokens = array_distinct(tokens(strip_tags(col("title"))))
    return [
        array(
            hash_cols("category1"),
            hash_cols("category2"),
            hash_cols("category3"),
            hash_cols("category3", "category4"),
        ),
        array(hash_cols("keyword"), hash_cols("keyword", "category3")),
        concat(
            array(
                hash_cols("keyword", "brand"),
                hash_cols("keyword", "maker"),
                hash_cols("brand"),
                hash_cols("mall_name"),
            ),
            transform(
                title_tokens, lambda token: xxhash64(hash_cols("keyword"), token)
            ),
        ),
    ]


def _explode_features(listings: DataFrame, stage: int) -> DataFrame:
    return listings.withColumn("trait", explode(col("traits")[stage - 1]))


def _step() -> Column:
    weight = col("weight")
    return deterministic_sum(weight * col("effect")) / (
        deterministic_sum(weight) + _PRIOR_WEIGHT
    )


def _refine(estimates: DataFrame, effects: DataFrame, stage: int) -> DataFrame:
    adjustments = (
        _explode_features(estimates, stage)
        .join(effects, "trait")
        .groupBy("product_id")
        .agg(_step().alias("step"))
    )
    updated_estimate = col("estimate") + coalesce("step", lit(0.0))
    return (
        estimates.join(adjustments, "product_id", "left")
        .withColumn("estimate", updated_estimate)
        .drop("step")
    )
