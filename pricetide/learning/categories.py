"""Multinomial naive Bayes classifier that predicts a listing's category from its title."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    log1p,
    min_by,
    size,
    struct,
    when,
)

from pricetide.functions.text import strip_tags, tokens
from pricetide.learning.holdout import is_held_out, deterministic_sum
from pricetide.operators.filters import SERIES_ORDER, filter_not_null
from pricetide.scaling.checkpoints import pin, checkpoint_with_metrics
from pricetide.scaling.joins import prepare_stored_lookup, prepare_lookup
from pricetide.scaling.picks import last_per_key, collect_scalar
from pricetide.schemas import DOUBLE, TEXT, columns
from pricetide.sources.tables import TableSpec, Store
from pricetide.sources.writes import full_refresh

log = logging.getLogger(__name__)

SMOOTHING = 0.1

# One row per co-occurring token and label. A title's score is `prior`, plus `per_token` for each
# in-vocabulary token, plus `evidence` for each token seen with the label. The single row with a null token
# holds the fallback label for titles with no in-vocabulary tokens.
CATEGORY_MODEL = TableSpec(
    "category_model",
    columns(token=TEXT, label=TEXT, evidence=DOUBLE, per_token=DOUBLE, prior=DOUBLE),
)


def learn_category_from_title(
    store: Store, observations: DataFrame, label_col: str = "category2"
) -> DataFrame:
    """Fit and store the model, then predict categories for unlabelled and held-out listings."""
    valid_df = filter_not_null(observations, "product_id").select(
        "product_id", *SERIES_ORDER, "title", label_col
    )
    is_labelled = coalesce(label_col, lit("")) != ""
    listings = pin(
        last_per_key(valid_df, ["product_id"], SERIES_ORDER).select(
            "product_id",
            when(~is_labelled, "unlabelled")
            .when(is_held_out(), "held_out")
            .alias("role"),
            label_col,
            array_distinct(tokens(strip_tags(col("title")))).alias("tokens"),
        )
    )
    train_df = listings.where(col("role").isNull()).select(
        col(label_col).alias("label"), "tokens"
    )
    model = full_refresh(store.ensure_table(CATEGORY_MODEL), fit(train_df))
    is_correct = when(col("role") == "held_out", col("predicted") == col(label_col))
    predictions, accuracy = checkpoint_with_metrics(
        predict(model, filter_not_null(listings, "role")), avg(is_correct.cast("int"))
    )
    log.info("held-out accuracy: %s", accuracy)
    return predictions


def fit(train_df: DataFrame) -> DataFrame:
    """Fit on `(label, tokens)` examples and return the rows of `CATEGORY_MODEL`."""
    counts = pin(
        train_df.select("label", explode("tokens").alias("token"))
        .groupBy("token", "label")
        .count()
    )
    vocab_size = max(1, collect_scalar(counts, count_distinct("token")))
    label_stats = prepare_lookup(
        train_df.groupBy("label").agg(
            F.log(SMOOTHING / (F.sum(size("tokens")) + SMOOTHING * vocab_size)).alias(
                "per_token"
            ),
            F.log(count("*")).alias("prior"),
        )
    )
    evidence = counts.select(
        "token", "label", log1p(col("count") / SMOOTHING).alias("evidence")
    )
    majority_label = label_stats.agg(
        min_by("label", struct(-col("prior"), "label")).alias("label")
    )
    return evidence.join(label_stats, "label").unionByName(
        majority_label, allowMissingColumns=True
    )


def predict(model: DataFrame, listings: DataFrame) -> DataFrame:
    """Replace the `tokens` of each `product_id` with the `predicted` label, or null if the model has no labels."""
    terms = listings.select("product_id", explode("tokens").alias("token")).join(
        prepare_stored_lookup(model), "token"
    )
    known_token_counts = terms.groupBy("product_id").agg(
        count_distinct("token").alias("n_known")
    )
    score = col("prior") + col("n_known") * col("per_token") + col("evidence")
    top_labels = (
        terms.groupBy("product_id", "label", "per_token", "prior")
        .agg(deterministic_sum(col("evidence")).alias("evidence"))
        .join(known_token_counts, "product_id")
        .groupBy("product_id")
        .agg(min_by("label", struct(-score, "label")).alias("predicted"))
    )
    majority_label = lit(
        collect_scalar(model.where(col("token").isNull()), F.min("label"))
    )
    predictions = listings.drop("tokens").join(top_labels, "product_id", "left")
    return predictions.withColumn("predicted", coalesce("predicted", majority_label))
