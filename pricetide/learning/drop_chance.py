"""Logistic regression model for the probability that a product's price drops noticeably within a day.

Training examples are built at daily cutoffs over the `training_days` days before the scoring cutoff, so their
labels are known by then. Each example's features cover the product's full history up to its own cutoff.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping
from datetime import datetime

import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    desc,
    exp,
    explode,
    floor,
    lag,
    lit,
    log1p,
    min_by,
    sequence,
    sqrt,
    struct,
    tanh,
    when,
)

from pricetide.analytics.series import last_price
from pricetide.functions.times import DAY, HOUR, periods_between, time_literal
from pricetide.learning.holdout import deterministic_sum
from pricetide.operators.filters import filter_valid_prices
from pricetide.scaling.checkpoints import pin
from pricetide.scaling.picks import collect_scalar
from pricetide.schemas import DOUBLE, TEXT, columns
from pricetide.sources.tables import TableSpec, Store
from pricetide.sources.writes import full_refresh

log = logging.getLogger(__name__)

# A price counts as a drop when it is at most this percentage of the product's last price.
DROP_THRESHOLD_PCT = 95

INTERCEPT = "intercept"

DROP_MODEL = TableSpec("drop_model", columns(feature=TEXT, coefficient=DOUBLE))

_HOURS_PER_DAY = DAY // HOUR
_NUDGE = 0.03
_COEFFICIENT_DIGITS = 4
_SCORE_DIGITS = 9
_SCORE_BINS = 1000


def learn_drop_chance(
    store: Store, observations: DataFrame, training_days: int = 4
) -> DataFrame:
    """Fit on data up to one day before the latest price, and score the products active at that cutoff.

    `training_days` limits the labelled examples to one per product per day for that many days, not the feature lookback.
    Returns `(product_id, last_price, dropped, drop_chance)`, where `dropped` is the observed outcome.
    """
    prices = filter_valid_prices(observations, "product_id")
    examples = pin(
        build_examples(prices, collect_scalar(prices, F.max("dt")), training_days)
    )
    coefficients = fit(
        examples.where((col("days_ago") > 1) & col("dropped").isNotNull())
    )
    model = store.spark.createDataFrame(
        pa.table(
            {"feature": list(coefficients), "coefficient": list(coefficients.values())}
        )
    )
    stored_model = full_refresh(store.ensure_table(DROP_MODEL), model)
    scored = examples.where(col("days_ago") == 1).withColumn(
        "drop_chance", drop_chance(dict(stored_model.collect()))
    )
    log.info("area under the ROC curve on the last day: %s", compute_roc_auc(scored))
    return scored.select("product_id", "last_price", "dropped", "drop_chance")


def build_examples(
    prices: DataFrame, as_of: datetime | None, training_days: int
) -> DataFrame:
    """Build an example per cutoff (`days_ago` whole days before `as_of`) and product observed in the preceding day.

    Features use all rows up to the cutoff and none after it. The `dropped` label uses the following day's rows.
    """
    age = periods_between(col("dt"), time_literal(as_of), HOUR)
    hourly = prices.groupBy("product_id", age.alias("age")).agg(
        last_price().alias("price"), F.min("lprice").alias("low")
    )
    # Each product now has at most one row per hour, so window partition size is bounded by the time range.
    product_window = Window.partitionBy("product_id").orderBy(desc("age"))
    hourly_by_cutoff = (
        hourly.withColumn("previous", lag("price").over(product_window))
        .withColumn("days_ago", explode(sequence(lit(1), lit(1 + training_days))))
        .withColumn("age", col("age") - _HOURS_PER_DAY * col("days_ago"))
        .where(col("age") >= -_HOURS_PER_DAY)
    )
    age = col("age")
    cutoff_price = col("last_price")
    cutoff_price_expr = min_by("price", when(age >= 0, age)).over(
        Window.partitionBy("product_id", "days_ago")
    )
    return (
        hourly_by_cutoff.withColumn("last_price", cutoff_price_expr)
        .where(cutoff_price.isNotNull())
        .groupBy("product_id", "days_ago", "last_price")
        .agg(
            bool_or(age.between(0, _HOURS_PER_DAY - 1)).alias("on_offer"),
            bool_or(when(age < 0, _is_cheaper(col("low"), cutoff_price))).alias(
                "dropped"
            ),
            *(feature.alias(name) for name, feature in features().items()),
        )
        .where("on_offer")
    )


def features() -> dict[str, Column]:
    """Return relative price level and volatility features, aggregated over a product's hourly rows up to a cutoff."""
    age, price, previous, cutoff_price = map(
        col, ("age", "price", "previous", "last_price")
    )
    is_past = age >= 0
    n_hours = count_if(is_past)
    is_change = price != previous
    is_drop = _is_cheaper(price, previous)
    # Bound the log ratio with tanh so that outliers from mistyped prices cannot dominate the fit.
    premium = when(is_past, tanh(5 * F.log(cutoff_price / price)))

    def sqrt_frequency(condition: Column) -> Column:
        return sqrt(count_if(is_past & condition) / n_hours)

    def log_hours_if_never(condition: Column) -> Column:
        return when(count_if(is_past & condition) == 0, F.log(n_hours)).otherwise(0.0)

    return {
        "above_mean": deterministic_sum(premium) / n_hours,
        "above_low": F.max(premium),
        "below_high": -F.min(premium),
        "was_cheaper": sqrt_frequency(_is_cheaper(col("low"), cutoff_price)),
        "falls": sqrt_frequency(is_drop),
        "moves": sqrt_frequency(is_change),
        "nudges": sqrt_frequency(is_change & (F.abs(price / previous - 1) < _NUDGE)),
        "never_fell": log_hours_if_never(is_drop),
        "never_moved": log_hours_if_never(is_change),
        "hours_seen": F.log(n_hours),
        "hours_idle": log1p(F.min(when(is_past, age))),
    }


def fit(train_df: DataFrame) -> dict[str, float]:
    """Fit the model and return its coefficients. If either class is missing, return only a base-rate intercept."""
    n_positive, n_negative = collect_scalar(
        train_df, struct(count_if("dropped"), count_if(~col("dropped")))
    )
    if not (n_positive and n_negative):
        return {INTERCEPT: math.log((n_positive + 1) / (n_negative + 1))}
    feature_names = list(features())
    assembled = VectorAssembler(
        inputCols=feature_names, outputCol="features"
    ).transform(train_df)
    # Newton's method needs about five passes over the examples, whereas gradient methods need dozens.
    estimator = GeneralizedLinearRegression(family="binomial", regParam=0.002, tol=1e-3)
    model = estimator.fit(assembled.withColumn("label", col("dropped").cast("double")))
    coefficients = zip(
        [INTERCEPT, *feature_names], [model.intercept, *model.coefficients]
    )
    return {
        name: round(float(value), _COEFFICIENT_DIGITS) for name, value in coefficients
    }


def drop_chance(coefficients: Mapping[str, float]) -> Column:
    """Return the predicted drop probability for a row from `build_examples`."""
    terms = (
        col(name) * value for name, value in coefficients.items() if name != INTERCEPT
    )
    # Round because the JVM's `exp` may differ in its last digit between calls.
    return F.round(
        1 / (1 + exp(-sum(terms, lit(coefficients[INTERCEPT])))), _SCORE_DIGITS
    )


def compute_roc_auc(scored: DataFrame) -> float | None:
    """Approximate the ROC AUC from a histogram of the scores. Return None if either class is missing."""
    histogram = scored.groupBy(floor(col("drop_chance") * _SCORE_BINS)).agg(
        count_if("dropped"), count_if(~col("dropped"))
    )
    u_statistic = n_positive = n_negative = 0
    for _, bin_positives, bin_negatives in sorted(histogram.collect()):
        u_statistic += bin_positives * (n_negative + bin_negatives / 2)
        n_positive = n_positive + bin_positives
        n_negative = n_negative + bin_negatives
    return (
        u_statistic / (n_positive * n_negative) if n_positive and n_negative else None
    )


def _is_cheaper(price: Column, baseline: Column) -> Column:
    return price * 100.0 <= baseline * float(DROP_THRESHOLD_PCT)
