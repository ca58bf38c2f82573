"""Learn prediction bands for each keyword's hourly mean price and flag anomalous hours."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    exp,
    greatest,
    lag,
    least,
    lit,
    percentile,
    when,
)

from pricetide.functions.times import DAY, HOUR, truncate_time, time_literal
from pricetide.operators.filters import filter_valid_prices
from pricetide.scaling.checkpoints import checkpoint_with_metrics

log = logging.getLogger(__name__)

COVERAGE = 0.9
MIN_TRAINING_HOURS = 24

# A larger half-width (in log price) would hide real price moves. Bands are capped at this value,
# unless capping would push the miss rate above `_MAX_MISS_RATIO` times the target miss rate.
_MAX_USEFUL_HALF_WIDTH = 0.098
_MAX_MISS_RATIO = 1.6

# Minimum half-width (in log price), so a keyword with a constant mean price still gets a band.
_MIN_HALF_WIDTH = 1e-4


def learn_keyword_price_bands(
    observations: DataFrame,
    coverage: float = COVERAGE,
    min_training_hours: int = MIN_TRAINING_HOURS,
) -> DataFrame:
    """Return a price band per keyword and hour of the last day, flagging mean prices outside it.

    The forecast is the keyword's mean price in its previous hour. The half-width is the `coverage` quantile of
    the absolute log errors before the last day. Bands slightly above the maximum useful width are capped.
    """
    hour = col("hour_start")
    mean_price = col("mean_price")
    hourly = (
        filter_valid_prices(observations, "keyword")
        .groupBy("keyword", truncate_time(col("dt"), HOUR).alias("hour_start"))
        .agg(avg("lprice").alias("mean_price"))
    )
    hourly, latest_hour = checkpoint_with_metrics(hourly, F.max(hour))
    is_training = hour <= time_literal(latest_hour) - DAY

    # After aggregation there is one row per keyword and hour, so the time range bounds the window partition size.
    keyword_window = Window.partitionBy("keyword")
    abs_log_error = when(is_training, F.abs(F.log(mean_price / col("expected"))))
    target_quantile, relaxed_quantile = (
        percentile(abs_log_error, max(1 - ratio * (1 - coverage), 0)).over(
            keyword_window
        )
        for ratio in (1, _MAX_MISS_RATIO)
    )
    half_width = greatest(
        least(
            target_quantile,
            when(relaxed_quantile <= _MAX_USEFUL_HALF_WIDTH, _MAX_USEFUL_HALF_WIDTH),
        ),
        lit(_MIN_HALF_WIDTH),
    )
    fitted = hourly.withColumn(
        "expected", lag(mean_price).over(keyword_window.orderBy(hour))
    ).withColumns(
        {
            "n_training": count_if(is_training).over(keyword_window),
            "spread": exp(half_width),
        }
    )
    bands = (
        fitted.where(~is_training & (col("n_training") >= min_training_hours))
        .withColumns(
            {
                "low": col("expected") / col("spread"),
                "high": col("expected") * col("spread"),
            }
        )
        .withColumn("flagged", ~mean_price.between(col("low"), col("high")))
        .drop("n_training", "spread")
    )
    bands, observed_coverage = checkpoint_with_metrics(
        bands, avg((~col("flagged")).cast("int"))
    )
    log.info("share of tested hours inside their band: %s", observed_coverage)
    return bands
