"""Price levels across products: by keyword, season, category and mall."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    explode,
    first,
    grouping_id,
    lag,
    lit,
    log,
    max_by,
    min_by,
    struct,
    when,
)

from pricetide.analytics.series import first_price, hourly_prices
from pricetide.functions.prices import DROP_RATIO, has_dropped
from pricetide.functions.times import (
    HOUR,
    MARKET_ZONE,
    SECOND,
    local_date,
    truncate_time,
)
from pricetide.operators.anomalies import flag_anomalies, keyword_summary
from pricetide.operators.filters import (
    SERIES_ORDER,
    filter_not_null,
    filter_valid_prices,
)
from pricetide.scaling.checkpoints import pin
from pricetide.scaling.joins import prepare_stored_lookup, prepare_lookup
from pricetide.scaling.medians import FREQUENCY_COLUMN, grouped_median

CATEGORY_COLUMNS = ["category1", "category2", "category3", "category4"]


def anomaly_drivers(observations: DataFrame) -> DataFrame:
    """For each keyword anomaly, count the products that entered, left or changed price, and find the largest change."""
    anomalies = flag_anomalies(pin(keyword_summary(observations)))
    flagged = pin(
        anomalies.where(col("anomal") == 1).select("dt", "keyword", "diff_pct")
    )
    dt = col("dt")
    snapshot_keys = flagged.select(
        "keyword",
        dt.alias("flagged_at"),
        explode(array(dt, dt - HOUR)).alias("snapshot"),
    )
    snapshots = filter_not_null(observations, "product_id", "lprice").withColumn(
        "snapshot", truncate_time(dt, SECOND)
    )
    is_current = col("snapshot") == col("flagged_at")
    prices = (
        snapshots.join(prepare_stored_lookup(snapshot_keys), ["keyword", "snapshot"])
        .groupBy(col("flagged_at"), "keyword", "product_id")
        .agg(
            max_by("lprice", when(is_current, struct(*SERIES_ORDER))).alias("new"),
            max_by("lprice", when(~is_current, struct(*SERIES_ORDER))).alias("old"),
        )
    )
    change = col("new") - col("old")
    count_conditions = {
        "n_entered": col("old").isNull(),
        "n_left": col("new").isNull(),
        "n_repriced": change != 0,
        "n_same": change == 0,
    }
    change_sort_key = when(change != 0, struct(-F.abs(change), "product_id"))
    drivers = prices.groupBy(col("flagged_at").alias("dt"), "keyword").agg(
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
        min_by("product_id", change_sort_key).alias("top_product_id"),
        min_by(change, change_sort_key).alias("top_change"),
    )
    return flagged.join(drivers, ["dt", "keyword"], "left").fillna(
        0, list(count_conditions)
    )


def matched_price_index(observations: DataFrame) -> DataFrame:
    """Compute a chained price index (base 100) per keyword, using only products present in two consecutive hours."""
    hourly = hourly_prices(
        filter_valid_prices(observations, "keyword", "product_id"),
        "keyword",
        "product_id",
    )
    window = Window.partitionBy("keyword", "product_id").orderBy("hour_start")
    is_matched = lag("hour_start").over(window) == col("hour_start") - HOUR
    log_changes = hourly.withColumn(
        "move", when(is_matched, log(col("lprice") / lag("lprice").over(window)))
    )
    mean_changes = log_changes.groupBy("keyword", "hour_start").agg(
        count("move").alias("n_matched"), coalesce(avg("move"), lit(0.0)).alias("step")
    )
    log_index = F.sum("step").over(Window.partitionBy("keyword").orderBy("hour_start"))
    return mean_changes.withColumns(
        {"hourly_ratio": exp("step"), "price_index": 100 * exp(log_index)}
    ).drop("step")


def seasonal_price_levels(
    observations: DataFrame, time_zone: str = MARKET_ZONE
) -> DataFrame:
    """Compare products' closing prices with their first observed prices, per keyword type and local day."""
    daily = (
        filter_valid_prices(observations, "product_id")
        .groupBy("product_id", local_date(col("dt"), time_zone).alias("day"))
        .agg(
            first_price().alias("open_price"),
            max_by(struct("lprice", "keyword_type"), struct(*SERIES_ORDER)).alias(
                "close"
            ),
        )
    )
    base_price = first("open_price").over(
        Window.partitionBy("product_id").orderBy("day")
    )
    ratios = daily.select(
        "close.keyword_type", "day", (col("close.lprice") / base_price).alias("ratio")
    )
    levels = grouped_median(
        ratios,
        ["keyword_type", "day"],
        "ratio",
        "median_ratio",
        n_cheaper=F.sum(when(col("ratio") < 1, col(FREQUENCY_COLUMN)).otherwise(0)),
        n_dearer=F.sum(when(col("ratio") > 1, col(FREQUENCY_COLUMN)).otherwise(0)),
    )
    return levels.select(
        "keyword_type",
        "day",
        col("n_rows").alias("n_products"),
        "n_cheaper",
        "n_dearer",
        "median_ratio",
    )


def category_price_rollup(
    observations: DataFrame, ratio: float = DROP_RATIO
) -> DataFrame:
    """Aggregate current prices and count the products that have dropped from their peak, at every category level."""
    category_path = [coalesce(name, lit("")).alias(name) for name in CATEGORY_COLUMNS]
    products = (
        filter_valid_prices(observations, "product_id")
        .groupBy("product_id")
        .agg(
            max_by(struct("lprice", *category_path), struct(*SERIES_ORDER)).alias(
                "last"
            ),
            F.max("lprice").alias("peak"),
        )
    )
    metrics = {
        "n_products": count("*"),
        "min_price": F.min("lprice"),
        "max_price": F.max("lprice"),
        "mean_price": avg("lprice"),
        "n_dropped": count_if(has_dropped(col("lprice"), col("peak"), ratio)),
    }
    depth = len(CATEGORY_COLUMNS) - bit_count(grouping_id())
    rollup = products.select("last.*", "peak").rollup(*CATEGORY_COLUMNS)
    aggregated = rollup.agg(
        depth.alias("depth"), *(metric.alias(name) for name, metric in metrics.items())
    )
    return aggregated.select("depth", *CATEGORY_COLUMNS, *metrics)


def mall_price_position(observations: DataFrame) -> DataFrame:
    """Compare each mall's prices with the median offer for the same keyword and hour."""
    market_keys = ["keyword", "hour"]
    offers = filter_valid_prices(observations, "keyword").withColumn(
        "hour", truncate_time(col("dt"), HOUR)
    )
    market_stats = grouped_median(
        offers, market_keys, "lprice", "median", lowest=F.min("lprice")
    )
    competing_offers = filter_not_null(offers, "mall_name").join(
        prepare_lookup(market_stats.where(col("n_rows") > 1).drop("n_rows")),
        market_keys,
    )
    ratio = col("lprice") / col("median")
    is_cheapest = col("lprice") == col("lowest")
    positions = pin(
        competing_offers.select(
            "mall_name", "keyword", ratio.alias("ratio"), is_cheapest.alias("wins")
        )
    )
    counts = positions.groupBy("mall_name").agg(
        count_distinct("keyword").alias("n_keywords"),
        count_if("wins").alias("n_cheapest"),
    )
    mall_stats = grouped_median(positions, ["mall_name"], "ratio", "median_ratio").join(
        counts, "mall_name"
    )
    return mall_stats.select(
        "mall_name", "n_rows", "n_keywords", "n_cheapest", "median_ratio"
    )
