"""Backtests of price drops and buy signals, used to evaluate and tune the alert rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from pricetide.analytics.series import group_into_runs, warehouse_series
from pricetide.functions.prices import DROP_RATIO, has_dropped, percent_of, price_change
from pricetide.operators.filters import (
    SERIES_ORDER,
    filter_not_null,
    filter_valid_prices,
)
from pricetide.operators.signals import (
    DEFAULT_RULE,
    BuyRule,
    filter_valid_changes,
    rolling_mean_price,
    build_price_series,
    select_price_points,
)
from pricetide.scaling.checkpoints import pin
from pricetide.scaling.joins import prepare_lookup, matching
from pricetide.scaling.medians import grouped_median
from pricetide.scaling.periods import add_window_totals
from pricetide.scaling.series import WindowAggregate


def buy_signal_backfill(
    observations: DataFrame, rule: BuyRule = DEFAULT_RULE
) -> DataFrame:
    """Return every historical observation that satisfied the buy rule, evaluated without lookahead."""
    price = col("lprice")
    rolling_stats = filter_valid_changes(build_price_series(observations)).neighbours(
        before=rule.n_points - 1,
        moving_average=lambda window: rolling_mean_price(rule.n_points, window),
        recent_low=lambda window: F.min(price).over(
            window.rowsBetween(1 - rule.n_points, 0)
        ),
    )
    points = pin(rolling_stats.rows.drop("prev_lprice"))
    # Pre-filtering on the last few prices eliminates most rows, so only the rest need the full-period window.
    candidates = points.where(
        (price < col("moving_average")) & (price <= col("recent_low") * rule.near_min)
    )
    window_stats = add_window_totals(
        select_price_points(points),
        candidates.drop("recent_low").withColumnRenamed("lprice", "last_price"),
        "product_id",
        rule.period,
        n_points=WindowAggregate(F.sum, lit(1)),
        first=WindowAggregate(F.min, struct(*SERIES_ORDER, "lprice")),
        min_price=WindowAggregate(F.min, col("lprice")),
    )
    with_changes = window_stats.withColumns(
        price_change(col("first.lprice"), col("last_price"))
    )
    return with_changes.where(rule.holds()).select(
        "id",
        "product_id",
        "dt",
        "n_points",
        col("first.lprice").alias("first_price"),
        "last_price",
        "min_price",
        col("moving_average").alias(f"ma{rule.n_points}"),
        "price_diff_pct",
    )


def buy_signal_outcomes(
    observations: DataFrame, rule: BuyRule = DEFAULT_RULE
) -> DataFrame:
    """Label each historical signal with a positive price by whether the price fell within the next `rule.period`."""
    backfilled = buy_signal_backfill(observations, rule).select(
        "id", "product_id", "dt", "last_price"
    )
    signals = pin(backfilled.where(col("last_price") > 0))
    products = prepare_lookup(signals.select("product_id").distinct())
    forward_stats = add_window_totals(
        pin(
            matching(
                select_price_points(filter_valid_prices(observations)),
                products,
                "product_id",
            )
        ),
        signals,
        "product_id",
        rule.period,
        ahead=True,
        n_later=WindowAggregate(F.sum, lit(1)),
        min_later=WindowAggregate(F.min, col("lprice")),
        end=WindowAggregate(F.max, struct(*SERIES_ORDER, "lprice")),
    )
    outcome = (
        when(col("min_later").isNull(), "unseen")
        .when(col("min_later") < col("last_price"), "cheaper_later")
        .otherwise("good_buy")
    )
    labeled = forward_stats.withColumns(
        {"end_price": col("end.lprice"), "outcome": outcome}
    )
    return labeled.fillna(0, ["n_later"]).drop("end")


def price_drop_episodes(warehouse: DataFrame, ratio: float = DROP_RATIO) -> DataFrame:
    """Return the intervals in which a product's price was at or below `ratio` times its running maximum."""
    peak = col("peak")
    series = warehouse_series(filter_valid_prices(warehouse, "productid")).totals(
        peak=WindowAggregate(F.max, col("lprice"))
    )
    # A dropped price never raises the running maximum, so the next row can be tested against this row's peak.
    ends_episode = ~coalesce(has_dropped(col("next.lprice"), peak, ratio), lit(False))
    return group_into_runs(
        series.where(has_dropped(col("lprice"), peak, ratio)),
        ends_episode,
        "episode_no",
    ).agg(
        F.min("dt").alias("started_at"),
        F.max(when(ends_episode, col("next.dt"))).alias("ended_at"),
        F.max(peak).alias("peak_price"),
        F.min("lprice").alias("low_price"),
        count("*").alias("n_rows"),
    )


def top_drops_per_keyword(
    warehouse: DataFrame, n: int = 10, ratio: float = DROP_RATIO
) -> DataFrame:
    """Return the `n` largest current percentage price drops per keyword.

    `below_usual` compares the price with its median to distinguish real drops from the end of a brief spike.
    """
    valid_prices = filter_valid_prices(warehouse, "productid")
    latest = max_by(
        struct("keyword", col("lprice").alias("last_price")), struct(*SERIES_ORDER)
    )
    products = valid_prices.groupBy("productid").agg(
        latest.alias("last"), F.max("lprice").alias("max_price")
    )
    price = col("last_price")
    peak = col("max_price")
    drops = filter_not_null(
        products.select("productid", "last.*", peak), "keyword"
    ).where(has_dropped(price, peak, ratio))
    rank = row_number().over(
        Window.partitionBy("keyword").orderBy(desc("drop_pct"), "productid")
    )
    ranked = drops.withColumn("drop_pct", percent_of(peak - price, peak)).withColumn(
        "drop_rank", rank
    )
    top_drops = prepare_lookup(ranked.where(col("drop_rank") <= n))
    medians = grouped_median(
        matching(valid_prices, top_drops, "productid"),
        ["productid"],
        "lprice",
        "median_price",
    )
    return medians.join(top_drops, "productid").select(
        "keyword",
        "drop_rank",
        "productid",
        price,
        peak,
        "median_price",
        "drop_pct",
        has_dropped(price, col("median_price"), ratio).alias("below_usual"),
    )
