"""Analytical queries over the stored history tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetide.analytics import (
    bargains,
    keywords,
    market,
    quality,
    series,
    sketches,
    timing,
)
from pricetide.queries import create_store
from pricetide.sources.files import read_input


def product_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's title, link and keyword history, flagging the current version."""
    return series.product_descriptions(read_input(spark, folder, "price_observations"))


def price_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the intervals during which a product's price was constant."""
    return series.price_spells(read_input(spark, folder, "offer_history"))


def time_weighted_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's time-weighted average price and the share of time spent at its peak price."""
    return series.time_weighted_prices(read_input(spark, folder, "offer_history"))


def daily_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's daily open, high, low and close (OHLC) prices in Seoul time."""
    return series.daily_price_bars(read_input(spark, folder, "offer_history"))


def hourly_price_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each product's prices to an hourly series, filling gaps of up to one day."""
    return series.hourly_price_grid(read_input(spark, folder, "price_observations"))


def staged_price_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each staged offer with the latest warehouse price as of the offer's timestamp."""
    staged = read_input(spark, folder, "staged_offers")
    return series.staged_price_moves(staged, read_input(spark, folder, "offer_history"))


def price_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rate of change of each product's price."""
    return series.price_trends(read_input(spark, folder, "price_observations"))


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find prices that differ from the product's median by a factor of three or more."""
    return series.price_outliers(read_input(spark, folder, "offer_history"))


def buy_signal_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Find every historical timestamp at which a product met the buy rule."""
    return bargains.buy_signal_backfill(read_input(spark, folder, "price_observations"))


def buy_signal_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest each historical signal to check whether waiting a day would have been cheaper."""
    return bargains.buy_signal_outcomes(read_input(spark, folder, "price_observations"))


def price_drop_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the intervals during which a product's price was at least 20% below its running maximum."""
    return bargains.price_drop_episodes(read_input(spark, folder, "offer_history"))


def cheapest_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the hours of the day (Seoul time) by how often each keyword's products cost less than usual."""
    return timing.cheapest_hours(read_input(spark, folder, "price_observations"))


def top_drops_per_keyword(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten largest current price drops per keyword."""
    return bargains.top_drops_per_keyword(read_input(spark, folder, "offer_history"))


def anomaly_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each keyword price anomaly to price changes or a shift in product mix."""
    return market.anomaly_drivers(read_input(spark, folder, "price_observations"))


def matched_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an hourly like-for-like price index per keyword."""
    return market.matched_price_index(read_input(spark, folder, "price_observations"))


def seasonal_price_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily price levels per seasonal group, relative to the first observed prices."""
    return market.seasonal_price_levels(read_input(spark, folder, "price_observations"))


def category_price_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up current prices and price drops at every level of the category hierarchy."""
    return market.category_price_rollup(read_input(spark, folder, "price_observations"))


def mall_price_position(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each mall's prices with those of its competitors."""
    return market.mall_price_position(read_input(spark, folder, "price_observations"))


def search_rank_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Track product entries, exits and rank changes in the search results between consecutive polls."""
    return keywords.search_rank_moves(read_input(spark, folder, "search_responses"))


def keyword_result_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Measure day-over-day churn in each keyword's product set."""
    return keywords.keyword_result_churn(
        read_input(spark, folder, "price_observations")
    )


def keyword_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Find keyword pairs whose results have products in common."""
    return keywords.keyword_overlap(read_input(spark, folder, "price_observations"))


def keyword_families(spark: SparkSession, folder: str) -> DataFrame:
    """Group keywords that are connected by shared products."""
    return keywords.keyword_families(read_input(spark, folder, "price_observations"))


def poll_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the hours missing from each keyword's history."""
    return quality.poll_gaps(read_input(spark, folder, "price_observations"))


def history_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile products and prices between the two collectors for each hour."""
    warehouse = read_input(spark, folder, "offer_history")
    return quality.history_reconciliation(
        warehouse, read_input(spark, folder, "price_observations")
    )


def observation_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Count the observations that fail each of eight data quality checks."""
    return quality.observation_checks(read_input(spark, folder, "price_observations"))


def watch_list_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report, for each keyword of a polled watch list, whether its two settings agree and its searches succeeded."""
    watch_lists = read_input(spark, folder, "watch_lists")
    return quality.watch_list_coverage(
        watch_lists, read_input(spark, folder, "search_responses")
    )


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily price quantiles per keyword."""
    return sketches.approx_price_quantiles(
        read_input(spark, folder, "price_observations")
    )


def approx_frequent_title_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Find tokens that appear in at least 1% of titles, with approximate counts."""
    return sketches.approx_frequent_title_tokens(
        read_input(spark, folder, "price_observations")
    )


def approx_distinct_products(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and cumulative distinct product counts per keyword type from stored daily sketches."""
    daily_sketches = sketches.product_sketches(
        read_input(spark, folder, "price_observations")
    )
    write_result = (
        create_store(spark)
        .ensure_table(sketches.PRODUCT_SKETCHES)
        .append(daily_sketches)
    )
    return sketches.approx_distinct_products(write_result.rows)
