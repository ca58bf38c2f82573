"""Queries that match listings by title similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetide.analytics import rivalry
from pricetide.operators import listings, titles
from pricetide.plans.mart import publish_deduped_mart, publish_mart
from pricetide.queries import create_store
from pricetide.sources.files import read_input


def title_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Compute TF-IDF token weights for each observed product's current title."""
    return titles.compute_title_tfidf(
        _read_current_titles(spark, folder)
    ).withColumnRenamed("listing", "product_id")


def similar_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Find all pairs of observed products with near-duplicate titles."""
    return listings.find_similar_titles(_read_current_titles(spark, folder))


def approx_similar_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Find near-duplicate title pairs by hashing, at a fixed cost per title. A few pairs may be missed."""
    return listings.find_similar_titles_approx(_read_current_titles(spark, folder))


def title_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each observed product to a cluster of near-duplicate titles."""
    return listings.cluster_titles(
        _read_current_titles(spark, folder)
    ).withColumnRenamed("listing", "product_id")


def cheaper_twin_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Find current offers that have a cheaper duplicate listing."""
    return listings.find_cheaper_duplicate_listings(
        read_input(spark, folder, "price_observations")
    )


def price_cut_followers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each price cut, whether it came first, and how many malls selling the same item followed within a day."""
    clusters = listings.cluster_titles(_read_current_titles(spark, folder))
    return rivalry.count_price_cut_followers(
        read_input(spark, folder, "price_observations"), clusters
    )


def match_new_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Match each newly staged product to the most similar warehouse listing."""
    staged_offers = read_input(spark, folder, "staged_offers")
    return listings.match_new_listings(
        staged_offers, read_input(spark, folder, "offer_history")
    )


def dedupe_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the mart, keeping the cheapest listing in each title cluster."""
    store = create_store(spark)
    return publish_deduped_mart(
        store, publish_mart(store, read_input(spark, folder, "offer_history"))
    )


def _read_current_titles(spark: SparkSession, folder: str) -> DataFrame:
    return titles.get_current_titles(read_input(spark, folder, "price_observations"))
