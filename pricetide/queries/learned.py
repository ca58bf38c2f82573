"""Queries that fit machine learning models on the price observations and apply them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetide.learning import (
    categories,
    drop_chance,
    fair_price,
    price_bands,
    segments,
)
from pricetide.queries import create_store
from pricetide.sources.files import read_input


def learn_category_from_title(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the category of unlabelled and held-out listings from their titles."""
    return categories.learn_category_from_title(
        create_store(spark), read_input(spark, folder, "price_observations")
    )


def learn_fair_price(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the price of held-out listings from their descriptions."""
    return fair_price.learn_fair_price(
        create_store(spark), read_input(spark, folder, "price_observations")
    )


def learn_drop_chance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's probability, as of a day ago, of a 5% price drop within a day, and the actual outcome."""
    return drop_chance.learn_drop_chance(
        create_store(spark), read_input(spark, folder, "price_observations")
    )


def learn_keyword_price_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each keyword's hourly price movement over the last day with its learned normal range."""
    return price_bands.learn_keyword_price_bands(
        read_input(spark, folder, "price_observations")
    )


def price_behaviour_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each product to one of five price behaviour segments."""
    return segments.price_behaviour_segments(
        create_store(spark), read_input(spark, folder, "price_observations")
    )
