"""Streaming queries that each run until all available input has been processed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from pricetide import schemas
from pricetide.plans import layouts
from pricetide.plans.models import HOURLY, KeywordModels
from pricetide.queries import create_store
from pricetide.scaling.checkpoints import new_scratch_path
from pricetide.scaling.picks import first_per_key
from pricetide.sources.files import input_path, read_input, stream_input, stream_table
from pricetide.streaming import loads, products, windows


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest search responses, keeping the observation from the latest response for each product and hour."""
    store = create_store(spark)
    watch_lists = read_input(spark, folder, "watch_lists")
    loads.stream_ingest(
        store, stream_input(spark, folder, "search_responses"), watch_lists
    ).awaitTermination()
    return (
        store.ensure_table(layouts.OBSERVATIONS).read().drop("run_id", "warehouse_id")
    )


def stream_insert_ignore(spark: SparkSession, folder: str) -> DataFrame:
    """Insert incoming observations with new ids and return the inserted rows."""
    store = create_store(
        spark, arrived_observations=input_path(folder, "price_observations")
    )
    loads.stream_insert_ignore(
        store, stream_input(spark, folder, "observation_batches")
    ).awaitTermination()
    return store.ensure_table(loads.ARRIVED_OBSERVATIONS).read(with_seed=False)


def stream_warehouse_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the staged offers to the warehouse and return the new rows with their ids and load timestamps."""
    store = create_store(spark, warehouse=input_path(folder, "offer_history"))
    loads.stream_warehouse_append(
        store, stream_input(spark, folder, "staged_offers")
    ).awaitTermination()
    return (
        store.ensure_table(layouts.WAREHOUSE)
        .read(with_seed=False)
        .select(*schemas.WAREHOUSE_OFFER.names)
    )


def stream_closed_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate hourly keyword prices from on-time rows and count the late rows."""
    store = create_store(spark)
    for query in windows.stream_closed_hours(
        store, stream_input(spark, folder, "offer_history")
    ):
        query.awaitTermination()
    return store.ensure_table(windows.CLOSED_HOURS).read()


def stream_keyword_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly keyword summaries with anomaly flags."""
    store = create_store(spark)
    windows.stream_keyword_anomalies(
        store, stream_input(spark, folder, "price_observations")
    ).awaitTermination()
    return KeywordModels(store, HOURLY).anomalies.read()


def stream_final_anomalies(
    spark: SparkSession,
    folder: str,
    allowed_lateness: timedelta = windows.ALLOWED_LATENESS,
) -> DataFrame:
    """Stream the history, then the delayed batches, and return hourly keyword anomaly flags with late row counts.

    Flags are final once `allowed_lateness` (two hours by default) has passed.
    """
    store = create_store(spark)
    landing_path = new_scratch_path(spark, "landing")
    history = read_input(spark, folder, "price_observations")
    arrivals = first_per_key(
        read_input(spark, folder, "observation_batches"), ["id"], ["arrival_id"]
    )
    for batch_df in (history, arrivals.join(history.select("id"), "id", "left_anti")):
        batch_df.select(*windows.LATE_OBSERVATIONS.schema.names).write.parquet(
            landing_path, mode="append"
        )
        stream = stream_table(spark, landing_path, schemas.OBSERVATION)
        windows.stream_keyword_anomalies(
            store, stream, allowed_lateness
        ).awaitTermination()
    return windows.read_flags_with_late_counts(store)


def stream_poll_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count poll attempts and failures per watch list in three-hour windows that slide hourly."""
    store = create_store(spark)
    windows.stream_poll_health(
        store, stream_input(spark, folder, "search_responses")
    ).awaitTermination()
    return store.ensure_table(windows.POLL_HEALTH).read()


def stream_price_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Update the price mart incrementally from streamed warehouse rows and return the final table."""
    store = create_store(spark)
    products.stream_price_mart(
        store, stream_input(spark, folder, "offer_history")
    ).awaitTermination()
    return store.ensure_table(layouts.MART).read()


def stream_buy_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the buy signals after the final micro-batch of observations."""
    store = create_store(spark)
    products.stream_buy_signals(
        store, stream_input(spark, folder, "price_observations")
    ).awaitTermination()
    return store.ensure_table(layouts.SIGNALS).read()


def stream_drop_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return one alert for each time a product's price falls to at least 20% below its peak."""
    store = create_store(spark)
    products.stream_drop_alerts(
        store, stream_input(spark, folder, "offer_history")
    ).awaitTermination()
    return store.ensure_table(products.DROP_OUTBOX).read()


def stream_listing_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return one session for each continuous period in which a product appears in a keyword's search results."""
    store = create_store(spark)
    products.stream_listing_sessions(
        store, stream_input(spark, folder, "price_observations")
    ).awaitTermination()
    return store.ensure_table(products.SESSIONS).read()
