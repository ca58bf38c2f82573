"""Queries that poll watch lists and ingest search responses into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from pricetide import schemas
from pricetide.operators import catalog, responses
from pricetide.plans import ingest, intake, layouts, ledger, polling, warehouse
from pricetide.queries import create_store
from pricetide.scaling.series import Series, WindowAggregate
from pricetide.sources.files import read_input
from pricetide.sources.search import ReplaySearchService, SearchService


def keywords_from_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each watch list's keywords and their types in polling order, parsed from `groups_json`."""
    return polling.read_catalog(
        create_store(spark), read_input(spark, folder, "watch_lists"), "groups_json"
    )


def keywords_from_map(spark: SparkSession, folder: str) -> DataFrame:
    """Return each watch list's keywords and their types in polling order, parsed from `map_json`."""
    return polling.read_catalog(
        create_store(spark), read_input(spark, folder, "watch_lists"), "map_json"
    )


def classify_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each observation's stored keyword type with its current type in the watch lists."""
    keywords = catalog.keywords_from_groups(read_input(spark, folder, "watch_lists"))
    return catalog.compare_keyword_types(
        read_input(spark, folder, "price_observations"), keywords
    )


def search_with_retries(
    spark: SparkSession, folder: str, service: SearchService | None = None
) -> DataFrame:
    """Return each recorded request's outcome after up to three attempts, replaying recorded responses by default."""
    recorded = read_input(spark, folder, "search_responses")
    requests = recorded.groupBy("run_id", "keyword").agg(
        F.min("list_id").alias("list_id"), F.min("run_at").alias("run_at")
    )
    requests = (
        Series.pinned(requests, ["run_id"], ["keyword"])
        .totals(keyword_pos=WindowAggregate(F.sum, lit(1)))
        .rows
    )
    service = service or ReplaySearchService(recorded)
    return polling.search_with_retries(
        create_store(spark), requests, service, "replay", retry_pause=0
    )


def poll_watch_lists(
    spark: SparkSession, folder: str, service: SearchService | None = None
) -> DataFrame:
    """Poll each keyword in every recorded run's watch list once and return the outcome of each request."""
    recorded = read_input(spark, folder, "search_responses")
    watch_lists = read_input(spark, folder, "watch_lists")
    runs = recorded.groupBy("run_id", "list_id").agg(
        *(F.min(name).alias(name) for name in ("run_at", "fetched_at"))
    )
    service = service or ReplaySearchService(
        recorded.where("attempt = 1"), ("run_id", "list_id", "keyword", "attempt")
    )
    return polling.poll_and_load(
        create_store(spark), watch_lists, runs, service, "replay"
    )


def response_items(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the raw items from all valid responses."""
    return responses.response_items(read_input(spark, folder, "search_responses"))


def top_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest page of search results for each keyword."""
    return responses.top_items(read_input(spark, folder, "search_responses"))


def quarantine_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the items and responses that fail validation, with their rejection reasons."""
    store = create_store(spark)
    intake.validate_items(store, read_input(spark, folder, "search_responses"))
    return store.ensure_table(layouts.QUARANTINE).read().select(*schemas.REJECT.names)


def staging_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all runs and return the staging table: the valid items from each watch list's latest run that had any."""
    store = create_store(spark)
    raw_responses = read_input(spark, folder, "search_responses")
    watch_lists = read_input(spark, folder, "watch_lists")
    warehouse.load_staging(
        store, warehouse.offers_of(store, raw_responses, watch_lists)
    )
    return store.ensure_table(layouts.STAGING).read().drop("run_id")


def ingest_utc_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert one observation per product and UTC hour, keeping the latest run's row and rejecting invalid runs."""
    return _run_ingest(spark, folder, ingest.UTC_HOURLY)


def ingest_seoul_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert one observation per product and Seoul hour, keeping the latest run's row and rejecting invalid runs."""
    return _run_ingest(spark, folder, ingest.SEOUL_HOURLY)


def ingest_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the first observation per product and run start minute."""
    return _run_ingest(spark, folder, ingest.BY_MINUTE)


def ingest_by_response_time(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the first observation per product and hour, using the timestamp reported by the search service."""
    return _run_ingest(spark, folder, ingest.BY_RESPONSE_TIME)


def refused_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the runs an hourly load rejects, with the duplicate IDs and failed keywords that caused the rejection."""
    store = create_store(spark)
    raw_responses = read_input(spark, folder, "search_responses")
    watch_lists = read_input(spark, folder, "watch_lists")
    ingest.ingest(store, raw_responses, watch_lists, ingest.UTC_HOURLY)
    return store.ensure_table(layouts.REJECTED_RUNS).read().drop("collector")


def shared_store_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Run all five collectors against one store and count items by load outcome for each collector and run."""
    store = create_store(spark)
    raw_responses = read_input(spark, folder, "search_responses")
    watch_lists = read_input(spark, folder, "watch_lists")
    ledger.run_all_collectors(store, raw_responses, watch_lists)
    return ledger.reconcile_item_counts(store, raw_responses)


def _run_ingest(
    spark: SparkSession, folder: str, profile: ingest.IngestProfile
) -> DataFrame:
    store = create_store(spark)
    raw_responses = read_input(spark, folder, "search_responses")
    watch_lists = read_input(spark, folder, "watch_lists")
    ingest.ingest(store, raw_responses, watch_lists, profile)
    return store.ensure_table(profile.table).read().select(*schemas.OBSERVATION.names)
