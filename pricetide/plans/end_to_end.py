"""Scheduled end-to-end jobs, from landed responses to output tables.

Stages run sequentially, and any failure aborts the job. Every stage is idempotent, so an
interrupted job can be rerun with the same run timestamp.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pricetide import schemas
from pricetide.plans import layouts
from pricetide.plans.alerts import (
    DIGEST_ALERTS,
    DISCOUNT_ALERTS,
    PRICE_DROP_ALERTS,
    enqueue_alerts,
    enqueue_all_alerts,
)
from pricetide.plans.ingest import (
    BY_MINUTE,
    BY_RESPONSE_TIME,
    SEOUL_HOURLY,
    UTC_HOURLY,
    ingest,
)
from pricetide.plans.mart import update_mart
from pricetide.plans.models import KeywordModels, load_and_summarise
from pricetide.plans.polling import read_landed_responses
from pricetide.plans.signals import update_signals
from pricetide.plans.warehouse import load_runs
from pricetide.sources.files import scan_table
from pricetide.sources.tables import TableSpec, Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobPaths:
    """Input and output paths for a job.

    If `responses` is unset, the job reads the responses that polling landed in the store for the same run timestamp.
    `history` points to Parquet files that seed the job's history table; only the first run needs it.
    """

    store: str
    watch_lists: str
    responses: str | None = None
    history: str | None = None


def responses_to_drop_alerts(
    spark: SparkSession, locations: JobPaths, run_at: datetime
) -> DataFrame:
    """Update staging, the warehouse, the mart and the outbox. Return this run's price-drop alerts."""
    store, responses, watch_lists = _open(spark, locations, layouts.WAREHOUSE, run_at)
    load_runs(store, responses, watch_lists, run_at, stage=True)
    update_mart(store)
    return enqueue_alerts(store, PRICE_DROP_ALERTS, run_at)


def responses_to_buy_signals(
    spark: SparkSession, locations: JobPaths, run_at: datetime
) -> DataFrame:
    """Ingest by UTC hour, update buy signals, and enqueue digest and discount alerts. Return the signals."""
    store, responses, watch_lists = _open(spark, locations, UTC_HOURLY.table, run_at)
    ingest(store, responses, watch_lists, UTC_HOURLY)
    signals = update_signals(store, store.ensure_table(UTC_HOURLY.table))
    enqueue_all_alerts(store, run_at, [DIGEST_ALERTS, DISCOUNT_ALERTS])
    return signals


def responses_to_anomalies(
    spark: SparkSession, locations: JobPaths, run_at: datetime
) -> DataFrame:
    """Ingest by Seoul hour, then update and test both keyword models. Return the anomaly table."""
    store, responses, watch_lists = _open(spark, locations, SEOUL_HOURLY.table, run_at)
    ingest(store, responses, watch_lists, SEOUL_HOURLY)
    models = KeywordModels(store)
    models.update(store.ensure_table(SEOUL_HOURLY.table))
    return models.anomalies.read()


def responses_to_two_hourly_models(
    spark: SparkSession, locations: JobPaths, run_at: datetime
) -> DataFrame:
    """Ingest by the search service's timestamp and update the summaries. Return the two-hourly anomaly table."""
    return load_and_summarise(*_open(spark, locations, BY_RESPONSE_TIME.table, run_at))


def responses_to_minute_history(
    spark: SparkSession, locations: JobPaths, run_at: datetime
) -> DataFrame:
    """Ingest by run start minute, for sub-hourly polling. Return the observation table."""
    store, responses, watch_lists = _open(spark, locations, BY_MINUTE.table, run_at)
    ingest(store, responses, watch_lists, BY_MINUTE)
    return store.ensure_table(BY_MINUTE.table).read()


def _open(
    spark: SparkSession, locations: JobPaths, history: TableSpec, run_at: datetime
) -> tuple[Store, DataFrame, DataFrame]:
    log.info("run of %s into %s", run_at, locations.store)
    store = Store(spark, locations.store, **{history.name: locations.history})
    if locations.responses:
        responses = scan_table(spark, locations.responses, schemas.SEARCH_RESPONSE)
    else:
        responses = read_landed_responses(store, run_at)
    return (
        store,
        responses,
        scan_table(spark, locations.watch_lists, schemas.WATCH_LIST),
    )
