"""Read watch lists and poll the search service for their keywords."""

from __future__ import annotations

import logging
import time
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from pricetide import schemas
from pricetide.functions.times import time_literal
from pricetide.operators.catalog import CATALOG_READERS, unreadable_settings
from pricetide.operators.filters import filter_not_null
from pricetide.operators.normalize import union_batches
from pricetide.operators.responses import OK_STATUS, is_item, response_items
from pricetide.plans import layouts
from pricetide.plans.ingest import BY_MINUTE, ingest
from pricetide.plans.reports import make_load_id
from pricetide.plans.warehouse import highest_loaded_run
from pricetide.scaling.checkpoints import pin
from pricetide.scaling.joins import prepare_lookup, tiled_join
from pricetide.scaling.numbering import add_row_numbers
from pricetide.sources.search import (
    SEARCH_OPTIONS,
    SearchService,
    build_search_parameters,
)
from pricetide.sources.serials import HighWaterMark
from pricetide.sources.tables import Store
from pricetide.sources.writes import full_refresh

log = logging.getLogger(__name__)

# Maximum attempts per request, and the delay before failed requests are retried.
MAX_TRIES = 3
RETRY_DELAY_SECONDS = 2.0

_MAX_LOGGED_EXAMPLES = 3


def read_catalog(store: Store, watch_lists: DataFrame, setting: str) -> DataFrame:
    """Parse the catalog from `groups_json` or `map_json`, writing unparseable watch lists to a report table."""
    report = store.ensure_table(layouts.INVALID_SETTINGS)
    if n_invalid := full_refresh(
        report, unreadable_settings(watch_lists, setting)
    ).count():
        log.warning(
            "%d watch lists have no readable %s; see %s",
            n_invalid,
            setting,
            report.path,
        )
    return CATALOG_READERS[setting](watch_lists)


def poll(
    store: Store,
    catalog: DataFrame,
    service: SearchService,
    run_at: datetime,
    max_tries: int = MAX_TRIES,
    retry_pause: float = RETRY_DELAY_SECONDS,
) -> DataFrame:
    """Search the catalog's keywords in one run per watch list, numbering runs after all landed and loaded ones."""
    high_water_mark = HighWaterMark(store.ensure_table(layouts.LANDING), "run_id")
    if last_landed_run_id := high_water_mark.value() or 0:
        high_water_mark.record(last_landed_run_id)
    last_run_id = max(last_landed_run_id, highest_loaded_run(store) or 0)
    runs = add_row_numbers(
        catalog.select("list_id").distinct(), "run_id", ["list_id"], after=last_run_id
    )
    keywords = catalog.groupBy("list_id", "keyword").agg(
        F.min("keyword_pos").alias("keyword_pos")
    )
    requests = keywords.join(prepare_lookup(runs), "list_id").withColumn(
        "run_at", time_literal(run_at)
    )
    return search_with_retries(
        store, requests, service, make_load_id("poll", run_at), max_tries, retry_pause
    )


def read_landed_responses(store: Store, run_at: datetime) -> DataFrame:
    """Return all landed attempts of the `poll` at `run_at`. Raises `LookupError` if there was no such poll."""
    landing = store.ensure_table(layouts.LANDING)
    if not landing.holds(_attempt_load_id(make_load_id("poll", run_at), 1)):
        raise LookupError(f"no poll for {run_at} has landed in {landing.path}")
    return landing.read([run_at.date()]).where(col("run_at") == time_literal(run_at))


def search_with_retries(
    store: Store,
    requests: DataFrame,
    service: SearchService,
    poll_id: str,
    max_tries: int = MAX_TRIES,
    retry_pause: float = RETRY_DELAY_SECONDS,
) -> DataFrame:
    """Run `fetch_and_land_responses` and return each request's outcome and final response."""
    return fetch_and_land_responses(
        store, requests, service, poll_id, max_tries, retry_pause
    ).select(
        "run_id",
        "keyword",
        col("attempt").alias("tries"),
        when(_is_success(), "ok").otherwise("skipped").alias("outcome"),
        "response_id",
        "status",
        "fetched_at",
        "body",
    )


def fetch_and_land_responses(
    store: Store,
    requests: DataFrame,
    service: SearchService,
    poll_id: str,
    max_tries: int = MAX_TRIES,
    retry_pause: float = RETRY_DELAY_SECONDS,
    options: Mapping[str, str] = SEARCH_OPTIONS,
) -> DataFrame:
    """Send each request, retrying failures, and return its final landed attempt, including any `error`.

    Requests are sent in up to `max_tries` rounds, each retrying the previous round's failures, so the delay
    applies once per round rather than per failure. Each round is written to the landing table before it is read,
    so downstream steps never resend a request and a restart with the same `poll_id` skips completed rounds.
    """
    if max_tries < 1:
        raise ValueError("a request needs at least one try")
    landing = store.ensure_table(layouts.LANDING)
    parameters = build_search_parameters(col("keyword"), options)
    pending, successful_batches = requests, []
    for attempt in range(1, max_tries + 1):
        batch = pending.withColumns({"attempt": lit(attempt), "parameters": parameters})
        responses = landing.append(
            service(batch), _attempt_load_id(poll_id, attempt)
        ).rows
        successful_batches.append(responses.where(_is_success()))
        failed = responses.where(~_is_success())
        n_failed = failed.count()
        if not n_failed or attempt == max_tries:
            break
        pending = failed.select(*requests.columns)
        time.sleep(retry_pause)
    if n_failed:
        examples = [
            tuple(row)
            for row in failed.select("keyword", "status", "error").take(
                _MAX_LOGGED_EXAMPLES
            )
        ]
        log.warning(
            "%d keywords were skipped, such as %s; all are in %s",
            n_failed,
            examples,
            landing.path,
        )
    return union_batches(*successful_batches, failed)


def poll_and_load(
    store: Store,
    watch_lists: DataFrame,
    schedule: DataFrame,
    service: SearchService,
    poll_id: str,
) -> DataFrame:
    """Poll each scheduled list's keywords once, load the responses by minute, and return per-request metrics.

    `schedule` has one row per `run_id` and `list_id`, with its `run_at` and its start time in `fetched_at`.
    A request's `outcome` is "error", "failed_request", "bad_body" or "ok". Of its `n_items`, `n_bad` were
    quarantined and `n_stored` remained after deduplication by id. A rerun with the same `poll_id` sends no
    requests and adds no rows.
    """
    catalog = pin(read_catalog(store, watch_lists, "map_json"))
    schedule = pin(schedule)
    requests = tiled_join(
        schedule.select("run_id", "list_id", "run_at"), catalog, "list_id"
    )
    attempts = fetch_and_land_responses(
        store, requests.drop("keyword_type"), service, poll_id, max_tries=1
    )
    responses = filter_not_null(attempts, "response_id").select(
        *schemas.SEARCH_RESPONSE.names
    )
    ingest(store, responses, watch_lists, BY_MINUTE, all_tries=schedule)

    quarantine, target = map(store.ensure_table, (layouts.QUARANTINE, BY_MINUTE.table))
    rejects = quarantine.read(quarantine.days_of(attempts)).where(
        col("collector") == BY_MINUTE.intake.collector
    )
    stored_rows = target.read(
        target.days_of(schedule.withColumn("dt", col("fetched_at")))
    )
    rows_by_metric = {
        "n_items": response_items(responses),
        "n_bad": rejects.where(is_item()),
        "n_stored": stored_rows,
    }
    indicators = (
        df.select("response_id", lit(1).alias(name))
        for name, df in rows_by_metric.items()
    )
    metrics = union_batches(
        *indicators, rejects.where(~is_item()).select("response_id", "reason")
    ).groupBy("response_id")
    metrics = metrics.agg(
        F.max("reason").alias("reason"),
        *(count(name).alias(name) for name in rows_by_metric),
    )
    outcome = when(col("status").isNull(), "error").otherwise(
        coalesce("reason", lit("ok"))
    )
    return (
        attempts.join(
            prepare_lookup(catalog.drop("keyword_pos")), ["list_id", "keyword"], "left"
        )
        .join(prepare_lookup(metrics), "response_id", "left")
        .select(
            "run_id",
            "list_id",
            "keyword",
            "keyword_type",
            outcome.alias("outcome"),
            *rows_by_metric,
        )
        .fillna(0, list(rows_by_metric))
    )


def _is_success() -> Column:
    return col("status").eqNullSafe(OK_STATUS)


def _attempt_load_id(poll_id: str, attempt: int) -> str:
    return f"{poll_id}-try{attempt}"
