"""Ingest landed search responses as observations.

Collectors differ only in a few settings, defined by an `IngestProfile`.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pricetide.functions.times import (
    HOUR,
    MARKET_ZONE,
    MINUTE,
    response_time,
    truncate_time,
    to_local_time,
)
from pricetide.operators.batches import find_duplicate_ids, find_failed_keywords
from pricetide.operators.catalog import OTHER_TYPE, UNKNOWN_TYPE
from pricetide.operators.normalize import normalize_observations
from pricetide.operators.quarantine import (
    BUILD_DATE_RULE,
    HIGHEST_PRICE_RULE,
    LOWEST_PRICE_RULE,
    PRODUCT_ID_OR_BLANK_RULE,
)
from pricetide.plans import layouts
from pricetide.plans.intake import CollectorConfig, entry_storage
from pricetide.plans.merges import upsert_accepted_batches
from pricetide.plans.reports import LoadReport, report_load
from pricetide.scaling.joins import prepare_lookup
from pricetide.sources.tables import TableSpec, Store
from pricetide.sources.writes import insert_ignore


class TimestampSource(Enum):
    """The source of an observation's timestamp."""

    SCHEDULE = "the hour for which its run was scheduled"
    RUN_START = "the minute in which its run's first try ended"
    SERVICE = "the minute that the response states, in the service's own zone"


@dataclass(frozen=True)
class IngestProfile:
    """The target table and settings for converting responses to observations.

    With `whole_runs`, each run is upserted by id, or rejected entirely if it has duplicate ids or a missing
    keyword. Otherwise, valid items are loaded insert-only, keeping the first row for each id.
    """

    table: TableSpec
    intake: CollectorConfig
    clock: TimestampSource
    zone: str = "UTC"
    id_grain: timedelta = HOUR
    whole_runs: bool = False


_HOURLY_RULES = (PRODUCT_ID_OR_BLANK_RULE, LOWEST_PRICE_RULE, HIGHEST_PRICE_RULE)

UTC_HOURLY = IngestProfile(
    layouts.OBSERVATIONS,
    CollectorConfig("ingest_utc_hourly", item_rules=_HOURLY_RULES),
    TimestampSource.SCHEDULE,
    whole_runs=True,
)
SEOUL_HOURLY = IngestProfile(
    layouts.SEOUL_OBSERVATIONS,
    CollectorConfig("ingest_seoul_hourly", item_rules=_HOURLY_RULES),
    TimestampSource.SCHEDULE,
    MARKET_ZONE,
    whole_runs=True,
)
BY_MINUTE = IngestProfile(
    layouts.MINUTE_OBSERVATIONS,
    CollectorConfig("ingest_by_minute", "map_json", UNKNOWN_TYPE),
    TimestampSource.RUN_START,
    id_grain=MINUTE,
)
BY_RESPONSE_TIME = IngestProfile(
    layouts.SERVICE_OBSERVATIONS,
    CollectorConfig(
        "ingest_by_response_time",
        "groups_json",
        OTHER_TYPE,
        response_rules=(BUILD_DATE_RULE,),
    ),
    TimestampSource.SERVICE,
)
PROFILES = (UTC_HOURLY, SEOUL_HOURLY, BY_MINUTE, BY_RESPONSE_TIME)


def ingest(
    store: Store,
    responses: DataFrame,
    watch_lists: DataFrame,
    profile: IngestProfile,
    all_tries: DataFrame | None = None,
) -> LoadReport:
    """Load responses into the profile's table idempotently.

    All runs are merged in a single write, equivalent to applying them in order. If `responses` contains
    only some of its runs' request attempts, pass `all_tries` to determine the run start times.
    """
    target = store.ensure_table(profile.table)
    with entry_storage(responses) as save, profile.intake.screen(
        store, responses, watch_lists, save
    ) as validated:
        observations = _to_timestamped_observations(
            validated.items,
            validated.entries if all_tries is None else all_tries,
            profile,
        )
        if profile.whole_runs:
            rejections = find_duplicate_ids(observations, "run_id").union(
                find_failed_keywords(validated.entries)
            )
            rejections = rejections.withColumn(
                "collector", lit(profile.intake.collector)
            )
            n_loaded = upsert_accepted_batches(
                target,
                observations,
                store.ensure_table(layouts.REJECTED_RUNS),
                rejections,
            )
        else:
            n_loaded = insert_ignore(
                target, observations, first_by=["response_id", "item_pos"]
            ).n_rows
    return report_load(target, n_loaded)


def _to_timestamped_observations(
    items: DataFrame, attempts: DataFrame, profile: IngestProfile
) -> DataFrame:
    if profile.clock is TimestampSource.SERVICE:
        dt = truncate_time(response_time(col("build_date")), MINUTE)
    elif profile.clock is TimestampSource.RUN_START:
        run_starts = attempts.groupBy("run_id").agg(
            F.min("fetched_at").alias("began_at")
        )
        items = items.join(prepare_lookup(run_starts), "run_id")
        dt = to_local_time(truncate_time(col("began_at"), MINUTE), profile.zone)
    else:
        dt = to_local_time(col("run_at"), profile.zone)
    return normalize_observations(items, dt, profile.id_grain)
