"""Streaming ingestion jobs."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from pricetide import schemas
from pricetide.operators.normalize import normalize_observations
from pricetide.plans import layouts
from pricetide.plans.intake import CollectorConfig
from pricetide.plans.warehouse import load_warehouse
from pricetide.scaling.picks import last_per_key
from pricetide.sources.tables import TableSpec, Store
from pricetide.sources.writes import insert_ignore, replace_older
from pricetide.streaming.runner import start

ARRIVED_OBSERVATIONS = TableSpec(
    "arrived_observations", schemas.OBSERVATION_BATCH, ("id",), "dt"
)


def stream_ingest(
    store: Store, responses: DataFrame, watch_lists: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert one observation per product and scheduled hour: the top-ranked item from the latest response.

    An existing row is only replaced by a newer response, so arrival order does not matter.
    """
    target = store.ensure_table(layouts.OBSERVATIONS)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        with CollectorConfig("stream_ingest").screen(
            store, batch_df, watch_lists
        ) as validated:
            observations = normalize_observations(validated.items, col("run_at"))
            latest_df = last_per_key(
                observations, ["id"], ["response_id", -col("item_pos")]
            )
            replace_older(target, latest_df, "response_id", load_id)

    return start(store, "ingest", responses, process_batch, every)


def stream_insert_ignore(
    store: Store, arrivals: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Insert the first record for each id not yet in the table. Rows must arrive in `arrival_id` order.

    Ids are deduplicated against the target table, so duplicates are dropped no matter how late they arrive.
    """
    target = store.ensure_table(ARRIVED_OBSERVATIONS)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        insert_ignore(target, batch_df, first_by=["arrival_id"], load_id=load_id)

    return start(store, "insert_ignore", arrivals, process_batch, every)


def stream_warehouse_append(
    store: Store, staged: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each staged offer to the warehouse exactly once, with ids that keep increasing across restarts."""

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        load_warehouse(
            store, batch_df, datetime.now(timezone.utc).replace(tzinfo=None), load_id
        )

    return start(store, "warehouse_append", staged, process_batch, every)
