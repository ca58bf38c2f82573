"""Helpers for starting streaming queries with exactly-once micro-batch writes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pricetide.session import partitions_to_fit
from pricetide.sources.files import FileSystem
from pricetide.sources.tables import Store

BatchHandler = Callable[[DataFrame, str], object]


def start(
    store: Store,
    name: str,
    stream_df: DataFrame,
    handler: BatchHandler,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `handler(batch_df, load_id)` per micro-batch. Aggregations emit only updated rows.

    The checkpoint is kept in the store under `name`. After a restart, Spark may replay the last batch with the
    same load id, which the tables use to keep writes idempotent. If `every` sets a trigger interval, such as
    "5 minutes", the query runs until stopped; otherwise it processes all available data and terminates.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query id is stable across restarts, but differs for a new query, whose batch ids restart from zero.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, f"{query_id}-{batch_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .trigger(**trigger)
        .foreachBatch(handle_batch)
    )
    # A query keeps one state store per initial shuffle partition and never coalesces them.
    with partitions_to_fit(stream_df.sparkSession):
        return writer.start(checkpointLocation=_checkpoint_path(store, name))


def has_stream_started(store: Store, name: str) -> bool:
    """Return whether the named stream has ever started a micro-batch in this store."""
    return bool(
        FileSystem(store.spark, store.root).matches(
            f"{_checkpoint_path(store, name)}/offsets/*"
        )
    )


def _checkpoint_path(store: Store, name: str) -> str:
    return f"{store.root}/_streams/{name}"
