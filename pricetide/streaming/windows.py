"""Windowed streaming aggregations. Late rows are merged or routed to a side table, never dropped."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, window
from pyspark.sql.streaming import StreamingQuery

from pricetide import schemas
from pricetide.functions.times import HOUR, as_instant, truncate_time
from pricetide.operators.anomalies import price_summary, snapshot_totals
from pricetide.operators.filters import filter_not_null
from pricetide.operators.normalize import union_batches
from pricetide.operators.responses import OK_STATUS
from pricetide.plans.models import HOURLY, KeywordModels
from pricetide.scaling.checkpoints import pin
from pricetide.scaling.joins import prepare_stored_lookup
from pricetide.schemas import DOUBLE, INT, LONG, TEXT, TIME, columns
from pricetide.sources.tables import TableSpec, Store
from pricetide.sources.writes import KeyedBatch, insert_ignore
from pricetide.streaming.runner import has_stream_started, start

ALLOWED_LATENESS = 2 * HOUR
THROTTLED_STATUS = 429

_MERGING_STREAM = "keyword_totals"
_WATERMARKED_STREAM = "open_keyword_hours"
_HEALTH_COUNT_COLUMNS = [
    "n_tries",
    "n_failed",
    "n_throttled",
    "n_timeouts",
    "n_retries",
]

CLOSED_HOURS = TableSpec(
    "closed_hours",
    columns(
        keyword=TEXT,
        hour_start=TIME,
        n_rows=LONG,
        n_late=LONG,
        avg_price=LONG,
        min_price=LONG,
        max_price=LONG,
    ),
    key=("keyword", "hour_start"),
    dated_by="hour_start",
    key_fixes_day=True,
)
LATE_OFFERS = TableSpec("late_offers", schemas.WAREHOUSE_OFFER)
LATE_OBSERVATIONS = TableSpec(
    "late_observations",
    columns(id=TEXT, dt=TIME, keyword=TEXT, lprice=LONG),
    dated_by="dt",
)
SEEN_ATTEMPTS = TableSpec(
    "seen_tries",
    columns(response_id=LONG, list_id=LONG, fetched_at=TIME, attempt=INT, status=INT),
    key=("response_id",),
    dated_by="fetched_at",
    key_fixes_day=True,
)
POLL_HEALTH = TableSpec(
    "poll_health",
    columns(
        list_id=LONG,
        window_start=TIME,
        **dict.fromkeys(_HEALTH_COUNT_COLUMNS, LONG),
        failure_rate=DOUBLE,
    ),
    dated_by="window_start",
)


def stream_keyword_anomalies(
    store: Store,
    observations: DataFrame,
    lateness: timedelta | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain hourly keyword aggregates and their anomaly flags. A late row updates its own hour and the next.

    Without `lateness`, all late rows are accepted. Each batch is merged into the stored totals, and the query is stateless.

    With `lateness`, an hour is finalized once an earlier batch contained a row `lateness` past its end. Spark keeps
    state only for open hours and evicts it by that watermark. Rows for a finalized hour go to `late_observations`.
    Switching modes on an existing store would reprocess all rows, so it raises `ValueError`.
    """
    if has_stream_started(
        store, _WATERMARKED_STREAM if lateness is None else _MERGING_STREAM
    ):
        raise ValueError(
            f"the hourly models of {store.root} cannot change between having a lateness and having none"
        )
    models = KeywordModels(store, HOURLY)
    prices_df = observations.select(*LATE_OBSERVATIONS.schema.names)

    def merge_batch(batch_df: DataFrame, load_id: str) -> None:
        models.add(batch_df, load_id)
        models.update_flags()

    def write_watermarked_batch(batch_df: DataFrame, load_id: str) -> None:
        batch_df = pin(batch_df)
        totals_df = filter_not_null(batch_df, "n_rows")
        raw_df = batch_df.where(col("n_rows").isNull())
        open_hours_df = prepare_stored_lookup(
            totals_df.select(col("dt").alias("hour"), "keyword")
        )
        raw_df = raw_df.withColumn("hour", truncate_time(col("dt"), HOUR))
        store.ensure_table(LATE_OBSERVATIONS).append(
            raw_df.join(open_hours_df, ["hour", "keyword"], "anti"), load_id
        )
        models.publish(totals_df, load_id)
        models.update_flags()

    if lateness is None:
        return start(store, _MERGING_STREAM, prices_df, merge_batch, every)
    events_df = prices_df.withColumn("instant", as_instant(col("dt")))
    events_df = events_df.withWatermark(
        "instant", f"{lateness // timedelta.resolution} microseconds"
    )
    updated_df = snapshot_totals(events_df, HOUR, window("instant", "1 hour")).drop(
        "window"
    )
    # Spark drops late rows silently, so union the raw rows with the totals: a row with no matching total was late.
    return start(
        store,
        _WATERMARKED_STREAM,
        union_batches(updated_df, filter_not_null(prices_df, "keyword")),
        write_watermarked_batch,
        every,
    )


def read_flags_with_late_counts(store: Store) -> DataFrame:
    """Return the anomaly flags with `n_late`, the late row count. Hours with only late rows have no other metrics."""
    late_df = store.ensure_table(LATE_OBSERVATIONS).read()
    counts_df = late_df.groupBy(
        truncate_time(col("dt"), HOUR).alias("dt"), "keyword"
    ).agg(count("*").alias("n_late"))
    return (
        KeywordModels(store, HOURLY)
        .anomalies.read()
        .join(counts_df, ["dt", "keyword"], "full")
        .fillna(0, "n_late")
    )


def stream_closed_hours(
    store: Store,
    warehouse: DataFrame,
    lateness: timedelta = ALLOWED_LATENESS,
    every: str | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Maintain hourly keyword prices, excluding rows loaded more than `lateness` after the hour ends.

    Lateness is based on `inserted_at` rather than a watermark, so it is independent of micro-batch boundaries.
    The first query maintains the prices and counts; the second copies late rows to a side table.
    """
    closed_table = store.ensure_table(CLOSED_HOURS)
    late_table = store.ensure_table(LATE_OFFERS)
    offers_df = filter_not_null(warehouse, "keyword")
    hour_start = truncate_time(col("dt"), HOUR)
    is_late = col("inserted_at") > hour_start + (HOUR + lateness)
    hourly_df = offers_df.groupBy("keyword", hour_start.alias("hour_start")).agg(
        count_if(~is_late).alias("n_rows"),
        count_if(is_late).alias("n_late"),
        *price_summary(when(~is_late, col("lprice"))),
    )

    def upsert_hours(updated_df: DataFrame, load_id: str) -> None:
        KeyedBatch.of(closed_table, updated_df).replace(load_id)

    return (
        start(store, "closed_hours", hourly_df, upsert_hours, every),
        start(store, "late_offers", offers_df.where(is_late), late_table.append, every),
    )


def stream_poll_health(
    store: Store,
    responses: DataFrame,
    length: str = "3 hours",
    slide: str = "1 hour",
    every: str | None = None,
) -> StreamingQuery:
    """Count poll attempts and failures per list over sliding windows.

    Responses are deduplicated against a day-partitioned table of previous attempts, no matter how late they arrive.
    """
    attempts_table = store.ensure_table(SEEN_ATTEMPTS)
    health_table = store.ensure_table(POLL_HEALTH)
    status = col("status")

    def update_counts(batch_df: DataFrame, load_id: str) -> None:
        inserted_df = insert_ignore(
            attempts_table, batch_df.distinct(), load_id=load_id
        ).rows
        windowed_df = inserted_df.withColumn(
            "window_start", window("fetched_at", length, slide).start
        )
        batch_counts_df = windowed_df.groupBy("list_id", "window_start").agg(
            count("*").alias("n_tries"),
            count_if(~status.eqNullSafe(OK_STATUS)).alias("n_failed"),
            count_if(status == THROTTLED_STATUS).alias("n_throttled"),
            count_if(status.isNull()).alias("n_timeouts"),
            count_if(col("attempt") > 1).alias("n_retries"),
        )
        affected_days = health_table.days_of(windowed_df)
        combined_df = batch_counts_df.unionByName(
            health_table.read(affected_days).drop("failure_rate")
        )
        totals_df = combined_df.groupBy("list_id", "window_start").agg(
            *(F.sum(name).alias(name) for name in _HEALTH_COUNT_COLUMNS)
        )
        health_table.replace(
            totals_df.withColumn("failure_rate", col("n_failed") / col("n_tries")),
            load_id,
            affected_days,
        )

    return start(
        store,
        "poll_health",
        responses.select(*SEEN_ATTEMPTS.schema.names),
        update_counts,
        every,
    )
