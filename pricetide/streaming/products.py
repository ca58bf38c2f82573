"""Streaming queries that maintain per-product results from a price stream."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from pricetide import schemas
from pricetide.functions.prices import DROP_RATIO, has_dropped
from pricetide.functions.times import HOUR, period_number, time_literal
from pricetide.operators import signals
from pricetide.operators.filters import (
    SERIES_ORDER,
    filter_not_null,
    filter_valid_prices,
)
from pricetide.operators.mart import aggregate_lifetime_prices, build_mart_rows
from pricetide.operators.normalize import union_batches
from pricetide.plans import layouts
from pricetide.plans.signals import update_signals
from pricetide.scaling.checkpoints import pin
from pricetide.scaling.joins import prepare_lookup
from pricetide.scaling.picks import collect_scalar
from pricetide.scaling.series import Series, WindowAggregate
from pricetide.schemas import LONG, TEXT, TIME, columns
from pricetide.session import setting
from pricetide.sources.tables import TableSpec, Store
from pricetide.sources.writes import KeyedBatch
from pricetide.streaming.runner import start

SESSION_GAP = 3 * HOUR

_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_DAYS = 8

SEEN_PRICES = TableSpec(
    "seen_prices",
    columns(
        columns(id=TEXT, product_id=LONG, dt=TIME, lprice=LONG), schemas.DESCRIPTION
    ),
    dated_by="dt",
)
PEAKS = TableSpec(
    "peaks",
    columns(productid=TEXT, peak=LONG, latest=schemas.WAREHOUSE_PRICE),
    ("productid",),
    patched=True,
)
DROP_OUTBOX = TableSpec(
    "drop_outbox",
    columns(id=LONG, productid=TEXT, dt=TIME, last_price=LONG, peak_price=LONG),
)
SESSIONS = TableSpec(
    "listing_sessions",
    columns(
        keyword=TEXT,
        product_id=LONG,
        first_seen=TIME,
        last_seen=TIME,
        n_rows=LONG,
        min_price=LONG,
        max_price=LONG,
    ),
    ("keyword", "product_id", "first_seen"),
    sorted_by=("last_seen",),
    patched=True,
)


def stream_price_mart(
    store: Store, warehouse: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update the price mart incrementally. The state store holds one aggregate per product, even if its price is constant."""
    mart = store.ensure_table(layouts.MART)

    def write_batch(updated_df: DataFrame, load_id: str) -> None:
        mart.append(pin(build_mart_rows(updated_df)), load_id)

    return start(
        store, "price_mart", aggregate_lifetime_prices(warehouse), write_batch, every
    )


def stream_buy_signals(
    store: Store,
    observations: DataFrame,
    rule: signals.BuyRule = signals.DEFAULT_RULE,
    every: str | None = None,
) -> StreamingQuery:
    """Overwrite the signal table after each micro-batch with the signals for all rows read so far.

    The window ends at the latest row across all products, so Spark's per-key state is unsuitable. Instead, each
    batch is appended to a history table, which `update_signals` processes as it does in the hourly job.
    """
    history = store.ensure_table(SEEN_PRICES)

    def refresh_signals(batch_df: DataFrame, load_id: str) -> None:
        # Each task keeps one writer open per day partition, and falls back to sorting by day only above the limit.
        # The batch uses the stream's own session, so the setting does not affect other writes.
        with setting(batch_df.sparkSession, _OPEN_FILES, str(_OPEN_DAYS)):
            history.append(batch_df, load_id)
        update_signals(store, history, rule, load_id)

    return start(
        store,
        "buy_signals",
        observations.select(*SEEN_PRICES.schema.names),
        refresh_signals,
        every,
    )


def stream_drop_alerts(
    store: Store,
    warehouse: DataFrame,
    ratio: float = DROP_RATIO,
    every: str | None = None,
) -> StreamingQuery:
    """Emit an alert when a product's price drops to `ratio` times its peak or below. Rows must arrive in `id` order."""
    peaks = store.ensure_table(PEAKS)
    outbox = store.ensure_table(DROP_OUTBOX)

    def emit_alerts(batch_df: DataFrame, load_id: str) -> None:
        if peaks.holds(load_id):
            return
        if not peaks.is_new:
            stored_df = peaks.read().join(
                prepare_lookup(batch_df.select("productid").distinct()),
                "productid",
                "left_semi",
            )
            batch_df = batch_df.unionByName(stored_df, allowMissingColumns=True)
        outbox.append(detect_new_price_drops(batch_df, ratio), load_id)
        state_df = batch_df.groupBy("productid").agg(
            F.max("peak").alias("peak"), F.max("latest").alias("latest")
        )
        peaks.append(state_df, load_id)

    events_df = filter_valid_prices(warehouse, "productid").select(
        "id",
        "productid",
        "dt",
        col("lprice").alias("peak"),
        struct(*SERIES_ORDER, "lprice").alias("latest"),
    )
    return start(store, "drop_alerts", events_df, emit_alerts, every)


def detect_new_price_drops(
    events_df: DataFrame, ratio: float = DROP_RATIO
) -> DataFrame:
    """Return the events where a product's latest price newly falls to `ratio` times its peak or below.

    A product's stored state is passed as an event with a null `id`, which sorts first and never triggers an alert.
    """
    is_low = has_dropped(col("latest_so_far.lprice"), col("peak_price"), ratio)
    price_series = (
        Series.of(events_df, ["productid"], ["id"])
        .totals(
            peak_price=WindowAggregate(F.max, col("peak")),
            latest_so_far=WindowAggregate(F.max, col("latest")),
        )
        .neighbours(before=1, was_low=lag(is_low, 1, False).over)
    )
    alerts_df = filter_not_null(price_series.rows.where(is_low & ~col("was_low")), "id")
    return alerts_df.select(
        "id",
        "productid",
        "dt",
        col("latest_so_far.lprice").alias("last_price"),
        "peak_price",
    )


def stream_listing_sessions(
    store: Store,
    observations: DataFrame,
    gap: timedelta = SESSION_GAP,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize observations into one row per continuous appearance of a product in a keyword's results.

    Each batch reads only the sessions that match its listings and ended no more than `gap` before its earliest
    observation, and writes only those that change.
    """
    sessions = store.ensure_table(SESSIONS)

    def upsert_sessions(batch_df: DataFrame, load_id: str) -> None:
        incoming = KeyedBatch.of(
            sessions, merge_sessions(batch_df, gap), ["keyword", "product_id"]
        )
        cutoff = time_literal(collect_scalar(incoming.rows, F.min("first_seen") - gap))
        stored_df = pin(incoming.stored_matches().where(col("last_seen") >= cutoff))
        merged_df = pin(merge_sessions(stored_df.unionByName(incoming.rows), gap))
        deleted_keys_df = stored_df.select(*SESSIONS.key).subtract(
            merged_df.select(*SESSIONS.key)
        )
        sessions.append(
            union_batches(merged_df.subtract(stored_df), deleted_keys_df), load_id
        )

    price = when(col("lprice") > 0, col("lprice"))
    intervals_df = filter_not_null(observations, "keyword", "product_id").select(
        "keyword",
        "product_id",
        col("dt").alias("first_seen"),
        col("dt").alias("last_seen"),
        lit(1).alias("n_rows"),
        price.alias("min_price"),
        price.alias("max_price"),
    )
    return start(store, "listing_sessions", intervals_df, upsert_sessions, every)


def merge_sessions(intervals_df: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge each listing's time intervals that are at most `gap` apart. A single observation is a zero-length interval."""
    listing_key = ["keyword", "product_id"]
    # Intervals that start in the same time bucket of length `gap` always share a session. Pre-aggregating them
    # leaves a few rows per listing and day, regardless of the number of observations.
    bucketed_df = intervals_df.groupBy(
        *listing_key, period_number(col("first_seen"), gap)
    ).agg(*_session_aggregates())
    listing_window = Window.partitionBy(*listing_key).orderBy("first_seen")
    previous_end = F.max("last_seen").over(
        listing_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = bucketed_df.withColumn(
        "is_break", col("first_seen") > previous_end + gap
    )
    sessionized_df = flagged_df.withColumn(
        "session", count_if("is_break").over(listing_window)
    )
    return (
        sessionized_df.groupBy(*listing_key, "session")
        .agg(*_session_aggregates())
        .drop("session")
    )


def _session_aggregates() -> list[Column]:
    agg_funcs = {
        "first_seen": F.min,
        "last_seen": F.max,
        "n_rows": F.sum,
        "min_price": F.min,
        "max_price": F.max,
    }
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
