"""Publish the product mart and its related tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from pricetide.operators.filters import filter_not_null
from pricetide.operators.listings import dedupe_listings
from pricetide.operators.mart import (
    build_change_feed,
    get_changed_price_history,
    compute_daily_price_states,
    aggregate_lifetime_prices,
    build_mart_rows,
    merge_lifetime_prices,
    price_mart,
)
from pricetide.plans import layouts
from pricetide.plans.retention import read_live_and_archive_summary
from pricetide.scaling.checkpoints import pin
from pricetide.scaling.picks import last_per_key
from pricetide.sources.tables import Store
from pricetide.sources.writes import KeyedBatch, full_refresh, upsert_unchecked

log = logging.getLogger(__name__)


def publish_mart(store: Store, history: DataFrame) -> DataFrame:
    """Upsert per-product aggregates of `history` into the mart and return it. Other products are unchanged."""
    mart = store.ensure_table(layouts.MART)
    # The aggregates are already grouped by the mart's key, so skip the uniqueness check to avoid a shuffle.
    upsert_unchecked(mart, price_mart(history))
    return mart.read()


def update_mart(store: Store) -> None:
    """Incrementally update the mart from the warehouse.

    Per-product lifetime aggregates are kept as state. Only rows appended since the last update are read, including
    late-arriving ones, and only affected products are written. If rows were removed from the warehouse, for example
    by archiving, the state is rebuilt from the live rows and the archive summary.
    """
    warehouse, state, mart = map(
        store.ensure_table, (layouts.WAREHOUSE, layouts.LIFETIMES, layouts.MART)
    )
    if state.holds(version := warehouse.version):
        return
    changes = warehouse.changes_for(state)
    # Write the state last so that an interrupted job reruns from the same state.
    if changes and changes.removed is None:
        updates = KeyedBatch.of(state, aggregate_lifetime_prices(changes.added))
        lifetimes = pin(merge_lifetime_prices(updates.rows, updates.stored_matches()))
        mart.append(build_mart_rows(lifetimes), version)
        state.append(lifetimes, version)
    else:
        live, summary = read_live_and_archive_summary(store)
        archived = filter_not_null(summary, "productid", "first").drop("n_archived")
        lifetimes = pin(
            merge_lifetime_prices(aggregate_lifetime_prices(live), archived)
        )
        rebuilt = build_mart_rows(lifetimes)
        mart.replace(
            rebuilt.unionByName(mart.read().join(rebuilt, "productid", "left_anti")),
            version,
        )
        state.replace(lifetimes, version)


def publish_changed_history(store: Store, history: DataFrame) -> DataFrame:
    """Overwrite `changed_history` with the full history of products whose price has changed, and return it."""
    return full_refresh(
        store.ensure_table(layouts.CHANGED_HISTORY), get_changed_price_history(history)
    )


def publish_deduped_mart(store: Store, mart: DataFrame) -> DataFrame:
    """Overwrite and return the deduplicated mart, which has one listing per cluster of near-duplicates."""
    deduped = store.ensure_table(layouts.DEDUPED_MART).replace(dedupe_listings(mart))
    log.info("%d listings remain after merging near-identical titles", deduped.n_rows)
    return deduped.rows


def update_change_feed(store: Store, new_rows: DataFrame, load_id: str) -> None:
    """Merge newly loaded warehouse rows into the per-product state and publish the changed mart rows.

    Earlier history is not read. Loads must arrive in `inserted_at` order; a load may span multiple days, and
    a day may span multiple loads. Each `load_id` is applied only once.
    """
    state = store.ensure_table(layouts.MART_STATE)
    if state.holds(load_id):
        return
    daily_states = pin(compute_daily_price_states(new_rows, state.read()))
    # Write the state last so that a job interrupted between the writes reruns from the same state.
    upsert_unchecked(
        store.ensure_table(layouts.MART_CHANGES),
        build_change_feed(daily_states),
        load_id=load_id,
    )
    upsert_unchecked(
        state, last_per_key(daily_states, ["productid"], ["load_day"]), load_id=load_id
    )
