"""Tests that warehouse id and load state, tracked separately from rows, survives retention, maintenance and interruptions."""

from __future__ import annotations

from datetime import datetime

import pytest

from pricetide import schemas
from pricetide.operators.mart import price_mart
from pricetide.plans import layouts, retention, upkeep
from pricetide.queries import storage
from pricetide.sources.search import LiveSearchService
from pricetide.sources.tables import TableSpec, Store, Table
from tests.support import (
    START,
    at,
    df_from_dicts,
    item,
    make_offers,
    make_response,
    collect_sorted,
    df_from_tuples,
)


def make_responses_df(spark, *hours: int):
    """Build one run per given hour, each with two valid items, one invalid item and a failed request."""
    responses = [
        make_response(
            10 * hour + n,
            items,
            run_id=hour,
            run_at=at(hour),
            fetched_at=at(hour),
            status=status,
        )
        for hour in hours
        for n, (status, items) in enumerate(
            [(500, []), (200, [item("a", str(900 - hour)), item("b", "x"), item("a")])]
        )
    ]
    return df_from_dicts(spark, schemas.SEARCH_RESPONSE, responses)


def collect_all_ids(store: Store) -> list[int]:
    return [
        row_id
        for (row_id,) in collect_sorted(retention.read_live_and_archived(store), "id")
    ]


@pytest.fixture
def seeded(spark, store) -> Store:
    """Seed a warehouse whose highest ids belong to late-arriving rows, so they are archived first."""
    rows = [
        row | {"dt": at(hour)}
        for row, hour in zip(make_offers("a", [700, 800, 2000], 5), (50, -30, -29))
    ]
    df_from_dicts(spark, schemas.WAREHOUSE_OFFER, rows).write.parquet(
        f"{store.root}-seed"
    )
    return Store(spark, store.root, warehouse=f"{store.root}-seed")


def test_intraday_cutoff_keeps_later_rows_live(spark, store):
    store.ensure_table(layouts.WAREHOUSE).append(
        df_from_dicts(spark, schemas.WAREHOUSE_OFFER, make_offers("a", range(30)))
    )
    assert retention.archive_before(store, at(26)) == (26, 4)
    row_locations = collect_sorted(
        retention.read_live_and_archived(store), "dt", "place"
    )
    assert row_locations == [
        (at(hour), "archive" if hour < 26 else "live") for hour in range(30)
    ]


def test_archiving_changes_only_row_location(spark, rough_folder, monkeypatch):
    cutoff = datetime(2025, 4, 3, 2, 30)
    archived_df = storage.warehouse_lifecycle(spark, rough_folder, cutoff)
    monkeypatch.setattr(
        retention,
        "archive_before",
        lambda store, _: store.ensure_table(layouts.WAREHOUSE),
    )
    unarchived_df = storage.warehouse_lifecycle(spark, rough_folder, cutoff)
    assert collect_sorted(archived_df.drop("place")) == collect_sorted(
        unarchived_df.drop("place")
    ) and collect_sorted(archived_df) != collect_sorted(unarchived_df)


def interrupt_retention_at(store: Store, monkeypatch, layout: TableSpec) -> None:
    """Archive rows before `START`, simulating a crash just before the given table is written."""
    original_write = Table._write

    def fail_on_target_write(table, *args, **kwargs):
        if table.layout == layout:
            raise InterruptedError("power cut")
        return original_write(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_write", fail_on_target_write)
        retention.archive_before(store, START)
