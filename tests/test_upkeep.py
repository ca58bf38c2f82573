"""Test that hourly and daily jobs process data incrementally and match a full rebuild."""

from __future__ import annotations

import json
from datetime import date

import pytest
from pyspark.sql.functions import col

from pricetide import schemas
from pricetide.operators.mart import price_mart
from pricetide.operators.signals import buy_signals
from pricetide.plans import ingest, layouts, ledger, polling, retention
from pricetide.plans.mart import update_mart
from pricetide.plans.repairs import backfill_missing_hours
from pricetide.plans.signals import update_signals
from pricetide.sources.search import LiveSearchService
from pricetide.sources.tables import Table
from pricetide.sources.writes import replace_older, upsert
from tests.support import (
    START,
    at,
    df_from_dicts,
    item,
    observed,
    make_offers,
    make_response,
    collect_sorted,
    row_counts_per_write,
    df_from_tuples,
)


@pytest.fixture
def days_read(monkeypatch) -> dict[str, list]:
    """Record the `days` argument of each `Table.read` call, keyed by table name."""
    reads_by_table, original_read = {}, Table.read

    def spy_read(table, days=None, **options):
        reads_by_table.setdefault(table.layout.name, []).append(days)
        return original_read(table, days, **options)

    monkeypatch.setattr(Table, "read", spy_read)
    return reads_by_table


def test_hourly_loads_write_each_row_once(spark, store, days_read):
    table = store.ensure_table(layouts.OBSERVATIONS)
    for hour in range(24):
        rows = [
            row | {"run_id": hour}
            for product_id in (1, 2)
            for row in observed(product_id, [5], hour)
        ]
        replace_older(table, df_from_dicts(spark, table.layout.schema, rows), "run_id")
    assert row_counts_per_write(table) == [2] * 24
    assert all(days == {START.date()} for days in days_read["observations"])


def test_update_mart_reads_only_new_rows_and_writes_only_affected_products(
    spark, store, days_read
):
    history = store.ensure_table(layouts.WAREHOUSE)
    initial_rows = [
        row
        for i in range(5)
        for row in make_offers(f"p{i}", [10, 10 + i], 2 * i, title="old")
    ]
    late_rows = [
        {"id": 50, "productid": "p0", "dt": at(-30), "lprice": 99, "title": "older"}
    ]
    for batch in (
        initial_rows,
        late_rows,
        [{"id": 51, "productid": "p1", "dt": at(5), "lprice": 1, "title": "new"}],
    ):
        history.append(df_from_dicts(spark, schemas.WAREHOUSE_OFFER, batch))
        update_mart(store)
    update_mart(store)
    assert days_read["warehouse"] == [None]
    mart, state = map(store.ensure_table, (layouts.MART, layouts.LIFETIMES))
    assert (row_counts_per_write(mart), row_counts_per_write(state)) == (
        [4, 1, 1],
        [5, 1, 1],
    )
    assert collect_sorted(mart.read()) == collect_sorted(price_mart(history.read()))


def test_update_signals_handles_late_and_corrected_rows_incrementally(
    spark, store, days_read
):
    history = store.ensure_table(layouts.OBSERVATIONS)
    falling_prices = [1000] * 11 + [900]
    batches = [
        # Product 1 has no earlier price, so its first row does not count yet.
        (
            observed(1, falling_prices, 500, title="a")
            + observed(2, [1000, *falling_prices], 500, title="b"),
            ["b"],
        ),
        (observed(1, [700], 0, title="typo"), ["a", "b", "typo"]),
        (observed(1, [700], 0, title="fixed"), ["a", "b", "fixed"]),
        (observed(1, [None], 0, title="fixed"), ["b"]),
    ]
    for batch_index, (rows, expected_titles) in enumerate(batches):
        upsert(history, df_from_dicts(spark, schemas.OBSERVATION, rows))
        days_read.clear()
        signals_df = update_signals(store, history)
        assert [
            title for (title,) in collect_sorted(signals_df, "title")
        ] == expected_titles
        assert not batch_index or days_read["observations"] == [
            [date(2025, 6, 28), date(2025, 6, 29)]
        ]
    assert row_counts_per_write(store.ensure_table(layouts.CLOSING_PRICES)) == [
        2,
        1,
        0,
        1,
    ]
    assert row_counts_per_write(store.ensure_table(layouts.DESCRIPTIONS)) == [
        2,
        1,
        2,
        0,
    ]

    corrections = [
        *observed(1, [700], -48, title="a"),
        observed(1, [5], 0)[0] | {"product_id": 3},
    ]
    upsert(history, df_from_dicts(spark, schemas.OBSERVATION, corrections))
    assert (
        collect_sorted(update_signals(store, history))
        == collect_sorted(buy_signals(history.read()))
        != collect_sorted(signals_df)
    )


def test_item_counts_reconcile_per_collector_in_shared_store(spark, store):
    undated_body = json.dumps({"items": [item("5"), item("5"), item("6", "x")]})
    responses = [
        make_response(1, [item("1", productType="x"), item("x", "1,200"), item(" ")]),
        make_response(2, run_id=2, list_id=2, body=undated_body),
        make_response(3, run_id=3, status=500),
    ]
    responses = df_from_dicts(spark, schemas.SEARCH_RESPONSE, responses)
    ledger.run_all_collectors(
        store, responses, df_from_dicts(spark, schemas.WATCH_LIST, [])
    )
    quarantine = store.ensure_table(layouts.QUARANTINE)
    first_run_df = quarantine.read().where(
        "run_id = 1 AND collector IN ('staging_load', 'ingest_utc_hourly')"
    )
    assert collect_sorted(first_run_df, "collector", "item_pos", "reason") == [
        ("ingest_utc_hourly", 2, "bad_product_id"),
        ("staging_load", 1, "bad_product_type"),
        ("staging_load", 2, "bad_lprice"),
    ]
    # Item counts for the first two runs: (total, invalid, undated, rejected, stored, superseded).
    expected_counts = {
        "ingest_by_minute": [(3, 2, 0, 0, 1, 0), (3, 1, 0, 0, 1, 1)],
        "ingest_by_response_time": [(3, 2, 0, 0, 1, 0), (3, 1, 2, 0, 0, 0)],
        "ingest_seoul_hourly": [(3, 1, 0, 0, 2, 0), (3, 1, 0, 2, 0, 0)],
        "ingest_utc_hourly": [(3, 1, 0, 0, 2, 0), (3, 1, 0, 2, 0, 0)],
        "staging_load": [(3, 2, 0, 0, 1, 0), (3, 1, 0, 0, 2, 0)],
    }
    assert collect_sorted(ledger.reconcile_item_counts(store, responses)) == [
        (collector, run_id, *row)
        for collector, rows in expected_counts.items()
        for run_id, row in enumerate([*rows, [0] * 6], 1)
    ]
    quarantine.replace(quarantine.read().where("item_pos <> 1"))
    with pytest.raises(ledger.ReconciliationError, match="staging_load"):
        ledger.reconcile_item_counts(store, responses)


def test_poll_and_load_reports_each_request_and_is_idempotent(spark, store):
    stub_responses = {
        "a": (200, json.dumps({"items": [item("1"), item("1"), item("x")]})),
        "b": (429, ""),
        "c": (200, "<"),
    }
    watch_lists = [
        {"list_id": 1, "map_json": '{"a": "여름", "b": null, "c": null, "d": null}'},
        {"list_id": 2},
    ]
    runs = [(1, 1, START, at(0.5)), (2, 2, START, START)]
    schedule_df = df_from_tuples(
        spark,
        "run_id long, list_id long, run_at timestamp_ntz, fetched_at timestamp_ntz",
        runs,
    )
    service = LiveSearchService(
        lambda params: stub_responses[params["query"]], connections=2
    )
    for _ in range(2):
        outcomes_df = polling.poll_and_load(
            store,
            df_from_dicts(spark, schemas.WATCH_LIST, watch_lists),
            schedule_df,
            service,
            "p",
        )
        assert collect_sorted(outcomes_df.drop("run_id", "list_id")) == [
            ("a", "여름", "ok", 3, 1, 1),
            ("b", None, "failed_request", 0, 0, 0),
            ("c", None, "bad_body", 0, 0, 0),
            ("d", None, "error", 0, 0, 0),
        ]
    assert collect_sorted(store.ensure_table(ingest.BY_MINUTE.table).read(), "id") == [
        ("1_2025-06-09_00-30",)
    ]


def test_retention_recovers_from_interruption_and_preserves_lifetime_prices(
    spark, store, monkeypatch, days_read
):
    def raise_interrupted(*_):
        raise InterruptedError

    prices = [
        ("a", 0, 90),
        ("a", 1, 10),
        ("a", 24, 10),
        ("a", 48, 21),
        ("b", 2, None),
        (None, 3, 4),
        ("a", 5, 95),
    ]
    rows = [
        {
            "id": row_id,
            "productid": product_id,
            "dt": at(hour),
            "inserted_at": at(60),
            "lprice": price,
        }
        for row_id, (product_id, hour, price) in enumerate(prices)
    ]
    all_offers_df = df_from_dicts(spark, schemas.WAREHOUSE_OFFER, rows)
    warehouse = store.ensure_table(layouts.WAREHOUSE)
    warehouse.append(all_offers_df.where("id < 6"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(retention, "_update_summary", raise_interrupted)
        retention.archive_old_days(store, keep_days=2)
    warehouse.append(all_offers_df.where("id = 6"))
    assert [
        retention.archive_old_days(store, keep_days) for keep_days in (2, 2, 1)
    ] == [(5, 2), (0, 2), (1, 1)]
    assert collect_sorted(store.ensure_table(layouts.ARCHIVE).read()) == collect_sorted(
        all_offers_df.where("id <> 3")
    )

    days_read.clear()
    update_mart(store)
    assert collect_sorted(store.ensure_table(layouts.MART).read()) == collect_sorted(
        price_mart(all_offers_df)
    )
    assert collect_sorted(retention.build_lifetime_report(store)) == [
        (None, 0, 1, *(4, at(3)) * 4, 4),
        ("a", 1, 4, 90, at(0), 21, at(48), 10, at(24), 95, at(5), 45),
        ("b", 0, 1, *[None] * 9),
    ]
    assert "archive" not in days_read


def test_backfill_fills_interior_gaps_idempotently_and_preserves_existing_rows(
    spark, store
):
    existing_rows = [("1", 0, "a"), ("1", 4, "a"), ("2", 2, "b")]
    existing_rows = [
        {"id": f"{product_id}_2025-06-09_0{hour}", "dt": at(hour), "keyword": keyword}
        for product_id, hour, keyword in existing_rows
    ]
    table = store.ensure_table(layouts.OBSERVATIONS)
    table.append(df_from_dicts(spark, schemas.OBSERVATION, existing_rows))
    warehouse_rows = [
        (1, " 01", 1.5),
        (2, "1", 1.2),
        (3, "2", 2.1),
        (4, "x", 3.1),
        (5, "3", 4.1),
        (6, "3", 5.1),
    ]
    warehouse_rows = [
        {"id": row_id, "productid": product_id, "dt": at(hour), "keyword": "a"}
        for row_id, product_id, hour in warehouse_rows
    ]
    history_df = df_from_dicts(spark, schemas.WAREHOUSE_OFFER, warehouse_rows)
    assert collect_sorted(
        backfill_missing_hours(store, history_df), "id", "dt", "warehouse_id"
    ) == [("1_2025-06-09_01", at(1), 2)]
    assert collect_sorted(store.ensure_table(layouts.MISSED_HOURS).read()) == [
        ("a", at(hour), int(hour == 1)) for hour in (1, 2, 3)
    ]
    assert backfill_missing_hours(store, history_df).isEmpty()
    assert table.read().where(col("warehouse_id").isNull()).count() == 3
