"""Test that the audit passes on a valid history and reports violations in a deliberately corrupted one."""

from __future__ import annotations

import pytest

from pricetide import cli, schemas
from pricetide.plans import layouts, retention
from pricetide.plans.audit import audit_warehouse
from pricetide.sources.tables import Store
from tests.support import at, df_from_dicts, make_offers, collect_sorted


@pytest.fixture
def retained(spark, store) -> Store:
    """Return a store with two loads, the first containing two runs. All rows except ID 3 are archived."""
    rows = [
        *make_offers("a", [5, 6, 7], 1, run_id=1, inserted_at=at(8)),
        *make_offers(None, [8], 4, run_id=2, inserted_at=at(8)),
        *make_offers("b", [9, None], 5, run_id=3, inserted_at=at(9)),
    ]
    store.ensure_table(layouts.WAREHOUSE).append(
        df_from_dicts(spark, layouts.WAREHOUSE.schema, rows)
    )
    retention.archive_before(store, at(2))
    return store


def run_audit(store: Store) -> tuple[int, list[tuple]]:
    exit_code = cli.main(
        ["stage", "audit", "--store", store.root, "--run-at", "2025-06-10T00:00"],
        store.spark,
    )
    return exit_code, collect_sorted(store.ensure_table(layouts.AUDIT_FINDINGS).read())


def test_reports_load_and_product_of_missing_row_until_restored(retained):
    archive = retained.ensure_table(layouts.ARCHIVE)
    original_df = archive.read()
    archive.replace(original_df.where("id <> 4"))
    assert run_audit(retained) == (
        1,
        [("load_complete", "2025-06-09 08:00:00"), ("summary_true", None)],
    )
    archive.replace(original_df)
    assert run_audit(retained) == (0, [])


def test_detects_duplicate_null_and_unrecorded_ids(spark, retained):
    assert collect_sorted(audit_warehouse(retained)) == [
        ("id_used_once", 6, 0),
        ("load_complete", 2, 0),
        ("summary_true", 3, 0),
    ]
    for layout, rows in (
        (
            layouts.WAREHOUSE,
            [*make_offers("c", [1], 2), *make_offers("c", [1], id=None)],
        ),
        (layouts.ARCHIVE, make_offers("b", [9], 70)),
    ):
        retained.ensure_table(layout).append(
            df_from_dicts(spark, schemas.WAREHOUSE_OFFER, rows)
        )
    assert run_audit(retained) == (
        1,
        [
            *(("id_used_once", offer_id) for offer_id in (None, "2", "70")),
            ("summary_true", "b"),
        ],
    )
