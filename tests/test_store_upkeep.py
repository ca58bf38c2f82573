"""Tests for small-file compaction and obsolete file reporting."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from pricetide import cli, schemas
from pricetide.operators.mart import price_mart
from pricetide.plans import layouts, upkeep
from pricetide.plans.mart import update_mart
from pricetide.queries import storage, storage_sql
from pricetide.schemas import LONG, TIME, columns
from pricetide.sources import tables
from pricetide.sources.files import FileSystem
from pricetide.sources.tables import TableSpec, Store, Table, day_of
from pricetide.sources.writes import upsert
from tests.support import (
    assert_matches_sql,
    at,
    delete_obsolete_files,
    df_from_dicts,
    make_offers,
    collect_sorted,
    df_from_tuples,
    run_with_injected_failures,
)

READINGS = TableSpec("readings", columns(key=LONG, dt=TIME, value=LONG), ("key",), "dt")
TABLE_SPECS = [
    READINGS,
    replace(READINGS, name="undated", dated_by=None),
    replace(READINGS, name="patched", dated_by=None, patched=True),
]


def readings(spark, hours, value=0):
    return df_from_tuples(
        spark, READINGS.schema.toDDL(), [(hour, at(hour), value) for hour in hours]
    ).coalesce(1)


def get_data_file_sizes(store: Store) -> dict[Path, int]:
    parquet_files = Path(store.root).rglob("*.parquet")
    return {
        file: file.stat().st_size
        for file in parquet_files
        if layouts.OBSOLETE_FILES.name not in file.parts
    }


def read_all_tables(store: Store) -> list[list[tuple]]:
    return [collect_sorted(store.ensure_table(spec).read()) for spec in TABLE_SPECS]


@pytest.fixture
def scattered(spark, tmp_path) -> Store:
    store = Store(spark, str(tmp_path / "a store 가"))
    for table in map(store.ensure_table, TABLE_SPECS):
        for value, hours in enumerate([(5, 30), (1, 9), (7, 3), (9, 2)]):
            upsert(table, readings(spark, hours, value))
    return store


def test_upkeep_command_compacts_all_tables_and_reports_only_obsolete_files(
    spark, scattered
):
    expected_rows = read_all_tables(scattered)
    assert (
        cli.main(["upkeep", "--store", scattered.root, "--rows-per-file", "4"], spark)
        == 0
    )
    sizes_before = get_data_file_sizes(scattered)
    obsolete_files = delete_obsolete_files(scattered)
    active_files = {
        Path(table.path, file)
        for table in map(scattered.ensure_table, TABLE_SPECS)
        for file in table.files()
    }
    assert (
        read_all_tables(scattered) == expected_rows
        and get_data_file_sizes(scattered).keys() == active_files
    )
    assert obsolete_files == {
        file: size for file, size in sizes_before.items() if file not in active_files
    }
    assert [len(scattered.ensure_table(spec).files()) for spec in TABLE_SPECS] == [
        3,
        2,
        2,
    ]

    assert [metrics[1:] for metrics in upkeep.run_store_maintenance(scattered, 4)] == [
        (0, 0, 0, 0)
    ] * 3
    assert get_data_file_sizes(scattered).keys() == active_files
    assert cli.main(["upkeep", "--store", f"{scattered.root}-mistyped"], spark) == 1


def test_compaction_orders_files_by_time_and_skips_full_files(spark, store):
    table = store.ensure_table(READINGS)
    for start in range(12):
        table.append(readings(spark, range(start, 48, 12)))
    assert upkeep.compact_small_files(table, 5) == (24, 48)
    assert list(Counter(map(day_of, table.files())).values()) == [5, 5]
    keys_per_file = sorted(
        pq.ParquetFile(Path(table.path, file)).read()["key"].to_pylist()
        for file in table.files()
    )
    assert sum(keys_per_file, []) == [*range(48)]

    table.append(readings(spark, [3]).withColumn("key", lit(-1)))
    assert upkeep.compact_small_files(table, 5) == (2, 5)


def test_compaction_without_small_files_merges_writes_without_rewriting_data(
    spark, store
):
    table = store.ensure_table(TABLE_SPECS[1])
    for hours in ([], [1], []):
        table.append(readings(spark, hours))
    files = table.files()
    assert [upkeep.compact_small_files(table) for _ in range(2)] == [(0, 0)] * 2
    assert (table.n_writes, table.files(), len(files)) == (1, files, 1)


def test_interrupted_maintenance_preserves_all_rows(scattered, monkeypatch):
    expected_rows = read_all_tables(scattered)

    def verify_and_run_maintenance():
        assert read_all_tables(scattered) == expected_rows
        upkeep.run_store_maintenance(scattered)

    assert (
        run_with_injected_failures(
            monkeypatch, verify_and_run_maintenance, before_marker=True, most=3
        )
        == 3
    )
    delete_obsolete_files(scattered)
    assert (
        read_all_tables(scattered) == expected_rows
        and len(get_data_file_sizes(scattered)) == 4
    )


def test_file_listing_stays_small_after_years_of_hourly_overwrites(
    spark, store, monkeypatch
):
    table = store.ensure_table(replace(READINGS, name="index"))
    original_matches = FileSystem.matches
    match_counts = []
    table.append(readings(spark, [1]), "first")
    # Simulate more than two years of hourly overwrites with empty directories.
    for generation in range(2, 19_999):
        Path(table.path, tables._generation_folder(generation)).mkdir(parents=True)
    with monkeypatch.context() as patch:
        patch.setattr(tables, "_last_number", lambda _: 19_998)
        patch.setattr(Table, "_eras", lambda self: [self._root])
        table.replace(readings(spark, [2]), "second")
    table.replace(readings(spark, [3]))
    table.append(readings(spark, [4]))
    assert upkeep.compact_small_files(table) == (2, 2) and len(table.superseded()) == 4

    def spy_on_matches(fs, pattern):
        match_counts.append(len(paths := original_matches(fs, pattern)))
        return paths

    monkeypatch.setattr(FileSystem, "matches", spy_on_matches)
    assert (
        collect_sorted(table.read(), "key") == [(3,), (4,)] and sum(match_counts) < 250
    )
    assert (
        table.holds("first")
        and table.holds("second")
        and table.version == "index-v20001"
    )


def test_derived_table_stays_incremental_after_maintenance_only_if_up_to_date(
    spark, store
):
    history, state = map(store.ensure_table, (layouts.WAREHOUSE, layouts.LIFETIMES))
    for i, is_up_to_date in enumerate([True, True, False]):
        history.append(
            df_from_dicts(
                spark, schemas.WAREHOUSE_OFFER, make_offers("a", [9, 10 + i], 4 * i)
            )
        )
        if is_up_to_date:
            update_mart(store)
        upkeep.run_store_maintenance(store)
        delete_obsolete_files(store)
        history.append(
            df_from_dicts(
                spark, schemas.WAREHOUSE_OFFER, make_offers("a", [i], 4 * i + 2)
            )
        )
        changes = history.changes_for(state)
        assert (
            (changes.added.count(), changes.removed) == (1, None)
            if is_up_to_date
            else changes is None
        )
        update_mart(store)
        assert collect_sorted(
            store.ensure_table(layouts.MART).read()
        ) == collect_sorted(price_mart(history.read()))


def test_compacting_history_tables_preserves_control_totals_and_reduces_file_count(
    spark, rough_folder
):
    result_df = storage.store_upkeep(spark, rough_folder, rows_per_file=150)
    control_totals_df = result_df.drop("files_before", "files_after")
    assert assert_matches_sql(
        control_totals_df, rough_folder, storage_sql.DAILY_CONTROL_FIGURES
    )
    counts = collect_sorted(result_df, "n_rows", "files_before", "files_after")
    assert all(0 < after <= -(-n_rows // 150) for n_rows, _, after in counts)
    assert any(after < before for _, before, after in counts)
