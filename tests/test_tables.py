"""Tests for table storage and write modes."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error, when

from pricetide.plans import layouts
from pricetide.schemas import LONG, TEXT, TIME, columns
from pricetide.sources import writes
from pricetide.sources.files import FileSystem
from pricetide.sources.tables import TableSpec, MergeOnReadTable, Store
from tests.support import (
    START,
    at,
    collect_sorted,
    row_counts_per_write,
    df_from_tuples,
)

UNPARTITIONED_SPEC = TableSpec("plain", columns(key=TEXT, value=LONG), ("key",))
PARTITIONED_SPEC = TableSpec("dated", columns(key=TEXT, dt=TIME), ("key",), "dt")
DAYS = [date(2025, 6, day) for day in (9, 10, 11)]

EXISTING_ROWS = [("a", 1), ("b", 2)]
OVERLAPPING_ROWS = [("b", 20), ("c", 30)]
DUPLICATE_KEY_ROWS = [("c", 30), ("c", 31)]


def make_key_value_df(spark, rows):
    return df_from_tuples(spark, "key string, value bigint", rows)


def dated(spark, **day_offsets):
    return df_from_tuples(
        spark,
        "key string, dt timestamp_ntz",
        [(key, at(24 * day)) for key, day in day_offsets.items()],
    )


def create_seeded_table(store, spec, rows):
    rows.write.parquet(f"{store.root}-seed")
    return store.ensure_table(spec).create(seed=f"{store.root}-seed")


def insert_first(table, rows):
    return writes.insert_ignore(table, rows, first_by=["value"])


@pytest.fixture
def table(spark, store):
    table = store.ensure_table(UNPARTITIONED_SPEC)
    table.append(make_key_value_df(spark, EXISTING_ROWS))
    return table


@pytest.mark.parametrize(
    ("write", "batch", "expected"),
    [
        (writes.overwrite_staging, OVERLAPPING_ROWS, OVERLAPPING_ROWS),
        (writes.overwrite_staging, [], EXISTING_ROWS),
        (writes.full_refresh, DUPLICATE_KEY_ROWS, DUPLICATE_KEY_ROWS),
        (writes.full_refresh, [], []),
        (writes.upsert, OVERLAPPING_ROWS, [("a", 1), *OVERLAPPING_ROWS]),
        (writes.upsert, [("b", None)], [("a", 1), ("b", None)]),
        (writes.upsert, [], EXISTING_ROWS),
        (
            partial(writes.replace_older, version="value"),
            [("a", 0), *OVERLAPPING_ROWS],
            [("a", 1), *OVERLAPPING_ROWS],
        ),
        (
            partial(writes.upsert, first_by=["value"]),
            DUPLICATE_KEY_ROWS,
            [*EXISTING_ROWS, ("c", 30)],
        ),
        (insert_first, OVERLAPPING_ROWS, [*EXISTING_ROWS, ("c", 30)]),
        (insert_first, DUPLICATE_KEY_ROWS, [*EXISTING_ROWS, ("c", 30)]),
        (insert_first, [], EXISTING_ROWS),
    ],
)
def test_write_modes(spark, table, write, batch, expected):
    write(table, make_key_value_df(spark, batch))
    assert collect_sorted(table.read()) == expected


@pytest.mark.parametrize("batch", [DUPLICATE_KEY_ROWS, [(None, 1)]])
def test_upsert_with_duplicate_or_null_key_leaves_table_unchanged(spark, table, batch):
    with pytest.raises(writes.KeyViolationError):
        writes.upsert(table, make_key_value_df(spark, batch))
    assert collect_sorted(table.read()) == EXISTING_ROWS


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, table):
    failing_df = spark.range(100, numPartitions=4).select(
        when(col("id") < 99, "x").otherwise(raise_error("power cut")).alias("key"),
        col("id").alias("value"),
    )
    with pytest.raises(Exception, match="power cut"):
        table.replace(failing_df, "load-1")
    assert collect_sorted(table.read()) == EXISTING_ROWS
    table.replace(make_key_value_df(spark, OVERLAPPING_ROWS), "load-1")
    assert collect_sorted(table.read()) == OVERLAPPING_ROWS


def test_append_is_idempotent_per_load_id(spark, table):
    assert [
        table.append(make_key_value_df(spark, OVERLAPPING_ROWS), "load-1").n_rows
        for _ in range(2)
    ] == [2, 2]
    assert collect_sorted(table.read()) == EXISTING_ROWS + OVERLAPPING_ROWS
    with pytest.raises(ValueError, match="load id"):
        table.append(make_key_value_df(spark, OVERLAPPING_ROWS), "../elsewhere")


def test_overwrite_preserves_reader_snapshot_and_lists_superseded_files(spark, table):
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("value", col("value") * 10))
    assert (collect_sorted(snapshot_df), collect_sorted(table.read())) == (
        EXISTING_ROWS,
        [("a", 10), ("b", 20)],
    )
    assert (
        table.superseded()
        == sorted(
            f"file:{file}" for file in Path(table.path).glob("00000001.*/*.parquet")
        )
        != []
    )


def test_table_persists_seed_and_rejects_different_seed(spark, store):
    create_seeded_table(
        store, UNPARTITIONED_SPEC, make_key_value_df(spark, EXISTING_ROWS)
    )
    assert (
        collect_sorted(Store(spark, store.root).ensure_table(UNPARTITIONED_SPEC).read())
        == EXISTING_ROWS
    )
    with pytest.raises(ValueError, match="cannot start from"):
        Store(spark, store.root, plain=f"{store.root}-other").ensure_table(
            UNPARTITIONED_SPEC
        )


def test_serial_ids_continue_after_seed_loads_and_empty_loads(spark, store):
    spec = TableSpec(
        "history", columns(id=LONG, key=TEXT, value=LONG, inserted_at=TIME)
    )
    table = create_seeded_table(
        store, spec, df_from_tuples(spark, "id bigint", [(3,), (7,)])
    )
    for batch in (DUPLICATE_KEY_ROWS, [], DUPLICATE_KEY_ROWS, DUPLICATE_KEY_ROWS):
        writes.append_history(table, make_key_value_df(spark, batch), START)
    assert [row_id for (row_id,) in collect_sorted(table.read(), "id")] == [
        3,
        *range(7, 14),
    ]


@pytest.mark.parametrize("seeded", [False, True])
def test_upsert_moves_key_to_new_date_partition(spark, store, seeded):
    initial_df = dated(spark, a=0, b=1)
    table = (
        create_seeded_table(store, PARTITIONED_SPEC, initial_df)
        if seeded
        else store.ensure_table(PARTITIONED_SPEC)
    )
    if not seeded:
        table.append(initial_df)
    unaffected_files = table.read(DAYS[1:2]).inputFiles()
    writes.upsert(table, dated(spark, a=2))
    assert collect_sorted(table.read()) == [("a", at(48)), ("b", at(24))]
    assert table.read(DAYS[:1]).isEmpty()
    assert table.read(DAYS[1:2]).inputFiles() == unaffected_files


def test_changed_partitions_are_tracked_for_derived_table(spark, store):
    source = store.ensure_table(PARTITIONED_SPEC)
    derived = store.ensure_table(replace(PARTITIONED_SPEC, name="derived"))
    source.append(dated(spark, a=0, b=1))
    assert source.days_changed_for(derived) is None
    derived.replace(source.read(), source.version)
    assert source.days_changed_for(derived) == set()
    source.append(dated(spark, c=2))
    assert source.days_changed_for(derived) == {DAYS[2]}


def test_sorted_table_orders_rows_within_each_file(spark, store):
    table = store.ensure_table(replace(PARTITIONED_SPEC, sorted_by=("key", "dt")))
    keys = [None, "", "10", "9", "가", "￮", "😀"]
    table.replace(
        df_from_tuples(
            spark,
            "key string, dt timestamp_ntz",
            [(key, at(hour)) for hour in (30, 2) for key in keys[::-1]],
        )
    )
    files = list(Path(table.path).glob("*/*/*.parquet"))
    assert [pq.read_table(file)["key"].to_pylist() for file in files] == [keys, keys]


def test_upsert_rewrites_only_partitions_with_replaced_rows(spark, store):
    table = store.ensure_table(PARTITIONED_SPEC)
    for batch_df, expected_count in (
        (dated(spark, a=0, b=0, c=1, d=1), 4),
        (dated(spark, e=1), 5),
        (dated(spark, a=0, f=1), 6),
    ):
        writes.upsert(table, batch_df.coalesce(1))
        assert table.count() == expected_count
    assert (
        row_counts_per_write(table) == [4, 1, 3]
        and "".join(key for key, _ in collect_sorted(table.read())) == "abcdef"
    )


@pytest.mark.parametrize("start", ["hourly loads", "one load", "seed", "compacted"])
def test_upsert_rewrites_only_affected_hour(spark, store, start):
    def make_hourly_df(hours, products=range(4), value=0):
        rows = [
            (f"{hour}-{product}", at(hour), value)
            for hour in hours
            for product in products
        ]
        return df_from_tuples(spark, spec.schema.toDDL(), rows).repartition(3)

    spec = replace(
        PARTITIONED_SPEC,
        schema=columns(PARTITIONED_SPEC.schema, value=LONG),
        by_hour=True,
    )
    table = (
        create_seeded_table(store, spec, make_hourly_df(range(6)))
        if start == "seed"
        else store.ensure_table(spec)
    )
    for hours in {"hourly loads": zip(range(6)), "seed": []}.get(start, [range(6)]):
        table.append(make_hourly_df(hours))
    if start == "compacted":
        table.compact(rows_per_file=4)
    derived = store.ensure_table(replace(spec, name="derived"))
    derived.append(table.read([]), table.version)
    assert table.count() == 24

    writes.upsert(table, make_hourly_df([3], [2, 3, 4], value=1))
    assert row_counts_per_write(table)[-1] == 5 and table.count() == 25
    assert collect_sorted(table.read().groupBy("value").count()) == [(0, 22), (1, 3)]
    added_df, removed_df = table.changes_for(derived)
    assert (collect_sorted(added_df, "dt"), collect_sorted(removed_df)) == (
        [(at(3),)] * 5,
        collect_sorted(make_hourly_df([3])),
    )


@pytest.mark.parametrize("seeded", [False, True])
def test_keyed_batch_deletes_from_unpartitioned_table_without_rewriting_other_files(
    spark, store, seeded
):
    table = (
        create_seeded_table(
            store, UNPARTITIONED_SPEC, make_key_value_df(spark, EXISTING_ROWS)
        )
        if seeded
        else store.ensure_table(UNPARTITIONED_SPEC)
    )
    for rows in ([] if seeded else EXISTING_ROWS, [("z", 26)]):
        table.append(make_key_value_df(spark, rows).coalesce(1))
    writes.KeyedBatch.of(table, make_key_value_df(spark, OVERLAPPING_ROWS)).keeping(
        col("key") == "c"
    ).replace()
    assert (
        collect_sorted(table.read()) == [("a", 1), ("c", 30), ("z", 26)]
        and row_counts_per_write(table)[-1] == 2
    )


def test_load_scans_only_seed_partitions_that_may_contain_its_keys(spark, store):
    misplaced_row = ("7_2025-06-11_00", at(0))
    seed_df = df_from_tuples(
        spark,
        "id string, dt timestamp_ntz",
        [misplaced_row, ("8_2025-06-10_00", at(24)), ("odd", at(24))],
    )
    table = create_seeded_table(store, layouts.OBSERVATIONS, seed_df)
    assert table.days_with_keys_of({DAYS[1]}) == {DAYS[1]}
    assert table.days_with_keys_of({DAYS[2]}) == {DAYS[0], DAYS[2]}
    writes.upsert(
        table,
        df_from_tuples(
            spark, "id string, dt timestamp_ntz", [(misplaced_row[0], at(48))]
        ),
    )
    assert collect_sorted(table.read(), "dt") == [(at(24),), (at(24),), (at(48),)]


def test_failed_validation_leaves_table_unchanged(spark, table):
    def reject_write(write_result):
        raise InterruptedError(write_result.n_rows)

    with pytest.raises(InterruptedError, match="2"):
        table.replace(
            make_key_value_df(spark, OVERLAPPING_ROWS), "load-1", check=reject_write
        )
    assert collect_sorted(table.read()) == EXISTING_ROWS and not table.holds("load-1")
    table.append(make_key_value_df(spark, OVERLAPPING_ROWS))
    assert collect_sorted(table.read()) == EXISTING_ROWS + OVERLAPPING_ROWS


def test_compaction_excludes_older_writes_from_listing_but_retains_load_ids(
    spark, table, monkeypatch
):
    table.append(make_key_value_df(spark, OVERLAPPING_ROWS), "load-1")
    table.compact()
    glob_patterns = []
    original_matches = FileSystem.matches
    monkeypatch.setattr(
        FileSystem,
        "matches",
        lambda fs, pattern: glob_patterns.append(pattern)
        or original_matches(fs, pattern),
    )
    table.append(make_key_value_df(spark, DUPLICATE_KEY_ROWS), "load-2")
    assert all(
        "/since/" in pattern or "/_loads/load-2/" in pattern
        for pattern in glob_patterns
    )
    table.append(make_key_value_df(spark, OVERLAPPING_ROWS), "load-1")
    assert table.count() == table.read().count() == 6


def test_merge_on_read_table_writes_only_changes_and_compacts_periodically(
    spark, store, monkeypatch
):
    monkeypatch.setattr(MergeOnReadTable, "MAX_PATCHES", 2)
    table = store.ensure_table(replace(UNPARTITIONED_SPEC, patched=True))
    for batch in (EXISTING_ROWS, OVERLAPPING_ROWS, [("a", None)]):
        writes.upsert(table, make_key_value_df(spark, batch))
    assert collect_sorted(table.read()) == OVERLAPPING_ROWS
    writes.upsert(table, make_key_value_df(spark, [("d", 4)]))
    assert row_counts_per_write(table) == [2, 2, 1, 3] and collect_sorted(
        table.read()
    ) == [*OVERLAPPING_ROWS, ("d", 4)]
