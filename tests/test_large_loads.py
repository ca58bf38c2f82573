"""Tests that large loads and histories minimise data movement: no bulk shuffle or sort of description columns."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col, concat, count, count_distinct, expr, floor, lit

from pricetide import schemas
from pricetide.analytics.series import product_descriptions
from pricetide.functions.times import HOUR, time_literal
from pricetide.learning.fair_price import learn_fair_price
from pricetide.plans import intake, layouts, merges, upkeep
from pricetide.queries import (
    collection,
    collection_sql,
    monitoring,
    monitoring_sql,
    storage,
    streams,
)
from pricetide.scaling.joins import BROADCAST_THRESHOLD_KEY
from pricetide.scaling.masks import (
    POSITION_COLUMN,
    KeyBloomFilter,
    RowMask,
    row_position,
)
from pricetide.session import use_small_splits
from pricetide.sources import tables
from pricetide.sources.files import input_path, create_empty_df, read_input
from pricetide.sources.tables import Store, Table
from pricetide.streaming import products
from tests.support import (
    START,
    assert_matches_sql,
    at,
    df_from_dicts,
    get_executed_plan,
    make_response,
    collect_sorted,
    get_operators_after_scans,
)

N_PRODUCTS = 2_500
N_HOURS = 72
CORRECTED_EVERY = 100


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory) -> str:
    """Write synthetic hourly prices in time order, plus one batch that raises some prices in every hour."""
    folder = str(tmp_path_factory.mktemp("history"))
    row_index = col("number")
    observations = (
        spark.range(N_PRODUCTS * N_HOURS, numPartitions=3)
        .toDF("number")
        .withColumns(
            {
                "id": row_index.cast("string"),
                "dt": time_literal(START) + lit(HOUR) * floor(row_index / N_PRODUCTS),
                "product_id": row_index % N_PRODUCTS,
                "title": concat(
                    lit("article "), (row_index % N_PRODUCTS).cast("string")
                ),
                "keyword": (row_index % 2).cast("string"),
                "lprice": 1000 + row_index % N_PRODUCTS,
            }
        )
    )
    correction_columns = {
        "arrival_id": row_index,
        "batch_id": lit(1),
        "lprice": col("lprice") + 5000,
    }
    batches = observations.where(row_index % CORRECTED_EVERY == 0).withColumns(
        correction_columns
    )
    input_dfs = {"price_observations": observations, "observation_batches": batches}
    for name, schema in schemas.INPUTS.items():
        input_dfs.get(name, create_empty_df(spark, schema)).to(schema).write.parquet(
            input_path(folder, name)
        )
    return folder


@pytest.fixture
def many_keys(configure) -> None:
    """Set a broadcast threshold too low for the batch ids but high enough for a row bitmap of the history."""
    configure({BROADCAST_THRESHOLD_KEY: "10k"})


@pytest.fixture
def written(monkeypatch) -> list[tuple[str, str]]:
    """Record the table name and executed plan of each write."""
    writes, original_save = [], Table._save

    def record_save(table, *args):
        writes.append((table.layout.name, get_executed_plan(args[-1])))
        return original_save(table, *args)

    monkeypatch.setattr(Table, "_save", record_save)
    return writes


@pytest.fixture
def pinned(spark, monkeypatch) -> list[str]:
    """Record the executed plan of each checkpointed DataFrame."""
    plans, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(get_executed_plan(df)) or original_checkpoint(df),
    )
    return plans


@pytest.fixture
def tied(spark, tmp_path):
    """Product 5 has three rows tied on its latest timestamp; product 10 has its highest id on an older row."""
    rows = [
        ("z", 5, 1, 100),
        ("a", 5, 2, 100),
        ("c", 5, 2, 200),
        ("b", 5, 2, 300),
        ("y", 10, 1, 50),
        ("d", 10, 2, 40),
    ]
    rows = [
        {"id": i, "product_id": p, "dt": at(hour), "lprice": price, "title": str(price)}
        for i, p, hour, price in rows
    ]
    df_from_dicts(spark, schemas.OBSERVATION, rows).write.parquet(
        str(tmp_path / "tied")
    )
    return spark.read.parquet(str(tmp_path / "tied"))


def assert_titles_reduced_before_sort(plans) -> None:
    scans = [
        " ".join(operators)
        for plan in plans
        for operators in get_operators_after_scans(plan, "title")
    ]
    assert scans and all(
        re.search("HashAggregate|BroadcastHashJoin", operators.partition("Sort")[0])
        for operators in scans
    )


def assert_titles_not_shuffled(writes) -> None:
    plans = [plan for name, plan in writes if name == layouts.MERGED_OBSERVATIONS.name]
    scans = [
        operators
        for plan in plans
        for operators in get_operators_after_scans(plan, "title")
    ]
    assert scans and not any("Exchange" in operators for operators in scans)


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_row_mask_splits_rows_exactly_across_multiple_files(
    spark, tmp_path, configure, threshold
):
    configure({BROADCAST_THRESHOLD_KEY: threshold})
    spark.range(80_000, numPartitions=2).write.parquet(str(tmp_path / "some numbers"))
    df = spark.read.parquet(str(tmp_path / "some numbers")).withColumn(
        POSITION_COLUMN, row_position()
    )
    marked_ids = [0, 63, 64, 16_383, 16_384, 39_999, 40_001, 79_999]
    mask = RowMask.of(df.union(df).where(col("id").isin(marked_ids)))
    assert collect_sorted(mask.marked(df), "id") == list(zip(marked_ids))
    assert collect_sorted(mask.unmarked(df), "id") == [
        (row_id,) for row_id in range(80_000) if row_id not in marked_ids
    ]


def test_correction_log_compares_only_overwritten_rows(
    spark, tmp_path, history, many_keys, written, monkeypatch
):
    compared_dfs = []
    original_compare = merges.overwritten_observations
    monkeypatch.setattr(
        merges,
        "overwritten_observations",
        lambda *dfs: compared_dfs.extend(dfs) or original_compare(*dfs),
    )
    store = Store(
        spark,
        str(tmp_path),
        merged_observations=input_path(history, "price_observations"),
    )
    log = merges.upsert_and_log_corrections(
        store, read_input(spark, history, "observation_batches")
    )
    n_corrected = N_PRODUCTS * N_HOURS // CORRECTED_EVERY
    assert (
        collect_sorted(log.selectExpr("lprice - old_lprice", "changed"))
        == [(5000, "lprice")] * n_corrected
    )
    assert [df.count() for df in compared_dfs] == [n_corrected] * 2
    assert_titles_not_shuffled(written)


@pytest.mark.parametrize(
    ("name", "n_tables"), [("shared_store_ledger", 4), ("ingest_by_minute", 1)]
)
def test_collectors_write_large_loads_without_shuffle(
    spark, rough_folder, written, monkeypatch, name, n_tables
):
    monkeypatch.setattr(intake, "in_few_splits", lambda _: False)
    monkeypatch.setattr(tables, "ROWS_PER_FILE", 1)
    monkeypatch.setattr(tables, "_ROWS_WORTH_A_FILE", 1)
    result = getattr(collection, name)(spark, rough_folder)
    assert assert_matches_sql(
        result, rough_folder, getattr(collection_sql, name.upper())
    )
    scans = [
        operators
        for table, plan in written
        if "observations" in table
        for operators in get_operators_after_scans(plan, "title")
    ]
    assert len(scans) == n_tables and not any(
        "Exchange" in operators for operators in scans
    )


def test_single_join_resolves_keyword_types_per_collector(spark):
    responses = df_from_dicts(
        spark,
        schemas.SEARCH_RESPONSE,
        [make_response(n, keyword=k) for n, k in enumerate(["a", "b", None])],
    )
    settings = {
        "list_id": 1,
        "groups_json": '{"grouped": ["a"]}',
        "map_json": '{"b": "mapped"}',
    }
    configs = [
        intake.CollectorConfig("first"),
        intake.CollectorConfig("second", "map_json", "unlisted"),
    ]
    typed_df = intake.with_keyword_types(
        responses,
        df_from_dicts(spark, schemas.INPUTS["watch_lists"], [settings]),
        configs,
    )
    actual = collect_sorted(
        typed_df, "response_id", *(config.type_column for config in configs)
    )
    assert actual == [
        (0, "grouped", "unlisted"),
        (1, None, "mapped"),
        (2, None, "unlisted"),
    ]


def test_keyword_totals_load_and_correct_history_without_shuffle(
    spark, history, many_keys, written, monkeypatch
):
    monkeypatch.setattr(tables, "ROWS_PER_FILE", N_PRODUCTS)
    assert assert_matches_sql(
        monitoring.keyword_totals(spark, history),
        history,
        monitoring_sql.KEYWORD_TOTALS,
    )
    assert_titles_not_shuffled(written)


@pytest.mark.parametrize(("astray_every", "files_an_hour"), [(1, 1), (50, 2)])
def test_out_of_order_rows_are_written_to_one_file_per_hour(
    spark, store, history, astray_every, files_an_hour
):
    df = read_input(spark, history, "price_observations")
    is_out_of_order = col("product_id") % astray_every == 0
    df.where(~is_out_of_order).union(
        df.where(is_out_of_order).repartition(16)
    ).write.parquet(f"{store.root}-mixed")
    table = store.ensure_table(layouts.MERGED_OBSERVATIONS)
    assert (
        table.append_scan(spark.read.parquet(f"{store.root}-mixed")).n_rows
        == N_PRODUCTS * N_HOURS
    )
    assert (
        collect_sorted(table.read(), "id") == collect_sorted(df, "id")
        and len(table.files()) == files_an_hour * N_HOURS
    )


def test_hourly_files_are_compacted_in_parallel_without_shuffle(
    spark, store, history, written, monkeypatch
):
    monkeypatch.setattr(tables, "_GROUPS_A_JOB", 8)
    table = store.ensure_table(layouts.MERGED_OBSERVATIONS)
    table.append_scan(read_input(spark, history, "price_observations"))
    assert (
        upkeep.compact_small_files(table, 16_000)[1]
        == table.read().count()
        == N_PRODUCTS * N_HOURS
    )
    assert collect_sorted(upkeep.count_files_per_day(table), "n_files") == [(4,)] * 3
    assert len({file.rpartition("/part-")[2][:5] for file in table.files()}) >= 8
    assert upkeep.compact_small_files(table, 16_000) == (0, 0)
    assert_titles_not_shuffled(written)


@pytest.mark.parametrize("threshold", ["10m", "10k"])
def test_upsert_does_not_shuffle_unchanged_rows(
    spark, history, configure, written, threshold
):
    configure({BROADCAST_THRESHOLD_KEY: threshold})
    merged_df = storage.replace_by_key(spark, history)
    price_increases = merged_df.groupBy(
        "batch_id", expr("lprice - 1000 - product_id")
    ).agg(count("*"), count_distinct("id"))
    assert collect_sorted(price_increases) == [
        (None, 0, 178_200, 178_200),
        (1, 5000, 1_800, 1_800),
    ]
    assert_titles_not_shuffled(written)


def assert_prices_increased(merged_df) -> None:
    price_increases = merged_df.groupBy(
        "batch_id", expr("lprice - 1000 - product_id")
    ).agg(count("*"), count_distinct("id"))
    assert collect_sorted(price_increases) == [
        (None, 0, 178_200, 178_200),
        (1, 5000, 1_800, 1_800),
    ]


def test_upsert_is_atomic_and_avoids_shuffle_when_mask_exceeds_broadcast_threshold(
    spark, tmp_path, history, configure, written, monkeypatch
):
    configure({BROADCAST_THRESHOLD_KEY: "4k"})
    monkeypatch.setattr(tables, "ROWS_PER_FILE", N_PRODUCTS)
    store = Store(
        spark,
        str(tmp_path),
        merged_observations=input_path(history, "price_observations"),
    )
    table = store.ensure_table(layouts.MERGED_OBSERVATIONS)
    batches = read_input(spark, history, "observation_batches")
    original_save = Table._save

    def fail_on_second_save(target_table, *args):
        if target_table.path == table.path and table.layout.name in dict(written):
            raise InterruptedError
        return original_save(target_table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_save", fail_on_second_save)
        merges.upsert_by_key(store, batches)
    assert collect_sorted(table.read().groupBy("batch_id").count()) == [
        (None, N_PRODUCTS * N_HOURS)
    ]
    merges.upsert_by_key(store, batches)
    assert_prices_increased(table.read())
    assert_titles_not_shuffled(written)


def test_row_mask_chunks_cover_every_row_once(spark, tmp_path, configure):
    configure({BROADCAST_THRESHOLD_KEY: "100"})
    spark.range(6_000, numPartitions=6).write.parquet(str(tmp_path / "some numbers"))
    df = spark.read.parquet(str(tmp_path / "some numbers")).withColumn(
        POSITION_COLUMN, row_position()
    )
    masks = RowMask.of(df.where("id % 7 = 0 AND id < 4000")).portions()
    marked_ids = [
        row_id for mask in masks for (row_id,) in collect_sorted(mask.marked(df), "id")
    ]
    unmarked_ids = [
        row_id
        for mask in masks
        for (row_id,) in collect_sorted(mask.unmarked(df), "id")
    ]
    assert len(masks) > 1 and sorted(marked_ids) == list(range(0, 4_000, 7))
    assert sorted(marked_ids + unmarked_ids) == list(range(6_000))


def test_upsert_does_not_shuffle_hours_spread_across_many_files(
    spark, tmp_path, history, written
):
    read_input(spark, history, "price_observations").repartition(16).write.parquet(
        str(tmp_path / "spread")
    )
    store = Store(
        spark, str(tmp_path / "store"), merged_observations=str(tmp_path / "spread")
    )
    merges.upsert_by_key(store, read_input(spark, history, "observation_batches"))
    table = store.ensure_table(layouts.MERGED_OBSERVATIONS)
    assert_prices_increased(table.read())
    assert_titles_not_shuffled(written)
    with use_small_splits(spark):
        n_tasks = spark.read.parquet(str(tmp_path / "spread")).rdd.getNumPartitions()
    # Each task writes one file of unchanged rows per day, and the batch adds one file per hour.
    assert len(table.files()) == n_tasks * 3 + N_HOURS
    assert collect_sorted(table.read([at(24).date()]).groupBy(table.day).count()) == [
        (at(24).date(), 24 * N_PRODUCTS)
    ]


def test_upsert_prefilters_stored_ids_before_shuffle(spark, history, many_keys, pinned):
    assert_prices_increased(storage.replace_by_key(spark, history))
    scans = [
        operators
        for plan in pinned
        if "_stored#" in plan
        for operators in get_operators_after_scans(plan, "id")
    ]
    assert scans and all(
        "BroadcastHashJoin" in operators[: operators.index("Exchange")]
        for operators in scans
    )


@pytest.mark.parametrize(
    ("threshold", "kind", "most"),
    [
        ("10m", "long", 3_000),
        ("512", "long", 8_000),
        ("-1", "long", 50_000),
        ("10m", "int", 50_000),
    ],
)
def test_bloom_filter_has_no_false_negatives(spark, configure, threshold, kind, most):
    configure({BROADCAST_THRESHOLD_KEY: threshold})
    keys = spark.range(0, 50_000, 25).select(col("id").cast(kind))
    candidate_ids = [
        row_id
        for (row_id,) in KeyBloomFilter(keys, 2_000).sift(spark.range(50_000)).collect()
    ]
    assert len(set(candidate_ids)) == len(candidate_ids) <= most and set(
        candidate_ids
    ) >= set(range(0, 50_000, 25))


def test_anomalies_reflect_corrections_without_shuffling_history(
    spark, history, many_keys, written
):
    changes = monitoring.anomalies_after_corrections(spark, history)
    assert assert_matches_sql(
        changes, history, monitoring_sql.ANOMALIES_AFTER_CORRECTIONS
    )
    assert_titles_not_shuffled(written)


def test_latest_listings_are_selected_without_sorting_history(store, tied, pinned):
    assert collect_sorted(learn_fair_price(store, tied), "product_id", "lprice") == [
        (5, 200),
        (10, 40),
    ]
    assert_titles_reduced_before_sort(pinned)


def test_product_descriptions_are_aggregated_without_sorting_history(tied, pinned):
    descriptions = product_descriptions(tied)
    assert collect_sorted(
        descriptions, "product_id", "title", "n_rows", "last_seen", "is_current"
    ) == [
        (5, "100", 2, at(2), False),
        (5, "200", 1, at(2), True),
        (5, "300", 1, at(2), False),
        (10, "40", 1, at(2), True),
        (10, "50", 1, at(1), False),
    ]
    assert_titles_reduced_before_sort(pinned)


def test_signal_stream_writes_daily_partitions_without_sorting(
    spark, history, monkeypatch
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_save = Table._save
    writer_limits = []
    captured_tables = []

    def record_save(table, *args):
        writer_limits.append(
            [
                int(session.conf.get(conf_key))
                for session in (args[-1].sparkSession, spark)
            ]
        )
        return original_save(table, *args)

    monkeypatch.setattr(Table, "_save", record_save)
    monkeypatch.setattr(
        products, "update_signals", lambda _, table, *__: captured_tables.append(table)
    )
    streams.stream_buy_signals(spark, history)
    assert writer_limits == [[8, 0]]
    assert [
        captured_tables[0].read([at(hour).date()]).count() for hour in (0, 24, 48)
    ] == [24 * N_PRODUCTS] * 3
