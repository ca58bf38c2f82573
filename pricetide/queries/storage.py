"""Queries that load, merge and maintain the warehouse and observation history tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, substring_index

from pricetide import cli, schemas
from pricetide.functions.times import DAY, HOUR, MINUTE, truncate_time, time_literal
from pricetide.operators import batches, normalize
from pricetide.plans import (
    audit,
    layouts,
    merges,
    repairs,
    retention,
    upkeep,
    warehouse,
)
from pricetide.plans.reports import make_load_id
from pricetide.queries import DEFAULT_RUN_AT, create_store
from pricetide.scaling.background import alongside
from pricetide.scaling.checkpoints import new_scratch_path, pin
from pricetide.scaling.joins import prepare_lookup
from pricetide.scaling.picks import collect_scalar
from pricetide.sources.files import (
    input_path,
    read_input,
    read_json_records,
    write_json_records,
)
from pricetide.sources.tables import PLACE, ROWS_PER_FILE, Store, Table

DEFAULT_LOADED_AT = DEFAULT_RUN_AT + 5 * MINUTE


def warehouse_load(
    spark: SparkSession, folder: str, loaded_at: datetime = DEFAULT_LOADED_AT
) -> DataFrame:
    """Append the staged offers with the next sequential ids and return the full warehouse table."""
    store = create_store(spark, warehouse=input_path(folder, "offer_history"))
    warehouse.load_warehouse(
        store, read_input(spark, folder, "staged_offers"), loaded_at
    )
    return (
        store.ensure_table(layouts.WAREHOUSE)
        .read()
        .select(*schemas.WAREHOUSE_OFFER.names)
    )


def replace_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the pending batches by id and return all observations with the batch that wrote each row."""
    store = create_store(
        spark, merged_observations=input_path(folder, "price_observations")
    )
    merges.upsert_by_key(store, read_input(spark, folder, "observation_batches"))
    return store.ensure_table(layouts.MERGED_OBSERVATIONS).read()


def observation_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Return the existing observations changed by the pending batches, with the old price and changed columns."""
    store = create_store(
        spark, merged_observations=input_path(folder, "price_observations")
    )
    return merges.upsert_and_log_corrections(
        store, read_input(spark, folder, "observation_batches")
    )


def insert_ignore(spark: SparkSession, folder: str) -> DataFrame:
    """Insert pending rows with new ids and return all observations with the batch that inserted each row."""
    store = create_store(
        spark, merged_observations=input_path(folder, "price_observations")
    )
    merges.insert_new_ids(store, read_input(spark, folder, "observation_batches"))
    return store.ensure_table(layouts.MERGED_OBSERVATIONS).read()


def load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the input, ignored and inserted row counts and the resulting table size for each pending batch."""
    existing_df = read_input(spark, folder, "price_observations")
    return batches.load_counts(
        existing_df, read_input(spark, folder, "observation_batches")
    )


def union_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Union the warehouse rows and observations into a single history."""
    observations = read_input(spark, folder, "price_observations")
    return normalize.union_histories(
        read_input(spark, folder, "offer_history"), observations
    )


def json_records(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the staged offers through JSON record files, returning them as the downstream job reads them."""
    records_path = new_scratch_path(spark, "records")
    write_json_records(read_input(spark, folder, "staged_offers"), records_path)
    return read_json_records(spark, records_path, schemas.STAGED_OFFER)


def warehouse_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the warehouse and return one row per offer with its number of copies."""
    store = create_store(spark)
    warehouse.compact_warehouse(store, read_input(spark, folder, "offer_history"))
    return store.ensure_table(layouts.COMPACTED_WAREHOUSE).read()


def history_to_dated_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Write the warehouse as sorted daily partitions and return daily control totals for the written data."""
    return warehouse.copy_by_day(
        create_store(spark), read_input(spark, folder, "offer_history")
    )


def history_retention(
    spark: SparkSession, folder: str, retention_days: int = retention.KEEP_DAYS
) -> DataFrame:
    """Archive expired days and return lifetime price statistics and live and archived row counts per product."""
    store = create_store(spark, warehouse=input_path(folder, "offer_history"))
    retention.archive_old_days(store, retention_days)
    return retention.build_lifetime_report(store)


def warehouse_lifecycle(
    spark: SparkSession,
    folder: str,
    cutoff: datetime = DEFAULT_RUN_AT,
    loaded_at: datetime = DEFAULT_LOADED_AT,
) -> DataFrame:
    """Return all live and archived rows after two overlapping loads, archiving before, between and after them."""
    responses = read_input(spark, folder, "search_responses")
    watch_lists = read_input(spark, folder, "watch_lists")
    incomplete_runs = (
        responses.where(col("fetched_at") >= time_literal(cutoff))
        .select("run_id")
        .distinct()
    )
    completed_responses = responses.join(
        prepare_lookup(incomplete_runs), "run_id", "left_anti"
    )
    store = create_store(spark, warehouse=input_path(folder, "offer_history"))
    retention.archive_before(store, cutoff)
    for batch_df, load_time in (
        (completed_responses, loaded_at),
        (responses, loaded_at + DAY),
    ):
        warehouse.load_runs(Store(spark, store.root), batch_df, watch_lists, load_time)
        retention.archive_before(Store(spark, store.root), cutoff)
    return retention.read_live_and_archived(store)


def loaded_runs(
    spark: SparkSession, folder: str, loaded_at: datetime = DEFAULT_LOADED_AT
) -> DataFrame:
    """Return the recorded row count and id range of each loaded run after archiving all warehouse rows."""
    store = create_store(spark, warehouse=input_path(folder, "offer_history"))
    responses = read_input(spark, folder, "search_responses")
    watch_lists = read_input(spark, folder, "watch_lists")
    warehouse.load_runs(store, responses, watch_lists, loaded_at)
    retention.archive_before(store, datetime.max)
    return store.ensure_table(layouts.LOADED_RUNS).read()


def warehouse_audit(
    spark: SparkSession, folder: str, cutoff: datetime = DEFAULT_RUN_AT
) -> DataFrame:
    """Load, archive and audit the warehouse, counting the checked and failed ids, loads or products per rule."""
    store = create_store(spark, warehouse=input_path(folder, "offer_history"))
    responses = read_input(spark, folder, "search_responses")
    watch_lists = read_input(spark, folder, "watch_lists")
    warehouse.load_runs(store, responses, watch_lists, DEFAULT_LOADED_AT)
    retention.archive_before(store, cutoff)
    return audit.audit_warehouse(store)


def store_upkeep(
    spark: SparkSession, folder: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Run table maintenance on a store built from many small loads.

    Return control totals and the file counts before and after maintenance for each history table and day.
    """
    store = create_store(spark)
    offers, observations = map(
        store.ensure_table, (layouts.WAREHOUSE, layouts.MERGED_OBSERVATIONS)
    )
    with alongside(
        spark,
        lambda: _append_in_load_batches(
            offers, read_input(spark, folder, "offer_history")
        ),
    ):
        observations.append_scan(read_input(spark, folder, "price_observations"))
        merges.upsert_by_key(store, read_input(spark, folder, "observation_batches"))
    tables = {"warehouse": offers, "observations": observations}
    files_before = {
        name: pin(upkeep.count_files_per_day(table)) for name, table in tables.items()
    }
    if cli.main(
        ["upkeep", "--store", store.root, "--rows-per-file", str(rows_per_file)], spark
    ):
        raise RuntimeError("the upkeep failed")
    # The daily partition directory and file name together uniquely identify a file.
    is_obsolete = substring_index(PLACE, "/", -2) == substring_index("path", "/", -2)
    obsolete_files = prepare_lookup(
        store.ensure_table(layouts.OBSOLETE_FILES).read().select("path")
    )

    def compute_daily_stats(name: str, table: Table) -> DataFrame:
        stats = (
            table.read(located=True)
            .join(obsolete_files, is_obsolete, "anti")
            .groupBy(table.day.alias("day"))
            .agg(
                count("*").alias("n_rows"),
                count_distinct("id").alias("n_ids"),
                F.sum("lprice").alias("price_sum"),
                F.max("dt").alias("last_dt"),
            )
        )
        for counts, column in (
            (files_before[name], "files_before"),
            (upkeep.count_files_per_day(table), "files_after"),
        ):
            stats = stats.join(counts.toDF("day", column), "day")
        return stats.select(lit(name).alias("table_name"), "*")

    return normalize.union_batches(
        *(compute_daily_stats(*item) for item in tables.items())
    )


def repair_missed_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill each keyword's missing hours from the warehouse and return the added observations."""
    store = create_store(spark, observations=input_path(folder, "price_observations"))
    backfilled_df = repairs.backfill_missing_hours(
        store, read_input(spark, folder, "offer_history")
    )
    return backfilled_df.select(*schemas.OBSERVATION.names, "warehouse_id")


def _append_in_load_batches(table: Table, history: DataFrame) -> None:
    """Append `history` unchanged: older rows in one batch, then the last load day in hourly batches."""
    load_hour = truncate_time(col("inserted_at"), HOUR)
    is_recent = col("inserted_at") >= time_literal(
        collect_scalar(history, truncate_time(F.max("inserted_at"), DAY))
    )
    table.append(history.where(~is_recent), "earlier")
    recent_df = pin(history.where(is_recent))
    for (hour_start,) in sorted(recent_df.select(load_hour).distinct().collect()):
        table.append(
            recent_df.where(load_hour == time_literal(hour_start)),
            make_load_id("load", hour_start),
        )
