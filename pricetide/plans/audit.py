"""Check that the warehouse, its archive and their metadata are consistent.

Parquet does not enforce primary keys, and obsolete files are deleted externally. The audit detects constraint
violations and data lost to incorrect cleanup. It scans the full history, so it suits a weekly schedule.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from pricetide.functions.numbers import row_hash
from pricetide.operators.normalize import union_batches
from pricetide.plans import layouts
from pricetide.plans.retention import read_live_and_archived, summarize_archive
from pricetide.scaling.checkpoints import pin
from pricetide.scaling.joins import apply_join_hint, checkpoint_with_size
from pricetide.sources.serials import HighWaterMark
from pricetide.sources.tables import Store

log = logging.getLogger(__name__)


class AuditFailedError(RuntimeError):
    """Raised when the stored history violates an audit rule."""


def audit_warehouse(store: Store) -> DataFrame:
    """Return `n_checked` and `n_failed` per `rule`, and overwrite `audit_findings` with the failing subjects.

    * `id_used_once`: each id is non-null, unique across live and archived rows, and at or below the high-water mark.
    * `load_complete`: no rows are missing from the runs recorded under each load timestamp.
    * `summary_true`: each product's archive summary matches its archived rows. If a retention job is interrupted
      right after its copy step, this check fails until the job is rerun.

    Rules with nothing to check are omitted. No other table is written.
    """
    history = read_live_and_archived(store)
    results = union_batches(
        _ids(store, history), _audit_loads(store, history), _audit_products(store)
    )
    # Null out passing subjects so partial aggregation collapses them to one row per rule before the shuffle.
    subject = when(col("failed"), col("subject")).alias("subject")
    counts = pin(results.groupBy("rule", "failed", subject).count())
    store.ensure_table(layouts.AUDIT_FINDINGS).replace(counts.where("failed"))
    return counts.groupBy("rule").agg(
        F.sum("count").alias("n_checked"), count_if("failed").alias("n_failed")
    )


def assert_warehouse_valid(store: Store) -> None:
    """Log the results of `audit_warehouse` and raise `AuditFailedError` if any check fails."""
    report = sorted(audit_warehouse(store).collect())
    for row in report:
        log.info("%s: checked %d, of which %d failed", *row)
    if failed_rules := [row.rule for row in report if row.n_failed]:
        raise AuditFailedError(
            f"{', '.join(failed_rules)}; see the table {layouts.AUDIT_FINDINGS.name}"
        )


def _ids(store: Store, history: DataFrame) -> DataFrame:
    high_water_mark = HighWaterMark(store.ensure_table(layouts.WAREHOUSE)).value() or 0
    is_valid = (col("count") == 1) & (col("id") <= high_water_mark)
    return _build_audit_results(
        "id_used_once", history.groupBy("id").count(), "id", is_valid
    )


def _audit_loads(store: Store, history: DataFrame) -> DataFrame:
    """Check row counts per load, since the archive has no run ids and a load's runs may have interleaved row ids."""
    runs = store.ensure_table(layouts.LOADED_RUNS).read().groupBy("inserted_at")
    id_range = F.min("first_id").alias("first_id"), F.max("last_id").alias("last_id")
    loads, n_bytes = checkpoint_with_size(
        runs.agg(F.sum("n_rows").alias("n_rows"), *id_range)
    )
    joined = history.select("id", "inserted_at").join(
        apply_join_hint(loads, n_bytes), "inserted_at"
    )
    counts = (
        joined.where(col("id").between(col("first_id"), col("last_id")))
        .groupBy("inserted_at")
        .count()
    )
    is_valid = col("count") >= col("n_rows")
    return _build_audit_results(
        "load_complete",
        loads.join(counts, "inserted_at", "left"),
        "inserted_at",
        is_valid,
    )


def _audit_products(store: Store) -> DataFrame:
    stored = store.ensure_table(layouts.ARCHIVED_LIFETIMES).read()
    expected = summarize_archive(store.ensure_table(layouts.ARCHIVE).read()).to(
        stored.schema
    )
    checksum = row_hash(stored)
    hashes = stored.select("productid", checksum.alias("stored")), expected.select(
        "productid", checksum.alias("fresh")
    )
    products = union_batches(*hashes).groupBy("productid")
    compared = products.agg(
        ((count("*") == 2) & (F.max("stored") == F.max("fresh"))).alias("agree")
    )
    return _build_audit_results("summary_true", compared, "productid", col("agree"))


def _build_audit_results(
    rule: str, df: DataFrame, subject_col: str, is_valid: Column
) -> DataFrame:
    failed = ~coalesce(is_valid, lit(False))
    subject = col(subject_col).cast("string").alias("subject")
    return df.select(lit(rule).alias("rule"), subject, failed.alias("failed"))
