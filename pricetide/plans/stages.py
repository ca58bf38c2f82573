"""Downstream pipeline stages, each of which can run independently on existing tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from pricetide.operators.normalize import union_batches
from pricetide.plans import layouts
from pricetide.plans.alerts import (
    DISCOUNT_ALERTS,
    PRICE_DROP_ALERTS,
    AlertType,
    enqueue_all_alerts,
)
from pricetide.plans.audit import assert_warehouse_valid
from pricetide.plans.mart import update_mart
from pricetide.plans.models import KeywordModels
from pricetide.plans.repairs import backfill_missing_hours
from pricetide.plans.retention import archive_old_days
from pricetide.sources.tables import TableSpec, Store, Table


class MissingInputError(LookupError):
    """Raised when a stage's source table has never been written."""


@dataclass(frozen=True)
class Stage:
    """A pipeline step and its default source table."""

    source: TableSpec
    run: Callable[[Store, Table, datetime], object]


def _run_mart_stage(store: Store, source: Table, run_at: datetime) -> None:
    """Update the mart from the warehouse, then queue the price-drop alerts."""
    update_mart(store)
    enqueue_all_alerts(store, run_at, [PRICE_DROP_ALERTS])


def _run_keyword_models_stage(store: Store, source: Table, run_at: datetime) -> None:
    """Update the keyword summary from the observations, then the anomaly model, and validate both."""
    KeywordModels(store).update(source)


def _run_discounts_stage(store: Store, source: Table, run_at: datetime) -> None:
    """Queue ranked discount alerts for the stored signals."""
    enqueue_all_alerts(store, run_at, [DISCOUNT_ALERTS])


def _run_repair_stage(store: Store, source: Table, run_at: datetime) -> None:
    """Backfill missing observation hours from the warehouse."""
    backfill_missing_hours(store, source.read())


def _run_retention_stage(store: Store, source: Table, run_at: datetime) -> None:
    """Archive all but the last seven days of warehouse data."""
    archive_old_days(store)


def _run_audit_stage(store: Store, source: Table, run_at: datetime) -> None:
    """Validate ids, recorded loads and the archive summary against all live and archived rows."""
    assert_warehouse_valid(store)


STAGES = {
    "mart": Stage(layouts.WAREHOUSE, _run_mart_stage),
    "keyword-models": Stage(layouts.OBSERVATIONS, _run_keyword_models_stage),
    "discounts": Stage(layouts.SIGNALS, _run_discounts_stage),
    "repair": Stage(layouts.WAREHOUSE, _run_repair_stage),
    "retention": Stage(layouts.WAREHOUSE, _run_retention_stage),
    "audit": Stage(layouts.WAREHOUSE, _run_audit_stage),
}


def run_stage(store: Store, stage: Stage, source: TableSpec, run_at: datetime) -> None:
    """Run a stage on the `source` table. Idempotent for a given `run_at`."""
    table = store.ensure_table(source)
    if table.is_new:
        raise MissingInputError(f"nothing has been written to {table.path}")
    stage.run(store, table, run_at)


def compute_control_totals(store: Store) -> DataFrame:
    """Compute `n_rows` per reporting `stage` and `output`, plus `control_sum` and `last_dt` for table outputs."""

    def compute_table_totals(layout: TableSpec, sum_column: str) -> DataFrame:
        aggregates = (
            count("*").alias("n_rows"),
            F.sum(sum_column).alias("control_sum"),
            F.max("dt").alias("last_dt"),
        )
        return store.ensure_table(layout).read().agg(*aggregates)

    def count_alerts(alert_type: AlertType) -> DataFrame:
        outbox = store.ensure_table(layouts.OUTBOX).read()
        return outbox.where(col("rule") == alert_type.rule).agg(
            count("*").alias("n_rows")
        )

    outputs = [
        ("mart", "price_mart", compute_table_totals(layouts.MART, "last_price")),
        ("mart", "price_drop_alerts", count_alerts(PRICE_DROP_ALERTS)),
        (
            "keyword_models",
            "keyword_summary",
            compute_table_totals(layouts.KEYWORD_SUMMARY, "avg_price"),
        ),
        (
            "keyword_models",
            "keyword_anomalies",
            compute_table_totals(layouts.KEYWORD_ANOMALIES, "anomal"),
        ),
        ("discounts", "discount_alerts", count_alerts(DISCOUNT_ALERTS)),
    ]
    return union_batches(
        *(
            df.select(lit(stage).alias("stage"), lit(name).alias("output"), "*")
            for stage, name, df in outputs
        )
    )
