"""Load metrics and load ids."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pricetide.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """The number of rows written by a load and the table's resulting row count."""

    table: str
    rows_loaded: int
    total_rows: int


def report_load(target: Table, rows_loaded: int) -> LoadReport:
    """Log and return the row counts for a load."""
    report = LoadReport(target.layout.name, rows_loaded, target.count())
    log.info(
        "%s: loaded %d rows, %d in total",
        report.table,
        report.rows_loaded,
        report.total_rows,
    )
    return report


def make_load_id(step: str, run_at: datetime) -> str:
    """Build a deterministic load id for a step of a scheduled run, so that retries are idempotent."""
    return f"{step}-{run_at:%Y%m%dT%H%M%S}"
