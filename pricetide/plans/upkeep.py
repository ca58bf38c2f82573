"""Small-file compaction for tables that are written hourly.

Each load creates a directory with a few small files. Maintenance compacts the small files in day partitions that have
more files than their row count requires and leaves all others untouched, so its cost scales with recent loads rather
than total history. It deletes nothing: obsolete files are listed for cleanup by someone with delete permission.
"""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from pricetide.operators.normalize import union_batches
from pricetide.plans import layouts
from pricetide.plans.alerts import list_committed_journal_files
from pricetide.plans.warehouse import record_loads, same_rows_as
from pricetide.sources.files import get_file_sizes, create_empty_df
from pricetide.sources.tables import (
    PLACE,
    ROWS_PER_FILE,
    Store,
    Table,
    day_of,
    within_table,
)
from pricetide.sources.writes import full_refresh

log = logging.getLogger(__name__)


class MaintenanceResult(NamedTuple):
    """Compaction metrics and obsolete file totals for a table."""

    table: str
    files_merged: int
    rows_rewritten: int
    obsolete_files: int
    obsolete_bytes: int


def run_store_maintenance(
    store: Store, rows_per_file: int = ROWS_PER_FILE
) -> list[MaintenanceResult]:
    """Compact every table's small files and record unreferenced files in the `obsolete_files` table.

    Data is unchanged, and an interruption leaves each table either untouched or fully compacted. Load ids are
    preserved, so retries remain idempotent. Up-to-date derived tables continue incrementally, while stale ones are
    rebuilt on their next update, so neither needs obsolete files. Like every job, this assumes a single writer.
    """
    if rows_per_file < 1:
        raise ValueError("a file must hold at least one row")
    if layouts.WAREHOUSE.name in (table.layout.name for table in store.tables()):
        record_loads(store)
    tables = store.tables()
    compactions = {
        table.layout.name: compact_small_files(table, rows_per_file)
        for table in tables
        if not _is_obsolete_files_table(table)
    }
    obsolete = union_batches(
        create_empty_df(store.spark, layouts.OBSOLETE_FILES.schema),
        *map(obsolete_files, tables),
    )
    report = full_refresh(
        store.ensure_table(layouts.OBSOLETE_FILES), obsolete.hint("rebalance")
    )
    totals = {
        name: sums
        for name, *sums in report.groupBy("table_name")
        .agg(count("*"), F.sum("n_bytes"))
        .collect()
    }
    results = [
        MaintenanceResult(name, *counts, *totals.get(name, (0, 0)))
        for name, counts in compactions.items()
    ]
    for result in results:
        log.info(
            "%s: merged %d files with %d rows; %d files with %d bytes are obsolete",
            *result,
        )
    return results


def compact_small_files(
    table: Table, rows_per_file: int = ROWS_PER_FILE
) -> tuple[int, int]:
    """Compact fragmented day partitions and return the number of files merged and rows rewritten.

    Compacted files are read back and verified against the originals before commit. They are ordered by time unless
    the table defines its own sort order, so a later correction to one hour rewrites few files. Hourly files need no
    shuffle for this: they are concatenated whole into files with fewer than twice `rows_per_file` rows.
    """
    small_files = _find_small_files(table, rows_per_file)
    if not small_files and table.n_writes <= 1:
        return 0, 0
    check = same_rows_as(table.rows_at(small_files), table)
    if small_files and table.layout.by_hour and not table.layout.sorted_by:
        return (
            len(small_files),
            table.concatenate(
                _plan_compaction_groups(small_files, rows_per_file), check
            ).n_rows,
        )
    return len(small_files), table.compact(small_files, rows_per_file, check).n_rows


def obsolete_files(table: Table) -> DataFrame:
    """Return `table_name`, `path` and `n_bytes` for each data file that the table no longer references."""
    paths = table.superseded()
    if table.layout.name == layouts.DELIVERIES.name:
        paths += list_committed_journal_files(table)
    return get_file_sizes(table.spark, paths).withColumn(
        "table_name", lit(table.layout.name)
    )


def count_files_per_day(table: Table) -> DataFrame:
    """Count non-empty files (`n_files`) per `day` of a date-partitioned table, excluding seed files."""
    rows_with_paths = table.read(with_seed=False, located=True)
    return rows_with_paths.groupBy(table.day.alias("day")).agg(
        count_distinct(PLACE).alias("n_files")
    )


def _plan_compaction_groups(
    row_counts: dict[str, int], rows_per_file: int
) -> list[list[str]]:
    """Group each day's files in hour order. All but the day's last group have at least `rows_per_file` rows."""
    groups, n_rows = [], 0
    for file in sorted(row_counts, key=lambda file: file.split("/")[-2:]):
        if (
            not groups
            or day_of(file) != day_of(groups[-1][0])
            or (n_rows >= rows_per_file and row_counts[file])
        ):
            groups.append([])
            n_rows = 0
        groups[-1].append(file)
        n_rows += row_counts[file]
    return groups


def _find_small_files(table: Table, rows_per_file: int) -> dict[str, int]:
    """Map each file to compact to its row count. Files of a patched table override each other and count as 0."""

    def is_fragmented(n_files: int, n_rows: int) -> bool:
        return n_files > max(math.ceil(n_rows / rows_per_file), 1)

    files = table.files()
    if table.layout.patched:
        return (
            dict.fromkeys(files, 0) if is_fragmented(len(files), table.count()) else {}
        )
    row_counts_by_day: dict[date | None, dict[str, int]] = defaultdict(dict)
    for file in files:
        row_counts_by_day[day_of(file)][file] = 0
    if multi_file_days := [
        day for day, counts in row_counts_by_day.items() if len(counts) > 1
    ]:
        # This reads only the file footers, not the column data.
        for path, n_rows in (
            table.read(multi_file_days, with_seed=False, located=True)
            .groupBy(PLACE)
            .count()
            .collect()
        ):
            row_counts_by_day[day_of(path)][within_table(path)] = n_rows
    fragmented = (
        counts
        for counts in row_counts_by_day.values()
        if is_fragmented(len(counts), sum(counts.values()))
    )
    return {
        file: n_rows
        for counts in fragmented
        for file, n_rows in counts.items()
        if n_rows < rows_per_file
    }


def _is_obsolete_files_table(table: Table) -> bool:
    return table.layout.name == layouts.OBSOLETE_FILES.name
