"""Archive old warehouse partitions while preserving each product's lifetime price statistics.

Archival takes three writes: copy the rows, update the archive summary, and delete the live rows. The last two use the
archive version as their load id, so any job can detect a partial archival and avoid double-counting rows that are
in both tables.
"""

from __future__ import annotations

import logging
from datetime import date, datetime, time
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from pricetide.functions.numbers import row_hash, truncated_mean
from pricetide.functions.times import DAY, time_literal
from pricetide.operators.mart import merge_lifetime_prices, summarize_prices
from pricetide.plans import layouts
from pricetide.plans.warehouse import record_loads, same_rows_as
from pricetide.scaling.background import alongside
from pricetide.scaling.picks import collect_scalar
from pricetide.sources.tables import Store, Table

log = logging.getLogger(__name__)

KEEP_DAYS = 7


class RetentionResult(NamedTuple):
    """Row counts from a run of `archive_before`."""

    rows_moved: int
    rows_kept: int


def archive_old_days(store: Store, keep_days: int = KEEP_DAYS) -> RetentionResult:
    """Retain the `keep_days` UTC days ending on the warehouse's latest date and archive the rest."""
    if keep_days < 1:
        raise ValueError("the latest day must stay in the warehouse")
    max_dt = collect_scalar(store.ensure_table(layouts.WAREHOUSE).read(), F.max("dt"))
    return (
        archive_before(store, datetime.combine(max_dt, time()) - (keep_days - 1) * DAY)
        if max_dt
        else RetentionResult(0, 0)
    )


def archive_before(store: Store, cutoff: datetime) -> RetentionResult:
    """Move warehouse rows with `dt` before `cutoff` to the archive, even if this empties the warehouse.

    Rows are copied, verified and added to the archive summary before they are deleted. Their ids and runs are also
    recorded before deletion, so later loads never reuse an id or reload a run. Any interrupted archival is completed
    first, regardless of its cutoff. Fully expired day partitions are dropped without rewriting live rows.
    """
    warehouse, archive = map(store.ensure_table, (layouts.WAREHOUSE, layouts.ARCHIVE))
    n_resumed = (
        _delete_archived_live_rows(store)
        if _is_archival_in_progress(warehouse, archive)
        else 0
    )
    is_expired = col("dt") < time_literal(cutoff)
    counts_by_day = dict(
        warehouse.read().where(is_expired).groupBy(warehouse.day).count().collect()
    )
    if days := set(counts_by_day):
        with alongside(store.spark, lambda: record_loads(store)):
            _archive_missing_rows(warehouse.read(days).where(is_expired), archive, days)
            _update_summary(store.ensure_table(layouts.ARCHIVED_LIFETIMES), archive)
        warehouse.replace(
            warehouse.read(days & {cutoff.date()}).where(~is_expired),
            archive.version,
            days,
        )
    result = RetentionResult(n_resumed + sum(counts_by_day.values()), warehouse.count())
    log.info("warehouse: moved %d rows to the archive and kept %d", *result)
    return result


def read_live_and_archived(store: Store) -> DataFrame:
    """Return every row ever loaded into the warehouse exactly once, with `place` set to 'live' or 'archive'."""
    warehouse, archive = map(store.ensure_table, (layouts.WAREHOUSE, layouts.ARCHIVE))
    archived = archive.read()
    live = _read_unarchived_rows(warehouse, archive).select(
        *archived.columns, lit("live").alias("place")
    )
    return live.union(archived.withColumn("place", lit("archive")))


def read_live_and_archive_summary(store: Store) -> tuple[DataFrame, DataFrame]:
    """Return the live warehouse rows and the archive summary, which together cover every row exactly once.

    The archive itself is scanned only while an archival's delete step is pending, and only for days still live.
    """
    warehouse, archive = map(store.ensure_table, (layouts.WAREHOUSE, layouts.ARCHIVE))
    summary = store.ensure_table(layouts.ARCHIVED_LIFETIMES)
    return (
        _read_unarchived_rows(warehouse, archive)
        if summary.holds(archive.version)
        else warehouse.read()
    ), summary.read()


def build_lifetime_report(store: Store) -> DataFrame:
    """Report live and archived row counts and lifetime price statistics per product id, including null."""
    live, summary = read_live_and_archive_summary(store)
    merged = merge_lifetime_prices(summary, *_summarize_and_count(live, "n_live"))
    price_aliases = {
        "first": "first_price",
        "last": "last_price",
        "lowest": "min_price",
        "highest": "max_price",
    }
    return merged.select(
        "productid",
        *(coalesce(name, lit(0)).alias(name) for name in ("n_live", "n_archived")),
        *(
            column
            for stat, name in price_aliases.items()
            for column in (
                col(stat).lprice.alias(name),
                col(stat).dt.alias(f"{name}_dt"),
            )
        ),
        truncated_mean(col("price_sum"), col("n_rows")).alias("avg_price"),
    )


def summarize_archive(archived: DataFrame, *previous_summaries: DataFrame) -> DataFrame:
    """Summarize archived rows and merge the result with any `previous_summaries`."""
    return merge_lifetime_prices(
        *previous_summaries, *_summarize_and_count(archived, "n_archived")
    )


def _is_archival_in_progress(warehouse: Table, archive: Table) -> bool:
    return not (archive.is_new or warehouse.holds(archive.version))


def _delete_archived_live_rows(store: Store) -> int:
    """Delete already archived live rows and return their count. Rows loaded since the interruption are kept."""
    warehouse, archive = map(store.ensure_table, (layouts.WAREHOUSE, layouts.ARCHIVE))
    live = warehouse.read()
    already_archived = _join_archive(
        live, archive, warehouse.days_of(live), "left_semi"
    )
    counts_by_day = dict(already_archived.groupBy(warehouse.day).count().collect())
    days = set(counts_by_day)
    with alongside(store.spark, lambda: record_loads(store)):
        _update_summary(store.ensure_table(layouts.ARCHIVED_LIFETIMES), archive)
    warehouse.replace(
        _join_archive(warehouse.read(days), archive, days, "left_anti"),
        archive.version,
        days,
    )
    return sum(counts_by_day.values())


def _read_unarchived_rows(warehouse: Table, archive: Table) -> DataFrame:
    live = warehouse.read()
    return (
        _join_archive(live, archive, warehouse.days_of(live), "left_anti")
        if _is_archival_in_progress(warehouse, archive)
        else live
    )


def _join_archive(
    rows: DataFrame, archive: Table, days: set[date], how: str
) -> DataFrame:
    """Semi- or anti-join with the archive on id and checksum, so a row matches only if all its values do."""
    archived = archive.read(days)
    checksum = row_hash(archived).alias("checksum")
    return (
        rows.select("*", checksum)
        .join(archived.select("id", checksum), ["id", "checksum"], how)
        .select(*rows.columns)
    )


def _archive_missing_rows(rows: DataFrame, archive: Table, days: set[date]) -> None:
    missing = _join_archive(rows, archive, days, "left_anti")
    archive.append(missing, check=same_rows_as(missing, archive))


def _update_summary(summary: Table, archive: Table) -> None:
    changes = archive.changes_for(summary)
    if changes and changes.removed is None:
        summary.replace(
            summarize_archive(changes.added, summary.read()), archive.version
        )
    else:
        summary.replace(summarize_archive(archive.read()), archive.version)


def _summarize_and_count(
    offers: DataFrame, count_column: str
) -> tuple[DataFrame, DataFrame]:
    return summarize_prices(offers), offers.groupBy("productid").agg(
        count("*").alias(count_column)
    )
