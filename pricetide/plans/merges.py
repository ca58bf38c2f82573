"""Merge batches of observations, such as corrections and late-arriving polls, into a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricetide.operators.batches import (
    overwritten_observations,
    find_duplicate_ids,
    get_latest_accepted_rows,
)
from pricetide.plans import layouts
from pricetide.plans.reports import LoadReport, report_load
from pricetide.scaling.background import alongside
from pricetide.scaling.joins import prepare_semi_join_keys, checkpoint_with_size
from pricetide.scaling.masks import find_changed_rows
from pricetide.sources.tables import PLACE, Store, Table
from pricetide.sources.writes import insert_ignore, replace_older


def upsert_by_key(store: Store, batches: DataFrame) -> LoadReport:
    """Upsert batches by id, in `batch_id` order.

    A batch with duplicate ids is rejected entirely and recorded along with those ids.
    """
    target, rejection_table = map(
        store.ensure_table, (layouts.MERGED_OBSERVATIONS, layouts.REJECTED_BATCHES)
    )
    return report_load(
        target,
        upsert_accepted_batches(
            target, batches, rejection_table, find_duplicate_ids(batches)
        ),
    )


def upsert_and_log_corrections(store: Store, batches: DataFrame) -> DataFrame:
    """Run `upsert_by_key`, log the overwritten values to the `corrections` table, and return that table.

    The log is built by reading only the files that the merge rewrote. If the job is interrupted between the merge and
    the log write, the next call backfills the missing entries, unless the table has been compacted in the meantime.
    """
    target, corrections = map(
        store.ensure_table, (layouts.MERGED_OBSERVATIONS, layouts.CORRECTIONS)
    )

    def sync_corrections() -> None:
        added, removed = target.changes_for(corrections, located=True) or (None, None)
        if removed is None:
            corrections.append(corrections.read([]), target.version)
            return
        # Most rows in a rewritten file are unchanged, so filter them out before comparing full rows.
        added, removed = find_changed_rows(
            added.drop(PLACE), removed.drop(PLACE), target.layout.key, "batch_id"
        )
        corrections.append(overwritten_observations(added, removed), target.version)

    sync_corrections()
    upsert_by_key(store, batches)
    sync_corrections()
    return corrections.read()


def insert_new_ids(store: Store, batches: DataFrame) -> LoadReport:
    """Insert ids not yet in the table, keeping the first row per id ordered by `batch_id`, then `arrival_id`."""
    target = store.ensure_table(layouts.MERGED_OBSERVATIONS)
    return report_load(
        target,
        insert_ignore(target, batches, first_by=["batch_id", "arrival_id"]).n_rows,
    )


def upsert_accepted_batches(
    target: Table, batches: DataFrame, rejection_table: Table, rejections: DataFrame
) -> int:
    """Record the rejections and upsert all other batches in a single write. Return the number of rows written.

    The last key column of `rejection_table` identifies the batch. It is also stored on target rows as their
    version, so a late-arriving batch never overwrites a newer one.
    """
    batch_col = rejection_table.layout.key[-1]
    rejections, n_bytes = checkpoint_with_size(rejections)
    with alongside(target.spark, lambda: insert_ignore(rejection_table, rejections)):
        accepted = get_latest_accepted_rows(
            batches,
            prepare_semi_join_keys(rejections.select(batch_col), n_bytes),
            batch_col,
        )
        return replace_older(target, accepted, version=batch_col)
