"""Strategies for writing a batch to a table. Each one is a single atomic commit."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    lit,
)

from pricetide.functions.times import time_literal
from pricetide.scaling.checkpoints import checkpoint_with_metrics
from pricetide.scaling.joins import (
    estimate_byte_size,
    fits_broadcast,
    apply_join_hint,
    prepare_semi_join_keys,
)
from pricetide.scaling.masks import (
    POSITION_COLUMN,
    KeyBloomFilter,
    RowMask,
    select_row_per_key,
)
from pricetide.scaling.numbering import add_row_numbers
from pricetide.scaling.picks import first_per_key
from pricetide.sources.serials import HighWaterMark
from pricetide.sources.tables import PLACE, WriteResult, Table

_MAX_ERROR_EXAMPLES = 5


class KeyViolationError(ValueError):
    """Raised when rows contain a null or duplicate key."""


def validate_primary_key(rows: DataFrame, key: Sequence[str], description: str) -> None:
    """Raise `KeyViolationError` with a few examples if any key is null or duplicated."""
    has_null = array_contains(array(*(col(name).isNull() for name in key)), True)
    violations = (
        rows.groupBy(*key)
        .count()
        .where(has_null | (col("count") > 1))
        .take(_MAX_ERROR_EXAMPLES)
    )
    if violations:
        raise KeyViolationError(
            f"{description} has null or repeated keys, such as {[row.asDict() for row in violations]}"
        )


@dataclass(frozen=True)
class KeyedBatch:
    """A checkpointed batch of incoming rows, with the metadata needed to merge it into a table by key."""

    target: Table
    key: list[str]
    rows: DataFrame
    n_rows: int
    days: set[date] | None
    keys: DataFrame
    has_few_keys: bool

    @classmethod
    def of(cls, target: Table, rows: DataFrame, key: Sequence[str] = ()) -> KeyedBatch:
        """Checkpoint `rows` and collect batch metrics. `key` defaults to the target table's key."""
        key = list(key or target.layout.key)
        rows = rows.drop(POSITION_COLUMN)
        days = collect_set(target.day) if target.layout.dated_by else lit(None)
        rows, n_rows, key_bytes, days = checkpoint_with_metrics(
            rows, count("*"), estimate_byte_size(rows.select(*key)), days
        )
        keys = prepare_semi_join_keys(rows.select(*key), key_bytes)
        days = None if days is None else set(days)
        return cls(
            target,
            key,
            rows,
            n_rows,
            days,
            keys,
            fits_broadcast(rows.sparkSession, key_bytes),
        )

    def stored_matches(self, located: bool = False) -> DataFrame:
        """Return the target rows whose key appears in the batch."""
        bloom_filter = (
            None
            if self.has_few_keys
            else KeyBloomFilter(self.rows.select(*self.key), self.n_rows)
        )
        return self.target.rows_with(
            self.keys, self.target.days_with_keys_of(self.days), located, bloom_filter
        )

    def keeping(self, condition: Column) -> KeyedBatch:
        """Filter the batch's rows but retain all its keys, so `replace` deletes the keys of filtered-out rows."""
        return replace(self, rows=self.rows.where(condition))

    def replace(
        self, load_id: str | None = None, matched_df: DataFrame | None = None
    ) -> None:
        """Replace the matching target rows (`stored_matches`) with the batch.

        Only the files and seed hours that contain a match are rewritten. Precomputed matches can be passed as
        `matched_df`, which must include `PLACE` if the batch `has_few_keys`, and `POSITION_COLUMN` otherwise.
        """
        target = self.target
        if not self.n_rows:
            return
        if target.layout.patched or target.is_new:
            target.append(self.rows, load_id)
            return
        locations, retained_chunks = self._places_and_kept(
            self.stored_matches(located=True) if matched_df is None else matched_df
        )
        if locations:
            target.replace(self.rows, load_id, places=locations, kept=retained_chunks)
        else:
            target.append(self.rows, load_id)

    def _places_and_kept(
        self, matched_df: DataFrame
    ) -> tuple[list[str], list[DataFrame]]:
        """Return the locations to rewrite and, in chunks, the rows to retain from them.

        Large key sets use row masks, because an anti-join would shuffle the retained rows.
        """
        target = self.target
        if self.has_few_keys:
            locations = _collect_locations(matched_df)
            return locations, [
                target.rows_at(locations, located=True).join(
                    self.keys, self.key, "left_anti"
                )
            ]
        masks = RowMask.of(matched_df).portions()
        existing_df = target.read(target.days_with_keys_of(self.days), located=True)
        locations = sorted(
            {
                location
                for mask in masks
                for location in _collect_locations(mask.marked(existing_df))
            }
        )
        affected_df = target.rows_at(locations, located=True)
        return locations, [mask.unmarked(affected_df) for mask in masks]


def full_refresh(
    target: Table, rows: DataFrame, load_id: str | None = None
) -> DataFrame:
    """Overwrite a derived table, even if `rows` is empty, and return the written rows."""
    return target.replace(rows, load_id).rows


def overwrite_staging(target: Table, rows: DataFrame, per: Sequence[str] = ()) -> int:
    """Overwrite a staging table, or only the rows that match an incoming row on the `per` columns.

    An empty batch leaves the table unchanged. Returns the number of incoming rows.
    """
    if per:
        return upsert_unchecked(target, rows, per)
    rows, n_rows = checkpoint_with_metrics(rows, count("*"))
    return target.replace(rows).n_rows if n_rows else 0


def assign_row_ids(
    rows: DataFrame, last_id: int, order_by: Sequence[str] = ()
) -> DataFrame:
    """Assign consecutive ids starting at `last_id + 1`."""
    return add_row_numbers(rows, "id", order_by, last_id)


def append_history(
    target: Table,
    rows: DataFrame,
    loaded_at: datetime,
    load_id: str | None = None,
    order_by: Sequence[str] = (),
) -> WriteResult:
    """Append all rows with a sequential `id` and an `inserted_at` timestamp, once per `load_id`.

    Ids continue from the table's high-water mark. A failed load does not consume any ids.
    """
    if target.holds(load_id):
        return target.loaded(load_id)
    high_water_mark = HighWaterMark(target)
    last_id = high_water_mark.value() or 0
    numbered_df = assign_row_ids(rows, last_id, order_by)
    result = target.append(
        numbered_df.withColumn("inserted_at", time_literal(loaded_at)), load_id
    )
    if result.n_rows:
        high_water_mark.record(last_id + result.n_rows)
    return result


def insert_ignore(
    target: Table,
    rows: DataFrame,
    first_by: Sequence[str | Column] = (),
    load_id: str | None = None,
) -> WriteResult:
    """Insert the rows whose key is not yet in the table. Existing rows are never updated.

    If the batch may contain duplicate keys, pass `first_by` to keep the first row per key in that order.
    """
    if target.holds(load_id):
        return target.loaded(load_id)
    if first_by:
        rows = select_row_per_key(first_per_key, rows, target.layout.key, first_by)
    if target.is_new:
        return _write_initial_load(target, rows, load_id)
    batch = KeyedBatch.of(target, rows)
    return target.append(
        batch.rows.join(
            batch.stored_matches().select(*batch.key), batch.key, "left_anti"
        ),
        load_id,
    )


def upsert(
    target: Table,
    rows: DataFrame,
    first_by: Sequence[str | Column] = (),
    load_id: str | None = None,
) -> int:
    """Insert new keys, fully overwrite matching rows, and keep the rest. Returns the number of rows upserted.

    A null or duplicate key raises `KeyViolationError` before anything is written. Pass `first_by` to
    deduplicate the batch beforehand, keeping the first row per key in that order.
    """
    batch = KeyedBatch.of(
        target, first_per_key(rows, target.layout.key, first_by) if first_by else rows
    )
    validate_primary_key(batch.rows, batch.key, f"the batch for {target.layout.name}")
    batch.replace(load_id)
    return batch.n_rows


def upsert_unchecked(
    target: Table, rows: DataFrame, key: Sequence[str] = (), load_id: str | None = None
) -> int:
    """`upsert` without key validation, for keys that are unique by construction or that identify groups of rows."""
    if target.is_new:
        return target.append(rows, load_id).n_rows
    batch = KeyedBatch.of(target, rows, key)
    batch.replace(load_id)
    return batch.n_rows


def replace_older(
    target: Table, rows: DataFrame, version: str, load_id: str | None = None
) -> int:
    """Like `upsert_unchecked`, but an existing row with a non-null `version` is only replaced by a higher version.

    This makes loads idempotent and safe to apply out of order.
    """
    if target.is_new:
        return _write_initial_load(target, rows, load_id).n_rows
    batch = KeyedBatch.of(target, rows)
    location_col = PLACE if batch.has_few_keys else POSITION_COLUMN
    existing_df = batch.stored_matches(located=True).select(
        *batch.key, col(version).alias("_stored"), location_col
    )
    is_outdated = coalesce(col(version) <= col("_stored"), lit(False))
    matched_df, n_bytes = checkpoint_with_metrics(
        batch.rows.select(*batch.key, version).join(existing_df, batch.key),
        estimate_byte_size(batch.keys, is_outdated),
    )
    if n_bytes:
        outdated_keys = apply_join_hint(
            matched_df.where(is_outdated).select(*batch.key), n_bytes
        )
        newer_batch = KeyedBatch.of(
            target, batch.rows.join(outdated_keys, batch.key, "left_anti")
        )
        batch = replace(newer_batch, has_few_keys=batch.has_few_keys)
    batch.replace(load_id, matched_df.where(~is_outdated))
    return batch.n_rows


def _write_initial_load(
    target: Table, rows: DataFrame, load_id: str | None
) -> WriteResult:
    return (
        target.append_scan(rows, load_id)
        if POSITION_COLUMN in rows.columns
        else target.append(rows, load_id)
    )


def _collect_locations(located: DataFrame) -> list[str]:
    return [location for (location,) in located.select(PLACE).distinct().collect()]
