"""Selection of one row per key by aggregation, so that hot keys are partially aggregated before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the entire first row for each key, in ascending `order` with nulls first."""
    return _select_per_key(min_by, rows, key, order)


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the entire last row for each key, in ascending `order` with nulls first."""
    return _select_per_key(max_by, rows, key, order)


def collect_scalar(rows: DataFrame, aggregate: Column) -> Any:
    """Collect a global aggregate as a Python value. Used as a literal, it can be pushed down to a scan."""
    return rows.agg(aggregate).collect()[0][0]


def _select_per_key(
    agg_fn: Callable[[Column, Column], Column],
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str | Column],
) -> DataFrame:
    value_struct = struct(*(name for name in rows.columns if name not in key))
    selected_df = rows.groupBy(*key).agg(
        agg_fn(value_struct, struct(*order)).alias("_row")
    )
    return selected_df.select(*key, "_row.*").select(*rows.columns)
