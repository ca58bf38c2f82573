"""Global row numbers and running totals, without moving the table into a single partition.

Each partition computes its own values and adds the total of the preceding partitions as an offset.
Only one number per partition is collected to the driver.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from pricetide.functions.numbers import integer_divide
from pricetide.scaling.checkpoints import pin
from pricetide.scaling.joins import prepare_lookup

# `monotonically_increasing_id` stores a row's index within its partition in this many low bits.
_ROW_INDEX_BITS = 33


def add_row_numbers(
    df: DataFrame, output_col: str, order: Sequence[str | Column] = (), after: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at `after + 1`. Without an `order`, the rows are not shuffled."""
    indexed_df = _place(df, order)
    row_index = col("_slot").bitwiseAND(2**_ROW_INDEX_BITS - 1)
    return indexed_df.withColumn(
        output_col, _partition_offset(indexed_df, lit(1)) + row_index + (after + 1)
    ).drop("_slot")


def add_running_total(
    df: DataFrame, output_col: str, value: Column, order: Sequence[str | Column]
) -> DataFrame:
    """Add the cumulative sum of the integer `value`, up to and including the current row."""
    indexed_df = _place(df, order)
    running_window = (
        Window.partitionBy(_partition_id())
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    value = coalesce(value, lit(0))
    return indexed_df.withColumn(
        output_col,
        _partition_offset(indexed_df, value) + F.sum(value).over(running_window),
    ).drop("_slot")


def split_into_sorted_chunks(
    size: int, df: DataFrame, group_cols: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Sort each group and split it into chunks of `size` rows; the last may be smaller. No chunk spans partitions."""
    numbered_df = add_row_numbers(df, "_number", [*group_cols, *order], after=-1)
    row_index = col("_number")
    if group_cols:
        offsets_df = prepare_lookup(
            numbered_df.groupBy(*group_cols).agg(F.min("_number").alias("_first"))
        )
        numbered_df = numbered_df.join(offsets_df, list(group_cols))
        row_index = row_index - col("_first")
    chunked_df = numbered_df.repartition(
        *group_cols, integer_divide(row_index, lit(size))
    )
    return chunked_df.sortWithinPartitions(*group_cols, "_number").select(*df.columns)


def _place(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    ordered_df = df.orderBy(*order) if order else df
    return pin(ordered_df.withColumn("_slot", monotonically_increasing_id()))


def _partition_id() -> Column:
    return shiftright("_slot", _ROW_INDEX_BITS).cast("int")


def _partition_offset(indexed_df: DataFrame, value: Column) -> Column:
    totals = dict(indexed_df.groupBy(_partition_id()).agg(F.sum(value)).collect())
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    return get(
        from_json(lit(json.dumps(list(offsets))), "array<bigint>"), _partition_id()
    )
