"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from pricetide.scaling.series import Series, WindowFrame, WindowAggregate

FREQUENCY_COLUMN = "frequency"


def grouped_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    **extra_aggs: Column,
) -> DataFrame:
    """Return each group's exact median of the non-null `value_col` values as `output_col`, and their count as `n_rows`.

    Spark's built-in `median` holds all distinct values of a group in one task's memory. This function builds
    a frequency table instead and locates the median by cumulative count. `extra_aggs` are additional
    aggregates over the frequency table, which has the columns `value_col` and `FREQUENCY_COLUMN`.
    """
    counts_df = (
        df.where(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias(FREQUENCY_COLUMN))
    )
    cumulative_df = (
        Series.pinned(counts_df, keys, [value_col])
        .totals(
            _up_to=WindowAggregate(F.sum, col(FREQUENCY_COLUMN)),
            _all=WindowAggregate(F.sum, col(FREQUENCY_COLUMN), WindowFrame.WHOLE),
        )
        .rows
    )
    n_below = col("_up_to") - col(FREQUENCY_COLUMN)
    is_middle_value = (2 * n_below <= col("_all")) & (2 * col("_up_to") >= col("_all"))
    return cumulative_df.groupBy(*keys).agg(
        avg(when(is_middle_value, col(value_col))).alias(output_col),
        F.sum(FREQUENCY_COLUMN).alias("n_rows"),
        *(agg.alias(name) for name, agg in extra_aggs.items()),
    )
