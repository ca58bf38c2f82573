"""Deduplication of wide tables that have few duplicate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from pricetide.scaling.joins import apply_join_hint, matching, checkpoint_with_size
from pricetide.scaling.picks import last_per_key


def deduplicate_by_key(
    df: DataFrame, key: str, order: Sequence[str | Column]
) -> DataFrame:
    """Deduplicate rows that share a non-null key, keeping the last in ascending `order`.

    Duplicate keys are found from the key column alone, and only their rows are compared. If there are
    no duplicates, the other columns are never shuffled.
    """
    counts_df = df.where(col(key).isNotNull()).groupBy(key).agg(count("*").alias("_n"))
    duplicate_keys_df, n_bytes = checkpoint_with_size(
        counts_df.where(col("_n") > 1).select(key)
    )
    if not n_bytes:
        return df
    duplicate_keys_df = apply_join_hint(duplicate_keys_df, n_bytes)
    unique_df = df.join(duplicate_keys_df, key, "left_anti")
    return last_per_key(matching(df, duplicate_keys_df, key), [key], order).unionByName(
        unique_df
    )
