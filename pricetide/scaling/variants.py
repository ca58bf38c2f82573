"""Latest record per key in a history of mostly repeated values, without sorting the full history.

Aggregating a string or a whole row forces a sort-based aggregation of each task's entire input. Grouping by those
values and keeping only the latest timestamp needs just one entry per variant (distinct combination of values).
Individual rows are compared only when variants tie on that timestamp.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from pricetide.scaling.checkpoints import pin
from pricetide.scaling.joins import apply_join_hint, checkpoint_with_size
from pricetide.scaling.picks import last_per_key


def get_latest_values(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Return the latest row per key. `order` is a timestamp followed by tie-breakers, which the result omits."""
    variants_df = df.groupBy(*df.drop(*order).columns).agg(
        F.max(order[0]).alias(order[0])
    )
    return get_latest_variants(pin(variants_df), df, key, order)


def get_latest_variants(
    variants_df: DataFrame, df: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Return the variant of each key's latest row.

    `variants_df` is checkpointed and holds the distinct values of `df`, each with its latest timestamp.
    """
    time_col, *tie_breakers = order
    join_key = struct(key, time_col)
    latest_counts_df = last_per_key(
        variants_df.groupBy(key, time_col).agg(count("*").alias("_n")),
        [key],
        [time_col],
    )
    tied_keys_df, n_bytes = checkpoint_with_size(
        latest_counts_df.where(col("_n") > 1).select(join_key.alias("_tied"))
    )
    if not n_bytes:
        return last_per_key(variants_df, [key], [time_col])
    tied_rows_df = df.join(
        apply_join_hint(tied_keys_df, n_bytes), join_key == col("_tied"), "left_semi"
    )
    # Variants have null tie-breakers, so source rows with the same timestamp take precedence.
    candidates_df = variants_df.unionByName(
        tied_rows_df.select(*variants_df.columns, *tie_breakers),
        allowMissingColumns=True,
    )
    return last_per_key(candidates_df, [key], order).drop(*tie_breakers)
