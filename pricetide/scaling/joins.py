"""Skew-tolerant joins that always measure a side before broadcasting it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from pricetide.scaling.checkpoints import checkpoint_with_metrics
from pricetide.scaling.picks import collect_scalar
from pricetide.session import get_setting_bytes, get_parallelism

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"

TILE_ROWS = 512

# Spark compares its threshold with compressed file and shuffle sizes. Sizes estimated here are uncompressed.
_COMPRESSION_RATIO = 3
_FIELD_OVERHEAD_BYTES = 16


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Checkpoint, measure and hint the right side of a join whose left side may be skewed. See `apply_join_hint`.

    Checkpointing matters for large sides too: Spark splits a skewed join only when both inputs come
    directly from a shuffle, which the output of an aggregation on the join key does not.
    """
    return apply_join_hint(*checkpoint_with_size(df))


def checkpoint_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Return the checkpointed DataFrame and its estimated size in bytes, which is 0 only if it is empty."""
    return checkpoint_with_metrics(df, estimate_byte_size(df))


def prepare_stored_lookup(stored_df: DataFrame) -> DataFrame:
    """Like `prepare_lookup`, for a DataFrame that is already stored or checkpointed."""
    return apply_join_hint(
        stored_df, collect_scalar(stored_df, estimate_byte_size(stored_df))
    )


def apply_join_hint(df: DataFrame, n_bytes: int) -> DataFrame:
    """Choose the join strategy from a side's estimated size.

    A side within the session's broadcast threshold is broadcast, which avoids shuffling the other side.
    A larger one gets a sort-merge join, whose skewed partitions adaptive query execution (AQE) splits.
    """
    return (
        broadcast(df) if fits_broadcast(df.sparkSession, n_bytes) else df.hint("merge")
    )


def prepare_semi_join_keys(keys_df: DataFrame, n_bytes: int) -> DataFrame:
    """Hint the right side of a semi or anti join. Spark cannot split that side, so a large one is deduplicated first."""
    return (
        broadcast(keys_df)
        if fits_broadcast(keys_df.sparkSession, n_bytes)
        else prepare_lookup(keys_df.distinct())
    )


def fits_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    """Return whether a join side of this estimated size is small enough to broadcast."""
    return n_bytes <= get_broadcast_threshold(spark)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast threshold in uncompressed bytes. It is negative if the session disables broadcasts."""
    return _COMPRESSION_RATIO * get_setting_bytes(spark, BROADCAST_THRESHOLD_KEY)


def estimate_byte_size(df: DataFrame, where: Column | None = None) -> Column:
    """Build an aggregate that estimates the in-memory size of `df` in bytes, optionally filtered by `where`."""
    row_bytes = sum(
        _estimate_value_bytes(col(field.name), field.dataType) for field in df.schema
    )
    return coalesce(
        F.sum(row_bytes if where is None else when(where, row_bytes)), lit(0)
    )


def matching(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` matches a non-null key in `lookup_df`. See `prepare_lookup`.

    By default Spark skips skew join optimization if the next step can reuse the join's partitioning, as a
    grouping by the same key can. Wrapping the join key in a struct prevents that reuse, so skewed partitions
    are split and the grouping partially aggregates before its shuffle.
    """
    return df.join(
        lookup_df.select(struct(key).alias("_key")),
        struct(key) == col("_key"),
        "left_semi",
    )


def tiled_join(
    left_df: DataFrame, right_df: DataFrame, key: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a many-to-many inner join, salting both sides to spread a hot key's output over many tasks.

    AQE cannot detect this kind of skew, because it is in the join output. A hot key's row pairs form a
    grid of tiles with about `tile_rows` rows from each side: a left row is replicated to one row of tiles,
    and a right row to one column. Other keys have one tile. Both sides are read twice.
    """
    keys_df = left_df.select(key, lit(True).alias("is_left")).union(
        right_df.select(key, lit(False))
    )
    grids_df = keys_df.groupBy(key).agg(
        ceil(count_if("is_left") / tile_rows).alias("_down"),
        ceil(count_if(~col("is_left")) / tile_rows).alias("_across"),
    )
    grids_df, n_bytes = checkpoint_with_size(
        grids_df.where(col("_down") * col("_across") > 1)
    )
    join_keys = [key]
    if n_bytes:
        grids_df = apply_join_hint(grids_df, n_bytes)
        join_keys = [key, "_down", "_across"]
        left_df = _assign_tiles(left_df, grids_df, key, "_down", "_across")
        right_df = _assign_tiles(right_df, grids_df, key, "_across", "_down")
    # An explicit partition count stops AQE from coalescing tiles whose input looks small.
    n_partitions = get_parallelism(left_df.sparkSession)
    return (
        left_df.repartition(n_partitions, *join_keys)
        .join(right_df.repartition(n_partitions, *join_keys).hint("merge"), join_keys)
        .drop(*join_keys[1:])
    )


def _assign_tiles(
    df: DataFrame, grids_df: DataFrame, key: str, salt_axis: str, replica_axis: str
) -> DataFrame:
    n_salts, n_replicas = (coalesce(axis, lit(1)) for axis in (salt_axis, replica_axis))
    return (
        df.join(grids_df, key, "left")
        .withColumn(salt_axis, pmod(xxhash64(*df.columns), n_salts))
        .withColumn(replica_axis, explode(sequence(lit(0), n_replicas - 1)))
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return sum(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        payload_bytes = aggregate(
            value,
            lit(0),
            lambda acc, element: acc
            + _estimate_value_bytes(element, data_type.elementType),
        )
    elif isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = octet_length(value)
    else:
        return lit(_FIELD_OVERHEAD_BYTES)
    return coalesce(payload_bytes, lit(0)) + _FIELD_OVERHEAD_BYTES
