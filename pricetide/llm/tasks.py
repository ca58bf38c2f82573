"""Helpers for applying NumPy and Arrow functions to a DataFrame in chunks of bounded size."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from pricetide.llm.arrays import split_into_blocks

# Target bytes of text per chunk. Texts are never split or truncated, so a longer text produces a larger chunk.
CHUNK_BYTES = 1 << 20

_FAN_IN = 8

Chunks = Iterable[pa.RecordBatch]
Columns = Sequence


def map_partitions(
    df: DataFrame, func: Callable[[Chunks], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `func` to each partition's chunks. Each result must hold one sequence of values per column of `schema`."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Chunks) -> Iterator[pa.RecordBatch]:
        for columns in func(_iter_chunks(batches)):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(columns, arrow_schema, strict=True)
            ]
            if len(arrays[0]):
                yield pa.record_batch(arrays, schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each chunk independently. This is the stateless variant of `map_partitions`."""
    return map_partitions(df, lambda chunks: map(func, chunks), schema)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: DataType, text: Column
) -> Column:
    """Apply `func` to chunks of a non-null text column as an Arrow UDF."""
    arrow_type = to_arrow_type(return_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.chunked_array(
            [func(texts[chunk_slice]) for chunk_slice in _chunk_slices(texts)],
            arrow_type,
        ).combine_chunks()

    # Mark the UDF nondeterministic so Spark does not inline it into every filter and projection that uses its result.
    return arrow_udf(process_batch, return_type).asNondeterministic()(text)


def sum_over_partitions(
    df: DataFrame, func: Callable[[Chunks], np.ndarray]
) -> np.ndarray:
    """Sum one fixed-size array per partition using tree aggregation. `func` must return zeros for empty input."""
    zeros = func(())
    dtype = zeros.dtype
    partials_rdd = map_partitions(
        df, lambda chunks: [([func(chunks).tobytes()],)], "part binary"
    ).rdd
    if not (n_partitions := partials_rdd.getNumPartitions()):
        return zeros
    arrays_rdd = partials_rdd.map(lambda row: np.frombuffer(row.part, dtype))
    total = arrays_rdd.treeAggregate(
        0, np.add, np.add, depth=max(2, math.ceil(math.log(n_partitions, _FAN_IN)))
    )
    return (zeros.ravel() + total).reshape(zeros.shape)


def _iter_chunks(batches: Chunks) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if "text" in batch.schema.names:
            yield from (
                batch[chunk_slice] for chunk_slice in _chunk_slices(batch["text"])
            )
        elif batch.num_rows:
            yield batch


def _chunk_slices(texts: pa.Array) -> list[slice]:
    return split_into_blocks(pc.binary_length(texts).to_numpy(), CHUNK_BYTES)
