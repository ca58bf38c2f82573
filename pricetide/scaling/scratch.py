"""Temporary Parquet tables in shared storage for a job's large intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from pricetide.scaling.checkpoints import get_shared_dir
from pricetide.session import setting
from pricetide.sources.files import FileSystem, scan_table

SaveFn = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def scratch_tables(
    spark: SparkSession, compression: str | None = None
) -> Iterator[SaveFn]:
    """Yield a function that writes a DataFrame to a temporary table and reads it back.

    Unlike a checkpoint, the table is columnar and its size is known to the planner. Spark deletes the upstream
    shuffle files as soon as it is written, so a long job needs disk space for only one step at a time.
    The tables are deleted when the context exits: use `pin` to checkpoint anything that must outlive it.
    """
    shared_dir = get_shared_dir(spark)
    table_ids = count()
    with FileSystem(spark, shared_dir).temporary_folder(shared_dir) as temp_dir:

        def save(df: DataFrame) -> DataFrame:
            path = f"{temp_dir}/{next(table_ids)}"
            with setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
                df.write.parquet(path, compression=compression)
            return scan_table(spark, path, df.schema)

        yield save
