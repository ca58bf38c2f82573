"""Spark session configuration.

Results do not depend on any of these settings, so the library also works with an
externally created session.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

from pyspark import cloudpickle
from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
_SMALL_SPLIT_BYTES = 16 * 1024**2
_STATE_STORE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if this adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up checkpoints that no DataFrame references. Required for long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state has one row per product or keyword hour, which is too large to keep on the heap.
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_STORE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A job generates a few hundred classes. Cache them all so the next micro-batch can reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Use JVM case mappings to save the few seconds each executor would spend loading ICU tables.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SETTINGS_LOCK = Lock()
_active_overrides: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Leave `master` unset under `spark-submit`."""
    builder = SparkSession.builder.appName("pricetide")
    if master:
        builder = builder.master(master)
    spark = builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
    if _is_local_with_default_partitions(spark):
        spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, get_parallelism(spark))
    return spark


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of partitions to use for a wide transformation."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if _is_local_with_default_partitions(spark)
        else max(int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)), cores)
    )


@contextmanager
def partitions_to_fit(spark: SparkSession) -> Iterator[None]:
    """Temporarily use one shuffle partition per core instead of 200 in local mode, unless explicitly configured."""
    if not _is_local_with_default_partitions(spark):
        yield
        return
    spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, get_parallelism(spark))
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_PARTITIONS_SETTING)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting. If contexts overlap, the last to exit restores the original value."""
    with _SETTINGS_LOCK:
        ref_count, original_value = _active_overrides.get(
            (spark, name), (0, spark.conf.get(name, None))
        )
        _active_overrides[spark, name] = ref_count + 1, original_value
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            if (ref_count := _active_overrides.pop((spark, name))[0]) > 1:
                _active_overrides[spark, name] = ref_count - 1, original_value
            elif original_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original_value)


def get_setting_bytes(spark: SparkSession, name: str) -> int:
    """Return the value of a size setting, such as `10m`, in bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(name).strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def use_small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the input split size so tasks can sort in memory when rows are much larger than on disk."""
    return setting(
        spark,
        _MAX_PARTITION_BYTES_SETTING,
        str(
            min(
                get_setting_bytes(spark, _MAX_PARTITION_BYTES_SETTING),
                _SMALL_SPLIT_BYTES,
            )
        ),
    )


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so the module does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def _is_local_with_default_partitions(spark: SparkSession) -> bool:
    return (
        spark.sparkContext.master.startswith("local")
        and spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None) is None
    )
