"""Build expensive objects, such as tokenizers and their caches, once per Python worker."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

Tool = TypeVar("Tool")


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Tool], definition: object
) -> Callable[[], Tool]:
    """Return a getter that tasks call to obtain their worker's cached `factory(definition)`.

    The definition (e.g. the contents of a vocabulary file) is broadcast. A worker reuses broadcast values across tasks
    and runs one task at a time, so the instance is cached inside that value and released when Spark drops it.
    """
    # A plain broadcast would pickle this package's classes by reference, and executors may not have it installed.
    broadcast = spark.sparkContext.broadcast(
        {"definition": cloudpickle.dumps(definition)}
    )

    def get_or_create() -> Tool:
        cache = broadcast.value
        if "tool" not in cache:
            cache["tool"] = factory(cloudpickle.loads(cache["definition"]))
        return cache["tool"]

    return get_or_create
