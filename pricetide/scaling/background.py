"""Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


@contextmanager
def alongside(spark: SparkSession, action: Callable[[], T]) -> Iterator[Future[T]]:
    """Run `action` in a background thread during the `with` block. On exit, wait for both and raise if either fails."""
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(action))
        yield future
        future.result()
