"""Predefined queries for every job and analysis. Each function takes `(spark, folder)` and returns a DataFrame.

`folder` contains the input tables as `<name>.parquet` and is never written to. Jobs that persist tables
write them to a new store under `spark.checkpoint.dir`.

Each `<area>_sql` module is a reference implementation of `<area>` in plain DuckDB SQL and is not
designed to scale. The tests compare the results of the two.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from datetime import datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from pricetide.scaling.checkpoints import new_scratch_path
from pricetide.sources.tables import Store

# Default scheduled run time for the predefined queries.
DEFAULT_RUN_AT = datetime(2025, 4, 3)

QUERY_MODULES = (
    "collection",
    "storage",
    "monitoring",
    "analysis",
    "matching",
    "streams",
    "learned",
)


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all predefined queries, keyed by function name."""
    return {
        name: function
        for module in (
            import_module(f"{__name__}.{module_name}") for module_name in QUERY_MODULES
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def create_store(spark: SparkSession, **seeds: str) -> Store:
    """Create a store in the session's shared scratch directory, initializing the named tables from `seeds`."""
    return Store(spark, new_scratch_path(spark, "store"), **seeds)
