"""Checkpointing of intermediate results to shared storage, so that they survive executor loss."""

from __future__ import annotations

import tempfile
import time
from collections.abc import Callable
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_FIGURES_TIMEOUT = 10.0
_FIGURES_PAUSE = 0.002


def get_shared_dir(spark: SparkSession) -> str:
    """This session's folder under `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="pricetide-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid4().hex}"


def pin(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame and truncate its lineage, so that every later use sees the same rows."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, *tuple[Any, ...]]:
    """Checkpoint the DataFrame and return it, followed by global aggregates computed in the same pass."""
    return save_with_metrics(pin, rows, *aggregates)


def save_with_metrics(
    save_fn: Callable[[DataFrame], DataFrame], rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, *tuple[Any, ...]]:
    """Like `checkpoint_with_metrics`, for any function that saves a DataFrame and returns the saved copy."""
    observation = Observation()
    saved_df = save_fn(
        rows.observe(
            observation, *(agg.alias(f"figure{i}") for i, agg in enumerate(aggregates))
        )
    )
    # Observed metrics arrive through Spark's listener bus, which drops events under load, so poll with a timeout.
    deadline = time.monotonic() + _FIGURES_TIMEOUT
    while time.monotonic() < deadline:
        if observation._jo.getRowOrEmpty().isDefined():
            return saved_df, *observation.get.values()
        time.sleep(_FIGURES_PAUSE)
    return saved_df, *saved_df.agg(*aggregates).collect()[0]
