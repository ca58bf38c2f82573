"""Compute the effect of applying batches to a keyed table in order, without iterating over the batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_distinct,
    lit,
    min_by,
    struct,
    when,
)

from pricetide import schemas
from pricetide.operators.responses import is_item
from pricetide.scaling.joins import prepare_lookup
from pricetide.scaling.masks import select_row_per_key
from pricetide.scaling.numbering import add_running_total
from pricetide.scaling.picks import last_per_key


def find_duplicate_ids(batches: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Return a `(batch_col, reason, detail)` rejection for every id that is duplicated within a batch."""
    duplicates = batches.groupBy(batch_col, "id").count().where(col("count") > 1)
    return _build_rejections(duplicates, batch_col, "repeated_id", "id")


def find_failed_keywords(entries: DataFrame) -> DataFrame:
    """Return a rejection for every keyword, including null, that got no usable response in a run."""
    requests = (
        entries.where(~is_item())
        .groupBy("run_id", "keyword")
        .agg(bool_or("usable").alias("answered"))
    )
    return _build_rejections(
        requests.where(~col("answered")), "run_id", "unanswered_keyword", "keyword"
    )


def get_latest_accepted_rows(
    batches: DataFrame, rejected_keys: DataFrame, batch_col: str = "batch_id"
) -> DataFrame:
    """Return each id's row from its latest batch, excluding `rejected_keys` (from `prepare_semi_join_keys`)."""
    accepted = batches.join(rejected_keys, batch_col, "left_anti")
    return select_row_per_key(last_per_key, accepted, ["id"], [batch_col])


def load_counts(existing: DataFrame, batches: DataFrame) -> DataFrame:
    """Compute audit counts for loading batches in order, where each batch inserts only new ids.

    A batch's `n_rows` is split into in-batch duplicates, previously loaded ids and inserted ids.
    `total_after` is the table's row count after the batch is loaded.
    """
    incoming = batches.groupBy("batch_id").agg(
        count("*").alias("n_rows"), count_distinct("id").alias("n_ids")
    )
    first_seen = batches.groupBy("id").agg(F.min("batch_id").alias("batch_id"))
    existing_ids = existing.join(
        prepare_lookup(first_seen.select("id")), "id", "left_semi"
    ).select("id")
    inserted = (
        first_seen.join(existing_ids, "id", "left_anti")
        .groupBy("batch_id")
        .agg(count("*").alias("n_inserted"))
    )
    counts = incoming.join(inserted, "batch_id", "left").fillna(0, ["n_inserted"])
    return add_running_total(counts, "so_far", col("n_inserted"), ["batch_id"]).select(
        "batch_id",
        "n_rows",
        (col("n_rows") - col("n_ids")).alias("n_repeated"),
        (col("n_ids") - col("n_inserted")).alias("n_known"),
        "n_inserted",
        (col("so_far") + existing.count()).alias("total_after"),
    )


def overwritten_observations(added: DataFrame, removed: DataFrame) -> DataFrame:
    """Return added rows that differ from a removed row with the same id, with `old_lprice` and `changed` column names."""
    old = removed.select("id", struct(*schemas.OBSERVATION.names).alias("old"))
    changed_names = (
        when(~col(name).eqNullSafe(col("old")[name]), name)
        for name in schemas.OBSERVATION.names
    )
    diff_columns = {
        "old_lprice": col("old.lprice"),
        "changed": concat_ws(",", *changed_names),
    }
    return (
        added.join(old, "id")
        .withColumns(diff_columns)
        .where(col("changed") != "")
        .drop("old")
    )


def deduplicate_offers(warehouse: DataFrame) -> DataFrame:
    """Deduplicate offers stored by repeated loads, keeping the row with the lowest id and adding `n_copies`."""
    deduplicated = warehouse.groupBy(*schemas.STAGED_OFFER.names).agg(
        F.min("id").alias("id"),
        min_by("inserted_at", "id").alias("inserted_at"),
        count("*").alias("n_copies"),
    )
    return deduplicated.select(*schemas.WAREHOUSE_OFFER.names, "n_copies")


def _build_rejections(
    df: DataFrame, batch_col: str, reason: str, detail_col: str
) -> DataFrame:
    return df.select(
        batch_col, lit(reason).alias("reason"), col(detail_col).alias("detail")
    )
