"""Backfill hours missed by the observations collector from warehouse data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, explode, lit, sequence

from pricetide import schemas
from pricetide.analytics.quality import poll_gaps
from pricetide.functions.times import HOUR, observation_id, truncate_time
from pricetide.operators.filters import filter_not_null
from pricetide.operators.normalize import to_observations
from pricetide.plans import layouts
from pricetide.scaling.joins import prepare_lookup
from pricetide.sources.tables import Store
from pricetide.sources.writes import full_refresh, insert_ignore

log = logging.getLogger(__name__)


def backfill_missing_hours(store: Store, warehouse: DataFrame) -> DataFrame:
    """Insert each product's first offer for each hour in `poll_gaps`, skipping existing ids, and return the new rows.

    Existing rows are unchanged, and a late-arriving poll replaces a backfilled row. Each inserted row records its
    source `warehouse_id`. The `missed_hours` table lists every missing hour and the number of rows inserted for it.
    """
    observations = store.ensure_table(layouts.OBSERVATIONS)
    hour_offset = explode(sequence(lit(0), col("n_hours") - 1)).alias("step")
    gaps = poll_gaps(observations.read()).select("keyword", "gap_start", hour_offset)
    missing = prepare_lookup(
        gaps.select("keyword", (col("gap_start") + col("step") * lit(HOUR)).alias("dt"))
    )

    hour = truncate_time(col("dt"), HOUR)
    backfill_columns = {"warehouse_id": col("id"), "seen_at": col("dt"), "dt": hour}
    offers = filter_not_null(to_observations(warehouse), "product_id").withColumns(
        backfill_columns
    )
    offers = offers.withColumn("id", observation_id(col("product_id"), col("dt")))
    candidates = offers.select(*schemas.OBSERVATION.names, "warehouse_id", "seen_at")
    candidates = candidates.join(missing, ["keyword", "dt"], "left_semi")
    inserted = insert_ignore(
        observations, candidates, first_by=["seen_at", "warehouse_id"]
    ).rows

    hours = missing.unionByName(
        inserted.select("keyword", "dt", "id"), allowMissingColumns=True
    )
    report = hours.groupBy("keyword", "dt").agg(count("id").alias("n_added"))
    report = full_refresh(store.ensure_table(layouts.MISSED_HOURS), report)
    is_filled = col("n_added") > 0
    log.info(
        "%d keyword hours filled, %d still missing",
        *report.agg(count_if(is_filled), count_if(~is_filled)).first(),
    )
    return inserted
