"""Approximate aggregations using fixed-size sketches that can be merged across tasks and days."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from pricetide.functions.text import strip_tags, tokens
from pricetide.operators.filters import filter_not_null, filter_valid_prices
from pricetide.schemas import BYTES, DATE, LONG, TEXT, columns
from pricetide.session import register_pickle_by_value
from pricetide.sources.tables import TableSpec

register_pickle_by_value(__name__)

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# HyperLogLog sketches with 2**14 buckets have a standard error of about 0.8%.
HLL_BITS = 14

PRODUCT_SKETCHES = TableSpec(
    "product_sketches", columns(keyword_type=TEXT, day=DATE, n_rows=LONG, sketch=BYTES)
)


def approx_price_quantiles(observations: DataFrame) -> DataFrame:
    """Return the exact min and max price and the approximate p10, p50 and p90 per keyword and day."""
    grouped = filter_valid_prices(observations, "keyword").groupBy(
        "keyword", col("dt").cast("date").alias("day")
    )
    quantiles = percentile_approx("lprice", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return grouped.agg(
        count("*").alias("n_rows"),
        F.min("lprice").alias("min_price"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(["p10", "p50", "p90"])
        ),
        F.max("lprice").alias("max_price"),
    )


def product_sketches(observations: DataFrame) -> DataFrame:
    """Build a product HLL sketch per keyword type and UTC day. Append sketches of new rows to `PRODUCT_SKETCHES`."""
    grouped = filter_not_null(observations, "product_id").groupBy(
        "keyword_type", col("dt").cast("date").alias("day")
    )
    return grouped.agg(
        count("*").alias("n_rows"),
        hll_sketch_agg("product_id", HLL_BITS).alias("sketch"),
    )


def approx_distinct_products(sketches: DataFrame) -> DataFrame:
    """Merge `product_sketches` (any number per day) into daily and cumulative distinct estimates per keyword type."""
    daily_sketches = sketches.groupBy("keyword_type", "day").agg(
        F.sum("n_rows").alias("n_rows"), hll_union_agg("sketch").alias("sketch")
    )
    cumulative = hll_union_agg("sketch").over(
        Window.partitionBy("keyword_type").orderBy("day")
    )
    estimates = {
        "products_that_day": hll_sketch_estimate("sketch"),
        "products_so_far": hll_sketch_estimate(cumulative),
    }
    return daily_sketches.withColumns(estimates).drop("sketch")


def approx_frequent_title_tokens(
    observations: DataFrame, share: float = 0.01, error: float = 0.001
) -> DataFrame:
    """Find title tokens in at least `share` of all rows, undercounting by at most `error` times the row count.

    Each task keeps a small table of counters and prunes rare tokens as it goes (lossy counting: Manku
    and Motwani, "Approximate Frequency Counts over Data Streams", 2002), so the long tail of model
    numbers and typos is neither held in memory nor shuffled.
    """
    n_rows = observations.count()
    tokenized = filter_not_null(observations, "title").select(
        array_distinct(tokens(strip_tags(col("title")))).alias("tokens")
    )
    partial_counts = tokenized.mapInArrow(
        partial(_lossy_counts, error=error), columns(token=TEXT, n_rows=LONG)
    )
    totals = partial_counts.groupBy("token").agg(F.sum("n_rows").alias("n_rows"))
    return totals.where(col("n_rows") >= (share - error) * n_rows)


def _lossy_counts(
    batches: Iterable[pa.RecordBatch], error: float
) -> Iterator[pa.RecordBatch]:
    """Count a partition's tokens, decrementing each `credit` by `error` per row read and pruning at zero or below."""
    retained, rows_read, total_decrement = [], 0, 0
    for batch in batches:
        batch_tokens, counts = batch["tokens"].flatten().value_counts().flatten()
        batch_counts = pa.table(
            {"token": batch_tokens, "n_rows": counts, "credit": counts}
        )
        merged = (
            pa.concat_tables([*retained, batch_counts])
            .group_by("token")
            .aggregate([("n_rows", "sum"), ("credit", "sum")])
        )
        rows_read += batch.num_rows
        decrement = max(0, int(np.ceil(rows_read * error)) - 1) - total_decrement
        total_decrement += decrement
        credit = merged["credit_sum"].to_numpy() - decrement
        counters = pa.table(
            {"token": merged["token"], "n_rows": merged["n_rows_sum"], "credit": credit}
        )
        retained = [counters.filter(credit > 0)]
    for counters in retained:
        yield from counters.drop_columns("credit").to_batches()
