"""Normalize raw items for the two history tables, and union those tables.

The *warehouse* table stores every offer under a serial id, with string product ids. The *observations*
table stores one row per product and period, with numeric product ids.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from pricetide import schemas
from pricetide.functions.numbers import parse_amount, parse_number
from pricetide.functions.times import HOUR, MILLISECOND, observation_id, truncate_time
from pricetide.scaling.masks import POSITION_COLUMN

# Columns that trace a normalized row back to its source.
LINEAGE_COLUMNS = ["list_id", "run_id", "response_id", "item_pos"]


def normalize_observations(
    items: DataFrame, dt: Column, grain: timedelta = HOUR
) -> DataFrame:
    """Convert valid, classified items to observations at `dt`, keyed by product and `grain`, with lineage columns."""
    typed = items.withColumn("dt", dt).withColumns(
        {
            "id": observation_id(col("product_id"), col("dt"), grain),
            **{
                name: parse_amount(col(name))
                for name in ("hprice", "lprice", "product_id")
            },
        }
    )
    lineage_columns = (
        [*LINEAGE_COLUMNS, POSITION_COLUMN]
        if POSITION_COLUMN in items.columns
        else LINEAGE_COLUMNS
    )
    return typed.select(*lineage_columns, *schemas.OBSERVATION.names)


def normalize_staging(items: DataFrame) -> DataFrame:
    """Convert valid, classified items to staged offers, timestamped by fetch time, with lineage columns."""
    typed = items.withColumns(
        {
            "dt": truncate_time(col("fetched_at"), MILLISECOND),
            "hprice": parse_amount(col("hprice")),
            "lprice": parse_amount(col("lprice")),
            "mallname": col("mall_name"),
            "productid": col("product_id"),
            "producttype": parse_number(col("product_type")).try_cast("int"),
        }
    )
    return typed.select(*LINEAGE_COLUMNS, *schemas.STAGED_OFFER.names)


def fill_missing_numbers(staged: DataFrame) -> DataFrame:
    """Fill null prices and product types with 0 to prepare staged offers for the warehouse."""
    return staged.fillna(0, ["hprice", "lprice", "producttype"])


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, filling missing columns with null."""
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), batches
    )


def to_observations(warehouse: DataFrame) -> DataFrame:
    """Add the columns whose name or type differs in the observation schema. Non-numeric product ids become null."""
    return warehouse.withColumns(
        {
            "mall_name": col("mallname"),
            "product_id": parse_number(col("productid")),
            "product_type": col("producttype").cast("string"),
        }
    )


def union_histories(warehouse: DataFrame, observations: DataFrame) -> DataFrame:
    """Union both history tables using the observation schema, without deduplicating or filtering rows."""
    source_columns = {"source": lit("warehouse"), "id": col("id").cast("string")}
    conformed = to_observations(warehouse).withColumns(source_columns)
    combined = union_batches(
        conformed, observations.withColumn("source", lit("observations"))
    )
    return combined.select(
        "source", *schemas.OBSERVATION.names, "inserted_at"
    ).withColumnRenamed("id", "source_id")
