"""Corpus table helpers, and the handling of null, malformed and duplicate rows shared by all operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    struct,
    when,
)

from pricetide.scaling.repeats import deduplicate_by_key
from pricetide.sources.files import input_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_table(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `embeddings` or `conversations`."""
    return spark.read.parquet(input_path(input_dir, table_name))


def sanitize_text(col_name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 sequences with the replacement character."""
    return make_valid_utf8(coalesce(col_name, lit("")))


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select only `doc_id` and sanitized `text`, so other input columns cannot collide with intermediate ones."""
    return docs_df.select(col("doc_id").cast("long"), sanitize_text().alias("text"))


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per id, so that results can reference rows unambiguously.

    Rows with a null id are dropped. Among rows sharing an id, the one with the greatest `content_col` is kept.
    """
    packed_df = df.select(col(id_col).alias("id"), struct("*").alias("row")).where(
        col("id").isNotNull()
    )
    order_by = [col("row")[content_col], col("row").cast("string").alias("tie_break")]
    return deduplicate_by_key(packed_df, "id", order_by).select("row.*")


def without_broadcast(df: DataFrame) -> DataFrame:
    """Prevent broadcasting a join side that grows with the corpus, so sample runs use the same plan as full runs."""
    return df.hint("merge")


def rewrite_texts(
    docs_df: DataFrame, edits_df: DataFrame, rewrite: Callable[[Column, Column], Column]
) -> DataFrame:
    """Replace the text of documents in `edits_df` with `rewrite(text, spans)`, keeping all columns of `docs_df`.

    `edits_df` holds materialized rows of `doc_id` and `spans`. `n_chars` is updated if the column exists.
    """
    joined_df = docs_df.select("doc_id", struct("*").alias("row")).join(
        without_broadcast(edits_df), "doc_id", "left"
    )
    has_edits = col("spans").isNotNull()
    joined_df = joined_df.withColumn(
        "text", rewrite(when(has_edits, sanitize_text("row.text")), col("spans"))
    )
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs_df.columns:
        updated_row = updated_row.withField(
            "n_chars", length("text").cast(docs_df.schema["n_chars"].dataType)
        )
    return joined_df.select(
        when(has_edits, updated_row).otherwise(col("row")).alias("row")
    ).select("row.*")
