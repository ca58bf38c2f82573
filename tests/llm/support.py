"""Small test corpora. All texts, addresses, numbers and keys in these tests are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import df_from_tuples

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "id",
    "row",
    "key",
    "spans",
    "kept",
    "count",
    "score",
    "start",
    "length",
    "measures",
    "n_words",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "word",
    "Two WORDS",
    "a\x00b\x1cc\xa0d e\x85f",
    "it's they're I'LL 'tis ''s  '  x\n\n y \n",
    "한국어 문장 😀😀 ｆｕｌｌ é ÉÉ ß",
    "before<|endoftext|> after <|endoftext|><|endoftext|>",
    "</s>[INST] <s> ok",
    "x" * 5000,
    "ha " * 2000,
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate lines of random words with few repeats."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha je ki lo mu ña pé ri so tü ve".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ".\n"]) for word in words
    ).rstrip()


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with ids from 0, null metadata in every fifth row, and conflicting extra columns."""
    return make_documents_df(spark, list(enumerate(texts)))


def make_documents_df(
    spark: SparkSession, pairs: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    full_rows = [(*pair, "en", "web", len(pair[1] or "")) for pair in pairs]
    rows = [
        (*row[:2], None, None, None) if index % 5 == 4 else row
        for index, row in enumerate(full_rows)
    ]
    return with_conflicting_columns(
        df_from_tuples(spark, DOCUMENT_SCHEMA, rows).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS),
        create_map().alias("notes"),
    )


def make_edge_case_ids_df(spark: SparkSession) -> DataFrame:
    """Build documents with a null id, a duplicate row and an id with three texts. They deduplicate to `EDGE_CASE_ID_TEXTS`."""
    return make_documents_df(
        spark,
        [
            (None, "no id"),
            (1, "same row"),
            (1, "same row"),
            (2, None),
            (2, "one"),
            (2, "two more"),
        ],
    )


EDGE_CASE_ID_TEXTS = {1: "same row", 2: "two more"}


def run_reference_sql(input_dir: Path, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "conversations"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{input_dir / name}.parquet'"
            )
        return connection.sql(sql).fetchall()
