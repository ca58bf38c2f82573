"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last return
only the columns of `documents`. No stage truncates long texts, and empty input produces empty output. Nulls in
`lang`, `source` and `n_chars` pass through. From the second stage on, rows with a null `doc_id` are dropped and the
rest are deduplicated by `doc_id`, keeping the row with the maximum text value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from pricetide.llm.byte_bpe import BYTE_BPE_FILE, resolve_tokenizer_path
from pricetide.llm.corpus import DOCUMENT_COLUMNS, read_table
from pricetide.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from pricetide.llm.packing import pack_documents
from pricetide.llm.personal_data import redact
from pricetide.llm.quality_rules import filter_by_quality
from pricetide.llm.queries import END_ID
from pricetide.llm.repeated_passages import remove_repeats
from pricetide.scaling.checkpoints import new_scratch_path
from pricetide.scaling.scratch import scratch_tables
from pricetide.sources.files import scan_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short, repetitive and symbol-heavy documents. Each row is evaluated independently."""
    return filter_by_quality(docs.select(*DOCUMENT_COLUMNS))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id in each cluster.

    Documents are linked at a Jaccard threshold of 0.8 on five-word shingles. All null and blank texts are kept.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), SimilarityConfig(words=5, threshold=0.8)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of any repeated 200-byte span. Rows whose text is null or becomes empty are kept."""
    return remove_repeats(docs.select(*DOCUMENT_COLUMNS))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secret keys with a placeholder naming their type. Null and empty texts pass through."""
    return redact(docs.select(*DOCUMENT_COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its token ids and position in a sequence.

    A null or empty text yields only the end token id.
    """
    return pack_documents(
        docs, resolve_tokenizer_path(BYTE_BPE_FILE), END_ID
    ).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_path: str | None = None) -> DataFrame:
    """Run the pipeline on `documents` in `sf_dir`. Each stage's result is written as Parquet and read by the next.

    The final result is written to `output_path`, which must not exist yet and defaults to a new directory under the
    session's shared directory. Intermediate results are deleted at the end.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    output_path = output_path or new_scratch_path(spark, "sequences")
    with scratch_tables(spark) as save:
        for _, stage in cleaning_stages:
            docs = save(stage(spark, docs, sf_dir))
        chunks = final_stage(spark, docs, sf_dir)
        chunks.write.parquet(output_path)
    return scan_table(spark, output_path, chunks.schema)
