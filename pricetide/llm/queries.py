"""Predefined queries for the corpus operators. Each takes `(spark, data_dir)` and processes a full table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from pricetide.llm.byte_bpe import BYTE_BPE_FILE, resolve_tokenizer_path
from pricetide.llm.corpus import read_table, without_broadcast
from pricetide.llm.embedding_duplicates import find_near_duplicate_vectors
from pricetide.llm.identifiers import BASE_KINDS
from pricetide.llm.jaccard_join import SimilarityConfig, find_near_duplicate_groups
from pricetide.llm.mixing import (
    MixConfig,
    compute_document_sizes,
    plan_mix,
    compute_copy_counts,
)
from pricetide.llm.packing import pack_documents
from pricetide.llm.personal_data import find_personal_data
from pricetide.llm.quality_classifier import classify_quality
from pricetide.llm.quality_rules import evaluate_quality_rules
from pricetide.llm.repeated_passages import find_repeats
from pricetide.llm.sentence_pieces import PIECE_MODEL_FILE, encode_documents
from pricetide.llm.token_alignment import align_documents
from pricetide.llm.token_counts import count_tokens
from pricetide.llm.token_links import (
    hash_alignment_groups,
    count_token_links,
    compute_link_support,
)
from pricetide.scaling.checkpoints import pin
from pricetide.scaling.numbering import add_row_numbers
from pricetide.scaling.scratch import scratch_tables

# End-of-document token id, appended to every packed document.
END_ID = 0


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize PII per document: span counts and a hash for the four base kinds, plus all spans as a string."""
    pii_df = find_personal_data(read_table(spark, data_dir, "documents"))
    return pii_df.select(
        "doc_id",
        *(
            size(_filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(_format_spans(_filter_spans_by_kind(*BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans")).alias("spans"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count (cosine similarity >= 0.95), connected component and keep flag."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, excluding the `held_out` third from training."""
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    train_labels_df = read_table(spark, data_dir, "labels").where(~is_held_out)
    scores_df = classify_quality(
        read_table(spark, data_dir, "documents"), train_labels_df
    )
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length, symbol and repetition metrics, and whether it passes the quality rules."""
    quality_df = evaluate_quality_rules(read_table(spark, data_dir, "documents"))
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return quality_df.select(
        *leading_cols,
        *(name for name in quality_df.columns if name not in leading_cols),
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, token count, and whether the ids decode to the original text."""
    encoded_df = encode_documents(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(PIECE_MODEL_FILE),
    )
    return encoded_df.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids", "round_trip"
    )


def shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using Jaccard similarity >= 0.9 on three-word shingles."""
    groups_df = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(words=3, threshold=0.9),
    )
    return groups_df.select("doc_id", "n_shingles", "component_id", "class_id")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by repeated 200-byte substrings, and hash the remaining bytes."""
    n_removed = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return find_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte count, byte-level BPE token count, and whether it exceeds 1,024 tokens."""
    return count_tokens(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(BYTE_BPE_FILE)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    docs_df = read_table(spark, data_dir, "documents")
    checksum = crc32("ids").alias("ids_crc32")
    return pack_documents(
        docs_df, resolve_tokenizer_path(BYTE_BPE_FILE), END_ID, payload=checksum
    )


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level BPE (A) and SentencePiece (B) tokens, and report corpus-wide link support."""
    tokenizer_paths = resolve_tokenizer_path(BYTE_BPE_FILE), resolve_tokenizer_path(
        PIECE_MODEL_FILE
    )
    with scratch_tables(spark) as save:
        aligned_df = save(
            align_documents(read_table(spark, data_dir, "documents"), *tokenizer_paths)
        )
        result_df = aligned_df.drop("alignment").withColumnsRenamed(
            {"n_source": "n_a", "n_target": "n_b"}
        )
        for metrics_df in (
            compute_link_support(aligned_df, save(count_token_links(aligned_df))),
            hash_alignment_groups(aligned_df),
        ):
            result_df = result_df.join(without_broadcast(metrics_df), "doc_id")
        return pin(result_df)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    sizes_df = compute_document_sizes(read_table(spark, data_dir, "documents"))
    sources_df = add_row_numbers(
        sizes_df.select("source").distinct(),
        "place",
        [asc_nulls_last("source")],
        after=-1,
    )
    plan = plan_mix(
        sizes_df,
        sources_df.withColumn("weight", col("place") % 3 + 1),
        MixConfig(share=1.0, max_epochs=3.0),
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return compute_copy_counts(sizes_df, plan).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column) -> Column:
    entries = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(entries, ",")
