"""Count tokens per document without materializing token ids.

A text's token count is the sum of frequency times piece count over its pre-tokens. Piece counts are computed once
per distinct pre-token in the corpus and joined to the per-document frequencies.

Word frequencies are heavily skewed, so the join is split in two. The most frequent pre-tokens, capped in number
and length, are broadcast for a map-side join. The rest use a shuffle join, whose partitions Spark splits further
if needed. Each pre-token takes exactly one of the two paths.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, log2, octet_length, when

from pricetide.llm.arrays import to_byte_buffer
from pricetide.llm.byte_bpe import ByteBpe, read_byte_bpe
from pricetide.llm.corpus import deduplicate_by_id, select_texts
from pricetide.llm.tasks import Chunks, Columns, map_chunks, map_partitions
from pricetide.llm.workers import cache_per_worker
from pricetide.scaling.checkpoints import pin
from pricetide.scaling.scratch import scratch_tables

_MAX_FREQUENT_BYTES = 32


def count_tokens(
    docs: DataFrame, tokenizer_path: str, limit: int = 1024, n_frequent: int = 400_000
) -> DataFrame:
    """Return one row per document: `doc_id`, `n_bytes`, `n_tokens` and `over_limit` (`n_tokens > limit`).

    BOS and EOS tokens are not counted. `n_frequent` caps the number of broadcast pre-tokens and does not affect
    the result.

    Null and empty texts have no tokens, and long texts are not truncated. Rows with a null id are dropped, and
    duplicate ids are deduplicated by keeping the greatest text. Other columns are ignored, and empty input returns
    an empty result.
    """
    spark = docs.sparkSession
    tokenizer = cache_per_worker(spark, ByteBpe, read_byte_bpe(tokenizer_path))
    texts = select_texts(deduplicate_by_id(docs))
    with scratch_tables(spark) as save:
        vocabulary = save(_count_pieces(texts, tokenizer))
        frequent = spark.sparkContext.broadcast(
            _most_frequent_pre_tokens(vocabulary, n_frequent)
        )
        terms = map_partitions(
            texts,
            partial(_document_terms, tokenizer=tokenizer, frequent=frequent),
            "doc_id long, pre_token string, frequency long, n_bytes long",
        )
        # Subtotal rows have a null pre-token. Use the document id as their join key to avoid null-key skew.
        join_key = coalesce("pre_token", col("doc_id").cast("string"))
        piece_counts = vocabulary.select(col("pre_token").alias("key"), "n_pieces")
        n_pieces = when(col("pre_token").isNull(), 1).otherwise(col("n_pieces"))
        totals = (
            terms.join(piece_counts, join_key == col("key"), "left")
            .groupBy("doc_id")
            .agg(
                F.sum("n_bytes").alias("n_bytes"),
                F.sum(col("frequency") * n_pieces).alias("n_tokens"),
            )
        )
        return pin(totals).withColumn("over_limit", col("n_tokens") > limit)


def _count_pieces(texts: DataFrame, tokenizer: Callable[[], ByteBpe]) -> DataFrame:
    """Return each distinct `pre_token` with its corpus frequency (`n_uses`) and piece count (`n_pieces`)."""

    def count_occurrences(chunk: pa.RecordBatch) -> Columns:
        pre_tokens = tokenizer().pre_tokens(chunk["text"])
        return pre_tokens.vocabulary, np.bincount(pre_tokens.codes)

    def add_piece_counts(chunk: pa.RecordBatch) -> Columns:
        return *chunk.columns, list(
            map(tokenizer().n_pieces, chunk["pre_token"].to_numpy(zero_copy_only=False))
        )

    chunk_counts = map_chunks(
        texts.select("text"), count_occurrences, "pre_token string, n_uses long"
    )
    corpus_counts = chunk_counts.groupBy("pre_token").agg(
        F.sum("n_uses").alias("n_uses")
    )
    return map_chunks(
        corpus_counts, add_piece_counts, "pre_token string, n_uses long, n_pieces int"
    )


def _most_frequent_pre_tokens(vocabulary: DataFrame, n_frequent: int) -> dict[str, int]:
    candidates = vocabulary.where(
        (col("n_uses") > 1) & (octet_length("pre_token") <= _MAX_FREQUENT_BYTES)
    )
    # A log2 histogram finds the frequency cutoff without sending each partition's top candidates to a single task.
    log2_bucket = floor(log2("n_uses"))
    running_total, min_bucket = 0, 64
    for bucket, n in sorted(
        candidates.groupBy(log2_bucket).count().collect(), reverse=True
    ):
        if (running_total := running_total + n) <= n_frequent:
            min_bucket = bucket
    return dict(
        zip(
            *candidates.where(log2_bucket >= min_bucket)
            .select("pre_token", "n_pieces")
            .toArrow()
            .to_pydict()
            .values()
        )
    )


def _document_terms(
    chunks: Chunks, tokenizer: Callable[[], ByteBpe], frequent: Broadcast
) -> Iterator[Columns]:
    """Yield each document's token subtotal for broadcast pre-tokens and the frequency of each remaining one."""
    for chunk in chunks:
        doc_ids = chunk["doc_id"]
        pre_tokens = tokenizer().pre_tokens(chunk["text"])
        vocabulary = pre_tokens.vocabulary.to_numpy(zero_copy_only=False)
        doc_indices, codes, frequencies = pre_tokens.frequencies()
        n_pieces = np.fromiter(
            map(frequent.value.get, vocabulary, repeat(0)), np.int64, len(vocabulary)
        )[codes]
        subtotals = np.bincount(
            doc_indices, frequencies * n_pieces, len(doc_ids)
        ).astype(np.int64)
        yield doc_ids, pa.nulls(len(doc_ids)), subtotals, np.diff(
            to_byte_buffer(chunk["text"])[1]
        )
        rare = np.flatnonzero(n_pieces == 0)
        yield doc_ids.take(doc_indices[rare]), pre_tokens.vocabulary.take(
            codes[rare]
        ), frequencies[rare], np.zeros_like(rare)
