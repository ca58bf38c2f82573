"""Pack documents into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents and attention cost. With no cross-document attention, that cost
is the sum of the squared piece lengths. Pieces are placed in decreasing order of length, each in the best-fitting
open sequence that has enough capacity in all three dimensions.

Best-fit is sequential, so pieces are hash-partitioned into pools of bounded size that are packed in parallel.
Each pool is a representative sample of piece lengths, and a source or a long document is spread across all pools.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from pricetide.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from pricetide.llm.byte_bpe import ID_BYTES, Encoder, read_byte_bpe
from pricetide.llm.corpus import deduplicate_by_id, select_texts
from pricetide.llm.tasks import Columns, map_chunks
from pricetide.llm.workers import cache_per_worker
from pricetide.scaling.picks import collect_scalar
from pricetide.schemas import LONG, columns

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
# When sizing pools, every text counts as at least this fraction of a full piece.
_MIN_SHARE = 1 / 32


@dataclass(frozen=True)
class PackingConfig:
    """Sequence capacities and the heuristic for choosing among the sequences that can hold a piece."""

    tokens: int = 2048
    # Maximum documents per sequence. Unlimited by default.
    documents: float = math.inf
    # Attention budget as a fraction of the cost of one full-length piece. A piece that exceeds it is packed alone.
    attention: float = 1.0
    # Weights of tokens, documents and attention in the heuristic, each normalized by its capacity.
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)
    # "norm" minimizes the weighted norm of the residual capacity. "dot" minimizes the weighted dot product of the
    # residual with the piece's demand, which emphasizes the dimensions that the piece uses most.
    rule: Literal["norm", "dot"] = "norm"

    def __post_init__(self):
        if min(self.tokens, self.documents, self.attention) <= 0 or self.rule not in (
            "norm",
            "dot",
        ):
            raise ValueError(
                f"capacities must be positive and the rule 'norm' or 'dot': {self}"
            )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    config: PackingConfig = PackingConfig(),
    pool_pieces: int = 8192,
    payload: Column | str = "ids",
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per document piece.

    Each document is encoded as its token ids followed by `end_id`. Only documents longer than a sequence are split:
    the first piece holds the remainder, and each later piece fills a sequence. `piece` is the zero-based piece index,
    `start` is its token offset in the document, and `ids` holds its `length` token ids as little-endian 32-bit
    integers. The piece is placed in `sequence_id` at `offset`, with no gaps between pieces. A pool holds at most about
    `pool_pieces` full pieces of text. A `payload` derived from `ids`, such as a checksum, replaces that column before
    the shuffle.

    Null or empty text is encoded as `end_id` alone. Ties in length are broken by id, so the result is independent of
    partitioning. Rows with a null id are dropped, and the rest are deduplicated by id, keeping the greatest text.
    Other columns are ignored, and empty input produces an empty result.
    """
    texts = select_texts(deduplicate_by_id(docs))
    encoder = cache_per_worker(
        docs.sparkSession, Encoder, read_byte_bpe(tokenizer_path)
    )
    pieces = map_chunks(
        texts,
        partial(_split_into_pieces, encoder=encoder, end_id=end_id, size=config.tokens),
        _PIECE_SCHEMA,
    )
    # Every token is at least one byte, so the byte count bounds the number of pieces without tokenizing.
    n_bytes = (
        collect_scalar(
            texts, F.sum(octet_length("text") + math.ceil(_MIN_SHARE * config.tokens))
        )
        or 1
    )
    pool_id = pmod(
        xxhash64("doc_id", "piece"),
        lit(math.ceil(n_bytes / config.tokens / pool_pieces)),
    )

    def pack_pool(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        order = np.lexsort(
            (table["piece"].to_numpy(), table["doc_id"].to_numpy(), -lengths)
        )
        sequence_idx, offset = best_fit(lengths[order], config)[:, np.argsort(order)]
        sequence_id = table["pool"].to_numpy() << 32 | sequence_idx
        return (
            table.drop_columns("pool")
            .append_column("sequence_id", [sequence_id])
            .append_column("offset", [offset])
        )

    pieces = pieces.select(*pieces.drop("ids").columns, payload)
    pools = pieces.withColumn("pool", pool_id).groupBy("pool")
    return pools.applyInArrow(
        pack_pool, columns(pieces.schema, sequence_id=LONG, offset=LONG)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output into one row per `sequence_id`, with ordered `doc_ids`, `lengths` and `ids`."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )


def best_fit(lengths: np.ndarray, config: PackingConfig) -> np.ndarray:
    """Pack one pool's pieces in the given order and return a (2, n) array of sequence indices and token offsets."""
    max_documents = min(config.documents, config.tokens)
    capacity = np.array(
        [config.tokens, max_documents, config.attention * config.tokens**2], float
    )
    weights = np.array(config.weights) / capacity**2
    demands = np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1).astype(
        float
    )
    available = np.repeat(capacity[:, None], len(lengths), axis=1)
    placements = np.empty((2, len(lengths)), np.int64)
    n_open = 0
    for piece_idx, demand in enumerate(demands):
        sequence_idx = n_open
        if len(candidates := np.flatnonzero(available[0, :n_open] >= demand[0])):
            residual = available[:, candidates] - demand[:, None]
            costs = (
                weights @ residual**2
                if config.rule == "norm"
                else (weights * demand) @ residual
            )
            costs[(residual < 0).any(axis=0)] = np.inf
            if costs[best := costs.argmin()] < np.inf:
                sequence_idx = candidates[best]
        n_open += sequence_idx == n_open
        placements[:, piece_idx] = (
            sequence_idx,
            config.tokens - available[0, sequence_idx],
        )
        available[:, sequence_idx] -= demand
    return placements


def _split_into_pieces(
    chunk: pa.RecordBatch, encoder: Callable[[], Encoder], end_id: int, size: int
) -> Columns:
    token_ids, offsets = encoder().encode(chunk["text"])
    token_ids = np.insert(token_ids, offsets[1:], end_id).astype("<u4", copy=False)
    n_tokens = np.diff(offsets) + 1
    n_pieces = -(-n_tokens // size)
    doc_idx = parent_indices(n_pieces)
    piece_idx = concat_ranges(0, n_pieces)
    ends = n_tokens[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * size
    lengths = np.minimum(ends, size)
    return (
        chunk["doc_id"].take(doc_idx),
        piece_idx,
        ends - lengths,
        lengths,
        to_binary_array(token_ids, ID_BYTES * sizes_to_offsets(lengths)),
    )
