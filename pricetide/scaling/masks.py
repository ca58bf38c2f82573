"""Bitmap filtering of a wide Parquet scan by a join on a few of its columns, without shuffling the others.

The join carries each row's file position. Matched positions are encoded as one bit per row, so the bitmap can be
broadcast even when the keys themselves are far too large. A mask that still exceeds the broadcast threshold is split
with `RowMask.portions`, or else applied with a sort-merge join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_max,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    map_from_entries,
    map_keys,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from pricetide.functions.numbers import integer_divide, row_hash
from pricetide.scaling.checkpoints import pin, checkpoint_with_metrics
from pricetide.scaling.joins import (
    get_broadcast_threshold,
    estimate_byte_size,
    apply_join_hint,
)

POSITION_COLUMN = "_position"
POSITION_TYPE = "struct<high:bigint,low:bigint,row:bigint>"

_WORD_BITS = 64
_WORD_BYTES = _WORD_BITS // 8
_BLOCK_WORDS = 256
_BLOCK_ROWS = _WORD_BITS * _BLOCK_WORDS
_ROWS_PER_RANGE = 2**19

# Bloom filter bits per key, giving false positive rates of about 1% and 50% respectively.
_MOST_BITS_A_KEY, _LEAST_BITS_A_KEY = 16, 2
# Offsets within a key's hash of its three bit indices and its word index.
_BIT_SHIFTS, _WORD_SHIFT = (0, 6, 12), 18


def row_position() -> Column:
    """Build a scanned row's `POSITION_COLUMN`: a 128-bit hash in place of the long file path, and the row index."""
    path = col("_metadata.file_path")
    path_hash = xxhash64(path).alias("high"), xxhash64(lit(1), path).alias("low")
    return struct(*path_hash, col("_metadata.row_index").alias("row"))


def stretch() -> Column:
    """Identify a row's file and row range from `POSITION_COLUMN`. A range is about the size of an input split."""
    position = col(POSITION_COLUMN)
    return position.withField(
        "row", integer_divide(position["row"], lit(_ROWS_PER_RANGE))
    )


@dataclass(frozen=True)
class RowMask:
    """A bitmap of row positions in a set of files. It applies to any scan of them that has `POSITION_COLUMN`."""

    _blocks: DataFrame
    _n_bytes: int
    _n_files: int
    # (shard index, shard count) if this is one shard of a larger mask.
    _portion: tuple[int, int] | None = None

    @classmethod
    def of(cls, df: DataFrame, position_col: str = POSITION_COLUMN) -> RowMask:
        """Build a mask from a column of row positions. Duplicates are allowed."""
        blocks_df = _build_bitmap_blocks(df, *_bit_address(col(position_col)))
        metrics = (
            estimate_byte_size(blocks_df.select("_block")),
            F.sum(size("_words")),
            approx_count_distinct("_block.high"),
        )
        blocks_df, key_bytes, n_words, n_files = checkpoint_with_metrics(
            blocks_df, *metrics
        )
        return cls(blocks_df, key_bytes + (n_words or 0) * _WORD_BYTES, n_files)

    def portions(self) -> list[RowMask]:
        """Split the mask into broadcastable shards, to be applied one at a time.

        Every file belongs to exactly one shard, and a shard returns rows only from its own files. Each shard is
        about the size of the broadcast threshold, unless a single file's bitmap exceeds it.
        """
        threshold = get_broadcast_threshold(self._blocks.sparkSession)
        if not 0 < threshold < self._n_bytes:
            return [self]
        n_shards = min(math.ceil(self._n_bytes / threshold), self._n_files)
        return [
            replace(self, _portion=(shard_index, n_shards))
            for shard_index in range(n_shards)
        ]

    def marked(self, df: DataFrame) -> DataFrame:
        """Return the rows whose positions are set in the mask."""
        return self._where(df, True)

    def unmarked(self, df: DataFrame) -> DataFrame:
        """Return the rows whose positions are not set in the mask."""
        return self._where(df, False)

    def _where(self, df: DataFrame, wanted: bool) -> DataFrame:
        block_id, word_index, bit_mask = _bit_address(col(POSITION_COLUMN))
        is_marked = (
            coalesce(get("_words", word_index), lit(0)).bitwiseAND(bit_mask) != 0
        )
        blocks_df = apply_join_hint(self._blocks, self._n_bytes)
        if self._portion:
            shard_index, n_shards = self._portion
            # This predicate depends only on the file path, so Spark prunes the files of other shards.
            df = df.where(pmod(col(POSITION_COLUMN)["high"], n_shards) == shard_index)
            blocks_df = broadcast(
                self._blocks.where(pmod(col("_block.high"), n_shards) == shard_index)
            )
        return (
            df.join(blocks_df, block_id == col("_block"), "left")
            .where(is_marked == wanted)
            .select(df.columns)
        )


@dataclass(frozen=True)
class KeyBloomFilter:
    """A Bloom filter over a key set too large to broadcast. It drops most non-matching rows before the join."""

    keys: DataFrame
    n_keys: int

    def sift(self, df: DataFrame) -> DataFrame:
        """Return all matching rows plus some false positives, or `df` unchanged if no useful filter can be broadcast."""
        key_cols = self.keys.columns
        max_words = get_broadcast_threshold(df.sparkSession) // _WORD_BYTES
        n_words = min(math.ceil(self.n_keys * _MOST_BITS_A_KEY / _WORD_BITS), max_words)
        # Equal values of different types have different hashes.
        if (
            n_words * _WORD_BITS <= self.n_keys * _LEAST_BITS_A_KEY
            or df.select(key_cols).dtypes != self.keys.dtypes
        ):
            return df
        key_hash = xxhash64(*key_cols)
        word_offset = shiftrightunsigned(key_hash, _WORD_SHIFT) % n_words
        block_id = integer_divide(word_offset, lit(_BLOCK_WORDS))
        word_index = (word_offset % _BLOCK_WORDS).cast("int")
        single_bit_masks = (
            _bit_mask(shiftrightunsigned(key_hash, shift)) for shift in _BIT_SHIFTS
        )
        bit_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), single_bit_masks)
        all_bits_set = bitwise_not(get("_words", word_index)).bitwiseAND(bit_mask) == 0
        blocks_df = broadcast(
            _build_bitmap_blocks(self.keys, block_id, word_index, bit_mask)
        )
        return df.join(
            blocks_df, (block_id == col("_block")) & all_bits_set, "left_semi"
        )


def select_row_per_key(
    select_fn: Callable[..., DataFrame],
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str | Column],
) -> DataFrame:
    """Apply `first_per_key` or `last_per_key`. If `df` has `POSITION_COLUMN`, only that, `key` and `order` are shuffled."""
    if POSITION_COLUMN not in df.columns:
        return select_fn(df, key, order)
    candidates_df = df.select(*key, struct(*order).alias("_order"), POSITION_COLUMN)
    return RowMask.of(select_fn(candidates_df, key, ["_order"])).marked(df)


def find_changed_rows(
    left_df: DataFrame, right_df: DataFrame, key: Sequence[str], version: str
) -> tuple[DataFrame, DataFrame]:
    """Return each scan's rows that match the other on `key` but differ in `version` or checksum. Both need `POSITION_COLUMN`."""

    def compute_digests(df: DataFrame, side: str) -> DataFrame:
        digest = struct(version, row_hash(df.drop(POSITION_COLUMN)).alias("checksum"))
        return df.select(
            *key, col(POSITION_COLUMN).alias(side), digest.alias(f"{side}_digest")
        )

    pairs_df = compute_digests(left_df, "_left").join(
        compute_digests(right_df, "_right").hint("merge"), list(key)
    )
    pairs_df = pin(
        pairs_df.where(col("_left_digest") != col("_right_digest")).select(
            "_left", "_right"
        )
    )
    return RowMask.of(pairs_df, "_left").marked(left_df), RowMask.of(
        pairs_df, "_right"
    ).marked(right_df)


def _bit_address(position: Column) -> tuple[Column, Column, Column]:
    """Return a position's block ID, word index within the block, and bit mask within the word."""
    row_index = position["row"]
    block_id = struct(
        position["high"].alias("high"),
        position["low"].alias("low"),
        integer_divide(row_index, lit(_BLOCK_ROWS)).alias("block"),
    )
    word_index = integer_divide(row_index % _BLOCK_ROWS, lit(_WORD_BITS)).cast("int")
    return block_id, word_index, _bit_mask(row_index)


def _bit_mask(bit_index: Column) -> Column:
    """Return a 64-bit word with a single bit set, selected by the low six bits of `bit_index`."""
    return call_function(
        "shiftleft",
        lit(1).cast("long"),
        bit_index.bitwiseAND(_WORD_BITS - 1).cast("int"),
    )


def _build_bitmap_blocks(
    df: DataFrame, block_id: Column, word_index: Column, bit_mask: Column
) -> DataFrame:
    """Return one row per non-empty `_block`, with a dense `_words` array up to its last non-zero word."""
    words_df = df.groupBy(block_id.alias("_block"), word_index.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    sparse_df = words_df.groupBy("_block").agg(
        map_from_entries(collect_list(struct("word", "bits"))).alias("used")
    )
    word_indices = sequence(lit(0), array_max(map_keys("used")))
    dense_words = transform(
        word_indices, lambda index: coalesce(try_element_at("used", index), lit(0))
    )
    return sparse_df.select("_block", dense_words.alias("_words"))
