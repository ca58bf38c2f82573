"""Window functions over skewed groups that may be too large for one task.

A window partitioned by product sends every row of an advertised product to the same task. A
`Series` detects such groups from a small sample and splits each into consecutive chunks of about equal
size. Windows then run per chunk, and each chunk receives what it needs from the others:

* the few rows adjacent to its boundaries, for `lag`, `lead` and short row frames;
* the aggregates of the other chunks, for running sums, minimums and maximums.

The sample only determines the split points; results are exact for any split points. When no group is
large, nothing is split and the plan is an ordinary window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    from_json,
    get,
    greatest,
    least,
    lit,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from pricetide.scaling.checkpoints import pin, checkpoint_with_metrics
from pricetide.session import get_parallelism

MIN_CHUNK_ROWS_SETTING = "spark.pricetide.minPieceRows"
DEFAULT_MIN_CHUNK_ROWS = 25_000

# Limits the split points collected to the driver, and therefore the per-chunk aggregates that are broadcast.
MAX_SPLIT_POINTS = 32_768

_MIN_CHUNKS_TO_SPLIT = 10
_CHUNKS_PER_TASK = 8
_SAMPLES_PER_CHUNK = 32
_CHUNK_COL = "_piece"
_MICROSECOND_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class WindowFrame(Enum):
    """The rows of a group that an aggregate covers, relative to the current row."""

    UP_TO_HERE = "this row and all before it"
    FROM_HERE = "this row and all after it"
    WHOLE = "all rows"


@dataclass(frozen=True)
class WindowAggregate:
    """`F.sum`, `F.min` or `F.max` of a value over a window frame."""

    aggregate: Callable[[Column | str], Column]
    value: Column
    span: WindowFrame = WindowFrame.UP_TO_HERE

    def __post_init__(self) -> None:
        if self.aggregate not in (F.sum, F.min, F.max):
            raise ValueError("only sums and extremes can be combined across pieces")

    def combine(self, left: Column, right: Column) -> Column:
        """Merge two partial aggregates. Either may be null."""
        if self.aggregate is F.sum:
            return coalesce(left + right, left, right)
        return {F.min: least, F.max: greatest}[self.aggregate](left, right)


@dataclass(frozen=True)
class Series:
    """Rows grouped by `keys` and sorted by `order`, which must be unique within a group."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    _rows: DataFrame
    _is_cut: Column | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        n_rows: int | None = None,
    ) -> Series:
        """Build a series, splitting oversized groups. `df` should be cheap to read several times, such as a scan.

        Pass an approximate `n_rows` to avoid counting the rows.
        """
        group_hash = xxhash64(*keys)
        sort_key = struct(group_hash.alias("_group"), *order)
        sort_keys_df = df.select(sort_key.alias("at"))
        split_points = _choose_split_points(
            sort_keys_df, df.count() if n_rows is None else n_rows
        )
        if not split_points:
            return cls(tuple(keys), tuple(order), df)
        is_split = group_hash.isin(
            list({split_group for split_group, _ in split_points})
        )
        split_points_json = (
            "[" + ",".join(key_json for _, key_json in split_points) + "]"
        )
        sort_key_type = sort_keys_df.schema["at"].dataType.toNullable()
        split_keys = from_json(
            lit(split_points_json), ArrayType(sort_key_type), _MICROSECOND_JSON_OPTIONS
        )
        chunked_df = _with_chunk_id(
            df,
            when(is_split, sort_key.cast(sort_key_type)),
            split_keys,
            len(split_points),
        )
        return cls(tuple(keys), tuple(order), chunked_df, is_split)

    @classmethod
    def pinned(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        max_rows: int | None = None,
    ) -> Series:
        """Like `of`, but checkpoint an expensive `df` first, unless `max_rows` shows it is too small to split."""
        if (
            max_rows is not None
            and max_rows < _MIN_CHUNKS_TO_SPLIT * _get_min_chunk_rows(df)
        ):
            return cls(tuple(keys), tuple(order), df)
        df, n_rows = checkpoint_with_metrics(df, count("*"))
        return cls.of(df, keys, order, n_rows)

    @property
    def rows(self) -> DataFrame:
        """The DataFrame, including every column added so far."""
        return self._rows.drop(_CHUNK_COL)

    def where(self, condition: Column) -> Series:
        """Filter the rows. Later steps reuse the existing split points."""
        return replace(self, _rows=self._rows.where(condition))

    def neighbours(
        self, before: int = 0, after: int = 0, **columns: Callable[[WindowSpec], Column]
    ) -> Series:
        """Add window expressions that read at most `before` preceding rows and `after` following rows."""
        window = self._within_piece().orderBy(*self.order)
        window_cols = {name: build_expr(window) for name, build_expr in columns.items()}
        if self._is_cut is None:
            return replace(self, _rows=self._rows.withColumns(window_cols))
        padded_df = self._rows.withColumn("_borrowed", lit(False))
        for overlap, direction in ((before, desc), (after, asc)):
            if overlap:
                padded_df = padded_df.unionByName(
                    self._edge_rows(overlap, direction).withColumn(
                        "_borrowed", lit(True)
                    )
                )
        return replace(
            self,
            _rows=padded_df.withColumns(window_cols)
            .where(~col("_borrowed"))
            .drop("_borrowed"),
        )

    def totals(self, **aggregates: WindowAggregate) -> Series:
        """Add windowed sums, minimums and maximums computed across all chunks of each group."""
        chunk_aggs = {
            name: agg.aggregate(agg.value).over(
                _window_spec(self._within_piece(), self.order, agg.span, 0)
            )
            for name, agg in aggregates.items()
        }
        df = self._rows.withColumns(chunk_aggs)
        if self._is_cut is None:
            return replace(self, _rows=df)
        joined_df = df.join(
            broadcast(self._other_pieces(aggregates)),
            self._piece_key() == col("_key"),
            "left",
        )
        combined_aggs = {
            name: (
                coalesce(col("_others")[name], name)
                if agg.span is WindowFrame.WHOLE
                else agg.combine(col(name), col("_others")[name])
            )
            for name, agg in aggregates.items()
        }
        return replace(
            self, _rows=joined_df.withColumns(combined_aggs).drop("_key", "_others")
        )

    def _within_piece(self) -> WindowSpec:
        return (
            Window.partitionBy(*self.keys)
            if self._is_cut is None
            else Window.partitionBy(*self.keys, _CHUNK_COL)
        )

    def _piece_key(self) -> Column:
        return struct(*self.keys, _CHUNK_COL)

    def _edge_rows(self, overlap: int, direction: Callable[[str], Column]) -> DataFrame:
        """Replicate the `overlap` rows at one boundary of each chunk to every other chunk whose windows read them."""
        order = [direction(name) for name in self.order]
        boundary_rank = row_number().over(self._within_piece().orderBy(*order))
        boundary_df = (
            self._rows.where(self._is_cut)
            .withColumn("_depth", boundary_rank)
            .where(col("_depth") <= overlap)
        )
        overlap_window = (
            Window.partitionBy(*self.keys).orderBy(*order).rowsBetween(-overlap, -1)
        )
        target_chunks = array_remove(
            collect_set(_CHUNK_COL).over(overlap_window), col(_CHUNK_COL)
        )
        replicated_df = boundary_df.withColumn("_readers", target_chunks).withColumn(
            _CHUNK_COL, explode("_readers")
        )
        return pin(replicated_df.drop("_depth", "_readers"))

    def _other_pieces(self, aggregates: dict[str, WindowAggregate]) -> DataFrame:
        """Return one row per chunk of a split group, aggregating the preceding, following or all chunks per frame."""
        per_chunk_df = (
            self._rows.where(self._is_cut)
            .groupBy(*self.keys, _CHUNK_COL)
            .agg(
                *(
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        group_window = Window.partitionBy(*self.keys)
        cross_chunk_aggs = [
            agg.aggregate(name)
            .over(_window_spec(group_window, [_CHUNK_COL], agg.span, -1))
            .alias(name)
            for name, agg in aggregates.items()
        ]
        return pin(
            per_chunk_df.select(
                self._piece_key().alias("_key"),
                struct(*cross_chunk_aggs).alias("_others"),
            )
        )


def _window_spec(
    window: WindowSpec, order: Sequence[str], frame: WindowFrame, frame_end: int
) -> WindowSpec:
    if frame is WindowFrame.WHOLE:
        return window
    # Spark recomputes a shrinking frame for every row, so `FROM_HERE` uses a growing frame in reverse order.
    direction = asc if frame is WindowFrame.UP_TO_HERE else desc
    return window.orderBy(*map(direction, order)).rowsBetween(
        Window.unboundedPreceding, frame_end
    )


def _get_min_chunk_rows(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(MIN_CHUNK_ROWS_SETTING, str(DEFAULT_MIN_CHUNK_ROWS))
    )


def _choose_split_points(sort_keys_df: DataFrame, n_rows: int) -> list[tuple[int, str]]:
    """Return the sorted points at which new chunks begin, as `(group hash, sort key as JSON)`."""
    spark = sort_keys_df.sparkSession
    min_chunk_rows = _get_min_chunk_rows(sort_keys_df)
    if n_rows < _MIN_CHUNKS_TO_SPLIT * min_chunk_rows:
        return []
    chunk_rows = max(
        min_chunk_rows,
        n_rows // min(_CHUNKS_PER_TASK * get_parallelism(spark), MAX_SPLIT_POINTS // 2),
    )
    step = min(chunk_rows, _SAMPLES_PER_CHUNK)
    sample_index = row_number().over(Window.partitionBy("at._group").orderBy("at")) - 1
    sample_df = sort_keys_df.sample(step / chunk_rows, seed=0).withColumn(
        "earlier", sample_index
    )
    splits_df = (
        sample_df.where((col("earlier") > 0) & (col("earlier") % step == 0))
        .orderBy("at")
        .limit(MAX_SPLIT_POINTS)
    )
    return [
        tuple(row)
        for row in splits_df.select(
            "at._group", to_json("at", _MICROSECOND_JSON_OPTIONS)
        ).collect()
    ]


def _with_chunk_id(
    df: DataFrame, sort_key: Column, split_keys: Column, n_splits: int
) -> DataFrame:
    """Add each row's chunk ID: the number of sorted `split_keys` at or before its `sort_key`, or 0 if that is null.

    This is a binary search with one projection per step, which stays within whole-stage codegen.
    """
    df = df.withColumns({"_position": sort_key, _CHUNK_COL: lit(0)})
    for stride in (2**bit for bit in reversed(range(n_splits.bit_length()))):
        should_advance = get(split_keys, col(_CHUNK_COL) + (stride - 1)) <= col(
            "_position"
        )
        df = df.withColumn(
            _CHUNK_COL, col(_CHUNK_COL) + when(should_advance, stride).otherwise(0)
        )
    return df.drop("_position")
