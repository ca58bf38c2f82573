"""Parquet tables in which every write is committed to a new directory.

    <table>/00000001.append.run-16.5f0c1a2b/date=2025-04-02/part-...parquet
    <table>/since/00000002/00000002.compact..77d0e4aa/date=2025-04-02/part-...parquet
    <table>/since/00000002/00000003.append.run-17.9d3e77c0/date=2025-04-03/part-...parquet

Each write records a manifest of the table's active directories and files, and is committed by its `_SUCCESS` marker.
Writes are therefore atomic, a job can read the table it is writing to, and no file is ever moved or deleted.
A full overwrite or compaction starts a new generation under `since`, and older commits are no longer listed.
Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    floor,
    least,
    lit,
    raise_error,
    struct,
    translate,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from pricetide.functions.numbers import row_hash
from pricetide.functions.times import DAY, HOUR, period_number, format_time
from pricetide.scaling.checkpoints import checkpoint_with_metrics, save_with_metrics
from pricetide.scaling.joins import estimate_byte_size, fits_broadcast
from pricetide.scaling.masks import (
    POSITION_COLUMN,
    POSITION_TYPE,
    KeyBloomFilter,
    row_position,
    stretch,
)
from pricetide.scaling.numbering import split_into_sorted_chunks
from pricetide.scaling.picks import last_per_key
from pricetide.session import use_small_splits
from pricetide.sources.files import FileSystem, create_empty_df, scan_table

# The dates to select from a table. None selects all dates.
DateFilter = Collection[date] | None

# The column added by a `located` read that holds each row's location: its data file, or its hour in the seed.
# Such a read also adds the `POSITION_COLUMN` required by `RowMask`.
PLACE = "_place"

ROWS_PER_FILE = 100_000
_ROWS_WORTH_A_FILE = ROWS_PER_FILE // 10
_SHARE_WORTH_A_FILE = 0.25
_ROWS_WORTH_POOLING = _ROWS_WORTH_A_FILE // 4
_GROUPS_A_JOB = 64

_APPEND = "append"
_REPLACE = "replace"
_REPLACE_PART = "part"
_COMPACT = "compact"
_DAY_FOLDER = "date"
_SEED_FILE, _STRAYS_FILE = "_SEED", "_STRAYS"
_CONTENTS_FILE = "_CONTENTS"
_TOTAL_FILE = "_TOTAL"
_DONE_FILE = "_SUCCESS"
_LOAD_ID = re.compile(r"[A-Za-z0-9_-]+")
_ERA = r"since/(\d+x+/)*\d+/"
_WITHIN_TABLE = re.compile(
    rf"({_ERA})?\d+(\.[\w-]*){{3}}(/{_DAY_FOLDER}=(?P<day>[\d-]+)\w*)?(/[^/]+\.parquet)?$"
)
_HOURS_A_DAY = DAY // HOUR


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, key and storage layout.

    `dated_by` is the time column used to partition rows by date. `key_fixes_day` declares that
    rows with the same key have the same date, so keyed writes only scan the batch's partitions.
    `day_in_key` extracts that date from the key, so the assumption can be checked against seed data.
    `by_hour` writes each hour of a load to separate files, so hours can be replaced individually.
    A `patched` table is opened as a `MergeOnReadTable`.
    """

    name: str
    schema: StructType
    key: Sequence[str] = ()
    dated_by: str | None = None
    key_fixes_day: bool = False
    day_in_key: Callable[[], Column] | None = None
    sorted_by: Sequence[str] = ()
    by_hour: bool = False
    patched: bool = False


class WriteResult(NamedTuple):
    """The rows stored by a single write, and their count."""

    rows: DataFrame
    n_rows: int


WriteValidator = Callable[[WriteResult], None] | None


class ChangeSet(NamedTuple):
    """Rows added and removed. Rows retained by a rewrite appear in both; `removed` is None for append-only changes."""

    added: DataFrame
    removed: DataFrame | None


class _Commit(NamedTuple):
    number: int
    kind: str
    load_id: str
    folder: str


class _TableState(NamedTuple):
    # The number and load id of the latest commit, excluding compactions.
    version: int = 0
    load_id: str = ""
    # Active directories, or individual files of partly replaced ones, relative to the table root and oldest first.
    parts: Sequence[str] = ()
    # The hours that are no longer read from the seed. None means all hours.
    seed_gaps: Sequence[int] | None = ()
    # The table's row count, or None if it cannot be derived by summing the commits' row counts.
    n_rows: int | None = 0
    layout: dict | None = None


class Table:
    """A versioned Parquet table stored at `path`."""

    def __init__(self, spark: SparkSession, path: str, layout: TableSpec):
        self.spark = spark
        self.path = path
        self.layout = layout
        self._files = FileSystem(spark, path)
        self._root = self._files.absolute(path)
        self._seed = self._files.read_text(f"{path}/{_SEED_FILE}")

    def create(self, seed: str | None = None) -> Table:
        """Create the table if it does not exist.

        `seed` is the path to Parquet files with initial data, such as a large existing history. The table records
        the path and reads the files in place, never copying or modifying them. Missing columns are read as null.
        """
        self._files.make_folder(self.path)
        seed = seed and FileSystem(self.spark, seed).absolute(seed)
        if seed and seed != self._seed:
            if not self.is_new:
                raise ValueError(
                    f"{self.path} has rows already and cannot start from {seed}"
                )
            # Fail on an invalid seed path before persisting it.
            scan_table(self.spark, seed, self.layout.schema)
            self._files.write_text(f"{self.path}/{_SEED_FILE}", seed)
            self._seed = seed
        return self

    @property
    def is_new(self) -> bool:
        """Whether the table has no seed and no commits."""
        return self._seed is None and not self._writes()

    @property
    def n_writes(self) -> int:
        """The number of commits listed on each table access. Compaction resets it to one."""
        return len(self._writes())

    @property
    def day(self) -> Column:
        """The expression for a row's partition date."""
        return col(self.layout.dated_by).cast("date")

    def days_of(self, rows: DataFrame) -> set[date] | None:
        """Return the distinct partition dates in `rows`, or None if the table is unpartitioned."""
        if self.layout.dated_by is None:
            return None
        return {day for (day,) in rows.select(self.day).distinct().collect()}

    def days_with_keys_of(self, days: DateFilter) -> DateFilter:
        """Return the dates on which existing rows could share a key with incoming rows from `days`."""
        if not self.layout.key_fixes_day or (self._seed and not self.layout.day_in_key):
            return None
        mismatches = (
            self._noted(f"{self.path}/{_STRAYS_FILE}", self._strays)
            if self._seed
            else []
        )
        return {
            *days,
            *(
                date.fromisoformat(row_day)
                for key_day, row_day in mismatches
                if date.fromisoformat(key_day) in days
            ),
        }

    def on_days(self, rows: DataFrame, days: DateFilter) -> DataFrame:
        """Filter `rows` to the given dates."""
        if not days:
            return rows if days is None else rows.limit(0)
        # Only the range predicate on the raw time column can be pushed down to skip row groups.
        time_col = col(self.layout.dated_by)
        return rows.where(
            (time_col >= min(days))
            & (time_col < max(days) + DAY)
            & self.day.isin(list(days))
        )

    def read(
        self, days: DateFilter = None, with_seed: bool = True, located: bool = False
    ) -> DataFrame:
        """Read a snapshot that is unaffected by later writes. If `days` is given, other partitions are pruned."""
        state = self._contents(self._writes())
        rows = self._scan(
            (part for part in state.parts if days is None or day_of(part) in days),
            located,
        )
        if not (with_seed and self._seed) or state.seed_gaps is None:
            return rows
        seed_df = self.on_days(self._seed_rows(state.seed_gaps, wanted=False), days)
        return rows.union(seed_df if located else seed_df.drop(PLACE, POSITION_COLUMN))

    def rows_with(
        self,
        keys: DataFrame,
        days: DateFilter = None,
        located: bool = False,
        bloom_filter: KeyBloomFilter | None = None,
    ) -> DataFrame:
        """Semi-join the table with `keys`, as returned by `prepare_semi_join_keys`.

        A small key set avoids shuffling the table. With a large one, only rows that pass `bloom_filter` are shuffled.
        """
        return _filter_by_keys(self.read(days, located=located), keys, bloom_filter)

    def rows_at(self, places: Collection[str], located: bool = False) -> DataFrame:
        """Read all rows at the given locations (data files or seed hours)."""
        files, hours = _split_files_and_hours(places)
        if not hours:
            return self._scan(files, located)
        days = (
            {date.min + hour * HOUR for hour in hours} if self.layout.dated_by else None
        )
        seed_df = self.on_days(self._seed_rows(hours, wanted=True), days)
        return self._scan(files, located).union(
            seed_df if located else seed_df.drop(PLACE, POSITION_COLUMN)
        )

    def count(self) -> int:
        """Return the row count. It is cached with the latest commit, so later counts only scan the changes."""
        commits = self._writes()
        if not self._seed and (n_rows := self._contents(commits).n_rows) is not None:
            return n_rows

        def count_incrementally() -> int:
            for n_counted in range(len(commits) - 1, 0, -1):
                if (
                    total := self._note(
                        f"{commits[n_counted - 1].folder}/{_TOTAL_FILE}"
                    )
                ) is not None:
                    added, removed = self._moves(commits[:n_counted], commits)
                    return (
                        total
                        + self.rows_at(added).count()
                        - (self.rows_at(removed).count() if removed else 0)
                    )
            return self.read().count()

        return (
            self._noted(f"{commits[-1].folder}/{_TOTAL_FILE}", count_incrementally)
            if commits
            else count_incrementally()
        )

    def latest_rows(self) -> DataFrame:
        """Read the most recently added directory."""
        return self._scan(self._contents(self._writes()).parts[-1:])

    def holds(self, load_id: str | None) -> bool:
        """Return whether a write with this load id has ever been committed."""
        return load_id is not None and bool(self._folders_of(load_id, self._writes()))

    def loaded(self, load_id: str) -> WriteResult:
        """Return the rows committed under this load id, unless their files have since been deleted."""
        rows = self._scan(map(within_table, self._folders_of(load_id, self._writes())))
        return WriteResult(rows, rows.count())

    @property
    def version(self) -> str:
        """The identifier of the current snapshot. Use it as the load id when writing to a derived table."""
        return f"{self.layout.name}-v{self._contents(self._writes()).version}"

    def days_changed_for(self, derived: Table) -> DateFilter:
        """Return the dates changed since the `version` that `derived` last consumed, or None if unknown."""
        commits = self._writes()
        if (consumed_commits := self._taken_in_by(derived, commits)) is None:
            return None
        files, hours = _split_files_and_hours(
            set.union(*self._moves(consumed_commits, commits))
        )
        return {*map(day_of, files), *(date.min + hour * HOUR for hour in hours)}

    def changes_for(self, derived: Table, located: bool = False) -> ChangeSet | None:
        """Return the changes since the `version` that `derived` last consumed, or None if it needs a full refresh."""
        commits = self._writes()
        if (consumed_commits := self._taken_in_by(derived, commits)) is None:
            return None
        added, removed = self._moves(consumed_commits, commits)
        is_append_only = all(
            commit.kind == _APPEND for commit in commits[len(consumed_commits) :]
        )
        return ChangeSet(
            self.rows_at(added, located),
            None if is_append_only else self.rows_at(removed, located),
        )

    def append(
        self, rows: DataFrame, load_id: str | None = None, check: WriteValidator = None
    ) -> WriteResult:
        """Append rows, unless `load_id` is already committed. See `replace` for `check`."""
        return self._write([self._distribute(rows, _APPEND)], _APPEND, load_id, check)

    def append_scan(
        self, scan_df: DataFrame, load_id: str | None = None
    ) -> WriteResult:
        """`append` rows from a Parquet scan, avoiding a shuffle for hours already clustered in the source files."""
        scan_df = (
            scan_df
            if POSITION_COLUMN in scan_df.columns
            else scan_df.withColumn(POSITION_COLUMN, row_position())
        )
        with use_small_splits(scan_df.sparkSession):
            return self._write(
                [self._distribute_scan(scan_df, _APPEND)], _APPEND, load_id, None
            )

    def replace(
        self,
        rows: DataFrame,
        load_id: str | None = None,
        days: DateFilter = None,
        places: Collection[str] | None = None,
        check: WriteValidator = None,
        kept: Sequence[DataFrame] = (),
    ) -> WriteResult:
        """Overwrite the whole table, `days` plus the dates in `rows`, or the given `places`, once per `load_id`.

        `check` validates the written files before the commit. If it raises, the table is unchanged.
        `kept` holds the rows to retain from `places`, with their location columns, alongside the new `rows`.
        They are passed in chunks, which are written sequentially and committed atomically.
        """
        kind = _REPLACE if days is None and places is None else _REPLACE_PART
        if not kept:
            return self._write(
                [self._distribute(rows, kind)], kind, load_id, check, days, places or ()
            )
        with use_small_splits(self.spark):
            chunks = (
                self._distribute_scan(scan_df, kind, *([] if i else [rows]))
                for i, scan_df in enumerate(kept)
            )
            return self._write(chunks, kind, load_id, check, days, places or ())

    def compact(
        self,
        files: Collection[str] | None = None,
        rows_per_file: int = ROWS_PER_FILE,
        check: WriteValidator = None,
    ) -> WriteResult:
        """Rewrite `files` (all by default) into as few sorted files as `rows_per_file` allows.

        The `version` does not change, so up-to-date derived tables are unaffected.
        """
        files = self.files() if files is None else files
        partitioned_df = self._distribute(self.rows_at(files), _COMPACT, rows_per_file)
        return self._write(
            [partitioned_df],
            _COMPACT,
            None,
            check,
            places=files,
            rows_per_file=rows_per_file,
        )

    def concatenate(
        self, groups: Sequence[Sequence[str]], check: WriteValidator = None
    ) -> WriteResult:
        """Compact each group of same-date files into one sorted file without a shuffle. A group must fit one task."""

        def merge_files(files: Sequence[str]) -> DataFrame:
            rows = self._with_folders(self._scan(files), _COMPACT)
            return rows.coalesce(1).sortWithinPartitions(
                *self._day_column, *self._compacted_order
            )

        # Spark runs a union of only single-partition inputs as one task. Adding a zero-partition input prevents that.
        empty_df = (
            self.spark.range(0)
            .select(lit(None).cast(self.layout.schema).alias("row"))
            .select("row.*")
        )
        empty_df = self._with_folders(empty_df, _COMPACT)
        chunk_size = max(_GROUPS_A_JOB, self.spark.sparkContext.defaultParallelism)
        offsets = range(0, len(groups) or 1, chunk_size)
        chunks = (
            reduce(
                DataFrame.union, map(merge_files, groups[i : i + chunk_size]), empty_df
            )
            for i in offsets
        )
        return self._write(
            chunks,
            _COMPACT,
            None,
            check,
            places=[file for files in groups for file in files],
        )

    def files(self) -> list[str]:
        """List the active data files, relative to the table root. Seed files are external and not included."""
        return self._files_in(self._contents(self._writes()).parts)

    def superseded(self) -> list[str]:
        """List the full paths of data files that are no longer referenced, including those from failed writes."""
        commits = self._writes()
        active_parts = set(self._contents(commits).parts)
        pattern = "/".join(["*.*.*.*", *"*" * len(self._day_column)])
        all_files = (
            file
            for generation in self._eras()
            for file in self._files.matches(f"{generation}/{pattern}/*.parquet")
        )

        def is_superseded(file: str) -> bool:
            commit_number = int(file.partition(".")[0].rpartition("/")[2])
            return commit_number <= _last_number(commits) and active_parts.isdisjoint(
                [file, _parent_folder(file)]
            )

        return [file for file in all_files if is_superseded(within_table(file))]

    def _write(
        self,
        chunks: Iterable[DataFrame],
        kind: str,
        load_id: str | None,
        check: WriteValidator,
        days: DateFilter = None,
        places: Collection[str] = (),
        rows_per_file: int | None = None,
    ) -> WriteResult:
        commits = self._writes()
        if load_id is not None and self._folders_of(load_id, commits):
            return self.loaded(load_id)
        commit_number = _last_number(commits) + 1
        generation = _parent_folder(commits[0].folder) if commits else self._root
        if commits and kind in (_REPLACE, _COMPACT):
            generation = f"{self._root}/{_generation_folder(commit_number)}"
        folder = (
            f"{generation}/{commit_number:08d}.{kind}.{load_id or ''}.{uuid4().hex[:8]}"
        )
        if load_id:
            marker_name = folder.removeprefix(self._root).replace("/", "~")
            self._files.make_folder(f"{self._root}/_loads/{load_id}/{marker_name}")
        n_written = 0
        for chunk in chunks:
            written_df, n_rows = save_with_metrics(
                partial(self._save, folder, rows_per_file), chunk, F.count("*")
            )
            n_written += n_rows
        result = WriteResult(written_df, n_written)
        if check:
            check(result)

        added = (
            self._files.matches(f"{folder}/{_DAY_FOLDER}=*")
            if self.layout.dated_by
            else [folder]
        )
        added = list(map(within_table, added)) if result.n_rows else []
        base_state = (
            _TableState(seed_gaps=None) if kind == _REPLACE else self._contents(commits)
        )
        state = self._without(
            base_state, set() if days is None else {*days, *map(day_of, added)}, places
        )
        if kind != _COMPACT:
            n_rows = (
                None
                if kind == _REPLACE_PART or state.n_rows is None
                else state.n_rows + result.n_rows
            )
            state = state._replace(
                version=commit_number, load_id=load_id or "", n_rows=n_rows
            )
        layout = vars(self.layout) | {
            "schema": self.layout.schema.jsonValue(),
            "day_in_key": None,
        }
        self._write_note(
            f"{folder}/{_CONTENTS_FILE}",
            state._replace(parts=state.parts + added, layout=layout)._asdict(),
        )
        self._files.write_text(f"{folder}/{_DONE_FILE}", "")
        return result

    def _save(
        self, folder: str, rows_per_file: int | None, rows: DataFrame
    ) -> DataFrame:
        writer = rows.write.mode("append").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        if rows_per_file:
            writer = writer.option("maxRecordsPerFile", rows_per_file)
        writer.parquet(folder, partitionBy=self._day_column, compression="zstd")
        return self._scan([within_table(folder)])

    @property
    def _day_column(self) -> list[str]:
        return [_DAY_FOLDER] if self.layout.dated_by else []

    @property
    def _compacted_order(self) -> list[str]:
        return list(
            self.layout.sorted_by
            or filter(None, [self.layout.dated_by, *self.layout.key])
        )

    def _with_folders(self, rows: DataFrame, kind: str) -> DataFrame:
        """Conform `rows` to the table schema and add the date or hour partition column."""
        layout = self.layout
        rows = rows.to(self.layout.schema)
        if not layout.dated_by:
            return rows
        null_date_error = raise_error(
            f"{layout.name}: {layout.dated_by} must not be null"
        )
        partition = (
            _hour_partition_name(col(layout.dated_by))
            if layout.by_hour and kind != _COMPACT
            else self.day
        )
        return rows.withColumn(_DAY_FOLDER, coalesce(partition, null_date_error))

    def _distribute_scan(
        self, scan_df: DataFrame, kind: str, *extra_dfs: DataFrame
    ) -> DataFrame:
        """`_distribute` a large scan that has `POSITION_COLUMN`, plus `extra_dfs`, which do not need that column.

        A segment is one hour's rows within one row range (`stretch`) of a file. It is written without a shuffle if
        it is large enough for its own file or holds a large share of its hour. In a rewrite, a range's smaller
        segments share files by date. Only the remainder, such as late-arriving rows or unsorted input, is shuffled,
        and only once.
        """
        direct_dfs, shuffle_dfs = [], [scan_df]
        if self.layout.by_hour and not self.layout.sorted_by:
            time_col = col(self.layout.dated_by).cast("timestamp_ntz")
            size = col("size")
            segment_key = struct(
                stretch().alias("stretch"), period_number(time_col, HOUR).alias("hour")
            )
            segments = scan_df.groupBy(segment_key.alias("_piece")).agg(
                F.count("*").alias("size"), F.min(time_col).alias("first")
            )
            segments = _with_direct_write_folders(segments, pooling=kind != _APPEND)
            is_direct = col("_folder").isNotNull()
            lookup_bytes = estimate_byte_size(
                segments.select("_piece", "_folder"), is_direct
            )
            segments, n_rows, n_direct, n_bytes = checkpoint_with_metrics(
                segments, F.sum(size), F.sum(when(is_direct, size)), lookup_bytes
            )
            if (
                n_direct
                and n_rows > ROWS_PER_FILE
                and fits_broadcast(scan_df.sparkSession, n_bytes)
            ):
                lookup_df = broadcast(
                    segments.where(is_direct).select("_piece", "_folder")
                )
                join_condition = segment_key == col("_piece")
                write_schema = StructType(
                    [*self.layout.schema, StructField("_folder", StringType())]
                )
                direct_dfs = [
                    scan_df.join(lookup_df, join_condition)
                    .to(write_schema)
                    .withColumnRenamed("_folder", _DAY_FOLDER)
                ]
                shuffle_dfs = (
                    [scan_df.join(lookup_df, join_condition, "left_anti")]
                    if n_direct < n_rows
                    else []
                )
        if shuffle_dfs := [*shuffle_dfs, *extra_dfs]:
            shuffle_dfs = [
                self._distribute(
                    reduce(
                        partial(DataFrame.unionByName, allowMissingColumns=True),
                        shuffle_dfs,
                    ),
                    kind,
                )
            ]
        return reduce(DataFrame.union, direct_dfs + shuffle_dfs)

    def _distribute(
        self, rows: DataFrame, kind: str, rows_per_file: int | None = None
    ) -> DataFrame:
        """Distribute rows across write tasks.

        A load that targets few partitions is written without a shuffle. One that may target many is rebalanced
        by partition to avoid small files; a large partition is still split across many tasks.
        """
        layout = self.layout
        partition_cols = self._day_column
        rows = self._with_folders(rows, kind)
        if kind == _COMPACT:
            return split_into_sorted_chunks(
                rows_per_file,
                rows,
                partition_cols,
                [*self._compacted_order, row_hash(rows)],
            )
        if layout.sorted_by:
            return rows.repartitionByRange(
                *partition_cols, *layout.sorted_by
            ).sortWithinPartitions(*partition_cols, *layout.sorted_by)
        return (
            rows.hint("rebalance", _DAY_FOLDER)
            if partition_cols and (layout.by_hour or kind == _REPLACE)
            else rows
        )

    def _eras(self) -> Iterator[str]:
        """Yield the generation directories, newest first. Each group of generations is listed lazily."""
        stack = [self._root, *self._files.matches(f"{self._root}/since/*")]
        while stack:
            if (folder := stack.pop()).endswith("x") and stack:
                stack += self._files.matches(f"{folder}/*")
            else:
                yield folder

    def _writes(self) -> list[_Commit]:
        """List the commits from the last full overwrite or compaction onward, oldest first."""
        markers = (
            self._files.matches(f"{generation}/*.*.*.*/{_DONE_FILE}")
            for generation in self._eras()
        )
        commits = []
        for folder in map(_parent_folder, next(filter(None, markers), [])):
            commit_number, kind, load_id, _ = folder.rpartition("/")[2].split(".")
            commits.append(_Commit(int(commit_number), kind, load_id, folder))
        return commits

    def _contents(self, commits: list[_Commit]) -> _TableState:
        if (
            manifest := (
                self._note(f"{commits[-1].folder}/{_CONTENTS_FILE}") if commits else {}
            )
        ) is None:
            raise FileNotFoundError(
                f"{commits[-1].folder} has no {_CONTENTS_FILE}, so the table's files are unknown"
            )
        return _TableState(**manifest)

    def _without(
        self, state: _TableState, days: set[date], places: Collection[str]
    ) -> _TableState:
        files, hours = _split_files_and_hours(places)
        affected_folders = set(map(_parent_folder, files))
        parts = (part for part in state.parts if day_of(part) not in days)
        parts = (
            path
            for part in parts
            for path in (self._files_in([part]) if part in affected_folders else [part])
        )
        if self._seed and state.seed_gaps is not None:
            hours |= {
                (day - date.min) // HOUR + hour
                for day in days
                for hour in range(_HOURS_A_DAY)
            }
            state = state._replace(seed_gaps=sorted(hours.union(state.seed_gaps)))
        return state._replace(parts=[part for part in parts if part not in files])

    def _folders_of(self, load_id: str, commits: list[_Commit]) -> list[str]:
        """Find a load's committed directories. Each attempt is indexed by load id, so older commits are found too."""
        if not _LOAD_ID.fullmatch(load_id):
            raise ValueError(
                f"a load id consists of letters, digits, '_' and '-', unlike {load_id!r}"
            )
        if recent_folders := [
            commit.folder for commit in commits if commit.load_id == load_id
        ]:
            return recent_folders
        marker_names = (
            path.rpartition("/")[2]
            for path in self._files.matches(f"{self._root}/_loads/{load_id}/*")
        )
        attempts = (self._root + name.replace("~", "/") for name in marker_names)
        return [
            folder
            for folder in attempts
            if self._files.matches(f"{folder}/{_DONE_FILE}")
        ]

    def _taken_in_by(
        self, derived: Table, commits: list[_Commit]
    ) -> list[_Commit] | None:
        """Return the commits up to the version that `derived` last consumed, or None if that version is not listed."""
        name, _, version = derived._contents(derived._writes()).load_id.rpartition("-v")
        if name != self.layout.name:
            return None
        consumed_commits = [
            commit
            for commit in commits
            if commit.number <= int(version) or commit.kind in (_REPLACE, _COMPACT)
        ]
        return (
            consumed_commits
            if self._contents(consumed_commits).version == int(version)
            else None
        )

    def _moves(
        self, base_commits: list[_Commit], commits: list[_Commit]
    ) -> tuple[set[str], set[str]]:
        """Return the locations added and the locations removed since `base_commits`."""
        old_state = self._contents(base_commits)
        new_state = self._contents(commits)
        added = set(new_state.parts).difference(old_state.parts)
        removed = set(old_state.parts).difference(new_state.parts)
        affected_folders = removed.intersection(map(_parent_folder, added))
        removed = removed.difference(affected_folders).union(
            self._files_in(affected_folders)
        )
        hours = set(new_state.seed_gaps or ()).difference(old_state.seed_gaps or ())
        return added - removed, (removed - added).union(map(str, hours))

    def _files_in(self, parts: Iterable[str]) -> list[str]:
        patterns = (
            part if part.endswith(".parquet") else f"{part}/*.parquet" for part in parts
        )
        return [
            within_table(file)
            for pattern in patterns
            for file in self._files.matches(f"{self._root}/{pattern}")
        ]

    def _seed_rows(self, hours: Collection[int], wanted: bool) -> DataFrame:
        """Read seed rows with their location columns, including `hours` if `wanted` and excluding them otherwise.

        The seed of an unpartitioned table is treated as a single hour.
        """
        dated_by = self.layout.dated_by
        hour = (
            period_number(col(dated_by).cast("timestamp_ntz"), HOUR)
            if dated_by
            else lit(0)
        )
        rows = scan_table(self.spark, self._seed, self.layout.schema).withColumns(
            {PLACE: hour, POSITION_COLUMN: row_position()}
        )
        if hours:
            rows = rows.where(
                expr(f"{PLACE} IN ({', '.join(map(str, hours))})") == wanted
            )
        return rows.withColumn(PLACE, col(PLACE).cast("string"))

    def _strays(self) -> list[tuple[str, str]]:
        """Return the distinct (key date, row date) pairs of seed rows where the two dates differ."""
        key_day = self.layout.day_in_key()
        mismatched_df = scan_table(self.spark, self._seed, self.layout.schema).where(
            key_day != self.day
        )
        return (
            mismatched_df.select(key_day.cast("string"), self.day.cast("string"))
            .distinct()
            .collect()
        )

    def _note(self, path: str):
        """Read a JSON metadata file. Return None if it is missing or truncated (has no trailing newline)."""
        text = self._files.read_text(path) or ""
        return json.loads(text) if text.endswith("\n") else None

    def _write_note(self, path: str, value: object) -> None:
        self._files.write_text(path, json.dumps(value) + "\n")

    def _noted(self, path: str, compute: Callable):
        if (value := self._note(path)) is None:
            self._write_note(path, value := compute())
        return value

    def _scan(self, parts: Iterable[str], located: bool = False) -> DataFrame:
        if paths := sorted(f"{self._root}/{part}" for part in parts):
            rows = self.spark.read.schema(self.layout.schema).parquet(
                *paths, recursiveFileLookup=True
            )
            location_cols = {
                PLACE: col("_metadata.file_path"),
                POSITION_COLUMN: row_position(),
            }
        else:
            rows = create_empty_df(self.spark, self.layout.schema)
            location_cols = {
                PLACE: lit(""),
                POSITION_COLUMN: lit(None).cast(POSITION_TYPE),
            }
        return rows.withColumns(location_cols) if located else rows


class MergeOnReadTable(Table):
    """An unpartitioned table with one row per key, for state where each load updates a small share of the rows.

    Each append writes a delta of changed rows, which override earlier rows with the same key at read time.
    A row whose non-key columns are all null is a tombstone. The table is fully rewritten every `MAX_PATCHES` loads.
    """

    MAX_PATCHES = 24

    def create(self, seed: str | None = None) -> Table:
        if seed:
            raise ValueError(
                f"{self.path} is derived from other tables and takes no seed"
            )
        return super().create()

    def read(
        self, days: DateFilter = None, with_seed: bool = True, located: bool = False
    ) -> DataFrame:
        return self._overlaid(self._layers(located))

    def rows_with(
        self,
        keys: DataFrame,
        days: DateFilter = None,
        located: bool = False,
        bloom_filter: KeyBloomFilter | None = None,
    ) -> DataFrame:
        return self._overlaid(self._layers(located), keys, bloom_filter)

    def rows_at(self, places: Collection[str], located: bool = False) -> DataFrame:
        if places and set(map(within_table, places)) != set(self.files()):
            raise ValueError(
                f"the files of {self.path} override each other, and can only be read all together"
            )
        return self.read(located=located) if places else self._scan([], located)

    def count(self) -> int:
        return self.read().count()

    def append(
        self, rows: DataFrame, load_id: str | None = None, check: WriteValidator = None
    ) -> WriteResult:
        if len(self._contents(self._writes()).parts) <= self.MAX_PATCHES:
            return super().append(rows, load_id, check)
        return self.replace(
            self._overlaid([*self._layers(), rows.to(self.layout.schema)]),
            load_id,
            check=check,
        )

    def _layers(self, located: bool = False) -> list[DataFrame]:
        parts = self._contents(self._writes()).parts
        return [self._scan([part], located) for part in parts] or [
            self._scan([], located)
        ]

    def _overlaid(
        self,
        layers: list[DataFrame],
        keys: DataFrame | None = None,
        bloom_filter: KeyBloomFilter | None = None,
    ) -> DataFrame:
        """Merge the deltas into the base layer, filtering by `keys` (a subset of key columns) before any shuffle."""

        def apply_key_filter(rows: DataFrame) -> DataFrame:
            return rows if keys is None else _filter_by_keys(rows, keys, bloom_filter)

        base_df = apply_key_filter(layers[0])
        key = list(self.layout.key)
        if len(layers) == 1:
            return base_df
        delta_layers = (
            rows.withColumn("_layer", lit(i)) for i, rows in enumerate(layers[1:])
        )
        deltas_df = apply_key_filter(reduce(DataFrame.union, delta_layers))
        value_cols = base_df.drop(*key, PLACE, POSITION_COLUMN).columns
        latest_df = (
            last_per_key(deltas_df, key, ["_layer"])
            .drop("_layer")
            .dropna("all", subset=value_cols)
        )
        return latest_df.unionByName(
            base_df.join(deltas_df.select(*key), key, "left_anti")
        )


class Store:
    """A root directory with one table per `TableSpec`. `seeds` maps table names to seed data paths."""

    def __init__(self, spark: SparkSession, root: str, **seeds: str | None):
        self.spark = spark
        self.root = root
        self._seeds = seeds

    def ensure_table(self, layout: TableSpec) -> Table:
        """Open the table described by `layout`, creating it if it does not exist."""
        table_cls = MergeOnReadTable if layout.patched else Table
        return table_cls(self.spark, f"{self.root}/{layout.name}", layout).create(
            self._seeds.get(layout.name)
        )

    def tables(self) -> list[Table]:
        """List all tables that have a commit, each opened with the spec from its latest commit."""
        tables = []
        for path in FileSystem(self.spark, self.root).matches(f"{self.root}/[^_]*"):
            candidate = Table(
                self.spark, path, TableSpec(path.rpartition("/")[2], StructType())
            )
            if stored_spec := candidate._contents(candidate._writes()).layout:
                overrides = {
                    "name": candidate.layout.name,
                    "schema": StructType.fromJson(stored_spec["schema"]),
                }
                tables.append(self.ensure_table(TableSpec(**stored_spec | overrides)))
        return tables


def day_of(part: str) -> date | None:
    """Parse the partition date from a file or directory path. Return None for an unpartitioned table."""
    day = _WITHIN_TABLE.search(part)["day"]
    return day and date.fromisoformat(day)


def within_table(path: str) -> str:
    """Return the path relative to the table root, which Spark and Hadoop format identically."""
    return _WITHIN_TABLE.search(path)[0]


def _filter_by_keys(
    rows: DataFrame, keys: DataFrame, bloom_filter: KeyBloomFilter | None
) -> DataFrame:
    return (bloom_filter.sift(rows) if bloom_filter else rows).join(
        keys, keys.columns, "left_semi"
    )


def _hour_partition_name(time_col: Column) -> Column:
    return translate(format_time(time_col, HOUR), " ", "_")


def _with_direct_write_folders(segments: DataFrame, pooling: bool) -> DataFrame:
    """Add `_folder`, the partition each segment is written to directly, or null if the segment must be shuffled.

    With `pooling`, small segments of the same row range and date are packed into files in time order.
    Each file is written to the partition of its earliest hour.
    """
    size = col("size")
    start_time = col("first")
    is_standalone = col("alone")
    hour_share = size / F.sum(size).over(Window.partitionBy("_piece.hour"))
    segments = segments.withColumn(
        "alone", (size >= _ROWS_WORTH_A_FILE) | (hour_share >= _SHARE_WORTH_A_FILE)
    )
    partition_time = when(is_standalone, start_time)
    if pooling:
        pool_key = [col("_piece.stretch"), start_time.cast("date"), is_standalone]
        n_pooled = F.sum(size).over(Window.partitionBy(*pool_key))
        row_offset = (
            F.sum(size).over(Window.partitionBy(*pool_key).orderBy(start_time)) - size
        )
        # Merge the remainder into the last full file.
        file_index = least(
            floor(row_offset / _ROWS_WORTH_A_FILE),
            floor(n_pooled / _ROWS_WORTH_A_FILE) - 1,
        )
        segments = segments.withColumns({"n_pooled": n_pooled, "file": file_index})
        file_start_time = F.min(start_time).over(Window.partitionBy(*pool_key, "file"))
        partition_time = partition_time.when(
            col("n_pooled") >= _ROWS_WORTH_POOLING, file_start_time
        )
    return segments.withColumn("_folder", _hour_partition_name(partition_time))


def _generation_folder(commit_number: int) -> str:
    """Build a nested path like `since/0012xxxx/001234xx/00123456`, limiting directories to a few hundred entries."""
    name = f"{commit_number:08d}"
    groups = (
        name[:-n_digits] + "x" * n_digits
        for n_digits in (6, 4, 2)
        if commit_number >= 10**n_digits
    )
    return "/".join(["since", *groups, name])


def _parent_folder(path: str) -> str:
    return path.rpartition("/")[0]


def _split_files_and_hours(places: Collection[str]) -> tuple[set[str], set[int]]:
    hours = set(filter(str.isdigit, places))
    return set(map(within_table, set(places) - hours)), set(map(int, hours))


def _last_number(commits: list[_Commit]) -> int:
    return commits[-1].number if commits else 0
