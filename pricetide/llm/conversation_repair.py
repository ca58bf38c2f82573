"""Detect faults in conversations and repair their structure at minimum edit cost.

A valid conversation is either empty, or an optional system turn followed by user/assistant pairs. Roles are
identified by their first letter. Spark detects the faults and encodes each row as one symbol. Only those symbols
are sent to the auction algorithm in `edit_lattice`; the resulting edits are applied to the texts in the JVM.

A conversation too long for one task is split into parts. Each part's costs are computed independently for all pairs
of states. One pass over those small cost tables resolves the boundary states, and each part is then repaired
independently. The result is identical to repairing the unsplit conversation.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from math import inf
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    get,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    octet_length,
    right,
    row_number,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from pricetide.functions.numbers import integer_divide
from pricetide.llm.corpus import without_broadcast, sanitize_text
from pricetide.llm.edit_lattice import (
    END,
    OTHER_ROLE,
    START,
    STATES,
    UNUSABLE,
    EditCosts,
    Lattice,
    replay_edits,
)
from pricetide.llm.tasks import Chunks, Columns, map_chunks, map_partitions
from pricetide.llm.workers import cache_per_worker
from pricetide.scaling.checkpoints import pin
from pricetide.scaling.joins import (
    apply_join_hint,
    prepare_lookup,
    checkpoint_with_size,
)
from pricetide.scaling.numbering import add_row_numbers, add_running_total
from pricetide.session import get_parallelism

FAULT_TYPES = ("gaps", "blank", "duplicate", "truncated", "illegal")

# When sizing a conversation, each turn counts as 1, plus 1 for every TURN_BYTES bytes.
TURN_BYTES = 1024

_BLANKS = " \t\n\x0b\x0c\r"
_SENTENCE_ENDS = list(".!?")
_LEGAL_PAIRS = ["su", "ua", "au"]
_METRIC_COLUMNS = (*FAULT_TYPES, "cost")
_PART_KEYS = ["conversation", "part"]


def repair_conversations(
    turns_df: DataFrame, costs: EditCosts = EditCosts(), max_turns: int = 1024
) -> DataFrame:
    """Return one repaired row per conversation: `conv_id`, `part`, `FAULT_TYPES` counts, `cost`, `audit` and `turns`.

    The input has `conv_id`, `turn`, `role` and `text`. Each row is flagged with the first matching fault: `blank`
    (whitespace only), `duplicate` (same role and text as an earlier row), `truncated` (no sentence terminator).
    `gaps` counts missing turn numbers, and `illegal` counts invalid role transitions between adjacent rows.

    The audit has one letter per edit: Keep, Rerole, Delete, or Insert an empty turn. Blank and duplicate rows are
    always deleted. Cost ties are broken by the lexicographically smallest audit. `turns` holds the repaired `role`
    and `text`.

    `part` is null unless a conversation exceeds `max_turns` turns, in which case it is split into rows of about that
    size; a long turn counts as several. To recombine them, sum the metrics and concatenate the audits and turns in
    `part` order.

    A null role or text is treated as empty, and texts are never shortened. Rows are ordered by `turn` (nulls first),
    then role and text; a repeated row is a duplicate. Rows with a null `conv_id` form one conversation. Other columns
    are ignored, and empty input returns an empty result.
    """
    lattice = cache_per_worker(turns_df.sparkSession, Lattice, costs)
    # Wrap the id in a struct to make joins on it null-safe.
    normalized_df = turns_df.select(
        struct(col("conv_id").cast("long").alias("id")).alias("conversation"),
        col("turn").cast("long"),
        *(sanitize_text(name).alias(name) for name in ("role", "text")),
    )

    def repair_unsplit(df: DataFrame) -> DataFrame:
        unsplit_df = _detect_faults(
            df.withColumns({"part": lit(0), "said_before": lit(False)})
        )
        boundary_cols = {
            "part": lit(None).cast("long"),
            "entry": lit(START),
            "exit": lit(None).cast("int"),
        }
        return _repair_parts(unsplit_df.withColumns(boundary_cols), lattice)

    sizes_df = normalized_df.groupBy("conversation").agg(
        F.sum(_turn_size()).alias("size")
    )
    oversized_df, n_bytes = checkpoint_with_size(
        sizes_df.where(col("size") > max_turns).select("conversation")
    )
    if not n_bytes:
        return repair_unsplit(normalized_df)
    oversized_df = apply_join_hint(oversized_df, n_bytes)
    parts_df = pin(
        _detect_faults(
            _split_into_parts(
                normalized_df.join(oversized_df, "conversation", "left_semi"), max_turns
            )
        )
    )
    repaired_parts_df = _repair_parts(
        _add_boundary_faults(parts_df).join(
            _resolve_boundary_states(parts_df, lattice), _PART_KEYS
        ),
        lattice,
    )
    # fillna tells Spark that `part` is null in only one union branch, so a null filter can prune the other branch.
    return repair_unsplit(
        normalized_df.join(oversized_df, "conversation", "left_anti")
    ).union(repaired_parts_df.fillna(0, "part"))


def build_repair_report(
    repaired_df: DataFrame, expected_df: DataFrame | None = None
) -> DataFrame:
    """Summarize `repair_conversations` per `conv_id`: `FAULT_TYPES` counts, `cost`, `audit` and `repaired_sha256`.

    The hash covers the repaired turns formatted as `role:text` lines. A `conv_id` in `expected_df` with no input rows
    is reported as an empty conversation. Only the texts of split conversations are shuffled, so that they can be
    hashed incrementally in order.
    """
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit(":"), turn["text"])
    )
    texts_df = repaired_df.select(
        "conv_id",
        "part",
        *_METRIC_COLUMNS,
        "audit",
        array_join(lines, "\n").alias("text"),
    )
    unsplit_df = (
        texts_df.where(col("part").isNull())
        .withColumn("repaired_sha256", sha2("text", 256))
        .drop("part", "text")
    )
    parts_df = (
        texts_df.where(col("part").isNotNull())
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    report_df = unsplit_df.union(
        map_partitions(parts_df, _merge_parts, unsplit_df.schema.toNullable().toDDL())
    )
    if expected_df is None:
        return report_df
    expected_ids_df = expected_df.select(
        col("conv_id").cast("long").alias("expected_id")
    ).distinct()
    report_df = report_df.join(
        without_broadcast(expected_ids_df),
        col("conv_id").eqNullSafe(col("expected_id")),
        "full",
    )
    defaults = {
        **dict.fromkeys(_METRIC_COLUMNS, 0),
        "audit": "",
        "repaired_sha256": hashlib.sha256().hexdigest(),
    }
    return (
        report_df.withColumn("conv_id", coalesce("conv_id", "expected_id"))
        .drop("expected_id")
        .fillna(defaults)
    )


def _turn_size() -> Column:
    return 1 + integer_divide(
        octet_length("role").cast("long") + octet_length("text"), lit(TURN_BYTES)
    )


def _split_into_parts(df: DataFrame, max_turns: int) -> DataFrame:
    """Assign each row a `part`, and set `said_before` if its role and text appear in an earlier part."""
    # A unique row number lets even identical rows be sorted across multiple tasks.
    numbered_df = add_running_total(
        add_row_numbers(df, "copy"), "end", _turn_size(), [*df.columns, "copy"]
    )
    dedup_keys = ["conversation", "role", "digest"]
    numbered_df = numbered_df.withColumns(
        {
            "part": integer_divide(col("end") - 1, lit(max_turns)),
            "digest": sha2("text", 256),
        }
    )
    part_ranges_df = numbered_df.groupBy(*dedup_keys).agg(
        F.min("part").alias("first_part"), F.max("part").alias("last_part")
    )
    duplicates_df = prepare_lookup(
        part_ranges_df.where(col("first_part") < col("last_part"))
    )
    in_earlier_part = coalesce(col("first_part") < col("part"), lit(False))
    return numbered_df.join(duplicates_df, dedup_keys, "left").select(
        *df.columns, "part", in_earlier_part.alias("said_before")
    )


def _detect_faults(df: DataFrame) -> DataFrame:
    """Return one row per part: `FAULT_TYPES` counts, `first` and `last` speaker, `symbols` and turns (`said`)."""
    turn_window = Window.partitionBy(*_PART_KEYS).orderBy("turn", "role", "text")
    is_duplicate = (
        row_number().over(
            Window.partitionBy(*_PART_KEYS, "role", "text").orderBy("place")
        )
        > 1
    )
    last_char = right(btrim("text", lit(_BLANKS)), lit(1))
    fault = (
        when(last_char == "", "blank")
        .when(col("said_before") | is_duplicate, "duplicate")
        .when(~last_char.isin(_SENTENCE_ENDS), "truncated")
    )
    role_initial = substring("role", 1, 1)
    role_code = when(role_initial.isin(list("sua")), role_initial).otherwise(OTHER_ROLE)
    symbol = when(col("fault").isNull(), role_code).when(
        col("fault") == "truncated", upper(role_code)
    )
    flagged_df = (
        df.repartition(get_parallelism(df.sparkSession), *_PART_KEYS)
        .withColumn("speaker", struct("turn", role_initial.alias("initial")))
        .withColumns(
            {
                "place": row_number().over(turn_window),
                "previous": lag("speaker").over(turn_window),
            }
        )
        .withColumn("fault", fault)
        .withColumn("symbol", symbol.otherwise(UNUSABLE))
    )
    transition_faults = _faults_between(col("previous"), col("speaker"))
    parts_df = flagged_df.groupBy(*_PART_KEYS).agg(
        *(
            (
                F.sum(transition_faults[name])
                if name in transition_faults
                else count_if(col("fault") == name)
            ).alias(name)
            for name in FAULT_TYPES
        ),
        min_by("speaker", "place").alias("first"),
        max_by("speaker", "place").alias("last"),
        sort_array(collect_list(struct("place", "symbol", "role", "text"))).alias(
            "said"
        ),
    )
    return parts_df.withColumn("symbols", array_join("said.symbol", ""))


def _faults_between(previous: Column, current: Column) -> dict[str, Column]:
    is_illegal = ~concat(previous["initial"], current["initial"]).isin(_LEGAL_PAIRS)
    return {
        "gaps": greatest(current["turn"] - previous["turn"] - 1, lit(0)),
        "illegal": when(is_illegal, 1).otherwise(0),
    }


def _add_boundary_faults(parts_df: DataFrame) -> DataFrame:
    previous = (
        lag("last")
        .over(Window.partitionBy("conversation").orderBy("part"))
        .alias("previous")
    )
    boundary_faults = _faults_between(col("previous"), col("first"))
    joined_df = parts_df.join(
        without_broadcast(parts_df.select(*_PART_KEYS, previous)), _PART_KEYS
    )
    return joined_df.withColumns(
        {name: col(name) + count for name, count in boundary_faults.items()}
    )


def _resolve_boundary_states(
    parts_df: DataFrame, lattice: Callable[[], Lattice]
) -> DataFrame:
    """Return each part's `entry` and `exit` state on its conversation's shortest path. The last `exit` is null."""
    key_schema = "conversation struct<id: long>, part long"
    costs_df = map_chunks(
        parts_df.select(*_PART_KEYS, "symbols"),
        partial(_compute_part_costs, lattice=lattice),
        f"{key_schema}, ways array<array<struct<cost: long, exit: int>>>",
    )
    sorted_df = costs_df.repartition("conversation").sortWithinPartitions(
        "conversation", desc("part")
    )
    states_df = map_partitions(
        sorted_df,
        partial(_choose_states, lattice=lattice),
        f"{key_schema}, entry int, exit int",
    )
    return without_broadcast(states_df)


def _compute_part_costs(
    chunk: pa.RecordBatch, lattice: Callable[[], Lattice]
) -> Columns:
    """Compute each part's cost from every entry state to every reachable exit state, with exits sorted by audit."""

    def get_exit_costs(symbols: str, entry_state: int) -> list[tuple[int, int]]:
        paths = sorted(
            (
                lattice().route(symbols, entry_state, exit_state)
                for exit_state in STATES
            ),
            key=lambda path: path.audit,
        )
        return [(path.cost, path.exit) for path in paths if path.cost < inf]

    *key_cols, symbols = chunk.columns
    return *key_cols, [
        [get_exit_costs(part_symbols, entry_state) for entry_state in STATES]
        for part_symbols in symbols.to_pylist()
    ]


def _choose_states(chunks: Chunks, lattice: Callable[[], Lattice]) -> Iterator[Columns]:
    """Propagate costs from the last part to the first, storing best exits (four bytes a part), then trace the path."""
    for conversation, parts in groupby(_rows(chunks), itemgetter("conversation")):
        prices, backpointers = [
            lattice().route(END, state).cost for state in STATES
        ], []
        for part in parts:
            candidates_by_state = (
                [(path["cost"] + prices[path["exit"]], path["exit"]) for path in paths]
                for paths in part["ways"]
            )
            prices, exit_states = zip(
                *(
                    min(candidates, key=itemgetter(0))
                    for candidates in candidates_by_state
                )
            )
            backpointers.append((part["part"], bytes(exit_states)))
        part_ids, states = [], [START]
        for part_id, exit_states in reversed(backpointers):
            part_ids.append(part_id)
            states.append(exit_states[states[-1]])
        yield [conversation] * len(part_ids), part_ids, states[:-1], [
            *states[1:-1],
            None,
        ]


def _repair_parts(parts_df: DataFrame, lattice: Callable[[], Lattice]) -> DataFrame:
    edits_schema = StructType.fromDDL(
        "cost long, audit string, turns array<struct<place: int, role: string>>"
    )
    arrow_type = to_arrow_type(edits_schema)

    def compute_edits(symbols: str, entry_state: int, exit_state: int | None) -> tuple:
        cost, audit, _ = lattice().route(
            symbols + END * (exit_state is None), entry_state, exit_state
        )
        return cost, audit, list(replay_edits(symbols, audit, entry_state))

    def compute_edits_batch(
        symbols: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        return pa.array(
            map(
                compute_edits,
                symbols.to_pylist(),
                entry_states.to_pylist(),
                exit_states.to_pylist(),
            ),
            arrow_type,
        )

    def apply_edit(turn: Column) -> Column:
        original = get("said", turn["place"])
        role = coalesce(turn["role"], original["role"])
        text = coalesce(original["text"], lit(""))
        return struct(role.alias("role"), text.alias("text"))

    return parts_df.withColumn(
        "edits",
        arrow_udf(compute_edits_batch, edits_schema)("symbols", "entry", "exit"),
    ).select(
        col("conversation.id").alias("conv_id"),
        "part",
        *FAULT_TYPES,
        "edits.cost",
        "edits.audit",
        transform("edits.turns", apply_edit).alias("turns"),
    )


def _merge_parts(chunks: Chunks) -> Iterator[Columns]:
    """Aggregate sorted parts into one row per conversation, hashing one part's text at a time to bound memory."""
    for conv_id, parts in groupby(_rows(chunks), itemgetter("conv_id")):
        metrics, audits, digest, separator = Counter(), [], hashlib.sha256(), ""
        for part in parts:
            metrics.update({name: part[name] for name in _METRIC_COLUMNS})
            audits.append(part["audit"])
            if part["text"]:
                digest.update((separator + part["text"]).encode())
                separator = "\n"
        yield [conv_id], *([metrics[name]] for name in _METRIC_COLUMNS), [
            "".join(audits)
        ], [digest.hexdigest()]


def _rows(chunks: Chunks) -> Iterator[dict]:
    return (row for chunk in chunks for row in chunk.to_pylist())
