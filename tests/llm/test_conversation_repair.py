"""Tests for conversation repair. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache
from itertools import pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, least, lit, when

from pricetide.llm.conversation_repair import repair_conversations, build_repair_report
from pricetide.llm.edit_lattice import END, EditCosts, Lattice
from tests.llm.support import with_conflicting_columns
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_sorted,
    df_from_tuples,
)

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
VALID_ROLE_PATTERN = re.compile("(s?(ua)+)?")
ROLES = {"u": "user", "a": "assistant"}


def enumerate_repairs(symbols: str):
    """Yield the cost and audit string of every valid edit script with at most one insertion per turn, plus two at the end."""
    insertions = [("", "", 0), *(("I", role, 5) for role in "ua")]

    def list_edits(symbol: str) -> list[tuple]:
        penalty = 5 * symbol.isupper()
        retaining_edits = [
            ("K", symbol.lower(), penalty),
            *(("R", role, 1 + penalty) for role in "ua"),
        ]
        return [("D", "", 2), *retaining_edits * (symbol != "-")]

    for script in product(
        *(step for symbol in symbols for step in (insertions, list_edits(symbol))),
        *[insertions] * 2,
    ):
        opcodes, roles, costs = zip(*script)
        if VALID_ROLE_PATTERN.fullmatch("".join(roles)):
            yield sum(costs), "".join(opcodes)


def find_best_repair(
    rows: list[tuple], costs: EditCosts = EditCosts()
) -> tuple[int, str, tuple]:
    """Return the optimal (cost, audit, turns) for (role, text, fault) rows, using memoized recursion over role prefixes."""

    @cache
    def solve(index: int, state: str, n_inserted: int) -> tuple:
        def try_edit(opcode: str, cost: int, turn: tuple | None):
            next_state = state + (turn[0][:1] or "?") if turn else state
            if next_state in ("", "s", "su", "u", "ua", "uau"):
                next_state = "u" if next_state.endswith("u") else next_state
                suffix = (
                    solve(index, next_state, n_inserted + 1)
                    if opcode == "I"
                    else solve(index + 1, next_state, 0)
                )
                yield cost + suffix[0], opcode + suffix[1], (turn,) * bool(
                    turn
                ) + suffix[2]

        candidates = (
            [(0, "", ())]
            if index == len(rows) and VALID_ROLE_PATTERN.fullmatch(state)
            else [(10**9, "", ())]
        )
        for role in ROLES.values() if n_inserted < 2 else ():
            candidates += try_edit("I", costs.insert, (role, ""))
        for role, text, fault in rows[index : index + 1]:
            candidates += try_edit("D", costs.delete, None)
            if fault in (None, "truncated"):
                penalty = costs.truncated * bool(fault)
                candidates += try_edit("K", penalty, (role, text))
                candidates += (
                    repair
                    for new_role in ROLES.values()
                    for repair in try_edit(
                        "R", costs.rerole + penalty, (new_role, text)
                    )
                )
        return min(candidates)

    for index, state in product(reversed(range(len(rows))), ("", "s", "u", "ua")):
        solve(index, state, 0)
    return solve(0, "", 0)


def expected_report(rows: list[tuple], conv_ids=None) -> list[tuple]:
    report = []
    for conv_id in conv_ids or {row[0] for row in rows}:
        conv_rows = sorted(
            (n is not None, n, role or "", text or "")
            for key, n, role, text in rows
            if key == conv_id
        )
        turn_numbers, turns, labeled_turns = (
            {n for _, n, *_ in conv_rows} - {None},
            [row[2:] for row in conv_rows],
            [],
        )
        for index, (role, text) in enumerate(turns):
            non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
            is_duplicate = (role, text) in turns[:index]
            is_truncated = non_whitespace and non_whitespace[-1] not in ".!?"
            fault = (
                "blank"
                if not non_whitespace
                else (
                    "duplicate"
                    if is_duplicate
                    else "truncated" if is_truncated else None
                )
            )
            labeled_turns.append((role, text, fault))
        n_missing = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        fault_counts = (
            sum(row[2] == name for row in labeled_turns)
            for name in ("blank", "duplicate", "truncated")
        )
        n_invalid_transitions = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
        )
        cost, audit, repaired_turns = find_best_repair(labeled_turns)
        digest = hashlib.sha256(
            "\n".join(map(":".join, repaired_turns)).encode()
        ).hexdigest()
        report.append(
            (
                conv_id,
                n_missing,
                *fault_counts,
                n_invalid_transitions,
                cost,
                audit,
                digest,
            )
        )
    return report


def generate_dirty_rows() -> list[tuple]:
    rng = random.Random(5)
    roles = ["user", "assistant"] * 4 + [
        "system",
        "system",
        "agent",
        "tool",
        "User",
        "",
        None,
    ]
    edge_case_texts = [
        None,
        "",
        " \t\x0b\r\n",
        "\xa0",
        "cut off",
        "Again.",
        "Why? \n",
        "Yes!\x1c",
        "끝.",
        "long " * 900 + ".",
    ]
    return [
        (
            conv_id,
            *map(
                rng.choice,
                (
                    [n] * 8 + [None, n - 1, 2 * n],
                    roles,
                    [f"Turn {n}."] * 20 + edge_case_texts,
                ),
            ),
        )
        for conv_id, length in [
            (None, 30),
            (-1, 300),
            *((n, rng.randint(1, 14)) for n in range(60)),
        ]
        for n in range(length)
    ] + [(77, 1, "user", "Same.")] * 40


def test_auction_algorithm_finds_lexicographically_smallest_min_cost_script():
    short_sequences = (
        "".join(symbols) for n in range(3) for symbols in product("suaoSUA-", repeat=n)
    )
    for symbols in (*short_sequences, "sau", "uua", "aaa", "sUA", "ssu", "u-a", "uAu"):
        assert Lattice().route(symbols + END)[:2] == min(enumerate_repairs(symbols))


@settings(deadline=None, max_examples=300)
@given(
    st.text("suuaaoSUA-", max_size=40),
    st.builds(EditCosts, *(st.integers(min_cost, 7) for min_cost in (0, 0, 1, 0))),
)
def test_segmented_route_matches_unsegmented_route_for_any_costs(symbols, costs):
    faults = {"-": "blank"} | dict.fromkeys("SUA", "truncated")
    rows = [(symbol.lower(), "", faults.get(symbol)) for symbol in symbols]
    lattice = Lattice(costs)
    assert lattice.route(symbols + END)[:2] == find_best_repair(rows, costs)[:2]
    assert lattice.route(symbols + END) == lattice.settle(symbols + END, [0] * 4)[0]


@pytest.mark.parametrize("costs", [{"insert": 0}, {"delete": -1}, {"rerole": 0.5}])
def test_rejects_costs_that_may_prevent_termination(costs):
    with pytest.raises(ValueError, match="whole numbers"):
        EditCosts(**costs)


def test_repair_matches_known_values(spark):
    rows = [
        (0, "system", "Help."),
        (1, "user", "Hi!"),
        (1, "user", "Hi!"),
        (4, "user", "Hello."),
        (5, "user", "So"),
    ]
    repaired_df = repair_conversations(
        df_from_tuples(spark, TURN_SCHEMA, [(1, *row) for row in rows])
    )
    expected_turns = [
        {"role": role, "text": text}
        for role, text in (rows[0][1:], rows[1][1:], ("assistant", "Hello."))
    ]
    assert collect_sorted(repaired_df) == [
        (1, None, 2, 0, 1, 1, 3, 5, "KKDRD", expected_turns)
    ]
    assert (
        get_executed_plan(build_repair_report(repaired_df)).count("ArrowEvalPython")
        == 1
    )


@pytest.mark.parametrize("max_turns", [1024, 11, 1])
def test_dirty_row_repair_is_independent_of_part_size(spark, as_if_large, max_turns):
    rows = generate_dirty_rows()
    repaired_df = repair_conversations(
        with_conflicting_columns(
            df_from_tuples(spark, TURN_SCHEMA, rows).repartition(3)
        ),
        max_turns=max_turns,
    )
    assert_same_rows(
        collect_sorted(build_repair_report(repaired_df)), expected_report(rows)
    )


def test_large_conversation_is_split_into_bounded_parts(spark):
    role = when(col("id") % 2 == 0, "user").otherwise("assistant")
    text = when(col("id") < 20_000, concat("id", lit("."))).otherwise("")
    turns_df = spark.range(30_000).select(lit(1), least("id", lit(20_000)), role, text)
    repaired_df = repair_conversations(
        turns_df.toDF("conv_id", "turn", "role", "text"), max_turns=500
    ).checkpoint()
    assert repaired_df.agg(F.max(F.length("audit")), count("*")).first() == (500, 60)
    assert collect_sorted(
        build_repair_report(repaired_df), "blank", "cost", "audit"
    ) == [(10_000, 20_000, "K" * 20_000 + "D" * 10_000)]


def test_empty_input_reports_only_expected_conversations(spark):
    repaired_df = repair_conversations(df_from_tuples(spark, TURN_SCHEMA, []))
    assert repaired_df.collect() == build_repair_report(repaired_df).collect() == []
    expected_ids_df = df_from_tuples(spark, "conv_id long", [(3,), (3,), (None,)])
    assert_same_rows(
        collect_sorted(build_repair_report(repaired_df, expected_ids_df)),
        expected_report([], {3, None}),
    )
