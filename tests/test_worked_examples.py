"""Test queries on small inputs, with expected results hand-computed from each query's spec, not its code or SQL."""

from __future__ import annotations

import json
from datetime import date, timedelta
from typing import NamedTuple

import pytest

from pricetide import queries
from tests.support import (
    assert_same_rows,
    at,
    item,
    observed,
    make_offers,
    make_response,
    collect_sorted,
    run_checks_concurrently,
    write_inputs,
)

DAYS = [date(2025, 6, 9) + timedelta(days=offset) for offset in range(4)]


class Example(NamedTuple):
    tables: dict[str, list[dict]]
    expected: list[tuple]
    columns: str = ""


def table(columns: str, *rows: tuple, id_type: type = int) -> list[dict]:
    """Build row dicts, assigning sequential IDs unless provided. `dt` is given as an offset in hours."""
    records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    return [
        {"id": id_type(10 + i), "inserted_at": at(0), **row, "dt": at(row["dt"])}
        for i, row in enumerate(records)
    ]


def make_observation_inputs(columns: str, *rows: tuple) -> dict[str, list[dict]]:
    return {"price_observations": table(columns, *rows, id_type=str)}


def stored(columns: str, *rows: tuple) -> dict[str, list[dict]]:
    return {"offer_history": table(columns, *rows)}


def make_batch_inputs(columns: str, *rows: tuple) -> dict[str, list[dict]]:
    return {
        "observation_batches": [
            row | {"arrival_id": i} for i, row in enumerate(table(columns, *rows))
        ]
    }


def make_response_built_at(response_id: int, build_time: str, *items: dict) -> dict:
    body = {"lastBuildDate": f"Mon, 09 Jun 2025 {build_time}:00 +0900", "items": items}
    return make_response(response_id, body=json.dumps(body))


PRICE = "productid dt lprice"
MARKET = "keyword product_id dt lprice"
FALLING_PRICES = [1000] * 12 + [880]
KEYWORD_SETS = make_observation_inputs(
    "keyword product_id dt",
    ("a", 1, 0),
    ("a", 1, 1),
    ("a", 2, 0),
    ("B", 2, 0),
    ("B", 3, 0),
    ("c", 3, 0),
    ("d", 4, 0),
    ("", 4, 0),
    ("", 1, 0),
    ("d", None, 0),
    ("c", None, 0),
)

EXAMPLES = {
    "product_descriptions": Example(
        make_observation_inputs(
            "product_id dt title",
            (1, 0, "a"),
            (1, 1, None),
            (1, 2, None),
            (1, 2, "a"),
            (None, 3, "x"),
        ),
        [(None, 2, at(1), at(2), False), ("a", 2, at(0), at(2), True)],
        "title n_rows first_seen last_seen is_current",
    ),
    "price_spells": Example(
        stored(
            PRICE, ("a", 0, 5), ("a", 1, None), ("a", 50, 5), ("a", 51, 0), ("a", 51, 5)
        ),
        [
            ("a", 1, 5, 2, at(0), at(50), at(51)),
            ("a", 2, 0, 1, *[at(51)] * 3),
            ("a", 3, 5, 1, at(51), at(51), None),
        ],
    ),
    "time_weighted_prices": Example(
        stored(
            PRICE,
            ("a", 0, 100),
            ("a", 240, 40),
            ("a", 241, 40),
            ("a", 241, 40),
            ("a", 243, 30),
            ("b", 0, 1),
        ),
        [("a", 5.0, 238.0, 64.0, 50.0, 100, 0.4)],
    ),
    "daily_price_bars": Example(
        stored(
            PRICE,
            ("a", 0, 4),
            ("a", 1, 9),
            ("a", 14, 2),
            ("a", 14.5, 0),
            ("a", 15, 7),
            ("a", 63, 8),
        ),
        [
            ("a", DAYS[0], 4, 9, 2, 2, 5.0, 3, None),
            ("a", DAYS[1], 7, 7, 7, 7, 7.0, 1, 2),
            ("a", DAYS[3], 8, 8, 8, 8, 8.0, 1, None),
        ],
    ),
    "hourly_price_grid": Example(
        make_observation_inputs(
            "product_id dt lprice", (1, 0.5, 6), (1, 0, 5), (1, 3, 0), (1, 30, 7)
        ),
        [*((1, at(hour), 6, hour) for hour in range(25)), (1, at(30), 7, 0)],
    ),
    "staged_price_moves": Example(
        stored(
            PRICE, ("a", 0, 9), ("a", 0, 0), ("a", 1, None), ("a", 2, 50), (None, 0, 1)
        )
        | {
            "staged_offers": table(
                PRICE, ("a", 2, 7), ("a", 0, 7), ("a", 3, None), (None, 3, 7)
            )
        },
        [
            (at(2), at(0), 0, 7),
            (at(0), None, None, None),
            (at(3), at(2), 50, None),
            (at(3), None, None, None),
        ],
        "dt known_dt known_price price_diff",
    ),
    "price_trends": Example(
        {
            "price_observations": observed(1, range(89, 113, 2))
            + observed(2, [7] * 12)
            + observed(3, [0] + [7] * 11)
        },
        [(1, 12, 100.0, 48.0, 48.0), (2, 12, 7.0, 0.0, 0.0)],
    ),
    "price_outliers": Example(
        {
            "offer_history": make_offers("a", [90, 89, 10, 11, 0] + [30] * 8)
            + make_offers("b", [900] + [1] * 10, 20)
        },
        [
            (1, "a", at(0), 90, 30.0, 3.0, "high"),
            (3, "a", at(2), 10, 30.0, 1 / 3, "low"),
        ],
    ),
    "buy_signal_backfill": Example(
        {
            "price_observations": observed(1, [*FALLING_PRICES, 1000])
            + observed(2, FALLING_PRICES[1:])
        },
        [("1_0047", 1, at(47), 12, 1000, 880, 880, 990.0, -12.0)],
    ),
    "buy_signal_outcomes": Example(
        {
            "price_observations": observed(1, [*FALLING_PRICES, 800, 1000])
            + observed(2, FALLING_PRICES)
        },
        [
            (880, 2, 800, 1000, "cheaper_later"),
            (800, 1, 1000, 1000, "good_buy"),
            (880, 0, None, None, "unseen"),
        ],
        "last_price n_later min_later end_price outcome",
    ),
    "price_drop_episodes": Example(
        {"offer_history": make_offers("a", [100, 80, 0, 60, 81, 200, 150])},
        [("a", 1, at(1), at(4), 100, 60, 2), ("a", 2, at(6), None, 200, 150, 1)],
    ),
    "top_drops_per_keyword": Example(
        {
            "offer_history": [
                row
                for i, prices in enumerate(
                    [[100, 100, 80], [50, 100, 50], [100, 81], [10, 10, 8]]
                )
                for row in make_offers("abcd"[i], prices, 3 * i, keyword="k")
            ]
        },
        [
            ("k", 1, "b", 50, 100, 50.0, 50.0, False),
            ("k", 2, "a", 80, 100, 100.0, 20.0, True),
            ("k", 3, "d", 8, 10, 10.0, 20.0, True),
        ],
    ),
    "anomaly_drivers": Example(
        make_observation_inputs(
            MARKET,
            ("k", 1, 0, 100),
            ("k", 2, 0, 100),
            ("k", 3, 0, 100),
            ("k", 4, 0, 100),
            ("k", 1, 1, 100),
            ("k", 2, 1, 70),
            ("k", 3, 1, 130),
            ("k", 5, 1, 140),
        ),
        [(at(1), "k", 0.1, 1, 1, 2, 1, 2, -30)],
    ),
    "matched_price_index": Example(
        make_observation_inputs(
            MARKET,
            ("k", 1, 0, 1),
            ("k", 2, 0, 50),
            ("k", 1, 1, 8),
            ("k", 2, 1, 25),
            ("k", 3, 1, 1),
            ("k", 1, 3, 1),
        ),
        [
            ("k", at(0), 0, 1.0, 100.0),
            ("k", at(1), 2, 2.0, 200.0),
            ("k", at(3), 0, 1.0, 200.0),
        ],
    ),
    "seasonal_price_levels": Example(
        make_observation_inputs(
            "keyword_type product_id dt lprice",
            ("s", 1, 0, 10),
            (None, 1, 1, 5),
            (None, 2, 14, 8),
            ("s", 2, 15, 16),
        ),
        [(None, DAYS[0], 2, 1, 0, 0.75), ("s", DAYS[1], 1, 0, 1, 2.0)],
    ),
    "category_price_rollup": Example(
        make_observation_inputs(
            "product_id dt lprice category1 category4",
            (1, 0, 10, "x", "x"),
            (1, 1, 8, "a", None),
            (2, 0, 3, "a", "b"),
        ),
        [
            (0, None, None, None, None, 2, 3, 8, 5.5, 1),
            (1, "a", None, None, None, 2, 3, 8, 5.5, 1),
            (2, "a", "", None, None, 2, 3, 8, 5.5, 1),
            (3, "a", "", "", None, 2, 3, 8, 5.5, 1),
            (4, "a", "", "", "", 1, 8, 8, 8.0, 1),
            (4, "a", "", "", "b", 1, 3, 3, 3.0, 0),
        ],
    ),
    "mall_price_position": Example(
        make_observation_inputs(
            "keyword mall_name dt lprice",
            ("k", "A", 0, 10),
            ("k", None, 0.5, 20),
            ("k", "B", 0, 60),
            ("l", "A", 0, 5),
            ("l", "B", 0, 5),
            ("l", "C", 1, 5),
        ),
        [("A", 2, 2, 2, 0.75), ("B", 2, 2, 1, 2.0)],
    ),
    "search_rank_moves": Example(
        {
            "search_responses": [
                make_response(1, map(item, "abcd")),
                make_response(2, body="{"),
                make_response(3, map(item, "bacea")),
            ]
        },
        [
            (3, "a", 1, 2, "down"),
            (3, "b", 2, 1, "up"),
            (3, "d", 4, None, "left"),
            (3, "e", None, 4, "entered"),
        ],
        "response_id product_id old_pos new_pos change",
    ),
    "keyword_result_churn": Example(
        make_observation_inputs(
            "keyword product_id dt",
            ("k", 1, 0),
            ("k", 2, 0),
            ("k", 2, 23),
            ("k", 2, 24),
            ("k", 1, 48),
            ("k", 3, 48),
        ),
        [
            ("k", DAYS[0], 2, 2, 0, 0, 0),
            ("k", DAYS[1], 1, 0, 1, 0, 1),
            ("k", DAYS[2], 2, 1, 0, 1, 1),
        ],
    ),
    "keyword_overlap": Example(
        KEYWORD_SETS, [("B", "a", 2, 2, 1, 1 / 3), ("B", "c", 2, 1, 1, 0.5)]
    ),
    "keyword_families": Example(
        KEYWORD_SETS,
        [("B", "B", 3, 3), ("a", "B", 3, 3), ("c", "B", 3, 3), ("d", "d", 1, 1)],
    ),
    "poll_gaps": Example(
        make_observation_inputs(
            "keyword dt",
            ("k", 0.9),
            ("k", 3),
            ("k", 4),
            ("k", 7),
            (None, 6),
            (None, 20),
        ),
        [("k", at(1), at(2), 2, True), ("k", at(5), at(6), 2, False)],
    ),
    "history_reconciliation": Example(
        stored(
            PRICE,
            ("1", 0.1, 9),
            ("1", 0.2, 5),
            ("2", 0.1, 0),
            ("03", 0.1, 5),
            ("1", 1, 5),
        )
        | make_observation_inputs(
            "product_id dt lprice", (1, 0, 5), (2, 0, 7), (3, 0, 5)
        ),
        [(at(0), 1, 1, 1, 1, 7), (at(1), 0, 0, 1, 0, None)],
    ),
    "observation_checks": Example(
        make_observation_inputs(
            "product_id dt keyword title lprice hprice",
            (1, 0, " ", "t", 5, 4),
            (1, 0.5, "", "t", 0, 0),
            (None, 0, None, "t", None, 1),
            (None, 0, "k", "t", 5, 0),
        ),
        [
            ("product_missing", 4, 2, "12", False),
            ("keyword_missing", 4, 2, "11", False),
            ("title_missing", 4, 0, None, True),
            ("price_null", 4, 1, "12", False),
            ("price_not_positive", 4, 1, "11", False),
            ("high_below_low", 4, 1, "10", False),
            ("off_the_hour", 4, 1, "11", False),
            ("product_hour_repeated", 4, 2, "10", False),
        ],
    ),
    "watch_list_coverage": Example(
        {
            "watch_lists": [
                {
                    "list_id": 1,
                    "groups_json": '{"s": ["a", "b", "c", "d"]}',
                    "map_json": '{"a": "s", "b": "w"}',
                },
                {"list_id": 2, "groups_json": '{"s": ["unpolled"]}'},
            ],
            "search_responses": [
                make_response(i, keyword=keyword, status=500 if keyword == "c" else 200)
                for i, keyword in enumerate("abce")
            ],
        },
        [
            ("a", "ok"),
            ("b", "settings_differ"),
            ("c", "never_answered"),
            ("d", "not_polled"),
            ("e", "not_listed"),
        ],
        "keyword finding",
    ),
    "load_counts": Example(
        make_observation_inputs("id dt", ("a", 0), ("z", 0))
        | make_batch_inputs(
            "batch_id id dt",
            (7, "b", 0),
            (7, "c", 0),
            (2, "a", 0),
            (2, "b", 0),
            (2, "b", 0),
        ),
        [(2, 3, 1, 1, 1, 3), (7, 2, 0, 1, 1, 4)],
    ),
    "warehouse_compaction": Example(
        stored(PRICE, ("a", 0, None), ("a", 0, 0), ("a", 0, None), ("a", 1, None)),
        [(10, 2), (11, 1), (13, 1)],
        "id n_copies",
    ),
    "union_histories": Example(
        stored(
            "dt productid producttype mallname brand maker",
            (0, " +07", 2, "M", "b", "m"),
            (0, "7a", *[None] * 4),
        )
        | make_observation_inputs(
            "dt product_id product_type mall_name brand maker",
            (0, 8, "3", "N", "c", "n"),
        ),
        [
            ("warehouse", "10", 7, "2", "M", "b", "m", at(0)),
            ("warehouse", "11", *[None] * 5, at(0)),
            ("observations", "10", 8, "3", "N", "c", "n", None),
        ],
        "source source_id product_id product_type mall_name brand maker inserted_at",
    ),
    "mart_upsert": Example(
        stored(
            PRICE,
            ("a", 0, 1),
            ("a", 24, 2),
            ("a", 48, 3),
            ("b", 0, 1),
            ("b", 1, 2),
            ("b", 25, 7),
            ("b", 26, 8),
            ("c", 25, 4),
            ("c", 26, 5),
        ),
        [("a", 1, 2, "kept"), ("b", 7, 8, "updated"), ("c", 4, 5, "inserted")],
        "productid first_price last_price action",
    ),
    "anomalies_after_corrections": Example(
        make_observation_inputs(
            "id keyword dt lprice",
            ("a", "k", 23, 100),
            ("b", "k", 24, 100),
            ("c", "k", 25, 100),
            ("d", "l", 0, 1),
        )
        | make_batch_inputs(
            "batch_id id keyword dt lprice", (1, "a", "k", 23, 80), (1, "d", "m", 0, 1)
        ),
        [
            (at(23), "k", 80, 0, "changed", 100, 0),
            (at(24), "k", 100, 1, "changed", 100, 0),
            (at(0), "l", None, None, "removed", 1, 0),
            (at(0), "m", 1, 0, "added", None, None),
        ],
        "dt keyword avg_price anomal change old_avg_price old_anomal",
    ),
    "two_hourly_summary_models": Example(
        {
            "search_responses": [
                make_response_built_at(1, "08:05", item("1", "90"), item("1", "5")),
                make_response_built_at(2, "09:59", item("1", "110")),
                make_response_built_at(3, "10:00", item("1", "105")),
                make_response_built_at(4, "14:00", item("1", "1")),
            ]
        },
        [
            (at(8), 100, 90, 110, 0, 0.0),
            (at(10), 105, 105, 105, 1, 0.05),
            (at(14), 1, 1, 1, 0, 0.0),
        ],
        "dt avg_price min_price max_price anomal diff_pct",
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    input_dirs = {
        name: write_inputs(tmp_path_factory.mktemp(name), **example.tables)
        for name, example in EXAMPLES.items()
    }

    def run_query(name: str) -> list[tuple]:
        return collect_sorted(
            queries.get_query_registry()[name](spark, input_dirs[name]),
            *EXAMPLES[name].columns.split(),
        )

    yield from run_checks_concurrently(request, run_query)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name].expected)
