from __future__ import annotations

import json
import math
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import col, count, lit

from pricetide.functions import messages, numbers, prices, text, times
from tests.support import df_from_tuples

X, Y = "x", "y"


def evaluate(spark, data_type: str, column_fn, values) -> list:
    """Apply `column_fn` to each value, or pair of values, of type `data_type` and return the results."""
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    column_names = [X, Y][: len(rows[0])]
    df = df_from_tuples(
        spark, ", ".join(f"{name} {data_type}" for name in column_names), rows
    )
    return [
        result for (result,) in df.select(column_fn(*map(col, column_names))).collect()
    ]


def assert_evaluates_to(spark, data_type: str, column_fn, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, data_type, column_fn, cases))) == cases


def test_parse_amount_accepts_only_integers_and_blanks(spark):
    valid_cases = {
        "12900": 12900,
        " 12 ": 12,
        "\t7\n": 7,
        "\x0b\x0c8\r": 8,
        "+5": 5,
        "-5": -5,
        "007": 7,
        "9" * 18: 10**18 - 1,
    }
    blank_cases = dict.fromkeys(["", " \t", None], 0)
    invalid_cases = dict.fromkeys(
        ["1,200", "12.5", "1e3", "1 2", "+", "１２", " 12", "12 ", "1" * 19]
    )
    assert_evaluates_to(
        spark, "string", numbers.parse_amount, valid_cases | blank_cases | invalid_cases
    )


def test_means_are_exact(spark):
    assert_evaluates_to(
        spark,
        "bigint",
        numbers.truncated_mean,
        {(5003, 5): 1000, (-7, 2): -3, (1, 0): None},
    )
    assert_evaluates_to(
        spark,
        "bigint",
        numbers.rounded_mean,
        {(2121, 2): 1061, (-5, 2): -3, (4, 3): 1, (5, 3): 2, (0, 0): None},
    )


def test_exact_sum_avoids_int64_overflow(spark):
    max_int64 = 2**63 - 1
    mean = numbers.rounded_mean(numbers.exact_sum(col(X)), count("*"))
    assert (
        df_from_tuples(spark, "x bigint", [(max_int64,), (max_int64 - 1,)])
        .agg(mean)
        .first()[0]
        == max_int64
    )


def test_time_functions_ignore_session_timezone(spark):
    dst_gap_time = datetime(2025, 3, 30, 2, 35, 11, 987654)
    for grain, expected in {
        times.MILLISECOND: datetime(2025, 3, 30, 2, 35, 11, 987000),
        times.MINUTE: datetime(2025, 3, 30, 2, 35),
        2 * times.HOUR: datetime(2025, 3, 30, 2),
    }.items():
        assert_evaluates_to(
            spark,
            "timestamp_ntz",
            lambda ts, grain=grain: times.truncate_time(ts, grain),
            {dst_gap_time: expected},
        )
    assert_evaluates_to(
        spark,
        "timestamp_ntz",
        times.to_local_time,
        {dst_gap_time: dst_gap_time.replace(hour=11)},
    )
    assert_evaluates_to(
        spark,
        "timestamp_ntz",
        lambda ts: times.observation_id(lit(42), ts),
        {dst_gap_time: "42_2025-03-30_02"},
    )


def test_truncate_time_floors_pre_epoch_timestamps(spark):
    cases = {datetime(1969, 12, 31, 23, 59): datetime(1969, 12, 31, 23)}
    assert_evaluates_to(
        spark, "timestamp_ntz", lambda ts: times.truncate_time(ts, times.HOUR), cases
    )


def test_observation_id_preserves_raw_product_id(spark):
    observed_at = times.time_literal(datetime(2025, 6, 9, 14, 5))
    cases = {" 042": " 042_2025-06-09_14-05", None: None}
    assert_evaluates_to(
        spark,
        "string",
        lambda product_id: times.observation_id(product_id, observed_at, times.MINUTE),
        cases,
    )


def test_response_time_preserves_wall_clock_time(spark):
    valid_cases = {
        "Mon, 09 Jun 2025 14:05:33 +0900": datetime(2025, 6, 9, 14, 5, 33),
        "Fri, 9 Jun 2025 23:59:59 GMT": datetime(2025, 6, 9, 23, 59, 59),
    }
    invalid_dates = [
        "Mon, 31 Apr 2025 10:00:00 GMT",
        "Mon, 09 Foo 2025 10:00:00 GMT",
        "Mon, 09 Jun 2025 24:00:00 GMT",
    ]
    assert_evaluates_to(
        spark,
        "string",
        times.response_time,
        valid_cases | dict.fromkeys([*invalid_dates, "방금 전", "", None]),
    )


def test_strip_tags_removes_html_tags_and_preserves_entities(spark):
    assert_evaluates_to(
        spark,
        "string",
        text.strip_tags,
        {"<b>제습기</b> A&amp;B": "제습기 A&amp;B", "1 < 2": "1 < 2", "<>": "<>"},
    )


def test_token_counts(spark):
    titles = ["Pro 소형 pro, a type_c 20L PRO 소형", "!", None]
    counts_per_title = evaluate(
        spark, "string", lambda title: text.token_counts(text.tokens(title)), titles
    )
    assert [dict(counts) for counts in counts_per_title] == [
        Counter(pro=3, 소형=2, type_c=1) | Counter(["20l"]),
        {},
        {},
    ]


def test_change_rate(spark):
    cases = {
        (900, 1000): -0.1,
        (5, 0): math.inf,
        (-5, 0): -math.inf,
        (0, 0): None,
        (None, 5): None,
        (5, None): None,
    }
    assert_evaluates_to(spark, "bigint", prices.change_rate, cases)


def test_number_formatting_matches_python(spark):
    values = [0.125, 2.675, -25.0, 1234567.891]
    assert evaluate(spark, "double", messages.format_mean, values) == [
        f"{value:,.2f}" for value in values
    ]
    assert evaluate(spark, "double", messages.format_percent, values) == [
        f"{value:.2f}" for value in values
    ]
    assert_evaluates_to(
        spark,
        "bigint",
        messages.format_amount,
        {-3000: "-3,000", 10**18 - 1: f"{10**18 - 1:,}"},
    )


def test_templates(spark):
    assert_evaluates_to(
        spark,
        "string",
        lambda title: messages.render("{{{title}}} 5%", {"title": title}),
        {"a": "{a} 5%", None: "{n/a} 5%"},
    )
    with pytest.raises(ValueError, match="titel"):
        messages.price_drop_message("{titel}")


def test_chat_payload_round_trips_through_json(spark):
    message = '"인기"\n\t\\ 😀'
    assert json.loads(
        evaluate(spark, "string", messages.chat_payload, [message])[0]
    ) == {"text": message}
