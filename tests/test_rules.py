"""Hand-computed boundary cases for the mart, buy rule, anomaly flag and alerts."""

from __future__ import annotations

import pytest

from pricetide import schemas
from pricetide.operators import alerts, mart, signals
from tests.support import at, df_from_dicts, observed, make_offers, collect_sorted


def test_mart_metrics_and_price_drops(spark):
    prices_by_product = {
        "a": [1003, 1200, 800, 1200, 800],
        "flat": [500, None, 500],
        "b": [0, 700],
        "c": [1000, 800],
        "d": [1000, 801],
        "e": [900, 0],
    }
    rows = [
        row
        for i, (product, prices) in enumerate(prices_by_product.items())
        for row in make_offers(product, prices, 10 * i)
    ]
    mart_df = mart.price_mart(df_from_dicts(spark, schemas.WAREHOUSE_OFFER, rows))
    assert collect_sorted(
        mart_df, "productid", "avg_price", "price_diff", "price_diff_pct"
    ) == [
        ("a", 1000, -203, -20.24),
        ("b", 350, 700, 0.0),
        ("c", 900, -200, -20.0),
        ("d", 900, -199, -19.9),
        ("e", 450, -900, -100.0),
    ]
    assert collect_sorted(
        mart_df, "productid", "first_price_dt", "max_price_dt", "min_price_dt"
    )[0] == ("a", at(9), at(12), at(13))
    assert collect_sorted(mart.filter_price_drops(mart_df), "productid") == [
        ("a",),
        ("c",),
        ("e",),
    ]


def test_buy_rule_thresholds(spark):
    deep_discounts = [[1000] * 12 + [900], [1000] * 11 + [800, 840]]
    small_discounts = [[1000] * 12 + [950]]
    no_signal = [
        [1000] * 11 + [900],
        [1000] * 12 + [951],
        [1000] * 11 + [800, 841],
        [1000] * 2 + [900] * 12,
        [5000] * 2 + [1000] * 23 + [960],
        [1000] * 11 + [0, 0],
        [1000, 0] + [1000] * 11 + [0],
    ]
    rows = [
        row
        for product, prices in enumerate(deep_discounts + small_discounts + no_signal)
        for row in observed(product, prices)
    ]
    signals_df = signals.buy_signals(df_from_dicts(spark, schemas.OBSERVATION, rows))
    assert collect_sorted(signals_df, "product_id", "avg_price") == [
        (0, 11900 / 12),
        (1, 970.0),
        (2, 11950 / 12),
    ]
    assert collect_sorted(signals.filter_deep_discounts(signals_df), "product_id") == [
        (0,),
        (1,),
    ]


@pytest.mark.parametrize(
    ("mode", "titles"), [("all", [(None,), ("new",)]), ("latest", [("new",)])]
)
def test_old_observation_supplies_previous_price_and_description(spark, mode, titles):
    rows = observed(1, [1000], last_hour=0) + observed(
        1, [1000] * 11 + [900], last_hour=500, title="new"
    )
    assert (
        collect_sorted(
            signals.buy_signals(
                df_from_dicts(spark, schemas.OBSERVATION, rows), mode=mode
            ),
            "title",
        )
        == titles
    )


def test_window_ends_at_latest_valid_row_regardless_of_age(spark):
    rows = (
        observed(1, [1000] * 12 + [900])
        + observed(2, [700], last_hour=200)
        + observed(3, [0, 0], last_hour=60)
    )
    assert collect_sorted(
        signals.buy_signals(df_from_dicts(spark, schemas.OBSERVATION, rows)),
        "product_id",
        "dt",
    ) == [(1, at(48))]


PRICE_DROP_ROW = {
    "title": "제습기",
    "link": "https://shop.example/1",
    "dt": at(14.5),
    "first_price": 10_000,
    "max_price": 12_000,
    "min_price": 8_800,
    "last_price": 9_000,
    "avg_price": 10_500,
    "price_diff": -1_000,
    "price_diff_pct": -10.0,
}


@pytest.mark.parametrize(
    ("make", "schema", "phrases"),
    [
        (
            alerts.price_drop_alerts,
            schemas.MART,
            [
                "-1,000 won (-10.00%)",
                "-3,000 won (-25.00%)",
                "2025-06-09 14 ",
                "10,500 ",
            ],
        ),
        (
            alerts.buy_signal_digest,
            schemas.SIGNAL,
            ["-1,000 won (-10.00%)", "-3,000", " 25.00%", "2025-06-09.", "10,500.00"],
        ),
        (
            alerts.discount_alerts,
            schemas.SIGNAL,
            [" 1,000 won (10.00%)", " 3,000 won (25.00%)", "14:30:00", "10,500.00"],
        ),
    ],
)
def test_alert_message_formatting(spark, make, schema, phrases):
    message = make(df_from_dicts(spark, schema, [PRICE_DROP_ROW])).first().message
    for phrase in [
        *phrases,
        "제습기",
        "https://shop.example/1",
        "10,000",
        "12,000",
        "8,800",
        "9,000",
    ]:
        assert phrase in message


def test_digests_are_batched_in_product_order(spark):
    rows = [
        PRICE_DROP_ROW | {"product_id": product, "title": f"t{product}"}
        for product in (10, 9, 2, 7, 1)
    ]
    digests_df = alerts.buy_signal_digest(
        df_from_dicts(spark, schemas.SIGNAL, rows), max_items=2, template="{title}"
    )
    assert collect_sorted(digests_df) == [
        (1, 2, 1, 2, "t1\n\nt2"),
        (2, 2, 7, 9, "t7\n\nt9"),
        (3, 1, 10, 10, "t10"),
    ]
