"""Tests for the price-cut follower and cheapest-hour analyses."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_timestamp_ntz

from pricetide import schemas
from pricetide.analytics.rivalry import count_price_cut_followers
from pricetide.analytics.timing import cheapest_hours
from pricetide.queries import matching, matching_sql
from tests.support import (
    assert_matches_sql,
    at,
    df_from_dicts,
    observed,
    collect_sorted,
    write_inputs,
)


def make_observations(
    product_id: int, mall: str | None, *prices: tuple[float, int]
) -> list[dict]:
    listing = {"product_id": product_id, "mall_name": mall, "title": "전기 히터"}
    return [
        {"id": f"{product_id}@{hour}", "dt": at(hour), "lprice": price, **listing}
        for hour, price in prices
    ]


def test_price_cut_followers_match_expected_values(spark, tmp_path):
    rows = [
        *make_observations(1, "A", (0, 100), (10, 95)),
        # A listing counts as a competitor only if both its product id and its mall differ.
        *make_observations(1, "B", (11, 50)),
        *make_observations(2, "A", (0, 100), (5, 0), (12, 90)),
        *make_observations(3, "C", (0, 100), (20, 96), (34, 80)),
        *make_observations(4, None, (0, 100), (11, 10)),
        *make_observations(5, "D", (0, 2**63 - 1), (58.5, 2**62)),
    ]
    price_cuts = matching.price_cut_followers(
        spark, write_inputs(tmp_path, price_observations=rows)
    )
    assert collect_sorted(
        price_cuts,
        "id",
        "prev_price",
        "n_rivals",
        "n_followers",
        "first_follow_dt",
        "led",
    ) == [
        ("1@10", 100, 1, 1, at(34), True),
        ("1@11", 95, 2, 2, at(12), True),
        ("2@12", 100, 1, 1, at(34), False),
        ("3@34", 96, 0, 0, None, False),
        ("5@58.5", 2**63 - 1, 0, 0, None, True),
    ]


@pytest.mark.parametrize(
    ("n_hours", "malls"),
    [(700, "AAAAAABC"), (30, "AAABBCDEFG")],
    ids=["sparse", "crowded"],
)
def test_price_cut_followers_match_sql_when_products_change_malls(
    spark, tmp_path, as_if_large, n_hours, malls
):
    rng, rows = Random(n_hours), []
    for row_id in range(500):
        hour_and_price = rng.randrange(n_hours) * 2 + rng.choice(
            [0, 0, 0, 0.25]
        ), rng.choice([100, 100, 95, 80])
        [row] = make_observations(
            rng.choice([0] * 6 + [-1, 1, 2, 3]), rng.choice(malls), hour_and_price
        )
        rows.append(row | {"id": str(row_id)})
    folder = write_inputs(tmp_path, price_observations=rows)
    price_cuts = matching.price_cut_followers(spark, folder)
    assert (
        assert_matches_sql(price_cuts, folder, matching_sql.PRICE_CUT_FOLLOWERS) > 100
    )


def test_large_product_cluster_avoids_quadratic_self_join(spark):
    product_id = col("id") % 20_000
    hour = (col("id") / 20_000).cast("int")
    timestamp = make_timestamp_ntz(*map(lit, (2025, 6, 9)), hour, lit(0), lit(0))
    df = spark.range(60_000).select(
        F.hex("id"), product_id, F.hex(product_id), timestamp, 100 - 10 * hour
    )
    clusters = spark.range(20_000).selectExpr(
        "id AS listing", "0L AS cluster_id", "20000 AS cluster_size"
    )
    price_cuts = count_price_cut_followers(
        df.toDF("id", "product_id", "mall_name", "dt", "lprice"), clusters
    )
    assert collect_sorted(
        price_cuts.groupBy(
            "dt", "n_rivals", "n_followers", "first_follow_dt", "led"
        ).count()
    ) == [
        (at(1), 19_999, 19_999, at(2), False, 20_000),
        (at(2), 0, 0, None, False, 20_000),
    ]


@pytest.mark.parametrize("factor", [1, 2**55])
def test_cheapest_hours_are_invariant_to_price_scale(spark, factor):
    # These prices cover hours 12 to 23 in Seoul time. Product 2 has too few hours with a valid price.
    prices = [5] * 2 + [10] * 4 + [11] * 4 + [30, 99]
    rows = observed(1, [factor * price for price in prices], 14, keyword="히터")
    rows += observed(2, [*range(1, 12), 0], 14, keyword="히터") + observed(
        3, [7] * 11 + [1], 14, keyword="히터"
    )
    rows += [rows[0] | {"id": "0 earlier in the hour", "lprice": 10**6}]
    hourly_stats = collect_sorted(
        cheapest_hours(df_from_dicts(spark, schemas.OBSERVATION, rows)).drop("keyword")
    )
    assert hourly_stats == [
        *((hour, 2, 2, 1, 0, 0.5, 1) for hour in range(12, 18)),
        *((hour, 2, 2, 0, 1, -0.5, 8) for hour in range(18, 23)),
        (23, 2, 2, 1, 1, 0.0, 7),
    ]
