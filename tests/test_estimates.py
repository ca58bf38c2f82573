"""Test that approximate aggregations stay within their documented error bounds of the exact results."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from random import Random

from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from pricetide import schemas
from pricetide.analytics import sketches
from tests.support import at, df_from_dicts


def test_price_quantiles(spark):
    rng = Random(1)
    prices_by_keyword = {
        "big": [int(rng.lognormvariate(9, 1)) for _ in range(20_000)],
        "one": [5],
        "": [1, 10**12],
    }
    rows = [
        {"keyword": keyword, "dt": at(1), "lprice": price}
        for keyword, keyword_prices in prices_by_keyword.items()
        for price in [*keyword_prices, 0, None]
    ]
    summaries = sketches.approx_price_quantiles(
        df_from_dicts(spark, schemas.OBSERVATION, rows)
    ).collect()
    assert {summary.keyword for summary in summaries} == set(prices_by_keyword)
    for summary in summaries:
        prices = prices_by_keyword[summary.keyword]
        assert (summary.n_rows, summary.min_price, summary.max_price) == (
            len(prices),
            min(prices),
            max(prices),
        )
        for quantile, estimate in (
            (0.1, summary.p10),
            (0.5, summary.p50),
            (0.9, summary.p90),
        ):
            assert estimate in prices
            assert (
                sum(price < estimate for price in prices)
                <= (quantile + 0.01) * len(prices) + 1
            )
            assert (
                sum(price <= estimate for price in prices)
                >= (quantile - 0.01) * len(prices) - 1
            )


def test_distinct_products_from_incrementally_appended_sketches(spark, store):
    rng = Random(2)
    rows = [
        {
            "keyword_type": keyword_type,
            "dt": at(24 * day),
            "product_id": rng.randrange(size * day, size * (day + 2)),
        }
        for keyword_type, size in (("여름", 8000), (None, 3))
        for day in range(3)
        for _ in range(2 * size)
    ]
    observations_df = df_from_dicts(spark, schemas.OBSERVATION, [*rows, {"dt": at(0)}])
    table = store.ensure_table(sketches.PRODUCT_SKETCHES)
    for bucket in (0, 1):
        table.append(
            sketches.product_sketches(
                observations_df.where(pmod(F.hash("product_id"), 2) == bucket)
            )
        )

    products_by_group = defaultdict(list)
    for row in rows:
        products_by_group[row["keyword_type"], row["dt"].date()].append(
            row["product_id"]
        )
    estimates = sketches.approx_distinct_products(table.read()).collect()
    assert len(estimates) == len(products_by_group)
    for keyword_type, day, n_rows, daily_estimate, cumulative_estimate in estimates:
        cumulative_products = {
            product
            for (group_type, date), products in products_by_group.items()
            if group_type == keyword_type and date <= day
            for product in products
        }
        assert n_rows == len(products_by_group[keyword_type, day])
        for estimate, exact_count in (
            (daily_estimate, len(set(products_by_group[keyword_type, day]))),
            (cumulative_estimate, len(cumulative_products)),
        ):
            assert abs(estimate - exact_count) <= 0.03 * exact_count


def test_frequent_tokens(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "200"})
    rng = Random(3)
    words = [f"w{rank}" for rank in range(3000)]
    weights = [1 / (1 + rank) for rank in range(3000)]
    titles = [" ".join(rng.choices(words, weights, k=6)) for _ in range(15_000)]
    titles += ["<bb>특가</bb> SALE sale"] * 7000 + [None, "", "!"] * 100
    exact_counts = Counter(
        token
        for title in titles
        for token in set(re.findall(r"\w\w+", re.sub("<.+?>", "", title or "").lower()))
    )
    observations_df = df_from_dicts(
        spark, schemas.OBSERVATION, ({"title": title} for title in titles)
    )
    estimates = dict(sketches.approx_frequent_title_tokens(observations_df).collect())
    assert {
        token for token, n in exact_counts.items() if n >= 0.01 * len(titles)
    } <= set(estimates)
    for token, estimate in estimates.items():
        assert exact_counts[token] >= 0.009 * len(titles)
        assert 0 <= exact_counts[token] - estimate <= 0.001 * len(titles)
