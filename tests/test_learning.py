"""Tests that the models are accurate on held-out data, deterministic and free of data leakage."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, upper, when

from pricetide import schemas
from pricetide.functions.times import DAY, time_literal
from pricetide.learning import segments
from pricetide.learning.categories import learn_category_from_title
from pricetide.learning.drop_chance import learn_drop_chance
from pricetide.learning.fair_price import learn_fair_price
from pricetide.learning.holdout import is_held_out
from pricetide.learning.price_bands import learn_keyword_price_bands
from pricetide.queries import learned
from pricetide.sources.files import read_input
from tests.support import (
    at,
    df_from_dicts,
    observed,
    collect_sorted,
    run_checks_concurrently,
)


@pytest.fixture(scope="module")
def observations(spark, data_dir):
    return read_input(spark, str(data_dir / "sf0.01"), "price_observations")


def shuffle_and_update(df, condition, column: str, value):
    """Set `column` to `value` where `condition` holds, then repartition to change the row order."""
    return df.withColumn(
        column, when(condition, value).otherwise(col(column))
    ).repartition(5, "id")


VALID_ROW_PREDICATES = {
    "learn_category_from_title": "predicted IN ('가', '나')",
    "learn_fair_price": "fair_price BETWEEN 1 AND 1e10",
    "learn_drop_chance": "drop_chance BETWEEN 0 AND 1",
    "learn_keyword_price_bands": "0 < low AND low <= expected AND expected <= high AND high < 1e30",
    "price_behaviour_segments": "segment BETWEEN 0 AND 4",
}


@pytest.fixture(scope="module")
def learned_from_rough_input(request, spark, rough_folder):
    yield from run_checks_concurrently(
        request, lambda name: getattr(learned, name)(spark, rough_folder)
    )


@pytest.mark.parametrize("name", VALID_ROW_PREDICATES)
def test_predictions_are_valid_on_dirty_input(learned_from_rough_input, name):
    assert set(
        collect_sorted(
            learned_from_rough_input[name]
            .result()
            .selectExpr(VALID_ROW_PREDICATES[name])
        )
    ) == {(True,)}


def test_category_model_is_accurate_without_label_leakage(store, observations):
    predictions = collect_sorted(learn_category_from_title(store, observations))
    assert (
        np.mean(
            [
                label == predicted
                for _, role, label, predicted in predictions
                if role == "held_out"
            ]
        )
        >= 0.85
    )

    relabelled_df = shuffle_and_update(
        observations, is_held_out() & (col("category2") != ""), "category2", "another"
    )
    retitled_df = relabelled_df.withColumn("title", concat(lit("<em>"), upper("title")))
    rerun_predictions = collect_sorted(
        learn_category_from_title(store, retitled_df), "product_id", "predicted"
    )
    assert rerun_predictions == [
        (product, predicted) for product, _, _, predicted in predictions
    ]


def test_category_fallback_for_null_or_unseen_titles(spark, store):
    scoring_rows = observed(5, [1], title=None, category2="가") + observed(
        6, [1], title="unseen", category2=""
    )
    training_rows = observed(1, [1], title="히터", category2="나")
    for rows, label in ((scoring_rows, None), (scoring_rows + training_rows, "나")):
        predictions = learn_category_from_title(
            store, df_from_dicts(spark, schemas.OBSERVATION, rows)
        )
        assert collect_sorted(predictions) == [
            (5, "held_out", "가", label),
            (6, "unlabelled", "", label),
        ]


def test_fair_price_model_beats_median_baseline_without_label_leakage(
    store, observations
):
    products, prices, fair_prices = map(
        np.array, zip(*collect_sorted(learn_fair_price(store, observations)))
    )
    assert (
        np.abs(np.log(fair_prices / prices)).mean()
        <= 0.3 * np.abs(np.log(np.median(prices) / prices)).mean()
    )

    repriced_df = shuffle_and_update(
        observations, is_held_out(), "lprice", col("lprice") * 7
    )
    assert collect_sorted(
        learn_fair_price(store, repriced_df), "product_id", "fair_price"
    ) == list(zip(products, fair_prices))


def test_fair_price_is_predicted_for_listing_without_description(spark, store):
    rows = observed(1, [1000], title="히터", keyword="히터") + observed(5, [10**17])
    assert collect_sorted(
        learn_fair_price(store, df_from_dicts(spark, schemas.OBSERVATION, rows))
    ) == [(5, 10**17, pytest.approx(1000))]


def test_drop_probability_meets_minimum_auc(spark, store, data_dir):
    predictions = learn_drop_chance(
        store, read_input(spark, str(data_dir / "sf0.1"), "price_observations")
    ).collect()
    positive_scores, negative_scores = (
        np.array([row.drop_chance for row in predictions if row.dropped is outcome])
        for outcome in (True, False)
    )
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.65
    assert all(0 <= row.drop_chance <= 1 for row in predictions)


def test_drop_probability_ignores_prices_after_cutoff(store, observations):
    cutoff = time_literal(observations.agg(F.max("dt")).first()[0]) - DAY
    perturbed_df = shuffle_and_update(
        observations, (col("dt") > cutoff) & (col("lprice") > 0), "lprice", 1
    )
    original_scores, perturbed_scores = (
        collect_sorted(learn_drop_chance(store, df), "product_id", "drop_chance")
        for df in (observations, perturbed_df)
    )
    assert original_scores == perturbed_scores


def test_drop_probability_depends_on_first_day_of_sixty_day_history(spark, store):
    def compute_scores(first_price: int) -> dict[int, float]:
        rng = Random(4)
        rows = [
            {
                "id": f"{product}_{day}",
                "product_id": product,
                "dt": at(24 * day),
                "lprice": rng.choice([800, 1000]),
            }
            for product in range(40)
            for day in range(60)
        ]
        rows[0]["lprice"] = first_price
        predictions = learn_drop_chance(
            store, df_from_dicts(spark, schemas.OBSERVATION, rows)
        )
        return dict(collect_sorted(predictions, "product_id", "drop_chance"))

    assert compute_scores(1000)[0] != compute_scores(400)[0]


def test_price_drop_label_edge_cases(spark, store):
    rows = [
        *observed(1, [500, 1000, 950], last_hour=25),
        *observed(2, [1000] + [951] * 24, last_hour=48),
        *observed(3, [1000, 0], last_hour=25),
        *observed(4, [1000], last_hour=0),
        *observed(5, [1000], last_hour=25),
    ]
    predictions = learn_drop_chance(
        store, df_from_dicts(spark, schemas.OBSERVATION, rows)
    )
    assert collect_sorted(predictions, "product_id", "last_price", "dropped") == [
        (1, 1000, True),
        (2, 1000, False),
        (3, 1000, None),
    ]


def test_price_bands_cover_most_hours_and_are_narrow(observations):
    bands = learn_keyword_price_bands(observations).collect()
    assert 0.03 <= np.mean([band.flagged for band in bands]) <= 0.2
    assert (
        np.median([(band.high - band.low) / band.mean_price for band in bands]) <= 0.2
    )
    assert all(band.low <= band.expected <= band.high for band in bands)


def test_volatile_keywords_get_wide_bands_instead_of_many_flags(spark):
    rng = Random(2)
    random_walks = (
        10**6 * np.exp(np.cumsum([rng.gauss(0, 0.15) for _ in range(50)]))
        for _ in range(20)
    )
    rows = [
        row
        for n, walk in enumerate(random_walks)
        for row in observed(n, list(map(int, walk)), keyword=str(n))
    ]
    bands = learn_keyword_price_bands(
        df_from_dicts(spark, schemas.OBSERVATION, rows)
    ).collect()
    relative_errors = [
        abs(band.mean_price - band.expected) / band.mean_price for band in bands
    ]
    assert (
        len(bands) == 480 and 0.03 <= np.mean([band.flagged for band in bands]) <= 0.17
    )
    assert (
        0.2
        < np.median([(band.high - band.low) / band.mean_price for band in bands])
        <= 3 * np.quantile(relative_errors, 0.9)
    )


def test_same_price_jump_is_flagged_only_for_stable_keyword(spark):
    rng = Random(1)
    stable_rows = observed(1, [1000] * 59 + [1040], 60, keyword="calm")
    volatile_rows = observed(
        2,
        [rng.randrange(700, 1300) for _ in range(58)] + [1000, 1040],
        60,
        keyword="wild",
    )
    short_history_rows = observed(3, [1000] * 47, 60, keyword="young")
    bands = learn_keyword_price_bands(
        df_from_dicts(
            spark, schemas.OBSERVATION, stable_rows + volatile_rows + short_history_rows
        )
    )
    last_hour = [
        row[1:]
        for row in collect_sorted(
            bands, "hour_start", "keyword", "expected", "flagged"
        )[-2:]
    ]
    assert last_hour == [("calm", 1000, True), ("wild", 1000, False)]
    assert bands.count() == 48


def test_compute_price_features(spark):
    rows = observed(1, [80, 100, 100, 0, None, *[50] * 9]) + observed(
        2, [100] * 11 + [0]
    )
    assert collect_sorted(
        segments.compute_price_features(df_from_dicts(spark, schemas.OBSERVATION, rows))
    ) == [(1, 2 / 11, 0.5, -0.3)]


def test_segments_are_compact_deterministic_and_match_stored_centroids(
    store, observations
):
    rows = collect_sorted(segments.price_behaviour_segments(store, observations))
    points = np.array([row[1:4] for row in rows])
    labels = np.array([row[4] for row in rows])
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert (
        distances.min(axis=1).sum() <= 0.5 * ((points - points.mean(axis=0)) ** 2).sum()
    )

    stored_centroids = np.array(
        collect_sorted(store.ensure_table(segments.SEGMENT_CENTROIDS).read())
    )
    assert np.allclose(stored_centroids[:, 1:4], centroids) and list(
        stored_centroids[:, 4]
    ) == list(np.bincount(labels))
    assert (
        collect_sorted(
            segments.price_behaviour_segments(store, observations.repartition(5, "id"))
        )
        == rows
    )


@pytest.mark.parametrize("last_prices", [[100], [100, 50, 10], [100, 99, 98, 97, 1]])
def test_segment_count_matches_distinct_point_count(spark, store, last_prices):
    rows = [
        row
        for n, last_price in enumerate(last_prices * 3)
        for row in observed(n, [100] * 11 + [last_price])
    ]
    segmented_df = segments.price_behaviour_segments(
        store, df_from_dicts(spark, schemas.OBSERVATION, rows)
    )
    segment_ids = sorted(
        segment for segment, _ in set(collect_sorted(segmented_df, "segment", "drift"))
    )
    assert segment_ids == list(range(len(last_prices)))
