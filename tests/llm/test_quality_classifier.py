from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from pricetide.llm import queries
from pricetide.llm.quality_classifier import (
    STATISTICS,
    FourierFeatures,
    classify_quality,
    fit,
    fit_isotonic,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_ids_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted, df_from_tuples


def labels(spark, rows):
    return with_conflicting_columns(
        df_from_tuples(spark, "doc_id long, quality int", rows)
    )


def test_fit_matches_ridge_regression_with_leave_one_out_calibration(spark):
    points = np.random.default_rng(3).normal(size=(60, len(STATISTICS)))
    quality = (points[:, :3].sum(axis=1) > 0).astype(int)
    statistics_df = df_from_tuples(
        spark, "doc_id long, statistics array<double>", enumerate(points.tolist())
    ).repartition(5)
    model = fit(
        statistics_df,
        labels(spark, enumerate(quality.tolist())),
        n_frequencies=16,
        ridge=0.25,
    )
    features = model.features(pa.array(list(points)))

    def fit_ridge(train_rows: np.ndarray) -> np.ndarray:
        return np.linalg.lstsq(
            np.vstack([features[train_rows], np.eye(33) / 2]),
            np.append(quality[train_rows], np.zeros(33)),
        )[0]

    assert np.allclose(model.weights, fit_ridge(np.arange(60)))
    loo_scores = np.round(
        [features[n] @ fit_ridge(np.arange(60) != n) for n in range(60)], 3
    )
    calibration_bins = [
        (score, quality[loo_scores == score].mean(), sum(loo_scores == score))
        for score in np.unique(loo_scores)
    ]
    assert np.allclose((model.knots, model.chances), fit_isotonic(calibration_bins))


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 4))
    features = FourierFeatures(np.zeros(4), rng.normal(size=(4, 4000)) / 2)(
        pa.array(list(points))
    )[:, :-1]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8)
    assert np.abs(features @ features.T - kernel).max() < 0.05


def test_isotonic_regression_pools_violators_by_weight():
    xs, ys = fit_isotonic([(0, 0.0, 1), (1, 1.0, 1), (2, 0.0, 3), (3, 1.0, 1)])
    assert xs.tolist() == [0, 1.75, 3] and ys.tolist() == [0, 0.25, 1]


def test_learns_nonlinear_decision_boundary(spark):
    lengths = [(8, 90, 900)[n % 3] + n % 5 for n in range(630)]
    texts = [
        *(generate_text(n, length) for n, length in enumerate(lengths)),
        *EDGE_CASE_TEXTS,
        generate_text(0, 200_000),
    ]
    train_labels = [(n, int(n % 3 == 1)) for n in range(600)]
    edge_case_labels = [(None, 1), (3, None), (4, 1), (999, 0)]
    predictions = collect_sorted(
        classify_quality(
            documents(spark, texts), labels(spark, train_labels + edge_case_labels)
        )
    )
    assert [predicted for _, _, predicted in predictions[600:630]] == [
        int(n % 3 == 1) for n in range(600, 630)
    ]
    assert len(predictions) == len(texts) and all(
        0 <= score <= 1 for _, score, _ in predictions
    )
    assert predictions[630][1] == predictions[631][1]


def test_score_defaults_to_half_without_labels(spark):
    assert (
        collect_sorted(
            classify_quality(make_edge_case_ids_df(spark), labels(spark, [])),
            "score",
            "predicted",
        )
        == [(0.5, 1)] * 6
    )
    assert (
        classify_quality(documents(spark, []), labels(spark, [(1, 1)])).collect() == []
    )


def test_predicts_held_out_labels_without_leakage(spark, data_dir, tmp_path):
    sample_dir = data_dir / "sf0.01"
    label_rows = pq.read_table(sample_dir / "labels.parquet").to_pylist()
    held_out = [
        row for row in label_rows if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    ]
    predictions = {
        doc_id: values
        for doc_id, *values in collect_sorted(
            queries.quality_scores(spark, str(sample_dir))
        )
    }
    assert all(predictions[row["doc_id"]][0] for row in held_out)
    assert (
        np.mean([predictions[row["doc_id"]][2] == row["quality"] for row in held_out])
        >= 0.97
    )

    for row in held_out:
        row["quality"] = 1 - row["quality"]
    pq.write_table(pa.Table.from_pylist(label_rows), tmp_path / "labels.parquet")
    text_only_table = pq.read_table(
        sample_dir / "documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(text_only_table, tmp_path / "documents.parquet")
    assert_same_rows(
        collect_sorted(queries.quality_scores(spark, str(tmp_path))),
        [(n, *values) for n, values in predictions.items()],
    )
