"""Classify document quality with kernel ridge regression on text statistics, calibrated to probabilities.

1. A single scan computes a few statistics per text, which are standardized over the whole corpus.
2. Random Fourier features of the statistics approximate a Gaussian kernel (Rahimi and Recht, 2007).
3. Each partition accumulates the normal equations for its labelled rows. Their size depends only on the number of
   features, so training uses every label without sampling.
4. Isotonic regression maps ridge scores to the fraction of good documents. It is fitted on leave-one-out scores,
   which have a closed form for ridge regression. This avoids label leakage without needing a holdout set.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, count, lit, stddev_pop

from pricetide.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    to_byte_buffer,
    list_maxima,
    parent_indices,
    value_counts,
)
from pricetide.llm.corpus import select_texts
from pricetide.llm.tasks import Chunks, Columns, map_chunks, sum_over_partitions
from pricetide.llm.words import EncodedTexts
from pricetide.scaling.checkpoints import pin
from pricetide.scaling.joins import prepare_lookup

# Each class contributes one statistic: the fraction of a text's bytes that belong to it.
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "line_breaks": b"\n",
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "beyond_ascii": bytes(range(128, 256)),
}
STATISTICS = (
    "log_words",
    "log_word_length",
    "short_words",
    "distinct_words",
    "top_word",
    "doubled_words",
    "repeated_pairs",
    "repeated_lines",
    *_BYTE_CLASSES,
)

# Bin width for leave-one-out scores. Binning bounds the number of rows collected to the driver for calibration.
_SCORE_STEP = 0.001
_SCORE_RANGE = (-1.0, 2.0)


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features whose dot products approximate a Gaussian kernel on standardized statistics."""

    mean: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: pa.ListArray) -> np.ndarray:
        """Return the feature matrix, with one row per document. The last column is a constant intercept term."""
        angles = (
            statistics.flatten().to_numpy().reshape(-1, len(self.mean)) - self.mean
        ) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            self.frequencies.shape[1]
        )
        return np.hstack([features, np.ones((len(features), 1))])


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. Calibration linearly interpolates the probabilities (`chances`) given at its `knots`."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    chances: np.ndarray

    def score(self, statistics: DataFrame) -> DataFrame:
        """Return `doc_id`, the probability of good quality as `score`, and `predicted` (1 if `score` >= 0.5)."""

        def predict_proba(chunk: pa.RecordBatch) -> Columns:
            ridge_scores = self.features(chunk["statistics"]) @ self.weights
            return chunk["doc_id"], np.interp(
                ridge_scores, self.knots, self.chances
            ).clip(0, 1)

        scores = map_chunks(statistics, predict_proba, "doc_id long, score double")
        return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def classify_quality(docs: DataFrame, labels: DataFrame, **fit_kwargs) -> DataFrame:
    """Train on `labels` and score every row of `docs` using only its text. See `fit` and `QualityModel.score`.

    Null text is treated as empty, and long text is not truncated. Rows with null or duplicate ids are scored
    normally. If there are no usable labels, every score is 0.5. Other columns are ignored, and empty input
    produces an empty result.
    """
    statistics = pin(compute_document_statistics(docs))
    return fit(statistics, labels, **fit_kwargs).score(statistics)


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return each document's `doc_id` and its `statistics` array, in `STATISTICS` order."""
    return map_chunks(
        select_texts(docs),
        _compute_chunk_statistics,
        "doc_id long, statistics array<double>",
    )


def fit(
    statistics: DataFrame,
    labels: DataFrame,
    n_frequencies: int = 192,
    bandwidth: float = len(STATISTICS) ** 0.5,
    ridge: float = 0.3,
    seed: int = 0,
) -> QualityModel:
    """Fit a model to `labels`, which has `doc_id` and `quality` (1 for good, 0 for bad).

    Labels with nulls or no matching document are ignored, and multiple labels for one document are averaged.
    `bandwidth` is the kernel bandwidth in standard deviations.
    """
    mean, std = _mean_and_std(statistics)
    directions = np.random.default_rng(seed).normal(
        size=(len(STATISTICS), n_frequencies)
    )
    features = FourierFeatures(mean, directions / (bandwidth * std[:, None]))

    mean_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
    )
    labelled = pin(
        statistics.join(prepare_lookup(mean_labels), "doc_id").select(
            "statistics", "quality"
        )
    )
    n_features = 2 * n_frequencies + 1

    def accumulate_normal_equations(chunks: Chunks) -> np.ndarray:
        gram = np.zeros((n_features + 1, n_features + 1))
        for chunk in chunks:
            augmented = np.column_stack(
                [features(chunk["statistics"]), chunk["quality"].to_numpy()]
            )
            gram += augmented.T @ augmented
        return gram

    gram = sum_over_partitions(labelled, accumulate_normal_equations)
    inverse = np.linalg.inv(gram[:-1, :-1] + ridge * np.eye(n_features))
    weights = inverse @ gram[:-1, -1]

    def bin_leave_one_out_scores(chunk: pa.RecordBatch) -> Columns:
        feature_matrix = features(chunk["statistics"])
        quality = chunk["quality"].to_numpy()
        leverage = np.einsum("ij,ij->i", feature_matrix @ inverse, feature_matrix)
        scores = (feature_matrix @ weights - leverage * quality) / (1 - leverage)
        return (
            np.rint(scores.clip(*_SCORE_RANGE) / _SCORE_STEP).astype(np.int64),
            quality,
        )

    binned_scores = map_chunks(
        labelled, bin_leave_one_out_scores, "step long, quality double"
    )
    bin_stats = binned_scores.groupBy("step").agg(avg("quality"), count("*")).collect()
    points = [
        (bin_idx * _SCORE_STEP, positive_rate, n)
        for bin_idx, positive_rate, n in sorted(bin_stats)
    ] or [(0.0, 0.5, 1)]
    return QualityModel(features, weights, *fit_isotonic(points))


def fit_isotonic(
    points: Sequence[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) on (x, y, weight) points sorted by x and return each pool's mean x and y."""
    pools = []
    for x, y, weight in points:
        while pools and pools[-1][1] >= y:
            prev_x, prev_y, prev_weight = pools.pop()
            prev_fraction = prev_weight / (weight := weight + prev_weight)
            x = x + prev_fraction * (prev_x - x)
            y = y + prev_fraction * (prev_y - y)
        pools.append((x, y, weight))
    xs, ys, _ = np.array(pools).T
    return xs, ys


def _mean_and_std(statistics: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    stat_cols = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    moments = (
        array(*(coalesce(agg_fn(col), lit(0.0)) for col in stat_cols))
        for agg_fn in (avg, stddev_pop)
    )
    # Round to suppress floating-point differences caused by the order in which partitions are summed.
    mean, std = np.round(list(statistics.agg(*moments).first()), 8)
    return mean, np.where(std > 0, std, 1.0)


def _compute_chunk_statistics(chunk: pa.RecordBatch) -> Columns:
    texts, n_texts = chunk["text"], chunk.num_rows
    words = EncodedTexts.of(texts)
    lines = EncodedTexts.lines_of(texts)
    n_words = np.maximum(words.counts, 1)
    word_lengths = words.lengths()
    term_doc_idx, _, term_counts = words.frequencies()
    n_distinct = np.bincount(term_doc_idx, minlength=n_texts)

    doc_idx = parent_indices(words.counts)
    is_same_doc = doc_idx[1:] == doc_idx[:-1]
    doc_idx = doc_idx[1:][is_same_doc]
    left_codes = words.codes[:-1][is_same_doc]
    right_codes = words.codes[1:][is_same_doc]
    vocab_size = max(len(words.vocabulary), 1)
    bigram_keys, bigram_counts = value_counts(
        (doc_idx * vocab_size + left_codes) * vocab_size + right_codes
    )

    fractions = [
        words.total(word_lengths <= 3) / n_words,
        n_distinct / n_words,
        list_maxima(term_counts, sizes_to_offsets(n_distinct)) / n_words,
        np.bincount(doc_idx[left_codes == right_codes], minlength=n_texts) / n_words,
        np.bincount(bigram_keys // vocab_size**2, bigram_counts - 1, n_texts) / n_words,
        lines.n_repeats() / np.maximum(lines.counts, 1),
        *_byte_class_fractions(texts),
    ]
    # The square root transform spreads out fractions near zero, where small differences matter.
    statistics = np.column_stack(
        [
            np.log1p(words.counts),
            np.log1p(words.total(word_lengths) / n_words),
            *np.sqrt(fractions),
        ]
    )
    return chunk["doc_id"], to_list_array(
        statistics.ravel(), np.arange(n_texts + 1) * len(STATISTICS)
    )


def _byte_class_fractions(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = to_byte_buffer(texts)
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, members in enumerate(_BYTE_CLASSES.values(), 1):
        byte_to_class[list(members)] = class_id
    class_ids = byte_to_class.take(data)
    n_bytes = np.maximum(np.diff(offsets), 1)
    positions_by_class = (
        np.flatnonzero(class_ids == class_id)
        for class_id in range(1, len(_BYTE_CLASSES) + 1)
    )
    return [
        np.diff(np.searchsorted(positions, offsets)) / n_bytes
        for positions in positions_by_class
    ]
