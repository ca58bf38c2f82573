"""Segment products by price behaviour using k-means clustering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, array_position, avg, col, count, lit

from pricetide.analytics.series import MIN_HISTORY, first_price, last_price
from pricetide.operators.filters import filter_valid_prices
from pricetide.operators.signals import build_price_series, add_previous_price
from pricetide.scaling.checkpoints import pin, checkpoint_with_metrics
from pricetide.schemas import DOUBLE, INT, LONG, columns
from pricetide.sources.tables import TableSpec, Store
from pricetide.sources.writes import full_refresh

N_SEGMENTS = 5
FEATURE_COLUMNS = ["change_share", "swing", "drift"]

SEGMENT_CENTROIDS = TableSpec(
    "segment_centres",
    columns(segment=INT, **dict.fromkeys(FEATURE_COLUMNS, DOUBLE), n_products=LONG),
)

_POINTS_PER_TASK = 100_000
_CENTROID_DIGITS = 12


def price_behaviour_segments(
    store: Store, observations: DataFrame, n_segments: int = N_SEGMENTS
) -> DataFrame:
    """Return each product's price features and `segment`, and write the segment centroids and sizes to `store`."""
    features = pin(compute_price_features(observations))
    segmented = features.withColumn("segment", nearest(fit(features, n_segments)))
    centroids = segmented.groupBy("segment").agg(
        *(avg(name).alias(name) for name in FEATURE_COLUMNS),
        count("*").alias("n_products"),
    )
    full_refresh(store.ensure_table(SEGMENT_CENTROIDS), centroids)
    return segmented


def compute_price_features(
    observations: DataFrame, min_rows: int = MIN_HISTORY
) -> DataFrame:
    """Compute each product's price change frequency, plus its price range and net change relative to its maximum price."""
    lagged_prices = add_previous_price(
        build_price_series(filter_valid_prices(observations))
    ).rows
    max_price = F.max("lprice")
    features = lagged_prices.groupBy("product_id").agg(
        count("*").alias("n_rows"),
        avg((col("lprice") != col("prev_lprice")).cast("int")).alias("change_share"),
        ((max_price - F.min("lprice")) / max_price).alias("swing"),
        ((last_price() - first_price()) / max_price).alias("drift"),
    )
    return features.where(col("n_rows") >= min_rows).drop("n_rows")


def fit(features: DataFrame, n_segments: int) -> list[tuple[float, ...]]:
    """Fit k-means and return the sorted centroids; fewer than `n_segments` only if there are fewer distinct points."""
    points, n_points = checkpoint_with_metrics(
        features.groupBy(*FEATURE_COLUMNS).count(), count("*")
    )
    if n_points <= n_segments:
        return sorted(map(tuple, points.select(*FEATURE_COLUMNS).collect()))
    # K-means initialization samples per partition, so partition and sort deterministically for reproducible results.
    points = points.repartition(
        2 + n_points // _POINTS_PER_TASK, *FEATURE_COLUMNS
    ).sortWithinPartitions(*FEATURE_COLUMNS)
    weighted_points = pin(points).select(
        array_to_vector(array(*FEATURE_COLUMNS)).alias("features"), "count"
    )
    model = KMeans(
        k=n_segments,
        weightCol="count",
        initSteps=n_segments,
        maxIter=100,
        tol=1e-4,
        seed=1,
    ).fit(weighted_points)
    return sorted(
        tuple(centroid.round(_CENTROID_DIGITS).tolist())
        for centroid in model.clusterCenters()
    )


def nearest(centroids: Sequence[Sequence[float]]) -> Column:
    """Return the index of the centroid nearest to a product's feature vector."""
    if not centroids:
        return lit(None).cast("int")
    distances = array(
        *(
            sum(
                (col(name) - value) ** 2
                for name, value in zip(FEATURE_COLUMNS, centroid)
            )
            for centroid in centroids
        )
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")
