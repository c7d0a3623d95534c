"""Visitor segmentation by view, add-to-cart and purchase activity: k-means on log counts."""

import json

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count_distinct,
    log1p,
)

from shoptrail.functions.actions import COUNT_COLUMNS, action_count_aggs
from shoptrail.sources import files
from shoptrail.sources.workspace import Materialized

NUM_SEGMENTS = 5
FEATURE_COLUMNS = (*COUNT_COLUMNS, "product_count")


def build_segment_features(clicks: DataFrame) -> DataFrame:
    """Compute each visitor's action counts and distinct product count."""
    return (
        clicks.filter(col("visitor").isNotNull())
        .groupBy("visitor")
        .agg(*action_count_aggs(), count_distinct("product").alias("product_count"))
    )


def _log_feature_array() -> Column:
    return array(*map(log1p, FEATURE_COLUMNS))


def _fit_centroids(
    points: Materialized, num_segments: int, seed: int
) -> list[list[float]]:
    if points.rows <= num_segments:
        return sorted(row.point for row in points.frame.take(num_segments))
    kmeans = KMeans(k=num_segments, weightCol="count", maxIter=50, tol=1e-3, seed=seed)
    model = kmeans.fit(points.frame.withColumn("features", array_to_vector("point")))
    return sorted(centroid.tolist() for centroid in model.clusterCenters())


def train(
    features: DataFrame,
    model_path: str,
    num_segments: int = NUM_SEGMENTS,
    seed: int = 1,
) -> None:
    """Fit the segment centroids and save them to a new JSON file, from fewest to most purchases.

    Many visitors have identical features. Fitting on the distinct points, weighted by visitor
    count, gives the same centroids from a fraction of the rows.
    """
    weighted_points = (
        features.groupBy(*FEATURE_COLUMNS)
        .count()
        .select(_log_feature_array().alias("point"), "count")
    )
    with Materialized(weighted_points) as points:
        centroids = _fit_centroids(points, num_segments, seed)
    files.write_text(features.sparkSession, model_path, json.dumps(centroids))


def assign_segments(features: DataFrame, model_path: str) -> DataFrame:
    """Add the ``segment`` of the nearest saved centroid, for both known and new visitors."""

    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (log1p(name) - coord) ** 2 for name, coord in zip(FEATURE_COLUMNS, centroid)
        )

    centroids = json.loads(files.read_text(features.sparkSession, model_path))
    distances = array(*map(squared_distance, centroids)).cast("array<double>")
    nearest_index = array_position(distances, array_min(distances)) - 1
    return features.withColumn("segment", nearest_index.cast("int"))
