"""Behavioural user segmentation by k-means clustering of activity counts."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, array_position, col, count, log1p

from eventmart.analytics.activity import aggregate_user_days
from eventmart.learning.stored import JsonSerializable
from eventmart.sources import scratch

FEATURES = ("events", "active_days", "purchases")


@dataclass(frozen=True)
class SegmentationModel(JsonSerializable):
    """Cluster centres over log1p-transformed ``FEATURES``, ordered from least to most active."""

    centres: list[list[float]]

    def assign(self, users: DataFrame) -> DataFrame:
        """Add the nearest ``segment`` to :func:`build_user_features` rows, including new users."""
        distances = array(*map(_squared_distance, self.centres)).cast("array<double>")
        nearest = array_position(distances, array_min(distances)) - 1
        return users.withColumn("segment", nearest.cast("int"))


def build_user_features(facts: DataFrame) -> DataFrame:
    """Count events, active days and purchases per user."""
    return (
        aggregate_user_days(facts)
        .groupBy("user_id")
        .agg(
            F.sum("events").alias("events"),
            count("*").alias("active_days"),
            F.sum("purchases").alias("purchases"),
        )
    )


def train(
    users: DataFrame, num_segments: int = 5, num_runs: int = 2
) -> SegmentationModel:
    """Cluster :func:`build_user_features` rows; too few distinct points give fewer segments.

    Many users have identical features, so k-means runs on the distinct points, weighted by user
    count. That makes it cheap to try several seeds and keep the model with the lowest cost.
    """
    with scratch.scope():
        point_counts = users.groupBy(
            array(*map(log1p, FEATURES)).alias("point")
        ).count()
        points, metrics = scratch.materialize_with_metrics(
            point_counts.orderBy("point"), size=count("*")
        )
        if metrics["size"] <= num_segments:
            return SegmentationModel(
                sorted(row.point for row in points.take(num_segments))
            )
        points = points.withColumn("features", array_to_vector(col("point")))
        # Each initialisation step adds candidate centres, so k steps find enough despite outliers.
        k_means = KMeans(
            k=num_segments, initSteps=num_segments, weightCol="count", maxIter=100
        )
        models = [k_means.setSeed(seed).fit(points) for seed in range(num_runs)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return SegmentationModel(
        sorted(centre.tolist() for centre in best_model.clusterCenters())
    )


def _squared_distance(centre: list[float]) -> Column:
    return sum(
        (log1p(name) - coordinate) ** 2
        for name, coordinate in zip(FEATURES, centre, strict=True)
    )
