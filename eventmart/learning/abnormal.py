"""Unsupervised anomaly detection for crawlers and shared ids.

Normal behaviour is modelled as a multivariate Gaussian over log-transformed activity rates. The
model is refitted without outliers, so that anomalous visitors cannot mask themselves by inflating
the covariance. Features are rates rather than totals because loyal customers also have many events.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    covar_pop,
    floor,
    greatest,
    lit,
    log1p,
    pmod,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from eventmart.learning.stored import JsonSerializable

FEATURES = ("peak_per_minute", "hours_per_day", "items_per_day")

# Distances are in standard deviations.
ANOMALY_DISTANCE_THRESHOLD = 6.0
_INLIER_DISTANCE_THRESHOLD = 5.0
_NUM_REFITS = 2
# Added to every variance, so that a near-constant feature cannot dominate the distance.
_MIN_VARIANCE = 0.01
# Smooth each average with this many one-hour days, so one long day is not flagged as a shared id.
_SMOOTHING_DAYS = 3


@dataclass(frozen=True)
class AnomalyModel(JsonSerializable):
    """The mean and covariance of the log-transformed ``FEATURES`` among normal visitors."""

    mean: list[float]
    covariance: list[list[float]]

    def excess(self, feature: str) -> Column:
        """Return the z-score of a log-transformed feature."""
        idx = FEATURES.index(feature)
        return (log1p(feature) - self.mean[idx]) / self.covariance[idx][idx] ** 0.5

    def distance(self) -> Column:
        """Return a visitor's Mahalanobis distance from the mean."""
        whitening = np.linalg.inv(np.linalg.cholesky(self.covariance)).tolist()
        centred = [
            log1p(name) - mean for name, mean in zip(FEATURES, self.mean, strict=True)
        ]
        whitened = (sum(map(Column.__mul__, centred, weights)) for weights in whitening)
        return sqrt(sum(component**2 for component in whitened))


def compute_visitor_rates(clicks: DataFrame) -> DataFrame:
    """Compute each visitor's event count, peak events per minute, and hours and items per active day.

    Rates use only events with a timestamp, and are null for visitors who have none.
    """
    valid_clicks = clicks.filter(col("visitorid").isNotNull())
    minute = floor(col("timestamp") / 60_000)
    minute_counts = valid_clicks.groupBy("visitorid", minute.alias("minute")).count()
    hour = floor(col("minute") / 60)
    hour_bit = F.pow(lit(2), pmod(hour, lit(24))).cast("int")
    num_days = count("day")
    activity = (
        minute_counts.groupBy("visitorid", floor(hour / 24).alias("day"))
        .agg(
            F.sum("count").alias("events"),
            F.max(when(col("minute").isNotNull(), col("count"))).alias("peak"),
            bit_count(bit_or(hour_bit)).alias("hours"),
        )
        .groupBy("visitorid")
        .agg(
            F.sum("events").alias("events"),
            num_days.alias("active_days"),
            F.max("peak").alias("peak_per_minute"),
            ((F.sum("hours") + _SMOOTHING_DAYS) / (num_days + _SMOOTHING_DAYS)).alias(
                "hours_per_day"
            ),
        )
    )
    item_with_ts = when(col("timestamp").isNotNull(), col("itemid"))
    item_counts = valid_clicks.groupBy("visitorid").agg(
        count_distinct(item_with_ts).alias("items")
    )
    items_per_day = try_divide("items", "active_days")
    return (
        activity.join(item_counts, "visitorid")
        .withColumn("items_per_day", items_per_day)
        .drop("items")
    )


def train(visitors: DataFrame) -> AnomalyModel:
    """Fit a model of normal behaviour to the output of :func:`compute_visitor_rates`."""
    model = _fit_gaussian(visitors)
    for _ in range(_NUM_REFITS):
        model = _fit_gaussian(
            visitors.filter(model.distance() <= _INLIER_DISTANCE_THRESHOLD)
        )
    return model


def score(
    visitors: DataFrame,
    model: AnomalyModel,
    threshold: float = ANOMALY_DISTANCE_THRESHOLD,
) -> DataFrame:
    """Add each visitor's Mahalanobis distance as ``score`` and a label as ``verdict``.

    Above the threshold, the larger positive z-score sets the label: ``crawler`` for peak events per
    minute and ``shared_id`` for hours per day. Visitors without rates are ``unknown``, and all
    others are ``ordinary``.
    """
    peak_z = model.excess("peak_per_minute")
    hours_z = model.excess("hours_per_day")
    verdict = (
        when(col("score").isNull(), "unknown")
        .when(
            (col("score") <= threshold) | (greatest(peak_z, hours_z) <= 0), "ordinary"
        )
        .when(peak_z >= hours_z, "crawler")
        .otherwise("shared_id")
    )
    return visitors.withColumn("score", model.distance()).withColumn("verdict", verdict)


def _fit_gaussian(visitors: DataFrame) -> AnomalyModel:
    log_features = [log1p(name) for name in FEATURES]
    mean, covariance = visitors.agg(
        array(*(zeroifnull(avg(x)) for x in log_features)),
        array(
            *(
                array(*(zeroifnull(covar_pop(x, y)) for y in log_features))
                for x in log_features
            )
        ),
    ).first()
    regularized = np.array(covariance) + _MIN_VARIANCE * np.eye(len(FEATURES))
    return AnomalyModel(mean, regularized.tolist())
