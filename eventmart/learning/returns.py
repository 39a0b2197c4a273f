"""Logistic regression model that predicts from past activity whether a user will return."""

import logging
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, exp, lit, log1p

from eventmart.analytics.activity import aggregate_user_days
from eventmart.functions.times import MICROSECOND, micros_between, timestamp_literal
from eventmart.learning.stored import JsonSerializable

log = logging.getLogger(__name__)

HORIZON = timedelta(days=14)
FEATURES = (
    "idle_days",
    "known_days",
    "events",
    "active_days",
    "recent_days",
    "purchases",
)

# One in this many users is held out of training, to evaluate the model on unseen users.
_HOLDOUT_MODULUS = 5


@dataclass(frozen=True)
class ReturnModel(JsonSerializable):
    """Linear model for the log odds of a user returning, over log1p-transformed ``FEATURES``."""

    weights: dict[str, float]
    intercept: float

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add the return probability as ``score`` to the output of :func:`build_examples`."""
        terms = (log1p(name) * weight for name, weight in self.weights.items())
        return examples.withColumn(
            "score", 1 / (1 + exp(-sum(terms, lit(self.intercept))))
        )


@dataclass(frozen=True)
class EvaluationMetrics(JsonSerializable):
    """Model metrics on the holdout set. A metric is None if it is undefined for that set."""

    users: int
    return_rate: float | None
    mean_score: float | None
    area_under_roc: float | None


def build_examples(
    facts: DataFrame, cutoff: datetime, horizon: timedelta = HORIZON
) -> DataFrame:
    """Build point-in-time features and a ``returned`` label for users active before ``cutoff``."""
    event_ts = col("event_ts")
    cutoff_ts = timestamp_literal(cutoff)

    def age_in_days(timestamp: Column) -> Column:
        return micros_between(timestamp, cutoff_ts) / (timedelta(days=1) // MICROSECOND)

    features = (
        aggregate_user_days(facts.filter(event_ts < cutoff_ts))
        .groupBy("user_id")
        .agg(
            age_in_days(F.max("last_ts")).alias("idle_days"),
            age_in_days(F.min("first_ts")).alias("known_days"),
            F.sum("events").alias("events"),
            count("*").alias("active_days"),
            count_if(col("last_ts") >= timestamp_literal(cutoff - horizon)).alias(
                "recent_days"
            ),
            F.sum("purchases").alias("purchases"),
        )
    )
    returning_users = (
        facts.filter(
            (event_ts >= cutoff_ts) & (event_ts < timestamp_literal(cutoff + horizon))
        )
        .select("user_id", lit(True).alias("returned"))
        .distinct()
    )
    return (
        features.join(returning_users, "user_id", "left")
        .fillna({"returned": False})
        .withColumn("held_out", col("user_id") % _HOLDOUT_MODULUS == 0)
    )


def train(examples: DataFrame) -> ReturnModel:
    """Fit on the training split of :func:`build_examples`. If it is empty, all scores are 0.5."""
    features = array_to_vector(array(*map(log1p, FEATURES)))
    train_df = examples.filter(~col("held_out")).select(
        features.alias("features"), _label_column()
    )
    if train_df.isEmpty():
        log.warning("the return model has no users to learn from")
        return ReturnModel({}, 0.0)
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(train_df)
    # Round so that reruns are reproducible: the last digits depend on task completion order.
    *weights, intercept = np.round(
        [*model.coefficients.toArray(), model.intercept], 8
    ).tolist()
    return ReturnModel(dict(zip(FEATURES, weights, strict=True)), intercept)


def evaluate(predictions: DataFrame) -> EvaluationMetrics:
    """Compute and log ranking and calibration metrics on the holdout set."""
    holdout_df = predictions.filter("held_out").select("score", _label_column())
    num_users, return_rate, mean_score = holdout_df.agg(
        count("*"), avg("label"), avg("score")
    ).first()
    has_both_classes = num_users and 0 < return_rate < 1
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    auc = evaluator.evaluate(holdout_df) if has_both_classes else None
    metrics = EvaluationMetrics(num_users, return_rate, mean_score, auc)
    log.info("held-out quality of the return model: %s", asdict(metrics))
    return metrics


def _label_column() -> Column:
    return col("returned").cast("double").alias("label")
