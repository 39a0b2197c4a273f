"""Named queries that train a model on a dataset, save it and apply it.

``models`` is the folder of saved models. A model that already exists there is applied without
retraining. If no folder is given, models are written to scratch space and last only as long as the
application.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventmart.functions.text import normalize_text
from eventmart.functions.times import to_epoch_ms
from eventmart.learning import abnormal, recommendations, returns, segments
from eventmart.learning.stored import JsonSerializable
from eventmart.quality import reports
from eventmart.sources import files, scratch
from eventmart.sources.dataset import read_source_table, read_table
from eventmart.sources.warehouse import Warehouse


def segment_users(
    spark: SparkSession, sf_dir: str, models: str | None = None
) -> DataFrame:
    """Assign every user in the fact table to one of five segments, with their activity counts."""
    features = scratch.materialize(
        segments.build_user_features(read_table(spark, sf_dir, "fact_events"))
    )
    model = _ModelStore(spark, models).get(
        "segments", segments.SegmentationModel, lambda: segments.train(features)
    )
    return model.assign(features)


def predict_user_return(
    spark: SparkSession,
    sf_dir: str,
    cutoff: datetime = datetime(2023, 12, 27),
    models: str | None = None,
) -> DataFrame:
    """Predict two-week return probability for users active before ``cutoff``, with true labels."""
    examples = scratch.materialize(
        returns.build_examples(read_table(spark, sf_dir, "fact_events"), cutoff)
    )
    store = _ModelStore(spark, models)
    scored = store.get(
        "returns", returns.ReturnModel, lambda: returns.train(examples)
    ).predict(examples)
    store.get(
        "returns_quality", returns.EvaluationMetrics, lambda: returns.evaluate(scored)
    )
    return scored.select("user_id", "returned", "held_out", "score")


def recommend_items(
    spark: SparkSession,
    sf_dir: str,
    cutoff: datetime = datetime(2024, 1, 18),
    models: str | None = None,
) -> DataFrame:
    """Recommend ten unseen items per visitor, training before ``cutoff`` and evaluating after."""
    clicks = read_table(spark, sf_dir, "clickstream")
    is_train = col("timestamp") < to_epoch_ms(cutoff)
    history = recommendations.build_visitor_histories(clicks.filter(is_train))
    store = _ModelStore(spark, models)
    warehouse = Warehouse(spark, f"{store.folder}/recommendations")
    if not warehouse.snapshot().version:
        recommendations.train(warehouse, clicks.filter(is_train), history)

    model = warehouse.snapshot()
    popular = recommendations.recommend_popular(model, history)
    recs = recommendations.recommend(model, history, popular)
    store.get(
        "recommendations_quality",
        recommendations.HitRates,
        lambda: recommendations.evaluate(
            model, history, recs, popular, clicks.filter(~is_train)
        ),
    )
    return recs.select("visitorid", "place", "itemid")


def score_abnormal_visitors(
    spark: SparkSession, sf_dir: str, models: str | None = None
) -> DataFrame:
    """Return every visitor's activity rates, anomaly score and verdict."""
    visitors = scratch.materialize(
        abnormal.compute_visitor_rates(read_table(spark, sf_dir, "clickstream"))
    )
    model = _ModelStore(spark, models).get(
        "ordinary_behaviour", abnormal.AnomalyModel, lambda: abnormal.train(visitors)
    )
    return abnormal.score(visitors, model)


def event_types_by_verdict(
    spark: SparkSession, sf_dir: str, models: str | None = None
) -> DataFrame:
    """Report event type counts separately for crawlers, shared ids and ordinary visitors."""
    scored = score_abnormal_visitors(spark, sf_dir, models)
    events = read_source_table(spark, sf_dir, "clickstream").select(
        col("visitorid").alias("user_id"),
        normalize_text(col("event")).alias("event_type"),
    )
    return reports.type_counts_by_verdict(
        events, scored.withColumnRenamed("visitorid", "user_id")
    )


class _ModelStore:
    """A folder of saved models and their training-time evaluation metrics."""

    def __init__(self, spark: SparkSession, folder: str | None):
        self._spark = spark
        self.folder = folder or scratch.create_scoped_folder(spark, "models")

    def get[Stored: JsonSerializable](
        self, name: str, kind: type[Stored], factory: Callable[[], Stored]
    ) -> Stored:
        """Load the artifact saved under ``name``, creating and saving it first if it is missing."""
        path = f"{self.folder}/{name}.json"
        if not files.exists(self._spark, path):
            factory().save(self._spark, path)
        return kind.load(self._spark, path)
