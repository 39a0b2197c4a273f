"""Streaming data quality monitors for incoming deliveries. Quality issues never fail a stream.

Each row identifies its delivery by ``batch_no``. Rows may arrive out of order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from eventmart.functions.nulls import all_not_null
from eventmart.operators.merge import prune_to_batch
from eventmart.streaming.runner import StreamJob
from eventmart.streaming.summary import IncrementalAggregate
from eventmart.tables import EVENT_COLUMNS, Table

_NULL_COUNTERS = {f"null_{name}": name for name in EVENT_COLUMNS}
_COUNTERS = ("rows_seen", *_NULL_COUNTERS, "valid_rows", "orphan_events")


def _sum_counters(counters: DataFrame) -> DataFrame:
    return counters.groupBy("batch_no").agg(
        *(F.sum(name).alias(name) for name in _COUNTERS)
    )


def _merge_arrivals(sightings: DataFrame) -> DataFrame:
    status = (
        when(col("event_rows") == 0, "no_events")
        .when(col("user_batch").isNull(), "orphan")
        .when(col("user_batch") <= col("first_event_batch"), "on_time")
        .otherwise("late")
    )
    return (
        sightings.groupBy("user_id")
        .agg(
            F.sum("event_rows").alias("event_rows"),
            F.min("first_event_batch").alias("first_event_batch"),
            F.min("user_batch").alias("user_batch"),
        )
        .withColumn("status", status)
    )


DELIVERY_COUNTERS = IncrementalAggregate(
    Table(
        "live.delivery_counters",
        {"batch_no": "int"} | dict.fromkeys(_COUNTERS, "bigint"),
    ),
    "batch_no",
    _sum_counters,
)
USER_ARRIVALS = IncrementalAggregate(
    Table(
        "live.user_arrivals",
        {
            "user_id": "bigint",
            "event_rows": "bigint",
            "first_event_batch": "int",
            "user_batch": "int",
            "status": "string",
        },
    ),
    "user_id",
    _merge_arrivals,
)


def track_quality_metrics(
    job: StreamJob, events: DataFrame, known_users: DataFrame
) -> None:
    """Maintain row, null and orphan event counts per delivery in ``live.delivery_counters``."""

    def compute_counters(batch_df: DataFrame) -> DataFrame:
        known_df = _filter_known_users(batch_df, known_users).withColumn(
            "known", lit(True)
        )
        # Pre-aggregate to one row per user and delivery so that hot keys do not skew the join.
        user_counts = batch_df.groupBy("batch_no", "user_id").agg(
            count("*").alias("rows_seen"),
            *(
                count_if(isnull(column)).alias(name)
                for name, column in _NULL_COUNTERS.items()
            ),
            count_if(all_not_null(EVENT_COLUMNS)).alias("valid_rows"),
        )
        orphan_count = when(col("known"), 0).otherwise(col("valid_rows"))
        joined_df = user_counts.join(known_df, "user_id", "left").withColumn(
            "orphan_events", orphan_count
        )
        return _sum_counters(joined_df)

    DELIVERY_COUNTERS.maintain(
        job, events.select("batch_no", *EVENT_COLUMNS), compute_counters
    )


def track_user_arrivals(
    job: StreamJob, events: DataFrame, users: DataFrame, known_users: DataFrame
) -> None:
    """Track in ``live.user_arrivals`` when each new user arrived relative to their first event.

    ``status`` is ``on_time``, ``late``, ``orphan`` (no user record yet) or ``no_events``. The streams
    are unioned and aggregated per user because a stream-stream join would need unbounded state.
    """
    event_arrivals = events.select(
        "user_id",
        lit(1).alias("event_rows"),
        col("batch_no").alias("first_event_batch"),
    )
    user_arrivals = users.select(
        "user_id", lit(0).alias("event_rows"), col("batch_no").alias("user_batch")
    )
    arrivals = event_arrivals.unionByName(user_arrivals, allowMissingColumns=True)

    def aggregate_arrivals(batch_df: DataFrame) -> DataFrame:
        return _merge_arrivals(batch_df).join(
            _filter_known_users(batch_df, known_users), "user_id", "left_anti"
        )

    USER_ARRIVALS.maintain(
        job, arrivals.filter(col("user_id").isNotNull()), aggregate_arrivals
    )


def _filter_known_users(batch_df: DataFrame, known_users: DataFrame) -> DataFrame:
    return prune_to_batch(known_users.select("user_id"), batch_df, "user_id")
