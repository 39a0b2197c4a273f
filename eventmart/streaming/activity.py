"""Streaming clickstream aggregates: activity spans, sessions and hourly event counts.

Rows may arrive out of order. Missing-value tokens must already be null, as they are in a CSV stream.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, pmod

from eventmart.functions.nulls import all_not_null
from eventmart.functions.text import normalize_text
from eventmart.functions.times import MILLISECOND, epoch_ms_to_timestamp
from eventmart.operators import merge
from eventmart.operators.sessions import DEFAULT_SESSION_GAP, merge_sessions, sessionize
from eventmart.plans import prepare
from eventmart.sources.scratch import materialize
from eventmart.sources.warehouse import Transaction
from eventmart.streaming.runner import StreamJob
from eventmart.streaming.summary import IncrementalAggregate
from eventmart.tables import Table

_TIMESTAMP_TYPE = "timestamp_ntz"


def _merge_user_spans(spans: DataFrame) -> DataFrame:
    return spans.groupBy("user_id").agg(
        F.min("created_at").alias("created_at"),
        F.max("updated_at").alias("updated_at"),
        F.sum("events").alias("events"),
    )


def _merge_user_sessions(sessions: DataFrame) -> DataFrame:
    return merge_sessions(sessions, "user_id", DEFAULT_SESSION_GAP)


USER_SPANS = IncrementalAggregate(
    Table(
        "live.user_spans",
        {
            "user_id": "bigint",
            "created_at": _TIMESTAMP_TYPE,
            "updated_at": _TIMESTAMP_TYPE,
            "events": "bigint",
        },
    ),
    "user_id",
    _merge_user_spans,
)
SESSIONS = IncrementalAggregate(
    Table(
        "live.sessions",
        {
            "user_id": "bigint",
            "started_at": _TIMESTAMP_TYPE,
            "ended_at": _TIMESTAMP_TYPE,
            "events": "bigint",
        },
    ),
    "user_id",
    _merge_user_sessions,
)
HOURLY_TYPE_COUNTS = Table(
    "live.hourly_type_counts",
    {"hour_start": _TIMESTAMP_TYPE, "event_type": "string", "cnt": "bigint"},
)


def track_user_spans(job: StreamJob, clicks: DataFrame) -> None:
    """Maintain each visitor's first and last timestamps and event count in ``live.user_spans``."""
    USER_SPANS.maintain(job, _select_user_timestamps(clicks), prepare.activity_spans)


def track_sessions(job: StreamJob, clicks: DataFrame) -> None:
    """Keep all sessions in ``live.sessions``. A late row extends a stored session or joins two."""

    def sessionize_batch(batch_df: DataFrame) -> DataFrame:
        return sessionize(
            batch_df, "user_id", "event_ts", DEFAULT_SESSION_GAP, {"events": count("*")}
        )

    valid_clicks = clicks.filter(all_not_null(["visitorid", "timestamp"]))
    SESSIONS.maintain(job, _select_user_timestamps(valid_clicks), sessionize_batch)


def count_types_by_hour(job: StreamJob, clicks: DataFrame) -> None:
    """Maintain counts of valid events by hour and type in ``live.hourly_type_counts``.

    Cardinality is low, so Spark keeps the counts in the state store without a watermark and emits
    only those updated by each micro-batch.
    """
    keys = ["hour_start", "event_type"]
    millis = col("timestamp")
    hour_start = epoch_ms_to_timestamp(
        millis - pmod(millis, timedelta(hours=1) // MILLISECOND)
    )
    counts = (
        clicks.filter(all_not_null(["visitorid", "timestamp", "event"]))
        .groupBy(
            hour_start.alias("hour_start"),
            normalize_text(col("event")).alias("event_type"),
        )
        .agg(count("*").alias("cnt"))
    )

    def upsert_counts(txn: Transaction, updates_df: DataFrame, _batch_id: int) -> None:
        merged_df = merge.upsert(
            txn.read(HOURLY_TYPE_COUNTS), materialize(updates_df), keys
        )
        txn.replace(HOURLY_TYPE_COUNTS, merged_df)

    job.run(counts, HOURLY_TYPE_COUNTS, upsert_counts, output_mode="update")


def _select_user_timestamps(clicks: DataFrame) -> DataFrame:
    return prepare.project_events(clicks).select("user_id", "event_ts")
