"""Sessionization of events by inactivity gap."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from eventmart.functions.times import time_bucket_index

DEFAULT_SESSION_GAP = timedelta(minutes=30)


def sessionize(
    df: DataFrame, key: str, time_col: str, gap: timedelta, aggs: Mapping[str, Column]
) -> DataFrame:
    """Return one row per session, with ``session_no``, ``started_at``, ``ended_at`` and ``aggs``.

    A session ends after more than ``gap`` of inactivity. ``aggs`` must be additive aggregates.
    Events in a time bucket of that length always share a session, so they are pre-aggregated before
    the shuffle. This reduces even a hot key to one row per bucket, regardless of its event count.
    """
    fragments_df = df.groupBy(
        key, time_bucket_index(col(time_col), gap).alias("_period")
    ).agg(
        F.min(time_col).alias("started_at"),
        F.max(time_col).alias("ended_at"),
        *(agg.alias(name) for name, agg in aggs.items()),
    )
    return merge_sessions(fragments_df.drop("_period"), key, gap)


def merge_sessions(fragments_df: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Merge a key's fragments that overlap or are at most ``gap`` apart into numbered sessions.

    Columns other than the key, ``started_at`` and ``ended_at`` are summed.
    """
    sum_cols = [
        name
        for name in fragments_df.columns
        if name not in (key, "started_at", "ended_at")
    ]
    window = Window.partitionBy(key).orderBy("started_at")
    latest_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_flag = when(col("started_at") - latest_end <= lit(gap), 0).otherwise(1)
    return (
        fragments_df.withColumn("_opens", new_session_flag)
        .withColumn("session_no", F.sum("_opens").over(window))
        .groupBy(key, "session_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
    )
