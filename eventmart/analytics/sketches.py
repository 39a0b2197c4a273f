"""Approximate aggregations backed by fixed-size data sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    collect_list,
    count,
    grouping,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    kll_sketch_merge_bigint,
    lit,
    pmod,
    size,
    spark_partition_id,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
)

from eventmart.analytics.journeys import with_previous_value
from eventmart.functions.times import to_event_date, micros_between
from eventmart.sources.warehouse import DATE_COL, Warehouse
from eventmart.tables import FACT_EVENTS, Table

DAILY_USER_SKETCHES = Table(
    "mart.daily_user_sketches",
    {DATE_COL: "date", "events": "bigint", "users": "binary"},
)

_JOB_NAME = "daily_users"

# A theta sketch with 2^14 entries (128 kB) has a standard error of 0.8%. Unlike an HLL sketch, its
# estimate does not depend on row order.
_THETA_LG_NOM_ENTRIES = 14
# A KLL sketch of this size has a rank error under 0.15 percentage points at 99% confidence.
_KLL_K = 2048
# The count error of a frequent-items sketch is at most this factor times (rows / counters).
_FREQUENT_ITEMS_ERROR_FACTOR = 3.5
# Sketches are merged in two stages so that no single task receives one from every other task.
_NUM_MERGE_GROUPS = 64


def update_daily_user_sketches(warehouse: Warehouse) -> None:
    """Incrementally update the daily active-user sketches with facts loaded since the last run."""
    with warehouse.publishing() as txn:
        processed = txn.seen_by(_JOB_NAME, FACT_EVENTS)
        if processed is None:
            txn.clear(DAILY_USER_SKETCHES)
        new_sketches = (
            txn.read(FACT_EVENTS, skip=processed or ())
            .groupBy(to_event_date("event_ts").alias(DATE_COL), _merge_group())
            .agg(
                count("*").alias("events"),
                theta_sketch_agg("user_id", _THETA_LG_NOM_ENTRIES).alias("users"),
            )
        )
        sketches = txn.read(DAILY_USER_SKETCHES).unionByName(
            new_sketches, allowMissingColumns=True
        )
        txn.replace(
            DAILY_USER_SKETCHES,
            sketches.groupBy(DATE_COL).agg(*_sketch_merge_aggregates()),
        )
        txn.mark_seen(_JOB_NAME, FACT_EVENTS)


def estimate_active_users(warehouse: Warehouse) -> DataFrame:
    """Roll up stored sketches to event counts and estimated users per ``day``, ``month``, ``all``."""
    by_day = grouping(DATE_COL) == 0
    by_month = grouping("month") == 0
    grain = when(by_day, "day").when(by_month, "month").otherwise("all")
    return (
        warehouse.read(DAILY_USER_SKETCHES)
        .withColumns({"month": trunc(DATE_COL, "month"), "first_day": col(DATE_COL)})
        .rollup("month", DATE_COL)
        .agg(
            grain.alias("grain"),
            F.min("first_day").alias("first_day"),
            *_sketch_merge_aggregates()
        )
        .select(
            "grain",
            when(col("grain") == "month", col("month"))
            .otherwise(col("first_day"))
            .alias("period_start"),
            "events",
            theta_sketch_estimate("users").alias("approx_users"),
        )
    )


def gap_quantiles(
    facts: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of the microseconds since a user's previous event, per event type."""
    gap = micros_between(col("previous"), col("event_ts"))
    quantiles = (
        struct(
            lit(percent).alias("pct"),
            "gaps",
            kll_sketch_get_quantile_bigint("sketch", lit(percent / 100)).alias(
                "gap_us"
            ),
        )
        for percent in percents
    )
    remaining = F.slice("parts", 2, size("parts"))
    return (
        with_previous_value(facts, "event_ts")
        .groupBy("event_type", _merge_group())
        .agg(
            count("*").alias("gaps"), kll_sketch_agg_bigint(gap, _KLL_K).alias("sketch")
        )
        .groupBy("event_type")
        .agg(F.sum("gaps").alias("gaps"), collect_list("sketch").alias("parts"))
        .withColumn(
            "sketch", aggregate(remaining, col("parts")[0], kll_sketch_merge_bigint)
        )
        .select("event_type", inline(array(*quantiles)))
    )


def find_heavy_hitters(
    clicks: DataFrame, share: float = 0.002, error: float = 0.001
) -> DataFrame:
    """Return visitors estimated to account for at least ``share`` of the rows with a visitor id.

    Estimates are off by at most ``error`` as a fraction of those rows. Runs in a single pass with a
    fixed number of counters and never shuffles by visitor.
    """
    if not 0 < error < share:
        raise ValueError("the error must be positive and less than the share")
    num_counters = lit(math.ceil(_FREQUENT_ITEMS_ERROR_FACTOR / error))
    sketch = call_function("approx_top_k_accumulate", col("visitorid"), num_counters)
    merged = call_function("approx_top_k_combine", col("sketch"), num_counters)
    estimates = call_function("approx_top_k_estimate", col("sketch"), num_counters)
    return (
        clicks.filter(col("visitorid").isNotNull())
        .groupBy(_merge_group())
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
        # Group by a constant so that an empty input, which has no sketch to merge, yields no rows.
        .groupBy(lit("all"))
        .agg(merged.alias("sketch"), F.sum("rows").alias("total_rows"))
        .select(inline(estimates), "total_rows")
        .toDF("visitorid", "approx_rows", "total_rows")
        .filter(col("approx_rows") >= share * col("total_rows"))
    )


def _merge_group() -> Column:
    return pmod(spark_partition_id(), lit(_NUM_MERGE_GROUPS)).alias("merge_group")


def _sketch_merge_aggregates() -> list[Column]:
    users = theta_union_agg("users", _THETA_LG_NOM_ENTRIES)
    return [F.sum("events").alias("events"), users.alias("users")]
