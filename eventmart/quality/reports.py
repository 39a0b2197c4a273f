"""Data quality reports for staging and the star schema: row, null, orphan and event type counts.

The reports are informational only. A finding never fails a load.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, grouping, lit, zeroifnull

from eventmart.concurrency import run_concurrently
from eventmart.functions.nulls import null_indicator
from eventmart.functions.times import timestamp_literal
from eventmart.operators.ordered import add_row_numbers
from eventmart.sources import scratch
from eventmart.sources.warehouse import Warehouse
from eventmart.tables import DIM_USERS, FACT_EVENTS, STG_EVENTS, STG_USERS, Table

FINDINGS = Table(
    "quality.findings",
    {
        "load_ts": "timestamp_ntz",
        "layer": "string",
        "report": "string",
        "item": "string",
        "cnt": "bigint",
        "place": "int",
    },
)

_NULL_CHECKS = {f"null_{name}": name for name in ("user_id", "event_type", "event_ts")}


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Return the row count of each table as ``table_name`` and ``cnt``."""
    counts = (
        df.agg(lit(name).alias("table_name"), count("*").alias("cnt"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, counts)


def null_profile(events: DataFrame) -> DataFrame:
    """Count null user ids, event types and timestamps. The counts are null for empty input."""
    return events.agg(*_null_count_exprs())


def orphan_events(events: DataFrame, users: DataFrame) -> DataFrame:
    """Return one row with the number of events that have no matching user.

    Events are pre-aggregated by user so that hot keys do not skew the join.
    """
    return _sum_orphan_events(
        events.groupBy("user_id").agg(count("*").alias("cnt")), users
    )


def type_counts(events: DataFrame) -> DataFrame:
    """Return the number of events (``cnt``) of each type."""
    return events.groupBy("event_type").agg(count("*").alias("cnt"))


def type_counts_by_verdict(events: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Count events and users by event type and the ``verdict`` of each ``user_id``.

    This shows how much of a type's traffic comes from crawlers and shared ids. The verdict is null
    for events with no user or whose user has no verdict.
    """
    return (
        events.groupBy("user_id", "event_type")
        .count()
        .join(verdicts.select("user_id", "verdict"), "user_id", "left")
        .groupBy("event_type", "verdict")
        .agg(F.sum("count").alias("cnt"), count("user_id").alias("users"))
    )


def sort_by_frequency(counts: DataFrame) -> DataFrame:
    """Sort :func:`type_counts` by descending count, breaking ties by event type."""
    return counts.orderBy(desc("cnt"), "event_type")


def with_frequency_rank(counts: DataFrame) -> DataFrame:
    """Add a rank (``place``) to :func:`type_counts` in :func:`sort_by_frequency` order.

    Event types are free text, so their cardinality may be too high for a single task.
    """
    with_sort_key = counts.withColumn("_rarity", -col("cnt"))
    ranked = add_row_numbers(with_sort_key, [], ["_rarity", "event_type"], "place")
    return ranked.select(*counts.columns, col("place").cast("int"))


def build_staging_findings(warehouse: Warehouse) -> DataFrame:
    """Build the four staging reports as rows of ``report``, ``item``, ``cnt`` and ``place``."""
    snapshot = warehouse.snapshot()
    users = snapshot.read(STG_USERS)
    by_type, by_user = _aggregate_by_type_and_user(
        snapshot.read(STG_EVENTS), *_null_count_exprs()
    )
    null_counts = by_type.agg(*(F.sum(name).alias(name) for name in _NULL_CHECKS))
    return _union_reports(
        row_counts=row_counts({STG_USERS.name: users}).union(
            _sum_counts(STG_EVENTS.name, by_type)
        ),
        nulls=_unpivot_counts(null_counts),
        orphans=_unpivot_counts(_sum_orphan_events(by_user, users)),
        event_types=with_frequency_rank(by_type.select("event_type", "cnt")),
    )


def build_star_findings(warehouse: Warehouse) -> DataFrame:
    """Build the three star schema reports, with the columns of :func:`build_staging_findings`."""
    snapshot = warehouse.snapshot()
    users = snapshot.read(DIM_USERS)
    by_type, by_user = _aggregate_by_type_and_user(snapshot.read(FACT_EVENTS))
    return _union_reports(
        row_counts=row_counts({"dds_users": users}).union(
            _sum_counts("dds_events", by_type)
        ),
        orphans=_unpivot_counts(
            _sum_orphan_events(by_user, users).toDF("orphan_events_dds")
        ),
        event_types=with_frequency_rank(by_type.select("event_type", "cnt")),
    )


def record_findings(warehouse: Warehouse, load_ts: datetime) -> DataFrame:
    """Run all seven reports, append the results to ``quality.findings`` and return the new rows."""
    with scratch.scope(), warehouse.publishing() as draft:
        draft.create(FINDINGS)
        existing_folders = draft.folders(FINDINGS)
        staging, star = run_concurrently(
            warehouse.spark,
            lambda: build_staging_findings(warehouse).withColumn("layer", lit("stg")),
            lambda: build_star_findings(warehouse).withColumn("layer", lit("dds")),
        )
        findings = staging.unionByName(star).withColumn(
            "load_ts", timestamp_literal(load_ts)
        )
        draft.append(FINDINGS, findings.hint("rebalance"))
    return draft.read(FINDINGS, skip=existing_folders)


def sort_findings(findings: DataFrame) -> DataFrame:
    """Sort findings for display: totals first, then event types by descending frequency."""
    layer_order = [desc("layer")] if "layer" in findings.columns else []
    is_event_type = col("place").isNotNull()
    return findings.orderBy(
        is_event_type, *layer_order, desc("report"), "place", "item"
    )


def _aggregate_by_type_and_user(
    events: DataFrame, *aggs: Column
) -> tuple[DataFrame, DataFrame]:
    """Compute ``cnt`` and any extra ``aggs`` by event type and by user in a single scan."""
    counts = scratch.materialize(
        events.groupingSets([["event_type"], ["user_id"]], "event_type", "user_id").agg(
            grouping("event_type").alias("is_user"), count("*").alias("cnt"), *aggs
        ),
        "is_user",
    )
    return counts.filter(col("is_user") == 0), counts.filter(col("is_user") == 1)


def _sum_orphan_events(by_user: DataFrame, users: DataFrame) -> DataFrame:
    unmatched = by_user.join(users.select("user_id"), "user_id", "left_anti")
    return unmatched.agg(zeroifnull(F.sum("cnt")).alias("orphan_events"))


def _sum_counts(table_name: str, counts: DataFrame) -> DataFrame:
    return counts.agg(lit(table_name), zeroifnull(F.sum("cnt")))


def _null_count_exprs() -> list[Column]:
    return [
        F.sum(null_indicator(col(name))).alias(item)
        for item, name in _NULL_CHECKS.items()
    ]


def _unpivot_counts(counts: DataFrame) -> DataFrame:
    """Unpivot a single-row report into rows of ``item`` and ``cnt``."""
    return counts.unpivot([], counts.columns, "item", "cnt")


def _union_reports(**reports: DataFrame) -> DataFrame:
    """Union the named reports, using the first column of each as ``item``."""
    labelled = (
        df.withColumnRenamed(df.columns[0], "item").withColumn("report", lit(name))
        for name, df in reports.items()
    )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )
    return combined.select("report", "item", "cnt", "place")
