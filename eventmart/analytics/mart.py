"""Summary table of events and users per day and type, updated incrementally from fact loads."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, unix_date

from eventmart.functions.times import to_event_date, timestamp_literal
from eventmart.sources.warehouse import DATE_COL, Transaction, Warehouse
from eventmart.tables import FACT_EVENTS, Table

DAILY_ACTIVITY = Table(
    "mart.daily_activity",
    {
        DATE_COL: "date",
        "event_type": "string",
        "events": "bigint",
        "users": "bigint",
        "last_load_ts": "timestamp_ntz",
    },
)

_JOB_NAME = "daily_activity"


def rebuild_summary(warehouse: Warehouse, before: datetime | None = None) -> None:
    """Rebuild the summary from all facts, or only from those loaded ``before`` a given time."""
    load_filter = col("load_ts") < timestamp_literal(before) if before else lit(True)
    with warehouse.publishing() as txn:
        txn.replace(
            DAILY_ACTIVITY,
            _aggregate_daily_activity(txn.read(FACT_EVENTS).filter(load_filter)),
        )


def apply_load(warehouse: Warehouse, load_ts: datetime) -> None:
    """Incrementally update the summary with one load. This operation is idempotent."""
    with warehouse.publishing() as txn:
        new_facts = txn.read(FACT_EVENTS).filter(
            col("load_ts") == timestamp_literal(load_ts)
        )
        _recompute_affected_days(new_facts, txn)


def apply_pending_loads(warehouse: Warehouse) -> None:
    """Apply all loads since the last call, identifying them without scanning older facts.

    Falls back to a full rebuild if anything else has since rewritten the fact table or the summary.
    """
    with warehouse.publishing() as txn:
        checkpoint = txn.seen_by(_JOB_NAME, FACT_EVENTS)
        if checkpoint is None or not txn.is_up_to_date(_JOB_NAME, DAILY_ACTIVITY):
            txn.replace(
                DAILY_ACTIVITY, _aggregate_daily_activity(txn.read(FACT_EVENTS))
            )
        else:
            _recompute_affected_days(txn.read(FACT_EVENTS, skip=checkpoint), txn)
        txn.mark_seen(_JOB_NAME, FACT_EVENTS, DAILY_ACTIVITY)


def _recompute_affected_days(new_facts: DataFrame, txn: Transaction) -> None:
    """Fully recompute each day with new facts, since distinct user counts are not additive."""
    txn.create(DAILY_ACTIVITY)
    affected_days = (
        new_facts.select(unix_date(to_event_date("event_ts"))).distinct().collect()
    )
    is_affected = unix_date(DATE_COL).isin([day for (day,) in affected_days])
    recomputed = _aggregate_daily_activity(txn.read(FACT_EVENTS, days=is_affected))
    txn.replace(
        DAILY_ACTIVITY, txn.read(DAILY_ACTIVITY).filter(~is_affected).union(recomputed)
    )


def _aggregate_daily_activity(facts: DataFrame) -> DataFrame:
    return facts.groupBy(to_event_date("event_ts").alias(DATE_COL), "event_type").agg(
        count("*").alias("events"),
        count_distinct("user_id").alias("users"),
        F.max("load_ts").alias("last_load_ts"),
    )
