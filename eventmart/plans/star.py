"""Load the star schema: an SCD Type 1 user dimension and an append-only event fact table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least

from eventmart.concurrency import run_concurrently
from eventmart.functions.nulls import is_distinct_from
from eventmart.lineage import Lineage
from eventmart.plans import prepare, writes
from eventmart.sources.scratch import materialize
from eventmart.sources.warehouse import Warehouse
from eventmart.tables import DIM_USERS, FACT_EVENTS, STG_EVENTS, STG_USERS

log = logging.getLogger(__name__)

# Lineage source for dimension rows inferred from events alone.
INFERRED_SOURCE = "inferred"

_JOB = "star"


def merge_staging(warehouse: Warehouse) -> None:
    """Upsert the user dimension and append new events to the fact table in one transaction.

    No rows are deleted, and orphan events are still loaded. Previously merged staging events are
    skipped unless the fact table has been rewritten since.
    """
    with warehouse.publishing() as txn:
        fact_is_append_only = txn.seen_by(_JOB, FACT_EVENTS) is not None
        already_merged = txn.seen_by(_JOB, STG_EVENTS) if fact_is_append_only else None
        pending_df = txn.read(STG_EVENTS, skip=already_merged or ())
        txn.create(DIM_USERS, FACT_EVENTS)
        user_count, new_event_count = run_concurrently(
            warehouse.spark,
            lambda: writes.upsert(txn, DIM_USERS, txn.read(STG_USERS)),
            lambda: writes.insert_unseen(txn, FACT_EVENTS, pending_df),
        )
        txn.mark_seen(_JOB, STG_EVENTS, FACT_EVENTS)
    log.info("the star has %d users and gained %d events", user_count, new_event_count)


def backfill_orphans(warehouse: Warehouse, lineage: Lineage | None = None) -> DataFrame:
    """Insert an inferred dimension row for each user ID found only in the fact table.

    Returns the inserted rows, each with its ``orphan_events`` count.
    """
    lineage = lineage or Lineage(INFERRED_SOURCE)
    with warehouse.publishing() as txn:
        spans_df = prepare.activity_spans(txn.read(FACT_EVENTS))
        unmatched_df = spans_df.join(txn.read(DIM_USERS), "user_id", "left_anti")
        inferred_df = materialize(
            lineage.stamp(prepare.project_users(unmatched_df, "events"))
        )
        txn.append(DIM_USERS, inferred_df, check_key=False)
    return inferred_df.select(*DIM_USERS.columns, col("events").alias("orphan_events"))


def repair_spans(warehouse: Warehouse) -> DataFrame:
    """Extend each user's activity span to cover all their events, flagging updates as ``changed``.

    Each load overwrites the span with that of a single export, so it drifts from the fact table.
    """
    with warehouse.publishing() as txn:
        event_spans_df = (
            txn.read(FACT_EVENTS)
            .groupBy("user_id")
            .agg(
                F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts")
            )
        )
        start = least("created_at", "first_ts")
        end = greatest("updated_at", "last_ts")
        is_changed = is_distinct_from(start, col("created_at")) | is_distinct_from(
            end, col("updated_at")
        )
        repaired_df = materialize(
            txn.read(DIM_USERS)
            .join(event_spans_df, "user_id", "left")
            .withColumns(
                {"created_at": start, "updated_at": end, "changed": is_changed}
            )
            .select(*DIM_USERS.columns, "changed")
        )
        txn.replace(DIM_USERS, repaired_df, check_key=False)
    return repaired_df.select("user_id", "created_at", "updated_at", "changed")
