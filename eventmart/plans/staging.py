"""Build staging from RAW: clean text columns, drop incomplete events and add lineage columns."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from eventmart.concurrency import run_concurrently
from eventmart.functions.nulls import all_not_null
from eventmart.functions.text import blank_to_null, normalize_text
from eventmart.lineage import Lineage
from eventmart.plans import writes
from eventmart.sources.warehouse import Transaction, Warehouse
from eventmart.tables import (
    EVENT_COLUMNS,
    LINEAGE_COLUMNS,
    RAW_EVENTS,
    RAW_USERS,
    STG_EVENTS,
    STG_USERS,
    Table,
)

log = logging.getLogger(__name__)

_JOB = "staging"


def clean_users(users: DataFrame) -> DataFrame:
    """Trim spaces from email and country and convert blanks to null. No rows are dropped."""
    return users.withColumns(
        {name: blank_to_null(col(name)) for name in ("email", "country")}
    )


def valid_events(events: DataFrame) -> DataFrame:
    """Return events with a non-null id, user id, type and timestamp. A blank type is valid."""
    return events.filter(all_not_null(EVENT_COLUMNS))


def clean_events(events: DataFrame) -> DataFrame:
    """Return the valid events with ``event_type`` trimmed of spaces and lowercased."""
    return valid_events(events).withColumn(
        "event_type", normalize_text(col("event_type"))
    )


def rebuild(warehouse: Warehouse, lineage: Lineage | None = None) -> None:
    """Fully refresh both staging tables from RAW. The lineage timestamp defaults to now."""
    lineage = lineage or Lineage()
    with warehouse.publishing() as txn:
        txn.create(STG_USERS, STG_EVENTS)
        user_count, event_count = run_concurrently(
            warehouse.spark,
            lambda: txn.replace(
                STG_USERS, lineage.stamp(clean_users(txn.read(RAW_USERS)))
            ),
            lambda: txn.replace(
                STG_EVENTS, lineage.stamp(clean_events(txn.read(RAW_EVENTS)))
            ),
        )
        txn.mark_seen(_JOB, RAW_USERS, RAW_EVENTS)
    log.info("staged %d users and %d events", user_count, event_count)


def catch_up(warehouse: Warehouse, lineage: Lineage | None = None) -> None:
    """Incrementally update staging to match :func:`rebuild`, stamping only new or changed rows.

    RAW events are normally append-only, in which case only their new folders are read.
    """
    lineage = lineage or Lineage()
    with warehouse.publishing() as txn:
        txn.create(STG_USERS, STG_EVENTS)
        if not txn.is_up_to_date(_JOB, RAW_USERS):
            _overwrite_preserving_lineage(
                txn, STG_USERS, clean_users(txn.read(RAW_USERS)), lineage
            )
        if (processed_folders := txn.seen_by(_JOB, RAW_EVENTS)) is None:
            _overwrite_preserving_lineage(
                txn, STG_EVENTS, clean_events(txn.read(RAW_EVENTS)), lineage
            )
        else:
            new_events = clean_events(txn.read(RAW_EVENTS, skip=processed_folders))
            writes.insert_unseen(txn, STG_EVENTS, lineage.stamp(new_events))
        txn.mark_seen(_JOB, RAW_USERS, RAW_EVENTS)


def insert(
    warehouse: Warehouse, table: Table, rows: DataFrame, defaults: Lineage | None = None
) -> int:
    """Insert rows into a staging table without cleaning, filling in omitted lineage columns."""
    with warehouse.publishing() as txn:
        return writes.insert(txn, table, rows, (defaults or Lineage()).columns())


def _overwrite_preserving_lineage(
    txn: Transaction, table: Table, cleaned: DataFrame, lineage: Lineage
) -> None:
    """Overwrite ``table`` with ``cleaned``, preserving the lineage of unchanged rows."""
    row_struct = struct(*cleaned.columns)
    staged = txn.read(table).select(
        table.key, row_struct.alias("_staged"), *LINEAGE_COLUMNS
    )
    is_unchanged = row_struct == col("_staged")
    lineage_columns = {
        name: when(is_unchanged, col(name)).otherwise(new_value)
        for name, new_value in lineage.columns().items()
    }
    txn.replace(
        table, cleaned.join(staged, table.key, "left").withColumns(lineage_columns)
    )
