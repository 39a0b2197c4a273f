"""Quarantine tables that store rejected input so that it can be corrected and reloaded."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from eventmart.functions.times import timestamp_literal, utc_now
from eventmart.sources.warehouse import Transaction
from eventmart.tables import EVENT_COLUMNS, FEED_ORDER_COLUMNS, USER_COLUMNS, Table

_REJECTION_COLUMNS = {
    "problem": "string",
    "origin": "string",
    "rejected_at": "timestamp_ntz",
}

REJECTED_USERS = Table(
    "quarantine.users", FEED_ORDER_COLUMNS | USER_COLUMNS | _REJECTION_COLUMNS
)
REJECTED_EVENTS = Table(
    "quarantine.events", FEED_ORDER_COLUMNS | EVENT_COLUMNS | _REJECTION_COLUMNS
)
REJECTED_LINES = Table(
    "quarantine.lines",
    {"file_name": "string", "line_pos": "bigint", "line_text": "string"}
    | _REJECTION_COLUMNS,
)
REJECTED_FILES = Table(
    "quarantine.files",
    {"file_name": "string", "missing_columns": "string"} | _REJECTION_COLUMNS,
)


def quarantine_rows(txn: Transaction, table: Table, df: DataFrame, origin: str) -> int:
    """Append rows with a ``problem`` column to a quarantine table and return the number added.

    ``origin`` identifies the input or load that the rows came from. Rows already quarantined with
    the same origin, position and values are skipped, so rerunning a load is idempotent.
    """
    txn.create(table)
    if txn.folders(table):
        dedup_key = struct(
            *(name for name in table.columns if name not in _REJECTION_COLUMNS)
        )
        existing = (
            txn.read(table)
            .filter(col("origin") == origin)
            .select(dedup_key.alias("_held"))
        )
        df = df.join(existing.distinct(), dedup_key == col("_held"), "left_anti")
    annotated = df.withColumns(
        {"origin": lit(origin), "rejected_at": timestamp_literal(utc_now())}
    )
    # Rebalance to avoid writing one small file per task on large loads.
    return txn.append(table, annotated.hint("rebalance"))
