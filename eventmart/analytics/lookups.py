"""Event lookups by time, user or type, the access patterns the table layouts are optimized for."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from eventmart.functions.times import to_event_date, timestamp_literal
from eventmart.operators.ordered import add_row_numbers
from eventmart.sources.scratch import materialize
from eventmart.sources.warehouse import DATE_COL, Warehouse
from eventmart.tables import EVENT_COLUMNS, Table


def read_events_between(
    warehouse: Warehouse, table: Table, start: datetime, end: datetime
) -> DataFrame:
    """Read events from ``start`` (inclusive) to ``end`` (exclusive), pruning other days' data."""
    start_ts = timestamp_literal(start)
    end_ts = timestamp_literal(end)
    events = warehouse.read(
        table,
        days=col(DATE_COL).between(to_event_date(start_ts), to_event_date(end_ts)),
    )
    return events.filter((col("event_ts") >= start_ts) & (col("event_ts") < end_ts))


def get_top_orphan_user_ids(
    events: DataFrame, users: DataFrame, limit: int = 1
) -> list[int]:
    """Return the top ``limit`` orphan user ids by event count, breaking ties by smallest id."""
    orphan_counts = (
        events.groupBy("user_id").count().join(users, "user_id", "left_anti")
    )
    return [
        row.user_id
        for row in orphan_counts.orderBy(desc("count"), "user_id").take(limit)
    ]


def get_recently_active_user_ids(dim_users: DataFrame, limit: int = 100) -> list[int]:
    """Return the ids of the ``limit`` most recently active users, breaking ties by smallest id."""
    active_users = dim_users.filter(col("updated_at").isNotNull())
    latest_rows = (
        active_users.orderBy(desc("updated_at"), "user_id")
        .select("user_id")
        .take(limit)
    )
    return [row.user_id for row in latest_rows]


def filter_events_by_users(events: DataFrame, user_ids: list[int]) -> DataFrame:
    """Filter events to the given users. The predicate is pushed down to enable data skipping."""
    return events.filter(col("user_id").isin(user_ids))


def get_user_histories(facts: DataFrame, user_ids: list[int]) -> DataFrame:
    """Return all events of the given users, with a chronological row number ``seq`` per user."""
    events = materialize(
        filter_events_by_users(facts, user_ids).select(*EVENT_COLUMNS).hint("rebalance")
    )
    return add_row_numbers(events, ["user_id"], ["event_ts", "event_id"], "seq")


def get_enriched_facts_by_type(
    facts: DataFrame, dim_users: DataFrame, event_type: str
) -> DataFrame:
    """Return facts of one event type with each user's current email and country, where known.

    Both sides of the join are plain scans, so adaptive query execution can split partitions skewed
    by a user with many events of this type.
    """
    filtered_facts = facts.filter(col("event_type") == event_type)
    events = filtered_facts.select("event_id", "user_id", "event_ts")
    users = dim_users.select("user_id", lit(True).alias("known"), "email", "country")
    return events.join(users, "user_id", "left").select(
        *events.columns,
        col("known").isNotNull().alias("known_user"),
        "email",
        "country"
    )
