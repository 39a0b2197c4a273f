"""Load a series of clickstream exports directly into RAW.

Export rows have ``export_no`` and ``row_pos`` but no event id. The two jobs in this module differ
in how they generate the ids.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from eventmart.operators.ordered import add_row_numbers
from eventmart.plans import prepare, raw
from eventmart.sources import scratch
from eventmart.sources.warehouse import Warehouse
from eventmart.tables import FEED_ORDER_COLUMNS, RAW_EVENTS, RAW_USERS

_ORIGIN = "clickstream exports"


def load_with_restarting_ids(warehouse: Warehouse, exports: DataFrame) -> DataFrame:
    """Load the exports as if each were prepared separately, and return row counts per export.

    Event ids restart at 1 in each export, so rows whose ids collide with an earlier export's are
    ignored. ``events_ignored`` reports this data loss; :func:`append_with_new_ids` avoids it.
    """
    numbered_events = add_row_numbers(
        _to_event_feed(exports), ["batch_no"], ["row_pos"], "event_id"
    )
    events, event_stats = raw.materialize_feed(numbered_events, RAW_EVENTS)
    # Each export yields one row per user, so a constant row_pos is enough.
    spans = prepare.activity_spans(events, "batch_no").withColumn("row_pos", lit(0))
    users, user_stats = raw.materialize_feed(
        prepare.project_users(spans, *FEED_ORDER_COLUMNS), RAW_USERS
    )

    with warehouse.publishing() as txn:
        txn.create(RAW_USERS, RAW_EVENTS)
        existing_users = txn.read(RAW_USERS)
        existing_events = txn.read(RAW_EVENTS)
        new_users = raw.find_first_new_rows(
            users, existing_users, RAW_USERS, user_stats.ids
        )
        # Event ids are also unique within an export, so the same rows can be counted and loaded.
        new_events = scratch.materialize(
            raw.find_first_new_rows(
                events.drop("row_pos"), existing_events, RAW_EVENTS, event_stats.ids
            )
        )
        user_load_counts = raw.compute_load_counts(
            users, existing_users, RAW_USERS, new_users
        )
        event_load_counts = raw.compute_load_counts(
            events, existing_events, RAW_EVENTS, new_events
        )
        raw.load_users(txn, users, _ORIGIN, user_stats)
        raw.load_events(txn, events, _ORIGIN, event_stats, new_events)

    inserted = col("rows_inserted")
    not_inserted = col("rows_submitted") - inserted
    user_counts = user_load_counts.select(
        "batch_no",
        inserted.alias("users_inserted"),
        not_inserted.alias("users_updated"),
    )
    return event_load_counts.join(user_counts, "batch_no", "left").select(
        col("batch_no").alias("export_no"),
        (col("rows_rejected") + col("rows_submitted")).alias("rows_read"),
        "rows_rejected",
        inserted.alias("events_inserted"),
        not_inserted.alias("events_ignored"),
        zeroifnull("users_inserted").alias("users_inserted"),
        zeroifnull("users_updated").alias("users_updated"),
    )


def append_with_new_ids(warehouse: Warehouse, exports: DataFrame) -> DataFrame:
    """Append the exports' events with ids above the current maximum and return the added rows."""
    with scratch.scope(), warehouse.publishing() as txn:
        txn.create(RAW_EVENTS)
        existing_folders = txn.folders(RAW_EVENTS)
        first_id = next_event_id(txn.read(RAW_EVENTS))
        events = add_row_numbers(
            _to_event_feed(exports), [], list(FEED_ORDER_COLUMNS), "event_id", first_id
        )
        raw.load_events(txn, scratch.materialize(events), _ORIGIN)
    return txn.read(RAW_EVENTS, skip=existing_folders)


def next_event_id(events: DataFrame) -> int:
    """Return the maximum event id plus one, or 1 if ``events`` is empty."""
    return events.agg(zeroifnull(F.max("event_id")) + 1).first()[0]


def _to_event_feed(exports: DataFrame) -> DataFrame:
    return prepare.project_events(
        exports.withColumnRenamed("export_no", "batch_no"), *FEED_ORDER_COLUMNS
    )
