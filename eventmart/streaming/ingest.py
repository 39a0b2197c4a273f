"""Streaming versions of the warehouse loads.

No watermark is used because a late event with a new ID must still be loaded. Rows are therefore
deduplicated against the target table rather than against streaming state.
"""

from pyspark.sql import DataFrame

from eventmart.lineage import Lineage
from eventmart.plans import prepare, raw, staging, writes
from eventmart.sources.file_order import SPLIT_COLUMNS, number_in_file_order
from eventmart.sources.scratch import materialize
from eventmart.sources.warehouse import Transaction
from eventmart.streaming.runner import StreamJob
from eventmart.tables import EVENT_COLUMNS, FACT_EVENTS, RAW_EVENTS, RAW_USERS, Table

PREPARED_EVENTS = Table(
    "prepared.events", EVENT_COLUMNS, key="event_id", required=("event_id",)
)

_NEXT_ID_CHECKPOINT_KEY = "prepared/next_event_id"


def load_raw_users(job: StreamJob, users: DataFrame) -> None:
    """Upsert a :func:`~.landing.csv_stream` of users into RAW, keeping the last arrival per key."""

    def load_batch(txn: Transaction, batch_df: DataFrame, batch_id: int) -> None:
        raw.load_users(txn, raw.to_feed(batch_df, batch_id), job.name)

    job.run(users, RAW_USERS, load_batch)


def load_raw_events(job: StreamJob, events: DataFrame) -> None:
    """Insert new events from a :func:`~.landing.csv_stream` into RAW, keeping the first per key."""

    def load_batch(txn: Transaction, batch_df: DataFrame, batch_id: int) -> None:
        raw.load_events(txn, raw.to_feed(batch_df, batch_id), job.name)

    job.run(events, RAW_EVENTS, load_batch)


def prepare_events(job: StreamJob, exports: DataFrame) -> None:
    """Append a :func:`~.landing.csv_stream` of exports to ``prepared.events`` with consecutive IDs.

    The next ID is committed atomically with the rows, so a restart cannot skip or reuse an ID.
    """

    def append_batch(txn: Transaction, batch_df: DataFrame, _batch_id: int) -> None:
        first_id = txn.marks.get(_NEXT_ID_CHECKPOINT_KEY, 1)
        events = number_in_file_order(batch_df, "event_id", first_id)
        row_count = txn.append(PREPARED_EVENTS, events, check_key=False)
        txn.marks[_NEXT_ID_CHECKPOINT_KEY] = first_id + row_count

    job.run(
        prepare.project_events(exports, *SPLIT_COLUMNS), PREPARED_EVENTS, append_batch
    )


def append_facts(
    job: StreamJob, raw_events: DataFrame, lineage: Lineage | None = None
) -> None:
    """Clean a stream of RAW events and append the new ones to the fact table.

    If ``lineage`` is omitted, each micro-batch gets its own load timestamp.
    """

    def append_batch(txn: Transaction, batch_df: DataFrame, _batch_id: int) -> None:
        with_lineage_df = (lineage or Lineage()).stamp(materialize(batch_df))
        writes.insert_unseen(
            txn, FACT_EVENTS, with_lineage_df, ["event_ts", "user_id", "event_type"]
        )

    job.run(
        staging.clean_events(raw_events.select(*EVENT_COLUMNS)),
        FACT_EVENTS,
        append_batch,
    )
