"""Strict RAW load, where a missing id stops the batch instead of quarantining the row.

Each batch is loaded in chunks, users before events, and stops at the first chunk with a missing id.
Earlier chunks are kept, and later batches still load. The stop point does not depend on existing
data, so the whole backlog is validated at once. For each batch, the valid user chunks are then
committed together, followed by the valid event chunks, so a failure preserves earlier commits.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, lit, when

from eventmart.errors import ConstraintError
from eventmart.operators.ordered import add_preceding_sum
from eventmart.plans import raw, writes
from eventmart.sources import scratch
from eventmart.sources.csv_files import DEFAULT_CSV_FORMAT, CsvFormat
from eventmart.sources.warehouse import Transaction, Warehouse
from eventmart.tables import FEED_ORDER_COLUMNS, RAW_EVENTS, RAW_USERS, Table

log = logging.getLogger(__name__)

# Rows per chunk. A chunk is loaded either in full or not at all.
CHUNK_ROWS = 200_000
# Broadcast the stop points for up to this many batches (3 MB) to avoid shuffling the feed.
_MAX_BROADCAST_DELIVERIES = 100_000

STRICT_RUNS = Table(
    "audit.strict_runs",
    {
        "batch_no": "int",
        "status": "string",
        "users_submitted": "bigint",
        "events_submitted": "bigint",
        "users_stored": "bigint",
        "events_stored": "bigint",
        "reason": "string",
    },
)


class _StopPoint(NamedTuple):
    """A batch's submitted row count for one table, and its first invalid row position, if any."""

    submitted: int = 0
    bad_pos: int | None = None


def load_csv(
    warehouse: Warehouse,
    users_path: str,
    events_path: str,
    csv_format: CsvFormat = DEFAULT_CSV_FORMAT,
    chunk_rows: int = CHUNK_ROWS,
) -> None:
    """Load one batch of CSV files, raising with the reason if it stops. Loaded chunks are kept.

    A malformed row, such as one with an unparseable id, is treated as having a missing id.
    """
    with scratch.scope():
        feeds = raw.read_delivery(
            warehouse.spark, users_path, events_path, csv_format, blank_bad_rows=True
        )
        audit_record = load_strict(warehouse, *feeds, chunk_rows).first()
    if audit_record and audit_record.reason:
        raise ConstraintError(audit_record.reason)


def load_strict(
    warehouse: Warehouse,
    user_feed: DataFrame,
    event_feed: DataFrame,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Load both feeds and return one row per batch, which is also appended to the audit table.

    ``status`` is ``ok``, ``users_failed`` or ``events_failed``, and ``reason`` identifies the row
    that stopped the batch. The ``*_stored`` columns are the table row counts after the batch.
    """
    with warehouse.publishing() as txn:
        txn.create(RAW_USERS, RAW_EVENTS, STRICT_RUNS)
    existing_audit_folders = txn.folders(STRICT_RUNS)
    users_stored = txn.read(RAW_USERS).count()
    events_stored = txn.read(RAW_EVENTS).count()

    with scratch.scope():
        users, user_stops = _find_loadable_rows(user_feed, chunk_rows)
        users = scratch.materialize(users, "batch_no")
        failed_batches = [
            batch_no
            for batch_no, stop in user_stops.items()
            if stop.bad_pos is not None
        ]
        eligible_events = event_feed.filter(~col("batch_no").isin(failed_batches))
        events, event_stops = _find_loadable_rows(eligible_events, chunk_rows)
        backlog = raw.EventBacklog(warehouse, events)

        for batch_no in sorted(user_stops.keys() | event_stops.keys()):
            user_stop = user_stops.get(batch_no, _StopPoint())
            event_stop = event_stops.get(batch_no, _StopPoint())
            if user_stop.submitted:
                with warehouse.publishing() as txn:
                    batch_users = users.filter(col("batch_no") == batch_no)
                    users_stored = writes.upsert(
                        txn, RAW_USERS, batch_users, FEED_ORDER_COLUMNS
                    )
            with warehouse.publishing() as txn:
                if event_stop.submitted:
                    events_stored += backlog.insert(txn, batch_no)
                status, reason = _resolve_status(users=user_stop, events=event_stop)
                submitted = user_stop.submitted, event_stop.submitted
                _write_audit_record(
                    txn,
                    batch_no,
                    status,
                    *submitted,
                    users_stored,
                    events_stored,
                    reason,
                )
    return warehouse.snapshot().read(STRICT_RUNS, skip=existing_audit_folders)


def _find_loadable_rows(
    feed: DataFrame, chunk_rows: int
) -> tuple[DataFrame, dict[int, _StopPoint]]:
    """Return the loadable rows and the stop point of each batch."""
    has_failed = col("bad_pos").isNotNull()
    batches, metrics = scratch.materialize_with_metrics(
        feed.groupBy("batch_no").agg(
            F.min(when(~raw.has_ids(feed), col("row_pos"))).alias("bad_pos"),
            F.max("row_pos").alias("last_pos"),
            count("*").alias("submitted"),
        ),
        deliveries=count("*"),
        long_failures=count_if(has_failed & (col("submitted") > chunk_rows)),
    )

    def join_to_feed(per_batch: DataFrame) -> DataFrame:
        can_broadcast = metrics["deliveries"] <= _MAX_BROADCAST_DELIVERIES
        return feed.join(
            broadcast(per_batch) if can_broadcast else per_batch, "batch_no"
        )

    failed_batches = batches.filter(has_failed).select("batch_no", "bad_pos")
    if metrics["long_failures"]:
        valid_rows = join_to_feed(failed_batches).filter(
            col("row_pos") < col("bad_pos")
        )
        failed_batches = failed_batches.join(
            _find_last_full_chunk(valid_rows, chunk_rows), "batch_no", "left"
        )
    stops = batches.filter(~has_failed).unionByName(
        failed_batches, allowMissingColumns=True
    )
    loadable_rows = (
        join_to_feed(stops)
        .filter(col("row_pos") <= col("last_pos"))
        .select(*feed.columns)
    )
    stops_by_batch = {
        row.batch_no: _StopPoint(row.submitted or 0, row.bad_pos)
        for row in stops.collect()
    }
    return loadable_rows, stops_by_batch


def _find_last_full_chunk(rows: DataFrame, chunk_rows: int) -> DataFrame:
    """Return the end position and cumulative row count of each batch's last full chunk."""
    # Duplicate rows share a position, but each copy counts toward the chunk size.
    position_counts = scratch.materialize(
        rows.groupBy(*FEED_ORDER_COLUMNS).agg(count("*").alias("copies"))
    )
    with_offsets = add_preceding_sum(
        position_counts, ["batch_no"], ["row_pos"], col("copies"), "before"
    )
    running_count = col("before") + col("copies")
    return scratch.materialize(
        with_offsets.withColumn("chunk_end", running_count - running_count % chunk_rows)
        .filter(col("chunk_end") > col("before"))
        .groupBy("batch_no")
        .agg(F.max("row_pos").alias("last_pos"), F.max("chunk_end").alias("submitted"))
    )


def _resolve_status(**stops: _StopPoint) -> tuple[str, str | None]:
    """Return the status of a batch and its failure reason, if any."""
    for entity, stop in stops.items():
        if stop.bad_pos is not None:
            return f"{entity}_failed", f"{entity}: no id in the row at {stop.bad_pos}"
    return "ok", None


def _write_audit_record(txn: Transaction, *values: object) -> None:
    record = dict(zip(STRICT_RUNS.columns, values, strict=True))
    record_df = (
        txn.spark.range(1, numPartitions=1).select(*map(lit, values)).toDF(*record)
    )
    txn.append(STRICT_RUNS, record_df)
    log.info("strict load: %s", record)
