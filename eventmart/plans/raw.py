"""Load batches into RAW: upsert users, and insert only events with new ids.

A feed has its target table's columns plus ``batch_no`` and ``row_pos``. Ordered by those two,
deduplication keeps the last row per user and the first row per event, so loads are idempotent.
"""

import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, when

from eventmart.concurrency import run_concurrently
from eventmart.errors import ConcurrentWriteError
from eventmart.functions.cells import EVENTS_LAYOUT, USERS_LAYOUT
from eventmart.functions.nulls import all_not_null
from eventmart.functions.text import concat_matching_names
from eventmart.operators import merge
from eventmart.operators.merge import IdRange, id_range_columns
from eventmart.plans import quarantine, writes
from eventmart.sources import csv_files, scratch
from eventmart.sources.csv_files import DEFAULT_CSV_FORMAT, CsvFormat
from eventmart.sources.file_order import number_in_file_order
from eventmart.sources.warehouse import Transaction, Warehouse
from eventmart.tables import FEED_ORDER_COLUMNS, RAW_EVENTS, RAW_USERS, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadCounts:
    """Row counts from loading a feed.

    Attributes:
        rejected: Rows quarantined because of a missing id.
        submitted: All other rows, including those that were ignored or overwritten.
        inserted: Keys that were new to the table.
    """

    rejected: int
    submitted: int
    inserted: int


class FeedStats(NamedTuple):
    """A feed's rejected row count, plus the count and key range of its submitted rows.

    Passing the stats from :func:`materialize_feed` to a load avoids an extra scan to compute them.
    """

    rejected: int
    submitted: int
    low: int | None
    high: int | None

    @property
    def ids(self) -> IdRange:
        """The key range of the submitted rows."""
        return IdRange(self.submitted, self.low, self.high)


def load_csv(
    warehouse: Warehouse,
    users_path: str,
    events_path: str,
    csv_format: CsvFormat = DEFAULT_CSV_FORMAT,
) -> dict[str, LoadCounts]:
    """Load a users CSV and then an events CSV in one atomic transaction."""
    with scratch.scope(), warehouse.publishing() as txn:
        users, events = read_delivery(
            warehouse.spark, users_path, events_path, csv_format
        )
        return {
            RAW_USERS.name: load_users(txn, users, users_path),
            RAW_EVENTS.name: load_events(txn, events, events_path),
        }


def read_delivery(
    spark: SparkSession,
    users_path: str,
    events_path: str,
    csv_format: CsvFormat = DEFAULT_CSV_FORMAT,
    blank_bad_rows: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Read a users CSV and an events CSV as feeds, validating both headers before reading rows."""
    users, events = run_concurrently(
        spark,
        lambda: csv_files.scan(
            spark, users_path, USERS_LAYOUT, csv_format, blank_bad_rows
        ),
        lambda: csv_files.scan(
            spark, events_path, EVENTS_LAYOUT, csv_format, blank_bad_rows
        ),
    )
    return tuple(
        run_concurrently(spark, lambda: to_feed(users), lambda: to_feed(events))
    )


def to_feed(scanned: DataFrame, batch_no: int = 1) -> DataFrame:
    """Convert a CSV scan to a single-batch feed, numbering its rows in file order."""
    return number_in_file_order(scanned, "row_pos").withColumn(
        "batch_no", lit(batch_no)
    )


def materialize_feed(feed: DataFrame, table: Table) -> tuple[DataFrame, FeedStats]:
    """Materialize a feed partitioned by whether ``user_id`` is null, collecting stats on write."""
    observation = Observation()
    metrics = (
        metric.alias(name)
        for metric, name in zip(_feed_stats_columns(feed, table), FeedStats._fields)
    )
    materialized = scratch.materialize_partitioned_by_null(
        feed.observe(observation, *metrics), "user_id"
    )
    return materialized, FeedStats(**observation.get)


def load_users(
    txn: Transaction, feed: DataFrame, origin: str, stats: FeedStats | None = None
) -> LoadCounts:
    """Upsert a feed of users. An incoming row overwrites the existing one, even with nulls."""
    txn.create(RAW_USERS)
    rejected, submitted, *_ = (
        stats or feed.agg(*_feed_stats_columns(feed, RAW_USERS)).first()
    )
    _quarantine_missing_ids(txn, quarantine.REJECTED_USERS, feed, rejected, origin)
    inserted = 0
    if submitted:
        count_before = txn.read(RAW_USERS).count()
        inserted = (
            writes.upsert(
                txn, RAW_USERS, feed.filter(has_ids(feed)), FEED_ORDER_COLUMNS
            )
            - count_before
        )
    return _log_counts(RAW_USERS, LoadCounts(rejected, submitted, inserted))


def load_events(
    txn: Transaction,
    feed: DataFrame,
    origin: str,
    stats: FeedStats | None = None,
    new_rows: DataFrame | None = None,
) -> LoadCounts:
    """Insert the new events of a feed. Existing events are never updated.

    Pass ``new_rows`` if the first row of each new id has already been selected.
    """
    rejected, *range_fields = (
        stats or feed.agg(*_feed_stats_columns(feed, RAW_EVENTS)).first()
    )
    _quarantine_missing_ids(txn, quarantine.REJECTED_EVENTS, feed, rejected, origin)
    id_range = IdRange(*range_fields)
    rows, order_by = (
        (feed.filter(has_ids(feed)), FEED_ORDER_COLUMNS)
        if new_rows is None
        else (new_rows, ())
    )
    inserted = writes.insert_unseen(txn, RAW_EVENTS, rows, order_by, id_range)
    return _log_counts(RAW_EVENTS, LoadCounts(rejected, id_range.size, inserted))


def load_prepared(
    txn: Transaction,
    users: DataFrame,
    events: DataFrame,
    id_range: IdRange,
    origin: str,
) -> None:
    """Load the users and events of a prepared export whose event ids span ``id_range``.

    Preparation guarantees unique keys, so unlike a feed the inputs need no counting or sorting.
    """
    txn.create(RAW_USERS, RAW_EVENTS)
    merged_users = merge.upsert(txn.read(RAW_USERS), users, [RAW_USERS.key])
    # Only user_id can be null, and unlike the computed event_id its filter can be pushed down.
    anonymous_events = events.filter(isnull("user_id"))
    rejected_feed = anonymous_events.withColumns(
        {"batch_no": lit(1), "row_pos": col("event_id")}
    )
    accepted_events = events.filter(has_ids(events))
    if txn.folders(RAW_EVENTS):
        accepted_events = merge.find_new_rows(
            accepted_events, txn.read(RAW_EVENTS), RAW_EVENTS.key, ids=id_range
        )
    user_count, inserted, _ = run_concurrently(
        txn.spark,
        lambda: txn.replace(RAW_USERS, merged_users, check_key=False),
        lambda: txn.append(RAW_EVENTS, accepted_events, check_key=False),
        lambda: quarantine.quarantine_rows(
            txn, quarantine.REJECTED_EVENTS, _filter_missing_ids(rejected_feed), origin
        ),
    )
    log.info(
        "RAW has %d users and gained %d of %d events",
        user_count,
        inserted,
        id_range.size,
    )


def load_event_deliveries(
    warehouse: Warehouse, feed: DataFrame, feed_name: str
) -> list[int]:
    """Load a feed of events one batch at a time and return the loaded batch numbers.

    Each batch is committed together with a checkpoint of its number under ``feed_name``. To resume
    after a failure, call this again with the whole feed: it loads every uncommitted batch,
    including any that arrive out of order.
    """
    committed_batches = warehouse.snapshot().marks.get(progress_mark_key(feed_name), [])
    pending = feed.filter(~col("batch_no").isin(committed_batches))
    batch_stats = sorted(
        pending.groupBy("batch_no")
        .agg(*_feed_stats_columns(feed, RAW_EVENTS))
        .collect()
    )
    if not batch_stats:
        return []
    with scratch.scope():
        backlog = EventBacklog(warehouse, pending.filter(has_ids(feed)))
        rejects = scratch.materialize(pending.filter(~has_ids(feed)), "batch_no")
        for batch_no, rejected, submitted, *_ in batch_stats:
            with warehouse.publishing() as txn:
                batch_rejects = rejects.filter(col("batch_no") == batch_no)
                _quarantine_missing_ids(
                    txn, quarantine.REJECTED_EVENTS, batch_rejects, rejected, feed_name
                )
                inserted = backlog.insert(txn, batch_no)
                txn.marks.setdefault(progress_mark_key(feed_name), []).append(batch_no)
            _log_counts(RAW_EVENTS, LoadCounts(rejected, submitted, inserted))
    return [stats.batch_no for stats in batch_stats]


def progress_mark_key(feed_name: str) -> str:
    """Return the key of the checkpoint mark that lists a feed's committed batches."""
    return f"published_deliveries/{feed_name}"


class EventBacklog:
    """Pending event batches to insert into RAW one at a time, in ascending order.

    Each new id is assigned to the first batch that contains it. A single pass over the feed and
    RAW deduplicates all batches up front, so each insert copies only that batch's partition.
    """

    def __init__(self, warehouse: Warehouse, feed: DataFrame):
        with warehouse.publishing() as txn:
            txn.create(RAW_EVENTS)
        self._folders = txn.folders(RAW_EVENTS)
        new_rows = merge.find_new_rows(
            feed, txn.read(RAW_EVENTS), RAW_EVENTS.key, FEED_ORDER_COLUMNS
        )
        self._new_rows = scratch.materialize(new_rows, "batch_no")

    def insert(self, txn: Transaction, batch_no: int) -> int:
        """Insert the new events of one batch and return the inserted row count."""
        if txn.folders(RAW_EVENTS) != self._folders:
            raise ConcurrentWriteError(
                f"another job changed {RAW_EVENTS.name} between deliveries"
            )
        batch_rows = self._new_rows.filter(col("batch_no") == batch_no)
        inserted = txn.append(RAW_EVENTS, batch_rows, check_key=False)
        self._folders = txn.folders(RAW_EVENTS)
        return inserted


def find_first_new_rows(
    feed: DataFrame, existing: DataFrame, table: Table, id_range: IdRange | None = None
) -> DataFrame:
    """Return one row per key not in ``existing``, taken from the first batch that submits it."""
    return merge.find_new_rows(
        feed.filter(has_ids(feed)), existing, table.key, ["batch_no"], ids=id_range
    )


def compute_load_counts(
    feed: DataFrame,
    existing: DataFrame,
    table: Table,
    new_rows: DataFrame | None = None,
) -> DataFrame:
    """Compute per-batch row counts for loading ``feed`` into ``existing``, without loading it.

    A key is inserted by the first batch that submits it, so one pass covers all batches. Pass
    ``new_rows`` to reuse the result of :func:`find_first_new_rows`.
    """
    is_accepted = has_ids(feed)
    if new_rows is None:
        new_rows = find_first_new_rows(feed, existing, table)
    inserted_counts = new_rows.groupBy("batch_no").agg(
        F.count("*").alias("rows_inserted")
    )
    batch_counts = (
        feed.groupBy(lit(table.name).alias("table_name"), "batch_no")
        .agg(
            count_if(~is_accepted).alias("rows_rejected"),
            count_if(is_accepted).alias("rows_submitted"),
        )
        .join(inserted_counts, "batch_no", "left")
        .fillna({"rows_inserted": 0})
    )
    # Only one row per batch remains, so a single task can compute the running totals.
    running_window = Window.partitionBy("table_name").orderBy("batch_no")
    existing_count = existing.agg(F.count("*")).scalar()
    return batch_counts.select(
        "table_name",
        "batch_no",
        "rows_rejected",
        "rows_submitted",
        "rows_inserted",
        F.sum("rows_submitted").over(running_window).alias("submitted_so_far"),
        (existing_count + F.sum("rows_inserted").over(running_window)).alias(
            "rows_stored"
        ),
    )


def has_ids(feed: DataFrame) -> Column:
    """Return a predicate that is true where all id columns of a user or event feed are non-null."""
    return all_not_null(_id_columns(feed))


def _id_columns(feed: DataFrame) -> list[str]:
    return [name for name in ("event_id", "user_id") if name in feed.columns]


def _feed_stats_columns(feed: DataFrame, table: Table) -> list[Column]:
    """Return aggregates for the rejected row count and the :class:`IdRange` of accepted rows."""
    is_accepted = has_ids(feed)
    return [
        count_if(~is_accepted),
        *id_range_columns(when(is_accepted, col(table.key))),
    ]


def _quarantine_missing_ids(
    txn: Transaction, reject_table: Table, feed: DataFrame, count: int, origin: str
) -> None:
    """Quarantine the ``count`` rows that have a missing id."""
    txn.create(reject_table)
    if count:
        quarantine.quarantine_rows(txn, reject_table, _filter_missing_ids(feed), origin)


def _filter_missing_ids(feed: DataFrame) -> DataFrame:
    null_checks = {f"missing_{name}": col(name).isNull() for name in _id_columns(feed)}
    return feed.filter(~has_ids(feed)).withColumn(
        "problem", concat_matching_names(null_checks)
    )


def _log_counts(table: Table, counts: LoadCounts) -> LoadCounts:
    log.info("%s: %s", table.name, counts)
    return counts
