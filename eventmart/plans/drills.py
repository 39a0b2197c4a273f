"""Recovery drills: inject a worst-case failure into a real load, inspect the tables, and retry.

They show, on a team's own data and storage, that a failed load is invisible to readers and needs
no clean-up.
"""

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from eventmart.functions.times import timestamp_literal
from eventmart.lineage import Lineage
from eventmart.plans import raw, staging, star
from eventmart.quality.reports import orphan_events
from eventmart.sources.warehouse import Transaction, Snapshot, Warehouse
from eventmart.tables import DIM_USERS, FACT_EVENTS, RAW_EVENTS, Table


class InjectedFailure(Exception):
    """Raised by a drill to simulate a failure."""


def interrupt_raw_load(
    warehouse: Warehouse, feed_df: DataFrame, feed_name: str
) -> DataFrame:
    """Fail an event load between writing and committing its last batch, then resume it.

    Returns the final RAW events, with ``visible_after_stop`` marking those that readers could see
    between the failure and the resume.
    """
    last_batch_no = feed_df.agg(F.max("batch_no")).first()[0]
    failing_warehouse = _PublishFailingWarehouse(
        warehouse, raw.progress_mark_key(feed_name), last_batch_no
    )
    with suppress(InjectedFailure):
        raw.load_event_deliveries(failing_warehouse, feed_df, feed_name)
    visible_folders = set(warehouse.snapshot().folders(RAW_EVENTS))

    raw.load_event_deliveries(warehouse, feed_df, feed_name)
    final_snapshot = warehouse.snapshot()
    added_folders = set(final_snapshot.folders(RAW_EVENTS)) - visible_folders
    visible_df = final_snapshot.read(RAW_EVENTS, skip=added_folders).withColumn(
        "visible_after_stop", lit(True)
    )
    resumed_df = final_snapshot.read(RAW_EVENTS, skip=visible_folders).withColumn(
        "visible_after_stop", lit(False)
    )
    return visible_df.union(resumed_df)


def interrupt_star_load(warehouse: Warehouse, lineage: Lineage) -> DataFrame:
    """Fail a star schema load between the dimension write and the fact write, then retry it.

    Returns the star schema's row counts for each phase.
    """
    staging.rebuild(warehouse, lineage)
    snapshots = {"before": warehouse.snapshot()}
    with suppress(InjectedFailure):
        star.merge_staging(
            _FactWriteFailingWarehouse(warehouse.spark, warehouse.location)
        )
    snapshots["after_failure"] = warehouse.snapshot()
    star.merge_staging(warehouse)
    snapshots["after_retry"] = warehouse.snapshot()
    metrics_dfs = (
        _measure_star(phase, snapshot, lineage) for phase, snapshot in snapshots.items()
    )
    return reduce(DataFrame.union, metrics_dfs)


def _measure_star(phase: str, snapshot: Snapshot, lineage: Lineage) -> DataFrame:
    users_df = snapshot.read(DIM_USERS)
    facts_df = snapshot.read(FACT_EVENTS)
    run_row_count = count_if(col("load_ts") == timestamp_literal(lineage.load_ts))
    return facts_df.agg(
        count("*").alias("dds_events"), run_row_count.alias("events_of_run")
    ).select(
        lit(phase).alias("phase"),
        users_df.agg(count("*")).scalar().alias("dds_users"),
        "dds_events",
        orphan_events(facts_df, users_df).scalar().alias("orphan_events"),
        users_df.agg(run_row_count).scalar().alias("users_of_run"),
        "events_of_run",
    )


class _PublishFailingWarehouse(Warehouse):
    """A view of a warehouse that fails before committing if a progress mark contains ``value``."""

    def __init__(self, warehouse: Warehouse, mark_key: str, value: int):
        super().__init__(warehouse.spark, warehouse.location)
        self._mark, self._value = mark_key, value

    @contextmanager
    def publishing(self) -> Iterator[Transaction]:
        with super().publishing() as txn:
            yield txn
            if self._value in txn.marks.get(self._mark, []):
                raise InjectedFailure(
                    f"stopped before publishing {self._mark} {self._value}"
                )


class _FactWriteFailingDraft(Transaction):
    def append(self, table: Table, df: DataFrame, check_key: bool = True) -> int:
        if table == FACT_EVENTS:
            raise InjectedFailure("stopped before writing the fact")
        return super().append(table, df, check_key)


class _FactWriteFailingWarehouse(Warehouse):
    """A view of a warehouse in which every write to the fact table fails."""

    def draft(self) -> Transaction:
        return _FactWriteFailingDraft(self.spark, self.location)
