"""Warehouse maintenance: compaction, archiving and vacuuming."""

import logging
import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, input_file_name, lit

from eventmart.errors import ConstraintError
from eventmart.functions.times import timestamp_literal
from eventmart.operators import merge
from eventmart.operators.ordered import add_row_numbers
from eventmart.plans import end_to_end, writes
from eventmart.sources import files, scratch, versions
from eventmart.sources.versions import RUN_PREFIX, parse_run_version
from eventmart.sources.warehouse import Warehouse
from eventmart.tables import ARCHIVED_EVENTS, FACT_EVENTS, RAW_EVENTS, Table

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 2**20


def compact(
    warehouse: Warehouse, table: Table, target_file_bytes: int = TARGET_FILE_BYTES
) -> int:
    """Rewrite a table into a single folder with its target layout and return its row count.

    Run this on attached data, or when frequent loads have produced many small files. The fact table
    is clustered by day, event type and user. Other tables are range-partitioned by key into files
    of about ``target_file_bytes``, which enables file skipping during loads.

    The rewrite is committed only if the checksums match. Jobs that were up to date with the table
    therefore stay up to date and do not reprocess it.
    """
    with warehouse.publishing() as txn:
        df, up_to_date_jobs = txn.read(table), txn.jobs_up_to_date(table)
        expected_checksum = _checksum(df)
        if table.key and not table.by_day:
            num_partitions = max(
                1, math.ceil(get_table_size_bytes(warehouse, table) / target_file_bytes)
            )
            df = df.repartitionByRange(num_partitions, table.key).sortWithinPartitions(
                table.key
            )
        row_count = txn.replace(table, df, check_key=False)
        if _checksum(txn.read(table)) != expected_checksum:
            raise ConstraintError(
                f"{table.name}: compacting would lose, double or change rows"
            )
        for job in up_to_date_jobs:
            txn.mark_seen(job, table)
    return row_count


def get_table_size_bytes(warehouse: Warehouse, table: Table) -> int:
    """Return the total size in bytes of a table's current files."""
    return sum(
        files.get_size_bytes(warehouse.spark, path)
        for path in warehouse.snapshot().folders(table)
    )


def with_file_numbers(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return a table's rows with a ``file_no`` column, numbering files by their minimum key."""
    df = warehouse.read(table).withColumn("_file", input_file_name())
    min_keys = scratch.materialize(
        df.groupBy("_file").agg(F.min(table.key).alias("_lowest"))
    )
    file_numbers = scratch.materialize(
        add_row_numbers(min_keys, [], ["_lowest"], "file_no")
    )
    return df.join(file_numbers, "_file").select(*table.columns, "file_no")


def archive_events(warehouse: Warehouse, cutoff: datetime) -> int:
    """Archive RAW events before ``cutoff`` that are already in the fact table and return the count.

    Staging rebuilds no longer read archived events. RAW and the archive are updated atomically, so
    readers always find an event in exactly one of them.
    """
    is_old = coalesce(col("event_ts") < timestamp_literal(cutoff), lit(False))
    with scratch.scope(), warehouse.publishing() as txn:
        txn.create(ARCHIVED_EVENTS)
        events = txn.read(RAW_EVENTS)
        old_events = events.filter(is_old)
        unmerged = scratch.materialize(
            merge.find_new_rows(old_events, txn.read(FACT_EVENTS), "event_id")
        )
        to_archive, metrics = scratch.materialize_with_metrics(
            merge.find_new_rows(old_events, unmerged, "event_id"), size=F.count("*")
        )
        if metrics["size"]:
            writes.insert_unseen(txn, ARCHIVED_EVENTS, to_archive)
            retained = events.filter(~is_old).unionByName(unmerged)
            txn.replace(RAW_EVENTS, retained, check_key=False)
    log.info("archived %d events", metrics["size"])
    return metrics["size"]


def expired_folders(
    warehouse: Warehouse, keep_versions: int = 10, prepared: str | None = None
) -> list[str]:
    """List the folders that no retained version references: superseded data and failed writes.

    Covers the table folders and the ``prepared`` CSV directory, which defaults to the warehouse's
    own. Attached data and the folders of running jobs are never included.
    """
    spark, prepared = warehouse.spark, prepared or end_to_end.get_prepared_dir(
        warehouse
    )
    table_versions = _get_latest_versions(spark, warehouse.location, keep_versions)
    csv_versions = _get_latest_versions(spark, prepared, keep_versions)
    referenced_folders = {
        folder
        for snapshot in map(warehouse.snapshot, table_versions)
        for table in snapshot.tables().values()
        for folder in snapshot.folders(table)
    } | {
        versions.read(spark, prepared, version)["users_path"].rpartition("/")[0]
        for version in csv_versions
    }
    versions_by_parent = {
        f"{warehouse.location}/*/*": table_versions,
        prepared: csv_versions,
    }
    return [
        path
        for parent, retained_versions in versions_by_parent.items()
        for path in files.glob_paths(spark, f"{parent}/{RUN_PREFIX}*")
        if path not in referenced_folders
        and parse_run_version(path) <= max(retained_versions, default=0)
    ]


def expired_notes(
    warehouse: Warehouse, keep_versions: int = 10, prepared: str | None = None
) -> list[str]:
    """List the manifests of the versions that :func:`expired_folders` treats as expired."""
    locations = (warehouse.location, prepared or end_to_end.get_prepared_dir(warehouse))
    manifests = (
        versions.list_manifests(warehouse.spark, location) for location in locations
    )
    return [
        path
        for by_version in manifests
        for path in list(by_version.values())[:-keep_versions]
    ]


def vacuum_expired(
    warehouse: Warehouse, keep_versions: int = 1, prepared: str | None = None
) -> list[str]:
    """Delete the :func:`expired_folders` written by this process and return their paths.

    Long-running jobs call this to reclaim storage once no reader needs the older versions. Folders
    written by other runs are never deleted; leave those to your storage lifecycle tooling.
    """
    expired = expired_folders(warehouse, keep_versions, prepared)
    removed = files.remove_owned_folders(warehouse.spark, expired)
    log.info("freed %d of %d expired folders", len(removed), len(expired))
    return removed


def read_all_stored_rows(
    warehouse: Warehouse, table: Table, skip_current: bool = False
) -> DataFrame:
    """Read all of a table's files that are still in storage, both current and superseded.

    Set ``skip_current`` to exclude the current rows if the caller already reads them.
    """
    spark = warehouse.spark
    snapshot = warehouse.snapshot()
    df = snapshot.read(table, skip=snapshot.folders(table) if skip_current else ())
    run_folders = files.glob_paths(spark, f"{snapshot.home(table)}/{RUN_PREFIX}*")
    if stale_folders := sorted(set(run_folders).difference(snapshot.folders(table))):
        reader = spark.read.schema(table.schema).option("recursiveFileLookup", True)
        df = df.union(reader.parquet(*stale_folders))
    return df


def _checksum(df: DataFrame) -> tuple:
    """Return an order-independent checksum: the row count and the sum of the row hashes."""
    return tuple(df.agg(F.count("*"), F.sum(F.hash(*df.columns))).first())


def _get_latest_versions(spark: SparkSession, location: str, count: int) -> list[int]:
    if count < 1:
        raise ValueError("at least the current version must be kept")
    return list(versions.list_manifests(spark, location))[-count:]
