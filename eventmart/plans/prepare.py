"""Split a clickstream export into the users and events CSVs that the RAW loader expects."""

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from eventmart.concurrency import run_concurrently
from eventmart.functions.cells import (
    EXPORT_LAYOUT,
    Layout,
    parse_long_epoch,
    parse_text,
)
from eventmart.functions.times import epoch_ms_to_timestamp
from eventmart.sources import csv_files, files, scratch, versions
from eventmart.sources.csv_files import DEFAULT_CSV_FORMAT, CsvFormat
from eventmart.sources.file_order import SPLIT_COLUMNS, number_in_file_order
from eventmart.tables import EVENT_COLUMNS, USER_COLUMNS

log = logging.getLogger(__name__)

# Preparation accepts any integer epoch that is a valid timestamp. The item and transaction columns
# are required, to confirm that the file is an export, but their values are not validated.
PREPARATION_LAYOUT: Layout = {
    **EXPORT_LAYOUT,
    "timestamp": parse_long_epoch,
    "itemid": parse_text,
    "transactionid": parse_text,
}


@dataclass(frozen=True)
class PreparedOutput:
    """Paths and row counts of the prepared users and events datasets."""

    users_path: str
    events_path: str
    users: int
    events: int


def split_export(
    spark: SparkSession,
    export_path: str,
    output_dir: str,
    first_id: int = 1,
    csv_format: CsvFormat = DEFAULT_CSV_FORMAT,
) -> PreparedOutput:
    """Split an export into users and events and publish them under ``output_dir``."""
    with scratch.scope():
        return write_output(
            *read_export(spark, export_path, first_id, csv_format), output_dir
        )


def read_export(
    spark: SparkSession,
    export_path: str,
    first_id: int = 1,
    csv_format: CsvFormat = DEFAULT_CSV_FORMAT,
    nulls_apart: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Eagerly validate an export and return its users and its events, numbered in file order.

    Events with a null in the ``nulls_apart`` column can be read without scanning the rest.
    """
    export = csv_files.scan(spark, export_path, PREPARATION_LAYOUT, csv_format)
    projected = project_events(export, *SPLIT_COLUMNS)
    events = number_in_file_order(projected, "event_id", first_id, nulls_apart)
    users = project_users(scratch.materialize(activity_spans(events).drop("events")))
    return users, events.select(*EVENT_COLUMNS)


def write_output(
    users: DataFrame, events: DataFrame, output_dir: str
) -> PreparedOutput:
    """Write both CSV datasets, with users sorted by id, atomically replacing the previous output.

    Both are written to a new folder before :func:`get_current_output` points to them. A failure
    therefore leaves the previous output in place, and a loader never sees a mix of two versions.
    """
    spark = users.sparkSession
    version = versions.get_latest_version(spark, output_dir) + 1
    folder = versions.new_run_folder(files.qualify_path(spark, output_dir), version)
    users_path = f"{folder}/users"
    events_path = f"{folder}/events"
    row_counts = run_concurrently(
        spark,
        lambda: csv_files.write(users.orderBy("user_id"), users_path),
        lambda: csv_files.write(events, events_path),
    )
    prepared = PreparedOutput(users_path, events_path, *row_counts)
    versions.publish(spark, output_dir, version, asdict(prepared))
    log.info(
        "prepared %d users and %d events in %s", prepared.users, prepared.events, folder
    )
    return prepared


def get_current_output(spark: SparkSession, output_dir: str) -> PreparedOutput:
    """Return the output of the last successful :func:`split_export` into ``output_dir``."""
    manifest = versions.read(
        spark, output_dir, versions.get_latest_version(spark, output_dir)
    )
    if not manifest:
        raise FileNotFoundError(f"no export has been prepared in {output_dir}")
    return PreparedOutput(**manifest)


def project_events(export: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols``, then the export columns mapped to the warehouse schema."""
    return export.select(
        *passthrough_cols,
        col("visitorid").alias("user_id"),
        col("event").alias("event_type"),
        epoch_ms_to_timestamp(col("timestamp")).alias("event_ts"),
    )


def activity_spans(events: DataFrame, *within: str) -> DataFrame:
    """Return each user's first and last event time and event count, ignoring null user ids."""
    return (
        events.filter(col("user_id").isNotNull())
        .groupBy(*within, "user_id")
        .agg(
            F.min("event_ts").alias("created_at"),
            F.max("event_ts").alias("updated_at"),
            count("*").alias("events"),
        )
    )


def project_users(spans: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Build user rows from :func:`activity_spans`. Email and country are null: events lack them."""
    null_string = lit(None).cast("string")
    return spans.withColumns({"email": null_string, "country": null_string}).select(
        *USER_COLUMNS, *passthrough_cols
    )
