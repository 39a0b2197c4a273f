"""CLI subcommands.

Each function is a subcommand: its docstring is the help text, and :mod:`eventmart.cli` maps its
parameters to command-line arguments by name. A returned DataFrame is displayed or saved.
"""

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from eventmart import warehouse_reports
from eventmart.functions.cells import EVENTS_LAYOUT, USERS_LAYOUT
from eventmart.lineage import Lineage
from eventmart.named_queries import MODEL_QUERIES, NAMED_QUERIES
from eventmart.plans import (
    database_export,
    dirty_files,
    end_to_end,
    erasure,
    maintenance,
    mending,
    prepare,
    raw,
    raw_strict,
    setup,
    staging,
    star,
)
from eventmart.quality import reports
from eventmart.sources import csv_lines, views
from eventmart.sources.csv_files import CsvFormat
from eventmart.sources.database import Database
from eventmart.sources.warehouse import Warehouse
from eventmart.streaming import ingest, landing
from eventmart.streaming.runner import StreamJob
from eventmart.tables import LAYER_TABLES


def create_tables(warehouse: Warehouse) -> DataFrame:
    """Create any missing layer tables and describe all tables."""
    setup.create_tables(warehouse)
    return setup.describe_tables(warehouse)


def attach(warehouse: Warehouse, table: str, folder: str) -> None:
    """Validate existing Parquet data and attach it to a layer table without copying it."""
    setup.attach_parquet(warehouse, LAYER_TABLES[table], folder)


def prepare_export(
    spark: SparkSession, export: str, folder: str, first_id: int, form: CsvFormat
) -> None:
    """Split a clickstream export into a users CSV and an events CSV, and print their paths."""
    prepared = prepare.split_export(spark, export, folder, first_id, form)
    print(prepared.users_path, prepared.events_path)


def load_raw(warehouse: Warehouse, users: str, events: str, form: CsvFormat) -> None:
    """Load a users CSV and an events CSV into RAW, quarantining rows without an id."""
    raw.load_csv(warehouse, users, events, form)


def load_raw_strict(
    warehouse: Warehouse, users: str, events: str, form: CsvFormat
) -> None:
    """Load a users CSV and an events CSV into RAW, failing on the first chunk with a missing id."""
    raw_strict.load_csv(warehouse, users, events, form)


def build_staging(warehouse: Warehouse, lineage: Lineage) -> None:
    """Rebuild both staging tables from RAW."""
    staging.rebuild(warehouse, lineage)


def update_staging(warehouse: Warehouse, lineage: Lineage) -> None:
    """Incrementally update staging from RAW, setting lineage only on new and changed rows."""
    staging.catch_up(warehouse, lineage)


def check_staging(warehouse: Warehouse) -> DataFrame:
    """Report row counts, nulls, orphan events and event types for staging."""
    return reports.sort_findings(reports.build_staging_findings(warehouse))


def build_dds(warehouse: Warehouse) -> None:
    """Atomically merge staging into the dimension and fact tables."""
    star.merge_staging(warehouse)


def check_dds(warehouse: Warehouse) -> DataFrame:
    """Report row counts, orphan events and event types for the star schema."""
    return reports.sort_findings(reports.build_star_findings(warehouse))


def load_export(
    warehouse: Warehouse,
    export: str,
    lineage: Lineage,
    first_id: int,
    form: CsvFormat,
    incremental: bool,
) -> DataFrame:
    """Run the full pipeline on a clickstream export and report data quality."""
    findings = end_to_end.load_export(
        warehouse, export, lineage, first_id, form, incremental
    )
    return reports.sort_findings(findings)


def load_delivery(
    warehouse: Warehouse,
    users: str,
    events: str,
    lineage: Lineage,
    form: CsvFormat,
    incremental: bool,
) -> DataFrame:
    """Run the full pipeline on a users CSV and an events CSV and report data quality."""
    findings = end_to_end.load_delivery(
        warehouse, users, events, lineage, form, incremental
    )
    return reports.sort_findings(findings)


def validate_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each export file in a folder is valid input for preparation."""
    return dirty_files.validate_exports(csv_lines.read_lines(spark, folder)).orderBy(
        "file_name"
    )


def ingest_users(warehouse: Warehouse, folder: str) -> DataFrame:
    """Upsert dirty users files into RAW and count their lines by outcome."""
    lines = csv_lines.read_lines(warehouse.spark, folder)
    return dirty_files.ingest_users(warehouse, lines).groupBy("outcome").count()


def ingest_events(warehouse: Warehouse, folder: str) -> DataFrame:
    """Append dirty events files to RAW and count their lines by outcome."""
    lines = csv_lines.read_lines(warehouse.spark, folder)
    return dirty_files.ingest_events(warehouse, lines).groupBy("outcome").count()


def stream_users(
    warehouse: Warehouse,
    folder: str,
    every: str | None,
    max_files: int | None,
    form: CsvFormat,
) -> None:
    """Upsert the users files that have landed in a folder since the last run."""
    stream_df = landing.csv_stream(
        warehouse.spark, folder, USERS_LAYOUT, form, max_files
    )
    ingest.load_raw_users(StreamJob(warehouse, "raw_users", every), stream_df)


def stream_events(
    warehouse: Warehouse,
    folder: str,
    every: str | None,
    max_files: int | None,
    form: CsvFormat,
) -> None:
    """Load the events files that have landed in a folder since the last run."""
    stream_df = landing.csv_stream(
        warehouse.spark, folder, EVENTS_LAYOUT, form, max_files
    )
    ingest.load_raw_events(StreamJob(warehouse, "raw_events", every), stream_df)


def hold_rejected(warehouse: Warehouse) -> None:
    """Assign a reject_id to newly quarantined rows so that they can be corrected."""
    mending.stage_rejected_rows(warehouse)


def reload_mended(warehouse: Warehouse, mends: str) -> None:
    """Apply corrections to the staged rejected rows and load those that are now valid into RAW."""
    mending.reload(warehouse, warehouse.spark.read.parquet(mends))


def recover_times(warehouse: Warehouse) -> DataFrame:
    """Reload staged rows rejected for their timestamp format, and count cells by status."""
    cells = mending.recover_times(warehouse)
    mending.reload(warehouse, warehouse.read(mending.RECOVERED_TIMES))
    return cells.groupBy("column_name", "status").count()


def archive_events(warehouse: Warehouse, cutoff: datetime) -> None:
    """Archive the RAW events before a cutoff that are already in the fact table."""
    maintenance.archive_events(warehouse, cutoff)


def erase_users(warehouse: Warehouse, addresses: list[str]) -> None:
    """Erase users and their events from all layers, and print the old folders to remove."""
    for folder in erasure.erase_users(warehouse, addresses).leftovers:
        print(folder)


def compact(warehouse: Warehouse, table: str, file_mb: int) -> None:
    """Compact a layer table into a single folder with its configured layout."""
    maintenance.compact(warehouse, LAYER_TABLES[table], file_mb * 2**20)


def list_expired(
    warehouse: Warehouse, keep_versions: int, prepared: str | None
) -> None:
    """Print the folders and metadata files that no recent version needs, for removal."""
    for find_expired in (maintenance.expired_folders, maintenance.expired_notes):
        for path in find_expired(warehouse, keep_versions, prepared):
            print(path)


def backfill_orphans(warehouse: Warehouse) -> DataFrame:
    """Backfill the dimension with users that appear only in the fact table."""
    return star.backfill_orphans(warehouse)


def repair_spans(warehouse: Warehouse) -> DataFrame:
    """Extend the dimension's activity spans to cover the fact table, and list the changed rows."""
    return star.repair_spans(warehouse).filter("changed")


def export_raw(warehouse: Warehouse, url: str | None) -> None:
    """Copy the RAW tables into a relational database."""
    database = Database(url) if url else Database.postgres(os.environ)
    database_export.export_tables(warehouse, database)


def analyze(warehouse: Warehouse, report: str) -> DataFrame:
    """Run a report or an analysis on the layer tables."""
    return warehouse_reports.run(warehouse, report)


def sql(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run a Spark SQL query over the tables, using names such as stg.events."""
    views.register_in_catalog(warehouse.snapshot())
    return warehouse.spark.sql(statement)


def list_queries() -> None:
    """Print the named queries and their descriptions."""
    for name, query_fn in NAMED_QUERIES.items():
        print(f"{name}: {query_fn.__doc__}")


def query(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """Run a named job, report or analysis on a folder of Parquet tables."""
    return NAMED_QUERIES[name](spark, folder)


def model(spark: SparkSession, kind: str, folder: str, models: str) -> DataFrame:
    """Apply a saved model to a folder of Parquet tables, training it on them first if missing."""
    return MODEL_QUERIES[kind](spark, folder, models=models)
