"""Individual batch job steps exposed as named queries, so each can be inspected in isolation."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from eventmart.functions import cells, nulls, text, times
from eventmart.lineage import Lineage
from eventmart.operators import constraints
from eventmart.operators.ordered import add_row_numbers
from eventmart.plans import (
    database_export,
    maintenance,
    prepare,
    raw,
    staging,
    star,
    writes,
)
from eventmart.plans.trials import (
    RAW_TABLES,
    STAR_TABLES,
    count_by_lineage,
    create_staged_warehouse,
)
from eventmart.sources import csv_files, csv_lines, scratch, views
from eventmart.sources.database import embedded_database
from eventmart.sources.dataset import (
    FIRST_LOAD_LINEAGE,
    read_source_table,
    read_table,
    create_scratch_warehouse,
)
from eventmart.tables import (
    DIM_USERS,
    EVENT_COLUMNS,
    FACT_EVENTS,
    RAW_EVENTS,
    RAW_USERS,
    STG_EVENTS,
    USER_COLUMNS,
)


def require_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sorted names of the required columns missing from each users file's header."""
    headers_df = csv_lines.read_headers(
        read_table(spark, sf_dir, "user_lines"), cells.USERS_LAYOUT
    )
    return headers_df.select("file_name", "missing_columns")


def cast_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the event ID from each data line of the events files; null if missing or invalid."""
    return _parse_event_column(spark, sf_dir, "event_id")


def parse_timestamp(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the timestamp from each data line of the events files; null if missing or invalid."""
    return _parse_event_column(spark, sf_dir, "event_ts")


def missing_tokens_to_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the user feed, converting missing-value tokens such as ``N/A`` to null."""
    return read_source_table(spark, sf_dir, "user_feed")


def epoch_ms_to_timestamp(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each clickstream row's epoch milliseconds and the corresponding UTC timestamp."""
    event_ts = times.epoch_ms_to_timestamp(col("timestamp")).alias("event_ts")
    return read_table(spark, sf_dir, "clickstream").select(
        "row_pos", "timestamp", event_ts
    )


def project_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the user ID, event type and timestamp of each clickstream row."""
    return prepare.project_events(read_source_table(spark, sf_dir, "clickstream"))


def assign_event_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign consecutive IDs to the clickstream events in file order."""
    events_df = prepare.project_events(
        read_source_table(spark, sf_dir, "clickstream"), "row_pos"
    )
    return add_row_numbers(events_df, [], ["row_pos"], "event_id").select(
        *EVENT_COLUMNS
    )


def user_activity_span(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first and last event timestamp for each clickstream visitor."""
    return prepare.activity_spans(project_events(spark, sf_dir)).drop("events")


def project_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive user records from the clickstream exports."""
    return prepare.project_users(user_activity_span(spark, sf_dir))


def order_users_by_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sort the prepared users by ID, the order in which they are written."""
    return project_users(spark, sf_dir).orderBy("user_id")


def write_prepared_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the RAW users to CSV and read them back."""
    path = f"{scratch.create_scoped_folder(spark, 'csv')}/users"
    users_df = read_table(spark, sf_dir, "raw_users")
    observation = Observation()
    csv_files.write(
        users_df.observe(observation, csv_files.count_multiline_rows(users_df)), path
    )
    csv_format = csv_files.CsvFormat(
        [""], multi_line=observation.get["line_breaks"] > 0
    )
    return csv_files.scan(spark, path, cells.USERS_LAYOUT, csv_format).select(
        *USER_COLUMNS
    )


def upsert_raw_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the pending user batches into RAW and return the resulting table."""
    warehouse = create_scratch_warehouse(spark, sf_dir, "raw_users")
    with warehouse.publishing() as txn:
        raw.load_users(txn, read_source_table(spark, sf_dir, "user_feed"), "user_feed")
    return warehouse.read(RAW_USERS)


def insert_raw_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert the pending event batches into RAW and return the resulting table."""
    warehouse = create_scratch_warehouse(spark, sf_dir, "raw_events")
    with warehouse.publishing() as txn:
        raw.load_events(
            txn, read_source_table(spark, sf_dir, "event_feed"), "event_feed"
        )
    return warehouse.read(RAW_EVENTS)


def scan_layer_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Query the fact table through its registered SQL view."""
    views.register_in_session(
        create_scratch_warehouse(spark, sf_dir, *STAR_TABLES).snapshot()
    )
    return spark.sql("SELECT * FROM dds_fact_events")


def write_jdbc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the user dimension to an embedded database over JDBC and read it back."""
    with embedded_database(spark) as database:
        warehouse = create_scratch_warehouse(spark, sf_dir, "dim_users")
        database_export.export_tables(warehouse, database, [DIM_USERS])
        return scratch.materialize(database.read(spark, DIM_USERS))


def enforce_primary_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find null and duplicate event IDs in the event feed."""
    return constraints.find_key_violations(
        read_table(spark, sf_dir, "event_feed"), "event_id"
    )


def enforce_not_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the RAW events that violate each NOT NULL constraint in staging."""
    return read_table(spark, sf_dir, "raw_events").agg(
        *constraints.null_counts(EVENT_COLUMNS)
    )


def apply_column_defaults(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the RAW events with the staging column defaults applied."""
    return constraints.with_defaults(
        read_table(spark, sf_dir, "raw_events"), FIRST_LOAD_LINEAGE.columns()
    )


def null_indicator(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return 1/0 null indicators for each RAW event's user ID, event type and timestamp."""
    indicators = (
        nulls.null_indicator(col(name)).alias(f"null_{name}")
        for name in ("user_id", "event_type", "event_ts")
    )
    return read_table(spark, sf_dir, "raw_events").select("event_id", *indicators)


def blank_to_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trim each RAW user's email and country, converting blank values to null."""
    cleaned_cols = (
        text.blank_to_null(col(name)).alias(name) for name in ("email", "country")
    )
    return read_table(spark, sf_dir, "raw_users").select("user_id", *cleaned_cols)


def normalize_event_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize each RAW event's type using the staging rules."""
    event_type = text.normalize_text(col("event_type")).alias("event_type")
    return read_table(spark, sf_dir, "raw_events").select("event_id", event_type)


def filter_valid_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the RAW events that pass staging validation."""
    return staging.valid_events(read_table(spark, sf_dir, "raw_events"))


def stamp_lineage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the user dimension with its lineage columns set to those of a new load."""
    return FIRST_LOAD_LINEAGE.stamp(read_table(spark, sf_dir, "dim_users"))


def load_timestamp(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stamp the RAW tables with the current time, then count rows and distinct load timestamps."""
    lineage = Lineage()
    load_ts_dfs = (
        lineage.stamp(read_table(spark, sf_dir, name)).select("load_ts")
        for name in RAW_TABLES
    )
    return DataFrame.union(*load_ts_dfs).agg(
        count("*").alias("stamped_rows"), count_distinct("load_ts").alias("load_times")
    )


def stage_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean the RAW users and add lineage columns."""
    return FIRST_LOAD_LINEAGE.stamp(
        staging.clean_users(read_table(spark, sf_dir, "raw_users"))
    )


def stage_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter and clean the RAW events and add lineage columns."""
    return FIRST_LOAD_LINEAGE.stamp(
        staging.clean_events(read_table(spark, sf_dir, "raw_events"))
    )


def full_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overwrite a previously loaded staging events table from RAW and return the result."""
    warehouse = create_scratch_warehouse(spark, sf_dir)
    with warehouse.publishing() as txn:
        txn.attach(STG_EVENTS, f"{sf_dir}/fact_events.parquet")
    with warehouse.publishing() as txn:
        txn.replace(STG_EVENTS, stage_events(spark, sf_dir))
    return warehouse.read(STG_EVENTS)


def merge_dim_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the staged users into the dimension and return the resulting table."""
    warehouse = create_scratch_warehouse(spark, sf_dir, "dim_users")
    with warehouse.publishing() as txn:
        writes.upsert(txn, DIM_USERS, stage_users(spark, sf_dir))
    return warehouse.read(DIM_USERS)


def append_fact_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append new staged events to the fact table and return the resulting table."""
    warehouse = create_scratch_warehouse(spark, sf_dir, "fact_events")
    with warehouse.publishing() as txn:
        writes.insert_unseen(txn, FACT_EVENTS, stage_events(spark, sf_dir))
    return warehouse.read(FACT_EVENTS)


def publish_dds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge staging into the star schema and count the published rows by lineage."""
    warehouse = create_staged_warehouse(spark, sf_dir, *STAR_TABLES)
    star.merge_staging(warehouse)
    return count_by_lineage(warehouse)


def cluster_event_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact the fact table, clustering by date, event type and user, and read it back."""
    warehouse = create_scratch_warehouse(spark, sf_dir, "fact_events")
    maintenance.compact(warehouse, FACT_EVENTS)
    return warehouse.read(FACT_EVENTS)


def _parse_event_column(spark: SparkSession, sf_dir: str, column: str) -> DataFrame:
    lines_df = read_table(spark, sf_dir, "event_lines")
    layout = {column: cells.EVENTS_LAYOUT[column]}
    parsed_df = csv_lines.parse(
        lines_df, csv_lines.read_headers(lines_df, layout), layout
    )
    return parsed_df.select("line_pos", column)
