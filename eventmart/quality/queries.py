"""Data quality reports exposed as named queries over a dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from eventmart.plans import staging, star
from eventmart.plans.steps import stage_events, stage_users
from eventmart.plans.trials import (
    RAW_TABLES,
    STAR_TABLES,
    load_pending_batches,
    create_staged_warehouse,
)
from eventmart.quality import profiles, reconciliation, reports
from eventmart.sources.dataset import (
    FIRST_LOAD_LINEAGE,
    read_source_table,
    read_table,
    create_scratch_warehouse,
)
from eventmart.tables import RAW_EVENTS, RAW_USERS, STG_EVENTS, STG_USERS


def check_staging(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build staging and report its row counts, nulls, orphan events and event types."""
    return reports.build_staging_findings(create_staged_warehouse(spark, sf_dir))


def check_staging_after_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the pending batches into RAW, rebuild staging and run the four staging reports."""
    warehouse = create_scratch_warehouse(spark, sf_dir, *RAW_TABLES)
    load_pending_batches(warehouse, sf_dir)
    staging.rebuild(warehouse, FIRST_LOAD_LINEAGE)
    return reports.build_staging_findings(warehouse)


def check_dds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report row counts, orphan events and event types for the existing star schema."""
    return reports.build_star_findings(
        create_scratch_warehouse(spark, sf_dir, *STAR_TABLES)
    )


def check_dds_after_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge staging into the star schema and run the three star schema reports."""
    warehouse = create_staged_warehouse(spark, sf_dir, *STAR_TABLES)
    star.merge_staging(warehouse)
    return reports.build_star_findings(warehouse)


def stg_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the row count of each staging table, one row per table."""
    users_df = stage_users(spark, sf_dir)
    events_df = stage_events(spark, sf_dir)
    return reports.row_counts({STG_USERS.name: users_df, STG_EVENTS.name: events_df})


def stg_null_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count null user IDs, event types and timestamps in the staged events."""
    return reports.null_profile(stage_events(spark, sf_dir))


def stg_orphan_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count staged events with no matching staged user."""
    return reports.orphan_events(
        stage_events(spark, sf_dir), stage_users(spark, sf_dir)
    )


def stg_event_type_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count staged events by type, most frequent first."""
    return reports.sort_by_frequency(reports.type_counts(stage_events(spark, sf_dir)))


def dds_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the dimension and fact table row counts in a single row."""
    user_count_df, fact_count_df = (
        read_table(spark, sf_dir, name).agg(count("*").alias("cnt"))
        for name in STAR_TABLES
    )
    return fact_count_df.select(
        user_count_df.scalar().alias("dds_users"), col("cnt").alias("dds_events")
    )


def dds_orphan_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count fact rows with no matching user in the dimension."""
    users_df, facts_df = (read_table(spark, sf_dir, name) for name in STAR_TABLES)
    return reports.orphan_events(facts_df, users_df).toDF("orphan_events_dds")


def dds_event_type_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count fact rows by event type, most frequent first."""
    return reports.sort_by_frequency(
        reports.type_counts(read_table(spark, sf_dir, "fact_events"))
    )


def order_by_frequency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count RAW events by unnormalized event type, most frequent first."""
    return reports.sort_by_frequency(
        reports.type_counts(read_table(spark, sf_dir, "raw_events"))
    )


def reconcile_event_layers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each event as loaded, changed, pending, dropped or missing from RAW."""
    return reconciliation.event_statuses(
        read_table(spark, sf_dir, "raw_events"),
        read_table(spark, sf_dir, "fact_events"),
    )


def ignored_event_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find incoming events skipped as duplicates even though they differ from the retained row."""
    return reconciliation.find_ignored_conflicts(
        read_source_table(spark, sf_dir, "event_feed"),
        read_table(spark, sf_dir, "raw_events"),
    )


def dim_user_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the dimension values that the next merge would populate, set to null or overwrite."""
    return reconciliation.pending_user_changes(
        read_table(spark, sf_dir, "raw_users"), read_table(spark, sf_dir, "dim_users")
    )


def event_type_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the event type distribution of unmerged events with that of the fact table."""
    return reconciliation.type_drift(
        read_table(spark, sf_dir, "raw_events"),
        read_table(spark, sf_dir, "fact_events"),
    )


def duplicate_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find events duplicated in the fact table under different IDs."""
    return profiles.repeated_actions(read_table(spark, sf_dir, "fact_events"))


def event_type_spellings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the raw spellings that staging normalizes to each event type."""
    return profiles.type_spellings(read_table(spark, sf_dir, "raw_events"))


def raw_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile every RAW column: nulls, distinct values, padding and time range."""
    users_profile_df = profiles.column_profile(
        read_table(spark, sf_dir, "raw_users"), RAW_USERS.name
    )
    events_profile_df = profiles.column_profile(
        read_table(spark, sf_dir, "raw_events"), RAW_EVENTS.name
    )
    return users_profile_df.union(events_profile_df)


def quality_by_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count orphan, empty-type, late-arriving and future-dated fact rows by source and load."""
    users_df, facts_df = (read_table(spark, sf_dir, name) for name in STAR_TABLES)
    return profiles.load_quality(facts_df, users_df)


def daily_volume_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each day's event count with the trailing 7-day median and flag outliers."""
    return profiles.volume_anomalies(read_table(spark, sf_dir, "fact_events"))
