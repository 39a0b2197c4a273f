"""Batch jobs exposed as named queries. Each runs on a scratch warehouse and returns its result."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from eventmart.lineage import Lineage
from eventmart.operators import constraints
from eventmart.plans import (
    dirty_files,
    drills,
    erasure,
    known_ids,
    maintenance,
    mending,
    raw,
    raw_exports,
    raw_strict,
    setup,
    staging,
    star,
    writes,
)
from eventmart.plans.trials import (
    QUARANTINE_TABLES,
    RAW_TABLES,
    STAR_TABLES,
    count_by_lineage,
    load_pending_batches,
    union_users_and_events,
    create_staged_warehouse,
    read_users_and_events,
)
from eventmart.quality import profiles
from eventmart.sources.dataset import (
    FIRST_LOAD_LINEAGE,
    SECOND_LOAD_LINEAGE,
    read_source_table,
    read_table,
    create_scratch_warehouse,
)
from eventmart.sources.scratch import materialize
from eventmart.tables import (
    ARCHIVED_EVENTS,
    DIM_USERS,
    EVENT_COLUMNS,
    FACT_EVENTS,
    QUARANTINED_EVENTS,
    QUARANTINED_USERS,
    LAYER_TABLES,
    RAW_EVENTS,
    RAW_USERS,
    STG_EVENTS,
    STG_USERS,
    Table,
)


def create_layer_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run table setup twice on a partially populated warehouse and describe each table's schema."""
    warehouse = create_scratch_warehouse(spark, sf_dir, *RAW_TABLES, "dim_users")
    setup.create_tables(warehouse)
    setup.create_tables(warehouse)
    return setup.describe_tables(warehouse)


def load_raw_strict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the pending batches, stopping each at a missing id, and return each batch's outcome."""
    runs = raw_strict.load_strict(
        create_scratch_warehouse(spark, sf_dir, *RAW_TABLES),
        read_source_table(spark, sf_dir, "user_feed"),
        read_source_table(spark, sf_dir, "event_feed"),
    )
    return runs.drop("reason")


def load_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rejected, submitted and inserted rows per pending batch, with running totals."""
    count_dfs = (
        raw.compute_load_counts(
            read_table(spark, sf_dir, feed_name),
            read_table(spark, sf_dir, raw_name),
            table,
        )
        for feed_name, raw_name, table in (
            ("user_feed", "raw_users", RAW_USERS),
            ("event_feed", "raw_events", RAW_EVENTS),
        )
    )
    return reduce(DataFrame.union, count_dfs)


def resume_raw_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Interrupt a load during its last batch, resume it and return the RAW events."""
    warehouse = create_scratch_warehouse(spark, sf_dir, "raw_events")
    feed = read_source_table(spark, sf_dir, "event_feed")
    return drills.interrupt_raw_load(warehouse, feed, "event_feed")


def load_successive_exports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load exports into an empty RAW layer and count events lost per export as ids restart at 1."""
    exports = read_source_table(spark, sf_dir, "clickstream")
    return raw_exports.load_with_restarting_ids(
        create_scratch_warehouse(spark, sf_dir), exports
    )


def append_export_with_new_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append exports to a populated RAW layer, continuing its ids, and return the new events."""
    exports = read_source_table(spark, sf_dir, "clickstream")
    return raw_exports.append_with_new_ids(
        create_scratch_warehouse(spark, sf_dir, "raw_events"), exports
    )


def validate_export_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each export file's missing columns, malformed lines and whether it can be prepared."""
    return dirty_files.validate_exports(read_table(spark, sf_dir, "export_lines"))


def scan_export_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the dirty export files into typed rows, quarantining malformed lines."""
    lines = read_table(spark, sf_dir, "export_lines")
    return dirty_files.scan_exports(create_scratch_warehouse(spark, sf_dir), lines)


def ingest_users_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the dirty users files into RAW and return the outcome of each line."""
    lines = read_table(spark, sf_dir, "user_lines")
    return dirty_files.ingest_users(
        create_scratch_warehouse(spark, sf_dir, "raw_users"), lines
    )


def ingest_events_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert the dirty events files into RAW and return the outcome of each line."""
    lines = read_table(spark, sf_dir, "event_lines")
    return dirty_files.ingest_events(
        create_scratch_warehouse(spark, sf_dir, "raw_events"), lines
    )


def approx_known_event_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Use a Bloom filter to flag the incoming event ids that may already exist in RAW."""
    warehouse = create_scratch_warehouse(spark, sf_dir, "raw_events")
    known_ids.refresh_filter(warehouse)
    return known_ids.probe_feed(warehouse, read_table(spark, sf_dir, "event_feed"))


def primary_key_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the null and duplicate keys that cause a plain insert of each feed to fail."""
    warehouse = create_scratch_warehouse(spark, sf_dir)
    batch_aggs = F.min("batch_no").alias("first_batch"), F.max("batch_no").alias(
        "last_batch"
    )

    def find_violations(feed_name: str, table: Table) -> DataFrame:
        feed = read_table(spark, sf_dir, feed_name)
        rejected = feed.limit(0) if writes.try_insert(warehouse, table, feed) else feed
        violations = constraints.find_key_violations(rejected, table.key, *batch_aggs)
        return violations.select(lit(feed_name).alias("table_name"), "*")

    return find_violations("user_feed", RAW_USERS).union(
        find_violations("event_feed", RAW_EVENTS)
    )


def not_null_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the RAW events that violate NOT NULL on an unfiltered insert into staging."""
    events = read_table(spark, sf_dir, "raw_events")
    accepted = writes.try_insert(
        create_scratch_warehouse(spark, sf_dir),
        STG_EVENTS,
        FIRST_LOAD_LINEAGE.stamp(events),
    )
    rejected = events.limit(0) if accepted else events
    return constraints.find_null_violations(rejected, list(EVENT_COLUMNS))


def insert_with_defaults(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the staged users after one insert with default lineage and one with explicit lineage."""
    warehouse = create_scratch_warehouse(spark, sf_dir)
    raw_users = read_table(spark, sf_dir, "raw_users")
    dim_only_users = read_table(spark, sf_dir, "dim_users").join(
        raw_users, "user_id", "left_anti"
    )
    staging.insert(warehouse, STG_USERS, raw_users, FIRST_LOAD_LINEAGE)
    staging.insert(warehouse, STG_USERS, dim_only_users, FIRST_LOAD_LINEAGE)
    return warehouse.read(STG_USERS)


def build_staging(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild staging from RAW and return both staging tables."""
    return read_users_and_events(
        create_staged_warehouse(spark, sf_dir), STG_USERS, STG_EVENTS
    )


def incremental_staging(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the pending batches into RAW, update staging incrementally and return its two tables."""
    warehouse = create_staged_warehouse(spark, sf_dir)
    load_pending_batches(warehouse, sf_dir)
    staging.catch_up(warehouse, SECOND_LOAD_LINEAGE)
    return read_users_and_events(warehouse, STG_USERS, STG_EVENTS).drop("source")


def build_dds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge staging into the star schema and return the dimension and fact tables."""
    warehouse = create_staged_warehouse(spark, sf_dir, *STAR_TABLES)
    star.merge_staging(warehouse)
    return read_users_and_events(warehouse, DIM_USERS, FACT_EVENTS)


def recover_dds_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the star schema's visible state before a load, after it fails and after a retry."""
    return drills.interrupt_star_load(
        create_scratch_warehouse(spark, sf_dir, *RAW_TABLES, *STAR_TABLES),
        FIRST_LOAD_LINEAGE,
    )


def rerun_dds_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the same RAW data twice and count the star schema's rows by lineage after each run."""
    warehouse = create_scratch_warehouse(spark, sf_dir, *RAW_TABLES, *STAR_TABLES)
    count_dfs = []
    for run_no, lineage in enumerate(
        (FIRST_LOAD_LINEAGE, SECOND_LOAD_LINEAGE), start=1
    ):
        staging.rebuild(warehouse, lineage)
        star.merge_staging(warehouse)
        count_dfs.append(
            count_by_lineage(warehouse).select(lit(run_no).alias("run_no"), "*")
        )
    return reduce(DataFrame.union, count_dfs)


def cluster_fact_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster the fact table by day, event type and user, and return a profile of each day."""
    warehouse = create_scratch_warehouse(spark, sf_dir, "fact_events")
    maintenance.compact(warehouse, FACT_EVENTS)
    return profiles.day_contents(warehouse.read(FACT_EVENTS))


def backfill_orphan_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the dimension with users that appear only in the fact table and return them."""
    lineage = Lineage(star.INFERRED_SOURCE, FIRST_LOAD_LINEAGE.load_ts)
    return star.backfill_orphans(
        create_scratch_warehouse(spark, sf_dir, *STAR_TABLES), lineage
    )


def repair_user_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extend each user's activity span to cover all their fact rows and return the spans."""
    return star.repair_spans(create_scratch_warehouse(spark, sf_dir, *STAR_TABLES))


def reload_quarantined_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply each run of corrections, then return both RAW tables and the ids still quarantined."""
    warehouse = create_scratch_warehouse(spark, sf_dir, *RAW_TABLES, *QUARANTINE_TABLES)
    corrections = materialize(read_table(spark, sf_dir, "quarantine_mends"), "run_no")
    for (run_no,) in sorted(corrections.select("run_no").distinct().collect()):
        mending.reload(warehouse, corrections.filter(col("run_no") == run_no))
    result = read_users_and_events(warehouse, RAW_USERS, RAW_EVENTS)
    for label, table in (
        ("quarantine.users", QUARANTINED_USERS),
        ("quarantine.events", QUARANTINED_EVENTS),
    ):
        quarantined_ids = (
            warehouse.read(table)
            .select(lit(label), "reject_id")
            .toDF("table_name", "id")
        )
        result = result.unionByName(quarantined_ids, allowMissingColumns=True)
    return result


def recover_refused_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each quarantined timestamp leniently and return its parse status and value."""
    return mending.recover_times(
        create_scratch_warehouse(spark, sf_dir, *QUARANTINE_TABLES)
    )


def archive_raw_events(
    spark: SparkSession, sf_dir: str, cutoff: datetime = datetime(2024, 1, 1)
) -> DataFrame:
    """Archive old RAW events already in the fact table and return every event with its location."""
    warehouse = create_scratch_warehouse(spark, sf_dir, "raw_events", "fact_events")
    maintenance.archive_events(warehouse, cutoff)
    retained = warehouse.read(RAW_EVENTS).withColumn("stored_in", lit("raw"))
    return retained.union(
        warehouse.read(ARCHIVED_EVENTS).withColumn("stored_in", lit("archive"))
    )


def erase_users(
    spark: SparkSession,
    sf_dir: str,
    addresses: Sequence[str] = ("nobody@mail.example",),
) -> DataFrame:
    """Erase users by email and return the key and user id of each row left in the six tables."""
    warehouse = create_staged_warehouse(spark, sf_dir, *STAR_TABLES)
    # Erasure cannot delete attached files, so copy their data into the warehouse first.
    with warehouse.publishing() as txn:
        for table in filter(txn.attached, LAYER_TABLES.values()):
            txn.replace(table, txn.read(table), check_key=False)
    erasure.erase_users(warehouse, addresses)
    snapshot = warehouse.snapshot()
    remaining_dfs = (
        snapshot.read(table).select(lit(name), table.key, "user_id")
        for name, table in LAYER_TABLES.items()
    )
    return reduce(
        DataFrame.union,
        (df.toDF("table_name", "id", "user_id") for df in remaining_dfs),
    )
