"""Shared helpers for named queries that run a job on a scratch warehouse and return the result."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from eventmart.plans import raw, staging
from eventmart.sources.dataset import (
    FIRST_LOAD_LINEAGE,
    read_source_table,
    create_scratch_warehouse,
)
from eventmart.sources.warehouse import Warehouse
from eventmart.tables import DIM_USERS, FACT_EVENTS, LINEAGE_COLUMNS, Table

RAW_TABLES = ("raw_users", "raw_events")
STAR_TABLES = ("dim_users", "fact_events")
QUARANTINE_TABLES = ("quarantined_users", "quarantined_events")


def create_staged_warehouse(
    spark: SparkSession, sf_dir: str, *extra_tables: str
) -> Warehouse:
    """Create a scratch warehouse with RAW and ``extra_tables``, then build staging from RAW."""
    warehouse = create_scratch_warehouse(spark, sf_dir, *RAW_TABLES, *extra_tables)
    staging.rebuild(warehouse, FIRST_LOAD_LINEAGE)
    return warehouse


def load_pending_batches(warehouse: Warehouse, sf_dir: str) -> None:
    """Load the dataset's user and event feeds into RAW."""
    with warehouse.publishing() as txn:
        raw.load_users(
            txn, read_source_table(warehouse.spark, sf_dir, "user_feed"), "user_feed"
        )
        raw.load_events(
            txn, read_source_table(warehouse.spark, sf_dir, "event_feed"), "event_feed"
        )


def count_by_lineage(warehouse: Warehouse) -> DataFrame:
    """Count the rows in the dimension and fact tables by source and load timestamp."""
    snapshot = warehouse.snapshot()
    lineage_dfs = (
        snapshot.read(table).select(
            lit(table.name).alias("table_name"), *LINEAGE_COLUMNS
        )
        for table in (DIM_USERS, FACT_EVENTS)
    )
    combined_df = reduce(DataFrame.union, lineage_dfs)
    return combined_df.groupBy(*combined_df.columns).agg(count("*").alias("cnt"))


def read_users_and_events(
    warehouse: Warehouse, users: Table, events: Table
) -> DataFrame:
    """Read a layer's two published tables and combine them with :func:`union_users_and_events`."""
    snapshot = warehouse.snapshot()
    return union_users_and_events(
        users.name, snapshot.read(users), events.name, snapshot.read(events)
    )


def union_users_and_events(
    users_name: str, users_df: DataFrame, events_name: str, events_df: DataFrame
) -> DataFrame:
    """Union users and events, adding a ``table_name`` label and each row's primary key as ``id``."""
    users_df = users_df.withColumns(
        {"table_name": lit(users_name), "id": col("user_id")}
    )
    events_df = events_df.withColumns(
        {"table_name": lit(events_name), "id": col("event_id")}
    )
    value_cols = [
        "email",
        "country",
        "created_at",
        "updated_at",
        "user_id",
        "event_type",
        "event_ts",
    ]
    lineage_cols = [name for name in LINEAGE_COLUMNS if name in users_df.columns]
    combined_df = users_df.unionByName(events_df, allowMissingColumns=True)
    return combined_df.select("table_name", "id", *value_cols, *lineage_cols)
