"""User history, identity resolution and sampling, to complement the overwrite-only user load."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from eventmart.functions.nulls import is_distinct_from
from eventmart.functions.text import normalize_text
from eventmart.operators.asof import join_as_of
from eventmart.operators.components import connected_components
from eventmart.operators.merge import last_per_key
from eventmart.operators.skew import join_lookup
from eventmart.plans.staging import clean_users
from eventmart.sources.scratch import materialize
from eventmart.sources.warehouse import Warehouse
from eventmart.tables import DIM_USERS, FACT_EVENTS, FEED_ORDER_COLUMNS, Table

USER_HISTORY = Table(
    "dds.user_history",
    {
        "user_id": "bigint",
        "version_no": "int",
        "email": "string",
        "country": "string",
        "from_batch": "int",
        "to_batch": "int",
    },
    required=("user_id", "version_no", "from_batch"),
)


def rebuild_history(warehouse: Warehouse, user_feed: DataFrame) -> None:
    """Rebuild the SCD Type 2 history of email and country, with each version's valid batch range."""
    valid_rows = user_feed.filter(col("user_id").isNotNull()).drop(
        "created_at", "updated_at"
    )
    latest_per_batch = clean_users(
        last_per_key(valid_rows, ["user_id", "batch_no"], ["row_pos"])
    )
    # Each user now has at most one row per batch, which bounds the window partition size.
    user_window = Window.partitionBy("user_id").orderBy("batch_no")
    attrs = struct("email", "country")
    versions = (
        latest_per_batch.withColumn(
            "changed", is_distinct_from(attrs, lag(attrs).over(user_window))
        )
        .filter("changed")
        .withColumns(
            {
                "version_no": row_number().over(user_window),
                "from_batch": col("batch_no"),
                "to_batch": lead("batch_no").over(user_window),
            }
        )
    )
    with warehouse.publishing() as txn:
        txn.replace(USER_HISTORY, versions)


def with_country_at_event_time(facts: DataFrame, user_feed: DataFrame) -> DataFrame:
    """As-of join each fact to the country from its user's latest update at or before the event."""
    updates = clean_users(user_feed).select(
        "user_id", "updated_at", "country", *FEED_ORDER_COLUMNS
    )
    versions = last_per_key(
        updates, ["user_id", "updated_at"], FEED_ORDER_COLUMNS
    ).select(
        "user_id",
        col("updated_at").alias("event_ts"),
        col("updated_at").alias("version_ts"),
        "country",
    )
    events = facts.select("event_id", "user_id", "event_ts")
    return join_as_of(events, versions, ["user_id"], "event_ts", "event_id").drop(
        "event_ts"
    )


def link_by_email(*user_tables: DataFrame) -> DataFrame:
    """Group user ids that share an email, directly or transitively, under their smallest id."""
    email = when(col("email").contains("@"), normalize_text(col("email")))
    user_emails = materialize(
        reduce(
            DataFrame.union, (users.select("user_id", "email") for users in user_tables)
        )
        .filter(col("user_id").isNotNull())
        .withColumn("email", email)
        .distinct()
    )
    # Linking each user to the email's smallest user id connects them all with one edge per user.
    valid_emails = user_emails.filter(col("email").isNotNull())
    min_user_ids = valid_emails.groupBy("email").agg(
        F.min("user_id").alias("first_user")
    )
    edges = join_lookup(valid_emails, min_user_ids, "email", spread_by="user_id").drop(
        "email"
    )

    non_roots = connected_components(edges).toDF("user_id", "person_id")
    group_sizes = non_roots.groupBy("person_id").agg(
        (count("*") + 1).alias("group_size")
    )
    roots = (
        user_emails.select("user_id")
        .distinct()
        .join(non_roots, "user_id", "left_anti")
        .withColumn("person_id", col("user_id"))
        .join(group_sizes, "person_id", "left")
        .fillna({"group_size": 1})
    )
    members = join_lookup(non_roots, group_sizes, "person_id", spread_by="user_id")
    return roots.unionByName(members).select("user_id", "person_id", "group_size")


def extract_sample(
    source: Warehouse, target: Warehouse, fraction: float = 0.1, seed: int = 0
) -> None:
    """Copy a ``fraction`` of the users and all their facts, preserving referential integrity.

    Sampling hashes the user id and seed, so it is deterministic and most facts are filtered out at
    scan time.
    """
    snapshot = source.snapshot()
    is_sampled = _is_user_sampled(fraction, seed)
    with target.publishing() as txn:
        txn.replace(
            DIM_USERS, snapshot.read(DIM_USERS).filter(is_sampled), check_key=False
        )
        user_ids = txn.read(DIM_USERS).select("user_id")
        candidates = snapshot.read(FACT_EVENTS).filter(is_sampled)
        facts = join_lookup(
            candidates, user_ids, "user_id", spread_by="event_id", how="left_semi"
        )
        txn.replace(FACT_EVENTS, facts, check_key=False)


def _is_user_sampled(fraction: float, seed: int) -> Column:
    uniform = xxhash64("user_id", lit(seed)) / 2.0**64 + 0.5
    return uniform < fraction
