"""Named queries that run the analyses against a dataset."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from eventmart.analytics import (
    activity,
    items,
    journeys,
    lookups,
    mart,
    sketches,
    users,
)
from eventmart.event_types import PURCHASE
from eventmart.functions.times import timestamp_literal
from eventmart.plans.trials import create_staged_warehouse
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
    STG_EVENTS,
    STG_USERS,
)


def lookup_user_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ordered event histories of the 100 most recently active users."""
    user_ids = lookups.get_recently_active_user_ids(_read_users(spark, sf_dir))
    return lookups.get_user_histories(_read_facts(spark, sf_dir), user_ids)


def lookup_time_range(
    spark: SparkSession,
    sf_dir: str,
    start: datetime = datetime(2023, 11, 23, 18),
    end: datetime = datetime(2023, 11, 28, 6),
) -> DataFrame:
    """Return the facts in a time range."""
    warehouse = create_scratch_warehouse(spark, sf_dir, "fact_events")
    return lookups.read_events_between(warehouse, FACT_EVENTS, start, end)


def lookup_staged_events(
    spark: SparkSession,
    sf_dir: str,
    start: datetime = datetime(2024, 1, 10, 18),
    end: datetime = datetime(2024, 1, 12, 6),
) -> DataFrame:
    """Build staging, then look up events for the most active orphan user and for a time range."""
    warehouse = create_staged_warehouse(spark, sf_dir)
    events = warehouse.read(STG_EVENTS)
    orphan_ids = lookups.get_top_orphan_user_ids(events, warehouse.read(STG_USERS))
    by_user = lookups.filter_events_by_users(events, orphan_ids).withColumn(
        "lookup", lit("user")
    )
    by_time = lookups.read_events_between(warehouse, STG_EVENTS, start, end)
    matched_events = by_user.union(by_time.withColumn("lookup", lit("time")))
    return matched_events.select("lookup", *EVENT_COLUMNS)


def lookup_event_type(
    spark: SparkSession, sf_dir: str, event_type: str = PURCHASE
) -> DataFrame:
    """Return the facts of one event type, enriched with current user attributes."""
    return lookups.get_enriched_facts_by_type(
        _read_facts(spark, sf_dir), _read_users(spark, sf_dir), event_type
    )


def daily_activity_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the daily summary without the latest load, then apply that load incrementally."""
    warehouse = create_scratch_warehouse(spark, sf_dir, "fact_events")
    latest_load_ts = (
        warehouse.read(FACT_EVENTS).agg(F.max("load_ts")).first()[0]
        or FIRST_LOAD_LINEAGE.load_ts
    )
    mart.rebuild_summary(warehouse, before=latest_load_ts)
    mart.apply_load(warehouse, latest_load_ts)
    is_affected = col("last_load_ts") == timestamp_literal(latest_load_ts)
    return (
        warehouse.read(mart.DAILY_ACTIVITY)
        .withColumn("touched", is_affected)
        .drop("last_load_ts")
    )


def rolling_active_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count daily, weekly and monthly active users and new users for each day with facts."""
    return activity.active_users(_read_facts(spark, sf_dir))


def country_type_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count events and users for every combination of month, country and event type."""
    return activity.month_country_type_totals(
        _read_facts(spark, sf_dir), _read_users(spark, sf_dir)
    )


def user_activity_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's volume, recency, purchases, top event type and longest daily streak."""
    return activity.user_profiles(
        _read_facts(spark, sf_dir), _read_users(spark, sf_dir)
    )


def weekly_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the share of each weekly cohort that is active in each subsequent week."""
    return activity.retention_by_week(_read_facts(spark, sf_dir))


def user_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each user's events, splitting at inactivity gaps longer than 30 minutes."""
    return journeys.sessions(_read_facts(spark, sf_dir))


def conversion_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count users who add to cart and then purchase within a week, by date of first view."""
    return journeys.funnel(_read_facts(spark, sf_dir))


def event_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count transitions between consecutive event types in user histories."""
    return journeys.transitions(_read_facts(spark, sf_dir))


def peak_rate_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 100 users with the most events in any one-minute window."""
    return journeys.fastest_users(_read_facts(spark, sf_dir))


def user_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and return the version history of email and country from the pending feed batches."""
    warehouse = create_scratch_warehouse(spark, sf_dir)
    users.rebuild_history(warehouse, read_source_table(spark, sf_dir, "user_feed"))
    return warehouse.read(users.USER_HISTORY)


def events_with_country_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each fact with the user's country as of the event time."""
    user_feed = read_source_table(spark, sf_dir, "user_feed")
    return users.with_country_at_event_time(_read_facts(spark, sf_dir), user_feed)


def link_users_by_email(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link user ids by shared email across the dimension, RAW and the pending feed batches."""
    tables = (
        read_table(spark, sf_dir, name)
        for name in ("dim_users", "raw_users", "user_feed")
    )
    return users.link_by_email(*tables)


def sample_users_with_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract a 10% user sample of the star schema and return each sampled user's event count."""
    sample_warehouse = create_scratch_warehouse(spark, sf_dir)
    users.extract_sample(
        create_scratch_warehouse(spark, sf_dir, "dim_users", "fact_events"),
        sample_warehouse,
    )
    event_counts = sample_warehouse.read(FACT_EVENTS).groupBy("user_id").count()
    sampled_users = sample_warehouse.read(DIM_USERS).join(
        event_counts, "user_id", "left"
    )
    return sampled_users.select("user_id", zeroifnull("count").alias("events"))


def approx_active_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct users per day, per month and overall from stored daily sketches."""
    warehouse = create_scratch_warehouse(spark, sf_dir, "fact_events")
    sketches.update_daily_user_sketches(warehouse)
    return sketches.estimate_active_users(warehouse)


def approx_gap_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate quantiles of the time since the user's previous event, by event type."""
    return sketches.gap_quantiles(_read_facts(spark, sf_dir))


def approx_heavy_visitors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the heavy-hitter visitor ids in the exports, with their estimated row counts."""
    return sketches.find_heavy_hitters(_read_clicks(spark, sf_dir))


def item_conversion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count views, cart additions, purchases and buyers for each item."""
    return items.compute_item_conversion(_read_clicks(spark, sf_dir))


def abandoned_carts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each add-to-cart event as purchased, removed or abandoned within one day."""
    return items.classify_cart_outcomes(_read_clicks(spark, sf_dir))


def items_bought_together(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return item pairs that co-occur in transactions, with their lift."""
    return items.find_co_purchased_items(_read_clicks(spark, sf_dir))


def rank_items_by_navigation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each item's PageRank in the visitor navigation graph."""
    return items.compute_item_pagerank(_read_clicks(spark, sf_dir))


def _read_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "fact_events")


def _read_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "dim_users")


def _read_clicks(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "clickstream")
