"""User activity metrics: active users, retention, rollups and user profiles.

Every analysis first aggregates the fact table to one row per user and day, week or month. This
bounds the size of each user's window partition by the number of calendar days.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    grouping,
    lag,
    lead,
    least,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    trunc,
    unix_date,
    when,
    zeroifnull,
)

from eventmart.event_types import PURCHASE
from eventmart.functions.times import to_event_date


def aggregate_user_days(facts: DataFrame) -> DataFrame:
    """Return event and purchase counts and first and last timestamps per user and ``day``."""
    return facts.groupBy("user_id", to_event_date("event_ts").alias("day")).agg(
        count("*").alias("events"),
        count_if(col("event_type") == PURCHASE).alias("purchases"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )


def active_users(facts: DataFrame, windows: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Count new users and exact active users over trailing ``windows`` for each day with facts.

    On any date, a user is counted through their latest active day on or before it. Each active day
    therefore covers the interval until the user's next one, which allows exploding aggregated
    counts across dates instead of individual users.
    """
    days_to_next = datediff(lead("day").over(_user_day_window()), "day")
    interval_counts = (
        aggregate_user_days(facts)
        .select(
            "day",
            least(days_to_next, lit(max(windows))).alias("lasts"),
            lag("day").over(_user_day_window()).isNull().alias("is_first"),
        )
        .groupBy("day", "lasts")
        .agg(count("*").alias("users"), count_if("is_first").alias("new_users"))
        .withColumn("age", explode(sequence(lit(0), col("lasts") - 1)))
    )
    age_days = col("age")
    user_count = col("users")
    return (
        interval_counts.groupBy(date_add("day", "age").alias("event_date"))
        .agg(
            *(
                F.sum(when(age_days < days, user_count)).alias(f"users_{days}d")
                for days in windows
            ),
            F.sum(when(age_days == 0, col("new_users"))).alias("new_users"),
        )
        .filter(col("new_users").isNotNull())
    )


def retention_by_week(facts: DataFrame) -> DataFrame:
    """Compute the share of each cohort active ``week_no`` weeks later. Weeks start on Monday."""
    user_weeks = facts.select(
        "user_id", trunc(to_event_date("event_ts"), "week").alias("week")
    ).distinct()
    week_no = (datediff("week", "cohort_week") / 7).cast("int")
    # Every user is active in their cohort week, so the maximum weekly count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_week", week_no.alias("week_no"))
        .agg(count("*").alias("active_users"))
        .withColumn("cohort_users", cohort_size)
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def month_country_type_totals(facts: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Compute a cube of event counts and exact distinct users over month, country and event type.

    ``rolled_up`` is the grouping id bitmask: 4 for month, 2 for country and 1 for event type. Each
    user has one country, so users are deduplicated only by month and type, then summed across
    countries.
    """
    month = trunc(to_event_date("event_ts"), "month").alias("event_month")
    user_cols = ["user_id", "country"]
    grouping_sets = [["event_month", "event_type"], ["event_month"], ["event_type"], []]
    partial_grouping_id = 4 * grouping("event_month") + grouping("event_type")
    group_cols = ["left_out", "event_month", "event_type"]
    return (
        facts.groupBy("user_id", month, "event_type")
        .count()
        .join(dim_users.select(*user_cols), "user_id", "left")
        .groupingSets(
            [user_cols + cols for cols in grouping_sets],
            *user_cols,
            "event_month",
            "event_type",
        )
        .agg(partial_grouping_id.alias("left_out"), F.sum("count").alias("events"))
        .groupingSets([[*group_cols, "country"], group_cols], *group_cols, "country")
        .agg(
            (col("left_out") + 2 * grouping("country")).alias("rolled_up"),
            F.sum("events").alias("events"),
            count("*").alias("users"),
        )
        .select("rolled_up", "event_month", "country", "event_type", "events", "users")
    )


def user_profiles(facts: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Summarize volume, purchases, recency, top type and longest streak per user in either table."""
    # Gaps and islands: date minus row number is constant within a run of consecutive days.
    streak_id = unix_date("day") - row_number().over(_user_day_window())
    agg_exprs = [
        F.sum("events").alias("events"),
        F.sum("purchases").alias("purchases"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    ]
    user_activity = (
        aggregate_user_days(facts)
        .withColumn("streak", streak_id)
        .groupBy("user_id", "streak")
        .agg(*agg_exprs, count("*").alias("days"))
        .groupBy("user_id")
        .agg(
            *agg_exprs,
            F.sum("days").alias("active_days"),
            F.max("days").alias("longest_streak"),
        )
    )
    top_event_types = (
        facts.groupBy("user_id", "event_type")
        .count()
        .groupBy("user_id")
        .agg(
            min_by("event_type", struct(-col("count"), "event_type")).alias("top_type")
        )
    )
    known_users = dim_users.select("user_id", "country", lit(True).alias("known"))
    count_cols = ("events", "purchases", "active_days", "longest_streak")
    return (
        user_activity.join(top_event_types, "user_id")
        .join(known_users, "user_id", "full")
        .select(
            "user_id",
            col("known").isNotNull().alias("known_user"),
            "country",
            *(zeroifnull(name).alias(name) for name in count_cols),
            "first_ts",
            "last_ts",
            "top_type",
        )
    )


def _user_day_window() -> WindowSpec:
    return Window.partitionBy("user_id").orderBy("day")
