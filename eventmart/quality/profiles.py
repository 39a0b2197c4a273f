"""Table-level data profiling: value statistics and anomaly checks."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    count_distinct,
    count_if,
    date_add,
    explode,
    get,
    inline,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    trim,
    when,
    zeroifnull,
)

from eventmart.functions.nulls import all_not_null
from eventmart.functions.text import normalize_text
from eventmart.functions.times import to_event_date
from eventmart.tables import EVENT_COLUMNS

LATE_ARRIVAL_THRESHOLD = timedelta(hours=48)
BASELINE_DAYS = 7


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row per column, in a single scan: nulls, distinct values, padding and time range."""
    column_stats = array(
        *(_build_column_profile(name, data_type) for name, data_type in df.dtypes)
    )
    profile_df = df.agg(column_stats.alias("columns"))
    return profile_df.select(lit(table_name).alias("table_name"), inline("columns"))


def type_spellings(raw_events: DataFrame) -> DataFrame:
    """Return each raw event type spelling, its normalized value and that value's variant count."""
    spellings_df = (
        raw_events.filter(F.col("event_type").isNotNull())
        .groupBy(F.col("event_type").alias("spelling"))
        .agg(
            F.count("*").alias("cnt"),
            count_if(all_not_null(EVENT_COLUMNS)).alias("staged_cnt"),
        )
        .withColumn("event_type", normalize_text(F.col("spelling")))
    )
    variant_count = F.count("*").over(Window.partitionBy("event_type"))
    return spellings_df.select(
        "spelling", "event_type", "cnt", "staged_cnt", variant_count.alias("spellings")
    )


def repeated_actions(facts: DataFrame) -> DataFrame:
    """Find duplicate events: the same user, type and timestamp under different surrogate keys."""
    return (
        facts.groupBy("user_id", "event_type", "event_ts")
        .agg(
            F.count("*").alias("copies"),
            F.min("event_id").alias("first_event_id"),
            F.max("event_id").alias("last_event_id"),
            count_distinct("load_ts").alias("loads"),
        )
        .filter(F.col("copies") > 1)
    )


def load_quality(
    facts: DataFrame,
    dim_users: DataFrame,
    late_after: timedelta = LATE_ARRIVAL_THRESHOLD,
) -> DataFrame:
    """Count orphan, empty-type, late-arriving and future-dated events by source and load."""
    quality_checks = {
        "empty_types": F.col("event_type") == "",
        "late_events": F.col("load_ts") - F.col("event_ts") > lit(late_after),
        "future_events": F.col("event_ts") > F.col("load_ts"),
    }
    per_user_df = facts.groupBy("source", "load_ts", "user_id").agg(
        F.count("*").alias("events"),
        *(
            count_if(condition).alias(name)
            for name, condition in quality_checks.items()
        ),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )
    known_users_df = dim_users.select("user_id", lit(True).alias("known"))
    orphan_count = when(F.col("known"), 0).otherwise(F.col("events"))
    return (
        per_user_df.join(known_users_df, "user_id", "left")
        .groupBy("source", "load_ts")
        .agg(
            F.sum("events").alias("events"),
            F.count("*").alias("users"),
            F.sum(orphan_count).alias("orphan_events"),
            *(F.sum(name).alias(name) for name in quality_checks),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )


def day_contents(facts: DataFrame) -> DataFrame:
    """Summarize the fact table by date: event, user and type counts, and timestamp and ID ranges."""
    return facts.groupBy(to_event_date("event_ts").alias("event_date")).agg(
        F.count("*").alias("events"),
        count_distinct("user_id").alias("users"),
        count_distinct("event_type").alias("types"),
        count_if(F.col("event_type") == "").alias("empty_types"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        F.min("event_id").alias("min_event_id"),
        F.max("event_id").alias("max_event_id"),
    )


def volume_anomalies(facts: DataFrame, factor: float = 2) -> DataFrame:
    """Flag days whose event count is over ``factor`` times above or below the trailing 7-day median.

    Each daily count is exploded onto the next seven days, which also yields rows for empty days.
    """
    exploded_df = (
        facts.groupBy(to_event_date("event_ts").alias("day"))
        .count()
        .withColumn("ahead", explode(sequence(lit(0), lit(BASELINE_DAYS))))
    )
    current_count = when(F.col("ahead") == 0, F.col("count"))
    prior_count = when(F.col("ahead") > 0, F.col("count"))
    # Empty days are absent from the list but would sort last, so too few counts means a median of 0.
    median = get(sort_array(collect_list(prior_count), asc=False), BASELINE_DAYS // 2)
    daily_df = exploded_df.groupBy(date_add("day", "ahead").alias("event_date")).agg(
        zeroifnull(F.sum(current_count)).alias("cnt"),
        zeroifnull(median).alias("baseline"),
    )
    count, baseline = F.col("cnt"), F.col("baseline")
    flag = (
        when(baseline == 0, "no_baseline")
        .when(count > baseline * factor, "high")
        .when(count * factor < baseline, "low")
        .otherwise("ok")
    )
    return daily_df.withColumn("flag", flag)


def _build_column_profile(name: str, data_type: str) -> Column:
    col = F.col(name)
    string_col = col if data_type == "string" else lit(None).cast("string")
    timestamp_col = (
        col if data_type == "timestamp_ntz" else lit(None).cast("timestamp_ntz")
    )
    is_string = lit(data_type == "string")
    is_blank = trim(string_col) == ""
    return struct(
        lit(name).alias("column_name"),
        F.count("*").alias("row_count"),
        count_if(col.isNull()).alias("null_count"),
        count_distinct(col).alias("distinct_count"),
        when(is_string, count_if(is_blank)).alias("blank_count"),
        when(is_string, count_if(~is_blank & (trim(string_col) != string_col))).alias(
            "padded_count"
        ),
        F.max(length(string_col)).alias("max_length"),
        F.min(timestamp_col).alias("min_time"),
        F.max(timestamp_col).alias("max_time"),
    )
