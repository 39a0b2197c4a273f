"""User journey analyses: sessions, funnels, event transitions and peak event rates."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    col,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from eventmart.event_types import ADD_TO_CART, PURCHASE, VIEW
from eventmart.functions.times import to_event_date, micros_between
from eventmart.operators.ordered import add_previous_value, add_preceding_sum
from eventmart.operators.sessions import DEFAULT_SESSION_GAP, sessionize
from eventmart.operators.skew import HotKeys
from eventmart.sources.scratch import materialize


def sessions(facts: DataFrame, pause: timedelta = DEFAULT_SESSION_GAP) -> DataFrame:
    """Sessionize each user's events at gaps longer than ``pause``, counting events and purchases."""
    agg_exprs = {
        "events": F.count("*"),
        "purchases": count_if(col("event_type") == PURCHASE),
    }
    return sessionize(facts, "user_id", "event_ts", pause, agg_exprs)


def funnel(facts: DataFrame, within: timedelta = timedelta(days=7)) -> DataFrame:
    """Compute the view, add-to-cart and purchase funnel by the date of each user's first view.

    Each step is the earliest matching event strictly after the previous step and no more than
    ``within`` after the first view.
    """
    event_ts = col("event_ts")
    hot_keys = HotKeys(facts, "user_id")

    def find_next_step(previous_step: DataFrame, event_type: str) -> DataFrame:
        return (
            hot_keys.join(
                facts.filter(col("event_type") == event_type), previous_step, "event_id"
            )
            .filter(
                (event_ts > col("reached_at"))
                & (event_ts - col("entered_at") <= lit(within))
            )
            .groupBy("user_id", "entered_at")
            .agg(F.min(event_ts).alias("reached_at"))
        )

    views = facts.filter(col("event_type") == VIEW)
    first_views = materialize(
        views.groupBy("user_id").agg(F.min(event_ts).alias("entered_at"))
    )
    viewed = first_views.withColumn("reached_at", col("entered_at"))
    carted = materialize(find_next_step(viewed, ADD_TO_CART))
    purchased = find_next_step(carted, PURCHASE)

    step = col("step")
    elapsed_seconds = micros_between(col("entered_at"), col("reached_at")) / 1e6
    return (
        viewed.withColumn("step", lit(VIEW))
        .unionByName(carted.withColumn("step", lit(ADD_TO_CART)))
        .unionByName(purchased.withColumn("step", lit(PURCHASE)))
        .groupBy(to_event_date("entered_at").alias("entry_date"))
        .agg(
            count_if(step == VIEW).alias("viewed"),
            count_if(step == ADD_TO_CART).alias("carted"),
            count_if(step == PURCHASE).alias("purchased"),
            (count_if(step == PURCHASE) / count_if(step == VIEW)).alias("conversion"),
            avg(when(step == PURCHASE, elapsed_seconds)).alias("mean_seconds"),
        )
    )


def with_previous_value(facts: DataFrame, column: str) -> DataFrame:
    """Add ``column`` from the user's previous event as ``previous``, dropping rows without one."""
    events = facts.select("event_id", "user_id", "event_type", "event_ts")
    lagged_events = add_previous_value(
        events, ["user_id"], ["event_ts", "event_id"], col(column), "previous"
    )
    return lagged_events.filter(col("previous").isNotNull())


def transitions(facts: DataFrame) -> DataFrame:
    """Count transitions and distinct users for each pair of consecutive event types."""
    transition_counts = (
        with_previous_value(facts, "event_type")
        .groupBy(col("previous").alias("from_type"), col("event_type").alias("to_type"))
        .agg(F.count("*").alias("cnt"), count_distinct("user_id").alias("users"))
    )
    outgoing_total = F.sum("cnt").over(Window.partitionBy("from_type"))
    return transition_counts.withColumn("share", col("cnt") / outgoing_total)


def compute_peak_event_rates(
    facts: DataFrame, window_duration: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Return each user's peak event count in a sliding window and that peak's earliest start time.

    Windows start at event timestamps. In a sweep over start times, each event adds 1 at
    ``window_duration`` before its timestamp and subtracts 1 just after its timestamp. The count for
    any window is then a running sum, however dense the burst.
    """
    event_ts = col("event_ts")
    entry_delta = struct(
        (event_ts - lit(window_duration)).alias("at"), lit(1).alias("change")
    )
    exit_delta = struct(event_ts.alias("at"), lit(-1).alias("change"))
    deltas = facts.select("user_id", "event_id", inline(array(entry_delta, exit_delta)))
    return (
        add_preceding_sum(
            deltas, ["user_id"], ["at", "change", "event_id"], col("change"), "in_span"
        )
        .filter(col("change") < 0)
        .groupBy("user_id")
        .agg(
            F.max("in_span").alias("peak"),
            min_by("at", struct(-col("in_span"), "at")).alias("peak_at"),
            F.count("*").alias("events"),
        )
    )


def fastest_users(facts: DataFrame, count: int = 100) -> DataFrame:
    """Return the top ``count`` users by :func:`compute_peak_event_rates`, to help detect crawlers."""
    sort_order = [desc("peak"), asc("user_id")]
    top_users = compute_peak_event_rates(facts).orderBy(*sort_order).limit(count)
    rank = row_number().over(Window.orderBy(*sort_order))
    return top_users.select("user_id", rank.alias("place"), "peak", "peak_at", "events")
