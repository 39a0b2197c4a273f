"""Item-level analyses of the clickstream export, since the warehouse does not store item ids."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    struct,
    try_divide,
    try_subtract,
    when,
)

from eventmart.event_types import ADD_TO_CART, PURCHASE, REMOVE_FROM_CART, VIEW
from eventmart.functions.nulls import all_not_null
from eventmart.functions.text import normalize_text
from eventmart.functions.times import MILLISECOND
from eventmart.operators.asof import join_as_of
from eventmart.operators.cooccurrence import count_cooccurrences
from eventmart.operators.ordered import add_previous_value
from eventmart.operators.pagerank import pagerank
from eventmart.operators.sessions import DEFAULT_SESSION_GAP
from eventmart.sources.scratch import materialize


def select_valid_interactions(clicks: DataFrame) -> DataFrame:
    """Return the rows with a non-null visitor id, item id and timestamp."""
    return clicks.filter(all_not_null(["visitorid", "itemid", "timestamp"]))


def compute_item_conversion(clicks: DataFrame) -> DataFrame:
    """Compute views, cart additions, purchases and the visitor conversion rate for each item."""
    metric_types = {"views": VIEW, "carts": ADD_TO_CART, "purchases": PURCHASE}
    visitor_id = col("visitorid")
    return (
        _with_event_type(clicks)
        .filter(col("itemid").isNotNull())
        .groupBy("itemid", visitor_id)
        .agg(
            *(
                count_if(col("type") == event_type).alias(name)
                for name, event_type in metric_types.items()
            )
        )
        .groupBy("itemid")
        .agg(
            *(F.sum(name).alias(name) for name in metric_types),
            count(visitor_id).alias("visitors"),
            count(when(col("purchases") > 0, visitor_id)).alias("buyers"),
        )
        .withColumn("buyer_share", try_divide("buyers", "visitors"))
    )


def classify_cart_outcomes(
    clicks: DataFrame, max_wait: timedelta = timedelta(days=1)
) -> DataFrame:
    """Classify each add-to-cart event as ``purchased``, ``removed`` or ``abandoned``.

    The outcome is the visitor's next purchase or removal of the item, if it occurs within
    ``max_wait``. A purchase takes precedence over a removal with the same timestamp.
    """
    join_keys = ["visitorid", "itemid"]
    # Reverse the timestamp order so that the backward as-of join finds the next event instead.
    events = _with_event_type(select_valid_interactions(clicks)).withColumn(
        "backwards", bitwise_not("timestamp")
    )
    cart_adds = events.filter(col("type") == ADD_TO_CART)
    outcome_events = (
        events.filter(col("type").isin(PURCHASE, REMOVE_FROM_CART))
        .groupBy(*join_keys, "backwards", col("timestamp").alias("closed_at"))
        .agg(bool_or(col("type") == PURCHASE).alias("bought"))
    )
    cart_adds = materialize(
        cart_adds.select("row_pos", *join_keys, "timestamp", "backwards")
    )
    wait_ms = try_subtract("closed_at", "timestamp")
    is_within_window = wait_ms <= max_wait // MILLISECOND
    outcome = when(col("bought"), "purchased").otherwise("removed")
    return join_as_of(
        cart_adds, outcome_events, join_keys, "backwards", "row_pos"
    ).select(
        "row_pos",
        *join_keys,
        when(is_within_window, outcome).otherwise("abandoned").alias("outcome"),
        when(is_within_window, wait_ms).alias("wait_ms"),
    )


def find_co_purchased_items(clicks: DataFrame) -> DataFrame:
    """Return item pairs that co-occur in a transaction, with their counts and ``lift``."""
    baskets = materialize(clicks.select("transactionid", "itemid").dropna().distinct())
    basket_count = baskets.agg(count_distinct("transactionid")).scalar()
    pairs = count_cooccurrences(baskets, "transactionid", "itemid")
    lift = (col("both") / col("with_a")) * (basket_count / col("with_b"))
    return pairs.withColumn("lift", lift).toDF(
        "item_a", "item_b", "baskets", "baskets_a", "baskets_b", "lift"
    )


def build_item_transitions(clicks: DataFrame) -> DataFrame:
    """Return each interaction with the visitor's previous item and the time elapsed since it."""
    interactions = select_valid_interactions(clicks).select(
        "visitorid", "itemid", "timestamp", "row_pos"
    )
    lag_fields = struct("itemid", "timestamp")
    return add_previous_value(
        interactions, ["visitorid"], ["timestamp", "row_pos"], lag_fields, "earlier"
    ).select(
        "visitorid",
        "itemid",
        col("earlier.itemid").alias("came_from"),
        try_subtract("timestamp", "earlier.timestamp").alias("after_ms"),
    )


def compute_item_pagerank(
    clicks: DataFrame, max_gap: timedelta = DEFAULT_SESSION_GAP
) -> DataFrame:
    """Compute PageRank over transitions between different items at most ``max_gap`` apart."""
    is_transition = (col("came_from") != col("itemid")) & (
        col("after_ms") <= max_gap // MILLISECOND
    )
    source = when(is_transition, col("came_from"))
    edges = materialize(
        build_item_transitions(clicks)
        .groupBy(source.alias("source"), col("itemid").alias("target"))
        .agg(count("*").alias("weight"))
    )
    incoming_weight = when(col("source").isNotNull(), col("weight")).otherwise(0)
    in_weights = (
        edges.groupBy("target").agg(F.sum(incoming_weight)).toDF("itemid", "in_weight")
    )
    scores = pagerank(edges).withColumnRenamed("node", "itemid")
    return scores.join(in_weights.hint("merge"), "itemid")


def _with_event_type(clicks: DataFrame) -> DataFrame:
    return clicks.withColumn("type", normalize_text(col("event")))
