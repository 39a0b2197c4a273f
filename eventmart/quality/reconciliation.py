"""Reconciliation between layers: rows that a load ignored and changes the next load would make."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from eventmart.functions.nulls import is_distinct_from, all_not_null
from eventmart.functions.text import concat_matching_names, normalize_text
from eventmart.operators.merge import first_per_key, prune_to_batch, find_new_rows
from eventmart.operators.skew import join_lookup
from eventmart.plans.staging import clean_events, clean_users
from eventmart.sources.scratch import materialize, materialize_with_metrics
from eventmart.tables import FEED_ORDER_COLUMNS, USER_COLUMNS

_EVENT_VALUE_COLUMNS = ("user_id", "event_type", "event_ts")


def event_statuses(raw_events: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the reconciliation status of every event id in RAW or the fact table.

    ``status`` is ``same`` or ``differs`` (with the ``differing`` columns) for ids in both,
    ``pending`` or ``dropped`` for valid and invalid rows only in RAW, and otherwise ``fact_only``.
    """
    values = struct(*_EVENT_VALUE_COLUMNS)
    normalized = raw_events.withColumn("event_type", normalize_text(col("event_type")))
    joined = normalized.select("event_id", values.alias("raw")).join(
        facts.select("event_id", values.alias("fact")), "event_id", "full"
    )
    is_valid = all_not_null(f"raw.{name}" for name in _EVENT_VALUE_COLUMNS)
    status = (
        when(col("raw").isNull(), "fact_only")
        .when(col("fact").isNull(), when(is_valid, "pending").otherwise("dropped"))
        .when(col("raw") == col("fact"), "same")
        .otherwise("differs")
    )
    mismatches = {
        name: is_distinct_from(col("raw")[name], col("fact")[name])
        for name in _EVENT_VALUE_COLUMNS
    }
    differing = when(col("raw") != col("fact"), concat_matching_names(mismatches))
    return joined.select(
        "event_id", status.alias("status"), differing.alias("differing")
    )


def find_ignored_conflicts(feed: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Return the feed rows that a load drops as duplicates but that differ from the retained row.

    ``kept_from`` indicates whether the retained row was already ``stored`` or is the first in the
    ``feed``. ``completes`` is true if the retained row has a null and the ignored row has none, in
    which case staging loses the event.
    """
    incoming = materialize(
        feed.filter(all_not_null(["event_id", "user_id"])).distinct()
    )
    values = struct(*_EVENT_VALUE_COLUMNS)
    existing = prune_to_batch(raw_events, incoming, "event_id")
    retained = (
        first_per_key(incoming, ["event_id"], FEED_ORDER_COLUMNS)
        .join(existing.select("event_id", values.alias("stored")), "event_id", "left")
        .select(
            "event_id",
            coalesce("stored", values).alias("kept"),
            when(col("stored").isNull(), "feed").otherwise("stored").alias("kept_from"),
        )
    )
    joined = join_lookup(incoming, retained, "event_id", spread_by="row_pos")
    retained_is_complete = all_not_null(f"kept.{name}" for name in _EVENT_VALUE_COLUMNS)
    return joined.filter(values != col("kept")).select(
        "row_pos",
        "event_id",
        "kept_from",
        is_distinct_from(col("user_id"), col("kept.user_id")).alias("user_differs"),
        is_distinct_from(col("event_type"), col("kept.event_type")).alias(
            "type_differs"
        ),
        is_distinct_from(col("event_ts"), col("kept.event_ts")).alias("time_differs"),
        (all_not_null(_EVENT_VALUE_COLUMNS) & ~retained_is_complete).alias("completes"),
    )


def pending_user_changes(raw_users: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Return one row per user and attribute whose value the next merge would change."""
    attributes = [name for name in USER_COLUMNS if name != "user_id"]
    new = clean_users(raw_users).select("user_id", struct(*attributes).alias("new"))
    old = dim_users.select("user_id", struct(*attributes).alias("old"))
    return (
        new.join(old, "user_id")
        .filter(col("new") != col("old"))
        .select("user_id", inline(array(*map(_describe_attribute_change, attributes))))
        .filter(col("change_kind").isNotNull())
    )


def type_drift(raw_events: DataFrame, facts: DataFrame) -> DataFrame:
    """Compare the event type distribution of unmerged events with that of the fact table."""
    incoming = clean_events(find_new_rows(raw_events, facts, "event_id"))
    combined = facts.select("event_type", lit(True).alias("is_stored")).union(
        incoming.select("event_type", lit(False))
    )
    counts, totals = materialize_with_metrics(
        combined.groupBy("event_type").agg(
            count_if("is_stored").alias("stored_cnt"),
            count_if(~col("is_stored")).alias("incoming_cnt"),
        ),
        stored=F.sum("stored_cnt"),
        incoming=F.sum("incoming_cnt"),
    )
    stored_share = try_divide("stored_cnt", lit(totals["stored"]))
    incoming_share = try_divide("incoming_cnt", lit(totals["incoming"]))
    status = (
        when(col("stored_cnt") == 0, "new")
        .when(col("incoming_cnt") == 0, "absent")
        .otherwise("both")
    )
    return counts.withColumns(
        {
            "stored_share": stored_share,
            "incoming_share": incoming_share,
            "status": status,
            "share_ratio": when(status == "both", incoming_share / stored_share),
        }
    )


def _describe_attribute_change(attribute: str) -> Column:
    """Build a struct describing an attribute's change; ``change_kind`` is null if unchanged."""
    old = col("old")[attribute]
    new = col("new")[attribute]
    null_string = lit(None).cast("string")
    null_ts = lit(None).cast("timestamp_ntz")
    if USER_COLUMNS[attribute] == "string":
        overwrite_kind, field_values = lit("replaced"), (old, new, null_ts, null_ts)
    else:
        overwrite_kind = when(new < old, "earlier").otherwise("later")
        field_values = (null_string, null_string, old, new)
    kind = (
        when(old.isNull(), "filled")
        .when(new.isNull(), "erased")
        .otherwise(overwrite_kind)
    )
    field_names = ("old_text", "new_text", "old_time", "new_time")
    return struct(
        lit(attribute).alias("attribute"),
        when(is_distinct_from(old, new), kind).alias("change_kind"),
        *(
            value.alias(name)
            for name, value in zip(field_names, field_values, strict=True)
        ),
    )
