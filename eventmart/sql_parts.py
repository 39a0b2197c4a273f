"""Shared fragments of the DuckDB reference SQL that defines expected results independently of Spark.

The full statements are in the ``*_sql`` module next to each query module. They expect each table
of a dataset to be registered as a view of the same name.
"""

from eventmart.functions.text import MISSING_TOKENS
from eventmart.lineage import DEFAULT_SOURCE

FIRST_LOAD_TS = "TIMESTAMP '2024-02-01 00:00:00'"
SECOND_LOAD_TS = "TIMESTAMP '2024-02-02 00:00:00'"
LINEAGE_EXPRS = f"'{DEFAULT_SOURCE}' AS source, {FIRST_LOAD_TS} AS load_ts"
IS_VALID_EVENT = (
    "event_id IS NOT NULL AND user_id IS NOT NULL"
    " AND event_type IS NOT NULL AND event_ts IS NOT NULL"
)

_MISSING_TOKEN_LITERALS = ", ".join(f"'{token}'" for token in MISSING_TOKENS)


def null_if_missing(expr: str) -> str:
    """Return SQL that replaces missing-value tokens in ``expr`` with null."""
    return f"CASE WHEN {expr} NOT IN ({_MISSING_TOKEN_LITERALS}) THEN {expr} END"


def trim_to_null(expr: str) -> str:
    """Return SQL that trims spaces from ``expr`` and replaces an empty result with null."""
    return f"nullif(trim({expr}, ' '), '')"


def normalize_text(expr: str) -> str:
    """Return SQL that trims spaces from ``expr`` and lowercases it."""
    return f"lower(trim({expr}, ' '))"


def staged_users_sql(users: str) -> str:
    """Return a subquery that applies the staging transformations to a RAW users table."""
    return f"""(
        SELECT user_id, {trim_to_null("email")} AS email, {trim_to_null("country")} AS country,
               created_at, updated_at, {LINEAGE_EXPRS}
        FROM {users})"""


def staged_events_sql(events: str) -> str:
    """Return a subquery that applies the staging transformations to a RAW events table."""
    return f"""(
        SELECT event_id, user_id, {normalize_text("event_type")} AS event_type, event_ts, {LINEAGE_EXPRS}
        FROM {events} WHERE {IS_VALID_EVENT})"""


def merge_by_key(preferred: str, fallback: str, key: str) -> str:
    """Return a subquery of all ``preferred`` rows plus ``fallback`` rows with an unmatched key."""
    return f"""(
        SELECT * FROM {preferred}
        UNION ALL BY NAME
        SELECT * FROM {fallback} WHERE {key} NOT IN (SELECT {key} FROM {preferred}))"""


def union_users_and_events_sql(
    users_name: str, users: str, events_name: str, events: str, extra_columns: str = ""
) -> str:
    """Return a query that unions users and events; ``extra_columns`` extends the select list."""
    return f"""
        SELECT table_name, id, email, country, created_at, updated_at,
               user_id, event_type, event_ts {extra_columns}
        FROM (SELECT '{users_name}' AS table_name, user_id AS id, * FROM {users}
              UNION ALL BY NAME
              SELECT '{events_name}' AS table_name, event_id AS id, * FROM {events})"""


FEED_USERS = f"""(
    SELECT batch_no, row_pos, user_id, {null_if_missing("email")} AS email, {null_if_missing("country")} AS country,
           created_at, updated_at
    FROM user_feed)"""
FEED_EVENTS = f"""(
    SELECT batch_no, row_pos, event_id, user_id, {null_if_missing("event_type")} AS event_type, event_ts
    FROM event_feed)"""
LATEST_FEED_USERS = f"""(
    SELECT * EXCLUDE (batch_no, row_pos) FROM {FEED_USERS} WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY batch_no DESC, row_pos DESC) = 1)"""
EARLIEST_FEED_EVENTS = f"""(
    SELECT * EXCLUDE (batch_no, row_pos) FROM {FEED_EVENTS}
    WHERE event_id IS NOT NULL AND user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY batch_no, row_pos) = 1)"""
LOADED_USERS = merge_by_key(LATEST_FEED_USERS, "raw_users", "user_id")
LOADED_EVENTS = merge_by_key("raw_events", EARLIEST_FEED_EVENTS, "event_id")

STAGED_USERS = staged_users_sql("raw_users")
STAGED_EVENTS = staged_events_sql("raw_events")
MERGED_USERS = merge_by_key(STAGED_USERS, "dim_users", "user_id")
MERGED_EVENTS = merge_by_key("fact_events", STAGED_EVENTS, "event_id")

EXPORT_ROWS = f"""(
    SELECT export_no, row_pos, visitorid AS user_id, {null_if_missing("event")} AS event_type,
           epoch_ms("timestamp") AS event_ts
    FROM clickstream)"""
PREPARED_EVENTS = f"""(
    SELECT row_number() OVER (ORDER BY row_pos) AS event_id, user_id, event_type, event_ts
    FROM {EXPORT_ROWS})"""
PREPARED_USERS = f"""(
    SELECT user_id, NULL::VARCHAR AS email, NULL::VARCHAR AS country,
           min(event_ts) AS created_at, max(event_ts) AS updated_at
    FROM {EXPORT_ROWS} WHERE user_id IS NOT NULL GROUP BY user_id)"""
