"""DuckDB SQL equivalents of the queries in :mod:`eventmart.quality.queries`."""

from eventmart.sql_parts import (
    FEED_EVENTS,
    EARLIEST_FEED_EVENTS,
    IS_VALID_EVENT,
    LOADED_EVENTS,
    LOADED_USERS,
    MERGED_EVENTS,
    MERGED_USERS,
    STAGED_EVENTS,
    STAGED_USERS,
    normalize_text,
    merge_by_key,
    staged_events_sql,
)


def _orphan_and_type_counts_sql(users: str, events: str, orphan_label: str) -> str:
    return f"""
        SELECT 'orphans', '{orphan_label}', count(*), NULL
        FROM {events} ANTI JOIN {users} USING (user_id)
        UNION ALL
        SELECT 'event_types', event_type, count(*),
               (row_number() OVER (ORDER BY count(*) DESC, event_type))::INT
        FROM {events} GROUP BY event_type"""


def staging_findings_sql(users: str, events: str) -> str:
    """Build the SQL for the staging reports: row counts, nulls, orphan events and event types."""
    return f"""
        SELECT 'row_counts' AS report, 'stg.users' AS item, count(*) AS cnt, NULL::INT AS place
        FROM {users}
        UNION ALL SELECT 'row_counts', 'stg.events', count(*), NULL FROM {events}
        UNION ALL
        SELECT 'nulls', unnest(['null_user_id', 'null_event_type', 'null_event_ts']),
               unnest([sum((user_id IS NULL)::INT), sum((event_type IS NULL)::INT),
                       sum((event_ts IS NULL)::INT)])::BIGINT, NULL
        FROM {events}
        UNION ALL {_orphan_and_type_counts_sql(users, events, "orphan_events")}"""


def star_findings_sql(users: str, events: str) -> str:
    """Build the SQL for the star schema reports: row counts, orphan events and event types."""
    return f"""
        SELECT 'row_counts' AS report, 'dds_users' AS item, count(*) AS cnt, NULL::INT AS place
        FROM {users}
        UNION ALL SELECT 'row_counts', 'dds_events', count(*), NULL FROM {events}
        UNION ALL {_orphan_and_type_counts_sql(users, events, "orphan_events_dds")}"""


CHECK_STAGING_SQL = staging_findings_sql(STAGED_USERS, STAGED_EVENTS)

CHECK_STAGING_AFTER_DELIVERIES_SQL = staging_findings_sql(
    LOADED_USERS, staged_events_sql(LOADED_EVENTS)
)

CHECK_DDS_SQL = star_findings_sql("dim_users", "fact_events")

CHECK_DDS_AFTER_MERGE_SQL = star_findings_sql(MERGED_USERS, MERGED_EVENTS)

STG_ROW_COUNTS_SQL = f"""
    SELECT item AS table_name, cnt FROM ({CHECK_STAGING_SQL}) WHERE report = 'row_counts'"""

STG_NULL_PROFILE_SQL = f"""
    SELECT max(cnt) FILTER (item = 'null_user_id') AS null_user_id,
           max(cnt) FILTER (item = 'null_event_type') AS null_event_type,
           max(cnt) FILTER (item = 'null_event_ts') AS null_event_ts
    FROM ({CHECK_STAGING_SQL}) WHERE report = 'nulls'"""

STG_ORPHAN_EVENTS_SQL = f"""
    SELECT cnt AS orphan_events FROM ({CHECK_STAGING_SQL}) WHERE report = 'orphans'"""

STG_EVENT_TYPE_COUNTS_SQL = f"""
    SELECT item AS event_type, cnt FROM ({CHECK_STAGING_SQL})
    WHERE report = 'event_types' ORDER BY place"""

DDS_ROW_COUNTS_SQL = f"""
    SELECT max(cnt) FILTER (item = 'dds_users') AS dds_users,
           max(cnt) FILTER (item = 'dds_events') AS dds_events
    FROM ({CHECK_DDS_SQL}) WHERE report = 'row_counts'"""

DDS_ORPHAN_EVENTS_SQL = f"""
    SELECT cnt AS orphan_events_dds FROM ({CHECK_DDS_SQL}) WHERE report = 'orphans'"""

DDS_EVENT_TYPE_COUNTS_SQL = f"""
    SELECT item AS event_type, cnt FROM ({CHECK_DDS_SQL})
    WHERE report = 'event_types' ORDER BY place"""

ORDER_BY_FREQUENCY_SQL = """
    SELECT event_type, count(*) AS cnt FROM raw_events
    GROUP BY ALL ORDER BY cnt DESC, event_type NULLS FIRST"""

RECONCILE_EVENT_LAYERS_SQL = f"""
    WITH compared AS (
        SELECT event_id,
               raw.event_id IS NOT NULL AS in_raw, fact.event_id IS NOT NULL AS in_fact,
               event_id IN (SELECT event_id FROM {STAGED_EVENTS}) AS is_valid,
               concat_ws(',',
                   if(raw.user_id = fact.user_id, NULL, 'user_id'),
                   if({normalize_text("raw.event_type")} = fact.event_type, NULL, 'event_type'),
                   if(raw.event_ts = fact.event_ts, NULL, 'event_ts')) AS unequal
        FROM raw_events AS raw FULL JOIN fact_events AS fact USING (event_id))
    SELECT event_id,
           CASE WHEN NOT in_raw THEN 'fact_only'
                WHEN NOT in_fact THEN if(is_valid, 'pending', 'dropped')
                ELSE if(unequal = '', 'same', 'differs') END AS status,
           if(status = 'differs', unequal, NULL) AS differing
    FROM compared"""

_RETAINED_EVENTS = merge_by_key(
    "(SELECT *, 'stored' AS kept_from FROM raw_events)",
    f"(SELECT *, 'feed' AS kept_from FROM {EARLIEST_FEED_EVENTS})",
    "event_id",
)

IGNORED_EVENT_CONFLICTS_SQL = f"""
    SELECT DISTINCT row_pos, event_id, kept_from,
           sent.user_id IS DISTINCT FROM kept.user_id AS user_differs,
           sent.event_type IS DISTINCT FROM kept.event_type AS type_differs,
           sent.event_ts IS DISTINCT FROM kept.event_ts AS time_differs,
           (kept.user_id IS NULL OR kept.event_type IS NULL OR kept.event_ts IS NULL)
           AND sent.event_type IS NOT NULL AND sent.event_ts IS NOT NULL AS completes
    FROM {FEED_EVENTS} AS sent JOIN {_RETAINED_EVENTS} AS kept USING (event_id)
    WHERE sent.user_id IS NOT NULL AND (user_differs OR type_differs OR time_differs)"""

DIM_USER_CHANGES_SQL = f"""
    WITH pairs AS (
        SELECT user_id, unnest(['email', 'country', 'created_at', 'updated_at']) AS attribute,
               unnest([dim.email, dim.country, NULL, NULL]) AS old_text,
               unnest([stg.email, stg.country, NULL, NULL]) AS new_text,
               unnest([NULL, NULL, dim.created_at, dim.updated_at]) AS old_time,
               unnest([NULL, NULL, stg.created_at, stg.updated_at]) AS new_time
        FROM dim_users AS dim JOIN {STAGED_USERS} AS stg USING (user_id))
    SELECT user_id, attribute,
           CASE WHEN old_text IS NULL AND old_time IS NULL THEN 'filled'
                WHEN new_text IS NULL AND new_time IS NULL THEN 'erased'
                WHEN new_time < old_time THEN 'earlier'
                WHEN new_time > old_time THEN 'later'
                ELSE 'replaced' END AS change_kind,
           old_text, new_text, old_time, new_time
    FROM pairs WHERE old_text IS DISTINCT FROM new_text OR old_time IS DISTINCT FROM new_time"""

EVENT_TYPE_DRIFT_SQL = f"""
    WITH counts AS (
        SELECT event_type, count(*) FILTER (is_stored) AS stored_cnt,
               count(*) FILTER (NOT is_stored) AS incoming_cnt
        FROM (SELECT event_type, event_id IN (SELECT event_id FROM fact_events) AS is_stored
              FROM {MERGED_EVENTS})
        GROUP BY event_type),
    shares AS (
        SELECT *, stored_cnt / nullif(sum(stored_cnt) OVER (), 0) AS stored_share,
               incoming_cnt / nullif(sum(incoming_cnt) OVER (), 0) AS incoming_share,
               CASE WHEN stored_cnt = 0 THEN 'new' WHEN incoming_cnt = 0 THEN 'absent'
                    ELSE 'both' END AS status
        FROM counts)
    SELECT *, if(status = 'both', incoming_share / stored_share, NULL) AS share_ratio FROM shares"""

DUPLICATE_EVENTS_SQL = """
    SELECT user_id, event_type, event_ts, count(*) AS copies, min(event_id) AS first_event_id,
           max(event_id) AS last_event_id, count(DISTINCT load_ts) AS loads
    FROM fact_events GROUP BY ALL HAVING count(*) > 1"""

EVENT_TYPE_SPELLINGS_SQL = f"""
    SELECT spelling, {normalize_text("spelling")} AS event_type, cnt, staged_cnt,
           count(*) OVER (PARTITION BY {normalize_text("spelling")}) AS spellings
    FROM (SELECT event_type AS spelling, count(*) AS cnt,
                 count(*) FILTER ({IS_VALID_EVENT}) AS staged_cnt
          FROM raw_events WHERE event_type IS NOT NULL GROUP BY ALL)"""


def _column_profile_sql(table: str, column: str, kind: str) -> str:
    text_metrics = f"""
        count(*) FILTER (regexp_full_match({column}, ' *')),
        count(*) FILTER (NOT regexp_full_match({column}, ' *')
                         AND (prefix({column}, ' ') OR suffix({column}, ' '))),
        max(length({column}))::INT"""
    return f"""
        SELECT 'raw.{table}', '{column}', count(*), count(*) - count({column}),
               count(DISTINCT {column}), {text_metrics if kind == "text" else "NULL, NULL, NULL"},
               {f"min({column}), max({column})" if kind == "time" else "NULL, NULL"}
        FROM raw_{table}"""


RAW_COLUMN_PROFILE_SQL = f"""
    SELECT * FROM (
        {_column_profile_sql("users", "user_id", "id")}
        UNION ALL {_column_profile_sql("users", "email", "text")}
        UNION ALL {_column_profile_sql("users", "country", "text")}
        UNION ALL {_column_profile_sql("users", "created_at", "time")}
        UNION ALL {_column_profile_sql("users", "updated_at", "time")}
        UNION ALL {_column_profile_sql("events", "event_id", "id")}
        UNION ALL {_column_profile_sql("events", "user_id", "id")}
        UNION ALL {_column_profile_sql("events", "event_type", "text")}
        UNION ALL {_column_profile_sql("events", "event_ts", "time")}
    ) AS profile(table_name, column_name, row_count, null_count, distinct_count,
                 blank_count, padded_count, max_length, min_time, max_time)"""

QUALITY_BY_LOAD_SQL = """
    SELECT source, load_ts, count(*) AS events, count(DISTINCT user_id) AS users,
           count(*) FILTER (user_id NOT IN (SELECT user_id FROM dim_users)) AS orphan_events,
           count(*) FILTER (event_type = '') AS empty_types,
           count(*) FILTER (event_ts < load_ts - INTERVAL 48 HOUR) AS late_events,
           count(*) FILTER (event_ts > load_ts) AS future_events,
           min(event_ts) AS first_ts, max(event_ts) AS last_ts
    FROM fact_events GROUP BY source, load_ts"""

DAILY_VOLUME_ANOMALIES_SQL = """
    WITH daily AS (SELECT event_ts::DATE AS day, count(*) AS cnt FROM fact_events GROUP BY ALL),
    weeks AS (
        SELECT event_date, back, coalesce(cnt, 0) AS cnt
        FROM (SELECT event_date, unnest(range(8))::INT AS back
              FROM (SELECT DISTINCT day + unnest(range(8))::INT AS event_date FROM daily))
        LEFT JOIN daily ON day = event_date - back),
    compared AS (
        SELECT event_date, max(cnt) FILTER (back = 0) AS cnt,
               quantile_disc(cnt, 0.5) FILTER (back > 0) AS baseline
        FROM weeks GROUP BY event_date)
    SELECT *, CASE WHEN baseline = 0 THEN 'no_baseline' WHEN cnt > 2 * baseline THEN 'high'
                   WHEN cnt < baseline / 2 THEN 'low' ELSE 'ok' END AS flag
    FROM compared"""
