"""DuckDB SQL equivalents of the queries in :mod:`eventmart.plans.steps`."""

from eventmart.sources.csv_lines_sql import as_id, as_time, data_lines_sql, headers_sql
from eventmart.sql_parts import (
    FEED_USERS,
    EXPORT_ROWS,
    IS_VALID_EVENT,
    LINEAGE_EXPRS,
    LOADED_EVENTS,
    LOADED_USERS,
    MERGED_EVENTS,
    MERGED_USERS,
    PREPARED_EVENTS,
    PREPARED_USERS,
    STAGED_EVENTS,
    STAGED_USERS,
    normalize_text,
)
from eventmart.tables import USER_COLUMNS

REQUIRE_COLUMNS_SQL = f"""
    SELECT file_name, missing_columns FROM {headers_sql("user_lines", USER_COLUMNS)}"""

CAST_ID_SQL = f"""
    SELECT line_pos, if(well_formed, event_id, NULL) AS event_id
    FROM {data_lines_sql("event_lines", {"event_id": as_id})}"""

PARSE_TIMESTAMP_SQL = f"""
    SELECT line_pos, if(well_formed, event_ts, NULL) AS event_ts
    FROM {data_lines_sql("event_lines", {"event_ts": as_time})}"""

MISSING_TOKENS_TO_NULL_SQL = f"SELECT * FROM {FEED_USERS}"

EPOCH_MS_TO_TIMESTAMP_SQL = """
    SELECT row_pos, "timestamp", epoch_ms("timestamp") AS event_ts FROM clickstream"""

PROJECT_EVENTS_SQL = f"SELECT user_id, event_type, event_ts FROM {EXPORT_ROWS}"

ASSIGN_EVENT_IDS_SQL = f"SELECT * FROM {PREPARED_EVENTS}"

USER_ACTIVITY_SPAN_SQL = f"SELECT user_id, created_at, updated_at FROM {PREPARED_USERS}"

PROJECT_USERS_SQL = f"SELECT * FROM {PREPARED_USERS}"

ORDER_USERS_BY_ID_SQL = f"{PROJECT_USERS_SQL} ORDER BY user_id"

WRITE_PREPARED_CSV_SQL = """
    SELECT * REPLACE (nullif(email, '') AS email, nullif(country, '') AS country) FROM raw_users"""

UPSERT_RAW_USERS_SQL = f"SELECT * FROM {LOADED_USERS}"

INSERT_RAW_EVENTS_SQL = f"SELECT * FROM {LOADED_EVENTS}"

SCAN_LAYER_TABLE_SQL = "SELECT * FROM fact_events"

WRITE_JDBC_SQL = "SELECT * FROM dim_users"

ENFORCE_PRIMARY_KEY_SQL = """
    SELECT if(event_id IS NULL, 'null_key', 'duplicate_key') AS problem, event_id AS key_value,
           count(*) AS cnt
    FROM event_feed GROUP BY event_id HAVING event_id IS NULL OR cnt > 1"""

ENFORCE_NOT_NULL_SQL = """
    SELECT count(*) - count(event_id) AS event_id, count(*) - count(user_id) AS user_id,
           count(*) - count(event_type) AS event_type, count(*) - count(event_ts) AS event_ts
    FROM raw_events"""

APPLY_COLUMN_DEFAULTS_SQL = f"SELECT *, {LINEAGE_EXPRS} FROM raw_events"

NULL_INDICATOR_SQL = """
    SELECT event_id, if(user_id IS NULL, 1, 0) AS null_user_id,
           if(event_type IS NULL, 1, 0) AS null_event_type,
           if(event_ts IS NULL, 1, 0) AS null_event_ts
    FROM raw_events"""

BLANK_TO_NULL_SQL = f"SELECT user_id, email, country FROM {STAGED_USERS}"

NORMALIZE_EVENT_TYPE_SQL = f"""
    SELECT event_id, {normalize_text("event_type")} AS event_type FROM raw_events"""

FILTER_VALID_EVENTS_SQL = f"SELECT * FROM raw_events WHERE {IS_VALID_EVENT}"

STAMP_LINEAGE_SQL = (
    f"SELECT * EXCLUDE (source, load_ts), {LINEAGE_EXPRS} FROM dim_users"
)

LOAD_TIMESTAMP_SQL = """
    SELECT count(*) AS stamped_rows, least(count(*), 1) AS load_times
    FROM (SELECT user_id FROM raw_users UNION ALL SELECT event_id FROM raw_events)"""

STAGE_USERS_SQL = f"SELECT * FROM {STAGED_USERS}"

STAGE_EVENTS_SQL = f"SELECT * FROM {STAGED_EVENTS}"

FULL_REFRESH_SQL = STAGE_EVENTS_SQL

MERGE_DIM_USERS_SQL = f"SELECT * FROM {MERGED_USERS}"

APPEND_FACT_EVENTS_SQL = f"SELECT * FROM {MERGED_EVENTS}"

PUBLISH_DDS_SQL = f"""
    SELECT *, count(*) AS cnt FROM (
        SELECT 'dds.dim_users' AS table_name, source, load_ts FROM {MERGED_USERS}
        UNION ALL
        SELECT 'dds.fact_events', source, load_ts FROM {MERGED_EVENTS})
    GROUP BY ALL"""

CLUSTER_EVENT_TABLE_SQL = "SELECT * FROM fact_events"
