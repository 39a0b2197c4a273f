"""DuckDB SQL equivalents of the queries in :mod:`eventmart.plans.queries`."""

from eventmart.sources.csv_lines_sql import (
    as_epoch,
    as_id,
    as_text,
    as_time,
    data_lines_sql,
    headers_sql,
)
from eventmart.sql_parts import (
    EXPORT_ROWS,
    FIRST_LOAD_TS,
    IS_VALID_EVENT,
    LINEAGE_EXPRS,
    LOADED_EVENTS,
    LOADED_USERS,
    MERGED_EVENTS,
    MERGED_USERS,
    SECOND_LOAD_TS,
    STAGED_EVENTS,
    STAGED_USERS,
    normalize_text,
    merge_by_key,
    null_if_missing,
    union_users_and_events_sql,
    staged_events_sql,
    staged_users_sql,
)

CREATE_LAYER_TABLES_SQL = """
    WITH stored(table_name, kind, table_rows) AS (VALUES
        ('raw.users', 'users', (SELECT count(*) FROM raw_users)),
        ('raw.events', 'events', (SELECT count(*) FROM raw_events)),
        ('stg.users', 'users', 0),
        ('stg.events', 'events', 0),
        ('dds.dim_users', 'users', (SELECT count(*) FROM dim_users)),
        ('dds.fact_events', 'events', 0)),
    named AS (
        SELECT *,
               if(kind = 'users', ['user_id', 'email', 'country', 'created_at', 'updated_at'],
                                  ['event_id', 'user_id', 'event_type', 'event_ts'])
               || if(table_name LIKE 'raw.%', [], ['source', 'load_ts']) AS names
        FROM stored)
    SELECT table_name, column_name, list_position(names, column_name)::INT AS ordinal,
           CASE WHEN suffix(column_name, '_id') THEN 'bigint'
                WHEN suffix(column_name, '_at') OR suffix(column_name, '_ts') THEN 'timestamp_ntz'
                ELSE 'string' END AS data_type,
           ordinal = 1 AS is_key,
           is_key OR column_name IN ('source', 'load_ts')
                  OR table_name IN ('stg.events', 'dds.fact_events') AS required,
           table_rows
    FROM (SELECT *, unnest(names) AS column_name FROM named)"""

LOAD_RAW_STRICT_SQL = """
    WITH delivered AS (
        SELECT 'users' AS side, batch_no, row_pos, user_id AS id, user_id IS NULL AS bad
        FROM user_feed
        UNION ALL
        SELECT 'events', batch_no, row_pos, event_id, event_id IS NULL OR user_id IS NULL
        FROM event_feed),
    chunked AS (
        SELECT *, (row_number() OVER (PARTITION BY side, batch_no ORDER BY row_pos) - 1) // 200000
                  AS chunk
        FROM delivered),
    judged AS (
        SELECT *, NOT bool_or(bad) OVER (PARTITION BY batch_no ORDER BY side DESC, chunk) AS loaded
        FROM chunked),
    runs AS (
        SELECT batch_no,
               coalesce(max(side) FILTER (bad) || '_failed', 'ok') AS status,
               count(*) FILTER (loaded AND side = 'users') AS users_submitted,
               count(*) FILTER (loaded AND side = 'events') AS events_submitted
        FROM judged GROUP BY batch_no)
    SELECT *,
           (SELECT count(*) FROM (
                SELECT user_id FROM raw_users UNION SELECT id FROM judged
                WHERE loaded AND side = 'users' AND batch_no <= runs.batch_no)) AS users_stored,
           (SELECT count(*) FROM (
                SELECT event_id FROM raw_events UNION SELECT id FROM judged
                WHERE loaded AND side = 'events' AND batch_no <= runs.batch_no)) AS events_stored
    FROM runs"""

LOAD_ROW_COUNTS_SQL = """
    WITH delivered AS (
        SELECT 'raw.users' AS table_name, batch_no, user_id AS id,
               user_id IN (SELECT user_id FROM raw_users) AS was_stored,
               (SELECT count(*) FROM raw_users) AS stored_before
        FROM user_feed
        UNION ALL
        SELECT 'raw.events', batch_no, if(user_id IS NULL, NULL, event_id),
               event_id IN (SELECT event_id FROM raw_events), (SELECT count(*) FROM raw_events)
        FROM event_feed),
    per_batch AS (
        SELECT table_name, batch_no, stored_before,
               count(*) - count(id) AS rows_rejected, count(id) AS rows_submitted,
               count(DISTINCT id) FILTER (NOT was_stored AND batch_no = first_batch)
                   AS rows_inserted
        FROM (SELECT *, min(batch_no) OVER (PARTITION BY table_name, id) AS first_batch
              FROM delivered)
        GROUP BY ALL)
    SELECT * EXCLUDE (stored_before),
           (sum(rows_submitted) OVER so_far)::BIGINT AS submitted_so_far,
           (stored_before + sum(rows_inserted) OVER so_far)::BIGINT AS rows_stored
    FROM per_batch WINDOW so_far AS (PARTITION BY table_name ORDER BY batch_no)"""

RESUME_RAW_LOAD_SQL = f"""
    SELECT *, event_id IN (
        SELECT event_id FROM raw_events
        UNION ALL
        SELECT event_id FROM event_feed
        WHERE event_id IS NOT NULL AND user_id IS NOT NULL
          AND batch_no < (SELECT max(batch_no) FROM event_feed)) AS visible_after_stop
    FROM {LOADED_EVENTS}"""

LOAD_SUCCESSIVE_EXPORTS_SQL = """
    WITH numbered AS (
        SELECT *, row_number() OVER (PARTITION BY export_no ORDER BY row_pos) AS event_id
        FROM clickstream),
    judged AS (
        SELECT *,
               export_no = min(export_no) FILTER (visitorid IS NOT NULL)
                           OVER (PARTITION BY event_id) AS new_event,
               export_no = min(export_no) OVER (PARTITION BY visitorid) AS new_user
        FROM numbered)
    SELECT export_no, count(*) AS rows_read, count(*) - count(visitorid) AS rows_rejected,
           count(visitorid) FILTER (new_event) AS events_inserted,
           count(visitorid) FILTER (NOT new_event) AS events_ignored,
           count(DISTINCT visitorid) FILTER (new_user) AS users_inserted,
           count(DISTINCT visitorid) FILTER (NOT new_user) AS users_updated
    FROM judged GROUP BY export_no"""

APPEND_EXPORT_WITH_NEW_IDS_SQL = f"""
    SELECT row_number() OVER (ORDER BY export_no, row_pos)
           + (SELECT coalesce(max(event_id), 0) FROM raw_events) AS event_id,
           user_id, event_type, event_ts
    FROM {EXPORT_ROWS} QUALIFY user_id IS NOT NULL"""

_EXPORT_CELLS = {
    "timestamp": as_epoch,
    "visitorid": as_id,
    "event": as_text,
    "itemid": as_id,
    "transactionid": as_id,
}
_USER_CELLS = {
    "user_id": as_id,
    "email": as_text,
    "country": as_text,
    "created_at": as_time,
    "updated_at": as_time,
}
_EVENT_CELLS = {
    "event_id": as_id,
    "user_id": as_id,
    "event_type": as_text,
    "event_ts": as_time,
}

VALIDATE_EXPORT_FILES_SQL = f"""
    SELECT file_name, header.missing_columns, count(line_pos) AS data_lines,
           if(header.missing_columns = '', count(*) FILTER (NOT well_formed), NULL) AS bad_lines,
           if(header.missing_columns = '', min(line_pos) FILTER (NOT well_formed), NULL)
               AS first_bad_pos,
           coalesce(bad_lines = 0, false) AS accepted
    FROM {headers_sql("export_lines", _EXPORT_CELLS)} AS header
    LEFT JOIN {data_lines_sql("export_lines", {"timestamp": as_epoch})} USING (file_name)
    GROUP BY file_name, header.missing_columns"""

SCAN_EXPORT_CSV_SQL = f"""
    WITH lines AS (FROM {data_lines_sql("export_lines", _EXPORT_CELLS)} WHERE missing_columns = '')
    SELECT line_pos, lines.file_name, lines.well_formed AS ok,
           epoch_ms(good."timestamp") AS event_ts,
           good.visitorid, good.event, good.itemid, good.transactionid
    FROM lines LEFT JOIN (FROM lines WHERE well_formed) AS good USING (line_pos)"""

INGEST_USERS_CSV_SQL = f"""
    WITH lines AS {data_lines_sql("user_lines", _USER_CELLS)},
    usable AS (
        SELECT line_pos, user_id, email, country, created_at, updated_at,
               CASE WHEN line_pos < max(line_pos) OVER (PARTITION BY user_id) THEN 'superseded'
                    WHEN user_id IN (SELECT user_id FROM raw_users) THEN 'updated'
                    ELSE 'inserted' END AS outcome
        FROM lines WHERE missing_columns = '' AND well_formed AND user_id IS NOT NULL)
    SELECT line_pos, coalesce(outcome, 'rejected') AS outcome, usable.* EXCLUDE (line_pos, outcome)
    FROM lines LEFT JOIN usable USING (line_pos)"""

INGEST_EVENTS_CSV_SQL = f"""
    WITH lines AS {data_lines_sql("event_lines", _EVENT_CELLS)},
    usable AS (
        SELECT line_pos, event_id, user_id, event_type, event_ts,
               if(line_pos = min(line_pos) OVER (PARTITION BY event_id)
                  AND event_id NOT IN (SELECT event_id FROM raw_events),
                  'inserted', 'ignored') AS outcome
        FROM lines
        WHERE missing_columns = '' AND well_formed AND event_id IS NOT NULL AND user_id IS NOT NULL)
    SELECT line_pos, coalesce(outcome, 'rejected') AS outcome, usable.* EXCLUDE (line_pos, outcome)
    FROM lines LEFT JOIN usable USING (line_pos)"""

EXPORT_RAW_TO_DATABASE_SQL = union_users_and_events_sql(
    "raw.users", "raw_users", "raw.events", "raw_events"
)

PRIMARY_KEY_VIOLATIONS_SQL = """
    SELECT table_name, if(key_value IS NULL, 'null_key', 'duplicate_key') AS problem, key_value,
           count(*) AS cnt, min(batch_no) AS first_batch, max(batch_no) AS last_batch
    FROM (SELECT 'user_feed' AS table_name, user_id AS key_value, batch_no FROM user_feed
          UNION ALL
          SELECT 'event_feed', event_id, batch_no FROM event_feed)
    GROUP BY table_name, key_value HAVING key_value IS NULL OR count(*) > 1"""

NOT_NULL_VIOLATIONS_SQL = f"""
    SELECT *, concat_ws(',', if(event_id IS NULL, 'event_id', NULL),
                             if(user_id IS NULL, 'user_id', NULL),
                             if(event_type IS NULL, 'event_type', NULL),
                             if(event_ts IS NULL, 'event_ts', NULL)) AS null_columns
    FROM raw_events WHERE NOT ({IS_VALID_EVENT})"""

INSERT_WITH_DEFAULTS_SQL = f"SELECT * FROM {merge_by_key(f'(SELECT *, {LINEAGE_EXPRS} FROM raw_users)', 'dim_users', 'user_id')}"

BUILD_STAGING_SQL = union_users_and_events_sql(
    "stg.users", STAGED_USERS, "stg.events", STAGED_EVENTS, ", source, load_ts"
)


def _restamped_rows_sql(after: str, before: str) -> str:
    return f"""(
        (SELECT * FROM {after} INTERSECT SELECT * FROM {before})
        UNION ALL
        SELECT * REPLACE ({SECOND_LOAD_TS} AS load_ts)
        FROM (SELECT * FROM {after} EXCEPT SELECT * FROM {before}))"""


INCREMENTAL_STAGING_SQL = union_users_and_events_sql(
    "stg.users",
    _restamped_rows_sql(staged_users_sql(LOADED_USERS), STAGED_USERS),
    "stg.events",
    _restamped_rows_sql(staged_events_sql(LOADED_EVENTS), STAGED_EVENTS),
    ", load_ts",
)

BUILD_DDS_SQL = union_users_and_events_sql(
    "dds.dim_users", MERGED_USERS, "dds.fact_events", MERGED_EVENTS, ", source, load_ts"
)


def _star_metrics_sql(phase: str, users: str, events: str) -> str:
    return f"""
        SELECT '{phase}' AS phase, (SELECT count(*) FROM {users}) AS dds_users,
               count(*) AS dds_events,
               count(*) FILTER (user_id NOT IN (SELECT user_id FROM {users})) AS orphan_events,
               (SELECT count(*) FROM {users} WHERE load_ts = {FIRST_LOAD_TS}) AS users_of_run,
               count(*) FILTER (load_ts = {FIRST_LOAD_TS}) AS events_of_run
        FROM {events}"""


RECOVER_DDS_LOAD_SQL = f"""
    {_star_metrics_sql("before", "dim_users", "fact_events")}
    UNION ALL {_star_metrics_sql("after_failure", "dim_users", "fact_events")}
    UNION ALL {_star_metrics_sql("after_retry", MERGED_USERS, MERGED_EVENTS)}"""

RERUN_DDS_LOAD_SQL = f"""
    WITH users AS {MERGED_USERS}, events AS {MERGED_EVENTS}
    SELECT *, count(*) AS cnt FROM (
        SELECT 1 AS run_no, 'dds.dim_users' AS table_name, source, load_ts FROM users
        UNION ALL SELECT 1, 'dds.fact_events', source, load_ts FROM events
        UNION ALL SELECT 2, 'dds.fact_events', source, load_ts FROM events
        UNION ALL
        SELECT 2, 'dds.dim_users', source,
               if(user_id IN (SELECT user_id FROM raw_users), {SECOND_LOAD_TS}, load_ts)
        FROM users)
    GROUP BY ALL"""

CLUSTER_FACT_EVENTS_SQL = """
    SELECT event_ts::DATE AS event_date, count(*) AS events, count(DISTINCT user_id) AS users,
           count(DISTINCT event_type) AS types, count(*) FILTER (event_type = '') AS empty_types,
           min(event_ts) AS first_ts, max(event_ts) AS last_ts,
           min(event_id) AS min_event_id, max(event_id) AS max_event_id
    FROM fact_events GROUP BY ALL"""

BACKFILL_ORPHAN_USERS_SQL = f"""
    SELECT user_id, NULL::VARCHAR AS email, NULL::VARCHAR AS country,
           min(event_ts) AS created_at, max(event_ts) AS updated_at,
           'inferred' AS source, {FIRST_LOAD_TS} AS load_ts, count(*) AS orphan_events
    FROM fact_events ANTI JOIN dim_users USING (user_id) GROUP BY user_id"""

REPAIR_USER_SPANS_SQL = """
    SELECT user_id, least(stored.created_at, min(event_ts)) AS created_at,
           greatest(stored.updated_at, max(event_ts)) AS updated_at,
           least(stored.created_at, min(event_ts)) IS DISTINCT FROM stored.created_at
           OR greatest(stored.updated_at, max(event_ts)) IS DISTINCT FROM stored.updated_at
               AS changed
    FROM dim_users AS stored LEFT JOIN fact_events USING (user_id)
    GROUP BY user_id, stored.created_at, stored.updated_at"""


def _released_rows_sql(held: str, parsers: dict) -> str:
    """Build SQL for the reloadable quarantined rows, parsed as of the first run in which each is valid."""
    corrected_cells = ", ".join(
        f"""coalesce(arg_max([new_text], (mend.run_no, mend_id)) FILTER (column_name = '{name}'),
                     [{name}])[1] AS {name}_cell"""
        for name in parsers
    )
    text_exprs = {name: f"({null_if_missing(f'{name}_cell')})" for name in parsers}
    parsed_exprs = {name: parsers[name](text) for name, text in text_exprs.items()}
    is_valid = " AND ".join(
        f"({parsed_exprs[name]} IS NOT NULL OR {text_exprs[name]} IS NULL AND {parsers[name] is not as_id})"
        for name in parsers
    )
    return f"""(
        SELECT run, reject_id, {", ".join(f"{expr} AS {name}" for name, expr in parsed_exprs.items())}
        FROM (SELECT run, held.reject_id, {corrected_cells}
              FROM {held} AS held
              CROSS JOIN (SELECT DISTINCT run_no AS run FROM quarantine_mends)
              LEFT JOIN quarantine_mends AS mend
                  ON mend.reject_id = held.reject_id AND mend.run_no <= run
              GROUP BY run, held.reject_id, {", ".join(parsers)})
        WHERE {is_valid}
        QUALIFY run = min(run) OVER (PARTITION BY reject_id))"""


_HELD_USER_CELLS = {"user_id": as_id, "email": as_text, "country": as_text}
_HELD_USER_CELLS |= {"created_at": as_time, "updated_at": as_time}
_HELD_EVENT_CELLS = {
    "event_id": as_id,
    "user_id": as_id,
    "event_type": as_text,
    "event_ts": as_time,
}
_RELOADED_USERS = merge_by_key("last_users", "raw_users", "user_id")
_RELOADED_EVENTS = merge_by_key("raw_events", "first_events", "event_id")

RELOAD_QUARANTINED_ROWS_SQL = f"""
    WITH users AS MATERIALIZED {_released_rows_sql("quarantined_users", _HELD_USER_CELLS)},
    actions AS MATERIALIZED {_released_rows_sql("quarantined_events", _HELD_EVENT_CELLS)},
    last_users AS (
        SELECT * EXCLUDE (run, reject_id) FROM users
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY run DESC, reject_id DESC) = 1),
    first_events AS (
        SELECT * EXCLUDE (run, reject_id) FROM actions
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY run, reject_id) = 1)
    {union_users_and_events_sql("raw.users", _RELOADED_USERS, "raw.events", _RELOADED_EVENTS)}
    UNION ALL BY NAME
    SELECT 'quarantine.users' AS table_name, reject_id AS id
    FROM quarantined_users ANTI JOIN users USING (reject_id)
    UNION ALL BY NAME
    SELECT 'quarantine.events' AS table_name, reject_id AS id
    FROM quarantined_events ANTI JOIN actions USING (reject_id)"""

RECOVER_REFUSED_TIMES_SQL = rf"""
    WITH cells AS (
        SELECT reject_id, 'created_at' AS column_name, created_at AS cell FROM quarantined_users
        UNION ALL SELECT reject_id, 'updated_at', updated_at FROM quarantined_users
        UNION ALL SELECT reject_id, 'event_ts', event_ts FROM quarantined_events),
    parts AS (
        SELECT *, unnest(regexp_extract(
            regexp_replace(
                regexp_replace(trim(cell, ' '), '^(\d\d)/(\d\d)/(\d\d\d\d)', '\3-\1-\2'),
                '^(\d\d\d\d)/(\d\d)/', '\1-\2-'),
            '^(\d\d\d\d-\d\d-\d\d)(?:[ T]([01]\d|2[0-3]):([0-5]\d)(?::([0-5]\d)(?:\.(\d{{1,9}}))?)?'
            || '(?: ?(?:Z|UTC|([+-])(\d\d)(?::?([0-5]\d))?))?)?$',
            ['date', 'h', 'm', 's', 'fraction', 'sign', 'zone_h', 'zone_m']))
        FROM cells),
    times AS (
        SELECT *, 60 * ('0' || zone_h)::BIGINT + ('0' || zone_m)::BIGINT AS shift,
               60 * ('0' || h)::BIGINT + ('0' || m)::BIGINT - if(sign = '-', -shift, shift) AS mins,
               (60 * mins + ('0' || s)::BIGINT) * 1000000 + rpad(fraction, 6, '0')::BIGINT AS us,
               try_cast(date AS TIMESTAMP) + to_microseconds(us) AS utc,
               date >= '0001' AND shift <= 1080 AND year(utc) BETWEEN 1 AND 9999 AS is_real,
               if(is_real, utc, NULL) AS ts
        FROM parts)
    SELECT reject_id, column_name,
           CASE WHEN {null_if_missing("cell")} IS NULL THEN 'missing'
                WHEN ts IS NULL THEN 'unreadable' ELSE 'read' END AS status, ts
    FROM times"""

ARCHIVE_RAW_EVENTS_SQL = """
    SELECT event_id, user_id, event_type, event_ts,
           if(event_ts < '2024-01-01' AND event_id IN (SELECT event_id FROM fact_events),
              'archive', 'raw') AS stored_in
    FROM raw_events"""

ERASE_USERS_SQL = f"""
    WITH layers(table_name, id, user_id) AS (
        SELECT 'raw.users', user_id, user_id FROM raw_users
        UNION ALL SELECT 'raw.events', event_id, user_id FROM raw_events
        UNION ALL SELECT 'stg.users', user_id, user_id FROM {STAGED_USERS}
        UNION ALL SELECT 'stg.events', event_id, user_id FROM {STAGED_EVENTS}
        UNION ALL SELECT 'dds.dim_users', user_id, user_id FROM dim_users
        UNION ALL SELECT 'dds.fact_events', event_id, user_id FROM fact_events),
    erased AS (
        SELECT user_id FROM (FROM raw_users UNION ALL BY NAME FROM dim_users)
        WHERE {normalize_text("email")} = 'nobody@mail.example')
    SELECT * FROM layers ANTI JOIN erased USING (user_id)"""
