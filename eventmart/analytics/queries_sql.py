"""DuckDB reference SQL for the non-approximate queries in :mod:`eventmart.analytics.queries`."""

from eventmart.sql_parts import FEED_USERS, STAGED_EVENTS, normalize_text, trim_to_null

LOOKUP_USER_EVENTS_SQL = """
    SELECT event_id, user_id, event_type, event_ts,
           row_number() OVER (PARTITION BY user_id ORDER BY event_ts, event_id) AS seq
    FROM fact_events
    WHERE user_id IN (SELECT user_id FROM dim_users WHERE updated_at IS NOT NULL
                      ORDER BY updated_at DESC, user_id LIMIT 100)"""

LOOKUP_TIME_RANGE_SQL = """
    SELECT * FROM fact_events
    WHERE event_ts >= '2023-11-23 18:00:00' AND event_ts < '2023-11-28 06:00:00'"""

LOOKUP_STAGED_EVENTS_SQL = f"""
    WITH staged AS (SELECT event_id, user_id, event_type, event_ts FROM {STAGED_EVENTS})
    SELECT 'user' AS lookup, * FROM staged
    WHERE user_id = (SELECT user_id FROM staged ANTI JOIN raw_users USING (user_id)
                     GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1)
    UNION ALL
    SELECT 'time', * FROM staged
    WHERE event_ts >= '2024-01-10 18:00:00' AND event_ts < '2024-01-12 06:00:00'"""

LOOKUP_EVENT_TYPE_SQL = """
    SELECT event_id, user_id, event_ts, dim_users.user_id IS NOT NULL AS known_user, email, country
    FROM fact_events LEFT JOIN dim_users USING (user_id) WHERE event_type = 'purchase'"""

DAILY_ACTIVITY_MART_SQL = """
    SELECT event_ts::DATE AS event_date, event_type, count(*) AS events,
           count(DISTINCT user_id) AS users,
           bool_or(load_ts = (SELECT max(load_ts) FROM fact_events)) AS touched
    FROM fact_events GROUP BY event_date, event_type"""

ROLLING_ACTIVE_USERS_SQL = """
    WITH active AS (
        SELECT DISTINCT user_id, event_ts::DATE AS day,
               min(event_ts::DATE) OVER (PARTITION BY user_id) AS first_day
        FROM fact_events)
    SELECT event_date, count(DISTINCT user_id) FILTER (day = event_date) AS users_1d,
           count(DISTINCT user_id) FILTER (day > event_date - 7) AS users_7d,
           count(DISTINCT user_id) AS users_30d,
           count(DISTINCT user_id) FILTER (first_day = event_date) AS new_users
    FROM (SELECT DISTINCT day AS event_date FROM active)
    JOIN active ON day > event_date - 30 AND day <= event_date
    GROUP BY event_date"""

COUNTRY_TYPE_CUBE_SQL = """
    SELECT grouping(event_month, country, event_type)::INT AS rolled_up,
           event_month, country, event_type, count(*) AS events, count(DISTINCT user_id) AS users
    FROM (SELECT user_id, date_trunc('month', event_ts)::DATE AS event_month, country, event_type
          FROM fact_events LEFT JOIN dim_users USING (user_id))
    GROUP BY CUBE (event_month, country, event_type) HAVING count(*) > 0"""

USER_ACTIVITY_PROFILE_SQL = """
    WITH totals AS (
        SELECT user_id, count(*) AS events, count(*) FILTER (event_type = 'purchase') AS purchases,
               count(DISTINCT event_ts::DATE) AS active_days,
               min(event_ts) AS first_ts, max(event_ts) AS last_ts
        FROM fact_events GROUP BY user_id),
    days AS (
        SELECT DISTINCT user_id, event_ts::DATE AS day,
               day - (dense_rank() OVER (PARTITION BY user_id ORDER BY day))::INT AS streak
        FROM fact_events),
    streaks AS (
        SELECT user_id, max(days) AS longest_streak
        FROM (SELECT user_id, streak, count(*) AS days FROM days GROUP BY ALL) GROUP BY user_id),
    favourites AS (
        SELECT user_id, event_type AS top_type FROM fact_events GROUP BY user_id, event_type
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, event_type) = 1)
    SELECT user_id, dim_users.user_id IS NOT NULL AS known_user, country,
           coalesce(events, 0) AS events, coalesce(purchases, 0) AS purchases,
           coalesce(active_days, 0) AS active_days, coalesce(longest_streak, 0) AS longest_streak,
           first_ts, last_ts, top_type
    FROM totals JOIN streaks USING (user_id) JOIN favourites USING (user_id)
    FULL JOIN dim_users USING (user_id)"""

WEEKLY_RETENTION_SQL = """
    WITH cohorts AS (
        SELECT user_id, date_trunc('week', min(event_ts))::DATE AS cohort_week,
               count(*) OVER (PARTITION BY cohort_week) AS cohort_users
        FROM fact_events GROUP BY user_id)
    SELECT cohort_week, ((event_ts::DATE - cohort_week) // 7)::INT AS week_no,
           count(DISTINCT user_id) AS active_users, cohort_users,
           active_users / cohort_users AS retention
    FROM fact_events JOIN cohorts USING (user_id) GROUP BY cohort_week, week_no, cohort_users"""


def with_session_no_sql(events: str) -> str:
    """Return a SQL subquery that adds a per-user ``session_no`` to the ``events`` table."""
    return f"""(
        SELECT *, (sum(opens) OVER (PARTITION BY user_id ORDER BY event_ts))::BIGINT AS session_no
        FROM (SELECT *, if(lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts)
                           >= event_ts - INTERVAL 30 MINUTE, 0, 1) AS opens
              FROM {events}))"""


USER_SESSIONS_SQL = f"""
    SELECT user_id, session_no, min(event_ts) AS started_at, max(event_ts) AS ended_at,
           count(*) AS events, count(*) FILTER (event_type = 'purchase') AS purchases
    FROM {with_session_no_sql("fact_events")} GROUP BY user_id, session_no"""

CONVERSION_FUNNEL_SQL = """
    WITH viewers AS (
        SELECT user_id, min(event_ts) AS viewed_at FROM fact_events
        WHERE event_type = 'view' GROUP BY user_id),
    carters AS (
        SELECT *, (SELECT min(event_ts) FROM fact_events
                   WHERE user_id = viewers.user_id AND event_type = 'add_to_cart'
                     AND event_ts > viewed_at AND event_ts <= viewed_at + INTERVAL 168 HOUR)
                  AS carted_at
        FROM viewers),
    buyers AS (
        SELECT *, (SELECT min(event_ts) FROM fact_events
                   WHERE user_id = carters.user_id AND event_type = 'purchase'
                     AND event_ts > carted_at AND event_ts <= viewed_at + INTERVAL 168 HOUR)
                  AS bought_at
        FROM carters)
    SELECT viewed_at::DATE AS entry_date, count(*) AS viewed, count(carted_at) AS carted,
           count(bought_at) AS purchased, purchased / viewed AS conversion,
           avg(epoch_us(bought_at) - epoch_us(viewed_at)) / 1e6 AS mean_seconds
    FROM buyers GROUP BY entry_date"""

EVENT_TRANSITIONS_SQL = """
    SELECT from_type, event_type AS to_type, count(*) AS cnt, count(DISTINCT user_id) AS users,
           count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS share
    FROM (SELECT *, lag(event_type) OVER (PARTITION BY user_id ORDER BY event_ts, event_id)
                    AS from_type
          FROM fact_events)
    WHERE from_type IS NOT NULL GROUP BY from_type, event_type"""

PEAK_RATE_USERS_SQL = """
    WITH spans AS (
        SELECT user_id, event_ts,
               count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(event_ts)
                              RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS in_span
        FROM fact_events),
    peaks AS (
        SELECT user_id, max(in_span) AS peak,
               first(event_ts ORDER BY in_span DESC, event_ts) AS peak_at, count(*) AS events
        FROM spans GROUP BY user_id)
    SELECT user_id, (row_number() OVER (ORDER BY peak DESC, user_id))::INT AS place,
           peak, peak_at, events
    FROM peaks QUALIFY place <= 100"""

USER_VERSION_HISTORY_SQL = f"""
    WITH per_batch AS (
        SELECT user_id, batch_no, {trim_to_null("email")} AS email, {trim_to_null("country")} AS country
        FROM {FEED_USERS} WHERE user_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY user_id, batch_no ORDER BY row_pos DESC) = 1),
    starts AS (
        SELECT * FROM per_batch WINDOW batches AS (PARTITION BY user_id ORDER BY batch_no)
        QUALIFY lag(batch_no) OVER batches IS NULL
             OR email IS DISTINCT FROM lag(email) OVER batches
             OR country IS DISTINCT FROM lag(country) OVER batches)
    SELECT user_id, (row_number() OVER versions)::INT AS version_no, email, country,
           batch_no AS from_batch, lead(batch_no) OVER versions AS to_batch
    FROM starts WINDOW versions AS (PARTITION BY user_id ORDER BY batch_no)"""

EVENTS_WITH_COUNTRY_AS_OF_SQL = f"""
    WITH versions AS (
        SELECT user_id, updated_at, {trim_to_null("country")} AS country FROM {FEED_USERS}
        WHERE user_id IS NOT NULL AND updated_at IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY user_id, updated_at
                                   ORDER BY batch_no DESC, row_pos DESC) = 1)
    SELECT event_id, fact.user_id, updated_at AS version_ts, country
    FROM fact_events AS fact
    ASOF LEFT JOIN versions ON fact.user_id = versions.user_id AND event_ts >= updated_at"""

LINK_USERS_BY_EMAIL_SQL = f"""
    WITH RECURSIVE sightings AS (
        SELECT DISTINCT user_id, if(contains(email, '@'), {normalize_text("email")}, NULL) AS email
        FROM (SELECT user_id, email FROM dim_users
              UNION ALL SELECT user_id, email FROM raw_users
              UNION ALL SELECT user_id, email FROM user_feed)
        WHERE user_id IS NOT NULL),
    reachable(user_id, other_id) AS (
        SELECT DISTINCT user_id, user_id FROM sightings
        UNION
        SELECT next.user_id, other_id
        FROM (SELECT DISTINCT email, other_id FROM reachable JOIN sightings USING (user_id))
        JOIN sightings AS next USING (email) WHERE other_id < next.user_id)
    SELECT user_id, min(other_id) AS person_id,
           count(*) OVER (PARTITION BY person_id) AS group_size
    FROM reachable GROUP BY user_id"""

_TYPED_CLICKS_SQL = f"(SELECT *, {normalize_text('event')} AS type FROM clickstream)"

ITEM_CONVERSION_SQL = f"""
    SELECT itemid, count(*) FILTER (type = 'view') AS views,
           count(*) FILTER (type = 'add_to_cart') AS carts,
           count(*) FILTER (type = 'purchase') AS purchases, count(DISTINCT visitorid) AS visitors,
           count(DISTINCT visitorid) FILTER (type = 'purchase') AS buyers,
           buyers / nullif(visitors, 0) AS buyer_share
    FROM {_TYPED_CLICKS_SQL} WHERE itemid IS NOT NULL GROUP BY itemid"""

ABANDONED_CARTS_SQL = f"""
    WITH clicks AS (
        SELECT * FROM {_TYPED_CLICKS_SQL}
        WHERE visitorid IS NOT NULL AND itemid IS NOT NULL AND "timestamp" IS NOT NULL)
    SELECT cart.row_pos, cart.visitorid, cart.itemid,
           CASE closing.type WHEN 'purchase' THEN 'purchased' WHEN 'remove_from_cart' THEN 'removed'
                ELSE 'abandoned' END AS outcome,
           closing."timestamp" - cart."timestamp" AS wait_ms
    FROM (FROM clicks WHERE type = 'add_to_cart') AS cart
    LEFT JOIN (FROM clicks WHERE type IN ('purchase', 'remove_from_cart')) AS closing
      ON closing.visitorid = cart.visitorid AND closing.itemid = cart.itemid
     AND closing."timestamp" BETWEEN cart."timestamp" AND cart."timestamp" + 86400000
    QUALIFY row_number() OVER (PARTITION BY cart.row_pos
                               ORDER BY closing."timestamp", closing.type) = 1"""

ITEMS_BOUGHT_TOGETHER_SQL = """
    WITH baskets AS (
        SELECT *, count(*) OVER (PARTITION BY itemid) AS with_item
        FROM (SELECT DISTINCT transactionid, itemid FROM clickstream
              WHERE transactionid IS NOT NULL AND itemid IS NOT NULL))
    SELECT a.itemid AS item_a, b.itemid AS item_b, count(*) AS baskets,
           a.with_item AS baskets_a, b.with_item AS baskets_b,
           count(*) * (SELECT count(DISTINCT transactionid) FROM baskets)
           / (a.with_item * b.with_item) AS lift
    FROM baskets AS a JOIN baskets AS b ON a.transactionid = b.transactionid AND a.itemid < b.itemid
    GROUP BY a.itemid, b.itemid, a.with_item, b.with_item"""
