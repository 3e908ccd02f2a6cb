"""DuckDB SQL equivalents of the activity jobs."""

from tallyflow.operators.profile_sql import MISSING_MARKERS_SQL, describe_sql
from tallyflow.schemas import ACTIVITY_LOGS

_EVENTS_CTE = """
WITH played AS (
    SELECT user_id, content_id, user_action,
        try_strptime(event_ts, '%Y-%m-%d %H:%M:%S') AS event_time,
        device, user_region, session_id, event_time::DATE AS event_day,
        min(ingest_date) AS first_ingest_date, count(*) AS copies
    FROM activity_logs
    WHERE strftime(try_strptime(event_ts, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = event_ts
    GROUP BY user_id, content_id, user_action, event_ts, device, user_region, session_id
), items AS (
    SELECT content_id, title, category, length_s, artist,
        min(ingest_date) OVER (PARTITION BY content_id) AS first_seen, ingest_date AS last_seen
    FROM content_metadata WHERE content_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY content_id ORDER BY ingest_date DESC, row_id DESC) = 1
)
"""

_SNAPSHOT_ROWS = """(
    SELECT * FROM content_metadata WHERE content_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY content_id, ingest_date)
)"""

_PLAY_COUNT_EXPR = "count(*) FILTER (user_action = 'play') AS plays"

COMPACTED_EVENTS = f"{_EVENTS_CTE} SELECT * FROM played"

CATALOG = f"{_EVENTS_CTE} SELECT * FROM items"

CONTENT_VERSIONS = f"""
SELECT content_id, ingest_date AS valid_from,
    lead(ingest_date) OVER (PARTITION BY content_id ORDER BY ingest_date) AS valid_until,
    title, category, length_s, artist
FROM (
    SELECT * FROM {_SNAPSHOT_ROWS}
    QUALIFY (title, category, length_s, artist) IS DISTINCT FROM
        lag((title, category, length_s, artist)) OVER (PARTITION BY content_id ORDER BY ingest_date)
)
"""

_LOG_PROFILE = describe_sql(
    "activity_logs",
    numeric=(),
    text=[name for name in ACTIVITY_LOGS if name != "ingest_date"],
    key="ingest_date",
    marks=MISSING_MARKERS_SQL,
)

LANDING_DAY_PROFILES = f"""
SELECT ingest_date, column_name, row_count, value_count, distinct_count, top_value, top_count
FROM ({_LOG_PROFILE})
JOIN (SELECT ingest_date, count(*) AS row_count FROM activity_logs GROUP BY ALL) USING (ingest_date)
"""

LOGS_WITH_CONTENT = f"""
SELECT l.*, m.row_id IS NOT NULL AS content_known,
    m.title, coalesce(m.category, 'N/A') AS category, m.length_s, m.artist
FROM activity_logs l
ASOF LEFT JOIN {_SNAPSHOT_ROWS} m ON l.content_id = m.content_id AND l.ingest_date >= m.ingest_date
"""

ORPHAN_CONTENT = """
SELECT content_id, count(*) AS log_rows, count(DISTINCT user_id) AS users,
    min(ingest_date) AS first_ingest_date, max(ingest_date) AS last_ingest_date
FROM activity_logs ANTI JOIN content_metadata USING (content_id)
WHERE content_id IS NOT NULL GROUP BY content_id
"""

DAILY_USAGE = f"""{_EVENTS_CTE}
SELECT event_day, coalesce(user_region, 'N/A') AS user_region, coalesce(device, 'N/A') AS device,
    count(*) AS event_count, count(DISTINCT user_id) AS active_users, {_PLAY_COUNT_EXPR},
    count(*) FILTER (user_action = 'skip') AS skips
FROM played GROUP BY 1, 2, 3
"""

TOP_CONTENT = f"""{_EVENTS_CTE}, counted AS (
    SELECT event_day, coalesce(category, 'N/A') AS category, content_id, title, count(*) AS plays
    FROM played LEFT JOIN items USING (content_id)
    WHERE user_action = 'play' AND content_id IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT event_day, category, row_number() OVER (
        PARTITION BY event_day, category ORDER BY plays DESC, content_id)::INTEGER AS content_rank,
    content_id, title, plays
FROM counted QUALIFY content_rank <= 3
"""

CATEGORY_HOURS = f"""{_EVENTS_CTE}
SELECT date_trunc('hour', event_time) AS hour_start, coalesce(category, 'N/A') AS category,
    count(*) AS event_count, {_PLAY_COUNT_EXPR}
FROM played LEFT JOIN items USING (content_id) GROUP BY 1, 2
"""

SESSIONS = f"""{_EVENTS_CTE}
SELECT user_id, session_id, min(event_time) AS started_at, max(event_time) AS ended_at,
    count(*) AS event_count, {_PLAY_COUNT_EXPR}, count(DISTINCT content_id) AS content_items,
    count(*) OVER (PARTITION BY session_id) > 1 AS is_shared
FROM played WHERE user_id IS NOT NULL AND session_id IS NOT NULL GROUP BY user_id, session_id
"""
