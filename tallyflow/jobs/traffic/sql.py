"""DuckDB SQL equivalents of the traffic queries."""

from tallyflow.operators.profile_sql import describe_sql

_READINGS_CTE = r"""
WITH documents AS (
    SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at),
        CASE WHEN json_valid(payload) THEN
            CASE WHEN json_type(payload) = 'OBJECT' THEN payload END
        END AS doc
    FROM traffic_messages
), fields AS MATERIALIZED (
    SELECT *,
        json_extract_string(doc, '$.sensor_id') AS sensor_id,
        json_extract_string(doc, '$.timestamp') AS stamp,
        json_extract_string(doc, '$.congestion_level') AS congestion_level,
        CASE WHEN json_type(doc, '$.vehicle_count') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(doc, '$.vehicle_count') AS INTEGER)
        END AS vehicle_count,
        CASE WHEN json_type(doc, '$.average_speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(json_extract_string(doc, '$.average_speed') AS FLOAT)
        END AS average_speed,
        CASE WHEN strftime(try_strptime(stamp, '%Y-%m-%dT%H:%M:%S'), '%Y-%m-%dT%H:%M:%S') = stamp
            THEN try_strptime(stamp, '%Y-%m-%dT%H:%M:%S')
        END AS event_time
    FROM documents
), judged AS (
    SELECT *, CASE
        WHEN doc IS NULL THEN 'malformed'
        WHEN sensor_id IS NULL THEN 'no_sensor'
        WHEN stamp IS NULL THEN 'no_timestamp'
        WHEN (vehicle_count >= 0) IS NOT TRUE THEN 'bad_count'
        WHEN (isfinite(average_speed) AND average_speed > 0) IS NOT TRUE THEN 'bad_speed'
        WHEN event_time IS NULL THEN 'bad_timestamp'
    END AS reason
    FROM fields
), valid AS (
    SELECT sensor_id, event_time, message_id, received_at,
        vehicle_count, average_speed, congestion_level
    FROM judged WHERE reason IS NULL
), readings AS (
    SELECT * FROM valid
    QUALIFY message_id = min(message_id) OVER (PARTITION BY sensor_id, event_time)
)
"""


def _window_subquery(minutes: int, condition: str = "true") -> str:
    return f"""(
        SELECT sensor_id,
            time_bucket(INTERVAL {minutes} MINUTE, event_time) AS window_start,
            window_start + INTERVAL {minutes} MINUTE AS window_end,
            count(*) AS readings,
            sum(vehicle_count)::BIGINT AS total_count,
            avg(average_speed::DOUBLE) AS avg_speed,
            max(average_speed) AS max_speed,
            min(average_speed) AS min_speed,
            (max_speed::DOUBLE - min_speed::DOUBLE) / max_speed::DOUBLE AS drop_ratio
        FROM readings WHERE {condition} GROUP BY sensor_id, window_start
    )"""


_HIGH_CONGESTION_FILTER = "congestion_level = 'HIGH'"
_WINDOW_COLUMNS = "sensor_id, window_start, window_end"

_HISTORY_CTE = f"""{_READINGS_CTE}, history AS (
    SELECT 'total_vehicle_count' AS metric, {_WINDOW_COLUMNS}, total_count::DOUBLE AS metric_value
    FROM {_window_subquery(5)}
    UNION ALL SELECT 'avg_speed', {_WINDOW_COLUMNS}, avg_speed FROM {_window_subquery(10)}
    UNION ALL SELECT 'congestion_hotspot', {_WINDOW_COLUMNS}, total_count FROM {_window_subquery(5, _HIGH_CONGESTION_FILTER)}
    UNION ALL SELECT 'sudden_speed_drop', {_WINDOW_COLUMNS}, if(drop_ratio >= 0.5, drop_ratio, 0)
    FROM {_window_subquery(2)}
    UNION ALL SELECT 'busiest_sensor', {_WINDOW_COLUMNS}, total_count FROM {_window_subquery(30)}
)
"""

_SCRAPES_CTE = f"""{_READINGS_CTE}, windowed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS window_end,
        time_bucket(INTERVAL 15 SECOND, received_at + INTERVAL 14999999 MICROSECOND) AS step
    FROM readings
), grid AS (
    SELECT sensor_id,
        unnest(generate_series(min(step), max(step), INTERVAL 15 SECOND)) AS scraped_at
    FROM windowed GROUP BY sensor_id
), newest AS (
    SELECT DISTINCT sensor_id, step,
        max(window_end) OVER (PARTITION BY sensor_id ORDER BY step) AS window_end
    FROM windowed
), scrapes AS (
    SELECT g.sensor_id, g.scraped_at, n.window_end, sum(w.vehicle_count)::BIGINT AS sample_value
    FROM grid g
    ASOF JOIN newest n ON n.sensor_id = g.sensor_id AND n.step <= g.scraped_at
    JOIN windowed w ON w.sensor_id = g.sensor_id AND w.window_end = n.window_end
        AND w.received_at <= g.scraped_at
    GROUP BY ALL
)
"""

CLEAN_READINGS = f"{_READINGS_CTE} SELECT * FROM readings"

REJECTED_MESSAGES = f"""{_READINGS_CTE}
SELECT message_id, reason, msg_key, payload FROM judged WHERE reason IS NOT NULL
"""

METRIC_HISTORY = f"{_HISTORY_CTE} SELECT * FROM history"

GAUGES = f"""{_HISTORY_CTE}
SELECT metric, sensor_id, window_end, metric_value AS gauge_value FROM history
QUALIFY window_end = max(window_end) OVER (PARTITION BY metric, sensor_id)
"""

VOLUME_WINDOWS = f"{_READINGS_CTE} SELECT {_WINDOW_COLUMNS}, total_count, readings FROM {_window_subquery(5)}"

SPEED_WINDOWS = f"{_READINGS_CTE} SELECT {_WINDOW_COLUMNS}, avg_speed, readings FROM {_window_subquery(10)}"

CONGESTION_WINDOWS = f"""{_READINGS_CTE}
SELECT {_WINDOW_COLUMNS}, total_count AS high_vehicles, readings AS high_readings FROM {_window_subquery(5, _HIGH_CONGESTION_FILTER)}
"""

SPEED_DROP_ALERTS = f"""{_READINGS_CTE}
SELECT {_WINDOW_COLUMNS}, max_speed, min_speed, drop_ratio FROM {_window_subquery(2)} WHERE drop_ratio >= 0.5
"""

BUSIEST_SENSORS = f"""{_READINGS_CTE}
SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY total_count DESC, sensor_id)::INTEGER
        AS sensor_rank,
    window_end, sensor_id, total_count
FROM {_window_subquery(30)} QUALIFY sensor_rank <= 3
"""

FEED_QUALITY = f"""{_READINGS_CTE}, classed AS (
    SELECT m.msg_key, date_trunc('hour', m.received_at) AS received_hour, CASE
        WHEN m.reason IS NOT NULL THEN 'rejected'
        WHEN m.message_id = r.message_id THEN 'kept'
        WHEN m.vehicle_count = r.vehicle_count AND m.average_speed = r.average_speed
            AND m.congestion_level IS NOT DISTINCT FROM r.congestion_level THEN 'resent'
        ELSE 'conflicting'
    END AS class
    FROM judged m LEFT JOIN readings r USING (sensor_id, event_time)
)
SELECT msg_key, received_hour, count(*) AS messages,
    count(*) FILTER (class = 'rejected') AS rejected,
    count(*) FILTER (class = 'kept') AS kept,
    count(*) FILTER (class = 'resent') AS resent,
    count(*) FILTER (class = 'conflicting') AS conflicting
FROM classed GROUP BY ALL
"""

LATE_ARRIVALS = f"""{_READINGS_CTE}
SELECT message_id, sensor_id, event_time, received_at,
    date_diff('second', event_time, max(event_time) OVER (
        ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) AS seconds_behind
FROM valid QUALIFY seconds_behind >= 600
"""

OFFSET_GAPS = """
SELECT bus_partition, bus_offset + 1 AS first_missing,
    lead(bus_offset) OVER in_order - 1 AS last_missing,
    lead(bus_offset) OVER in_order - bus_offset - 1 AS missing_count,
    make_timestamp(epoch_us(received_at)) AS received_before,
    make_timestamp(epoch_us(lead(received_at) OVER in_order)) AS received_after
FROM traffic_messages
WINDOW in_order AS (PARTITION BY bus_partition ORDER BY bus_offset, received_at)
QUALIFY missing_count > 0
"""

SENSOR_OUTAGES = f"""{_READINGS_CTE}, neighbours AS (
    SELECT sensor_id, event_time AS silent_from,
        lead(event_time) OVER (PARTITION BY sensor_id ORDER BY event_time) AS silent_until,
        max(event_time) OVER () AS end_of_feed
    FROM readings
)
SELECT sensor_id, silent_from, silent_until,
    date_diff('second', silent_from, coalesce(silent_until, end_of_feed)) AS silent_seconds
FROM neighbours WHERE silent_seconds > 600
"""

TRAILING_METRICS = f"""{_READINGS_CTE}
SELECT sensor_id, event_time,
    sum(vehicle_count) OVER half_hour::BIGINT AS vehicles_30m,
    count(*) OVER half_hour AS readings_30m,
    avg(average_speed::DOUBLE) OVER ten_minutes AS speed_10m
FROM readings
WINDOW half_hour AS (PARTITION BY sensor_id ORDER BY epoch(event_time) RANGE 1799 PRECEDING),
    ten_minutes AS (PARTITION BY sensor_id ORDER BY epoch(event_time) RANGE 599 PRECEDING)
"""

ORDERED_SPEED_DROPS = f"""{_READINGS_CTE}, peaks AS (
    SELECT sensor_id, event_time, average_speed, max(average_speed) OVER (
        PARTITION BY sensor_id ORDER BY epoch(event_time)
        RANGE BETWEEN 119 PRECEDING AND 1 PRECEDING
    ) AS earlier_peak
    FROM readings
)
SELECT *, (earlier_peak::DOUBLE - average_speed::DOUBLE) / earlier_peak::DOUBLE AS drop_ratio
FROM peaks WHERE drop_ratio >= 0.5
"""

CONGESTION_EPISODES = f"""{_READINGS_CTE}, numbered AS (
    SELECT *, epoch(window_start)
        - 300 * row_number() OVER (PARTITION BY sensor_id ORDER BY window_start) AS episode
    FROM {_window_subquery(5, _HIGH_CONGESTION_FILTER)}
)
SELECT sensor_id, min(window_start) AS episode_start, max(window_end) AS episode_end,
    count(*) AS window_count, sum(readings)::BIGINT AS high_readings,
    sum(total_count)::BIGINT AS high_vehicles
FROM numbered GROUP BY sensor_id, episode
"""

DAILY_SUMMARY = f"""{_READINGS_CTE}, peaks AS (
    SELECT sensor_id, window_start::DATE AS event_day,
        window_start AS peak_start, total_count AS peak_vehicles
    FROM {_window_subquery(30)}
    QUALIFY row_number() OVER (
        PARTITION BY sensor_id, event_day ORDER BY total_count DESC, window_start) = 1
), whole_days AS (
    SELECT sensor_id, event_time::DATE AS event_day, count(*) AS readings,
        sum(vehicle_count)::BIGINT AS vehicles,
        avg(average_speed::DOUBLE) AS mean_speed,
        sum(average_speed::DOUBLE * vehicle_count) / nullif(vehicles, 0) AS weighted_speed,
        count(*) FILTER ({_HIGH_CONGESTION_FILTER}) / count(*) AS high_share
    FROM readings GROUP BY sensor_id, event_day
)
SELECT * FROM whole_days JOIN peaks USING (sensor_id, event_day)
"""

SCRAPED_VOLUME_GAUGE = f"{_SCRAPES_CTE} SELECT * FROM scrapes"

VOLUME_OVERSTATEMENT = f"""{_SCRAPES_CTE}
SELECT w.sensor_id, w.window_end, w.total_count AS true_vehicles,
    sum(s.sample_value)::BIGINT AS panel_value, count(s.sample_value) AS sample_count,
    panel_value / nullif(w.total_count, 0) AS overstatement
FROM {_window_subquery(5)} w LEFT JOIN scrapes s ON s.sensor_id = w.sensor_id
    AND time_bucket(INTERVAL 5 MINUTE, s.scraped_at - INTERVAL 1 SECOND) = w.window_start
GROUP BY w.sensor_id, w.window_end, w.total_count
"""

SENSOR_PROFILES = _READINGS_CTE + describe_sql(
    "readings",
    ["vehicle_count", "average_speed"],
    ["congestion_level"],
    key="sensor_id",
)
