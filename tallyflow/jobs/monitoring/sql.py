"""DuckDB SQL equivalents of the monitoring jobs."""

_SAMPLES_CTE = """
WITH scraped AS (
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(scraped_at)) AS scraped_at)
    FROM metric_samples
), samples AS (
    SELECT *,
        time_bucket(INTERVAL 15 SECOND, scraped_at + INTERVAL 14999999 MICROSECOND) AS first_step
    FROM scraped WHERE sensor_id IS NOT NULL AND isfinite(sample_value)
)
"""

_NOW = "(SELECT time_bucket(INTERVAL 15 SECOND, max(scraped_at)) FROM scraped)"


def _trailing_range_sql(minutes: int, condition: str = "true") -> str:
    """Build a subquery that repeats each sample for every step whose trailing range contains it."""
    return f"""(
        SELECT *, unnest(
            range(first_step, first_step + INTERVAL {minutes} MINUTE, INTERVAL 15 SECOND)
        ) AS step_time
        FROM samples WHERE {condition}
    )"""


_VOLUME = f"""
SELECT sensor_id, step_time, sum(sample_value) AS vehicle_sum, count(*) AS sample_count,
    if(vehicle_sum >= 80, 'red', 'green') AS band
FROM {_trailing_range_sql(5, "metric = 'total_vehicle_count'")} GROUP BY sensor_id, step_time
"""

_SPEED = f"""
SELECT sensor_id, step_time, avg(series_mean) AS mean_speed, count(*) AS series_count,
    if(mean_speed >= 80, 'red', 'green') AS band
FROM (
    SELECT scrape_job, scrape_target, sensor_id, step_time,
        avg(sample_value ORDER BY scraped_at) AS series_mean
    FROM {_trailing_range_sql(10, "metric = 'avg_speed'")} GROUP BY ALL
) GROUP BY sensor_id, step_time
"""

_CONGESTION = f"""
SELECT sensor_id, step_time, sum(sample_value) AS congestion_sum
FROM {_trailing_range_sql(5, "metric = 'congestion_hotspot'")} GROUP BY ALL HAVING congestion_sum > 1e-9
"""

_BUSIEST = f"""
SELECT step_time, row_number() OVER (
        PARTITION BY step_time ORDER BY sum(sample_value) DESC, sensor_id)::INTEGER AS sensor_rank,
    sensor_id, sum(sample_value) AS vehicle_sum
FROM {_trailing_range_sql(30, "metric = 'busiest_sensor'")}
GROUP BY step_time, sensor_id QUALIFY sensor_rank <= 3
"""

VOLUME_PANEL = _SAMPLES_CTE + _VOLUME
SPEED_PANEL = _SAMPLES_CTE + _SPEED
CONGESTION_PANEL = _SAMPLES_CTE + _CONGESTION
BUSIEST_PANEL = _SAMPLES_CTE + _BUSIEST

DASHBOARD = f"""{_SAMPLES_CTE}
SELECT * FROM (
    SELECT 'volume' AS panel, step_time, sensor_id, vehicle_sum AS panel_value, band
    FROM ({_VOLUME})
    UNION ALL SELECT 'speed', step_time, sensor_id, mean_speed, band FROM ({_SPEED})
    UNION ALL SELECT 'congestion', step_time, sensor_id, congestion_sum, NULL FROM ({_CONGESTION})
    UNION ALL SELECT 'busiest', step_time, sensor_id, vehicle_sum,
        if(vehicle_sum >= 80, 'red', 'green')
    FROM ({_BUSIEST})
) WHERE step_time BETWEEN {_NOW} - INTERVAL 5 MINUTE AND {_NOW}
"""

LEADERBOARD = f"""{_SAMPLES_CTE}
SELECT sensor_rank, sensor_id AS sensor_name, vehicle_sum AS vehicle_count,
    if(vehicle_sum >= 80, 'red', 'green') AS band
FROM ({_BUSIEST}) WHERE step_time = {_NOW}
"""

RESAMPLED = f"""{_SAMPLES_CTE}
SELECT scrape_job, scrape_target, metric, sensor_id, step_time, scraped_at, sample_value
FROM {_trailing_range_sql(5)}
QUALIFY scraped_at = max(scraped_at) OVER (
    PARTITION BY scrape_job, scrape_target, metric, sensor_id, step_time)
"""

METRIC_COLUMNS = f"""{_SAMPLES_CTE}
SELECT scrape_job, scrape_target, sensor_id, scraped_at,
    max(sample_value) FILTER (metric = 'total_vehicle_count') AS total_vehicle_count,
    max(sample_value) FILTER (metric = 'avg_speed') AS avg_speed,
    max(sample_value) FILTER (metric = 'congestion_hotspot') AS congestion_hotspot,
    max(sample_value) FILTER (metric = 'sudden_speed_drop') AS sudden_speed_drop,
    max(sample_value) FILTER (metric = 'busiest_sensor') AS busiest_sensor
FROM samples
WHERE metric IN (
    'total_vehicle_count', 'avg_speed', 'congestion_hotspot', 'sudden_speed_drop', 'busiest_sensor')
GROUP BY ALL
"""

_BROKER_METRIC_PATTERN = r"'(?s)^kafka\.server<type=(.+), name=(.+)><>Value$'"

BROKER_NAMES = rf"""{_SAMPLES_CTE}
SELECT scraped_at, scrape_target, metric, regexp_matches(metric, {_BROKER_METRIC_PATTERN}) AS "matched",
    if("matched", lower(regexp_replace(metric, {_BROKER_METRIC_PATTERN}, 'kafka_\1_\2')), NULL) AS metric_name,
    if(isfinite(sample_value), sample_value, NULL) AS sample_value
FROM scraped WHERE scrape_job = 'broker' AND metric <> 'up'
"""

TARGET_HEALTH = f"""{_SAMPLES_CTE}, attempts AS (
    SELECT *, sample_value IS NOT DISTINCT FROM 1 AS ok,
        count(*) FILTER (sample_value = 1) OVER (
            PARTITION BY scrape_job, scrape_target ORDER BY scraped_at) AS successes
    FROM scraped WHERE metric = 'up' AND sensor_id IS NULL
), runs AS (
    SELECT *,
        count(*) FILTER (NOT ok) OVER (PARTITION BY scrape_job, scrape_target, successes) AS run
    FROM attempts
)
SELECT scrape_job, scrape_target, count(*) AS scrapes, count(*) FILTER (NOT ok) AS failures,
    avg(ok::INTEGER) AS availability, max(run) AS longest_failure_run,
    max(scraped_at) AS last_scraped_at, arg_max(ok, scraped_at) AS is_up
FROM runs GROUP BY ALL
"""

LATEST_SAMPLES = f"""{_SAMPLES_CTE}
SELECT scrape_job, scrape_target, metric, sensor_id, scraped_at, sample_value
FROM scraped WHERE isfinite(sample_value)
QUALIFY scraped_at = max(scraped_at) OVER (
    PARTITION BY scrape_job, scrape_target, metric, sensor_id)
"""
