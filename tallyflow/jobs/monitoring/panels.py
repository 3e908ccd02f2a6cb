"""Datasets for the four dashboard panels.

Each panel evaluates a gauge every 15 seconds over a trailing range equal to the gauge's window.
Panels sum scraped samples rather than vehicles; use the traffic jobs for actual vehicle totals.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.numbers import label_by_threshold
from tallyflow.functions.times import MINUTE, ceil_time, epoch_seconds, from_epoch
from tallyflow.jobs.monitoring.samples import (
    SERIES_KEY,
    TARGET_KEY,
    filter_sensor_samples,
)
from tallyflow.jobs.traffic.metrics import (
    BUSIEST,
    BUSIEST_SENSOR_COUNT,
    CONGESTION,
    SPEED,
    VOLUME,
    Metric,
    case_by_metric,
)
from tallyflow.jobs.traffic.scrapes import SCRAPE_INTERVAL
from tallyflow.operators.ranking import top_n_per_group, top_n_rows
from tallyflow.operators.timeseries import sum_over_time
from tallyflow.plans.staging import materialize
from tallyflow.sinks.files import write_csv, write_table

PANELS = {
    VOLUME: "volume",
    SPEED: "speed",
    CONGESTION: "congestion",
    BUSIEST: "busiest",
}

# Display settings: the visible time range, the colour threshold, the maximum value at which a
# heatmap cell stays blank, and the leaderboard's column headers.
DISPLAY_RANGE_SECONDS = 5 * MINUTE
RED_THRESHOLD = 80
BLANK_CELL_THRESHOLD = 1e-9
LEADERBOARD_HEADERS = {"sensor_name": "Sensor Name", "vehicle_count": "Vehicle Count"}


def _threshold_colour(value: str) -> Column:
    return label_by_threshold(F.col(value), "green", [(RED_THRESHOLD, "red")])


def _get_gauge_samples(samples: DataFrame, metric: Metric) -> DataFrame:
    gauge_samples = filter_sensor_samples(samples).filter(
        F.col("metric") == metric.name
    )
    return gauge_samples.drop("metric").distinct()


def _compute_range_sums(samples: DataFrame, metric: Metric, *labels: str) -> DataFrame:
    return sum_over_time(
        _get_gauge_samples(samples, metric),
        ["sensor_id", *labels],
        "scraped_at",
        "sample_value",
        metric.width,
        SCRAPE_INTERVAL,
    )


def build_volume_panel(samples: DataFrame) -> DataFrame:
    """Compute trailing five-minute sums of each sensor's volume gauge."""
    return (
        _compute_range_sums(samples, VOLUME)
        .selectExpr(
            "sensor_id", "step_time", "total AS vehicle_sum", "samples AS sample_count"
        )
        .withColumn("band", _threshold_colour("vehicle_sum"))
    )


def build_speed_panel(samples: DataFrame) -> DataFrame:
    """Compute each sensor's trailing ten-minute mean speed, weighting its targets equally."""
    return (
        _compute_range_sums(samples, SPEED, *TARGET_KEY)
        .groupBy("sensor_id", "step_time")
        .agg(
            F.expr("avg(total / samples) AS mean_speed"),
            F.expr("count(*) AS series_count"),
        )
        .withColumn("band", _threshold_colour("mean_speed"))
    )


def build_congestion_panel(samples: DataFrame) -> DataFrame:
    """Compute trailing five-minute sums of the hotspot gauge, excluding blank heatmap cells."""
    cells = _compute_range_sums(samples, CONGESTION).filter(
        F.col("total") > BLANK_CELL_THRESHOLD
    )
    return cells.selectExpr("sensor_id", "step_time", "total AS congestion_sum")


def build_busiest_panel(samples: DataFrame) -> DataFrame:
    """Return the top three sensors by trailing 30-minute sum at each step."""
    order_by = [F.desc("total"), "sensor_id"]
    ranked = top_n_per_group(
        _compute_range_sums(samples, BUSIEST),
        ["step_time"],
        order_by,
        BUSIEST_SENSOR_COUNT,
        "sensor_rank",
    )
    return ranked.selectExpr(
        "step_time", "sensor_rank", "sensor_id", "total AS vehicle_sum"
    )


def _resolve_refresh_time(samples: DataFrame, now: datetime | None) -> datetime:
    """Round ``now`` down to a step boundary, defaulting to the latest sample's timestamp."""
    if now is None:
        now_seconds = samples.agg(F.unix_seconds(F.max("scraped_at"))).first()[0] or 0
    else:
        now_seconds = epoch_seconds(now)
    return from_epoch(now_seconds - now_seconds % SCRAPE_INTERVAL)


def _filter_recent_samples(
    samples: DataFrame, now: datetime, seconds: int
) -> DataFrame:
    """Return the samples in (now - seconds, now]. Literal bounds let the scan skip older files."""
    scraped_at = F.col("scraped_at")
    return samples.filter(
        (scraped_at > now - timedelta(seconds=seconds)) & (scraped_at <= now)
    )


def _aggregate_visible_series(samples: DataFrame, now: datetime) -> DataFrame:
    """Compute the ``total`` and ``mean`` of each panel series at every step visible at ``now``.

    Few steps are visible, so each sample is simply exploded to every step it contributes to.
    """
    last_visible_step = epoch_seconds(now)
    sample_step = F.unix_seconds(ceil_time("scraped_at", SCRAPE_INTERVAL))
    max_step_offset = case_by_metric(
        lambda metric: metric.width - SCRAPE_INTERVAL, PANELS
    )
    first_step = F.greatest(
        sample_step, F.lit(last_visible_step - DISPLAY_RANGE_SECONDS)
    )
    last_step = F.least(sample_step + max_step_offset, F.lit(last_visible_step))
    return (
        filter_sensor_samples(
            _filter_recent_samples(
                samples,
                now,
                DISPLAY_RANGE_SECONDS + max(metric.width for metric in PANELS),
            )
        )
        .filter(
            F.col("metric").isin([metric.name for metric in PANELS])
            & (first_step <= last_step)
        )
        .distinct()
        .withColumn(
            "step", F.explode(F.sequence(first_step, last_step, F.lit(SCRAPE_INTERVAL)))
        )
        .groupBy(*SERIES_KEY, F.timestamp_seconds("step").alias("step_time"))
        .agg(F.sum("sample_value").alias("total"), F.avg("sample_value").alias("mean"))
    )


def refresh_dashboard(
    samples: DataFrame, output: str, now: datetime | None = None
) -> DataFrame:
    """Write all panels for the five minutes up to ``now``, overwriting the previous refresh.

    The four panels share one scan of the recent samples.
    """
    # Only the leaderboard ranks across sensors. On the other panels each sensor is its own
    # ranking group, so the top-N filter keeps every row.
    rank_group = F.expr("IF(panel = 'busiest', NULL, sensor_id)")
    panel_values = (
        _aggregate_visible_series(samples, _resolve_refresh_time(samples, now))
        .withColumn("panel", case_by_metric(PANELS.get, PANELS))
        .groupBy("panel", "step_time", "sensor_id")
        .agg(F.expr("IF(panel = 'speed', avg(mean), sum(total)) AS panel_value"))
        .filter(f"panel != 'congestion' OR panel_value > {BLANK_CELL_THRESHOLD}")
        .withColumn("contest", rank_group)
    )
    order_by = [F.desc("panel_value"), "sensor_id"]
    ranked = top_n_per_group(
        panel_values,
        ["panel", "step_time", "contest"],
        order_by,
        BUSIEST_SENSOR_COUNT,
        "place",
    )
    colour = F.when(F.col("panel") != "congestion", _threshold_colour("panel_value"))
    dashboard = ranked.drop("contest", "place").withColumn("band", colour)
    return write_table(dashboard, f"{output}/dashboard")


def export_leaderboard(
    samples: DataFrame, output: str, now: datetime | None = None
) -> DataFrame:
    """Export the three busiest sensors at ``now`` as CSV, and return them with rank and colour."""
    totals = (
        _get_gauge_samples(
            _filter_recent_samples(
                samples, _resolve_refresh_time(samples, now), BUSIEST.width
            ),
            BUSIEST,
        )
        .groupBy(F.col("sensor_id").alias("sensor_name"))
        .agg(F.sum("sample_value").alias("vehicle_count"))
    )
    order_by = [F.desc("vehicle_count"), "sensor_name"]
    leaderboard = materialize(
        top_n_rows(totals, order_by, BUSIEST_SENSOR_COUNT, "sensor_rank").select(
            "sensor_rank",
            *LEADERBOARD_HEADERS,
            _threshold_colour("vehicle_count").alias("band"),
        )
    )
    write_csv(leaderboard, f"{output}/leaderboard", LEADERBOARD_HEADERS)
    return leaderboard
