"""Reconstruct monitoring scrapes of the volume gauge from stored readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.times import add_seconds, ceil_time, floor_time
from tallyflow.jobs.traffic.metrics import VOLUME
from tallyflow.operators.ordered import frame_through_current_row
from tallyflow.operators.relate import union_by_name
from tallyflow.operators.timeseries import running_max
from tallyflow.plans.staging import materialize

SCRAPE_INTERVAL = 15


def _with_running_window_count(readings: DataFrame) -> DataFrame:
    """Compute the running vehicle total per sensor and window, in arrival order."""
    window_end = add_seconds(floor_time("event_time", VOLUME.width), VOLUME.width)
    arrival_order = Window.partitionBy("sensor_id", "window_end").orderBy(
        "received_at", "event_time"
    )
    return materialize(
        readings.withColumn("window_end", window_end).select(
            "sensor_id",
            "received_at",
            "window_end",
            F.sum("vehicle_count")
            .over(frame_through_current_row(arrival_order))
            .alias("sample_value"),
        )
    )


def _sample_gauge(running_totals: DataFrame) -> DataFrame:
    # A later window supersedes an earlier one and a window's sum never decreases, so the gauge
    # value is the running maximum of (window_end, sample_value).
    gauge_updates = running_totals.withColumn(
        "gauge", F.struct("window_end", "sample_value")
    )
    samples = running_max(
        gauge_updates, ["sensor_id"], "received_at", "gauge", SCRAPE_INTERVAL
    )
    return samples.selectExpr("sensor_id", "step_time AS scraped_at", "gauge.*")


def scrape_volume_gauge(readings: DataFrame) -> DataFrame:
    """Sample each sensor's volume gauge every 15 seconds, from its first message to its last."""
    return _sample_gauge(_with_running_window_count(readings))


def volume_overstatement(readings: DataFrame) -> DataFrame:
    """Compare the actual vehicle count with the volume panel's value per sensor and window.

    The panel sums up to twenty scrapes of a gauge that is already cumulative, so it overcounts.
    """
    running_totals = _with_running_window_count(readings)
    panel_samples = _sample_gauge(running_totals).select(
        "sensor_id",
        ceil_time("scraped_at", VOLUME.width).alias("window_end"),
        F.col("sample_value").alias("shown"),
    )
    actual_counts = running_totals.selectExpr(
        "sensor_id", "window_end", "sample_value AS counted"
    )
    return (
        union_by_name([actual_counts, panel_samples])
        .groupBy("sensor_id", "window_end")
        .agg(
            F.max("counted").alias("true_vehicles"),
            F.sum("shown").alias("panel_value"),
            F.count("shown").alias("sample_count"),
        )
        .filter("true_vehicles IS NOT NULL")
        .withColumn("overstatement", F.try_divide("panel_value", "true_vehicles"))
    )
