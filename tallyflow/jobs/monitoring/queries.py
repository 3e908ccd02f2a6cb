"""Monitoring job entry points that run on the stored ``metric_samples`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyflow.jobs.monitoring import panels, samples
from tallyflow.plans.staging import scratch_path
from tallyflow.sources.tables import read_table, get_table_path
from tallyflow.streaming.runner import await_queries


def _read_samples(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "metric_samples")


def traffic_dashboard_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh all four panels for the last five minutes of samples.

    Writes one row per panel, 15-second step and sensor. The dashboard renders this output.
    """
    return panels.refresh_dashboard(
        _read_samples(spark, sf_dir), scratch_path(spark, "dashboard")
    )


def panel_volume_over_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the volume panel over the full history.

    Returns the trailing five-minute sum of each sensor's volume samples at every 15-second step.
    """
    return panels.build_volume_panel(_read_samples(spark, sf_dir))


def panel_average_speed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the speed panel over the full history.

    Returns each sensor's trailing ten-minute mean speed at every 15-second step.
    """
    return panels.build_speed_panel(_read_samples(spark, sf_dir))


def panel_congestion_heatmap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the congestion heatmap over the full history.

    Returns the trailing five-minute sum of each sensor's hotspot gauge at every 15-second step,
    excluding blank cells.
    """
    return panels.build_congestion_panel(_read_samples(spark, sf_dir))


def panel_busiest_top3(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three busiest sensors at every step of the full history."""
    return panels.build_busiest_panel(_read_samples(spark, sf_dir))


def busiest_leaderboard_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the leaderboard as of the latest sample.

    Returns the top three sensors by 30-minute sum and also exports them for display.
    """
    return panels.export_leaderboard(
        _read_samples(spark, sf_dir), scratch_path(spark, "leaderboard")
    )


def samples_resample_hold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample every sensor series to a regular 15-second grid.

    This aligns series that were scraped at different times. Values are forward-filled for at most
    five minutes.
    """
    return samples.resample(_read_samples(spark, sf_dir))


def samples_metrics_to_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pivot the samples into a wide table with one column per traffic gauge."""
    return samples.pivot_metrics(_read_samples(spark, sf_dir))


def broker_metric_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return broker samples with their canonical metric names.

    ``matched`` is false when the raw name does not match the broker metric pattern.
    """
    return samples.normalize_broker_metric_names(_read_samples(spark, sf_dir))


def scrape_target_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the availability and longest failure streak of each scrape target."""
    return samples.compute_target_health(_read_samples(spark, sf_dir))
