"""Traffic queries over the ``traffic_messages`` table."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyflow.jobs.traffic import feed, metrics, models, patterns, readings, scrapes
from tallyflow.plans.sizing import repartition_if_small
from tallyflow.plans.staging import scratch_path
from tallyflow.sinks.files import write_table
from tallyflow.sources.bus import read_payloads, stream_messages
from tallyflow.sources.tables import read_parquet_or_empty, read_table, get_table_path
from tallyflow.streaming.runner import StreamMetrics, StreamRun, await_queries

log = logging.getLogger(__name__)

REPLAY_BATCHES = 4


def _read_raw_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "traffic_messages")


def _load_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return repartition_if_small(_read_raw_messages(spark, sf_dir), "message_id")


def _load_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return readings.clean_readings(_load_messages(spark, sf_dir))


def _read_message_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stream_messages(
        spark, get_table_path(sf_dir, "traffic_messages"), backlog_only=True
    )


def traffic_clean_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first valid message for each sensor and event time.

    All batch metrics are derived from these deduplicated readings.
    """
    return _load_readings(spark, sf_dir).select(*readings.READINGS_SCHEMA)


def traffic_rejected_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine invalid messages, each with the first validation rule it failed.

    Raw payloads are preserved so that faulty sensors can be traced.
    """
    rejected_df = readings.rejected_messages(_load_messages(spark, sf_dir))
    return write_table(rejected_df, scratch_path(spark, "rejected-messages"))


def traffic_metrics_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the history of all five metrics from the full message table.

    No watermark applies, so this also recovers late data that the streaming job dropped. Returns
    one row per metric, sensor and window.
    """
    return metrics.backfill_metrics(
        _load_readings(spark, sf_dir), scratch_path(spark, "history")
    ).read()


def traffic_feed_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rejected, kept, resent and conflicting messages per message key and hour.

    The four counts sum to the total. A conflicting message is a duplicate with different values.
    """
    return feed.summarise_feed_quality(_load_messages(spark, sf_dir))


def traffic_late_arrivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return messages that are at least ten minutes late, which the streaming jobs may drop.

    ``seconds_behind`` shows the watermark delay needed to retain each message.
    """
    return feed.find_late_arrivals(_load_messages(spark, sf_dir))


def traffic_offset_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find missing offset ranges on the message bus, which the streaming jobs silently skip."""
    return feed.find_offset_gaps(_read_raw_messages(spark, sf_dir))


def traffic_sensor_outages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find periods longer than ten minutes in which a sensor sent no valid reading.

    A gauge retains its last value during an outage, so the dashboard does not show these gaps.
    """
    return feed.find_sensor_outages(_load_messages(spark, sf_dir))


def traffic_trailing_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the sensor's trailing vehicle total and mean speed at each reading.

    These cover the last 30 and 10 minutes respectively. Unlike the gauges, they do not jump at
    window boundaries.
    """
    return patterns.trailing_metrics(_load_readings(spark, sf_dir))


def traffic_congestion_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the duration of each congestion hotspot.

    Returns one row per run of consecutive congested five-minute windows for a sensor.
    """
    return patterns.congestion_episodes(_load_readings(spark, sf_dir))


def traffic_ordered_speed_drops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect sudden speed drops in event-time order, regardless of window boundaries."""
    return patterns.ordered_speed_drops(_load_readings(spark, sf_dir))


def traffic_daily_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise volume, speed, congestion and the peak half hour per sensor and day."""
    return patterns.daily_summary(_load_readings(spark, sf_dir))


def approx_speed_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate speed percentiles per hour of day and congestion level.

    The 15th, 50th and 85th percentiles represent slow, typical and fast traffic across all roads.
    """
    return patterns.speed_percentiles(_load_readings(spark, sf_dir))


def scrape_gauges_to_samples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate scraping each sensor's volume gauge every 15 seconds.

    This backfills missing monitoring data. Each sample reflects only the readings received by its
    scrape time.
    """
    return scrapes.scrape_volume_gauge(_load_readings(spark, sf_dir))


def messages_to_volume_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how much the dashboard's volume panel overstates the actual vehicle count."""
    return scrapes.volume_overstatement(_load_readings(spark, sf_dir))


def congestion_level_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each reading's congestion level from its vehicle count and speed.

    Predictions can be used to impute missing levels and flag anomalous ones.
    """
    model_path = scratch_path(spark, "level-model")
    scored_df, _ = models.train_congestion_classifier(
        _load_readings(spark, sf_dir), model_path
    )
    return scored_df


def traffic_volume_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return forecast and actual vehicle counts for the latest 20% of five-minute windows.

    These windows are held out from training. The model's RMSE is logged alongside that of a naive
    baseline that repeats the previous window.
    """
    forecasts, _ = models.forecast_volume(_load_readings(spark, sf_dir))
    return forecasts


def sensor_behaviour_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each sensor to one of four road-type clusters.

    Sensors in the same cluster have similar volume, speed and congestion share.
    """
    return models.cluster_sensors(_load_readings(spark, sf_dir))
