"""Cleaning, reshaping and latest-value tracking for scraped samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyflow.functions.numbers import finite, is_finite
from tallyflow.functions.times import DAY, MINUTE
from tallyflow.jobs.traffic.metrics import METRICS
from tallyflow.jobs.traffic.scrapes import SCRAPE_INTERVAL
from tallyflow.operators.ordered import split_into_streaks
from tallyflow.operators.ranking import latest_per_key
from tallyflow.operators.timeseries import sample_and_hold
from tallyflow.schemas import METRIC_SAMPLES
from tallyflow.sinks.keyed_table import KeyedTable
from tallyflow.streaming.runner import StreamRun, start_upsert_stream

TARGET_KEY = ("scrape_job", "scrape_target")
SERIES_KEY = (*TARGET_KEY, "metric", "sensor_id")
STALE_AFTER_SECONDS = 5 * MINUTE

# Regex for raw broker metric names, and the replacement that builds the canonical name.
BROKER_METRIC_PATTERN = r"kafka\.server<type=(.+), name=(.+)><>Value"
BROKER_METRIC_REPLACEMENT = "kafka_$1_$2"


def filter_sensor_samples(samples: DataFrame) -> DataFrame:
    """Return samples with a sensor ID and a finite value. Does not deduplicate."""
    return samples.filter(
        F.col("sensor_id").isNotNull() & is_finite(F.col("sample_value"))
    )


def resample(samples: DataFrame) -> DataFrame:
    """Resample each series to a 15-second grid, forward-filling values for up to five minutes."""
    resampled = sample_and_hold(
        filter_sensor_samples(samples),
        SERIES_KEY,
        "scraped_at",
        STALE_AFTER_SECONDS,
        SCRAPE_INTERVAL,
    )
    return resampled.select(*SERIES_KEY, "step_time", "scraped_at", "sample_value")


def pivot_metrics(samples: DataFrame) -> DataFrame:
    """Pivot to one row per target, sensor and scrape, with a column for each traffic gauge."""
    metric_names = [metric.name for metric in METRICS]
    value_cols = [
        F.when(F.col("metric") == name, F.col("sample_value")) for name in metric_names
    ]
    return (
        filter_sensor_samples(samples)
        .filter(F.col("metric").isin(metric_names))
        .groupBy(*TARGET_KEY, "sensor_id", "scraped_at")
        .agg(
            *[
                F.max(value_col).alias(name)
                for name, value_col in zip(metric_names, value_cols)
            ]
        )
    )


def normalize_broker_metric_names(samples: DataFrame) -> DataFrame:
    """Return broker samples with a canonical lowercase name, null if the pattern doesn't match."""
    anchored_pattern = rf"(?s)\A{BROKER_METRIC_PATTERN}\z"
    canonical_name = F.lower(
        F.regexp_replace("metric", anchored_pattern, BROKER_METRIC_REPLACEMENT)
    )
    return (
        samples.filter("scrape_job = 'broker' AND metric != 'up'")
        .distinct()
        .withColumn("matched", F.col("metric").rlike(anchored_pattern))
        .select(
            "scraped_at",
            "scrape_target",
            "metric",
            "matched",
            F.when(F.col("matched"), canonical_name).alias("metric_name"),
            finite(F.col("sample_value")).alias("sample_value"),
        )
    )


def compute_target_health(samples: DataFrame) -> DataFrame:
    """Compute each target's availability, longest streak of failed scrapes and latest status."""
    scrapes = (
        samples.filter("metric = 'up' AND sensor_id IS NULL")
        .selectExpr(*TARGET_KEY, "scraped_at", "sample_value <=> 1 AS succeeded")
        .distinct()
    )
    streaks = split_into_streaks(scrapes, TARGET_KEY, "scraped_at", "succeeded", DAY)
    return streaks.groupBy(*TARGET_KEY).agg(
        F.expr("sum(marked + unmarked) AS scrapes"),
        F.expr("sum(unmarked) AS failures"),
        F.expr("sum(marked) / sum(marked + unmarked) AS availability"),
        F.expr("max(unmarked) AS longest_failure_run"),
        F.expr("max(last_time) AS last_scraped_at"),
        F.expr("max_by(unmarked, last_time) = 0 AS is_up"),
    )


def latest_samples_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of each series' latest sample, by ``scraped_at`` rather than write order."""
    schema = {
        name: METRIC_SAMPLES[name]
        for name in (*SERIES_KEY, "scraped_at", "sample_value")
    }
    return KeyedTable(
        spark,
        f"{output}/latest_samples",
        schema,
        SERIES_KEY,
        lambda samples: latest_per_key(samples, SERIES_KEY, "scraped_at"),
    )


def start_latest_samples_stream(
    samples: DataFrame, run_config: StreamRun
) -> StreamingQuery:
    """Start a stream that upserts each series' latest value, handling out-of-order samples."""
    table = latest_samples_table(samples.sparkSession, run_config.output)
    return start_upsert_stream(
        samples.filter(is_finite(F.col("sample_value"))), table, run_config
    )
