"""The five traffic metrics, computed over epoch-aligned tumbling windows.

Every metric is derived from a window's aggregates, or *totals*. Partial totals are mergeable, so
batch backfills and incremental streaming updates share the same definitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.functions.numbers import drop_ratio
from tallyflow.functions.times import MINUTE, add_seconds, floor_time
from tallyflow.jobs.traffic.readings import is_congested
from tallyflow.operators.ranking import top_n_per_group
from tallyflow.sinks.keyed_table import KeyedTable

SPEED_DROP_THRESHOLD = 0.5
BUSIEST_SENSOR_COUNT = 3

WINDOW_KEY = ("sensor_id", "window_start")
WINDOW_TOTALS_SCHEMA = {
    "sensor_id": "string",
    "window_start": "timestamp",
    "readings": "bigint",
    "vehicles": "bigint",
    "speed_sum": "double",
    "min_speed": "float",
    "max_speed": "float",
}
METRIC_HISTORY_SCHEMA = {
    "metric": "string",
    "sensor_id": "string",
    "window_start": "timestamp",
    "window_end": "timestamp",
    "metric_value": "double",
}


@dataclass(frozen=True)
class Metric:
    """A gauge definition: name, window width in seconds and value expression over window totals."""

    name: str
    width: int
    value: Callable[[], Column]
    congested_only: bool = False

    def window_end(self) -> Column:
        """Return the exclusive end of the window that begins at ``window_start``."""
        return add_seconds("window_start", self.width).alias("window_end")


def _vehicle_count() -> Column:
    return F.col("vehicles")


def _mean_speed() -> Column:
    return F.expr("speed_sum / readings")


def _speed_drop_ratio() -> Column:
    return drop_ratio(F.col("max_speed"), F.col("min_speed"))


def _sudden_drop_ratio() -> Column:
    ratio = _speed_drop_ratio()
    return F.when(ratio >= SPEED_DROP_THRESHOLD, ratio).otherwise(0.0)


# Published gauges and their window widths.
VOLUME = Metric("total_vehicle_count", 5 * MINUTE, _vehicle_count)
SPEED = Metric("avg_speed", 10 * MINUTE, _mean_speed)
CONGESTION = Metric(
    "congestion_hotspot", 5 * MINUTE, _vehicle_count, congested_only=True
)
SPEED_DROP = Metric("sudden_speed_drop", 2 * MINUTE, _sudden_drop_ratio)
BUSIEST = Metric("busiest_sensor", 30 * MINUTE, _vehicle_count)
METRICS = (VOLUME, SPEED, CONGESTION, SPEED_DROP, BUSIEST)


def case_by_metric(
    value_fn: Callable[[Metric], object], metrics: Iterable[Metric] = METRICS
) -> Column:
    """Build a CASE expression that maps ``metric`` to the column or literal from ``value_fn``."""
    return F.coalesce(
        *[F.when(F.col("metric") == m.name, value_fn(m)) for m in metrics]
    )


def _to_partial_totals(readings: DataFrame) -> DataFrame:
    return readings.selectExpr(
        "*",
        "1 AS readings",
        "vehicle_count AS vehicles",
        "average_speed AS speed_sum",
        "average_speed AS min_speed",
        "average_speed AS max_speed",
    )


def _window_start(metric: Metric) -> Column:
    """Return the start of a reading's window, or null if the metric excludes the reading."""
    start = floor_time("event_time", metric.width)
    return (F.when(is_congested(), start) if metric.congested_only else start).alias(
        "window_start"
    )


def merge_totals(totals: DataFrame, keys: Sequence[str] = WINDOW_KEY) -> DataFrame:
    """Combine partial totals into one row per key."""
    return totals.groupBy(*keys).agg(
        F.expr("sum(readings) AS readings"),
        F.expr("sum(vehicles) AS vehicles"),
        F.expr("sum(speed_sum) AS speed_sum"),
        F.expr("min(min_speed) AS min_speed"),
        F.expr("max(max_speed) AS max_speed"),
    )


def aggregate_window_totals(readings: DataFrame, metric: Metric) -> DataFrame:
    """Aggregate readings into totals per sensor and window for the given metric."""
    windowed = _to_partial_totals(readings).select("*", _window_start(metric))
    return merge_totals(windowed.filter("window_start IS NOT NULL"))


def _explode_by_metric(readings: DataFrame) -> DataFrame:
    """Explode each reading into one row of partial totals per ``metric`` it contributes to."""
    windows = [
        F.struct(F.lit(m.name).alias("metric"), _window_start(m)) for m in METRICS
    ]
    exploded = _to_partial_totals(readings).select("*", F.inline(F.array(*windows)))
    return exploded.filter("window_start IS NOT NULL")


def _half_hour_start() -> Column:
    return floor_time("event_time", BUSIEST.width)


def aggregate_all_metric_totals(readings: DataFrame) -> DataFrame:
    """Aggregate the totals of all five metrics with one shuffle instead of five.

    Every window falls within a half-hour bucket, which holds at most 1,800 readings per sensor.
    Readings are therefore repartitioned by sensor and bucket before being exploded by metric.
    """
    repartitioned = readings.withColumn("half_hour", _half_hour_start()).repartition(
        "sensor_id", "half_hour"
    )
    return merge_totals(
        _explode_by_metric(repartitioned), ["metric", *WINDOW_KEY, "half_hour"]
    ).drop("half_hour")


def aggregate_recent_metric_totals(readings: DataFrame) -> DataFrame:
    """Return partial totals covering each gauge's latest window, for ``get_latest_metric_totals``.

    That window falls in the sensor's latest half hour with congested readings, or its latest with
    uncongested readings. Each task drops earlier half hours, so a backlog is never shuffled.
    """
    recency_window = Window.partitionBy("sensor_id", is_congested()).orderBy(
        _half_hour_start().desc()
    )
    return _explode_by_metric(
        readings.withColumn("age", F.rank().over(recency_window)).filter("age = 1")
    )


def get_latest_metric_totals(totals: DataFrame) -> DataFrame:
    """Merge the partial totals of the latest window per metric and sensor."""
    recency_window = Window.partitionBy("metric", "sensor_id").orderBy(
        F.desc("window_start")
    )
    latest_totals = totals.withColumn("age", F.rank().over(recency_window)).filter(
        "age = 1"
    )
    return merge_totals(latest_totals, ["metric", *WINDOW_KEY])


def compute_metric_values(totals: DataFrame) -> DataFrame:
    """Compute each row's metric value from its totals, based on its ``metric`` column."""
    return totals.select(
        "metric",
        *WINDOW_KEY,
        add_seconds("window_start", case_by_metric(lambda metric: metric.width)).alias(
            "window_end"
        ),
        case_by_metric(lambda metric: metric.value().cast("double")).alias(
            "metric_value"
        ),
    )


def compute_gauge_values(latest_totals: DataFrame) -> DataFrame:
    """Compute gauge values from the output of ``get_latest_metric_totals``."""
    metric_values = compute_metric_values(latest_totals)
    return metric_values.selectExpr(
        "metric", "sensor_id", "window_end", "metric_value AS gauge_value"
    )


def compute_volume_windows(totals: DataFrame) -> DataFrame:
    """Compute the vehicle count per window from ``VOLUME`` totals."""
    total_count = VOLUME.value().alias("total_count")
    return totals.select(*WINDOW_KEY, VOLUME.window_end(), total_count, "readings")


def compute_speed_windows(totals: DataFrame) -> DataFrame:
    """Compute the mean speed per window from ``SPEED`` totals, not weighted by vehicle count."""
    avg_speed = SPEED.value().alias("avg_speed")
    return totals.select(*WINDOW_KEY, SPEED.window_end(), avg_speed, "readings")


def compute_congestion_windows(totals: DataFrame) -> DataFrame:
    """Compute vehicle and reading counts at level HIGH per window from ``CONGESTION`` totals."""
    return totals.select(
        *WINDOW_KEY,
        CONGESTION.window_end(),
        CONGESTION.value().alias("high_vehicles"),
        F.col("readings").alias("high_readings"),
    )


def detect_speed_drops(totals: DataFrame) -> DataFrame:
    """Return the ``SPEED_DROP`` windows whose minimum speed is at most half their maximum."""
    return totals.select(
        *WINDOW_KEY,
        SPEED_DROP.window_end(),
        "max_speed",
        "min_speed",
        _speed_drop_ratio().alias("drop_ratio"),
    ).filter(F.col("drop_ratio") >= SPEED_DROP_THRESHOLD)


def rank_busiest_sensors(totals: DataFrame) -> DataFrame:
    """Return the top sensors by vehicle count in each ``BUSIEST`` window."""
    order_by = [F.desc("vehicles"), "sensor_id"]
    return top_n_per_group(
        totals, ["window_start"], order_by, BUSIEST_SENSOR_COUNT, "sensor_rank"
    ).select(
        "window_start",
        "sensor_rank",
        BUSIEST.window_end(),
        "sensor_id",
        BUSIEST.value().alias("total_count"),
    )


def history_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table that stores one value per metric, sensor and window."""
    return KeyedTable(
        spark,
        f"{output}/metric_history",
        METRIC_HISTORY_SCHEMA,
        ["metric", *WINDOW_KEY],
    )


def backfill_metrics(readings: DataFrame, output: str) -> KeyedTable:
    """Recompute and upsert the windows that contain the readings, leaving others unchanged."""
    table = history_table(readings.sparkSession, output)
    table.upsert(compute_metric_values(aggregate_all_metric_totals(readings)))
    return table
