"""Traffic analytics beyond tumbling windows: rolling metrics, speed drops, episodes and rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.numbers import drop_ratio, floor_div
from tallyflow.functions.times import DAY, HOUR, floor_time, utc_date
from tallyflow.jobs.traffic.metrics import (
    BUSIEST,
    CONGESTION,
    SPEED,
    SPEED_DROP,
    SPEED_DROP_THRESHOLD,
    aggregate_window_totals,
)
from tallyflow.jobs.traffic.readings import (
    READING_KEY_COLUMNS,
    is_congested,
    level_name,
)
from tallyflow.operators.ordered import find_consecutive_runs
from tallyflow.operators.timeseries import (
    TrailingAggregate,
    TrailingTotal,
    with_trailing_aggregates,
)

SPEED_PERCENTILES = {"p15": 0.15, "p50": 0.5, "p85": 0.85}
PERCENTILE_RELATIVE_ERROR = 0.001


def trailing_metrics(readings: DataFrame) -> DataFrame:
    """Compute the sensor's trailing 30-minute totals and 10-minute mean speed at each reading."""
    aggregates = {
        "vehicles_30m": TrailingTotal(F.sum("vehicle_count"), BUSIEST.width),
        "readings_30m": TrailingTotal(F.count("*"), BUSIEST.width),
        "speed_10m": TrailingAggregate(F.avg("average_speed"), SPEED.width),
    }
    trailing_df = with_trailing_aggregates(
        readings, ["sensor_id"], "event_time", aggregates
    )
    return trailing_df.select(*READING_KEY_COLUMNS, *aggregates)


def ordered_speed_drops(readings: DataFrame) -> DataFrame:
    """Return readings whose speed is at most half the sensor's peak in the preceding two minutes.

    Unlike tumbling windows, this detects drops that span a window boundary and does not mistake a
    speed increase for a drop.
    """
    aggregates = {
        "earlier_peak": TrailingAggregate(F.max("average_speed"), SPEED_DROP.width)
    }
    ratio = drop_ratio(F.col("earlier_peak"), F.col("average_speed"))
    return (
        with_trailing_aggregates(
            readings, ["sensor_id"], "event_time", aggregates, include_current=False
        )
        .select(
            *READING_KEY_COLUMNS,
            "average_speed",
            "earlier_peak",
            ratio.alias("drop_ratio"),
        )
        .filter(F.col("drop_ratio") >= SPEED_DROP_THRESHOLD)
    )


def congestion_episodes(readings: DataFrame) -> DataFrame:
    """Merge each sensor's consecutive congested five-minute windows into episodes."""
    window_seconds = CONGESTION.width
    windows = aggregate_window_totals(readings, CONGESTION).withColumn(
        "window_no", floor_div(F.unix_seconds("window_start"), window_seconds)
    )
    episodes = find_consecutive_runs(
        windows,
        ["sensor_id"],
        "window_no",
        ["readings", "vehicles"],
        block=7 * DAY // window_seconds,
    )
    return episodes.selectExpr(
        "sensor_id",
        f"timestamp_seconds(first * {window_seconds}) AS episode_start",
        f"timestamp_seconds((last + 1) * {window_seconds}) AS episode_end",
        "last - first + 1 AS window_count",
        "readings AS high_readings",
        "vehicles AS high_vehicles",
    )


def daily_summary(readings: DataFrame) -> DataFrame:
    """Aggregate readings per sensor and UTC day.

    Reports vehicle totals, mean and volume-weighted speed, congestion share and the peak half hour.
    """
    half_hour_totals = readings.groupBy(
        "sensor_id", floor_time("event_time", BUSIEST.width).alias("start")
    ).agg(
        F.expr("count(*) AS size"),
        F.expr("sum(vehicle_count) AS passed"),
        F.expr("sum(average_speed) AS speed_sum"),
        F.expr("sum(double(average_speed) * vehicle_count) AS weighted_sum"),
        F.count_if(is_congested()).alias("congested"),
    )
    return half_hour_totals.groupBy(
        "sensor_id", utc_date("start").alias("event_day")
    ).agg(
        F.expr("sum(size) AS readings"),
        F.expr("sum(passed) AS vehicles"),
        F.expr("sum(speed_sum) / sum(size) AS mean_speed"),
        F.expr("try_divide(sum(weighted_sum), sum(passed)) AS weighted_speed"),
        F.expr("sum(congested) / sum(size) AS high_share"),
        F.expr("min_by(start, struct(-passed, start)) AS peak_start"),
        F.expr("max(passed) AS peak_vehicles"),
    )


def speed_percentiles(readings: DataFrame) -> DataFrame:
    """Compute approximate p15, p50 and p85 speeds per UTC hour of day and congestion level."""
    hour = F.pmod(floor_div(F.unix_seconds("event_time"), HOUR), F.lit(24)).cast("int")
    percentiles = F.percentile_approx(
        F.col("average_speed").cast("double"),
        [*SPEED_PERCENTILES.values()],
        int(1 / PERCENTILE_RELATIVE_ERROR),
    )
    return (
        readings.groupBy(hour.alias("hour_of_day"), "level_no")
        .agg(F.count("*").alias("readings"), percentiles.alias("speeds"))
        .select(
            "hour_of_day",
            F.coalesce(level_name(F.col("level_no")), F.lit("OTHER")).alias(
                "congestion_level"
            ),
            "readings",
            *[
                F.col("speeds")[index].alias(name)
                for index, name in enumerate(SPEED_PERCENTILES)
            ],
        )
    )
