"""Tests for dashboard refreshes and tracking the latest sample per time series."""

from datetime import timedelta

from tallyflow.jobs.monitoring import panels, samples
from tallyflow.schemas import METRIC_SAMPLES
from tallyflow.sources.tables import read_table, stream_parquet
from tallyflow.streaming.runner import StreamRun, await_queries
from tests.builders import timestamp_at, read_exported_csv, make_df
from tests.compare import assert_rows_equal, collect_rows


def make_gauge_samples_df(spark, *rows):
    """Build samples of the 30-minute busiest_sensor gauge from (offset in seconds, sensor, value) tuples."""
    sample_rows = [
        (timestamp_at(offset_seconds), "streamer", "1", "busiest_sensor", *rest)
        for offset_seconds, *rest in rows
    ]
    return make_df(spark, METRIC_SAMPLES, sample_rows)


def test_point_in_time_refresh_matches_full_history(spark, tables, tmp_path):
    samples_df = read_table(spark, tables("odd"), "metric_samples")
    history_by_panel = {
        "volume": panels.build_volume_panel(samples_df).withColumnRenamed(
            "vehicle_sum", "value"
        ),
        "speed": panels.build_speed_panel(samples_df).withColumnRenamed(
            "mean_speed", "value"
        ),
        "congestion": panels.build_congestion_panel(samples_df).withColumnRenamed(
            "congestion_sum", "value"
        ),
        "busiest": panels.build_busiest_panel(samples_df).withColumnRenamed(
            "vehicle_sum", "value"
        ),
    }
    last_step = timestamp_at(3_750)
    expected = [
        (name, *row)
        for name, panel_df in history_by_panel.items()
        for row in collect_rows(panel_df.select("step_time", "sensor_id", "value"))
        if last_step - timedelta(minutes=5) <= row[0] <= last_step
    ]
    assert {name for name, *_ in expected} == history_by_panel.keys()

    panels.refresh_dashboard(samples_df, str(tmp_path))
    panels.refresh_dashboard(
        samples_df, str(tmp_path), now=last_step + timedelta(seconds=14)
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "dashboard")).drop("band"), expected
    )


def test_leaderboard_is_exported_in_rank_order_with_headers(spark, tmp_path):
    samples_df = make_gauge_samples_df(
        spark, (0, "A", 99), (1, "B", 40), (1800, "B", 40), (9, "D", 1), (9, "C", 1)
    )
    leaderboard_df = panels.export_leaderboard(samples_df, str(tmp_path))
    assert_rows_equal(
        leaderboard_df.drop("vehicle_count"),
        zip((1, 2, 3), "BCD", ("red", "green", "green")),
    )
    assert read_exported_csv(tmp_path / "leaderboard") == (
        ["Sensor Name", "Vehicle Count"],
        [("B", "80.0"), ("C", "1.0"), ("D", "1.0")],
    )


def test_late_sample_does_not_overwrite_newer_sample_after_restart(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    run_config = StreamRun(str(tmp_path / "progress"), str(tmp_path))
    first_batch = [(30, "A", 1), (30, None, 2)]
    second_batch = [(15, "A", 3), (45, "A", float("nan")), (45, None, 4)]
    for batch in (first_batch, second_batch):
        make_gauge_samples_df(spark, *batch).write.mode("append").parquet(input_dir)
        await_queries(
            samples.start_latest_samples_stream(
                stream_parquet(spark, input_dir, METRIC_SAMPLES), run_config
            )
        )
    latest_df = samples.latest_samples_table(spark, run_config.output).read()
    assert_rows_equal(
        latest_df.select("sensor_id", "sample_value"), [("A", 1.0), (None, 4.0)]
    )
