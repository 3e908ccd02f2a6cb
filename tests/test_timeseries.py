"""Compare trailing windows and resampling with brute-force results, including across time blocks."""

import math
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyflow.functions.times import HOUR
from tallyflow.operators import timeseries
from tallyflow.operators.timeseries import (
    BLOCK_SECONDS,
    TrailingAggregate,
    TrailingTotal,
)
from tests.builders import timestamp_at, make_df
from tests.compare import assert_rows_equal

STEP_SECONDS = 900
SPAN_SECONDS = 6 * BLOCK_SECONDS
LOOKBACK_WINDOWS = [STEP_SECONDS, 4 * STEP_SECONDS, BLOCK_SECONDS + 2 * HOUR]


def _generate_series(rng: Random, size: int) -> list[tuple[int, int]]:
    seconds = sorted(rng.sample(range(0, SPAN_SECONDS, STEP_SECONDS // 3), size))
    return [(second, rng.randint(-9, 99)) for second in seconds]


SERIES = {
    "busy": _generate_series(Random(1), 150),
    "quiet": _generate_series(Random(2), 4),
    None: [(HOUR, 7)],
}


@pytest.fixture
def samples(spark):
    rows = [
        (key, timestamp_at(second), value)
        for key, series in SERIES.items()
        for second, value in series
    ]
    return make_df(
        spark, {"key": "string", "time": "timestamp", "value": "bigint"}, rows
    )


def expected_range_samples(lookback_seconds: int):
    """Yield (key, step timestamp, samples) for each non-empty lookback window."""
    for key, series in SERIES.items():
        for step in range(0, SPAN_SECONDS + lookback_seconds, STEP_SECONDS):
            if window_samples := [
                sample
                for sample in series
                if step - lookback_seconds < sample[0] <= step
            ]:
                yield key, timestamp_at(step), window_samples


@pytest.mark.parametrize("include_current", [True, False])
@pytest.mark.parametrize("reach", LOOKBACK_WINDOWS)
def test_trailing_aggregates_match_brute_force(samples, reach, include_current):
    aggregates = {
        "peak": TrailingAggregate(F.max("value"), reach),
        "total": TrailingTotal(F.sum("value"), reach),
    }
    expected = []
    for key, series in SERIES.items():
        for row_time, row_value in series:
            window_values = [
                value
                for sample_time, value in series
                if row_time - reach < sample_time < row_time + include_current
            ]
            expected.append(
                (
                    key,
                    timestamp_at(row_time),
                    row_value,
                    max(window_values, default=None),
                    sum(window_values),
                )
            )
    actual_df = timeseries.with_trailing_aggregates(
        samples, ["key"], "time", aggregates, include_current
    )
    assert_rows_equal(actual_df, expected)


@pytest.mark.parametrize("reach", LOOKBACK_WINDOWS)
def test_sum_over_time_uses_left_open_windows(samples, reach):
    assert_rows_equal(
        timeseries.sum_over_time(
            samples, ["key"], "time", "value", reach, STEP_SECONDS
        ),
        [
            (*key_and_step, sum(dict(window_samples).values()), len(window_samples))
            for *key_and_step, window_samples in expected_range_samples(reach)
        ],
    )


def test_sum_over_time_keeps_precision_after_large_value_leaves_window(spark):
    rows = [(timestamp_at(0), 1e30), (timestamp_at(15), 0.25), (timestamp_at(30), 0.5)]
    samples_df = make_df(spark, {"time": "timestamp", "value": "double"}, rows)
    sums_df = timeseries.sum_over_time(
        samples_df, [], "time", "value", reach=30, step=15
    )
    assert_rows_equal(
        sums_df.filter("total < 1"),
        [(timestamp_at(30), 0.75, 2), (timestamp_at(45), 0.5, 1)],
    )


@pytest.mark.parametrize("reach", LOOKBACK_WINDOWS)
def test_sample_and_hold_returns_latest_sample_in_window(samples, reach):
    assert_rows_equal(
        timeseries.sample_and_hold(samples, ["key"], "time", reach, STEP_SECONDS),
        [
            (*key_and_step, timestamp_at(window_samples[-1][0]), window_samples[-1][1])
            for *key_and_step, window_samples in expected_range_samples(reach)
        ],
    )


def test_running_max_forward_fills_empty_blocks(samples):
    last_step_by_key = {
        key: timestamp_at(math.ceil(series[-1][0] / STEP_SECONDS) * STEP_SECONDS)
        for key, series in SERIES.items()
    }
    expected = [
        (key, step, max(dict(cumulative_samples).values()))
        for key, step, cumulative_samples in expected_range_samples(2 * SPAN_SECONDS)
        if step <= last_step_by_key[key]
    ]
    assert_rows_equal(
        timeseries.running_max(samples, ["key"], "time", "value", STEP_SECONDS),
        expected,
    )


@pytest.mark.parametrize("reach", [0, STEP_SECONDS + 1])
def test_lookback_must_be_positive_multiple_of_step(samples, reach):
    with pytest.raises(ValueError, match="multiple"):
        timeseries.sample_and_hold(samples, ["key"], "time", reach, STEP_SECONDS)
