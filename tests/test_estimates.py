"""Tests that approximate results stay within their stated error bounds."""

import math
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyflow.jobs.activity import queries as activity
from tallyflow.jobs.activity import usage
from tallyflow.jobs.forum import queries as forum
from tallyflow.jobs.forum import sql as forum_sql
from tallyflow.jobs.traffic import queries as traffic
from tallyflow.jobs.traffic import sql as traffic_sql
from tallyflow.jobs.traffic.readings import CONGESTION_LEVELS
from tallyflow.operators.sketches import frequent_items
from tests import plain_python
from tests.builders import read_stored_rows
from tests.compare import connect_duckdb, collect_rows


def assert_close_in_rank(estimates, probabilities, values):
    values = np.array(values)
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        assert (values < estimate).mean() <= probability + 0.01
        assert (values <= estimate).mean() >= probability - 0.01


def assert_profile_is_close(profile, values):
    assert profile.value_count == len(values)
    assert profile.distinct_estimate == pytest.approx(len(set(values)), rel=0.05, abs=2)
    if not values:
        assert profile[2:] == (0, *[None] * 6)
        return
    assert (profile.min_value, profile.max_value) == (min(values), max(values))
    assert profile.mean_value == pytest.approx(np.mean(values))
    assert_close_in_rank(
        (profile.q25, profile.q50, profile.q75), (0.25, 0.5, 0.75), values
    )


def assert_frequent_items(actual, exact_counts, min_support):
    total = sum(exact_counts.values())
    estimates = {item: estimate for item, estimate, _ in actual}
    assert all(row[-1] == total for row in actual)
    assert {
        item for item, count in exact_counts.items() if count >= min_support * total
    } <= estimates.keys()
    for item, estimate in estimates.items():
        assert (
            abs(estimate - exact_counts[item])
            <= min_support / 2 * total
            <= exact_counts[item]
        )


def test_speed_percentiles(spark, data_dir):
    speeds = defaultdict(list)
    with connect_duckdb(data_dir) as connection:
        for _, event_time, *_, speed, level in connection.sql(
            traffic_sql.CLEAN_READINGS
        ).fetchall():
            speeds[
                event_time.hour, level if level in CONGESTION_LEVELS else "OTHER"
            ].append(speed)

    actual = collect_rows(traffic.approx_speed_percentiles(spark, data_dir))
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(speeds[key])) for key in speeds
    )
    for hour, level, _, *estimates in actual:
        assert_close_in_rank(estimates, (0.15, 0.5, 0.85), speeds[hour, level])


def test_weekly_active_users(spark, data_dir):
    daily_users = defaultdict(set)
    for row in read_stored_rows(data_dir, "activity_logs"):
        event_time, region = (
            plain_python.parse_timestamp(row["event_ts"]),
            row["user_region"],
        )
        if event_time and row["user_id"] is not None:
            daily_users["N/A" if region is None else region, event_time.date()].add(
                row["user_id"]
            )

    actual = collect_rows(activity.approx_weekly_active_users(spark, data_dir))
    assert sorted(row[:2] for row in actual) == sorted(daily_users)
    for region, day, estimate in actual:
        weekly_users = set().union(
            *(daily_users[region, day - timedelta(days_ago)] for days_ago in range(7))
        )
        assert estimate == pytest.approx(len(weekly_users), rel=0.05, abs=2)


def test_weekly_active_users_when_cardinality_exceeds_sketch_size(spark):
    logs_df = spark.range(400_000).selectExpr(
        "id % 250000 AS user_id",
        "format_string('2024-03-0%d 12:00:00', 1 + id div 50000) AS event_ts",
        "'EU' AS user_region",
    )
    actual = collect_rows(
        usage.estimate_weekly_active_users(logs_df).orderBy("event_day")
    )
    expected = [min(50_000 * days, 250_000) for days in range(1, 9)]
    assert [estimate for *_, estimate in actual] == pytest.approx(expected, rel=0.05)


def test_frequent_terms(spark, data_dir):
    with connect_duckdb(data_dir) as connection:
        exact_counts = dict(
            connection.sql(forum_sql.TERM_COUNTS).select("term, occurrences").fetchall()
        )
    actual = collect_rows(forum.approx_frequent_terms(spark, data_dir))
    assert_frequent_items(actual, exact_counts, forum.MIN_TERM_FREQUENCY)


def test_frequent_items_with_long_tail_and_empty_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    df = spark.range(1, 200_001, numPartitions=3)
    df = df.selectExpr("IF(id % 2 = 0, -id, floor(200000 / id)) AS item")
    actual = collect_rows(frequent_items(df, F.col("item"), 0.01))
    assert_frequent_items(actual, dict(collect_rows(df.groupBy("item").count())), 0.01)
