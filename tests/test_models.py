"""Tests that models score the expected rows, avoid data leakage and beat baselines on held-out data."""

import math
from collections import defaultdict
from datetime import date, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyflow.jobs.activity import queries as activity
from tallyflow.jobs.activity.events import is_action, parse_valid_logs
from tallyflow.jobs.activity.recommendations import recommend
from tallyflow.jobs.forum import queries as forum
from tallyflow.jobs.forum.topics import assign_topics
from tallyflow.jobs.forum.vocabulary import with_tokens
from tallyflow.jobs.traffic import models, sql
from tallyflow.jobs.traffic import queries as traffic
from tallyflow.jobs.traffic.readings import CONGESTION_LEVELS, clean_readings
from tallyflow.schemas import ACTIVITY_LOGS
from tallyflow.sources.tables import read_table, read_word_lists
from tests import plain_python
from tests.builders import make_df, read_stored_rows
from tests.compare import assert_rows_equal, connect_duckdb, collect_rows

PREDICTION_COLUMNS = ["sensor_id", "event_time", "predicted_level"]


@pytest.fixture
def readings(spark, tables):
    return clean_readings(read_table(spark, tables("sf0.1"), "traffic_messages"))


def run_duckdb_query(data_dir: str, query: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(query).fetchall()


def test_classifier_scores_every_reading_using_only_count_and_speed(spark, data_dir):
    scored = collect_rows(traffic.congestion_level_model(spark, data_dir))
    predictions = {row[:2]: row[-1] for row in scored}
    expected, prediction_by_features = [], {}
    for sensor, event_time, _, _, count, speed, level in run_duckdb_query(
        data_dir, sql.CLEAN_READINGS
    ):
        expected.append(
            (
                sensor,
                event_time,
                level if level in CONGESTION_LEVELS else None,
                event_time.minute >= 48,
            )
        )
        predicted = predictions[sensor, event_time]
        assert (
            prediction_by_features.setdefault((count, speed), predicted)
            == predicted
            in CONGESTION_LEVELS
        )
    assert_rows_equal([row[:-1] for row in scored], expected)


def test_saved_classifier_beats_majority_class_baseline(readings, tmp_path):
    _, evaluation = models.train_congestion_classifier(
        readings, str(tmp_path / "model")
    )

    scored_df = models.predict_levels(
        readings.filter("level_no IS NOT NULL"), str(tmp_path / "model")
    )
    rows = collect_rows(
        scored_df.select("event_time", "congestion_level", "predicted_level")
    )
    is_correct = [
        label == predicted
        for event_time, label, predicted in rows
        if event_time.minute >= 48
    ]
    assert (evaluation.cases, evaluation.model) == (
        len(is_correct),
        pytest.approx(np.mean(is_correct)),
    )
    assert evaluation.model >= evaluation.baseline + 0.2


def test_forecast_covers_latest_20_percent_of_windows(spark, data_dir):
    totals = {row[:2]: row[3] for row in run_duckdb_query(data_dir, sql.VOLUME_WINDOWS)}
    window_starts = sorted({start for _, start in totals}, reverse=True)
    held_out_starts = window_starts[: math.ceil(len(window_starts) / 5)]
    expected = [
        (sensor, start, total, totals[previous_key])
        for (sensor, start), total in totals.items()
        if start in held_out_starts
        and (previous_key := (sensor, start - timedelta(minutes=5))) in totals
    ]
    forecasts = collect_rows(traffic.traffic_volume_forecast(spark, data_dir))
    assert_rows_equal([row[:-1] for row in forecasts], expected)
    assert all(0 <= row[-1] < math.inf for row in forecasts)


def test_forecast_beats_previous_window_baseline(readings):
    forecasts_df, evaluation = models.forecast_volume(readings)
    actual, previous, forecast = np.array(
        [row[2:] for row in collect_rows(forecasts_df)]
    ).T
    rmse_values = [
        np.sqrt(np.mean((predicted - actual) ** 2))
        for predicted in (forecast, previous)
    ]
    assert [evaluation.model, evaluation.baseline] == pytest.approx(rmse_values)
    assert evaluation.cases >= 1_000 and evaluation.model < evaluation.baseline


def test_sensors_are_assigned_to_nearest_centroid(spark, data_dir):
    features_sql = f"""
        SELECT sensor_id, avg(vehicle_count), avg(average_speed::DOUBLE),
            count(*) FILTER (congestion_level = 'HIGH') / count(*)
        FROM ({sql.CLEAN_READINGS}) GROUP BY sensor_id"""
    actual = collect_rows(traffic.sensor_behaviour_clusters(spark, data_dir))
    assert_rows_equal(
        [row[:-1] for row in actual], run_duckdb_query(data_dir, features_sql)
    )
    if not actual:
        return

    points, clusters = np.array([row[1:-1] for row in actual]), np.array(
        [row[-1] for row in actual]
    )
    points /= np.where(points.std(axis=0) > 0, points.std(axis=0), 1)
    cluster_ids = range(min(models.NUM_ROAD_CLUSTERS, len(np.unique(points, axis=0))))
    assert set(clusters) == set(cluster_ids)
    distances = [
        np.linalg.norm(points - points[clusters == n].mean(axis=0), axis=1)
        for n in cluster_ids
    ]
    assert np.mean(np.argmin(distances, axis=0) == clusters) >= 0.99


def test_recommends_up_to_five_known_unplayed_items_per_user(spark, data_dir):
    plays = [
        (event_time.date(), row["user_id"], row["content_id"])
        for row in read_stored_rows(data_dir, "activity_logs")
        if row["user_action"] == "play"
        and None not in (row["user_id"], row["content_id"])
        if (event_time := plain_python.parse_timestamp(row["event_ts"]))
    ]
    held_out_days = sorted({day for day, *_ in plays})[-3:]
    played_by_user = defaultdict(set)
    for day, user, item in plays:
        if day not in held_out_days:
            played_by_user[user].add(item)
    known_items = set().union(*played_by_user.values())

    recommendations = defaultdict(list)
    for user, rank, item in sorted(
        collect_rows(activity.content_recommendations(spark, data_dir))
    ):
        recommendations[user].append(item)
        assert rank == len(recommendations[user])
    assert recommendations.keys() <= played_by_user.keys()
    for user, played_items in played_by_user.items():
        assert (
            len(recommendations[user])
            == len(set(recommendations[user]) & known_items - played_items)
            == min(5, len(known_items - played_items))
        )


def test_recommendations_beat_popularity_baseline_on_synthetic_preferences(spark):
    rng, rows = Random(2), []
    for user in range(1_200):
        preferred_items = range(user % 6 * 30, user % 6 * 30 + 30)
        items = rng.choices(preferred_items, [1 / rank for rank in range(1, 31)], k=9)
        for day, item in enumerate(items, start=1):
            event_ts = f"2024-03-0{day} 12:00:00"
            rows.append(
                (user, item, "play", event_ts, None, None, None, date(2024, 3, 10))
            )
    recommendations_df, evaluation = recommend(make_df(spark, ACTIVITY_LOGS, rows))

    train_pairs = {row[:2] for row in rows if row[3] < "2024-03-07"}
    test_pairs = {row[:2] for row in rows} - train_pairs
    hit_pairs = test_pairs.intersection(
        collect_rows(recommendations_df.select("user_id", "content_id"))
    )
    num_test_users, num_hit_users = (
        len({user for user, _ in pairs}) for pairs in (test_pairs, hit_pairs)
    )
    assert (evaluation.cases, evaluation.model) == (
        num_test_users,
        pytest.approx(num_hit_users / num_test_users),
    )
    assert evaluation.model > 2 * evaluation.baseline


def test_recommendations_beat_popularity_baseline_on_stored_logs(spark, tables):
    _, evaluation = recommend(read_table(spark, tables("sf0.1"), "activity_logs"))
    assert evaluation.cases >= 1_000 and evaluation.model > evaluation.baseline


def test_held_out_labels_do_not_leak_into_classifier(spark, tables, tmp_path):
    readings = clean_readings(read_table(spark, tables("sf0.001"), "traffic_messages"))
    is_held_out = F.unix_seconds("event_time") % 3600 >= 48 * 60
    perturbed_df = readings.withColumn(
        "level_no", F.when(is_held_out, 0).otherwise(F.col("level_no"))
    )
    original_predictions, perturbed_predictions = (
        collect_rows(
            models.train_congestion_classifier(df, str(tmp_path / name))[0].select(
                PREDICTION_COLUMNS
            )
        )
        for name, df in (("one", readings), ("other", perturbed_df))
    )
    assert not readings.filter(is_held_out & (F.col("level_no") > 0)).isEmpty()
    assert_rows_equal(original_predictions, perturbed_predictions)


def test_held_out_counts_do_not_leak_into_first_window_forecasts(spark, tables):
    readings = clean_readings(read_table(spark, tables("sf0.01"), "traffic_messages"))
    forecasts_df, _ = models.forecast_volume(readings)
    (start_seconds,) = forecasts_df.agg(F.unix_seconds(F.min("window_start"))).first()
    holdout_start = F.timestamp_seconds(F.lit(start_seconds))
    perturbed_count = F.col("vehicle_count") + F.when(
        F.col("event_time") >= holdout_start, 500
    ).otherwise(0)
    perturbed_forecasts_df, _ = models.forecast_volume(
        readings.withColumn("vehicle_count", perturbed_count)
    )
    is_first_window = F.col("window_start") == holdout_start
    original_forecasts, perturbed_forecasts = (
        dict(
            collect_rows(
                df.filter(is_first_window).select("sensor_id", "forecast_count")
            )
        )
        for df in (forecasts_df, perturbed_forecasts_df)
    )
    assert original_forecasts and original_forecasts == pytest.approx(
        perturbed_forecasts
    )


def test_held_out_plays_do_not_leak_into_recommendations(spark, tables):
    logs_df = read_table(spark, tables("sf0.001"), "activity_logs")
    last_day = (
        parse_valid_logs(logs_df.filter(is_action("play")))
        .agg(F.max("event_ts"))
        .first()[0][:10]
    )
    perturbed_content_id = F.when(F.col("event_ts").startswith(last_day), -1).otherwise(
        F.col("content_id")
    )
    perturbed_df = logs_df.withColumn("content_id", perturbed_content_id)
    assert_rows_equal(recommend(perturbed_df)[0], collect_rows(recommend(logs_df)[0]))


def test_empty_cluster_is_reinitialized_at_outlier(spark):
    points_df = spark.createDataFrame(
        [([x],) for x in (0.0, 0.0, 1.0, 10.0, 20.0)], ["point"]
    )
    centroids = models.refine_centroids(points_df, [[5.0], [99.0], [-99.0]], count=4)
    assert sorted(centroids) == [[0.0], [1.0], [10.0], [20.0]]


def test_each_post_appears_once_and_has_topic_only_if_it_has_terms(spark, data_dir):
    word_lists = read_word_lists(spark, data_dir)
    posts_df = with_tokens(
        read_table(spark, data_dir, "forum_posts"), "selftext", word_lists
    )
    token_rows = collect_rows(posts_df.select("post_id", "tokens"))
    has_terms = {
        post_id: bool(set(tokens) - set(word_lists.stop_words))
        for post_id, tokens in token_rows
    }

    actual = collect_rows(forum.post_topics(spark, data_dir))
    assert_rows_equal(
        [(row[0], row[1] is not None) for row in actual], has_terms.items()
    )
    for _, topic, weight, top_terms in actual:
        assert (topic, weight, top_terms) == (None, None, None) or (
            0 < weight <= 1 and top_terms
        )


def test_topic_model_finds_rare_term_topic_in_large_vocabulary(spark):
    rng = Random(4)
    common_terms = [f"a{n}" for n in range(6_000)]
    rare_terms = [f"z{n}" for n in range(900)]
    documents = [(n, rng.sample(common_terms, 300)) for n in range(600)]
    documents += [(-n, rng.sample(rare_terms, 50)) for n in range(1, 101)]
    posts_df = spark.createDataFrame(documents, "post_id bigint, tokens array<string>")

    assignments_df, evaluation = assign_topics(posts_df, [], topics=2)
    distinct_assignments = {
        (post_id < 0, topic, top_terms[0])
        for post_id, topic, _, top_terms in collect_rows(assignments_df)
    }
    assert sorted((is_rare, prefix) for is_rare, _, prefix in distinct_assignments) == [
        (False, "a"),
        (True, "z"),
    ]
    assert evaluation.cases > 184_000 and evaluation.model < 0.95 * evaluation.baseline


def test_topics_separate_posts_that_share_only_stop_words(spark):
    rng = Random(3)
    vocabularies = [
        [f"{prefix}{number}" for number in range(12)] for prefix in ("bat", "price")
    ]
    documents = [
        (n, ["the", *rng.choices(vocabularies[n % 2], k=20)]) for n in range(200)
    ]
    posts_df = spark.createDataFrame(
        [*documents, (200, ["the"])], "post_id bigint, tokens array<string>"
    )

    *assigned_rows, stop_words_only_row = sorted(
        collect_rows(assign_topics(posts_df, ["the"], topics=2)[0])
    )
    assert stop_words_only_row == (200, None, None, None)
    for post_id, _, weight, top_terms in assigned_rows:
        assert weight > 0.9 and set(top_terms.split(", ")) <= set(
            vocabularies[post_id % 2]
        )
