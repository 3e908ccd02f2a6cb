"""Regression tests for the physical plan properties that let the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F

from tallyflow.jobs.cricket.rivalry import filter_deliveries_by_teams
from tallyflow.jobs.forum import posts, vocabulary
from tallyflow.jobs.monitoring import panels
from tallyflow.jobs.traffic import metrics, patterns
from tallyflow.jobs.traffic.readings import clean_readings
from tallyflow.operators import terms
from tallyflow.operators.ranking import top_n_per_group
from tallyflow.sources.tables import WordLists, read_table
from tests.builders import timestamp_at

SHUFFLE_PLAN_NODE = "Exchange hashpartitioning"


@pytest.fixture
def table(spark, tables):
    return lambda name: read_table(spark, tables("sf0.001"), name)


@pytest.fixture
def plan_of(capsys, configure):
    """Return a helper that captures a DataFrame's physical plan as text, final operator first."""
    configure("spark.sql.maxMetadataStringLength", 1_000)

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def get_pre_shuffle_plan(plan: str) -> str:
    _, pre_shuffle_plan = plan.split(SHUFFLE_PLAN_NODE)
    return pre_shuffle_plan


def test_messages_are_parsed_once_and_partially_deduplicated_before_shuffle(
    table, plan_of
):
    plan = plan_of(clean_readings(table("traffic_messages")))
    assert plan.count("from_json") == 1
    assert "partial_min_by" in get_pre_shuffle_plan(plan)
    assert (
        "ReadSchema: struct<message_id:bigint,received_at:timestamp,payload:string>"
        in plan
    )


def test_aggregating_all_metrics_adds_one_shuffle_and_no_sort(table, plan_of):
    plan = plan_of(
        metrics.aggregate_all_metric_totals(clean_readings(table("traffic_messages")))
    )
    assert plan.count(SHUFFLE_PLAN_NODE) == 2
    assert "Sort" not in plan


def test_sensor_windows_are_partitioned_by_time_block(table, plan_of):
    trailing_df = patterns.trailing_metrics(clean_readings(table("traffic_messages")))
    for df in (trailing_df, panels.build_volume_panel(table("metric_samples"))):
        window_specs = re.findall(r"windowspecdefinition\((.*?) ASC", plan_of(df))
        assert window_specs and all("_block" in spec for spec in window_specs)


def test_dashboard_refresh_scans_once_with_time_filter_pushdown(
    table, plan_of, monkeypatch
):
    monkeypatch.setattr(panels, "write_table", lambda df, path: df)
    plan = plan_of(
        panels.refresh_dashboard(table("metric_samples"), "unused", now=timestamp_at(0))
    )
    assert plan.count("FileScan") == 1
    assert re.search(r"PushedFilters: .*GreaterThan\(scraped_at", plan)


def test_top_n_limit_is_applied_before_shuffle(table, plan_of):
    top_df = top_n_per_group(
        table("forum_posts"), ["community"], [F.desc("score")], 100, "rank"
    )
    assert "WindowGroupLimit" in get_pre_shuffle_plan(plan_of(top_df))
    assert "TakeOrderedAndProject" in plan_of(posts.preview(table("forum_posts")))


def test_deliveries_are_filtered_by_broadcast_semi_join_without_shuffle(table, plan_of):
    plan = plan_of(
        filter_deliveries_by_teams(
            table("cricket_matches"), table("cricket_deliveries")
        )
    )
    deliveries_plan, matches_plan = plan.split("BroadcastExchange")
    assert "LeftSemi" in deliveries_plan and SHUFFLE_PLAN_NODE not in deliveries_plan
    assert "EqualTo(team1,Pakistan)" in matches_plan


def test_term_counts_are_partially_aggregated_in_jvm_before_single_shuffle(
    table, plan_of
):
    tokenized_df = vocabulary.with_tokens(table("forum_posts"), "selftext", WordLists())
    plan = plan_of(terms.count_terms_and_texts(tokenized_df, ["the"]))
    assert plan.count("regexp_extract_all") == 1
    assert "partial_count" in get_pre_shuffle_plan(plan)
    assert "Python" not in plan
    assert "ReadSchema: struct<selftext:string>" in plan
