"""Usage metrics by content, category, region and device."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyflow.functions.times import HOUR, floor_time
from tallyflow.jobs.activity.catalog import (
    build_content_versions,
    build_current_catalog,
)
from tallyflow.jobs.activity.events import (
    EVENT_SCHEMA,
    deduplicate_events,
    event_day,
    append_new_events,
    is_action,
    coalesce_unknown,
    parse_valid_logs,
)
from tallyflow.operators.ranking import top_n_per_group
from tallyflow.operators.relate import join_dimension
from tallyflow.operators.sketches import HLL_PRECISION_BITS, sketch_shard
from tallyflow.plans.staging import cached, materialize
from tallyflow.sinks.keyed_table import KeyedTable
from tallyflow.streaming.runner import StreamRun, start_upsert_stream

TOP_CONTENT_COUNT = 3
DAYS_PER_WEEK = 7

CATEGORY_HOUR_KEY = ("hour_start", "category")
CATEGORY_HOURS_SCHEMA = {
    "hour_start": "timestamp",
    "category": "string",
    "event_count": "bigint",
    "plays": "bigint",
}


def event_count_aggregates() -> list[Column]:
    """Return the ``event_count`` and ``plays`` aggregate expressions."""
    return [
        F.count("*").alias("event_count"),
        F.count_if(is_action("play")).alias("plays"),
    ]


def enrich_with_content(logs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Left join each log row to the content version that was valid on its ingest date."""
    is_current = F.expr(
        "valid_from <= ingest_date AND coalesce(ingest_date < valid_until, true)"
    )
    return join_dimension(
        logs, build_content_versions(snapshots), ["content_id"], condition=is_current
    ).select(
        *logs.columns,
        F.expr("valid_from IS NOT NULL AS content_known"),
        "title",
        coalesce_unknown("category"),
        "length_s",
        "artist",
    )


def find_orphan_content(logs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return usage statistics for content IDs that appear in the logs but not in any snapshot."""
    known_content_ids = snapshots.select("content_id").distinct()
    content_user_stats = (
        logs.filter("content_id IS NOT NULL")
        .groupBy("content_id", "user_id")
        .agg(F.count("*"), F.min("ingest_date"), F.max("ingest_date"))
        .toDF("content_id", "user_id", "rows", "first_day", "last_day")
    )
    return (
        content_user_stats.groupBy("content_id")
        .agg(
            F.sum("rows").alias("log_rows"),
            F.count("user_id").alias("users"),
            F.min("first_day").alias("first_ingest_date"),
            F.max("last_day").alias("last_ingest_date"),
        )
        .join(known_content_ids, "content_id", "left_anti")
    )


def aggregate_daily_usage(logs: DataFrame) -> DataFrame:
    """Count events, active users, plays and skips per event day, region and device."""
    event_count, plays = event_count_aggregates()
    return (
        deduplicate_events(logs)
        .groupBy(
            event_day(), coalesce_unknown("user_region"), coalesce_unknown("device")
        )
        .agg(
            event_count,
            F.count_distinct("user_id").alias("active_users"),
            plays,
            F.count_if(is_action("skip")).alias("skips"),
        )
    )


def rank_top_content(logs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Rank the most played content per day and category. Plays are aggregated before the join."""
    play_counts = (
        deduplicate_events(
            logs.filter(is_action("play") & F.col("content_id").isNotNull())
        )
        .groupBy("content_id", event_day())
        .agg(F.count("*").alias("plays"))
    )
    enriched = play_counts.join(
        build_current_catalog(snapshots), "content_id", "left"
    ).select(*play_counts.columns, "title", coalesce_unknown("category"))
    order_by = [F.desc("plays"), "content_id"]
    return top_n_per_group(
        enriched, ["event_day", "category"], order_by, TOP_CONTENT_COUNT, "content_rank"
    ).select("event_day", "category", "content_rank", "content_id", "title", "plays")


def estimate_weekly_active_users(logs: DataFrame) -> DataFrame:
    """Estimate distinct users per region over a trailing seven-day window.

    Daily HyperLogLog sketches are built once and unioned across each window.
    """
    daily_sketches = (
        parse_valid_logs(logs.filter("user_id IS NOT NULL"))
        .groupBy(coalesce_unknown("user_region"), event_day(), sketch_shard())
        .agg(F.hll_sketch_agg("user_id", HLL_PRECISION_BITS).alias("users"))
        .groupBy("user_region", "event_day")
        .agg(F.hll_union_agg("users").alias("users"))
    )
    region_window = Window.partitionBy("user_region").orderBy(F.unix_date("event_day"))
    weekly_sketch = F.hll_union_agg("users").over(
        region_window.rangeBetween(1 - DAYS_PER_WEEK, 0)
    )
    return daily_sketches.withColumn(
        "users_estimate", F.hll_sketch_estimate(weekly_sketch)
    ).drop("users")


def category_hours_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the keyed table of event and play counts per hour and content category."""

    def sum_counts(counts: DataFrame) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in ("event_count", "plays")]
        return counts.groupBy(*CATEGORY_HOUR_KEY).agg(*sum_exprs)

    return KeyedTable(
        spark,
        f"{output}/category_hours",
        CATEGORY_HOURS_SCHEMA,
        CATEGORY_HOUR_KEY,
        sum_counts,
    )


def start_category_hours_stream(
    logs: DataFrame, snapshots: DataFrame, run_config: StreamRun
) -> StreamingQuery:
    """Start a stream that counts new events per hour and category, using the catalog as of startup.

    Late data is never dropped. Instead of keeping streaming state, each micro-batch is
    deduplicated against the ``seen_events`` table, restricted to the event days in that batch.
    """
    categories = materialize(
        build_current_catalog(snapshots).select("content_id", "category")
    )
    table = category_hours_table(logs.sparkSession, run_config.output)

    def count_by_category(batch: DataFrame) -> DataFrame:
        with cached(batch):
            new_events = append_new_events(
                batch, f"{run_config.output}/seen_events", table.versions()
            )
        hour_start = floor_time("event_time", HOUR).alias("hour_start")
        counts = new_events.groupBy(hour_start, "content_id").agg(
            *event_count_aggregates()
        )
        enriched = counts.join(categories, "content_id", "left")
        return enriched.select(*counts.columns, coalesce_unknown("category"))

    return start_upsert_stream(
        parse_valid_logs(logs).select(*EVENT_SCHEMA),
        table,
        run_config,
        count_by_category,
    )
