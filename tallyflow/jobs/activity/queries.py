"""Activity queries over the ``activity_logs`` and ``content_metadata`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.jobs.activity import catalog, events, recommendations, sessions, usage
from tallyflow.operators.quality import normalize_missing
from tallyflow.plans.staging import scratch_path
from tallyflow.sources.tables import read_table, read_word_lists, get_table_path
from tallyflow.streaming.runner import await_queries


def _read_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "activity_logs")


def _read_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "content_metadata")


def _split_backfill_and_latest_day(df: DataFrame) -> list[DataFrame]:
    """Split the input into an initial backfill and an incremental batch for the latest day."""
    ingest_date = F.col("ingest_date")
    latest_date = df.agg(F.max(ingest_date)).first()[0]
    return [df.filter(ingest_date < latest_date), df.filter(ingest_date == latest_date)]


def refile_activity_by_event_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge all ingest dates into the events table and return it.

    Logs can arrive up to a week late and may be duplicated. The result contains each event once,
    partitioned by event day.
    """
    output = scratch_path(spark, "refiled")
    for batch in _split_backfill_and_latest_day(_read_logs(spark, sf_dir)):
        events.refile(batch, output)
    return events.read_events(spark, output)


def content_catalog_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert all snapshots into the catalog table and return it.

    The result has the latest record for each item. Items missing from later snapshots are retained.
    """
    output = scratch_path(spark, "catalog")
    for batch in _split_backfill_and_latest_day(_read_snapshots(spark, sf_dir)):
        catalog.upsert_snapshots(batch, output)
    return catalog.catalog_table(spark, output).read().drop("row_id")


def content_change_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every version of each content item with its validity period."""
    return catalog.build_content_versions(_read_snapshots(spark, sf_dir))


def activity_with_content(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich each log row with the content metadata for its ingest date.

    Later catalog changes do not affect historical rows, and rows with unmatched content are kept.
    """
    return usage.enrich_with_content(
        _read_logs(spark, sf_dir), _read_snapshots(spark, sf_dir)
    )


def activity_orphan_content(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find played content that is missing from every catalog snapshot.

    Each missing item is reported with the number of affected log rows and users.
    """
    return usage.find_orphan_content(
        _read_logs(spark, sf_dir), _read_snapshots(spark, sf_dir)
    )


def activity_daily_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count daily events, users, plays and skips by region and device."""
    return usage.aggregate_daily_usage(_read_logs(spark, sf_dir))


def activity_top_content(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three most played items per category and day."""
    return usage.rank_top_content(
        _read_logs(spark, sf_dir), _read_snapshots(spark, sf_dir)
    )


def approx_weekly_active_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct users per region over a trailing seven-day window."""
    return usage.estimate_weekly_active_users(_read_logs(spark, sf_dir))


def activity_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each user's sessions.

    Session ids can be shared between users, so the result has one row per user and session id.
    """
    return sessions.aggregate_user_sessions(_read_logs(spark, sf_dir))


def shared_session_user_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the connected components of users linked by shared session ids.

    Links are transitive. Every user gets a row, labelled with the smallest id in its component.
    """
    return sessions.find_connected_user_groups(_read_logs(spark, sf_dir))


def content_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend the top five unplayed items for each user, in rank order.

    The latest three days of plays are held out, and the hit rate on that holdout set is logged.
    """
    ranked_items, _ = recommendations.recommend(_read_logs(spark, sf_dir))
    return ranked_items
