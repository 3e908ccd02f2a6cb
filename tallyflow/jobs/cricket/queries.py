"""Query entry points that run the cricket jobs on the stored matches, deliveries and archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyflow.jobs.cricket import extract, players, rivalry, teams
from tallyflow.operators.quality import normalize_missing
from tallyflow.plans.staging import scratch_path
from tallyflow.sources.archives import list_members
from tallyflow.sources.tables import read_table, read_word_lists, get_table_path
from tallyflow.streaming.runner import await_queries


def _read_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "cricket_matches")


def _read_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "cricket_deliveries")


def rivalry_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the deliveries from all matches between the two default teams."""
    return rivalry.filter_deliveries_by_teams(
        _read_matches(spark, sf_dir), _read_deliveries(spark, sf_dir)
    )


def head_to_head_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the head-to-head record for each pair of teams.

    Includes the match count, wins per team, and delivery and run totals from the available
    ball-by-ball data.
    """
    return teams.aggregate_head_to_head(
        _read_matches(spark, sf_dir), _read_deliveries(spark, sf_dir)
    )


def team_strength_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return Bradley-Terry team ratings, which account for opponent strength."""
    return teams.rate_teams(_read_matches(spark, sf_dir))


def player_career_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each player's batting and bowling stats, split into rivalry and other matches."""
    missing_markers = read_word_lists(spark, sf_dir).missing_marks
    return players.aggregate_career_records(
        _read_matches(spark, sf_dir), _read_deliveries(spark, sf_dir), missing_markers
    )
