"""Player batting and bowling statistics computed from ball-by-ball data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.text import nullify_missing_markers
from tallyflow.jobs.cricket.rivalry import DEFAULT_TEAMS, Teams, is_match_between

# Dismissal types credited to the bowler.
BOWLER_WICKET_TYPES = (
    "bowled",
    "caught",
    "caught and bowled",
    "lbw",
    "stumped",
    "hit wicket",
)

STAT_COLUMNS = (
    "balls_faced",
    "runs_scored",
    "dismissals",
    "balls_bowled",
    "runs_conceded",
    "wickets",
)


def _build_player_stats(player_column: str, **stats: Column | int) -> Column:
    """Build a struct of per-delivery stats for the player in ``player_column``, defaulting to 0."""
    stat_values = [
        F.coalesce(F.lit(stats.get(name, 0)).cast("long"), F.lit(0))
        for name in STAT_COLUMNS
    ]
    stat_fields = [value.alias(name) for name, value in zip(STAT_COLUMNS, stat_values)]
    return F.struct(F.col(player_column).alias("player"), *stat_fields)


def aggregate_career_records(
    matches: DataFrame,
    deliveries: DataFrame,
    missing_markers: Sequence[str],
    teams: Teams = DEFAULT_TEAMS,
) -> DataFrame:
    """Aggregate player stats separately for matches between the two teams and all other matches.

    Deliveries are pre-aggregated by player and match before any shuffle or join.
    """
    runs_conceded = F.expr("coalesce(runs_off_bat, 0L) + coalesce(extras, 0L)")
    is_bowler_wicket = F.col("wicket_type").isin(*BOWLER_WICKET_TYPES)
    stats_by_role = F.array(
        _build_player_stats(
            "striker", balls_faced=1, runs_scored=F.col("runs_off_bat")
        ),
        _build_player_stats("player_dismissed", dismissals=1),
        _build_player_stats(
            "bowler",
            balls_bowled=1,
            runs_conceded=runs_conceded,
            wickets=is_bowler_wicket,
        ),
    )
    sum_exprs = {name: F.sum(name).alias(name) for name in STAT_COLUMNS}
    rivalry_matches = matches.filter(is_match_between(teams)).selectExpr(
        "match_id", "'rivalry' AS match_kind"
    )
    return (
        deliveries.filter("match_id IS NOT NULL")
        .select("match_id", F.inline(stats_by_role))
        .filter(nullify_missing_markers(F.col("player"), missing_markers).isNotNull())
        .groupBy("player", "match_id")
        .agg(*sum_exprs.values())
        .join(rivalry_matches.distinct(), "match_id", "left")
        .fillna({"match_kind": "other"})
        .groupBy("player", "match_kind")
        .agg(
            F.count("*").alias("match_count"),
            sum_exprs["balls_faced"],
            sum_exprs["runs_scored"],
            F.expr("max(runs_scored) FILTER (WHERE balls_faced > 0) AS best_score"),
            sum_exprs["dismissals"],
            F.try_divide(F.sum("runs_scored"), F.sum("dismissals")).alias(
                "batting_average"
            ),
            sum_exprs["balls_bowled"],
            sum_exprs["runs_conceded"],
            sum_exprs["wickets"],
        )
    )
