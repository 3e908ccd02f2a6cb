"""Team head-to-head records, strength ratings and streaming batting statistics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyflow.operators.profile import moments
from tallyflow.operators.relate import join_dimension
from tallyflow.plans.staging import ScratchTables, materialize
from tallyflow.sinks.keyed_table import KeyedTable
from tallyflow.streaming.runner import StreamRun, start_upsert_stream

log = logging.getLogger(__name__)

# Ratings converge when every team's expected wins are within this fraction of its actual wins.
RATING_TOLERANCE = 0.004
MAX_RATING_ITERATIONS = 500
# Damp the update: a full step would oscillate for two teams that only play each other.
RATING_STEP_SIZE = 0.85

PROFILED_COLUMNS = ("innings", "ball", "runs_off_bat", "extras")
BATTING_PROFILE_SCHEMA = {
    "batting_team": "string",
    "column_name": "string",
    "value_count": "bigint",
    "mean_value": "double",
    "min_value": "double",
    "max_value": "double",
    "std_value": "double",
}


def _get_valid_matches(matches: DataFrame) -> DataFrame:
    return matches.filter("team1 != team2").distinct()


def aggregate_head_to_head(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Aggregate matches, wins, deliveries and runs for each pair of teams that played each other.

    Both tables are pre-aggregated to one row per match before the join.
    """
    team_pair = [
        F.least("team1", "team2").alias("team_a"),
        F.greatest("team1", "team2").alias("team_b"),
    ]
    match_results = (
        _get_valid_matches(matches)
        .select(*team_pair, "match_id", "winner")
        .groupBy("team_a", "team_b", "match_id")
        .agg(
            F.expr("count(*) AS listed"),
            F.expr("count_if(winner = team_a) AS won_a"),
            F.expr("count_if(winner = team_b) AS won_b"),
        )
    )
    delivery_totals = deliveries.groupBy("match_id").agg(
        F.expr("count(*) AS balls"),
        F.expr("sum(coalesce(runs_off_bat, 0L) + coalesce(extras, 0L)) AS scored"),
    )
    return (
        join_dimension(match_results, delivery_totals, ["match_id"])
        .groupBy("team_a", "team_b")
        .agg(
            F.expr("sum(listed) AS match_count"),
            F.expr("sum(won_a) AS wins_a"),
            F.expr("sum(won_b) AS wins_b"),
            F.expr("sum(listed - won_a - won_b) AS undecided"),
            F.expr("coalesce(sum(balls), 0) AS deliveries"),
            F.expr("coalesce(sum(scored), 0) AS runs"),
        )
    )


def rate_teams(matches: DataFrame) -> DataFrame:
    """Estimate Bradley-Terry team strengths, where s beats t with probability s / (s + t).

    As a prior, each team gets one win and one loss against a dummy team of strength 1, which keeps
    estimates finite for unbeaten and winless teams. The update rule is from Newman, "Efficient
    computation of rankings from pairwise comparisons" (JMLR 2023), and converges in few iterations.
    Each iteration joins the current strengths to the pairwise results and aggregates by team.
    """
    pairwise_results = materialize(
        _get_valid_matches(matches)
        .filter("winner IN (team1, team2)")
        .selectExpr(
            "winner", "stack(2, team1, team2, team2, team1) AS (team, opponent)"
        )
        .groupBy("team", "opponent")
        .agg(
            F.expr("count_if(winner = team) AS won"),
            F.expr("count_if(winner != team) AS lost"),
        )
    )
    strengths = pairwise_results.groupBy("team").agg(
        F.expr(f"pow((sum(won) + 1) / (sum(lost) + 1), {RATING_STEP_SIZE}) AS strength")
    )
    with ScratchTables(matches.sparkSession) as scratch:
        for iteration in range(1, MAX_RATING_ITERATIONS + 1):
            ratings = scratch.advance(
                _compute_weighted_outcomes(pairwise_results, strengths)
            )
            if ratings.filter(
                f"abs(upsets - letdowns) > {RATING_TOLERANCE} * (wins + 1)"
            ).isEmpty():
                log.info("Team ratings settled after %d passes", iteration)
                return materialize(ratings.select("team", "games", "wins", "strength"))
            strengths = ratings.selectExpr(
                "team",
                f"strength * pow(upsets / letdowns, {RATING_STEP_SIZE}) AS strength",
            )
    raise RuntimeError(f"Team ratings did not settle in {MAX_RATING_ITERATIONS} passes")


def _compute_weighted_outcomes(
    pairwise_results: DataFrame, strengths: DataFrame
) -> DataFrame:
    """Sum each team's wins and losses, weighted by the estimated probability of the opposite result.

    ``upsets - letdowns`` is actual minus expected wins, so the two columns are equal at convergence.
    """
    with_team_strength = join_dimension(pairwise_results, strengths, ["team"])
    with_both_strengths = join_dimension(
        with_team_strength, strengths.toDF("opponent", "against"), ["opponent"]
    )
    return with_both_strengths.groupBy("team", "strength").agg(
        F.expr("sum(won + lost) AS games"),
        F.expr("sum(won) AS wins"),
        F.expr(
            "sum(won * against / (strength + against)) + 1 / (strength + 1) AS upsets"
        ),
        F.expr(
            "strength * (sum(lost / (strength + against)) + 1 / (strength + 1)) AS letdowns"
        ),
    )


def batting_profile_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the keyed table of cumulative delivery statistics per batting team."""
    key_columns = ["batting_team", "column_name"]
    return KeyedTable(
        spark, f"{output}/batting_profile", BATTING_PROFILE_SCHEMA, key_columns
    )


def start_batting_profile_stream(
    deliveries: DataFrame, run_config: StreamRun
) -> StreamingQuery:
    """Start a stream that upserts the profile from running moments, without rereading old deliveries."""
    profile = moments(
        deliveries.select("batting_team", *PROFILED_COLUMNS), ["batting_team"]
    )
    return start_upsert_stream(
        profile,
        batting_profile_table(deliveries.sparkSession, run_config.output),
        run_config,
    )
