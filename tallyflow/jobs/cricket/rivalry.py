"""Filters for matches between two teams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.times import parse_date
from tallyflow.operators.relate import matches_unordered_pair, semi_join
from tallyflow.schemas import CRICKET_MATCHES

Teams = tuple[str, str]
DEFAULT_TEAMS: Teams = ("Pakistan", "India")

# CSV headers omit the "match_" column prefix.
MATCH_HEADERS = {name: name.removeprefix("match_") for name in CRICKET_MATCHES}


def is_match_between(teams: Teams = DEFAULT_TEAMS) -> Column:
    """Return a predicate that selects matches between exactly these two teams, in either order."""
    return matches_unordered_pair(F.col("team1"), F.col("team2"), teams)


def filter_deliveries_by_teams(
    matches: DataFrame, deliveries: DataFrame, teams: Teams = DEFAULT_TEAMS
) -> DataFrame:
    """Return the deliveries from all matches between the two teams."""
    return semi_join(deliveries, matches.filter(is_match_between(teams)), ["match_id"])


def get_match_days(matches: DataFrame, teams: Teams = DEFAULT_TEAMS) -> DataFrame:
    """Return the distinct valid dates of matches between the two teams as ``match_day``."""
    match_day = parse_date(F.col("match_date"), "/").alias("match_day")
    return matches.filter(is_match_between(teams)).select(match_day).dropna().distinct()
