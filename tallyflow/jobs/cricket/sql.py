"""DuckDB SQL equivalents of the cricket jobs."""

from tallyflow.operators.profile_sql import (
    MISSING_MARKERS_SQL,
    describe_sql,
    moments_sql,
)
from tallyflow.schemas import CRICKET_DELIVERIES, CRICKET_MATCHES, Schema

_RIVALRY_MATCHES = """(
    SELECT * FROM cricket_matches
    WHERE team1 IN ('Pakistan', 'India') AND team2 IN ('Pakistan', 'India') AND team1 <> team2
)"""


def _build_profile_sql(table: str, schema: Schema) -> str:
    text_columns = [name for name, dtype in schema.items() if dtype == "string"]
    numeric_columns = [name for name in schema if name not in text_columns]
    return describe_sql(table, numeric_columns, text_columns, marks=MISSING_MARKERS_SQL)


MATCH_DAYS = f"""
SELECT DISTINCT try_strptime(match_date, '%Y/%m/%d')::DATE AS match_day
FROM {_RIVALRY_MATCHES} WHERE strftime(try_strptime(match_date, '%Y/%m/%d'), '%Y/%m/%d') = match_date
"""

RIVALRY_PROFILE = _build_profile_sql(_RIVALRY_MATCHES, CRICKET_MATCHES)

DELIVERY_PROFILE = _build_profile_sql("cricket_deliveries", CRICKET_DELIVERIES)

BATTING_PROFILE = moments_sql(
    "cricket_deliveries", ["innings", "ball", "runs_off_bat", "extras"], "batting_team"
)

RIVALRY_DELIVERIES = f"""
SELECT * FROM cricket_deliveries WHERE match_id IN (SELECT match_id FROM {_RIVALRY_MATCHES})
"""

HEAD_TO_HEAD = """
WITH fixtures AS (
    SELECT DISTINCT *, least(team1, team2) AS team_a, greatest(team1, team2) AS team_b
    FROM cricket_matches WHERE team1 <> team2
), results AS (
    SELECT team_a, team_b, count(*) AS match_count,
        count(*) FILTER (winner = team_a) AS wins_a, count(*) FILTER (winner = team_b) AS wins_b,
        match_count - wins_a - wins_b AS undecided
    FROM fixtures GROUP BY team_a, team_b
), bowled AS (
    SELECT team_a, team_b, count(*) AS deliveries,
        sum(coalesce(runs_off_bat, 0)::BIGINT + coalesce(extras, 0))::BIGINT AS runs
    FROM (SELECT DISTINCT team_a, team_b, match_id FROM fixtures)
    JOIN cricket_deliveries USING (match_id) GROUP BY ALL
)
SELECT results.*, coalesce(deliveries, 0) AS deliveries, coalesce(runs, 0) AS runs
FROM results LEFT JOIN bowled USING (team_a, team_b)
"""

CAREER_RECORDS = f"""
WITH named AS (
    SELECT *, unnest(list_distinct([striker, bowler, player_dismissed])) AS player
    FROM cricket_deliveries WHERE match_id IS NOT NULL
), per_match AS (
    SELECT player, if(match_id IN (SELECT match_id FROM {_RIVALRY_MATCHES}), 'rivalry', 'other') AS kind,
        count(*) FILTER (player = striker) AS faced,
        sum(coalesce(runs_off_bat, 0)) FILTER (player = striker) AS scored,
        count(*) FILTER (player = player_dismissed) AS outs,
        count(*) FILTER (player = bowler) AS bowled,
        sum(coalesce(runs_off_bat::BIGINT, 0) + coalesce(extras, 0))
            FILTER (player = bowler) AS gave,
        count(*) FILTER (player = bowler AND wicket_type IN
            ('bowled', 'caught', 'caught and bowled', 'lbw', 'stumped', 'hit wicket')) AS took
    FROM named WHERE player NOT IN {MISSING_MARKERS_SQL} GROUP BY player, match_id
)
SELECT player, kind AS match_kind, count(*) AS match_count, sum(faced)::BIGINT AS balls_faced,
    coalesce(sum(scored), 0)::BIGINT AS runs_scored, max(scored)::BIGINT AS best_score,
    sum(outs)::BIGINT AS dismissals, runs_scored / nullif(dismissals, 0) AS batting_average,
    sum(bowled)::BIGINT AS balls_bowled, coalesce(sum(gave), 0)::BIGINT AS runs_conceded,
    sum(took)::BIGINT AS wickets
FROM per_match GROUP BY player, kind
"""
