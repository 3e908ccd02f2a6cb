"""Tests for archive extraction, team ratings and the streaming batting profile."""

import hashlib
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pytest

from tallyflow.jobs.cricket import extract, queries, sql, teams
from tallyflow.schemas import CRICKET_DELIVERIES
from tallyflow.sources.tables import read_table, stream_parquet
from tallyflow.streaming.runner import StreamRun, await_queries
from tests import plain_python
from tests.builders import (
    make_csv_bytes,
    read_exported_csv,
    make_df,
    read_stored_rows,
    make_zip_bytes,
)
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tests.plain_python import read_landing_files, integer


def read_archived_records(data_dir: str, member: extract.ArchiveMember) -> list[dict]:
    """Read a member's records from all readable archives, skipping rows with the wrong field count."""
    archived_records = []
    for file in read_landing_files(data_dir, "cricket"):
        for name, content in plain_python.read_zip_members(file["file_bytes"]) or ():
            if name == member.name and (records := plain_python.records(content)):
                valid_rows = [
                    record for record in records[1:] if len(record) == len(records[0])
                ]
                archived_records += [
                    dict(zip(records[0], row), file_id=file["file_id"])
                    for row in valid_rows
                ]
    return archived_records


def read_rivalry_records(data_dir: str) -> tuple[list[dict], list[dict]]:
    """Return the archived matches between Pakistan and India, and their deliveries."""
    matches = [
        match
        for match in read_archived_records(data_dir, extract.MATCHES_MEMBER)
        if {match["team1"], match["team2"]} == {"Pakistan", "India"}
    ]
    match_ids = {integer(match["id"]) for match in matches} - {None}
    deliveries = read_archived_records(data_dir, extract.DELIVERIES_MEMBER)
    return matches, [
        delivery
        for delivery in deliveries
        if integer(delivery["match_id"]) in match_ids
    ]


def to_export_row(
    record: dict, header: list[str], member: extract.ArchiveMember
) -> tuple[str, ...]:
    """Return a record's fields in export column order, with numeric formatting normalized."""
    parsers = {
        "int": partial(integer, bits=32),
        "bigint": integer,
        "double": plain_python.decimal,
    }
    column_types = {
        member.headings[name]: data_type for name, data_type in member.schema.items()
    }
    values = [
        parsers.get(column_types.get(column), str)(record.get(column, ""))
        for column in header
    ]
    return tuple("" if value is None else str(value) for value in values)


def test_members_with_missing_headers_are_reported_and_do_not_affect_exports(
    spark, tmp_path, no_broadcasts
):
    def make_archive(matches, deliveries):
        members = {
            extract.MATCHES_MEMBER.name: matches,
            extract.DELIVERIES_MEMBER.name: deliveries,
        }
        return make_zip_bytes(
            *[(name, make_csv_bytes(records)) for name, records in members.items()]
        )

    key_columns = ["id", "team1", "team2"]
    archives = [
        make_archive(
            [[*key_columns, "crowd"], [1, "India", "Pakistan", "9"]],
            [["match_id"], [1]],
        ),
        make_archive(
            [[*key_columns, "spare"], [2, "Kenya", "Nepal", "x"]],
            [["match_id", "spare"], [2, "x"]],
        ),
        make_archive(
            [["2019/05/05", 77, "Kenya", "Nepal", "Oval"]] * 2,
            [range(10_001), [1] * 10_001],
        ),
    ]
    files_df = make_df(
        spark, {"file_id": "bigint", "file_bytes": "binary"}, enumerate(archives)
    )
    for name, input_df in (
        ("all", files_df),
        ("first", files_df.filter("file_id = 0")),
    ):
        extract.extract_rivalry(input_df, str(tmp_path / name))

    for export in ("matches", "deliveries"):
        assert read_exported_csv(tmp_path / "all" / export) == read_exported_csv(
            tmp_path / "first" / export
        )
    header, (record,) = read_exported_csv(tmp_path / "all/matches")
    assert (header[-1], record[-1]) == ("crowd", "9")
    problems_df = spark.read.parquet(str(tmp_path / "all/problems"))
    assert_rows_equal(
        problems_df.select("file_id", "problem"), [(2, "missing_headings")] * 2
    )


def test_team_ratings_predict_win_counts(spark, data_dir):
    opponents, wins = defaultdict(list), Counter()
    distinct_matches = {
        tuple(row.items()) for row in read_stored_rows(data_dir, "cricket_matches")
    }
    for match in map(dict, distinct_matches):
        match_teams = {match["team1"], match["team2"]} - {None}
        if len(match_teams) == 2 and match["winner"] in match_teams:
            wins[match["winner"]] += 1
            for team in match_teams:
                opponents[team] += match_teams - {team}

    ratings = collect_rows(queries.team_strength_ratings(spark, data_dir))
    expected = [
        (team, len(team_opponents), wins[team])
        for team, team_opponents in opponents.items()
    ]
    assert_rows_equal([rating[:3] for rating in ratings], expected)
    strengths = {team: strength for team, *_, strength in ratings}
    for team, strength in strengths.items():
        opponent_strengths = [
            1,
            1,
            *(strengths[opponent] for opponent in opponents[team]),
        ]
        assert sum(
            strength / (strength + other) for other in opponent_strengths
        ) == pytest.approx(wins[team] + 1, rel=0.005)


def test_batting_profile_stream_resumes_after_restart(spark, tables, tmp_path):
    input_dir = str(tmp_path / "inbox")
    run_config = StreamRun(str(tmp_path / "progress"), str(tmp_path))
    deliveries_df = read_table(spark, tables("odd"), "cricket_deliveries")
    for condition in ("innings <=> 1", "NOT innings <=> 1"):
        deliveries_df.filter(condition).write.mode("append").parquet(input_dir)
        await_queries(
            teams.start_batting_profile_stream(
                stream_parquet(spark, input_dir, CRICKET_DELIVERIES), run_config
            )
        )
    profile_df = teams.batting_profile_table(spark, run_config.output).read()
    assert_matches_sql(profile_df, sql.BATTING_PROFILE, tables("odd"))
