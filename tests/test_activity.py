"""Tests for incremental activity loads and user grouping."""

import shutil
from collections import defaultdict
from datetime import date

import pytest

from tallyflow.jobs.activity import catalog, events, queries, sql, usage
from tallyflow.schemas import ACTIVITY_LOGS, CONTENT_METADATA
from tallyflow.sources.tables import read_table, stream_parquet
from tallyflow.streaming.runner import StreamRun, await_queries
from tests.builders import timestamp_at, make_df, read_stored_rows
from tests.compare import assert_matches_sql, assert_rows_equal


def make_play_event(
    event_ts: str | None, ingest_day: int, content_id: int | None = 1
) -> tuple:
    return (1, content_id, "play", event_ts, None, "EU", "s", date(2024, 3, ingest_day))


def make_out_of_order_batches(df):
    """Split rows into batches by ingest date: later days, earlier days, then a partial replay of both."""
    conditions = (
        "day(ingest_date) > 13",
        "day(ingest_date) <= 13",
        "day(ingest_date) IN (12, 14)",
    )
    return [df.filter(condition) for condition in conditions]


def test_compaction_is_order_independent_and_idempotent(spark, tables, tmp_path):
    for batch_df in make_out_of_order_batches(
        read_table(spark, tables("odd"), "activity_logs")
    ):
        events.refile(batch_df, str(tmp_path))
    assert_matches_sql(
        events.read_events(spark, str(tmp_path)), sql.COMPACTED_EVENTS, tables("odd")
    )


def test_compaction_preserves_other_partitions_and_quarantines_invalid_timestamps(
    spark, tmp_path
):
    def compact_and_list_files(*rows):
        events.refile(make_df(spark, ACTIVITY_LOGS, rows), str(tmp_path))
        return sorted((tmp_path / "events/event_day=2024-03-01").iterdir())

    files_before = compact_and_list_files(
        make_play_event("2024-03-01 23:59:59", 3),
        make_play_event("2024-03-02 00:00:00", 3),
        make_play_event(None, 3),
    )
    assert (
        compact_and_list_files(
            make_play_event("2024-03-02 00:00:00", 4),
            make_play_event("2024-02-30 00:00:00", 4),
        )
        == files_before
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert_rows_equal(quarantine_df.select("reason"), [("no_time",), ("bad_time",)])


def test_compaction_rerun_recovers_from_interrupted_partition_overwrite(
    spark, tmp_path, monkeypatch
):
    def delete_partition_and_fail(df, path, partition_by):
        if partition_by == ["event_day"]:
            shutil.rmtree(tmp_path / "events/event_day=2024-03-01")
            raise RuntimeError("lost power")

    first_batch, second_batch = (
        [make_play_event(f"2024-03-01 0{day}:00:00", day)] for day in (2, 3)
    )
    events.refile(make_df(spark, ACTIVITY_LOGS, first_batch), str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="lost power"
    ):
        patch.setattr(events, "replace_partitions", delete_partition_and_fail)
        events.refile(make_df(spark, ACTIVITY_LOGS, second_batch), str(tmp_path))
    for batch in (
        second_batch,
        [make_play_event("2024-03-01 04:00:00", 4)],
        second_batch,
    ):
        events.refile(make_df(spark, ACTIVITY_LOGS, batch), str(tmp_path))

    events_df = events.read_events(spark, str(tmp_path)).select(
        "first_ingest_date", "copies"
    )
    assert_rows_equal(events_df, [(date(2024, 3, day), 1) for day in (2, 3, 4)])


def test_deduplication_reads_only_affected_partitions_and_is_replayable(
    spark, tmp_path
):
    def append_and_count_new(batch_id, *day_hours):
        logs_df = make_df(
            spark,
            ACTIVITY_LOGS,
            [make_play_event(f"2024-03-{day_hour}:00:00", 9) for day_hour in day_hours],
        )
        return events.append_new_events(
            events.parse_valid_logs(logs_df), str(tmp_path), batch_id
        ).count()

    assert append_and_count_new(0, "01 10", "02 10", "02 10") == 2
    for part_file in tmp_path.glob("event_day=2024-03-01/*/*.parquet"):
        part_file.write_bytes(
            b"damage that is made up for the test, and must not be read"
        )
    assert [append_and_count_new(1, "02 10", "02 11") for _ in range(2)] == [1, 1]
    assert append_and_count_new(2, "02 10", "02 11") == 0


def test_snapshot_upsert_is_order_independent_and_idempotent(spark, tables, tmp_path):
    snapshots_df = read_table(spark, tables("odd"), "content_metadata")
    for batch_df in make_out_of_order_batches(snapshots_df):
        catalog.upsert_snapshots(batch_df, str(tmp_path))

    catalog_df = catalog.catalog_table(spark, str(tmp_path)).read()
    assert_matches_sql(catalog_df.drop("row_id"), sql.CATALOG, tables("odd"))
    quarantine_df = spark.read.parquet(str(tmp_path / "without_id"))
    assert (
        quarantine_df.count() == snapshots_df.filter("content_id IS NULL").count() > 0
    )


def test_redelivered_event_is_deduplicated_after_restart(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    run_config = StreamRun(str(tmp_path / "progress"), str(tmp_path))
    snapshots_df = make_df(
        spark, CONTENT_METADATA, [(1, 1, "T", "Folk", 60, "X", date(2024, 3, 1))]
    )
    first_batch = [
        make_play_event(str(timestamp_at(0)), 10),
        make_play_event(str(timestamp_at(0)), 10, content_id=None),
    ]
    second_batch = [
        make_play_event(str(timestamp_at(0)), 11),
        make_play_event(str(timestamp_at(0)), 11, content_id=None),
        make_play_event(str(timestamp_at(1)), 11),
    ]
    for batch in (first_batch, second_batch):
        make_df(spark, ACTIVITY_LOGS, batch).write.mode("append").parquet(input_dir)
        logs_df = stream_parquet(spark, input_dir, ACTIVITY_LOGS)
        await_queries(
            query := usage.start_category_hours_stream(
                logs_df, snapshots_df, run_config
            )
        )
        assert query.lastProgress.stateOperators == []
    hourly_df = usage.category_hours_table(spark, run_config.output).read()
    assert_rows_equal(
        hourly_df, [(timestamp_at(0), "Folk", 2, 2), (timestamp_at(0), "N/A", 1, 1)]
    )


def test_user_groups_match_reference_connected_components(spark, data_dir):
    logs = [
        row
        for row in read_stored_rows(data_dir, "activity_logs")
        if row["user_id"] is not None
    ]
    group_by_user = {row["user_id"]: {row["user_id"]} for row in logs}
    users_by_session = defaultdict(set)
    for row in logs:
        if row["session_id"]:
            users_by_session[row["session_id"]].add(row["user_id"])
    for users in users_by_session.values():
        merged = set().union(*(group_by_user[user] for user in users))
        group_by_user |= dict.fromkeys(merged, merged)

    expected = [(user, min(group), len(group)) for user, group in group_by_user.items()]
    assert_rows_equal(queries.shared_session_user_groups(spark, data_dir), expected)
