"""Tests that sinks tolerate interruptions and reruns, and never delete data they did not write."""

from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyflow.sinks import files, keyed_table
from tallyflow.sinks.editions import VersionedOutput
from tallyflow.sinks.keyed_table import KeyedTable
from tests.builders import make_df
from tests.compare import assert_rows_equal

COUNTS_SCHEMA = {"key": "string", "count": "bigint"}


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("count").alias("count"))


@pytest.fixture
def counts(spark):
    return lambda *rows: make_df(spark, COUNTS_SCHEMA, rows)


@pytest.fixture
def totals(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"], add_up)


def test_unwritten_table_is_empty(totals):
    assert totals.versions() == 0
    assert totals.read().columns == list(COUNTS_SCHEMA)
    assert_rows_equal(totals.read(), [])


def test_last_upsert_wins_without_merge_function(spark, tmp_path, counts):
    table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"])
    table.upsert(counts(("a", 1), ("b", 2), (None, 3)))
    table.upsert(counts(("a", None), (None, 4)))
    assert_rows_equal(table.read(), [("a", None), ("b", 2), (None, 4)])
    assert_rows_equal(table.read(F.col("key") == "a", before=1), [("a", 1)])
    assert_rows_equal(table.changes(1), [("a", None), (None, 4)])


def test_upsert_is_idempotent_for_replayed_batches(totals, counts):
    for version in (0, 0, 1, 1):
        totals.upsert(counts(("a", 1), ("a", 2)), version)
    assert_rows_equal(totals.read(), [("a", 6)])


def test_upsert_rejects_out_of_order_batch(totals, counts):
    with pytest.raises(ValueError, match="expects version 0"):
        totals.upsert(counts(("a", 1)), version=1)


def test_failed_write_leaves_table_unchanged(totals, counts):
    totals.upsert(counts(("a", 1)))
    overflow_df = counts(("a", 2**62), ("a", 2**62))
    with pytest.raises((PySparkException, Py4JJavaError)):
        totals.upsert(overflow_df)
    assert_rows_equal(totals.read(), [("a", 1)])


def test_uncommitted_rows_are_ignored_and_discarded(totals, counts, monkeypatch):
    totals.upsert(counts(("a", 1)))
    with monkeypatch.context() as patch:
        patch.setattr(keyed_table.storage, "create_marker", lambda *_: None)
        totals.upsert(counts(("a", 100)))
    assert_rows_equal(totals.read(), [("a", 1)])
    totals.upsert(counts(("a", 2)))
    assert_rows_equal(totals.read(), [("a", 3)])


@pytest.mark.parametrize(("merge", "expected"), [(add_up, sum(range(7))), (None, 6)])
def test_compaction_preserves_rows_and_reduces_directories_read(
    spark, tmp_path, counts, monkeypatch, merge, expected
):
    monkeypatch.setattr(keyed_table, "FOLD", 2)
    table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"], merge)
    for version in range(7):
        table.upsert(counts(("all", version), (str(version), 1)))
    assert_rows_equal(
        table.read(), [("all", expected), *((str(version), 1) for version in range(7))]
    )
    assert len({file.rsplit("/", 1)[0] for file in table.read().inputFiles()}) == 3


def test_writer_deletes_only_its_own_superseded_directories(
    totals, tmp_path, counts, monkeypatch
):
    def upsert_and_list_version_ranges(table, num_upserts):
        for _ in range(num_upserts):
            table.upsert(counts(("a", 1)))
        return sorted(
            path.name.removeprefix("versions-") for path in tmp_path.glob("versions-*")
        )

    monkeypatch.setattr(keyed_table, "FOLD", 2)
    second_writer = replace(totals)
    assert upsert_and_list_version_ranges(totals, 1) == ["0-0"]
    assert upsert_and_list_version_ranges(second_writer, 2) == [
        "0-0",
        "0-1",
        "1-1",
        "2-2",
    ]
    monkeypatch.setattr(keyed_table, "GRACE_SECONDS", 0)
    assert upsert_and_list_version_ranges(second_writer, 2) == ["0-0", "0-3", "4-4"]
    assert_rows_equal(second_writer.read(), [("a", 5)])


def test_read_filters_by_key_before_merging(totals, counts):
    for _ in range(2):
        totals.upsert(counts(("a", 1), ("b", 2)))
    unmerged_table = replace(totals, merge=keyed_table.only_new_keys)
    assert_rows_equal(totals.read(among=counts(("b", 0), ("b", 0))), [("b", 4)])
    assert_rows_equal(unmerged_table.read(among=counts(("b", 0))), [("b", 2)] * 2)


def test_old_versions_are_deleted_only_by_the_run_that_wrote_them(
    spark, tmp_path, counts
):
    for num_writes in (1, 3):
        output = VersionedOutput(spark, str(tmp_path), keep=2)
        for _ in range(num_writes):
            output.add(counts(("a", 1)).write.parquet)
    assert sorted(output.complete()) == [1, 3, 4]
    assert output.latest() == output.complete()[4]


def test_rerun_overwrites_output(tmp_path, counts):
    files.write_table(counts(("old", 1), ("older", 2)), str(tmp_path))
    assert_rows_equal(
        files.write_table(counts(("new", 3)), str(tmp_path)), [("new", 3)]
    )


@pytest.mark.parametrize("name", ["notes.txt", ".profile", "_drafts", "part-list.txt"])
@pytest.mark.parametrize("write", [files.write_table, files.write_csv])
def test_write_refuses_to_overwrite_unrelated_files(tmp_path, counts, write, name):
    (tmp_path / name).write_text("keep me")
    for path in (tmp_path, tmp_path / name):
        with pytest.raises(FileExistsError):
            write(counts(("a", 1)), str(path))
    assert (tmp_path / name).read_text() == "keep me"


def test_empty_write_preserves_existing_table(spark, tmp_path, counts, caplog):
    files.write_if_not_empty(counts(("a", 1)), str(tmp_path))
    assert_rows_equal(files.write_if_not_empty(counts(), str(tmp_path)), [])
    assert_rows_equal(spark.read.parquet(str(tmp_path)), [("a", 1)])
    assert "nothing was written" in caplog.text


def test_only_written_partitions_are_overwritten(spark, tmp_path, counts):
    files.replace_partitions(
        counts(("a", 1), ("a", 2), ("b", 3)), str(tmp_path), ["key"]
    )
    files.replace_partitions(counts(("a", 4)), str(tmp_path), ["key"])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)).select(*COUNTS_SCHEMA), [("a", 4), ("b", 3)]
    )
