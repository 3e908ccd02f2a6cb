"""Tests for the archive, settings and message bus readers. Malformed inputs are synthetic."""

import hashlib

import pytest
from tallyflow.sources import archives, bus, tables
from tests.builders import timestamp_at, make_df, write_tables
from tests.compare import collect_rows


def test_stream_repartitions_raw_messages_only_in_backlog_mode(spark, tmp_path):
    for backlog_only in (False, True):
        plan = (
            bus.stream_messages(spark, str(tmp_path), backlog_only)
            ._jdf.logicalPlan()
            .toString()
        )
        assert ("Repartition" in plan) == backlog_only


def test_payload_must_be_exactly_one_json_object(spark):
    expected_by_payload = {
        ' {"n": 1} ': {"n": 1},
        "{}": {"n": None},
        '{"n": "1", "other": []}': {"n": None},
    }
    invalid_payloads = [
        None,
        "",
        "null",
        "1",
        '{"n": 1',
        '{"n": 1} x',
        "{},{}",
        "{},{}]",
        "[{}]",
        "{'n': 1}",
    ]
    invalid_payloads += [
        '{"n": 1},null]',
        '{"n": 1},null] junk',
        '{"n": 1},{"_seal": 0}]',
    ]
    messages_df = make_df(
        spark, {"payload": "string"}, zip([*expected_by_payload, *invalid_payloads])
    )
    decoded_df = bus.decode_payloads(messages_df, {"n": "int"})
    assert dict(collect_rows(decoded_df)) == expected_by_payload | dict.fromkeys(
        invalid_payloads
    )


def test_parse_kafka_location_distinguishes_topics_from_directories():
    assert bus.parse_kafka_location("kafka://one:9092,two:9092/roads") == (
        "one:9092,two:9092",
        "roads",
    )
    assert bus.parse_kafka_location("hdfs://name-node/roads") is None
    with pytest.raises(ValueError, match="topic"):
        bus.parse_kafka_location("kafka://one:9092")


def test_kafka_reader_does_not_fail_on_data_loss():
    assert bus.kafka_reader_options("one:9092", "roads")["failOnDataLoss"] == "false"


def test_kafka_message_ids_are_unique_and_increase_with_offset(spark):
    schema = {"partition": "int", "offset": "bigint", "timestamp": "timestamp"}
    partition_offsets = [(0, 0), (1, 0), (0, 1), (0, 2**40)]
    records = [
        (*position, timestamp_at(0), None, "é".encode())
        for position in partition_offsets
    ]
    messages_df = bus.normalize_kafka_records(
        make_df(spark, schema | {"key": "binary", "value": "binary"}, records)
    )

    assert messages_df.select("message_id").distinct().count() == len(partition_offsets)
    sorted_rows = collect_rows(messages_df.orderBy("message_id").drop("message_id"))
    assert sorted_rows == [
        (*position, timestamp_at(0), None, "é") for position in partition_offsets
    ]


def test_read_word_lists_rejects_too_many_terms(spark, tmp_path, monkeypatch):
    data_dir = write_tables(
        tmp_path, word_lists=[("b", "stop"), ("a", "stop"), ("", "missing")]
    )
    assert tables.read_word_lists(spark, data_dir) == tables.WordLists(
        (), ("a", "b"), ("",)
    )
    monkeypatch.setattr(tables, "MOST_SETTING_TERMS", 2)
    with pytest.raises(ValueError, match="settings"):
        tables.read_word_lists(spark, data_dir)
