"""Parse, validate and serialize sensor readings. Row-level transforms also work on streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.numbers import finite
from tallyflow.functions.times import MINUTE, parse_time, utc_text
from tallyflow.operators.quality import first_failed_rule, split_valid_invalid
from tallyflow.operators.ranking import first_per_key
from tallyflow.plans.staging import with_columns_once
from tallyflow.sinks.bus import encode_payload
from tallyflow.sources.bus import decode_payloads

# Schema of a sensor's JSON payload. The field order matches what the sensors emit.
PAYLOAD_SCHEMA = {
    "sensor_id": "string",
    "timestamp": "string",
    "vehicle_count": "int",
    "average_speed": "float",
    "congestion_level": "string",
}
CONGESTION_LEVELS = ("LOW", "MEDIUM", "HIGH")
ALLOWED_LATENESS = 10 * MINUTE

READING_KEY_COLUMNS = ("sensor_id", "event_time")
READING_VALUE_COLUMNS = ("vehicle_count", "average_speed", "congestion_level")
READINGS_SCHEMA = {
    "sensor_id": "string",
    "event_time": "timestamp",
    "message_id": "bigint",
    "received_at": "timestamp",
    **{name: PAYLOAD_SCHEMA[name] for name in READING_VALUE_COLUMNS},
}


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add the parsed payload fields, ``event_time`` and a rejection ``reason`` (null if valid)."""
    parsed_df = decode_payloads(messages, PAYLOAD_SCHEMA)
    timestamped_df = with_columns_once(
        parsed_df, event_time=parse_time(F.col("fields.timestamp"), "T")
    )
    reason = first_failed_rule(
        {
            "malformed": F.expr("fields IS NOT NULL"),
            "no_sensor": F.expr("fields.sensor_id IS NOT NULL"),
            "no_timestamp": F.expr("fields.timestamp IS NOT NULL"),
            "bad_count": F.expr("fields.vehicle_count >= 0"),
            "bad_speed": finite(F.col("fields.average_speed")) > 0,
            "bad_timestamp": F.expr("event_time IS NOT NULL"),
        }
    )
    return timestamped_df.select(
        *messages.columns, "fields.*", "event_time", reason.alias("reason")
    )


def valid_messages(messages: DataFrame) -> DataFrame:
    """Return the parsed messages that pass every validation rule, including duplicates."""
    valid_df, _ = split_valid_invalid(validate_messages(messages))
    return with_level_no(valid_df.select(*READINGS_SCHEMA))


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Return invalid messages with their raw payload and the first validation rule they failed."""
    _, rejected_df = split_valid_invalid(validate_messages(messages))
    return rejected_df.select("message_id", "reason", "msg_key", "payload")


def clean_readings(messages: DataFrame) -> DataFrame:
    """Deduplicate valid messages, keeping the first for each sensor and event time."""
    return first_per_key(valid_messages(messages), READING_KEY_COLUMNS, "message_id")


def with_level_no(readings: DataFrame) -> DataFrame:
    """Add ``level_no``, the level's index in ``CONGESTION_LEVELS``, or null if unrecognised.

    Metrics use this instead of the free-text level to keep shuffle data and state fixed-width.
    """
    when_clauses = " ".join(
        f"WHEN '{level}' THEN {index}" for index, level in enumerate(CONGESTION_LEVELS)
    )
    return readings.withColumn(
        "level_no", F.expr(f"CASE congestion_level {when_clauses} END")
    )


def level_name(level_no: Column) -> Column:
    """Map a ``level_no`` to its congestion level name."""
    return F.get(F.lit(list(CONGESTION_LEVELS)), level_no.cast("int"))


def is_congested() -> Column:
    """Return whether a reading's congestion level is exactly HIGH."""
    return F.col("level_no").eqNullSafe(CONGESTION_LEVELS.index("HIGH"))


def serialize_readings(readings: DataFrame) -> DataFrame:
    """Serialize readings as sensor messages keyed by sensor ID, rounding speeds to two decimals."""
    formatted_df = readings.withColumns(
        {
            "timestamp": utc_text(F.unix_seconds("event_time"), "T"),
            "average_speed": F.bround(F.col("average_speed").cast("double"), 2),
        }
    )
    return formatted_df.select(
        F.col("sensor_id").alias("msg_key"), encode_payload(*PAYLOAD_SCHEMA)
    )


def deserialize_readings(messages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Decode ``serialize_readings`` output, reading speed as a double to preserve its value."""
    return decode_payloads(
        messages, PAYLOAD_SCHEMA | {"average_speed": "double"}
    ).select(
        "fields.sensor_id",
        parse_time(F.col("fields.timestamp"), "T").alias("event_time"),
        *passthrough_cols,
        *[f"fields.{name}" for name in READING_VALUE_COLUMNS],
        "payload",
    )
