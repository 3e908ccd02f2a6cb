"""Data quality audits for rejected, duplicate, late and missing messages in the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.times import DAY, HOUR, MINUTE, floor_time, seconds_between
from tallyflow.jobs.traffic.readings import (
    ALLOWED_LATENESS,
    READING_KEY_COLUMNS,
    READING_VALUE_COLUMNS,
    validate_messages,
    valid_messages,
)
from tallyflow.operators.ordered import frame_before_current_row, find_gaps
from tallyflow.operators.relate import join_dimension
from tallyflow.plans.staging import materialize

OUTAGE_THRESHOLD_SECONDS = 10 * MINUTE

# Limits each window partition to 131,072 rows, however the 64-bit offsets are distributed.
OFFSET_BLOCK_SIZES = (2**16, 2**32, 2**48)


def summarise_feed_quality(messages: DataFrame) -> DataFrame:
    """Count rejected, kept, resent and conflicting messages per sender and hour."""
    validated = materialize(
        validate_messages(messages).select(
            "message_id",
            "msg_key",
            floor_time("received_at", HOUR).alias("received_hour"),
            F.expr("reason IS NULL AS is_valid"),
            *READING_KEY_COLUMNS,
            *READING_VALUE_COLUMNS,
        )
    )
    # Only readings with duplicates need to be joined back to their messages for comparison.
    reading_values = F.struct(*READING_VALUE_COLUMNS)
    duplicated_readings = (
        validated.filter("is_valid")
        .groupBy(*READING_KEY_COLUMNS)
        .agg(
            F.min("message_id").alias("kept_id"),
            F.min_by(reading_values, "message_id").alias("kept_values"),
            F.count("*").alias("sendings"),
        )
        .filter("sendings > 1")
    )
    is_duplicate = F.expr("is_valid AND coalesce(message_id != kept_id, false)")
    values_match = reading_values.eqNullSafe(F.col("kept_values"))
    return (
        join_dimension(validated, duplicated_readings, READING_KEY_COLUMNS)
        .groupBy("msg_key", "received_hour")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(~F.col("is_valid")).alias("rejected"),
            F.count_if(F.col("is_valid") & ~is_duplicate).alias("kept"),
            F.count_if(is_duplicate & values_match).alias("resent"),
            F.count_if(is_duplicate & ~values_match).alias("conflicting"),
        )
    )


def find_late_arrivals(
    messages: DataFrame, lateness: int = ALLOWED_LATENESS
) -> DataFrame:
    """Return valid messages that arrive at least ``lateness`` seconds behind the high watermark.

    The high watermark is the maximum event time of all previously received valid messages. It is
    first computed per arrival minute, which rules out most messages, and then exactly within each
    minute for the remaining candidates.
    """
    arrivals = materialize(
        valid_messages(messages).select(
            "message_id", *READING_KEY_COLUMNS, "received_at"
        )
    ).withColumn("minute", floor_time("received_at", MINUTE))

    # The only unpartitioned window processes one row per minute, regardless of message volume.
    minute_watermarks = (
        arrivals.groupBy("minute")
        .agg(F.max("event_time").alias("peak"))
        .withColumn(
            "carried",
            F.max("peak").over(frame_before_current_row(Window.orderBy("minute"))),
        )
    )
    candidates = join_dimension(arrivals, minute_watermarks, ["minute"]).filter(
        seconds_between("event_time", F.greatest("carried", "peak")) >= lateness
    )

    # Among messages with the same event time, only the first to arrive can advance the watermark.
    first_arrivals = arrivals.groupBy("event_time").agg(
        F.min("received_at").alias("received_at")
    )
    minute_window = Window.partitionBy(floor_time("received_at", MINUTE)).orderBy(
        "received_at"
    )
    intra_minute_watermarks = (
        first_arrivals.unionByName(candidates.select("event_time", "received_at"))
        .groupBy("received_at")
        .agg(F.max("event_time").alias("newest"))
        .select(
            "received_at",
            F.max("newest")
            .over(frame_before_current_row(minute_window))
            .alias("raised"),
        )
    )
    lag_seconds = seconds_between("event_time", F.greatest("carried", "raised"))
    return (
        join_dimension(candidates, intra_minute_watermarks, ["received_at"])
        .select(
            "message_id",
            *READING_KEY_COLUMNS,
            "received_at",
            lag_seconds.alias("seconds_behind"),
        )
        .filter(F.col("seconds_behind") >= lateness)
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the missing offset ranges in each message bus partition."""
    offsets = messages.groupBy("bus_partition", "bus_offset").agg(
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return (
        find_gaps(
            offsets,
            ["bus_partition"],
            "bus_offset",
            "bus_offset",
            1,
            OFFSET_BLOCK_SIZES,
        )
        .filter("following IS NOT NULL")
        .selectExpr(
            "bus_partition",
            "bus_offset + 1 AS first_missing",
            "following.bus_offset - 1 AS last_missing",
            "following.bus_offset - bus_offset - 1 AS missing_count",
            "last_received AS received_before",
            "following.first_received AS received_after",
        )
    )


def find_sensor_outages(
    messages: DataFrame, threshold_seconds: int = OUTAGE_THRESHOLD_SECONDS
) -> DataFrame:
    """Return each sensor's outages. ``silent_until`` is null if one lasts to the end of the feed.

    An outage cannot fit inside a time bucket of ``threshold_seconds``, so only each bucket's first
    and last timestamps are shuffled, and no separate deduplication step is needed.
    """
    event_seconds = F.unix_seconds("event_time")
    bucket_bounds = (
        valid_messages(messages)
        .groupBy("sensor_id", floor_time("event_time", threshold_seconds).alias("slot"))
        .agg(F.min(event_seconds).alias("first"), F.max(event_seconds).alias("last"))
        .drop("slot")
    )
    gaps = materialize(
        find_gaps(
            bucket_bounds, ["sensor_id"], "first", "last", threshold_seconds, [30 * DAY]
        )
    )
    end_of_feed = gaps.agg(F.max("last")).scalar()
    return gaps.select(
        "sensor_id",
        F.timestamp_seconds("last").alias("silent_from"),
        F.timestamp_seconds("following.first").alias("silent_until"),
        (F.coalesce("following.first", end_of_feed) - F.col("last")).alias(
            "silent_seconds"
        ),
    ).filter(F.col("silent_seconds") > threshold_seconds)
