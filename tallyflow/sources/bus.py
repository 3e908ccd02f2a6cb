"""Message bus readers for a Kafka topic or a directory of Parquet files that simulates one."""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.plans.sizing import (
    repartition_by_keys,
    has_full_scan_parallelism,
    read_with_small_splits,
)
from tallyflow.plans.staging import with_columns_once
from tallyflow.schemas import TRAFFIC_MESSAGES, Schema, to_ddl
from tallyflow.sources.tables import read_parquet_or_empty, stream_parquet

PARTITION_BITS = 16
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_kafka_location(location: str) -> tuple[str, str] | None:
    """Parse ``kafka://host:port/topic`` into servers and topic. Return None for other schemes."""
    url = urlsplit(location)
    if url.scheme != "kafka":
        return None
    topic = url.path.strip("/")
    if not url.netloc or not topic:
        raise ValueError(f"Expected kafka://host:port/topic, got {location!r}")
    return url.netloc, topic


def kafka_reader_options(servers: str, topic: str) -> dict[str, str]:
    """Return Kafka reader options that tolerate expired or lost offsets."""
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "failOnDataLoss": "false",
    }


def normalize_kafka_records(records_df: DataFrame) -> DataFrame:
    """Map Kafka records to the stored message schema. IDs increase within each Kafka partition."""
    return records_df.select(
        (F.shiftleft("offset", PARTITION_BITS) + F.col("partition")).alias(
            "message_id"
        ),
        F.col("partition").cast("bigint").alias("bus_partition"),
        F.col("offset").alias("bus_offset"),
        F.col("timestamp").alias("received_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
    )


def stream_messages(
    spark: SparkSession, location: str, backlog_only: bool = False, **options: str
) -> DataFrame:
    """Stream a topic from its latest offsets, or a directory from its first file.

    Messages are parsed in the tasks that read them, so hot Kafka partitions are split into offset
    ranges. Files are read in small splits because a task buffers all of its readings to
    deduplicate them. A run that processes only the existing files (``backlog_only``) knows its
    input size, and repartitions the input if the scan is too small to use all cores.
    """
    if kafka_source := parse_kafka_location(location):
        num_cores = spark.sparkContext.defaultParallelism
        defaults = {
            **kafka_reader_options(*kafka_source),
            "startingOffsets": "latest",
            "minPartitions": num_cores,
        }
        return normalize_kafka_records(
            spark.readStream.format("kafka").options(**defaults | options).load()
        )
    messages_df = read_with_small_splits(
        spark,
        lambda session: stream_parquet(session, location, TRAFFIC_MESSAGES, **options),
    )
    if backlog_only and not has_full_scan_parallelism(
        read_parquet_or_empty(spark, location, TRAFFIC_MESSAGES)
    ):
        return repartition_by_keys(messages_df, "message_id")
    return messages_df


def read_payloads(spark: SparkSession, location: str) -> DataFrame:
    """Batch-read the ``msg_key`` and ``payload`` of all messages in a topic or directory."""
    kafka_source = parse_kafka_location(location)
    if kafka_source is None:
        return spark.read.schema("msg_key string, payload string").parquet(location)
    records_df = (
        spark.read.format("kafka").options(**kafka_reader_options(*kafka_source)).load()
    )
    return normalize_kafka_records(records_df).select("msg_key", "payload")


def decode_payloads(messages_df: DataFrame, schema: Schema) -> DataFrame:
    """Parse ``payload`` into a ``fields`` struct, which is null unless it is exactly one JSON object.

    A type mismatch nulls only the affected field. Plain ``from_json`` ignores trailing text and
    cannot distinguish ``{}`` from malformed input. Parsing the payload as the first element of a
    two-element array solves both problems in one pass. The second element is a sentinel holding
    the payload's hash, so a payload that closes the array itself cannot forge it.
    """
    payload_hash = F.xxhash64("payload")
    json_array = F.concat(
        F.lit("["),
        "payload",
        F.lit(',{"_seal":'),
        payload_hash.cast("string"),
        F.lit("}]"),
    )
    elements = F.from_json(
        json_array,
        f"array<struct<{to_ddl(schema)}, _seal bigint>>",
        STRICT_JSON_OPTIONS,
    )
    is_valid = F.expr("size(_elements) = 2 AND _elements[1]._seal = _seal")
    fields = F.when(is_valid, F.col("_elements")[0]).dropFields("_seal")
    parsed_df = with_columns_once(messages_df, _elements=elements, _seal=payload_hash)
    return parsed_df.select(*messages_df.columns, fields.alias("fields"))
