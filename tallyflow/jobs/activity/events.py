"""Derive events from activity logs by validating timestamps and deduplicating rows."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.times import parse_time, utc_date
from tallyflow.operators.quality import first_failed_rule, split_valid_invalid
from tallyflow.operators.ranking import latest_per_key
from tallyflow.operators.relate import union_by_name
from tallyflow.plans import storage
from tallyflow.plans.staging import run_concurrently, with_columns_once
from tallyflow.schemas import to_ddl
from tallyflow.sinks.files import replace_partitions
from tallyflow.sources.tables import read_parquet_or_empty

UNKNOWN = "N/A"
SWAP_MARKER_SUFFIX = ".swapped"

EVENT_SCHEMA = {
    "user_id": "bigint",
    "content_id": "bigint",
    "user_action": "string",
    "event_time": "timestamp",
    "device": "string",
    "user_region": "string",
    "session_id": "string",
}
STORED_EVENTS_SCHEMA = {
    **EVENT_SCHEMA,
    "copies_by_landing_day": "map<date, bigint>",
    "event_day": "date",
}
SEEN_EVENTS_SCHEMA = {**EVENT_SCHEMA, "event_day": "date", "load_no": "bigint"}


def coalesce_unknown(name: str) -> Column:
    """Return the named string column with nulls replaced by "N/A"."""
    return F.coalesce(name, F.lit(UNKNOWN)).alias(name)


def is_action(action: str) -> Column:
    """Return a predicate for rows whose ``user_action`` equals ``action``."""
    return F.col("user_action") == action


def event_day() -> Column:
    """Return the UTC date of ``event_time``."""
    return utc_date("event_time").alias("event_day")


def _validate_logs(logs: DataFrame) -> tuple[DataFrame, DataFrame]:
    reason = first_failed_rule(
        {
            "no_time": F.expr("event_ts IS NOT NULL"),
            "bad_time": F.expr("event_time IS NOT NULL"),
        }
    )
    parsed_logs = with_columns_once(logs, event_time=parse_time(F.col("event_ts")))
    return split_valid_invalid(parsed_logs.withColumn("reason", reason))


def parse_valid_logs(logs: DataFrame) -> DataFrame:
    """Return log rows with a valid timestamp, parsed into ``event_time``. Duplicates are kept."""
    valid_logs, _ = _validate_logs(logs)
    return valid_logs


def deduplicate_events(logs: DataFrame) -> DataFrame:
    """Return the distinct events among the valid log rows."""
    return parse_valid_logs(logs).select(*EVENT_SCHEMA).distinct()


def refile(logs: DataFrame, output: str) -> None:
    """Merge logs covering complete ingest dates into the events table, partitioned by event day.

    Only the affected partitions are read and rewritten. Each event stores its row count per ingest
    date, so the merge is idempotent and independent of load order. Rows without a valid timestamp
    are written to ``quarantine``, partitioned by ingest date.

    Directories cannot be swapped atomically, so merged partitions are first staged under ``swaps``.
    If a run is interrupted during the swap, the next run completes it before merging new data.
    """
    valid_logs, invalid_logs = _validate_logs(logs)
    run_concurrently(
        logs.sparkSession,
        partial(_merge_events, valid_logs, f"{output}/events", f"{output}/swaps"),
        partial(
            replace_partitions, invalid_logs, f"{output}/quarantine", ["ingest_date"]
        ),
    )


def _merge_events(valid_logs: DataFrame, path: str, staging_root: str) -> None:
    spark = valid_logs.sparkSession
    for marker in storage.glob_paths(spark, staging_root, "*/_SUCCESS"):
        _swap_partitions(spark, marker.removesuffix("/_SUCCESS"), path)

    event_counts = valid_logs.groupBy(*EVENT_SCHEMA, "ingest_date").agg(
        F.count("*").alias("copies")
    )
    if storage.exists(spark, path):
        # Collect the dates as literals to enable partition pruning (at most one per calendar day).
        affected_days = valid_logs.agg(F.collect_set(utc_date("event_time"))).first()[0]
        existing_counts = (
            read_parquet_or_empty(spark, path, STORED_EVENTS_SCHEMA)
            .filter(F.col("event_day").isin(affected_days))
            .select(
                *EVENT_SCHEMA,
                F.explode("copies_by_landing_day").alias("ingest_date", "copies"),
            )
        )
        event_counts = latest_per_key(
            union_by_name([existing_counts, event_counts]),
            [*EVENT_SCHEMA, "ingest_date"],
            "copies",
        )
    counts_by_date = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("ingest_date", "copies")))
    )
    events = event_counts.groupBy(*EVENT_SCHEMA).agg(
        counts_by_date.alias("copies_by_landing_day")
    )
    staging_path = f"{staging_root}/{uuid.uuid4().hex}"
    events.select("*", event_day()).write.parquet(staging_path)
    _swap_partitions(spark, staging_path, path)
    for temp_path in (staging_path, staging_path + SWAP_MARKER_SUFFIX):
        storage.remove(spark, temp_path)


def _swap_partitions(spark: SparkSession, staging_path: str, path: str) -> None:
    """Overwrite table partitions with those in ``staging_path``, unless its swap marker exists."""
    if not storage.exists(spark, staging_path + SWAP_MARKER_SUFFIX):
        staged_events = read_parquet_or_empty(
            spark, staging_path, STORED_EVENTS_SCHEMA
        ).hint("rebalance", "event_day")
        replace_partitions(staged_events, path, ["event_day"])
        storage.create_marker(spark, staging_path + SWAP_MARKER_SUFFIX)


def read_events(spark: SparkSession, output: str) -> DataFrame:
    """Read the events table, with each event's first ingest date and total occurrence count."""
    return read_parquet_or_empty(
        spark, f"{output}/events", STORED_EVENTS_SCHEMA
    ).selectExpr(
        *EVENT_SCHEMA,
        "event_day",
        "array_min(map_keys(copies_by_landing_day)) AS first_ingest_date",
        "aggregate(map_values(copies_by_landing_day), 0L, (sum, n) -> sum + n) AS copies",
    )


def append_new_events(events: DataFrame, path: str, load_no: int) -> DataFrame:
    """Append the distinct events not seen in earlier loads to the table at ``path``; return them.

    The table is partitioned by event day and load number, and only the affected days are read.
    Replaying a load overwrites its own partitions and returns the same events.
    """
    spark = events.sparkSession
    affected_days = events.agg(F.collect_set(utc_date("event_time"))).first()[0]

    def read_partitions() -> DataFrame:
        partition_paths = [f"{path}/event_day={day}" for day in affected_days]
        reader = spark.read.schema(to_ddl(SEEN_EVENTS_SCHEMA)).option("basePath", path)
        existing_paths = [
            partition
            for partition in partition_paths
            if storage.exists(spark, partition)
        ]
        return (
            reader.parquet(*existing_paths)
            if existing_paths
            else spark.createDataFrame([], to_ddl(SEEN_EVENTS_SCHEMA))
        )

    seen_events = (
        read_partitions().filter(F.col("load_no") < load_no).select(*EVENT_SCHEMA)
    )
    new_events = events.select(*EVENT_SCHEMA).distinct().subtract(seen_events)
    output_df = new_events.select("*", event_day(), F.lit(load_no).alias("load_no"))
    replace_partitions(
        output_df.hint("rebalance", "event_day"), path, ["event_day", "load_no"]
    )
    return read_partitions().filter(F.col("load_no") == load_no).select(*EVENT_SCHEMA)
