"""Helpers for starting streaming queries and awaiting their termination."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyflow.plans import storage
from tallyflow.sinks.keyed_table import KeyedTable
from tallyflow.sources.bus import parse_kafka_location

log = logging.getLogger(__name__)

POLL_INTERVAL_SECONDS = 5
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# A task buffers all of a batch's keys for its partition, at about 30 times their size on disk.
BACKLOG_BYTES_PER_PARTITION = 8 * 1024 * 1024

# Applied to each stream unless already set on the session.
STREAM_DEFAULTS = {
    # Keep state on disk and upload only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # With a single stateful operator, late rows are filtered by the current watermark rather than
    # the previous one.
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
# Additional defaults for backlogs that need more partitions than there are cores.
LARGE_BACKLOG_DEFAULTS = {
    # Share one off-heap memory budget across an executor's state stores. Avoid ``unloadOnCommit``:
    # once another stream has run, Spark's maintenance thread closes such stores mid-task.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Flush the store's write buffer on commit, and avoid replaying a full changelog on restart.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
}


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location, output location, trigger and partitioning of a streaming job.

    With an ``interval``, such as ``"15 seconds"``, the job runs until it is stopped. Without
    one it processes the available data and exits; the next run resumes from the checkpoint.

    ``state_partitions`` is fixed in the checkpoint on the first run, so size it for the largest
    cluster the job will run on. It defaults to the session's shuffle partition count or
    ``backlog_partitions``, whichever is greater.
    """

    checkpoint: str
    output: str
    interval: str | None = None
    state_partitions: int | None = None
    backlog_partitions: int = 0

    def sized_for(self, spark: SparkSession, source: str) -> StreamRun:
        """Return this config with ``backlog_partitions`` sized for the files at ``source``.

        A backlog runs as one batch, since splitting it could put rows behind the watermark, so the
        partition count scales with its size. Kafka topics and runs with an ``interval`` have no
        known size and leave the config unchanged.
        """
        if self.interval or parse_kafka_location(source):
            return self
        backlog_bytes = storage.total_bytes(spark, source)
        return replace(
            self,
            backlog_partitions=math.ceil(backlog_bytes / BACKLOG_BYTES_PER_PARTITION),
        )


@dataclass
class StreamMetrics:
    """Cumulative progress metrics for streaming queries.

    If a query pre-aggregates by key before its state store, ``late_rows`` counts duplicates once.
    """

    batches: int = 0
    input_rows: int = 0
    late_rows: int = 0
    _last_batch: dict[str, int] = field(default_factory=dict, repr=False, compare=False)

    def catch_up(self, query: StreamingQuery) -> None:
        """Record and log the non-empty batches that the query has completed since the last call."""
        for progress in query.recentProgress:
            if progress.numInputRows and progress.batchId > self._last_batch.get(
                query.id, -1
            ):
                self._last_batch[query.id] = progress.batchId
                input_rows = progress.numInputRows
                late_rows = sum(
                    op.numRowsDroppedByWatermark for op in progress.stateOperators
                )
                log.info(
                    "Batch %d read %d rows and dropped %d as late",
                    progress.batchId,
                    input_rows,
                    late_rows,
                )
                self.batches += 1
                self.input_rows += input_rows
                self.late_rows += late_rows


@contextmanager
def _apply_stream_settings(spark: SparkSession, config: StreamRun) -> Iterator[None]:
    """Temporarily apply the streaming settings. A query copies the session conf when it starts."""
    is_large_backlog = config.backlog_partitions > spark.sparkContext.defaultParallelism
    defaults = STREAM_DEFAULTS | (LARGE_BACKLOG_DEFAULTS if is_large_backlog else {})
    original_conf = {
        name: spark.conf.get(name, None) for name in (*defaults, SHUFFLE_PARTITIONS_KEY)
    }
    overrides = {
        name: value for name, value in defaults.items() if original_conf[name] is None
    }
    if config.state_partitions:
        overrides[SHUFFLE_PARTITIONS_KEY] = str(config.state_partitions)
    elif config.backlog_partitions > int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)):
        overrides[SHUFFLE_PARTITIONS_KEY] = str(config.backlog_partitions)
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in overrides:
            if original_conf[name] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original_conf[name])


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, config: StreamRun
) -> StreamingQuery:
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    with _apply_stream_settings(spark, config):
        return writer.trigger(**trigger).start(checkpointLocation=checkpoint)


def start_upsert_stream(
    stream_df: DataFrame,
    table: KeyedTable,
    config: StreamRun,
    prepare: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    after_batch: Callable[[int], None] = lambda version: None,
) -> StreamingQuery:
    """Upsert each micro-batch into the table with exactly-once semantics.

    ``prepare`` transforms a batch into table rows. ``after_batch`` is called with the table version
    after the commit, and again if the batch is replayed. Empty batches, such as those Spark runs
    only to evict expired state, do not create a version.
    """
    spark = table.spark
    checkpoint = f"{config.checkpoint}/{table.path.rsplit('/', 1)[-1]}"
    if not storage.exists(spark, checkpoint) and table.versions():
        raise ValueError(
            f"{table.path} was not written from the checkpoint {config.checkpoint}"
        )

    query: StreamingQuery | None = None

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Counting a no-data batch is enough to trigger state eviction, and avoids a write.
        if query and not query.status["isDataAvailable"] and not batch_df.count():
            return
        # Claim a version for the batch before writing, so a replay reuses the same version.
        claim_prefix = f"{checkpoint}/claims/{batch_id}-for-"
        version = table.versions()
        if storage.exists(spark, f"{claim_prefix}{version - 1}"):
            version -= 1
        elif not storage.exists(spark, f"{claim_prefix}{version}"):
            storage.create_marker(spark, f"{claim_prefix}{version}")
        if table.upsert(prepare(batch_df), version, unless_empty=True):
            after_batch(version)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    query = _start_query(spark, writer, checkpoint, config)
    return query


def start_append_stream(
    stream_df: DataFrame, name: str, config: StreamRun
) -> StreamingQuery:
    """Append a stateless stream to the Parquet directory ``<output>/<name>``, exactly once."""
    writer = stream_df.writeStream.format("parquet").option(
        "path", f"{config.output}/{name}"
    )
    return _start_query(
        stream_df.sparkSession, writer, f"{config.checkpoint}/{name}", config
    )


def await_queries(*queries: StreamingQuery) -> StreamMetrics:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    metrics = StreamMetrics()
    active_queries = list(queries)
    try:
        while active_queries:
            for query in tuple(active_queries):
                if query.awaitTermination(POLL_INTERVAL_SECONDS):
                    active_queries.remove(query)
                metrics.catch_up(query)
    finally:
        for query in active_queries:
            query.stop()
    return metrics
