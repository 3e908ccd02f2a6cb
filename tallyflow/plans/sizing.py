"""Broadcast and partitioning decisions based on DataFrame size."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# Approximate minimum size of the file split that Spark assigns to a scan task.
MIN_SPLIT_BYTES = 4 * 1024 * 1024
# Split size for scan tasks that buffer rows in memory, where they take many times their on-disk size.
SMALL_SPLIT_BYTES = 16 * 1024 * 1024
MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"


def _default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and triggers no job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def has_full_scan_parallelism(df: DataFrame) -> bool:
    """Check whether the input is large enough to produce a scan task for every core."""
    return estimated_bytes(df) >= _default_parallelism(df) * MIN_SPLIT_BYTES


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by ``keys`` across all cores, which is deterministic under task retries."""
    return df.repartition(_default_parallelism(df), *keys)


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input to parallelize expensive per-row work.

    An input that already uses all cores is returned unchanged, so this never shuffles more than a
    few megabytes per core.
    """
    return df if has_full_scan_parallelism(df) else repartition_by_keys(df, *keys)


def read_with_small_splits(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Read files using ``read_fn``, with about ``SMALL_SPLIT_BYTES`` or one row group per task.

    A file stream looks up the split size on every micro-batch, from the session that created it.
    The files are therefore read in a cloned session, leaving the caller's other scans unaffected.
    The result is returned via a global temp view, so the query still runs in the caller's session.
    """
    if (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        <= SMALL_SPLIT_BYTES
    ):
        return read_fn(spark)
    read_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - read_session.conf.getAll.items():
        read_session.conf.set(name, value)
    read_session.conf.set(MAX_PARTITION_BYTES_CONF, SMALL_SPLIT_BYTES)
    view_name = f"splits_{uuid.uuid4().hex}"
    read_fn(read_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
