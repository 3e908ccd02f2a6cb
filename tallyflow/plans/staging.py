"""Staging of intermediate results in shared storage, where they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.plans import storage

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyflow-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subdirectory of the shared directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_dir(spark)}/tallyflow-{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back.

    This truncates the lineage like ``checkpoint()``, but also gives downstream steps column
    pruning, predicate pushdown and accurate size statistics for join planning. The table is
    deleted when the application exits.
    """
    return _write_and_reload(rows, scratch_path(rows.sparkSession, "stage"))


def _write_and_reload(rows: DataFrame, new_path: str) -> DataFrame:
    rows.write.mode("errorifexists").parquet(new_path)
    storage.remove_at_exit(rows.sparkSession, new_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(new_path)


class ScratchTables(AbstractContextManager):
    """Context manager that stages tables like ``materialize`` and deletes them on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._paths: list[str] = []

    def add(self, rows: DataFrame) -> DataFrame:
        """Materialize the DataFrame, keeping the previous tables."""
        path = scratch_path(self._spark, "stage")
        staged_df = _write_and_reload(rows, path)
        self._paths.append(path)
        return staged_df

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the next iteration's result, then delete the previous tables."""
        staged_df = self.add(rows)
        while len(self._paths) > 1:
            storage.remove(self._spark, self._paths.pop(0))
        return staged_df

    def __exit__(self, *_exc_info: object) -> None:
        while self._paths:
            storage.remove(self._spark, self._paths.pop())


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame while it is written to multiple sinks. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Predicate pushdown duplicates a derived column's expression for every reference in a filter.
    Filters on generator output are not pushed down, so the columns come from a one-row generator.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return rows.select("*", F.inline(F.array(F.struct(*fields))))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
