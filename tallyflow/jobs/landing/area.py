"""The landing area: ingested source files, partitioned by ingest date.

Under its root, ``logs``, ``metadata``, ``quarantine/logs`` and ``quarantine/metadata`` are Parquet
tables partitioned by year, month and day. ``runs`` records the current run for each day. It is
written last, so an interrupted ingestion can safely be rerun.
"""

from __future__ import annotations

import logging
from contextlib import suppress
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.times import parse_date
from tallyflow.jobs.landing.layouts import (
    DATASET_SCHEMAS,
    LINE_ID_SCHEMA,
    QUARANTINE_SCHEMA,
    validate_lines,
)
from tallyflow.operators.quality import split_valid_invalid
from tallyflow.operators.ranking import latest_per_key
from tallyflow.operators.relate import join_dimension, union_by_name
from tallyflow.plans import storage
from tallyflow.plans.sizing import repartition_if_small
from tallyflow.plans.staging import ScratchTables, materialize, run_concurrently
from tallyflow.sinks.files import replace_partitions, write_table
from tallyflow.sinks.keyed_table import KeyedTable
from tallyflow.sources.csv_files import read_files
from tallyflow.sources.tables import read_parquet_or_empty

log = logging.getLogger(__name__)

DAY_PARTITION_SCHEMA = {
    "ingest_year": "string",
    "ingest_month": "string",
    "ingest_day": "string",
}
DATASET_DAY_KEY = ("dataset", *DAY_PARTITION_SCHEMA)
RUNS_SCHEMA = {
    "dataset": "string",
    **DAY_PARTITION_SCHEMA,
    "run_no": "int",
    "file_count": "bigint",
}


def checked_date(text: str | None) -> str:
    """Return ``text`` if it is a valid date in strict ``YYYY-MM-DD`` format, or raise ``ValueError``."""
    with suppress(ValueError):
        if date.fromisoformat(text or "").isoformat() == text:
            return text
    raise ValueError(
        f"The landing date must be a real date written as YYYY-MM-DD, not {text!r}"
    )


def runs_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the table that tracks the current run for each dataset and day."""
    return KeyedTable(spark, f"{root}/runs", RUNS_SCHEMA, DATASET_DAY_KEY)


def read_landed(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    """Read a dataset's valid records."""
    return read_parquet_or_empty(
        spark,
        f"{root}/{dataset}",
        LINE_ID_SCHEMA | DATASET_SCHEMAS[dataset] | DAY_PARTITION_SCHEMA,
    )


def read_quarantine(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    """Read the quarantined lines from a dataset's current runs."""
    return read_parquet_or_empty(
        spark, f"{root}/quarantine/{dataset}", QUARANTINE_SCHEMA | DAY_PARTITION_SCHEMA
    )


def ingest_daily_files(
    spark: SparkSession,
    ingest_date: str | None,
    paths: dict[str, str],
    root: str,
    run_no: int | None = None,
) -> DataFrame:
    """Ingest each dataset's files for one date and return the landing report for that date.

    ``paths`` maps ``logs`` and ``metadata`` to a file, directory or glob. ``run_no`` defaults to
    the day's next run number, so the load overwrites the existing data.
    """
    date_filter = F.concat_ws("-", *DAY_PARTITION_SCHEMA) == checked_date(ingest_date)
    if not paths or paths.keys() - DATASET_SCHEMAS.keys():
        raise ValueError(
            f"Expected paths for some of {list(DATASET_SCHEMAS)}, got {list(paths)}"
        )
    if run_no is None:
        run_no = 1 + (
            runs_table(spark, root).read(date_filter).agg(F.max("run_no")).first()[0]
            or 0
        )
    run_cols = {"ingest_date": F.lit(ingest_date), "run_no": F.lit(run_no)}
    file_dfs = [
        read_files(spark, path).withColumns({"dataset": F.lit(dataset), **run_cols})
        for dataset, path in paths.items()
    ]
    ingest_files(union_by_name(file_dfs), root)
    return build_landing_report(spark, root).filter(date_filter)


def ingest_files(files_df: DataFrame, root: str) -> None:
    """Ingest any number of runs in one batch, rejecting runs with an invalid date.

    Only the highest-numbered run per dataset and day is parsed, since it would overwrite the
    others. It is skipped too if a higher-numbered run has already been ingested.
    """
    spark = files_df.sparkSession
    date_parts = F.split(parse_date(F.col("ingest_date")).cast("string"), "-")
    incoming_df = files_df.filter(F.col("dataset").isin(*DATASET_SCHEMAS)).withColumns(
        {name: date_parts[index] for index, name in enumerate(DAY_PARTITION_SCHEMA)}
    )
    run_key = [*DATASET_DAY_KEY, "run_no"]
    new_runs_df = (
        incoming_df.dropna(subset=[*DAY_PARTITION_SCHEMA])
        .groupBy(*run_key)
        .agg(F.count("*").alias("file_count"))
    )
    all_runs_df = union_by_name(
        [new_runs_df, runs_table(spark, root).read().drop("file_count")]
    )
    latest_runs_df = latest_per_key(
        all_runs_df, DATASET_DAY_KEY, F.struct("run_no", "file_count")
    )
    runs_df, rejected_count = run_concurrently(
        spark,
        partial(materialize, latest_runs_df.filter("file_count IS NOT NULL")),
        incoming_df.filter("ingest_day IS NULL").count,
    )
    if rejected_count:
        log.warning(
            "Refused %d files whose landing date is not a real YYYY-MM-DD date",
            rejected_count,
        )

    accepted_df = join_dimension(incoming_df, runs_df, run_key, "left_semi")
    accepted_df = repartition_if_small(
        accepted_df.drop("file_name", "ingest_date", "run_no"), "file_id"
    )
    run_concurrently(
        spark,
        *[
            partial(_ingest_dataset, accepted_df, runs_df, root, dataset)
            for dataset in DATASET_SCHEMAS
        ],
    )
    runs_table(spark, root).upsert(runs_df)


def _ingest_dataset(
    files_df: DataFrame, runs_df: DataFrame, root: str, dataset: str
) -> None:
    days_df = runs_df.filter(F.col("dataset") == dataset).select(*DAY_PARTITION_SCHEMA)
    with ScratchTables(files_df.sparkSession) as scratch:
        valid_df, invalid_df = split_valid_invalid(
            scratch.add(validate_lines(files_df, dataset))
        )
        valid_df, invalid_df = valid_df.select(
            *LINE_ID_SCHEMA, *DATASET_SCHEMAS[dataset], *DAY_PARTITION_SCHEMA
        ), invalid_df.select(*QUARANTINE_SCHEMA, *DAY_PARTITION_SCHEMA)
        run_concurrently(
            files_df.sparkSession,
            partial(_overwrite_day_partitions, valid_df, days_df, f"{root}/{dataset}"),
            partial(
                _overwrite_day_partitions,
                invalid_df,
                days_df,
                f"{root}/quarantine/{dataset}",
            ),
        )
    log.info("Landed %s in %s/%s", dataset, root, dataset)


def _overwrite_day_partitions(rows: DataFrame, days: DataFrame, path: str) -> None:
    """Overwrite the partitions in ``days`` with ``rows``, clearing any that have no new rows."""
    spark = rows.sparkSession
    table_existed = storage.exists(spark, path)
    # Rebalance so that tasks do not each write a small file to every partition they touch.
    replace_partitions(
        rows.hint("rebalance", *DAY_PARTITION_SCHEMA), path, [*DAY_PARTITION_SCHEMA]
    )
    if not table_existed:
        return
    # Partitions with no new rows were not overwritten above and may still contain stale data.
    for day in days.subtract(rows.select(*DAY_PARTITION_SCHEMA)).toLocalIterator():
        partition_path = "/".join(
            [path, *(f"{name}={day[name]}" for name in DAY_PARTITION_SCHEMA)]
        )
        if storage.exists(spark, partition_path):
            write_table(rows.drop(*DAY_PARTITION_SCHEMA).limit(0), partition_path)


def build_landing_report(spark: SparkSession, root: str) -> DataFrame:
    """Count the stored rows per dataset and day, and report each partition's path as ``folder``."""
    partition_dirs = [
        F.concat(F.lit(f"{name}="), name) for name in DAY_PARTITION_SCHEMA
    ]
    record_dfs = []
    for dataset in DATASET_SCHEMAS:
        valid_df = read_landed(spark, root, dataset).withColumn(
            "dataset", F.lit(dataset)
        )
        record_dfs.append(
            valid_df.selectExpr(*DATASET_DAY_KEY, "content_id", "1L AS good_rows")
        )
        record_dfs.append(
            read_quarantine(spark, root, dataset).selectExpr(
                *DATASET_DAY_KEY, "1L AS bad_rows"
            )
        )
    return (
        union_by_name([runs_table(spark, root).read(), *record_dfs])
        .groupBy(*DATASET_DAY_KEY)
        .agg(
            F.max("run_no").alias("run_no"),
            F.max("file_count").alias("file_count"),
            F.count("good_rows").alias("good_rows"),
            F.count("bad_rows").alias("bad_rows"),
            F.count_distinct("content_id").alias("content_ids"),
        )
        .filter("run_no IS NOT NULL")
        .withColumn("folder", F.concat_ws("/", F.lit(root), "dataset", *partition_dirs))
    )
