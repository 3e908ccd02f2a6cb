"""Writers for Parquet tables and CSV exports. Each task writes its own part file."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter

from tallyflow.plans import storage

log = logging.getLogger(__name__)

# Standard CSV: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Matches Spark's part files, success markers, checksums and temporary directories.
OUTPUT_FILES_GLOB = (
    "{part-[0-9]*,.part-[0-9]*.crc,_SUCCESS,._SUCCESS.crc,_temporary,__magic*}"
)


def _safe_overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising if the path holds anything but Spark output."""
    count_matches = partial(storage.count_entries, rows.sparkSession, path)
    if storage.is_file(rows.sparkSession, path) or count_matches("*") > count_matches(
        OUTPUT_FILES_GLOB
    ):
        raise FileExistsError(
            f"{path} is not just the output of a job, so it is not replaced"
        )
    return rows.write.mode("overwrite")


def write_table(rows: DataFrame, path: str, **options: str | int) -> DataFrame:
    """Write the rows as Parquet, overwriting previous output, and return the written table."""
    _safe_overwrite_writer(rows, path).options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_csv(
    rows: DataFrame, path: str, column_headers: Mapping[str, str] | None = None
) -> None:
    """Write the rows as CSV with a header, overwriting previous output.

    ``column_headers`` selects and orders the columns, and maps each to its header name.
    """
    if column_headers:
        rows = rows.select(*column_headers).toDF(*column_headers.values())
    _safe_overwrite_writer(rows, path).options(**CSV_DIALECT, lineSep="\n").csv(path)


def write_lines(lines_df: DataFrame, path: str) -> DataFrame:
    """Write a single string column as text, overwriting previous output, and read it back."""
    _safe_overwrite_writer(lines_df, path).text(path)
    return lines_df.sparkSession.read.text(path, lineSep="\n").toDF(*lines_df.columns)


def replace_partitions(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``rows``, using dynamic partition overwrite."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)


def write_if_not_empty(rows: DataFrame, path: str) -> DataFrame:
    """Like ``write_table``, but log a warning and keep the existing output if ``rows`` is empty."""
    if rows.isEmpty():
        log.warning("No rows, so nothing was written to %s", path)
        return rows
    return write_table(rows, path)
