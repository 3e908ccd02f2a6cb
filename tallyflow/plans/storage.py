"""File operations for any Hadoop-compatible file system."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Check whether the path is an existing file rather than a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def count_entries(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the files and directories in ``folder`` that match the glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return len(fs.globStatus(hadoop_path) or ())


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths of the files and directories in ``folder`` that match the glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def total_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size of all files at or under the paths that match the glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(hadoop_path) or ()
    return sum(fs.getContentSummary(status.getPath()).getLength() for status in matches)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def remove(spark: SparkSession, owned_dir: str) -> None:
    """Recursively delete a directory created by this application."""
    fs, hadoop_path = _resolve_hadoop_path(spark, owned_dir)
    fs.delete(hadoop_path, True)


def remove_at_exit(spark: SparkSession, owned_dir: str) -> None:
    """Register a directory just created by this application for deletion on exit."""
    fs, hadoop_path = _resolve_hadoop_path(spark, owned_dir)
    fs.deleteOnExit(hadoop_path)
