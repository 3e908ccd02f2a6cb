"""Readers for stored Parquet tables, each a file or directory named ``<table>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyflow.plans import storage
from tallyflow.schemas import TABLES, Schema, to_ddl

MOST_SETTING_TERMS = 100_000


@dataclass(frozen=True)
class WordLists:
    """Word lists that configure the text and profiling jobs."""

    keywords: tuple[str, ...] = ()
    stop_words: tuple[str, ...] = ()
    missing_marks: tuple[str, ...] = ()


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a stored table with its declared schema."""
    return spark.read.schema(to_ddl(TABLES[table])).parquet(
        get_table_path(data_dir, table)
    )


def read_parquet_or_empty(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist yet."""
    paths = [path] if storage.exists(spark, path) else []
    return spark.read.schema(to_ddl(schema)).parquet(*paths)


def stream_parquet(
    spark: SparkSession, path: str, schema: Schema, **options: str
) -> DataFrame:
    """Read a Parquet file or directory as a stream that processes each new file once."""
    if storage.is_file(spark, path):
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        path = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(to_ddl(schema)).options(**options).parquet(path)


def read_word_lists(spark: SparkSession, data_dir: str) -> WordLists:
    """Collect the word lists to the driver. They are configuration and are inlined into queries."""
    entries = read_table(spark, data_dir, "word_lists").take(MOST_SETTING_TERMS + 1)
    if len(entries) > MOST_SETTING_TERMS:
        raise ValueError(
            f"word_lists holds settings and may have {MOST_SETTING_TERMS} terms"
        )

    def get_terms(list_name: str) -> tuple[str, ...]:
        return tuple(
            sorted({entry.term for entry in entries if entry.list_name == list_name})
        )

    return WordLists(get_terms("keyword"), get_terms("stop"), get_terms("missing"))
