"""Builders for small test tables and files. Naive timestamps are UTC."""

from __future__ import annotations

import csv
import io
import json
import warnings
import zipfile
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from tallyflow.schemas import TABLES, Schema

BASE_TIME = datetime(2024, 3, 9, 23, 0)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "float": pa.float32(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``BASE_TIME``."""
    return BASE_TIME + timedelta(seconds=seconds)


def make_arrow_table(schema: Schema, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from the rows with the given schema."""
    arrow_schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in schema.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: Schema, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from the rows with the given schema."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the named tables to the directory as Parquet and return its path."""
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(TABLES[name], rows), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_stored_rows(data_dir: str, table: str) -> list[dict]:
    """Read a stored table's rows without Spark."""
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def make_payload(
    sensor="A", second=0, count=1, speed=50.0, level="LOW", **overrides
) -> str:
    """Build the JSON payload of a sensor message."""
    fields = {
        "sensor_id": sensor,
        "timestamp": timestamp_at(second).isoformat(),
        "vehicle_count": count,
        "average_speed": speed,
        "congestion_level": level,
    }
    return json.dumps(fields | overrides)


def make_csv_bytes(records: Iterable[Iterable], line_terminator: str = "\r\n") -> bytes:
    """Serialize the records as standard CSV."""
    buffer = io.StringIO(newline="")
    csv.writer(buffer, lineterminator=line_terminator).writerows(records)
    return buffer.getvalue().encode()


def make_zip_bytes(*members: tuple[str, bytes]) -> bytes:
    """Build an uncompressed zip archive from (name, content) pairs. Duplicate names are allowed."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive, warnings.catch_warnings(
        action="ignore"
    ):
        for name, data in members:
            archive.writestr(name, data)
    return buffer.getvalue()


def read_exported_csv(
    export_dir: Path | str,
) -> tuple[list[str], list[tuple[str, ...]]]:
    """Read the header and records from all part files of a CSV export without Spark."""
    header, records = [], []
    for part_path in sorted(Path(export_dir).glob("*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            header, *part_records = csv.reader(csv_file)
        records += map(tuple, part_records)
    return header, records


def with_row_counter(df: DataFrame, counter: Accumulator) -> DataFrame:
    """Pass rows through unchanged, incrementing the accumulator each time a row is computed."""

    def count_rows(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)
