"""Parallel extraction of zip archives."""

from __future__ import annotations

import hashlib
import io
import re
import sys
import zipfile
from collections.abc import Iterator
from typing import IO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyflow.functions.delimited import RECORD

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Spark reads tables in batches of 4,096 rows, so parts must be small for a batch to fit in memory.
PART_BYTES = 32 * 1024
BATCH_BYTES = 16 * 1024 * 1024

MEMBER_PARTS_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "member_no": pa.int32(),
        "status": pa.string(),
        "member_name": pa.string(),
        "size_bytes": pa.int64(),
        "sha256": pa.string(),
        "part_no": pa.int32(),
        "csv_header": pa.binary(),
        "content": pa.binary(),
    }
)

_FIRST_RECORD = re.compile(rf"[\r\n]*+{RECORD}(?:\r?\n)?".encode())
_WHOLE_RECORDS = re.compile(rf"(?:{RECORD}\r?\n)*+".encode())


def extract_archives(archives_df: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Extract the archives in ``file_bytes``, splitting each member into one or more parts.

    Members are streamed in parts of about ``part_bytes``, so they do not have to fit in memory.
    CSV members are split on record boundaries, so each part can be parsed independently. An
    archive with any read error produces a single row with status ``unreadable``.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, buffered_bytes = [], 0
            for file_id, archive in zip(*batch.columns):
                for row in _iter_archive_parts(archive.as_py(), part_bytes):
                    rows.append({"file_id": file_id.as_py(), **row})
                    buffered_bytes += len(row.get("content", b""))
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, MEMBER_PARTS_SCHEMA)
                        rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, MEMBER_PARTS_SCHEMA)

    input_df = archives_df.select("file_id", "file_bytes")
    return input_df.mapInArrow(extract_batches, from_arrow_schema(MEMBER_PARTS_SCHEMA))


def list_members(parts_df: DataFrame) -> DataFrame:
    """Return one row per extracted member or unreadable archive."""
    return parts_df.where("part_no = 0").drop("part_no", "csv_header", "content")


def csv_member_files(parts_df: DataFrame, member_name: str) -> DataFrame:
    """Return each part of the CSV members with this name as a standalone CSV file with a header."""
    file_bytes = F.expr(
        "IF(part_no = 0, content, concat(csv_header, content)) AS file_bytes"
    )
    return parts_df.where(F.col("member_name") == member_name).select(
        "file_id", "member_name", file_bytes
    )


def _iter_archive_parts(content: bytes, part_bytes: int) -> Iterator[dict]:
    # Read every member before emitting any, so a corrupt archive produces no partial output.
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        members = [member for member in archive.infolist() if not member.is_dir()]
        checksums = [_compute_checksum(archive.open(member)) for member in members]
    except MemoryError:
        raise
    except Exception:
        # Corruption can raise anything from a decompressor-specific error to an invalid seek.
        yield {"member_no": 0, "status": "unreadable", "part_no": 0}
        return

    for member_no, (member, checksum) in enumerate(zip(members, checksums), start=1):
        row = {
            "member_no": member_no,
            "status": "extracted",
            "member_name": member.filename,
        }
        is_csv = member.filename.lower().endswith(".csv")
        for part_no, part in enumerate(
            _parts(archive.open(member), part_bytes, is_csv)
        ):
            if is_csv and part_no == 0:
                row["csv_header"] = _FIRST_RECORD.match(part).group()
            yield {**row, **checksum, "part_no": part_no, "content": part}


def _compute_checksum(member: IO[bytes]) -> dict:
    digest = hashlib.file_digest(member, "sha256")
    return {"size_bytes": member.tell(), "sha256": digest.hexdigest()}


def _parts(member: IO[bytes], part_bytes: int, is_csv: bool) -> Iterator[bytes]:
    buffer = member.read(part_bytes)
    # The read size doubles while a record exceeds it, which limits rescans of long records.
    while block := member.read(max(part_bytes, len(buffer) - part_bytes)):
        split_at = _WHOLE_RECORDS.match(buffer).end() if is_csv else len(buffer)
        if split_at:
            yield buffer[:split_at]
        buffer = buffer[split_at:] + block
    yield buffer
