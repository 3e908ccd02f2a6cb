"""Brute-force readers for raw files, built on the standard library, to compare the jobs with."""

from __future__ import annotations

import csv
import io
import math
import re
import zipfile
import zlib
from datetime import datetime

from tests.builders import read_stored_rows

DECIMAL_PATTERN = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)


def read_landing_files(data_dir: str, *datasets: str) -> list[dict]:
    """The stored files of the data sets."""
    return [
        file
        for file in read_stored_rows(data_dir, "source_files")
        if file["dataset"] in datasets
    ]


def missing_marks(data_dir: str) -> set[str]:
    """The texts that mean "no value"."""
    entries = read_stored_rows(data_dir, "word_lists")
    return {entry["term"] for entry in entries if entry["list_name"] == "missing"}


def parse_lines(content: bytes) -> list[tuple[int, str, list[str]]]:
    """Every line's number, text and fields."""
    texts = re.split(r"\r?\n", content.decode("utf-8-sig", "replace"))
    return [
        (number, text, next(csv.reader([text])))
        for number, text in enumerate(texts, start=1)
    ]


def records(content: bytes) -> list[list[str]]:
    """The non-empty records, which may span lines."""
    text = io.StringIO(content.decode("utf-8-sig", "replace"), newline="")
    return [record for record in csv.reader(text) if record]


def read_zip_members(content: bytes) -> list[tuple[str, bytes]] | None:
    """The name and content of every file in a zip archive; None if it is damaged."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            found = [member for member in archive.infolist() if not member.is_dir()]
            return [(member.filename, archive.read(member)) for member in found]
    except (zipfile.BadZipFile, zlib.error, EOFError):
        return None


def integer(text: str | None, bits: int = 64) -> int | None:
    """The decimal integer, if it fits that many bits."""
    if not re.fullmatch(r"[+-]?[0-9]+", text or ""):
        return None
    return int(text) if -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1) else None


def decimal(text: str | None) -> float | None:
    """The finite decimal number."""
    return (
        float(text)
        if DECIMAL_PATTERN.fullmatch(text or "") and math.isfinite(float(text))
        else None
    )


def parse_timestamp(
    text: str | None, pattern: str = "%Y-%m-%d %H:%M:%S"
) -> datetime | None:
    """The real time that is written exactly in this pattern."""
    try:
        parsed = datetime.strptime(text or "", pattern)
    except ValueError:
        return None
    return parsed if parsed.strftime(pattern) == text else None
