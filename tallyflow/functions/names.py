"""Helpers for column names taken from file headers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Return the column with this exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def deduplicate_names(names: Iterable[str]) -> list[str]:
    """Add a numeric suffix to duplicate names, comparing case-insensitively as Spark does."""
    unique_names: dict[str, str] = {}
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in unique_names:
            suffix += 1
            candidate = f"{name}_{suffix}"
        unique_names[candidate.lower()] = candidate
    return list(unique_names.values())
