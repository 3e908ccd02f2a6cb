"""Versioned output that is fully rewritten without exposing partial results to readers."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from tallyflow.plans import storage


@dataclass(frozen=True)
class VersionedOutput:
    """Numbered version directories that Spark writes under ``path``. Readers use the latest.

    Every write attempt uses a new directory, which is committed once it has a ``_SUCCESS`` marker.
    If ``keep`` is set, the writer retains only that many of its own most recent versions; versions
    from earlier runs are never deleted. Assumes a single writer at a time.
    """

    spark: SparkSession
    path: str
    keep: int | None = None
    _written: list[str] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    def complete(self) -> dict[int, str]:
        """Return the directory of each committed version, keyed by 1-based version number."""
        markers = storage.glob_paths(self.spark, self.path, "version-*/_SUCCESS")
        dir_names = [marker.split("/")[-2] for marker in markers]
        return {int(name.split("-")[1]): f"{self.path}/{name}" for name in dir_names}

    def latest(self) -> str | None:
        """Return the directory of the latest committed version, or None if there is none."""
        version_dirs = self.complete()
        return version_dirs[max(version_dirs)] if version_dirs else None

    def add(self, write_fn: Callable[[str], None]) -> int:
        """Write the next version to a new directory with ``write_fn`` and return its number."""
        version = max(self.complete(), default=0) + 1
        version_dir = f"{self.path}/version-{version}-{uuid.uuid4().hex}"
        write_fn(version_dir)
        self._written.append(version_dir)
        while self.keep and len(self._written) > self.keep:
            storage.remove(self.spark, self._written.pop(0))
        return version
