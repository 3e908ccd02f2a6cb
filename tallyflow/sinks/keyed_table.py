"""A Parquet table with one row per key and atomic upserts."""

from __future__ import annotations

import time
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators.ranking import latest_per_key
from tallyflow.operators.relate import union_by_name
from tallyflow.plans import storage
from tallyflow.schemas import Schema, to_ddl

FOLD = 16
# How long to retain a directory after compaction supersedes it, so in-flight reads can finish.
GRACE_SECONDS = 3600


def only_new_keys(rows: DataFrame) -> DataFrame:
    """Return the rows unchanged. Use as ``merge`` when no key is ever written twice."""
    return rows


def _live_ranges(num_versions: int) -> list[range]:
    """Return the fewest stored ranges covering the first ``num_versions`` versions, oldest first."""
    ranges, start = [], 0
    while start < num_versions:
        size = 1
        while start + size * FOLD <= num_versions:
            size *= FOLD
        ranges.append(range(start, start + size))
        start += size
    return ranges


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read Parquet table with one row per key.

    Each upsert writes only the changed keys to a new directory, followed by a commit marker.
    Readers see only committed directories, so an interrupted write leaves the table unchanged.
    Every ``FOLD`` directories spanning the same number of versions are compacted into one, which
    keeps reads fast. A writer deletes superseded directories after a grace period, but only those
    it wrote itself. Concurrent writers are not supported.

    ``merge`` reduces rows to one per key, and its result must not depend on how they were grouped
    in earlier merges. Without it, keys must be unique within each upsert and the last write wins.
    """

    spark: SparkSession
    path: str
    schema: Schema
    keys: Sequence[str]
    merge: Callable[[DataFrame], DataFrame] | None = None
    # Version ranges written by this writer, mapped to the time compaction superseded them.
    _written: dict[range, float | None] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def versions(self) -> int:
        """Return the number of committed upserts, which is also the next version number."""

        def is_missing(version: int) -> bool:
            return not storage.exists(self.spark, self._marker(version))

        bound = 1
        while not is_missing(bound - 1):
            bound *= 2
        return bisect_left(range(bound - 1), True, lo=bound // 2, key=is_missing)

    def upsert(
        self, rows: DataFrame, version: int | None = None, unless_empty: bool = False
    ) -> bool:
        """Upsert the rows. Streams pass ``version`` to make batch replays idempotent.

        Return whether the version is committed. With ``unless_empty``, empty upserts are skipped.
        """
        next_version = self.versions()
        if version == next_version - 1:
            # A stream commits its state only if the replayed batch is consumed.
            rows.write.format("noop").mode("append").save()
            return True
        if version not in (None, next_version):
            raise ValueError(
                f"{self.path} expects version {next_version}, not {version}"
            )

        new_range = range(next_version, next_version + 1)
        self._write(self.merge(rows) if self.merge else rows, new_range)
        if unless_empty and self.changes(next_version).isEmpty():
            self._remove(new_range)
            return False
        compacted_range = _live_ranges(next_version + 1)[-1]
        if compacted_range != new_range:
            ranges = [
                r
                for r in _live_ranges(next_version)
                if r.start >= compacted_range.start
            ]
            self._write(self._combine([*ranges, new_range]), compacted_range)
        storage.create_marker(self.spark, self._marker(next_version))
        self._retire_covered(next_version)
        return True

    def read(
        self,
        key_filter: Column | None = None,
        before: int | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version ``before``.

        Only keys that match ``key_filter`` and appear in ``among`` are merged and returned.
        """

        def filter_keys(rows: DataFrame) -> DataFrame:
            rows = rows if key_filter is None else rows.filter(key_filter)
            return (
                rows
                if among is None
                else rows.join(among, list(self.keys), "left_semi")
            )

        return self._combine(
            _live_ranges(self.versions() if before is None else before), filter_keys
        )

    def changes(self, version: int) -> DataFrame:
        """Return the rows written by a single upsert, one per key."""
        return self._scan([range(version, version + 1)])

    def _combine(
        self,
        ranges: list[range],
        filter_keys: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        if len(ranges) <= 1:
            return filter_keys(self._scan(ranges)).select(*self.schema)
        if self.merge:
            return self.merge(filter_keys(self._scan(ranges))).select(*self.schema)
        versioned_dfs = [
            self._scan([r]).withColumn("_version", F.lit(r.start)) for r in ranges
        ]
        return latest_per_key(
            filter_keys(union_by_name(versioned_dfs)), self.keys, "_version"
        ).select(*self.schema)

    def _scan(self, ranges: list[range]) -> DataFrame:
        return self.spark.read.schema(to_ddl(self.schema)).parquet(
            *map(self._folder, ranges)
        )

    def _write(self, rows: DataFrame, version_range: range) -> None:
        cast_exprs = [
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in self.schema.items()
        ]
        rows.selectExpr(*cast_exprs).write.mode("overwrite").parquet(
            self._folder(version_range)
        )
        self._written[version_range] = None

    def _retire_covered(self, version: int) -> None:
        """Delete this writer's directories once neither readers nor a replay of ``version`` need them."""
        retained = {
            *_live_ranges(version),
            range(version, version + 1),
            *_live_ranges(version + 1),
        }
        now = time.monotonic()
        for version_range in self._written.keys() - retained:
            self._written[version_range] = self._written[version_range] or now
            if now - self._written[version_range] >= GRACE_SECONDS:
                self._remove(version_range)

    def _remove(self, version_range: range) -> None:
        del self._written[version_range]
        storage.remove(self.spark, self._folder(version_range))

    def _folder(self, version_range: range) -> str:
        return f"{self.path}/versions-{version_range.start}-{version_range.stop - 1}"

    def _marker(self, version: int) -> str:
        return f"{self.path}/_completed/{version}"
