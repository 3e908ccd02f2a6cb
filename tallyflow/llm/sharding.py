"""Size-balanced sharding based on fixed virtual slots.

Each record's key hashes to a fixed virtual slot. A small, versioned map assigns slots to shards, so
rebalancing updates the map and moves only the reassigned slots. Everything uses the DataFrame API;
the unpartitioned windows process only one row per slot.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.functions.names import column, deduplicate_names
from tallyflow.operators.relate import union_by_name
from tallyflow.plans.staging import ScratchTables
from tallyflow.sinks.editions import VersionedOutput

# Limits the size of the map, which is broadcast and is updated in a single task.
MAX_SLOTS = 2**20


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard map stored under ``path``. Supports one writer at a time.

    Records are assigned by their ``key`` column and weighted by their ``size`` column. Records with
    equal keys, including null, share a slot, so the key should be nearly unique. A null size counts
    as 0. Shard sizes are balanced to within roughly the size of one slot.
    """

    spark: SparkSession
    path: str
    key: str = "doc_id"
    size: str = "size"
    slots: int = 4096

    def __post_init__(self) -> None:
        if not 1 <= self.slots <= MAX_SLOTS:
            raise ValueError(f"A map has between 1 and {MAX_SLOTS} slots")

    def latest_version(self) -> int:
        """Return the latest fully written version number, or 0 if there is none."""
        return max(self._versions.complete(), default=0)

    def read(self, version: int | None = None) -> DataFrame:
        """Read each ``virtual_slot`` with its ``shard`` and its ``bytes`` at assignment time."""
        version_dir = self._versions.complete()[version or self.latest_version()]
        entries = self.spark.read.parquet(version_dir)
        if entries.count() != self.slots:
            raise ValueError(f"The map at {self.path} does not have {self.slots} slots")
        return entries

    def rebalance(self, records: DataFrame, shards: int) -> int:
        """Write a new map that balances ``records`` over ``shards`` shards, and return its version.

        The first version starts from a round-robin assignment, largest slot first. In every
        version, a shard keeps slots up to its target size, and the rest move to underfull shards.
        """
        if not 1 <= shards <= self.slots:
            raise ValueError(
                f"A map of {self.slots} slots serves 1 to {self.slots} shards"
            )
        version = self.latest_version()
        slot_sizes = self._loads(records)
        if version:
            assignments = slot_sizes.join(
                self.read(version).drop("bytes"), "virtual_slot"
            )
        else:
            size_rank = (
                F.row_number().over(Window.orderBy(F.desc("bytes"), "virtual_slot")) - 1
            )
            assignments = slot_sizes.withColumn("shard", size_rank % shards)
        with ScratchTables(self.spark) as scratch:
            return self._versions.add(
                _rebalance_slots(scratch.add(assignments), shards).write.parquet
            )

    def moves(self, version: int) -> DataFrame:
        """Return the slots that this version reassigned from ``from_shard`` to ``shard``."""
        previous = self.read(version - 1).selectExpr(
            "virtual_slot", "shard AS from_shard"
        )
        return (
            self.read(version)
            .join(previous, "virtual_slot")
            .filter("shard != from_shard")
        )

    def place(self, records: DataFrame, version: int | None = None) -> DataFrame:
        """Add each record's ``virtual_slot``, ``shard`` and zero-based ``position`` in the shard.

        A shard is ordered by slot, then by key, and row numbers are computed per slot. Rows with
        equal keys get consecutive positions. Existing columns with these three names are replaced,
        and all others are preserved. Empty input returns an empty result, and a map built from it
        distributes the slots evenly.
        """
        *_, location_col = deduplicate_names([*records.columns, "first_position"])
        slotted = records.withColumn("virtual_slot", self._slot())
        shard_window = Window.partitionBy("shard").orderBy("virtual_slot")
        slot_locations = (
            slotted.groupBy("virtual_slot")
            .count()
            .join(self.read(version), "virtual_slot")
            .withColumn("before", F.sum("count").over(shard_window) - F.col("count"))
            .select("virtual_slot", F.struct("shard", "before").alias(location_col))
        )
        rank = F.row_number().over(
            Window.partitionBy("virtual_slot").orderBy(column(self.key))
        )
        return (
            slotted.join(F.broadcast(slot_locations), "virtual_slot")
            .withColumns(
                {
                    "shard": F.col(location_col).shard,
                    "position": F.col(location_col).before + rank - 1,
                }
            )
            .drop(location_col)
        )

    def write_shards(
        self, records: DataFrame, output_dir: str, version: int | None = None
    ) -> None:
        """Write records to a new directory, partitioned by shard. Many tasks write to each shard."""
        self.place(records, version).write.partitionBy("shard").parquet(output_dir)

    @property
    def _versions(self) -> VersionedOutput:
        return VersionedOutput(self.spark, self.path)

    def _slot(self) -> Column:
        return F.pmod(F.xxhash64(column(self.key)), F.lit(self.slots))

    def _loads(self, records: DataFrame) -> DataFrame:
        record_sizes = records.select(self._slot(), column(self.size).cast("long"))
        empty_slots = self.spark.range(self.slots).selectExpr(
            "id AS virtual_slot", "0L AS bytes"
        )
        return (
            empty_slots.union(record_sizes)
            .groupBy("virtual_slot")
            .agg(F.sum("bytes").alias("bytes"))
        )


def _rebalance_slots(assignments: DataFrame, shards: int) -> DataFrame:
    """Move the smallest slots of overfull shards, and all slots of removed ones, to underfull shards.

    Cumulative sums map both the evicted slots and the shards' spare capacity to consecutive ranges.
    Each slot is assigned to the shard whose range contains the slot's midpoint.
    """
    largest_first = [F.desc("bytes"), "virtual_slot"]
    shard_window = Window.partitionBy("shard").orderBy(*largest_first)
    # Give empty slots a small weight so that they are also distributed, ready for future records.
    weight = F.col("bytes") + 1
    target_size = assignments.agg(F.sum(weight)).first()[0] / shards
    is_largest = F.row_number().over(shard_window) == 1
    fits = is_largest | (F.sum(weight).over(shard_window) - weight / 2 <= target_size)
    flagged = assignments.withColumn("stays", fits & (F.col("shard") < shards))

    retained = flagged.filter("stays")
    spare_capacity = F.col("room")
    underfull_shards = (
        retained.select("shard", weight.alias("weight"))
        .union(assignments.sparkSession.range(shards).selectExpr("int(id)", "0"))
        .groupBy("shard")
        .agg((target_size - F.sum("weight")).alias("room"))
        .filter(spare_capacity > 0)
        .withColumn(
            "place",
            F.sum(spare_capacity).over(Window.orderBy(spare_capacity.desc(), "shard"))
            - spare_capacity,
        )
    )
    midpoint = F.sum(weight).over(Window.orderBy(*largest_first)) - weight / 2
    evicted = flagged.filter("NOT stays").select(
        "virtual_slot", "bytes", midpoint.alias("place")
    )
    target_shard = F.last("shard", ignorenulls=True).over(
        Window.orderBy("place", "virtual_slot")
    )
    moved = (
        union_by_name([evicted, underfull_shards])
        .withColumn("shard", target_shard)
        .filter("virtual_slot IS NOT NULL")
    )
    return union_by_name([retained, moved]).select("virtual_slot", "shard", "bytes")
