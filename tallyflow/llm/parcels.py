"""Shuffle many small items in envelopes: rows of arrays, one row per destination bucket.

An item takes a few bytes and a row about a hundred, so batching only helps when envelopes are
large. A task writing to millions of buckets would put a single item in each envelope. In that case
it writes to groups of buckets instead, and a second shuffle collects enough of each group's items
to build large envelopes for the individual buckets.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tallyflow.llm.batches import ColumnBatch, list_array, map_buckets

ItemArrays = dict[str, np.ndarray]


@dataclass(frozen=True)
class BucketRouter:
    """Routes items to ``buckets`` buckets, with at most ``fan_out`` envelopes per sender.

    The same limit holds for relays as long as ``buckets`` is at most ``fan_out`` squared.
    """

    buckets: int
    fan_out: int

    def schema(self, **item_types: str) -> str:
        """Return the DDL schema of the envelopes that ``pack`` builds for the given item fields."""
        fields = item_types | ({"address": "int"} if self._district > 1 else {})
        return ", ".join(
            [
                "bucket int",
                *(f"{name} array<{dtype}>" for name, dtype in fields.items()),
            ]
        )

    def pack(self, hashes: np.ndarray, items: ItemArrays) -> ColumnBatch:
        """Batch items into envelopes within a task. The upper 32 hash bits select the bucket."""
        bucket_ids = (hashes >> np.uint64(32)) % np.uint64(self.buckets)
        if self._district == 1:
            return _pack_envelopes(bucket_ids, items)
        # Spread senders over a group's buckets by partition id, so a retry picks the same relay.
        relay_ids = bucket_ids - bucket_ids % self._district
        relay_ids += TaskContext.get().partitionId() % self._district
        return _pack_envelopes(
            relay_ids, items | {"address": bucket_ids.astype(np.int32)}
        )

    def deliver(
        self,
        envelopes: DataFrame,
        func: Callable[[ItemArrays], ColumnBatch],
        schema: str,
    ) -> DataFrame:
        """Shuffle envelopes to their buckets and apply ``func`` to all items in each bucket."""
        if self._district > 1:
            envelopes = map_buckets(
                envelopes, _forward_envelopes, envelopes.drop("address").schema.toDDL()
            )
        return map_buckets(
            envelopes, lambda bucket: func(_unpack_envelopes(bucket)), schema
        )

    @property
    def _district(self) -> int:
        return math.ceil(self.buckets / self.fan_out)


def _pack_envelopes(bucket_ids: np.ndarray, items: ItemArrays) -> ColumnBatch:
    # Downcast because NumPy uses radix sort for narrow integer types.
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    bucket_ids = bucket_ids[order].astype(np.int32)
    starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
    offsets = np.append(starts, len(order))
    list_columns = {
        name: list_array(values[order], offsets) for name, values in items.items()
    }
    return {"bucket": bucket_ids[starts], **list_columns}


def _unpack_envelopes(envelopes: pa.Table) -> ItemArrays:
    field_names = (name for name in envelopes.column_names if name != "bucket")
    return {
        name: envelopes[name].combine_chunks().flatten().to_numpy()
        for name in field_names
    }


def _forward_envelopes(envelopes: pa.Table) -> ColumnBatch:
    items = _unpack_envelopes(envelopes)
    return _pack_envelopes(items.pop("address"), items)
