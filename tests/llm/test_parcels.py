"""Test exactly-once bucket routing and bounded parcel counts, with and without a relay stage."""

from collections import defaultdict

import numpy as np
import pytest

from tallyflow.llm.batches import map_partitions
from tallyflow.llm.parcels import BucketRouter
from tallyflow.llm.words import mix_hash64
from tests.compare import collect_rows

NUM_SENDERS = 6


@pytest.mark.parametrize(
    ("count", "fan_out"), [(9_000, 100), (9_000, 13), (9_000, 1), (0, 13)]
)
def test_routes_items_to_their_hash_bucket(spark, count, fan_out):
    router = BucketRouter(buckets=100, fan_out=fan_out)

    def pack_batches(batches):
        for numbers in (batch["id"].to_numpy() for batch in batches):
            yield router.pack(mix_hash64(numbers.view("u8")), {"number": numbers})
        yield router.pack(np.empty(0, "u8"), {"number": np.empty(0, "i8")})

    def sort_bucket(items):
        return {"numbers": [np.sort(items["number"])]}

    expected = defaultdict(list)
    for number, hash_value in enumerate(
        mix_hash64(np.arange(count, dtype="u8")).tolist()
    ):
        expected[(hash_value >> 32) % 100].append(number)

    parcels_df = map_partitions(
        spark.range(0, count, 1, NUM_SENDERS),
        pack_batches,
        router.schema(number="long"),
    )
    buckets = collect_rows(
        router.deliver(parcels_df, sort_bucket, "numbers array<long>")
    )
    assert sorted(numbers for (numbers,) in buckets) == sorted(expected.values())
    assert parcels_df.count() <= NUM_SENDERS * fan_out
