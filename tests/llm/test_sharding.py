"""Test that rebalancing equalizes shard bytes, moves minimal data and retains old map versions."""

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyflow.llm.sharding import SlotMap
from tests.builders import make_df
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import get_physical_plan

RECORDS_SCHEMA = {"doc_id": "bigint", "size": "bigint"}


def validate_and_get_shard_sizes(sharded_df) -> dict[int, int]:
    """Assert that positions within each shard are contiguous and return the bytes per shard."""
    rows_by_shard = defaultdict(list)
    for shard, position, size in collect_rows(
        sharded_df.select("shard", "position", "size")
    ):
        rows_by_shard[shard].append((position, size or 0))
    for rows in rows_by_shard.values():
        assert sorted(position for position, _ in rows) == list(range(len(rows)))
    return {
        shard: sum(size for _, size in rows) for shard, rows in rows_by_shard.items()
    }


def test_rebalance_equalizes_shard_sizes_with_minimal_data_movement(spark, tmp_path):
    rng = Random(1)
    rows = [(n, int(rng.lognormvariate(7, 1.2))) for n in range(3_000)]
    total_bytes = sum(size for _, size in rows)
    records_df = make_df(spark, RECORDS_SCHEMA, rows)
    slot_map = SlotMap(spark, str(tmp_path / "map"))

    for version, num_shards in enumerate((8, 9, 3), start=1):
        assert slot_map.rebalance(records_df, num_shards) == version
        sizes = validate_and_get_shard_sizes(slot_map.place(records_df))
        assert sizes == pytest.approx(
            dict.fromkeys(range(num_shards), total_bytes / num_shards), rel=0.01
        )

    moved_bytes = (
        slot_map.moves(2)
        .agg(F.sum("bytes"), F.sum(F.expr("bytes * int(shard = 8)")))
        .first()
    )
    assert tuple(moved_bytes) == pytest.approx(
        (total_bytes / 9, total_bytes / 9), rel=0.02
    )
    assert len(validate_and_get_shard_sizes(slot_map.place(records_df, version=1))) == 8
    assert "Python" not in get_physical_plan(slot_map.place(records_df))


def test_assigns_and_writes_all_edge_case_rows(spark, tmp_path):
    rows = [(None, 5), (None, 5), (1, None), (2, 0), (3, 7), (3, 7), (4, 2**40)]
    extra_columns = dict.fromkeys(
        ("shard", "virtual_slot", "first_position", "count"), F.lit("extra")
    )
    records_df = make_df(spark, RECORDS_SCHEMA, rows).withColumns(extra_columns)
    slot_map = SlotMap(spark, str(tmp_path / "map"), slots=64)
    slot_map.rebalance(records_df, 4)
    slot_map.write_shards(records_df, str(tmp_path / "shards"))

    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert 2**40 in validate_and_get_shard_sizes(written_df).values()
    expected = [(*row, "extra", "extra") for row in rows]
    assert_rows_equal(
        written_df.select(*RECORDS_SCHEMA, "first_position", "count"), expected
    )


def test_distributes_empty_slots_evenly_and_ignores_incomplete_write(spark, tmp_path):
    (tmp_path / "version-1-stopped").mkdir()
    slot_map = SlotMap(spark, str(tmp_path), slots=60)
    records_df = make_df(spark, RECORDS_SCHEMA, [])
    assert [slot_map.rebalance(records_df, num_shards) for num_shards in (2, 3)] == [
        1,
        2,
    ]
    assert_rows_equal(
        slot_map.read().groupBy("shard").count(), [(0, 20), (1, 20), (2, 20)]
    )
    assert slot_map.place(records_df).isEmpty()
    with pytest.raises(ValueError, match="61 slots"):
        SlotMap(spark, str(tmp_path), slots=61).read()
