"""Tests for selecting the first, latest and top-N rows."""

from random import Random

import pytest
from pyspark.sql import functions as F

from tallyflow.operators import ranking
from tests.builders import make_df
from tests.compare import assert_rows_equal

SCHEMA = {"key": "string", "order": "int", "value": "string"}
VERSIONED_ROWS = [
    ("a", 1, "old"),
    ("a", 3, None),
    ("a", 2, "mid"),
    (None, 5, "x"),
    (None, 5, "x"),
]
SCORED_ROWS = [
    (f"key{score % 3}", score, "") for score in Random(1).sample(range(500), 200)
]


def test_first_and_latest_per_key_return_whole_rows_including_nulls(spark):
    df = make_df(spark, SCHEMA, VERSIONED_ROWS)
    assert_rows_equal(
        ranking.first_per_key(df, ["key"], "order"), [("a", 1, "old"), (None, 5, "x")]
    )
    assert_rows_equal(
        ranking.latest_per_key(df, ["key"], "order", copies=F.count("*")),
        [("a", 3, None, 3), (None, 5, "x", 2)],
    )


@pytest.mark.parametrize("early_limit", [1_000, 2])
def test_top_n_per_group_matches_with_and_without_window_group_limit(
    spark, configure, early_limit
):
    configure(ranking.WINDOW_GROUP_LIMIT_CONF, early_limit)
    expected = [
        (*row, rank)
        for key in ("key0", "key1", "key2")
        for rank, row in enumerate(
            sorted(row for row in SCORED_ROWS if row[0] == key)[:4], start=1
        )
    ]
    top_df = ranking.top_n_per_group(
        make_df(spark, SCHEMA, SCORED_ROWS), ["key"], ["order"], 4, "rank"
    )
    assert_rows_equal(top_df, expected)


def test_global_rank_spans_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = make_df(spark, SCHEMA, SCORED_ROWS)
    expected = [(*row, rank) for rank, row in enumerate(sorted(SCORED_ROWS), start=1)]
    assert_rows_equal(ranking.add_global_rank(df, ["key", "order"], "rank"), expected)
    assert_rows_equal(ranking.top_n_rows(df, ["key", "order"], 3, "rank"), expected[:3])
