"""Tests for data mixing: per-source targets, exact shard quotas and reproducibility."""

from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyflow.llm.mixing import (
    MixConfig,
    mix_documents,
    plan_mix,
    shard_quota,
    source_names,
)
from tests.builders import make_df
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import generate_text, split_words

DOCUMENTS_SCHEMA = {"doc_id": "bigint", "text": "string", "source": "string"}
SOURCES = ["hot"] * 6 + ["Z", "Z", None, "é"]
ROWS = [(n, generate_text(n, 5 + n % 37), SOURCES[n % 10]) for n in range(2_000)]
MIX = MixConfig(
    {"hot": 1, "Z": 1, None: 5, "é": 0.1},
    volume=1.2,
    block_words=100,
    blocks_per_shard=50,
)


def test_targets_redistribute_shortfall_from_capped_sources():
    config = MixConfig({"a": 3, "b": 1, "c": 2, "d": 3, "e": 0}, volume=1.5)
    assert config.targets([10, 1_000, 400, 0, 0]) == [20, 1_295, 800, 0, 0]
    assert MixConfig({"a": 1, "b": 0}, volume=9).targets([10, 10]) == [20, 0]


@pytest.mark.parametrize("shards", [1, 2, 7, 64])
def test_shard_quota_splits_totals_exactly(shards):
    quotas = np.array([500, 0, 1, 77, 122])
    offsets, counts = np.swapaxes(
        [shard_quota(quotas, n, shards, seed=3) for n in range(shards)], 0, 1
    )
    assert (counts.sum(axis=0) == quotas).all()
    assert (offsets == counts.cumsum(axis=0) - counts).all()
    assert np.ptp(counts.sum(axis=1)) <= 1


def test_shard_quota_follows_hypergeometric_distribution():
    samples = [
        shard_quota(np.array([300, 700]), 3, 10, seed)[1][0] for seed in range(1_000)
    ]
    assert np.mean(samples) == pytest.approx(30, abs=0.5)
    assert np.var(samples) == pytest.approx(100 * 0.3 * 0.7 * 900 / 999, rel=0.15)


def test_each_source_meets_target_regardless_of_partitioning(spark):
    docs_df = make_df(spark, DOCUMENTS_SCHEMA, ROWS)
    plan_df = plan_mix(docs_df, MIX)
    source_sizes = Counter()
    for _, text, source in ROWS:
        source_sizes[source] += len(split_words(text))
    targets = dict(
        zip(MIX.weights, MIX.targets([source_sizes[source] for source in MIX.weights]))
    )

    sampled_words = Counter()
    copy_counts = defaultdict(set)
    for row in plan_df.collect():
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            targets[row.source],
        )
        sampled_words[row.source] += row.size * len(row.copies)
        copy_counts[row.source].add(len(row.copies))
    assert sampled_words == pytest.approx(targets, abs=41 / 2)
    assert copy_counts == {"hot": {0, 1}, "Z": {2}, None: {2}, "é": {0, 1}}
    assert_rows_equal(plan_mix(docs_df.repartition(5), MIX), collect_rows(plan_df))


def test_shards_are_balanced_contiguous_and_shuffled(spark):
    mixed_rows = collect_rows(
        mix_documents(make_df(spark, DOCUMENTS_SCHEMA, ROWS), MIX)
    )
    assert {row[:3] for row in mixed_rows} <= set(ROWS)
    shards = [list(rows) for _, rows in groupby(mixed_rows, lambda row: row[3])]
    assert len(shards) == len({row[3] for row in mixed_rows}) > 5
    for rows in shards:
        assert sum(len(split_words(row[1])) for row in rows) == pytest.approx(
            4_700, rel=0.1
        )
        assert len(list(groupby(rows, lambda row: row[2]))) > len(rows) / 3


def test_handles_edge_case_rows(spark):
    upsampled_rows = [
        (1, "a b", "s"),
        (1, "a b", "s"),
        (None, "c", "s"),
        (2, generate_text(1, 90_000), None),
    ]
    excluded_rows = [
        (3, None, "s"),
        (4, " ", "s"),
        (5, "", "empty"),
        (6, "x", "unweighted"),
    ]
    docs_df = make_df(spark, DOCUMENTS_SCHEMA, upsampled_rows + excluded_rows)
    docs_df = docs_df.withColumns(
        dict.fromkeys(("planned", "identity", "shard"), F.lit("extra"))
    )
    assert source_names(docs_df) == ["empty", "s", "unweighted", None]
    mixed_df = mix_documents(
        docs_df, MixConfig({"s": 1, None: 1, "empty": 1}, volume=2), shard=None
    )
    assert_rows_equal(
        mixed_df, [(*row, "extra", "extra", "extra") for row in upsampled_rows * 2]
    )


def test_empty_input_returns_empty_mix(spark):
    assert mix_documents(make_df(spark, DOCUMENTS_SCHEMA, []), MixConfig({})).isEmpty()
