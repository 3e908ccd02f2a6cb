"""Sample sources according to target weights and distribute the mix across shards.

Each source is treated as a stream of words: its documents in a seeded random order, repeated every
epoch. The mix takes a prefix of each stream, up to the source's target, and splits it into blocks
of equal length. A binary tree divides these exact block quotas among the shards, with each node
sampling its left subtree's share from the multivariate hypergeometric distribution. This gives
each shard the same allocation as shuffling all blocks would, but without a global shuffle: each
shard derives its own blocks from the seed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.functions.names import deduplicate_names
from tallyflow.llm.batches import ColumnBatch, map_partitions
from tallyflow.llm.words import word_count
from tallyflow.plans.staging import ScratchTables, materialize

# Each source has a weight in the config and a row in a broadcast table, so cap their number.
MAX_SOURCES = 100_000
# NumPy's hypergeometric sampler requires a population of fewer than 10**9 items.
MAX_BLOCKS = 10**9 - 1


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling settings for a mix.

    The mix targets ``volume`` times the total word count of the sources in ``weights``, using each
    for at most ``epochs`` epochs. Use the key ``None`` for the null source. Sources without a
    weight are excluded.
    """

    weights: Mapping[str | None, float]
    volume: float = 1.0
    epochs: float = 2.0
    block_words: int = 65_536
    blocks_per_shard: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.volume, self.epochs, self.seed, *self.weights.values()) < 0:
            raise ValueError("Weights, volume, epochs and seed cannot be negative")
        if len(self.weights) > MAX_SOURCES:
            raise ValueError(f"A mix has at most {MAX_SOURCES} sources")

    def targets(self, source_sizes: Sequence[int]) -> list[float]:
        """Return the target word count for each source, in the order of ``weights``.

        If a source reaches its epoch limit, the shortfall is redistributed to the others by weight.
        """
        weights = [Fraction(weight) for weight in self.weights.values()]
        limits = [Fraction(self.epochs) * size for size in source_sizes]
        remaining_words = Fraction(self.volume) * sum(source_sizes)
        remaining_weight = sum(weights)
        targets = [Fraction(0)] * len(source_sizes)
        active_sources = [
            source for source in range(len(source_sizes)) if weights[source]
        ]
        for source in sorted(
            active_sources, key=lambda source: limits[source] / weights[source]
        ):
            targets[source] = min(
                limits[source], remaining_words * weights[source] / remaining_weight
            )
            remaining_words = remaining_words - targets[source]
            remaining_weight = remaining_weight - weights[source]
        return [float(target) for target in targets]


def source_names(docs: DataFrame) -> list[str | None]:
    """Return the distinct source names, sorted by code point with null last."""
    rows = docs.select(F.col("source").cast("string")).distinct().take(MAX_SOURCES + 1)
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"A mix has at most {MAX_SOURCES} sources")
    return sorted((name for (name,) in rows), key=lambda name: (name is None, name))


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how often each document of a weighted source is sampled, and each copy's shard.

    Returns ``doc_id``, ``source``, ``identity`` (a hash of id and text), ``size`` in words, the
    source's ``source_size`` and ``target``, and ``copies``: the ``shard`` of each copy and its
    sort key (``order``) within that shard.

    Documents are never split or truncated, so a source misses its target by at most half a
    document. Documents with no words are never sampled. Rows with the same id, source and text
    (using null-safe equality) count as one document of their combined size. The plan depends only
    on the rows and the seed, not on partitioning. Other columns are ignored, and empty input yields
    an empty plan.
    """
    spark = docs.sparkSession
    names = list(config.weights)
    doc_sizes = (
        docs.select(*_key_columns(config), word_count(F.col("text")).alias("size"))
        .groupBy("doc_id", "source", "identity")
        .agg(F.sum("size").alias("size"))
    )
    with ScratchTables(spark) as scratch:
        source_ids = pa.table(
            {"name": pa.array(names, pa.string()), "number": np.arange(len(names))}
        )
        source_lookup = F.broadcast(spark.createDataFrame(source_ids))
        doc_sizes = scratch.add(
            doc_sizes.join(source_lookup, F.expr("source <=> name")).drop("name")
        )
        source_sizes, doc_counts = np.zeros((2, len(names)), np.int64)
        for source_id, *totals in (
            doc_sizes.groupBy("number").agg(F.sum("size"), F.count("*")).collect()
        ):
            source_sizes[source_id], doc_counts[source_id] = totals

        targets = np.array(config.targets(source_sizes.tolist()), np.float64)
        quotas = np.ceil(targets / config.block_words).astype(np.int64)
        source_stats = {
            "number": source_ids["number"],
            "source_size": source_sizes,
            "target": targets,
            "stretches": np.sqrt(doc_counts).astype(np.int64) + 1,
        }
        doc_sizes = doc_sizes.join(
            F.broadcast(spark.createDataFrame(pa.table(source_stats))), "number"
        )
        doc_offsets = scratch.add(_with_offsets(doc_sizes))
        return materialize(
            _with_copies(
                doc_offsets, _assign_blocks_to_shards(spark, quotas, config), config
            )
        )


def mix_documents(
    docs: DataFrame, config: MixConfig, shard: str | None = "shard"
) -> DataFrame:
    """Apply ``plan_mix``, emitting one row per sampled copy and an optional ``shard`` column.

    Each shard is contained in one partition and sorted in its randomized order, so it can be
    written directly. All columns are preserved, but one named by ``shard`` is overwritten.
    """
    *_, plan_col_name = deduplicate_names([*docs.columns, shard or "", "planned"])
    sampled = (
        plan_mix(docs, config)
        .filter("size(copies) > 0")
        .select(F.struct("*").alias(plan_col_name))
    )
    doc_id, source, identity = _key_columns(config)
    plan = F.col(plan_col_name)
    keys_match = doc_id.eqNullSafe(plan.doc_id) & source.eqNullSafe(plan.source)
    return (
        docs.join(sampled, keys_match & (identity == plan.identity))
        .withColumn(plan_col_name, F.explode(plan.copies))
        .repartition(plan.shard)
        .sortWithinPartitions(plan.shard, plan.order)
        .withColumns({shard: plan.shard} if shard else {})
        .drop(plan_col_name)
    )


def shard_quota(
    quotas: np.ndarray, shard: int, shards: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source block counts of all preceding shards and of this shard.

    Each tree node's sample is seeded by its shard range, so every traversal gets the same split.
    """
    total_blocks = int(quotas.sum())
    low = 0
    high = shards
    offsets = np.zeros_like(quotas)
    while high - low > 1:
        middle = (low + high) // 2
        left_blocks = total_blocks * middle // shards - total_blocks * low // shards
        left_quotas = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(quotas, left_blocks)
        if shard < middle:
            quotas, high = left_quotas, middle
        else:
            offsets = offsets + left_quotas
            quotas = quotas - left_quotas
            low = middle
    return offsets, quotas


def _key_columns(config: MixConfig) -> list[Column]:
    doc_id = F.col("doc_id").cast("long")
    return [
        doc_id.alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        F.xxhash64(F.lit(config.seed), doc_id, "text").alias("identity"),
    ]


def _with_offsets(doc_sizes: DataFrame) -> DataFrame:
    """Add the ``offset`` of each document in its source's stream.

    Uses a two-level prefix sum over hash buckets (``stretch``), so each window partition holds only
    about the square root of a source's row count.
    """
    bucketed = doc_sizes.withColumn("stretch", F.pmod("identity", "stretches"))
    source_window = Window.partitionBy("number").orderBy("stretch")
    bucket_offsets = bucketed.groupBy("number", "stretch").agg(
        (F.sum(F.sum("size")).over(source_window) - F.sum("size")).alias(
            "stretch_start"
        )
    )
    bucket_window = Window.partitionBy("number", "stretch").orderBy(
        "identity", "doc_id"
    )
    offset = F.col("stretch_start") + F.sum("size").over(bucket_window) - F.col("size")
    return bucketed.join(bucket_offsets, ["number", "stretch"]).withColumn(
        "offset", offset
    )


def _with_copies(
    doc_offsets: DataFrame, block_shards: DataFrame, config: MixConfig
) -> DataFrame:
    """Add the ``copies`` whose midpoint precedes the target, each assigned to its midpoint's block."""
    midpoint = F.expr("epoch * source_size + offset + size / 2")
    is_sampled = (F.col("size") > 0) & (midpoint < F.col("target"))
    copy = F.struct("shard", F.xxhash64("identity", "epoch").alias("order"))
    epochs = F.sequence(F.lit(0), F.lit(max(math.ceil(config.epochs) - 1, 0)))
    copies = (
        doc_offsets.withColumn("epoch", F.explode(epochs))
        .filter(is_sampled)
        .withColumn("block", F.floor(midpoint / config.block_words))
        .join(block_shards, ["number", "block"])
        .groupBy("number", "offset")
        .agg(F.sort_array(F.collect_list(copy)).alias("copies"))
        .withColumn("has_words", F.lit(True))
    )
    return (
        doc_offsets.withColumn("has_words", F.col("size") > 0)
        .join(copies, ["number", "offset", "has_words"], "left")
        .withColumn("copies", F.coalesce("copies", F.array()))
        .select(
            "doc_id", "source", "identity", "size", "source_size", "target", "copies"
        )
    )


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, config: MixConfig
) -> DataFrame:
    """Return the ``shard`` for each (source ``number``, ``block``) pair."""
    if quotas.sum() > MAX_BLOCKS:
        raise ValueError(f"A mix has at most {MAX_BLOCKS} blocks; choose longer ones")
    shards = math.ceil(quotas.sum() / config.blocks_per_shard)
    sample_blocks = partial(_sample_shard_blocks, quotas, shards, config.seed)
    return map_partitions(
        spark.range(shards), sample_blocks, "number long, block long, shard long"
    )


def _sample_shard_blocks(
    quotas: np.ndarray, shards: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    """Yield each shard's blocks as a disjoint range of a permutation of each source's blocks."""
    rng = np.random.default_rng(seed)
    shifts, strides = rng.integers(1, np.maximum(quotas, 2), (2, len(quotas)))
    while (has_common_factor := np.gcd(strides, np.maximum(quotas, 1)) > 1).any():
        strides += has_common_factor
    for batch in batches:
        for shard in batch["id"].to_pylist():
            offsets, block_counts = shard_quota(quotas, shard, shards, seed)
            source_ids = np.arange(len(quotas)).repeat(block_counts)
            positions = (
                np.arange(len(source_ids))
                + (offsets - np.cumsum(block_counts) + block_counts)[source_ids]
            )
            block_ids = (positions * strides[source_ids] + shifts[source_ids]) % quotas[
                source_ids
            ]
            yield {
                "number": source_ids,
                "block": block_ids,
                "shard": np.full(len(source_ids), shard),
            }
