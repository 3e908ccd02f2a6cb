"""Pack documents into as few training sequences as possible, splitting only oversized documents.

Pieces are hash-partitioned into pools of bounded size. Each pool is solved by several islands of a
grouping genetic algorithm (see ``grouping_ga``), with one task per island. Each epoch is one Spark
stage, and the shuffle between epochs migrates each island's best packing to the next island in the
ring. The search uses only piece lengths; the tokens stay in a materialized table.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.names import deduplicate_names
from tallyflow.llm.batches import (
    ColumnBatch,
    binary_array,
    select_id_and_text,
    map_groups,
    map_text_chunks,
    lengths_to_offsets,
)
from tallyflow.llm.grouping_ga import Island
from tallyflow.llm.tokens import Vocabulary
from tallyflow.plans.staging import ScratchTables, materialize


@dataclass(frozen=True)
class EvolutionConfig:
    """Search settings for the genetic algorithm.

    In each epoch, every island generates ``children`` offspring and keeps ``population`` packings.
    """

    pool_pieces: int = 8192
    islands: int = 4
    epochs: int = 3
    population: int = 4
    children: int = 16
    seed: int = 0


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, id_bytes: int = 4
) -> DataFrame:
    """Tokenize each row, including the end token, and split it into pieces of up to ``capacity`` ids.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` offset in the document,
    ``length``, and ``ids`` as little-endian unsigned integers of ``id_bytes`` bytes. Null or empty
    text yields only the end token. Duplicate rows and rows with a null id are split like any other
    row. All other columns are dropped.
    """

    def split_batch(batch: pa.RecordBatch) -> ColumnBatch:
        ids, offsets = vocabulary.encode(batch["text"])
        if int(ids.max()) >= 256**id_bytes:
            raise ValueError(f"The id {ids.max()} does not fit in {id_bytes} bytes")
        piece_counts = -(-np.diff(offsets) // capacity)
        row_indices = np.arange(len(batch)).repeat(piece_counts)
        piece_indices = (
            np.arange(len(row_indices)) - lengths_to_offsets(piece_counts)[row_indices]
        )
        piece_offsets = np.append(
            offsets[row_indices] + piece_indices * capacity, len(ids)
        )
        return {
            "doc_id": batch["doc_id"].take(row_indices),
            "piece": piece_indices,
            "start": piece_indices * capacity,
            "length": np.diff(piece_offsets),
            "ids": binary_array(ids.astype(f"<u{id_bytes}", copy=False), piece_offsets),
        }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_text_chunks(select_id_and_text(docs), split_batch, schema)


def pack(
    pieces: DataFrame, capacity: int, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Assign each row the ``sequence_id`` and ``offset`` at which to place its ``length`` tokens.

    Sequences are filled contiguously from offset 0, longest piece first. Duplicate rows are placed
    separately. Both columns are null if the length is null, not positive or above the capacity.
    Empty input returns an empty result. Existing columns with these two names are replaced, and
    all others are preserved.
    """
    *_, key_col = deduplicate_names([*pieces.columns, "piece_key"])
    keyed = pieces.drop("sequence_id", "offset").withColumn(
        key_col, F.monotonically_increasing_id()
    )
    materialized = materialize(keyed)
    lengths = materialized.selectExpr(
        f"{key_col} AS key", "try_cast(length AS int) AS length"
    )
    full_pieces = lengths.filter(F.col("length") == capacity).select(
        "key", "key", F.lit(0)
    )
    partial_pieces = lengths.filter(F.col("length").between(1, capacity - 1))
    assignments = _assign_sequences(partial_pieces, capacity, config).union(full_pieces)
    return materialized.join(
        assignments.withColumnRenamed("key", key_col), key_col, "left"
    ).drop(key_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with ``ids``, ``doc_ids`` and ``lengths``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .selectExpr(
            "sequence_id",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        )
    )


def _assign_sequences(
    pieces: DataFrame, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Return each piece's ``key``, ``sequence_id`` (the sequence's minimum key) and ``offset``."""
    pool_id = F.pmod(F.xxhash64("key"), F.lit(pieces.count() // config.pool_pieces + 1))
    members = F.sort_array(F.collect_list(F.struct("length", "key"))).alias("members")
    with ScratchTables(pieces.sparkSession) as scratch:
        pools = scratch.add(pieces.groupBy(pool_id.alias("pool")).agg(members))
        islands = pools.selectExpr(
            "pool",
            f"explode(sequence(0, {config.islands - 1})) AS island",
            "members.length AS lengths",
            "CAST(NULL AS binary) AS packing",
            "CAST(NULL AS double) AS cost",
        )
        schema = (
            "pool long, island int, lengths array<int>, packing array<int>, cost double"
        )
        for epoch in range(config.epochs):
            evolve_island = partial(_run_epoch, capacity, config, epoch)
            islands = map_groups(islands, ["pool", "island"], evolve_island, schema)
        best_packings = islands.groupBy("pool").agg(
            F.min(F.struct("cost", "packing")).packing.alias("bins")
        )

        binned = (
            pools.join(best_packings, "pool")
            .selectExpr("pool", "inline(arrays_zip(members, bins)) AS (member, bin)")
            .select("pool", "bin", "member.*")
        )
        bin_window = Window.partitionBy("pool", "bin")
        cumulative_length = F.sum("length").over(
            bin_window.orderBy(F.desc("length"), "key")
        )
        return materialize(
            binned.select(
                "key",
                F.min("key").over(bin_window).alias("sequence_id"),
                (cumulative_length - F.col("length")).alias("offset"),
            )
        )


def _run_epoch(
    capacity: int, config: EvolutionConfig, epoch: int, rows: pa.Table
) -> ColumnBatch:
    """Evolve one island and return its packings, plus a copy of the best for the next island."""
    pool_id = rows["pool"][0].as_py()
    island_id = rows["island"][0].as_py()
    lengths = rows["lengths"].drop_null()[0].values.to_numpy()
    island = Island(
        lengths,
        capacity,
        np.random.default_rng([config.seed, pool_id, island_id, epoch]),
    )
    if epoch:
        population = sorted(
            (row.values.to_numpy() for row in rows["packing"]), key=bytes
        )
    else:
        # Each pool's first individual is plain best-fit decreasing, so the result is never worse
        # than that baseline.
        noise_levels = np.linspace(0, 0.3, config.population * config.islands)
        population = [
            island.founder(noise) for noise in noise_levels[island_id :: config.islands]
        ]

    survivors = island.evolve(population, config.population, config.children)
    return {
        "pool": [pool_id] * (len(survivors) + 1),
        "island": [*[island_id] * len(survivors), (island_id + 1) % config.islands],
        "lengths": [lengths, *[None] * len(survivors)],
        "packing": [*survivors, survivors[0]],
        "cost": [island.cost(packing) for packing in (*survivors, survivors[0])],
    }
