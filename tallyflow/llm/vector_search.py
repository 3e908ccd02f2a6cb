"""Exact top-k inner product search, using a dual cover tree search for each pair of blocks."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.batches import ColumnBatch, map_groups
from tallyflow.llm.cover_tree import LOWEST, CoverTree, DualTreeSearch
from tallyflow.operators.ranking import top_n_per_group
from tallyflow.plans.staging import materialize


def quantize(vector: Column, scale: int) -> Column:
    """Map each component x to floor(scale * x); return null if any is null or not finite."""
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    query_block_size: int = 4096,
    data_block_size: int = 16384,
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector``, and are hash-partitioned into blocks of
    roughly the given sizes. Each task indexes one block from each input, runs a dual-tree search
    and emits only its local top ``k`` per query.

    A query never matches its own id, and gets fewer than ``k`` rows if there are fewer candidates.
    Ties are broken by the smaller id. Rows with a null id, vector or component are dropped, and
    duplicate ids keep the lexicographically smallest vector. Shorter vectors are zero-padded, and
    scores are clamped to the 64-bit range. Other columns are ignored, and the result is empty if
    either input is.
    """
    if min(k, query_block_size, data_block_size) < 1:
        raise ValueError("k and the block sizes must be positive")
    queries = _clean_vectors(queries)
    data = _clean_vectors(data)
    num_query_blocks = queries.count() // query_block_size + 1
    parallelism = data.sparkSession.sparkContext.defaultParallelism
    num_data_blocks = max(
        data.count() // data_block_size + 1, parallelism // num_query_blocks
    )

    def hash_to_block(blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(blocks))

    def explode_blocks(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1)))

    replicated_df = queries.select(
        "*",
        F.lit(True),
        hash_to_block(num_query_blocks),
        explode_blocks(num_data_blocks),
    ).union(
        data.select(
            "*",
            F.lit(False),
            explode_blocks(num_query_blocks),
            hash_to_block(num_data_blocks),
        )
    )
    block_cols = ["query_block", "data_block"]
    candidates_df = map_groups(
        replicated_df.toDF("vec_id", "vector", "is_query", *block_cols),
        block_cols,
        partial(_search_blocks, k),
        "query_id long, vec_id long, score long",
    )
    top_k_df = top_n_per_group(
        candidates_df, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def _clean_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    valid_df = typed_df.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    return materialize(valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector")))


def _search_blocks(k: int, blocks: pa.Table) -> ColumnBatch:
    is_query = blocks["is_query"].to_numpy()
    ids = blocks["vec_id"].to_numpy()
    if is_query.all() or not is_query.any():
        return {"query_id": [], "vec_id": [], "score": []}
    lengths = pc.list_value_length(blocks["vector"]).to_numpy()
    vectors = np.zeros((len(ids), lengths.max()), np.int64)
    vectors[np.arange(lengths.max()) < lengths[:, None]] = pc.list_flatten(
        blocks["vector"]
    )

    query_tree, data_tree = (
        CoverTree(ids[mask], vectors[mask]) for mask in (is_query, ~is_query)
    )
    search = DualTreeSearch(query_tree, data_tree, k)
    has_match = search.scores > LOWEST
    return {
        "query_id": query_tree.ids.repeat(has_match.sum(axis=1)),
        "vec_id": search.ids[has_match],
        "score": search.scores[has_match],
    }
