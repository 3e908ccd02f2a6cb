"""Test that dual-tree search matches brute force exactly and prunes candidate pairs."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyflow.llm import cover_tree
from tallyflow.llm.cover_tree import CoverTree, DualTreeSearch
from tallyflow.llm.vector_search import quantize, top_inner_products
from tests.compare import assert_rows_equal, collect_rows

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_knn(queries: dict, data: dict, k: int) -> list[tuple]:
    rows = []
    for query_id, query in queries.items():
        scored = [
            (-sum(map(math.prod, zip(query, vector))), n) for n, vector in data.items()
        ]
        top_k = sorted(pair for pair in scored if pair[1] != query_id)[:k]
        rows += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(top_k, 1)
        ]
    return rows


def make_clustered_vectors(seed: int, count: int, dim: int, noise: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centers = rng.integers(-200, 200, (20, dim))
    return centers[rng.integers(20, size=count)] + rng.integers(
        -noise, noise + 1, (count, dim)
    )


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree(np.arange(2_000), make_clustered_vectors(1, 2_000, 8, 30))
    assert sorted(tree.ids) == list(range(2_000))
    for node in np.flatnonzero(~tree.is_leaf):
        children = tree.children(np.array([node]))
        max_child_radius = tree.radius[node] / cover_tree.LEVEL_RATIO
        centers = tree.points[tree.start[children]]
        distances = np.linalg.norm(centers[:, None] - centers, axis=2)
        assert tree.rows(children).tolist() == list(
            range(tree.start[node], tree.stop[node])
        )
        assert (tree.radius[children] <= max_child_radius).all()
        assert (distances[~np.eye(len(children), dtype=bool)] > max_child_radius).all()


@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(
    st.integers(0, 99),
    st.integers(1, 700),
    st.integers(1, 6),
    st.sampled_from([0, 1, 60]),
)
def test_search_matches_brute_force_with_many_ties(seed, count, dim, noise):
    ids = np.random.default_rng(seed).permutation(count)
    vectors = make_clustered_vectors(seed, count, dim, noise)
    search = DualTreeSearch(
        CoverTree(ids[::7], vectors[::7]), CoverTree(ids, vectors), 4
    )
    actual = [
        (query_id, rank + 1, search.ids[row, rank], search.scores[row, rank])
        for row, query_id in enumerate(search.queries.ids)
        for rank in np.flatnonzero(search.scores[row] > cover_tree.LOWEST)
    ]
    data = dict(zip(ids.tolist(), vectors.tolist()))
    assert sorted(actual) == sorted(
        brute_force_knn({n: data[n] for n in ids[::7]}, data, 4)
    )


def test_prunes_most_pairs_of_clustered_vectors():
    ids = np.arange(10_000)
    vectors = make_clustered_vectors(2, 10_000, 32, 10)
    search = DualTreeSearch(
        CoverTree(ids[::10], vectors[::10]), CoverTree(ids, vectors), 5
    )
    assert search.scored < 0.5 * 1_000 * 10_000


def test_blocked_search_matches_brute_force_with_many_duplicate_vectors(spark):
    data = dict(enumerate(make_clustered_vectors(3, 600, 5, 20).tolist()))
    data |= dict.fromkeys(range(0, 600, 3), [150, -150, 150, 0, 9])
    vectors_df = spark.createDataFrame(data.items(), VECTORS_SCHEMA)
    neighbors_df = top_inner_products(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, 5, 25, 100
    )
    assert_rows_equal(
        neighbors_df, brute_force_knn({n: data[n] for n in range(0, 600, 10)}, data, 5)
    )


def test_handles_edge_case_rows(spark):
    valid_vectors = {
        1: [1, 2],
        2: [3],
        3: [],
        4: [2**31 + 1, -(2**30)],
        5: [2**31 + 3, 1],
        6: [0, 1],
    }
    invalid_rows = [(None, [9, 9]), (7, None), (8, [9, None]), (6, [5, 5]), (1, [1, 2])]
    vectors_df = spark.createDataFrame(
        [*valid_vectors.items(), *invalid_rows], VECTORS_SCHEMA
    )
    vectors_df = vectors_df.withColumns(
        dict.fromkeys(("score", "rank", "is_query"), F.lit("extra"))
    )
    assert_rows_equal(
        top_inner_products(vectors_df, vectors_df, 9),
        brute_force_knn(valid_vectors, valid_vectors, 9),
    )


@pytest.mark.parametrize("empty_side", [0, 1])
def test_returns_no_rows_when_either_input_is_empty(spark, empty_side):
    input_dfs = [
        spark.createDataFrame([(n, [1])] * (n != empty_side), VECTORS_SCHEMA)
        for n in (0, 1)
    ]
    assert top_inner_products(*input_dfs, 5).isEmpty()


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    invalid_vectors = [None, [1.0, None], [math.nan], [math.inf], [-math.inf]]
    vectors_df = spark.createDataFrame(
        [([0.5, -0.001],), *zip(invalid_vectors)], "x array<float>"
    )
    assert collect_rows(vectors_df.select(quantize(F.col("x"), 256))) == [
        ([128, -1],),
        *[(None,)] * 5,
    ]
