"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected components in MapReduce and beyond" (SoCC 2014). Each component
converges to a star around its minimum node in a roughly logarithmic number of iterations,
regardless of path length, and the edge count never exceeds that of the input. A node's neighbours
are only ever aggregated to their minimum, so a high-degree node does not collect them in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.plans.staging import ScratchTables, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` joined to another by an edge (``one``, ``other``).

    The component id is its minimum node. Self-loops and edges with a null endpoint are ignored.
    """
    spark = edges.sparkSession
    oriented_edges = edges.filter("one != other").selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS parent"
    )
    with ScratchTables(spark) as checkpoints:
        graph = checkpoints.advance(oriented_edges.distinct())
        while True:
            with ScratchTables(spark) as scratch:
                large_star_edges = scratch.add(
                    _large_star(graph, scratch.add(_find_min_parents(graph)))
                )
                min_parents = scratch.add(
                    _find_min_parents(large_star_edges, moved=F.max("moved"))
                )
                if min_parents.filter(
                    "moved OR least_parent != greatest_parent"
                ).isEmpty():
                    return materialize(_stars_to_components(min_parents))
                graph = checkpoints.advance(_small_star(large_star_edges, min_parents))


def _find_min_parents(graph: DataFrame, **extra_aggregates: Column) -> DataFrame:
    aggregates = {
        "least_parent": F.min("parent"),
        "greatest_parent": F.max("parent"),
        **extra_aggregates,
    }
    return graph.groupBy("node").agg(
        *[value.alias(name) for name, value in aggregates.items()]
    )


def _large_star(graph: DataFrame, min_parents: DataFrame) -> DataFrame:
    """Run the large-star step: redirect each edge from its parent to that parent's minimum parent.

    Both join inputs are materialized and no aggregation follows the join. Adaptive query execution
    needs this to split a skewed join key (a parent with many children) across several tasks.
    """
    grandparents = min_parents.selectExpr("node AS parent", "least_parent")
    return graph.join(grandparents, "parent", "left").selectExpr(
        "node",
        "coalesce(least_parent, parent) AS parent",
        "least_parent IS NOT NULL AS moved",
    )


def _small_star(graph: DataFrame, min_parents: DataFrame) -> DataFrame:
    """Run the small-star step: connect each node and its other parents to its minimum parent."""
    return (
        graph.join(min_parents.select("node", "least_parent"), "node")
        .selectExpr(
            "if(parent = least_parent, node, parent) AS node", "least_parent AS parent"
        )
        .distinct()
    )


def _stars_to_components(stars: DataFrame) -> DataFrame:
    leaves = stars.selectExpr("node", "least_parent AS component")
    return leaves.union(leaves.selectExpr("component AS node", "component").distinct())
