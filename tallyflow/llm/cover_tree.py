"""Cover trees over one block of vectors, and dual-tree maximum inner product search (MIPS).

See Beygelzimer, Kakade and Langford, "Cover trees for nearest neighbor" (ICML 2006), and Curtin
and Ram, "Dual-tree fast exact max-kernel search" (2014).
"""

from __future__ import annotations

import numpy as np

from tallyflow.llm.batches import lengths_to_offsets

# The covering distance shrinks by this factor from one level to the next.
LEVEL_RATIO = 1.3
LEAF_SIZE = 32
# Sibling leaves are scored in batches so that matrix multiplications are large enough to be fast.
MATMUL_BATCH_SIZE = 256
# Bounds are computed in floating point, so pad them by a margin well above the rounding error.
ROUNDING_MARGIN = 1e-6
LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    diffs = points - centre
    return np.sqrt(np.einsum("ij,ij->i", diffs, diffs))


def _concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, stop)`` into one array."""
    offsets = lengths_to_offsets(stops - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], stops - starts)


class CoverTree:
    """A cover tree with nodes numbered in breadth-first order, starting from the root at 0.

    A node covers the points from ``start`` to ``stop``, all within ``radius`` of the first, its
    centre. Its first child has the same centre (nesting), every point is within the next level's
    distance of a child's centre (covering), and no two of those centres are that close
    (separation). A node is a leaf if it has at most ``LEAF_SIZE`` points or they are all identical.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        points = vectors.astype(np.float64)
        order = np.arange(len(ids))
        norms = np.linalg.norm(points, axis=1)
        spans = [(0, len(ids))]
        child_ranges = []
        radii = []
        max_norms = []
        for start, stop in spans:
            members = order[start:stop]
            radii.append(_distances(points[members], points[members[0]]).max())
            max_norms.append(norms[members].max())
            clusters = []
            if stop - start > LEAF_SIZE and radii[-1] > 0:
                clusters = self._cover(points, members, radii[-1] / LEVEL_RATIO)
                order[start:stop] = np.concatenate(clusters)
            child_ranges.append((len(spans), len(spans) + len(clusters)))
            boundaries = (
                start + lengths_to_offsets([len(cluster) for cluster in clusters])
            ).tolist()
            spans.extend(zip(boundaries, boundaries[1:]))

        self.ids = ids[order]
        self.vectors = vectors[order]
        self.points = points[order]
        self.start, self.stop = np.array(spans).T
        self.first_child, self.child_stop = np.array(child_ranges).T
        self.is_leaf = self.first_child == self.child_stop
        self.radius = np.array(radii)
        self.longest = np.array(max_norms)
        self.centre_norm = norms[order][self.start]

    @staticmethod
    def _cover(
        points: np.ndarray, members: np.ndarray, radius: float
    ) -> list[np.ndarray]:
        clusters, uncovered = [], points[members]
        while len(members):
            is_covered = _distances(uncovered, uncovered[0]) <= radius
            clusters.append(members[is_covered])
            members = members[~is_covered]
            uncovered = uncovered[~is_covered]
        return clusters

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the child node indices of the given nodes."""
        return _concat_ranges(self.first_child[nodes], self.child_stop[nodes])

    def rows(self, nodes: np.ndarray) -> np.ndarray:
        """Return the row indices of all points covered by the given nodes."""
        return _concat_ranges(self.start[nodes], self.stop[nodes])


class DualTreeSearch:
    """Find the top ``k`` data vectors by inner product for each query, excluding self-matches.

    ``ids`` and ``scores`` have one row per entry of ``queries.ids``, sorted by descending score
    with ties broken by id. Empty slots have the score ``LOWEST``. ``scored`` counts the pairs that
    were not pruned.
    """

    def __init__(self, queries: CoverTree, data: CoverTree, k: int) -> None:
        self.queries, self.data, self.k = queries, data, k
        self.scores = np.full((len(queries.ids), k), LOWEST)
        self.ids = np.full((len(queries.ids), k), HIGHEST)
        self.scored = 0
        root = np.array([0])
        stack = [(root, root)]
        while stack:
            stack.extend(self._visit(*stack.pop()))

    def _visit(
        self, query_nodes: np.ndarray, data_nodes: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Search sibling data nodes and return the node pairs to visit next, highest bound last."""
        query_nodes = self._split(query_nodes, self.data.radius[data_nodes].max())
        bounds = self._bounds(query_nodes, data_nodes)
        best_first = np.argsort(-bounds.max(axis=0))
        data_nodes, bounds = data_nodes[best_first], bounds[:, best_first]

        leaves = np.flatnonzero(self.data.is_leaf[data_nodes])
        offsets = lengths_to_offsets(
            self.data.stop[data_nodes[leaves]] - self.data.start[data_nodes[leaves]]
        )[:-1]
        for batch in np.split(
            leaves, np.flatnonzero(np.diff(offsets // MATMUL_BATCH_SIZE)) + 1
        ):
            is_candidate = bounds[:, batch] >= self._worst_kth(query_nodes)[:, None]
            query_rows = self.queries.rows(query_nodes[is_candidate.any(axis=1)])
            data_rows = self.data.rows(data_nodes[batch[is_candidate.any(axis=0)]])
            for start in range(0, len(data_rows), 2 * MATMUL_BATCH_SIZE):
                self._score(
                    query_rows, data_rows[start : start + 2 * MATMUL_BATCH_SIZE]
                )

        is_candidate = bounds >= self._worst_kth(query_nodes)[:, None]
        internal = np.flatnonzero(
            ~self.data.is_leaf[data_nodes] & is_candidate.any(axis=0)
        )
        return [
            (query_nodes[is_candidate[:, i]], self.data.children(data_nodes[i : i + 1]))
            for i in internal[::-1]
        ]

    def _split(self, query_nodes: np.ndarray, max_radius: float) -> np.ndarray:
        """Descend the query tree until every node is a leaf or has at most ``max_radius``."""
        queries = self.queries
        while (
            needs_split := (queries.radius[query_nodes] > max_radius)
            & ~queries.is_leaf[query_nodes]
        ).any():
            query_nodes = np.concatenate(
                [query_nodes[~needs_split], queries.children(query_nodes[needs_split])]
            )
        return query_nodes

    def _worst_kth(self, query_nodes: np.ndarray) -> np.ndarray:
        """Return each query node's pruning threshold: its queries' lowest k-th best score so far."""
        sizes = self.queries.stop[query_nodes] - self.queries.start[query_nodes]
        kth = self.scores[self.queries.rows(query_nodes), -1]
        return np.minimum.reduceat(
            np.where(kth > LOWEST + 1, kth, -np.inf), lengths_to_offsets(sizes)[:-1]
        )

    def _bounds(self, query_nodes: np.ndarray, data_nodes: np.ndarray) -> np.ndarray:
        """Return an upper bound on the inner product for each (query node, data node) pair."""
        queries, data = self.queries, self.data
        centre_products = (
            queries.points[queries.start[query_nodes]]
            @ data.points[data.start[data_nodes]].T
        )
        query_radius = queries.radius[query_nodes, None]
        query_norm = queries.centre_norm[query_nodes, None]
        data_radius = data.radius[data_nodes]
        data_norm = data.centre_norm[data_nodes]
        centre_bound = (
            centre_products
            + query_radius * data_norm
            + data_radius * (query_norm + query_radius)
        )
        # Polarization identity: 2 * <q, x> = |q|^2 + |x|^2 - |q - x|^2.
        distance = np.sqrt(
            np.maximum(query_norm**2 + data_norm**2 - 2 * centre_products, 0)
        )
        squared_norms = (
            queries.longest[query_nodes, None] ** 2 + data.longest[data_nodes] ** 2
        )
        distance_bound = (
            squared_norms - np.maximum(distance - query_radius - data_radius, 0) ** 2
        ) / 2
        return (
            np.minimum(centre_bound, distance_bound) + ROUNDING_MARGIN * squared_norms
        )

    def _products(self, query_rows: np.ndarray, data_rows: np.ndarray) -> np.ndarray:
        queries, data = self.queries, self.data
        if queries.longest[0] * data.longest[0] < 2**52:
            return (queries.points[query_rows] @ data.points[data_rows].T).astype(
                np.int64
            )
        left = queries.vectors[query_rows]
        right = data.vectors[data_rows]
        exact = left.astype(object) @ right.astype(object).T
        return exact.clip(LOWEST + 1, HIGHEST).astype(np.int64)

    def _score(self, query_rows: np.ndarray, data_rows: np.ndarray) -> None:
        """Score every (query, data) pair and merge the results into each query's top k."""
        self.scored += len(query_rows) * len(data_rows)
        products = self._products(query_rows, data_rows)
        ids = self.data.ids[data_rows]
        products[self.queries.ids[query_rows, None] == ids] = LOWEST
        thresholds = np.maximum(self.scores[query_rows, -1], LOWEST + 1)
        can_improve = products.max(axis=1) >= thresholds
        query_rows = query_rows[can_improve]
        products = products[can_improve]
        thresholds = thresholds[can_improve]
        if len(ids) > self.k:
            thresholds = np.maximum(
                thresholds, np.partition(products, -self.k, axis=1)[:, -self.k]
            )

        new_rows, new_columns = np.nonzero(products >= thresholds[:, None])
        rows = np.concatenate([np.arange(len(query_rows)).repeat(self.k), new_rows])
        scores = np.concatenate(
            [self.scores[query_rows].ravel(), products[new_rows, new_columns]]
        )
        ids = np.concatenate([self.ids[query_rows].ravel(), ids[new_columns]])
        order = np.lexsort((ids, ~scores, rows))
        top_k = order[
            lengths_to_offsets(np.bincount(rows))[:-1, None] + np.arange(self.k)
        ]
        self.scores[query_rows], self.ids[query_rows] = scores[top_k], ids[top_k]
