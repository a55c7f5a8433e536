"""A vantage-point tree (Yianilos, 1993) for batched nearest-neighbour search over one shard.

Neighbours are ranked by cosine similarity. The tree uses the chord distance between unit vectors,
which gives the same ranking and satisfies the triangle inequality.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

# Floating-point tolerances, so that neither pruning nor a matrix product drops an exact tie.
_CHORD_SLACK = 1e-6
_COSINE_SLACK = 1e-12


@dataclass(frozen=True)
class VantageTree:
    """A complete binary tree in which node ``n`` has children ``2n + 1`` and ``2n + 2``.

    Each node splits a contiguous range of rows in half: the distance to its vantage point is at
    most its radius in the first half, and at least its radius in the second.
    """

    ids: np.ndarray
    vectors: np.ndarray
    vantage_points: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int) -> Self:
        """Build a tree from non-zero vectors, with at most ``leaf_rows`` (2 or more) per leaf."""
        normalized = _units(vectors)
        order = np.argsort(ids)
        num_inner_nodes = (1 << ((len(ids) - 1) // leaf_rows).bit_length()) - 1
        points = np.empty((num_inner_nodes, vectors.shape[1]))
        radii = np.empty(num_inner_nodes)
        node_rows = [order]
        for node in range(num_inner_nodes):
            rows = node_rows[node]
            middle = len(node_rows[node]) // 2
            # An outlying vantage point spreads distances widest, which gives the tightest bounds.
            points[node] = normalized[
                rows[np.argmin(normalized[rows] @ normalized[rows].mean(axis=0))]
            ]
            distances = _chord_distance(normalized[rows] @ points[node])
            nearest_first = np.argsort(distances, kind="stable")
            rows[:], radii[node] = rows[nearest_first], distances[nearest_first[middle]]
            node_rows += [rows[:middle], rows[middle:]]
        return cls(ids[order], vectors[order], points, radii)


class TreeSearch:
    """Finds each query's ``count`` nearest neighbours in a tree, excluding the query's own id.

    A subtree is pruned if its distance lower bound, times ``relaxation``, exceeds the distance to
    the query's current farthest neighbour.
    """

    def __init__(
        self,
        tree: VantageTree,
        ids: np.ndarray,
        queries: np.ndarray,
        count: int,
        relaxation: float,
    ):
        self._tree = tree
        self._query_ids = ids
        self._queries = _rescale_vectors(queries)
        self._units = _units(queries)
        self._count = count
        self._relaxation = relaxation
        self._scores = np.full((len(ids), count), -np.inf)
        self._found = np.zeros((len(ids), count), np.int64)
        self._home_leaves = np.full(len(ids), -1)
        self.comparisons = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query id, neighbour id and cosine similarity for every neighbour found."""
        all_queries = np.arange(len(self._query_ids))
        all_rows = range(len(self._tree.ids))
        # Search each query's own (home) leaf first to get a good bound for pruning the others.
        for only_home in (True, False):
            self._visit(0, all_rows, all_queries, np.zeros(len(all_queries)), only_home)
        query, rank = np.isfinite(self._scores).nonzero()
        return (
            self._query_ids[query],
            self._found[query, rank],
            self._scores[query, rank],
        )

    def _visit(
        self,
        node: int,
        rows: range,
        queries: np.ndarray,
        bounds: np.ndarray,
        only_home: bool,
    ) -> None:
        home_leaves = self._home_leaves[queries]
        kth_distances = _chord_distance(self._scores[queries, -1])
        if only_home:
            active = (home_leaves < 0) & (bounds <= 0)
        else:
            active = (home_leaves != node) & (
                (bounds - _CHORD_SLACK) * self._relaxation <= kth_distances
            )
        queries, bounds = queries[active], bounds[active]
        if not len(queries):
            return
        if node >= len(self._tree.radii):
            self._scan(slice(rows.start, rows.stop), queries)
            if only_home:
                self._home_leaves[queries] = node
            return
        distances = _chord_distance(
            self._units[queries] @ self._tree.vantage_points[node]
        )
        margins = distances - self._tree.radii[node]
        middle = len(rows) // 2
        self._visit(
            2 * node + 1, rows[:middle], queries, np.maximum(bounds, margins), only_home
        )
        self._visit(
            2 * node + 2,
            rows[middle:],
            queries,
            np.maximum(bounds, -margins),
            only_home,
        )

    def _scan(self, leaf: slice, queries: np.ndarray) -> None:
        """Select candidates from a leaf with a matrix product, then rescore them pairwise."""
        ids = self._tree.ids[leaf]
        vectors = self._tree.vectors[leaf]
        approx_scores = self._units[queries] @ _units(vectors).T
        approx_scores[self._query_ids[queries, None] == ids] = -np.inf
        self.comparisons += approx_scores.size
        all_scores = np.hstack([approx_scores, self._scores[queries]])
        threshold = np.partition(all_scores, -self._count, axis=1)[
            :, -self._count, None
        ]
        query, row = (approx_scores > threshold - _COSINE_SLACK).nonzero()
        exact_scores = _rowwise_cosine_similarity(
            self._queries[queries[query]], _rescale_vectors(vectors)[row]
        )
        self._admit(queries[query], ids[row], exact_scores)

    def _admit(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        affected = np.unique(queries)
        queries = np.concatenate([queries, np.repeat(affected, self._count)])
        ids = np.concatenate([ids, self._found[affected].ravel()])
        scores = np.concatenate([scores, self._scores[affected].ravel()])
        order = np.lexsort((ids, -scores, queries))
        top_k = order[
            np.searchsorted(queries[order], affected)[:, None] + np.arange(self._count)
        ]
        self._found[affected], self._scores[affected] = ids[top_k], scores[top_k]


def _rowwise_cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute cosine similarity per row. Unlike in a matrix product, equal pairs round equally."""
    norm_products = np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
    return (left * right).sum(axis=1) / norm_products


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale by powers of two, which is exact, so that squares neither overflow nor underflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _chord_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
