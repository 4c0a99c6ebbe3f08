"""Vantage-point trees for batched k-nearest-neighbour search over sharded vectors.

Based on Yianilos, "Data Structures and Algorithms for Nearest Neighbor Search in General Metric
Spaces" (1993). Node ``n`` splits its points by distance from its vantage point: child ``2n`` holds
the nearer half and child ``2n + 1`` the farther half. The root is node 1.
"""

import io
from collections.abc import Iterable
from typing import NamedTuple, Self

import numpy as np

from kerbline.llm.arrays import lengths_to_offsets, concat_ranges, find_run_offsets

# Relative tolerance for floating-point error, so that ties and near ties are never pruned.
_DISTANCE_TOLERANCE = 1e-12
_PAIRS_PER_BATCH = 2**13


class VantageTree(NamedTuple):
    ids: np.ndarray  # grouped by point, ascending within each group
    id_bounds: np.ndarray
    points: np.ndarray  # distinct vectors, grouped by leaf
    leaf_bounds: np.ndarray
    vantages: np.ndarray  # vantage point of each internal node
    shells: (
        np.ndarray
    )  # each node's min and max distance from its parent's vantage point

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> Self:
        """Build a tree of deduplicated vectors, splitting by rank so ties cannot unbalance it."""
        as_bytes = np.ascontiguousarray(vectors).view(f"V{vectors[0].nbytes}").ravel()
        _, unique_idx, inverse_idx = np.unique(
            as_bytes, return_index=True, return_inverse=True
        )
        points = vectors[unique_idx]

        num_leaves = 1 << ((len(points) - 1) // max(leaf_size, 2)).bit_length()
        vantages = np.zeros((num_leaves, points.shape[1]))
        shells = np.zeros((2 * num_leaves, 2))
        indices_by_node = {1: np.arange(len(points))}
        for node in range(1, num_leaves):
            indices = indices_by_node.pop(node)
            # A vantage point on the boundary gives the widest spread of distances.
            vantages[node] = points[
                indices[
                    _euclidean_distances(points[indices], points[indices[0]]).argmax()
                ]
            ]
            distances = _euclidean_distances(points[indices], vantages[node])
            for child, half in enumerate(
                np.array_split(np.argsort(distances, kind="stable"), 2)
            ):
                indices_by_node[2 * node + child] = indices[half]
                shells[2 * node + child] = distances[half[[0, -1]]]

        order = np.concatenate(list(indices_by_node.values()))
        point_idx = np.argsort(order)[inverse_idx]
        ids = ids[np.lexsort((ids, point_idx))]
        id_bounds = lengths_to_offsets(np.bincount(point_idx))
        leaf_bounds = lengths_to_offsets(
            [len(indices) for indices in indices_by_node.values()]
        )
        return cls(ids, id_bounds, points[order], leaf_bounds, vantages, shells)

    @property
    def leaves(self) -> int:
        """The number of leaves, which is also the node index of the first leaf."""
        return len(self.vantages)

    def home_leaves(self, queries: np.ndarray) -> np.ndarray:
        """Return the leaf node that each query falls into."""
        nodes = np.ones(len(queries), np.int64)
        for _ in range(self.leaves.bit_length() - 1):
            distances = _euclidean_distances(queries, self.vantages[nodes])
            nodes = 2 * nodes + (distances > self.shells[2 * nodes, 1])
        return nodes

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **self._asdict())
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> Self:
        return cls(**np.load(io.BytesIO(content)))


class KnnSearch:
    """Find each query's ``k`` nearest neighbours across trees, excluding the query's own id.

    By the triangle inequality, a query's distance to a node's shell is a lower bound on its
    distance to any point in that node. A node is pruned when ``factor`` times this bound exceeds
    the current k-th nearest distance, which carries over between trees. ``compared`` counts the
    query-point pairs evaluated.
    """

    def __init__(
        self,
        trees: Iterable[VantageTree],
        ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        factor: float,
    ):
        self._ids = ids
        self._queries = queries
        self._k = k
        self._factor = factor
        self._found = np.zeros((len(ids), k), np.int64)
        self._filled = np.zeros((len(ids), k), bool)
        self._nearness = np.full((len(ids), k), np.inf)
        self.compared = 0

        for tree in trees:
            query_leaves = tree.home_leaves(queries)
            for leaf in np.unique(query_leaves):
                self._scan(tree, leaf, np.flatnonzero(query_leaves == leaf))
            self._visit(tree, 1, np.arange(len(ids)), query_leaves)

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return parallel arrays of query ids, neighbour ids and distances."""
        query_idx, ranks = np.nonzero(self._filled)
        return (
            self._ids[query_idx],
            self._found[query_idx, ranks],
            self._nearness[query_idx, ranks],
        )

    def _visit(
        self,
        tree: VantageTree,
        node: int,
        query_idx: np.ndarray,
        query_leaves: np.ndarray,
    ) -> None:
        if not len(query_idx):
            return
        if node >= tree.leaves:
            self._scan(tree, node, query_idx[query_leaves[query_idx] != node])
            return
        distances = _euclidean_distances(self._queries[query_idx], tree.vantages[node])
        for child in (2 * node, 2 * node + 1):
            min_dist, max_dist = tree.shells[child]
            lower_bound = np.maximum(
                min_dist - distances, distances - max_dist
            ) - _DISTANCE_TOLERANCE * (distances + max_dist)
            is_pruned = self._factor * lower_bound > self._nearness[query_idx, -1]
            self._visit(tree, child, query_idx[~is_pruned], query_leaves)

    def _scan(self, tree: VantageTree, leaf: int, query_idx: np.ndarray) -> None:
        """Prefilter a leaf with one matrix product, then compute exact distances for candidates."""
        start, stop = tree.leaf_bounds[leaf - tree.leaves :][:2]
        points = tree.points[start:stop]
        queries = self._queries[query_idx]
        self.compared += len(points) * len(queries)
        sq_norm_sums = np.square(queries).sum(axis=1)[:, None] + np.square(points).sum(
            axis=1
        )
        sq_lower_bounds = (
            1 - _DISTANCE_TOLERANCE
        ) * sq_norm_sums - 2 * queries @ points.T
        rows, cols = np.nonzero(
            ~(sq_lower_bounds > np.square(self._nearness[query_idx, -1:]))
        )
        for offset in range(0, len(rows), _PAIRS_PER_BATCH):
            batch = slice(offset, offset + _PAIRS_PER_BATCH)
            self._measure(tree, query_idx[rows[batch]], start + cols[batch])

    def _measure(
        self, tree: VantageTree, query_idx: np.ndarray, point_idx: np.ndarray
    ) -> None:
        """Compute exact distances for query-point pairs and merge them into the top ``k``.

        Only a point's ``k`` smallest ids can qualify, plus one in case the query's id is included.
        """
        distances = _euclidean_distances(
            self._queries[query_idx], tree.points[point_idx]
        )
        id_starts = tree.id_bounds[point_idx]
        id_counts = np.minimum(tree.id_bounds[point_idx + 1] - id_starts, self._k + 1)
        query_idx = np.repeat(query_idx, id_counts)
        neighbour_ids = tree.ids[concat_ranges(id_starts, id_counts)]
        not_self = neighbour_ids != self._ids[query_idx]
        self._admit(
            query_idx[not_self],
            neighbour_ids[not_self],
            np.repeat(distances, id_counts)[not_self],
        )

    def _admit(
        self, query_idx: np.ndarray, neighbour_ids: np.ndarray, distances: np.ndarray
    ) -> None:
        affected_queries = np.unique(query_idx)
        rows, ranks = np.nonzero(self._filled[affected_queries])
        existing_idx = affected_queries[rows]
        query_idx = np.concatenate([existing_idx, query_idx])
        neighbour_ids = np.concatenate(
            [self._found[existing_idx, ranks], neighbour_ids]
        )
        distances = np.concatenate([self._nearness[existing_idx, ranks], distances])

        order = np.lexsort((neighbour_ids, distances, query_idx))
        ranks = concat_ranges(0, np.diff(find_run_offsets(query_idx[order])))
        order = order[ranks < self._k]
        ranks = ranks[ranks < self._k]
        self._filled[query_idx[order], ranks] = True
        self._found[query_idx[order], ranks] = neighbour_ids[order]
        self._nearness[query_idx[order], ranks] = distances[order]


def _euclidean_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(points - others).sum(axis=1))
