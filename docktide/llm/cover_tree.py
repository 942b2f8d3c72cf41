"""Cover trees over one block of vectors, and dual-tree maximum inner product search (MIPS).

The node-pair bound is from Curtin and Ram, "Dual-tree fast exact max-kernel search"
(2014).
"""

from dataclasses import dataclass, field
from heapq import heappop, heappush
from itertools import count

import numpy as np

# The radius shrinks by this factor from a node to its children, unless MAX_CHILDREN is hit first.
BASE = 2.0
MAX_CHILDREN = 8
LEAF_SIZE = 256

NO_SCORE = np.iinfo(np.int64).min + 1
# Bounds are widened by this relative tolerance so that floating-point error never causes pruning.
_TOLERANCE = 1e-9


@dataclass(slots=True)
class Node:
    """A tree node covering the points in `rows`, all within `radius` of the first, the `centre`."""

    rows: slice
    centre: np.ndarray
    centre_norm: float
    radius: float
    max_norm: float
    children: list["Node"] = field(default_factory=list)


class CoverTree:
    """Integer vectors and their ids, reordered so that each node covers a contiguous range.

    A node shares its centre with its first child (nesting). Each subsequent centre is the point
    farthest from the previous ones, and points are assigned to their nearest centre. The children
    thus cover the node within a radius below the distance between any two centres (separation).
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = LEAF_SIZE
    ):
        self._points = vectors.astype(np.float64)
        self._norms = np.linalg.norm(self._points, axis=1)
        self._order = np.arange(len(ids))
        self._to_centre = self._distances(self._order, 0)
        self.root = self._node(0, len(ids))
        queue = [self.root]
        for node in queue:
            if node.rows.stop - node.rows.start > leaf_size:
                node.children = self._split(node)
                queue += node.children
        self.ids, self.vectors = ids[self._order], vectors[self._order]

    def _distances(self, members: np.ndarray, centre: int) -> np.ndarray:
        diffs = self._points[members] - self._points[centre]
        return np.sqrt(np.einsum("ij,ij->i", diffs, diffs))

    def _node(self, start: int, stop: int) -> Node:
        rows = slice(start, stop)
        centre = self._order[start]
        maxima = self._to_centre[rows].max(), self._norms[self._order[rows]].max()
        return Node(
            rows, self._points[centre], float(self._norms[centre]), *map(float, maxima)
        )

    def _split(self, node: Node) -> list[Node]:
        members = self._order[node.rows]
        distances = self._to_centre[node.rows]
        assignments = np.zeros(len(members), int)
        if node.radius == 0:
            assignments[len(members) // 2 :] = 1
        for child_index in range(1, MAX_CHILDREN):
            if distances.max() <= node.radius / BASE:
                break
            new_distances = self._distances(members, members[distances.argmax()])
            assignments[new_distances < distances] = child_index
            distances = np.minimum(distances, new_distances)

        order = np.lexsort((distances, assignments))
        self._order[node.rows], self._to_centre[node.rows] = (
            members[order],
            distances[order],
        )
        bounds = [
            node.rows.start,
            *(node.rows.start + np.bincount(assignments).cumsum()).tolist(),
        ]
        return [self._node(start, stop) for start, stop in zip(bounds, bounds[1:])]


class DualTreeSearch:
    """Finds each query's top `k` inner products, excluding its own id. Smaller ids win ties.

    `scores` and `ids` have one row per query, in query tree order, padded with `NO_SCORE`.
    `scored_pairs` counts the inner products computed after pruning.
    """

    def __init__(self, queries: CoverTree, data: CoverTree, k: int):
        self._queries = queries
        self._data = data
        self._k = k
        self.scores = np.full((len(queries.ids), k), NO_SCORE)
        self.ids = np.zeros((len(queries.ids), k), np.int64)
        self.scored_pairs = 0
        # Doubles multiply much faster than integers, and are exact up to 2 ** 53.
        dtype = (
            np.float64
            if queries.root.max_norm * data.root.max_norm < 2**52
            else np.int64
        )
        self._left = queries.vectors.astype(dtype)
        self._right = data.vectors.astype(dtype)

        stack = [(queries.root, [data.root])]
        while stack:
            query_node, data_nodes = stack.pop()
            if query_node.children:
                data_nodes = self._narrowed(query_node, data_nodes)
                stack += [(child, data_nodes) for child in query_node.children]
            else:
                self._settle(query_node, data_nodes)

    def _narrowed(self, query_node: Node, data_nodes: list[Node]) -> list[Node]:
        """Descend the data tree to the query node's scale, pruning nodes that cannot be top-k.

        A node with more than k points gives a lower bound on each kth score in `query_node`.
        """
        threshold, candidates, queue = -np.inf, [], list(data_nodes)
        for node in queue:
            lower, upper = _bounds(query_node, node)
            if node.rows.stop - node.rows.start > self._k:
                threshold = max(threshold, lower)
            if upper >= threshold and node.children and node.radius > query_node.radius:
                queue += node.children
            else:
                candidates.append((upper, node))
        return [node for upper, node in candidates if upper >= threshold]

    def _settle(self, query_node: Node, data_nodes: list[Node]) -> None:
        """Search best-first, pruning nodes whose upper bound is below every query's kth score."""
        heap, tie_breaker = [], count()
        while data_nodes or heap:
            for node in data_nodes:
                heappush(
                    heap, (-(query_node.centre @ node.centre), next(tie_breaker), node)
                )
            node, data_nodes = heappop(heap)[-1], []
            if _bounds(query_node, node)[1] >= self.scores[query_node.rows, -1].min():
                data_nodes = node.children
                if not data_nodes:
                    self._compare(query_node.rows, node.rows)

    def _compare(self, query_rows: slice, data_rows: slice) -> None:
        products = (self._left[query_rows] @ self._right[data_rows].T).astype(np.int64)
        self.scored_pairs += products.size
        best_scores = self.scores[query_rows]
        best_ids = self.ids[query_rows]
        query_indices, data_indices = np.nonzero(products >= best_scores[:, -1:])
        scores = products[query_indices, data_indices]
        ids = self._data.ids[data_rows][data_indices]
        is_better = (scores > best_scores[query_indices, -1]) | (
            ids < best_ids[query_indices, -1]
        )
        is_better &= ids != self._queries.ids[query_rows][query_indices]
        if not is_better.any():
            return

        changed = np.unique(query_indices[is_better])
        query_indices = np.concatenate(
            [np.repeat(changed, self._k), query_indices[is_better]]
        )
        scores = np.concatenate([best_scores[changed].ravel(), scores[is_better]])
        ids = np.concatenate([best_ids[changed].ravel(), ids[is_better]])
        order = np.lexsort((ids, -scores, query_indices))
        top_k = order[
            np.searchsorted(query_indices[order], changed)[:, None] + np.arange(self._k)
        ]
        best_scores[changed], best_ids[changed] = scores[top_k], ids[top_k]


def _bounds(left: Node, right: Node) -> tuple[float, float]:
    """Return lower and upper bounds on the inner products between the points of two nodes."""
    centre_dot = left.centre @ right.centre
    norm_bound = left.max_norm * right.max_norm
    margin = left.radius * right.centre_norm + right.radius * (
        left.centre_norm + left.radius
    )
    return (
        centre_dot - margin - _TOLERANCE * norm_bound,
        min(centre_dot + margin, norm_bound) + _TOLERANCE * norm_bound,
    )
