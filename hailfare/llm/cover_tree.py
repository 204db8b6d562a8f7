"""Cover trees (Beygelzimer et al., 2006) and dual-tree maximum inner product search.

Given a query node with point q and radius ``a``, and a data node with point r and radius ``b``,
scores between their subtrees are bounded above by  q.r + a|r| + b|q| + ab  (Curtin and Ram, 2014).
The node pair is pruned when this bound is below the lowest k-th best score of those queries.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from math import ceil, log2

import numpy as np

from hailfare.llm.arrays import concat_ranges

# Pad radii by this fraction of the largest vector norm so rounding errors never prune a true hit.
_TOLERANCE = 1e-9
_SIBLING_BATCH_SIZE = 256


@dataclass(frozen=True)
class CoverTree:
    """An array-backed cover tree over integer vectors and their ids, rooted at node 0.

    Each node has a ``point``, a ``radius`` covering its subtree, and ``children`` child nodes
    stored contiguously from ``first_child``. The first child shares its parent's point, so every
    vector appears in exactly one leaf.
    """

    ids: np.ndarray
    vectors: np.ndarray
    point: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> "CoverTree":
        """Build a tree breadth-first from non-empty input, rooted at the vector nearest the mean."""
        points = vectors.astype(np.float64)
        margin = _TOLERANCE * np.linalg.norm(points, axis=1).max()
        by_centrality = np.argsort(np.linalg.norm(points - points.mean(axis=0), axis=1))
        node_members, nodes = [by_centrality], []
        for members in node_members:
            offsets = points[members] - points[members[0]]
            radius = np.linalg.norm(offsets, axis=1).max()
            groups = (
                [members[group] for group in _build_cover_groups(offsets, radius)]
                if len(members) > 1
                else []
            )
            nodes.append((members[0], radius + margin, len(node_members), len(groups)))
            node_members += groups
        return cls(ids, vectors, *map(np.array, zip(*nodes, strict=True)))

    @classmethod
    def from_bytes(cls, data: bytes) -> "CoverTree":
        """Deserialize a tree written by ``to_bytes``."""
        return cls(**np.load(BytesIO(data)))

    def to_bytes(self) -> bytes:
        """Serialize the tree to compressed bytes."""
        buffer = BytesIO()
        np.savez_compressed(buffer, **vars(self))
        return buffer.getvalue()

    def least_below(self, values: np.ndarray) -> np.ndarray:
        """Return the minimum of the per-vector ``values`` in each node's subtree."""
        subtree_min = values[self.point]
        for node in np.flatnonzero(self.children)[::-1]:
            subtree_min[node] = subtree_min[self.first_child[node] :][
                : self.children[node]
            ].min()
        return subtree_min


def _build_cover_groups(offsets: np.ndarray, radius: float) -> Iterator[np.ndarray]:
    """Yield index groups covering the points at the next power-of-two scale below ``radius``.

    Each group lies within that distance of its first member, and these centres are further apart.
    """
    if radius == 0:
        yield from np.arange(len(offsets))[:, None]
        return
    squared_scale = 4.0 ** (ceil(log2(radius) - _TOLERANCE) - 1)
    squared_norms = (offsets**2).sum(axis=1)
    is_unassigned = np.ones(len(offsets), dtype=bool)
    for centre in range(len(offsets)):
        if is_unassigned[centre]:
            squared_dists = (
                squared_norms[centre:]
                - 2 * (offsets[centre:] @ offsets[centre])
                + squared_norms[centre]
            )
            group = centre + np.flatnonzero(
                is_unassigned[centre:] & (squared_dists <= squared_scale)
            )
            is_unassigned[group] = False
            yield group


class DualTreeSearch:
    """Top-``k`` inner product search for each query, excluding data vectors with the query's id.

    ``lower_bounds`` holds a known lower bound on each query's k-th best score from other searches;
    lower scores are not reported. ``evaluations`` counts the inner products computed.
    """

    def __init__(
        self, queries: CoverTree, data: CoverTree, k: int, lower_bounds: np.ndarray
    ):
        self._queries = queries
        self._data = data
        self._k = k
        self._floors = queries.least_below(lower_bounds)
        self._query_points = queries.vectors[queries.point].astype(np.float64)
        self._data_points = data.vectors[data.point].astype(np.float64)
        self._data_norms = np.linalg.norm(self._data_points, axis=1)
        self.evaluations = 0

    def hits(self) -> np.ndarray:
        """Return rows of (query id, data id, exact score), breaking ties by the smaller id."""
        root = np.zeros(1, np.int64)
        return np.concatenate(
            [np.empty((0, 3), np.int64), *self._visit(root, root, -np.inf)]
        )

    def _visit(
        self, query_nodes: np.ndarray, data_nodes: np.ndarray, parent_bound: float
    ) -> Iterator[np.ndarray]:
        """Recursively search sibling query nodes against the data nodes their parent did not prune."""
        queries = self._queries
        for batch in np.array_split(
            query_nodes, ceil(len(query_nodes) / _SIBLING_BATCH_SIZE)
        ):
            for node, products in zip(
                batch, self._products(batch, data_nodes), strict=True
            ):
                lower_bound = max(parent_bound, self._floors[node])
                candidates, node_bound = self._narrow(
                    node, data_nodes, products, lower_bound
                )
                if len(candidates) and queries.children[node]:
                    children = queries.first_child[node] + np.arange(
                        queries.children[node]
                    )
                    yield from self._visit(children, candidates, node_bound)
                elif len(candidates):
                    yield self._best(queries.point[node], self._data.point[candidates])

    def _narrow(
        self,
        query_node: int,
        data_nodes: np.ndarray,
        products: np.ndarray,
        lower_bound: float,
    ) -> tuple[np.ndarray, float]:
        """Prune data nodes for a query node, expanding those with an equal or larger radius."""
        data = self._data
        query_radius = self._queries.radius[query_node]
        max_query_norm = np.linalg.norm(self._query_points[query_node]) + query_radius
        expand_radius = query_radius if self._queries.children[query_node] else 0
        while True:
            margin = query_radius * self._data_norms[data_nodes]
            if len(data_nodes) > self._k:
                # Use the (k + 1)-th best score: the points are distinct and at most one is a self-match.
                lower_bound = max(
                    lower_bound,
                    np.partition(products - margin, -self._k - 1)[-self._k - 1],
                )
            keep_mask = (
                products + margin + max_query_norm * data.radius[data_nodes]
                >= lower_bound
            )
            data_nodes = data_nodes[keep_mask]
            products = products[keep_mask]

            expand_mask = (data.children[data_nodes] > 0) & (
                data.radius[data_nodes] >= expand_radius
            )
            if not expand_mask.any():
                return data_nodes, lower_bound
            children = concat_ranges(
                data.first_child[data_nodes[expand_mask]],
                data.children[data_nodes[expand_mask]],
            )
            data_nodes = np.concatenate([data_nodes[~expand_mask], children])
            products = np.concatenate(
                [products[~expand_mask], self._products(query_node, children)]
            )

    def _products(
        self, query_nodes: np.ndarray | int, data_nodes: np.ndarray
    ) -> np.ndarray:
        products = self._query_points[query_nodes] @ self._data_points[data_nodes].T
        self.evaluations += products.size
        return products

    def _best(self, query_index: int, candidates: np.ndarray) -> np.ndarray:
        query_id = self._queries.ids[query_index]
        candidates = candidates[self._data.ids[candidates] != query_id]
        ids = self._data.ids[candidates]
        scores = self._data.vectors[candidates] @ self._queries.vectors[query_index]
        top_k = np.lexsort((ids, -scores))[: self._k]
        return np.column_stack(
            [np.full(len(top_k), query_id), ids[top_k], scores[top_k]]
        )
