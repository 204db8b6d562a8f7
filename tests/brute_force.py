"""Single-machine reference implementations of the graph algorithms."""

from collections.abc import Mapping

import numpy as np

Edges = Mapping[tuple[int, int], float]


def as_matrix(edges: Edges, fill_value: float = 0) -> tuple[list[int], np.ndarray]:
    """Return the sorted nodes and the corresponding weighted adjacency matrix."""
    nodes = sorted({node for edge in edges for node in edge})
    node_index = {node: index for index, node in enumerate(nodes)}
    matrix = np.full((len(nodes), len(nodes)), float(fill_value))
    for (source, target), value in edges.items():
        matrix[node_index[source], node_index[target]] = value
    return nodes, matrix


def pagerank(weights: Edges, damping: float) -> dict[int, float]:
    """Compute PageRank scores by power iteration."""
    nodes, transitions = as_matrix(weights)
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(300):
        scores = damping * scores @ transitions + (1 - damping) / len(nodes)
    return dict(zip(nodes, scores, strict=True))


def cheapest_paths(costs: Edges) -> dict[tuple[int, int], tuple[int, int]]:
    """Compute shortest-path cost and hop count for each reachable pair using Floyd-Warshall."""
    nodes, cost = as_matrix(costs, np.inf)
    hops = np.ones_like(cost)
    for via in range(len(nodes)):
        new_cost, new_hops = (matrix[:, [via]] + matrix[via] for matrix in (cost, hops))
        is_better = (new_cost < cost) | ((new_cost == cost) & (new_hops < hops))
        cost, hops = np.where(is_better, new_cost, cost), np.where(
            is_better, new_hops, hops
        )
    pairs = np.argwhere(np.isfinite(cost))
    return {(nodes[a], nodes[b]): (cost[a, b], hops[a, b]) for a, b in pairs if a != b}


def modularity(adjacency: np.ndarray, labels: np.ndarray) -> float:
    """Compute the modularity of community labels. ``adjacency`` must be symmetric and sum to 1."""
    degrees = adjacency.sum(axis=1)
    return (adjacency - np.outer(degrees, degrees))[labels[:, None] == labels].sum()
