"""Brute-force reference implementations of the basket and graph algorithms."""

from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations

import numpy as np


def group_into_sets(pairs: Iterable[tuple]) -> dict:
    """Group (key, value) pairs into a set of values per key."""
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def count_pairs(basket_items: Iterable[tuple]) -> Counter:
    """Count the baskets that contain each item pair (a, b), where a < b."""
    return Counter(
        pair
        for items in group_into_sets(basket_items).values()
        for pair in combinations(sorted(items), 2)
    )


def components(edges: Iterable[tuple]) -> dict:
    """Map each node in `edges` to the set of nodes in its connected component, including itself."""
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def pagerank(weights: Counter) -> dict:
    """Solve weighted PageRank exactly, with a damping factor of 0.85."""
    nodes = sorted({node for pair in weights for node in pair})
    index = {node: position for position, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for (a, b), weight in weights.items():
        adjacency[index[a], index[b]] = adjacency[index[b], index[a]] = weight
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0),
        np.full(len(nodes), 0.15),
    )
    return dict(zip(nodes, scores / len(nodes)))
