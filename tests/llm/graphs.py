"""Brute-force connected components, using union-find over all pairs."""

from collections.abc import Callable, Hashable, Iterable
from itertools import combinations


def find_component_roots(nodes: Iterable[Hashable], has_edge: Callable) -> dict:
    """Map each node to the first node, in input order, of its connected component."""
    nodes = list(dict.fromkeys(nodes))
    parents = list(range(len(nodes)))

    def find_root(index: int) -> int:
        while parents[index] != index:
            index = parents[index]
        return index

    for i, j in combinations(range(len(nodes)), 2):
        if find_root(i) != find_root(j) and has_edge(nodes[i], nodes[j]):
            min_root, max_root = sorted([find_root(i), find_root(j)])
            parents[max_root] = min_root
    return {node: nodes[find_root(index)] for index, node in enumerate(nodes)}
