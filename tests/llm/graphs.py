"""Reference implementation of connected components using breadth-first search."""

from collections import defaultdict
from collections.abc import Iterable


def connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    component_by_node = {}
    for node in nodes:
        if node not in component_by_node:
            component, frontier = set(), {node}
            while frontier:
                component |= frontier
                frontier = set().union(*(neighbours[n] for n in frontier)) - component
            component_by_node |= dict.fromkeys(component, component)
    return component_by_node
