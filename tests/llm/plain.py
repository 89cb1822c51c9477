"""Brute-force reference implementations shared by the operator tests."""

from collections import defaultdict


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    adjacency, component_ids = defaultdict(list), {}
    for src, dst in edges:
        adjacency[src].append(dst)
        adjacency[dst].append(src)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = root
                stack += adjacency[node]
    return component_ids
