"""Plain single-process versions of shared steps, to hold results against."""

from __future__ import annotations


def reachable(nodes, linked) -> dict:
    """Smallest node that each node reaches, given a symmetric test for links."""
    nodes = list(nodes)
    root = {n: n for n in nodes}
    changed = True
    pairs = [(a, b) for i, a in enumerate(nodes) for b in nodes[i + 1 :] if linked(a, b)]
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root
