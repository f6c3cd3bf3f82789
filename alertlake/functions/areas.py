"""Areas that polygons have in common, in square degrees of the lon-lat plane.

A shape is the inside of its first ring without the insides of the others. A
point is inside a ring if a ray from it crosses the ring an odd number of
times, so direction, starting point and self-crossings need no care, and an
open ring is closed.
"""

from __future__ import annotations

import numpy as np

Rings = list[list[list[float]]]


def ring_edges(rings: Rings) -> np.ndarray:
    """Edges as rows (x, y, other x, other y, ring) with x < other x; vertical
    ones bound no area."""
    edges = []
    for number, ring in enumerate(rings):
        points = np.array([p[:2] for p in ring], float).reshape(-1, 2)
        edges.append(np.column_stack([points, np.roll(points, -1, axis=0), np.full(len(points), number)]))
    found = np.concatenate(edges)
    turned = found[:, 0] > found[:, 2]
    found[turned] = found[turned][:, [2, 3, 0, 1, 4]]
    return found[found[:, 0] < found[:, 2]]


def common_area(one: np.ndarray, other: np.ndarray) -> float:
    """Area inside both shapes, given by their ``ring_edges``.

    Between two neighbouring x where an edge ends or crosses another, the
    height of what lies inside both changes evenly, so the height in the
    middle times the width is its area."""
    if not len(one) or not len(other):
        return 0.0
    left, right = max(one[:, 0].min(), other[:, 0].min()), min(one[:, 2].max(), other[:, 2].max())
    n_rings = int(one[:, 4].max()) + 1
    edges = np.concatenate([one, other + [0, 0, 0, 0, n_rings]])
    edges = edges[(edges[:, 2] > left) & (edges[:, 0] < right)]
    if left >= right or not len(edges):
        return 0.0
    x, y, end, _, ring = edges.T
    slope = (edges[:, 3] - y) / (end - x)
    start = y + slope * (left - x)  # height at the left border
    with np.errstate(divide="ignore", invalid="ignore"):
        crossing = left + (start[None, :] - start[:, None]) / (slope[:, None] - slope[None, :])
    met = (crossing > np.maximum(x[:, None], x[None, :])) & (crossing < np.minimum(end[:, None], end[None, :]))
    cuts = np.unique(np.clip(np.concatenate([x, end, crossing[met]]), left, right))
    middle, width = (cuts[1:] + cuts[:-1]) / 2, np.diff(cuts)
    spans = (x <= middle[:, None]) & (end >= middle[:, None])
    heights = np.where(spans, y + slope * (middle[:, None] - x), np.inf)
    order = np.argsort(heights, axis=1)
    heights, rings = np.take_along_axis(heights, order, axis=1), np.where(np.take_along_axis(spans, order, axis=1), ring[order], -1)

    def inside(first: int, last: int) -> np.ndarray:
        odd = [np.cumsum(rings == r, axis=1) % 2 == 1 for r in range(first, last)]
        return odd[0] & ~np.any(odd[1:], axis=0) if odd[1:] else odd[0]

    both = inside(0, n_rings) & inside(n_rings, n_rings + int(other[:, 4].max()) + 1)
    gaps = np.diff(np.where(np.isfinite(heights), heights, 0), axis=1)
    return float((gaps * both[:, :-1] * width[:, None]).sum())
