"""Score many anchors against the same candidates, using a spanning tree of the anchors for pruning.

By the Cauchy-Schwarz inequality, a candidate's scores for two anchors differ by at most the distance
between the anchors times the candidate's norm. Its score at a parent therefore bounds its score at
each child, and it is rescored only if that interval overlaps a score range the child needs.
A pruned candidate's bounds propagate down the tree, widening with each edge.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

# Scale edge lengths by this factor so that rounding errors never make the bounds too tight.
_TOLERANCE_FACTOR = 1 + 1e-5


class AnchorTree(NamedTuple):
    """A tree of integer ``anchors``, with each one's ``children`` and the edge length to its parent.

    The first anchor is the root. Its parent is the origin, where every score is 0.
    """

    anchors: np.ndarray
    children: list[list[int]]
    edges: np.ndarray


def build_spanning_tree(anchors: np.ndarray) -> AnchorTree:
    """Build the minimum spanning tree with Prim's algorithm, ordering children by descending subtree size."""
    points = anchors.astype(float)
    squared_norms = np.einsum("ij,ij->i", points, points)
    distances = squared_norms[:, None] + squared_norms - 2 * points @ points.T
    min_distances = np.full(len(points), np.inf)
    parents = np.zeros(len(points), np.intp)
    visited = [0]
    while len(visited) < len(points):
        current = visited[-1]
        distances[:, current] = min_distances[current] = np.inf
        is_closer = distances[current] < min_distances
        min_distances[is_closer], parents[is_closer] = (
            distances[current, is_closer],
            current,
        )
        visited.append(int(min_distances.argmin()))

    subtree_sizes = np.ones(len(points), np.intp)
    children = [[] for _ in points]
    for anchor in visited[:0:-1]:
        subtree_sizes[parents[anchor]] += subtree_sizes[anchor]
    for anchor in np.argsort(-subtree_sizes)[1:].tolist():
        children[parents[anchor]].append(anchor)
    edge_vectors = points - points[parents]
    edge_vectors[0] = points[0]
    return AnchorTree(
        anchors, children, np.linalg.norm(edge_vectors, axis=1) * _TOLERANCE_FACTOR
    )


def walk(
    tree: AnchorTree,
    candidates: np.ndarray,
    should_score: Callable[[int, np.ndarray, np.ndarray], np.ndarray],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each anchor's index, the sorted indices of its scored candidates, and their exact scores.

    ``candidates`` are integer vectors. ``should_score(anchor, lower, upper)`` returns a mask of the
    candidates to score, given their score bounds. The largest subtree is visited last, so only
    O(log n) sets of bounds are in memory at once.
    """
    norms = np.linalg.norm(candidates, axis=1)
    dtype = _select_exact_dtype(
        norms.max() * np.linalg.norm(tree.anchors, axis=1).max()
    )
    anchors = tree.anchors.astype(dtype)
    candidates = candidates.astype(dtype)
    stack = [(0, np.zeros(len(norms)), np.zeros(len(norms)))]
    while stack:
        anchor, lower, upper = stack.pop()
        max_delta = tree.edges[anchor] * norms
        lower, upper = lower - max_delta, upper + max_delta
        selected = np.flatnonzero(should_score(anchor, lower, upper))
        scores = (candidates.take(selected, axis=0) @ anchors[anchor]).astype(np.int64)
        lower[selected] = upper[selected] = scores.astype(float)
        yield anchor, selected, scores
        stack += [(child, lower, upper) for child in tree.children[anchor]]


def _select_exact_dtype(max_sum: float) -> type:
    """Return the fastest dtype that represents integer sums up to ``max_sum`` exactly."""
    if max_sum < 1 << 24:
        return np.float32
    return np.float64 if max_sum < 1 << 52 else np.int64
