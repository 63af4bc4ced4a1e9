"""Search a flat graph of unit vectors for all neighbours within a range.

A graph is built on a shard of vectors. Each vector gets edges to near ones, but
none to a vector that another neighbour leads to anyway (robust pruning), so a few
edges go in every direction. A search walks from its starting points towards the
query, and opens every vector inside the range that it meets.
"""

from __future__ import annotations

import heapq

import numpy as np

CANDIDATES = 48  # nearest vectors of which edges are chosen
DEGREE = 16
DETOUR = 1.2  # an edge is spared if another one comes this much nearer to its end
ROWS = 1024  # rows compared with a shard at once


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, without overflow for very large or small components."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def pruned(near: np.ndarray, distance: np.ndarray, vectors: np.ndarray) -> list[int]:
    """The edges of a vector, chosen from ``near`` in order of ``distance``."""
    chosen: list[int] = []
    between = np.sqrt(np.maximum(0, 2 - 2 * vectors[near] @ vectors[near].T))
    left = np.ones(len(near), bool)
    while left.any() and len(chosen) < DEGREE:
        k = int(left.argmax())
        chosen.append(int(near[k]))
        left &= DETOUR * between[k] > distance
        left[k] = False
    return chosen


def build(vectors: np.ndarray) -> list[list[int]]:
    """Edges of every vector of a shard, in both directions."""
    n = len(vectors)
    edges: list[list[int]] = []
    for start in range(0, n, ROWS):
        cosine = vectors[start:start + ROWS] @ vectors.T
        cosine[np.arange(len(cosine)), np.arange(start, start + len(cosine))] = -2
        k = min(CANDIDATES, n - 1)
        near = np.argpartition(-cosine, k - 1, axis=1)[:, :k] if k else np.zeros((len(cosine), 0), int)
        for row, some in zip(cosine, near):
            some = some[np.argsort(-row[some], kind="stable")]
            edges.append(pruned(some, np.sqrt(np.maximum(0, 2 - 2 * row[some])), vectors))
    both = [set(e) for e in edges]
    for k, ends in enumerate(edges):
        for end in ends:
            both[end].add(k)
    return [sorted(e) for e in both]


def search(query: np.ndarray, starts: list[int], vectors: np.ndarray, edges: list[np.ndarray], cosine: float,
           width: int) -> list[int]:
    """The vectors of at least ``cosine`` to the query that a greedy walk finds.

    The walk keeps the ``width`` best vectors so far and ends when no unopened one
    is among them. Those inside the range are opened in any case.
    """
    seen = set(starts)
    open_, best, found, new = [], [], [], list(seen)
    while True:
        for at, value in zip(new, (vectors[new] @ query).tolist() if new else ()):
            heapq.heappush(open_, (-value, at))
            heapq.heappush(best, value)
            if len(best) > width:
                heapq.heappop(best)
            if value >= cosine:
                found.append(at)
        if not open_:
            return found
        value, at = heapq.heappop(open_)
        if -value < min(best[0], cosine):
            return found
        new = [k for k in edges[at].tolist() if k not in seen]
        seen.update(new)
