"""A generalised additive model with pairwise interactions, for yes-or-no labels.

Every feature is cut into bins. Boosting goes round the features again and
again, fits a shallow tree to the current errors along one feature and adds its
leaves to that feature's table; then the same for the pairs of features that
explain most of what is left. The model is those tables: a score is a sum of
looked-up numbers, so it can be read and is fast for whole batches.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

BINS = 48
PAIR_BINS = 12


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def gain(g: np.ndarray, h: np.ndarray, ridge: float) -> np.ndarray:
    return g * g / (h + ridge)


@dataclass
class AdditiveModel:
    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(x), self.base)
        for column, edges, table in zip(x.T, self.edges, self.tables):
            total += table[np.searchsorted(edges, column, side="right")]
        coarse = [np.searchsorted(e, column, side="right") for column, e in zip(x.T, self.pair_edges)]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[coarse[a], coarse[b]]
        return sigmoid(total)


def cut_points(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1]))


def shallow_tree(g: np.ndarray, h: np.ndarray, leaves: int, ridge: float) -> np.ndarray:
    """Step for every bin of one feature, from a tree that splits where it gains most."""
    parts = [(0, len(g))]
    while len(parts) < leaves:
        best = (1e-9, None, None)
        for a, b in parts:
            left_g, left_h = np.cumsum(g[a:b])[:-1], np.cumsum(h[a:b])[:-1]
            all_g, all_h = g[a:b].sum(), h[a:b].sum()
            better = gain(left_g, left_h, ridge) + gain(all_g - left_g, all_h - left_h, ridge) - gain(all_g, all_h, ridge)
            if len(better) and better.max() > best[0]:
                best = (better.max(), (a, b), a + 1 + int(better.argmax()))
        if best[1] is None:
            break
        (a, b), cut = best[1:]
        parts.remove((a, b))
        parts += [(a, cut), (cut, b)]
    step = np.zeros(len(g))
    for a, b in parts:
        step[a:b] = g[a:b].sum() / (h[a:b].sum() + ridge)
    return step


def quadrants(g: np.ndarray, h: np.ndarray, ridge: float) -> tuple[float, np.ndarray]:
    """The best cut of a pair's table into four parts: its gain, and the step for every cell."""
    sums = [np.pad(x, ((1, 0), (1, 0))).cumsum(0).cumsum(1) for x in (g, h)]
    corners = []
    for s in sums:
        inner, right, down, whole = s[1:-1, 1:-1], s[1:-1, -1:], s[-1:, 1:-1], s[-1, -1]
        corners.append([inner, right - inner, down - inner, whole - right - down + inner])
    if not corners[0][0].size:
        return 0.0, np.zeros(g.shape)
    gains = sum(gain(a, b, ridge) for a, b in zip(*corners))
    i, j = np.unravel_index(gains.argmax(), gains.shape)
    steps = [a[i, j] / (b[i, j] + ridge) for a, b in zip(*corners)]
    step = np.empty(g.shape)
    step[:i + 1, :j + 1], step[:i + 1, j + 1:], step[i + 1:, :j + 1], step[i + 1:, j + 1:] = steps
    return float(gains[i, j] - gain(sums[0][-1, -1], sums[1][-1, -1], ridge)), step


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 150, pairs: int = 10, rate: float = 0.15,
        leaves: int = 4, ridge: float = 2.0) -> AdditiveModel:
    """Learn from rows of features and labels 0 and 1; without rows every score is one half."""
    base = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    if not len(y):
        return AdditiveModel(base, [np.zeros(0)] * x.shape[1], [np.zeros(1)] * x.shape[1])
    edges = [cut_points(c, BINS) for c in x.T]
    binned = [np.searchsorted(e, c, side="right") for e, c in zip(edges, x.T)]
    tables = [np.zeros(len(e) + 1) for e in edges]
    total = np.full(len(y), base)
    for _ in range(rounds):
        for bins, table in zip(binned, tables):
            p = sigmoid(total)
            step = rate * shallow_tree(np.bincount(bins, y - p, len(table)),
                                       np.bincount(bins, p * (1 - p), len(table)), leaves, ridge)
            table += step
            total += step[bins]

    pair_edges = [cut_points(c, PAIR_BINS) for c in x.T]
    coarse = [np.searchsorted(e, c, side="right") for e, c in zip(pair_edges, x.T)]
    sizes = [len(e) + 1 for e in pair_edges]

    def split(a: int, b: int) -> tuple[float, np.ndarray]:
        p = sigmoid(total)
        cell, shape = coarse[a] * sizes[b] + coarse[b], (sizes[a], sizes[b])
        return quadrants(np.bincount(cell, y - p, shape[0] * shape[1]).reshape(shape),
                         np.bincount(cell, p * (1 - p), shape[0] * shape[1]).reshape(shape), ridge)

    every = [(a, b) for a in range(x.shape[1]) for b in range(a)]
    chosen = sorted(every, key=lambda ab: -split(*ab)[0])[:pairs]
    pair_tables = [np.zeros((sizes[a], sizes[b])) for a, b in chosen]
    for _ in range(rounds // 3):
        for (a, b), table in zip(chosen, pair_tables):
            step = rate * split(a, b)[1]
            table += step
            total += step[coarse[a], coarse[b]]
    return AdditiveModel(base, edges, tables, pair_edges, chosen, pair_tables)
