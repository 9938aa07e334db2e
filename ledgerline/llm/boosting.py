"""Gradient-boosted trees for two classes, kept as flat arrays.

Small enough to fit on a bounded sample with numpy. Scoring walks all rows down
one level at a time, so it is a few array operations per tree level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64
SMOOTHING = 1.0


@dataclass
class Trees:
    """All nodes of all trees; a leaf is its own child on both sides."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray  # rows with at most this value go left
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int
    base: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for root in self.roots:
            at = np.full(len(x), root)
            for _ in range(self.depth):
                at = np.where(x[rows, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
            total += self.value[at]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, monotone: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.2, least: int = 20) -> Trees:
    """Fit to features ``x`` and classes ``y`` (0 or 1).

    ``monotone`` has 1 for features that may only raise the probability, -1 for
    those that may only lower it, and 0 for the others. A leaf has ``least``
    rows or more. Without rows of both classes the result is a constant.
    """
    share = (y.sum() + SMOOTHING) / (len(y) + 2 * SMOOTHING)
    base = float(np.log(share / (1 - share)))
    nodes: list[tuple[int, float, int, int, float]] = []
    roots: list[int] = []
    if 0 < y.sum() < len(y):
        edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS)[1:-1])) for c in x.T]
        binned = np.stack([np.searchsorted(e, c, "left") for e, c in zip(edges, x.T, strict=True)], 1)
        score = np.full(len(y), base)

        def best_split(rows: np.ndarray, slope: np.ndarray, bend: np.ndarray) -> tuple[float, int, int, float, float]:
            best = (1e-6, -1, 0, 0.0, 0.0)
            whole = slope[rows].sum() ** 2 / (bend[rows].sum() + SMOOTHING)
            for f, edge in enumerate(edges):
                of = binned[rows, f]
                g, h, n = (np.cumsum(np.bincount(of, w, len(edge) + 1)) for w in (slope[rows], bend[rows], None))
                left, right = g[:-1] / (h[:-1] + SMOOTHING), (g[-1] - g[:-1]) / (h[-1] - h[:-1] + SMOOTHING)
                gain = left * g[:-1] + right * (g[-1] - g[:-1]) - whole
                allowed = (n[:-1] >= least) & (n[-1] - n[:-1] >= least) & (monotone[f] * (right - left) >= 0)
                if allowed.any() and (top := np.where(allowed, gain, -1.0)).max() > best[0]:
                    at = int(top.argmax())
                    best = (float(top[at]), f, at, float(left[at]), float(right[at]))
            return best

        def grow(rows: np.ndarray, level: int, low: float, high: float, slope: np.ndarray, bend: np.ndarray) -> int:
            """Add the node of ``rows``; its values stay within ``low`` and ``high``, which keeps constraints true below it."""
            at = len(nodes)
            value = float(np.clip(slope[rows].sum() / (bend[rows].sum() + SMOOTHING), low, high))
            nodes.append((0, np.inf, at, at, rate * value))
            gain, f, cut, left, right = best_split(rows, slope, bend) if level < depth else (0, -1, 0, 0.0, 0.0)
            if f < 0:
                score[rows] += rate * value
                return at
            middle = float(np.clip((left + right) / 2, low, high))
            goes_left = binned[rows, f] <= cut
            bounds = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle)), 0: ((low, high), (low, high))}[int(monotone[f])]
            children = [grow(part, level + 1, *b, slope, bend) for part, b in zip((rows[goes_left], rows[~goes_left]), bounds, strict=True)]
            nodes[at] = (f, float(edges[f][cut]), *children, 0.0)
            return at

        for _ in range(trees):
            p = 1 / (1 + np.exp(-score))
            roots.append(grow(np.arange(len(y)), 0, -np.inf, np.inf, y - p, p * (1 - p)))
    columns = [np.array(c) for c in zip(*nodes, strict=True)] if nodes else [np.zeros(0)] * 5
    return Trees(np.array(roots, int), *columns, depth=depth, base=base)
