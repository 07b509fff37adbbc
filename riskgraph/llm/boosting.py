"""Gradient-boosted trees for two classes, small enough to ship to every task."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Log-odds as a sum of shallow regression trees over numeric features.

    ``fit`` works in memory: give it a bounded sample of labelled rows.
    """

    trees: int = 60
    depth: int = 3
    rate: float = 0.2
    cuts: int = 24
    smoothing: float = 1.0
    start: float = 0.0
    nodes: list[list[tuple]] = field(default_factory=list)

    def fit(self, x: np.ndarray, y: np.ndarray) -> "BoostedTrees":
        x, y = np.asarray(x, dtype=float), np.asarray(y, dtype=float)
        share = np.clip(y.mean(), 1e-6, 1 - 1e-6)
        self.start = float(np.log(share / (1 - share)))
        self.nodes = []
        limits = [np.unique(np.quantile(c, np.linspace(0, 1, self.cuts + 1)[:-1])) for c in x.T]
        total = np.full(len(y), self.start)
        for _ in range(self.trees):
            p = 1 / (1 + np.exp(-total))
            tree: list[tuple] = []
            self._grow(tree, x, y - p, p * (1 - p), np.arange(len(y)), limits, self.depth)
            self.nodes.append(tree)
            total += self._values(tree, x)
        return self

    def _grow(self, tree, x, gradient, weight, rows, limits, depth) -> int:
        """Append the subtree for ``rows`` as (feature, limit, left, right, value) nodes."""
        g, w = gradient[rows].sum(), weight[rows].sum()
        at = len(tree)
        tree.append((-1, 0.0, -1, -1, self.rate * g / (w + self.smoothing)))
        best = (1e-6, -1, 0.0)
        for k, cuts in enumerate(limits if depth else []):
            left = x[rows, k][:, None] <= cuts
            gl, wl = gradient[rows] @ left, weight[rows] @ left
            gain = (gl ** 2 / (wl + self.smoothing) + (g - gl) ** 2 / (w - wl + self.smoothing)
                    - g ** 2 / (w + self.smoothing))
            if gain.max() > best[0]:
                best = (float(gain.max()), k, float(cuts[gain.argmax()]))
        _, k, limit = best
        if k >= 0:
            low = x[rows, k] <= limit
            left = self._grow(tree, x, gradient, weight, rows[low], limits, depth - 1)
            right = self._grow(tree, x, gradient, weight, rows[~low], limits, depth - 1)
            tree[at] = (k, limit, left, right, 0.0)
        return at

    @staticmethod
    def _values(tree, x) -> np.ndarray:
        out = np.empty(len(x))
        waiting = [(0, np.arange(len(x)))]
        while waiting:
            at, rows = waiting.pop()
            k, limit, left, right, value = tree[at]
            if k < 0:
                out[rows] = value
            else:
                low = x[rows, k] <= limit
                waiting += [(left, rows[low]), (right, rows[~low])]
        return out

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        x = np.asarray(x, dtype=float)
        return self.start + sum((self._values(t, x) for t in self.nodes), np.zeros(len(x)))
