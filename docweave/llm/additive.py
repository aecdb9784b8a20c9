"""A generalised additive model with pairwise interactions for two classes.

Features are cut into quantile bins. Boosting goes round the features in turn;
each step fits a shallow tree to one feature's bins and adds it to that
feature's table. The strongest pairs then get two-way tables in the same way.
A score is a sum of table entries, one per feature and pair.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

BINS, PAIR_BINS = 48, 8


def step_tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2, ridge: float = 2.0) -> np.ndarray:
    """Values by bin of a small regression tree over ordered bins."""
    total = np.full(len(gradient), gradient.sum() / (weight.sum() + ridge))
    if not depth or len(gradient) < 2:
        return total
    g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    gain = g ** 2 / (w + ridge) + (gradient.sum() - g) ** 2 / (weight.sum() - w + ridge)
    cut = int(np.argmax(gain)) + 1
    return np.concatenate([step_tree(gradient[:cut], weight[:cut], depth - 1, ridge),
                           step_tree(gradient[cut:], weight[cut:], depth - 1, ridge)])


def quadrant_tree(gradient: np.ndarray, weight: np.ndarray, ridge: float = 2.0) -> tuple[np.ndarray, float]:
    """Best split of a two-way table into four blocks, and its gain."""
    def corner(table):
        return np.pad(table.cumsum(0).cumsum(1), ((1, 0), (1, 0)))
    g, w = corner(gradient), corner(weight)
    n = len(gradient)
    best, gain = np.zeros_like(gradient), 0.0
    for i in range(1, n):
        for j in range(1, n):
            value, found = np.zeros_like(gradient), 0.0
            for a, b in ((0, i), (i, n)):
                for c, d in ((0, j), (j, n)):
                    gs = g[b, d] - g[a, d] - g[b, c] + g[a, c]
                    ws = w[b, d] - w[a, d] - w[b, c] + w[a, c] + ridge
                    value[a:b, c:d] = gs / ws
                    found += gs * gs / ws
            if found > gain:
                best, gain = value, found
    return best, gain


@dataclass
class AdditiveModel:
    """Cut points, one table per feature, tables of pairs, and the intercept."""

    cuts: list[np.ndarray]
    tables: list[np.ndarray]
    intercept: float
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, x[:, k], "right") for k, c in enumerate(self.cuts)], axis=1)

    def coarse(self, binned: np.ndarray, k: int) -> np.ndarray:
        return binned[:, k] * PAIR_BINS // len(self.tables[k])

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of features."""
        binned = self.bins(x)
        out = self.intercept + sum(t[binned[:, k]] for k, t in enumerate(self.tables))
        for (i, j), table in zip(self.pairs, self.pair_tables):
            out = out + table[self.coarse(binned, i), self.coarse(binned, j)]
        return 1 / (1 + np.exp(-out))


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 200, pair_rounds: int = 30, n_pairs: int = 6,
        rate: float = 0.15) -> AdditiveModel:
    """Fit to features ``x`` and labels ``y`` (0 or 1). With no rows or one
    class the model scores the class's smoothed share everywhere."""
    share = (y.sum() + 1) / (len(y) + 2)
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) if len(y) else np.zeros(0) for column in x.T]
    model = AdditiveModel(cuts, [np.zeros(len(c) + 1) for c in cuts], float(np.log(share / (1 - share))))
    if len(np.unique(y)) < 2:
        return model
    binned = model.bins(x)
    logit = np.full(len(y), model.intercept)

    def residuals():
        p = 1 / (1 + np.exp(-logit))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for k, table in enumerate(model.tables):
            g, w = residuals()
            step = rate * step_tree(np.bincount(binned[:, k], g, len(table)), np.bincount(binned[:, k], w, len(table)))
            table += step
            logit += step[binned[:, k]]

    def two_way(i, j):
        at = model.coarse(binned, i) * PAIR_BINS + model.coarse(binned, j)
        g, w = residuals()
        shape = (PAIR_BINS, PAIR_BINS)
        return at, *quadrant_tree(np.bincount(at, g, PAIR_BINS ** 2).reshape(shape),
                                  np.bincount(at, w, PAIR_BINS ** 2).reshape(shape))

    gains = {pair: two_way(*pair)[2] for pair in combinations(range(x.shape[1]), 2)}
    model.pairs = sorted(gains, key=gains.get, reverse=True)[:n_pairs]
    model.pair_tables = [np.zeros((PAIR_BINS, PAIR_BINS)) for _ in model.pairs]
    for _ in range(pair_rounds):
        for pair, table in zip(model.pairs, model.pair_tables):
            at, step, _ = two_way(*pair)
            table += rate * step
            logit += rate * step.ravel()[at]
    return model
