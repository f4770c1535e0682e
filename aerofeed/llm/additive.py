"""A generalised additive model with pairwise interactions.

Every feature is cut into bins.  Boosting goes round the features again and
again; each step fits a shallow tree to the residuals over one feature's
bins and adds it to that feature's lookup table.  Then the same is done over
the bin grids of the most useful feature pairs.  A score is the sum of the
looked-up values, so every prediction can be read off the tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

BINS = 32
COARSE = 8
ROUNDS = 150
PAIR_ROUNDS = 60
PAIRS = 4
RATE = 0.1
SMOOTHING = 10.0


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _leaf(gradient: float, weight: float) -> float:
    return gradient / (weight + SMOOTHING)


def _split(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of a row of bins."""
    g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    if not len(g):
        return 0.0, 0
    rest_g, rest_w = gradient.sum() - g, weight.sum() - w
    gain = g ** 2 / (w + SMOOTHING) + rest_g ** 2 / (rest_w + SMOOTHING)
    at = int(gain.argmax())
    return float(gain[at]), at + 1


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Values of a shallow tree over one feature's bins."""
    out = np.full(len(gradient), _leaf(gradient.sum(), weight.sum()))
    if depth:
        _, at = _split(gradient, weight)
        if at:
            out[:at] = _tree(gradient[:at], weight[:at], depth - 1)
            out[at:] = _tree(gradient[at:], weight[at:], depth - 1)
    return out


def _grid_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """A cut along one axis of a grid, then one along the other in each half."""
    best = (-1.0, np.zeros_like(gradient))
    for turned in (False, True):
        g, w = (gradient.T, weight.T) if turned else (gradient, weight)
        _, at = _split(g.sum(1), w.sum(1))
        values, gain = np.zeros_like(g), 0.0
        for rows in (slice(0, at), slice(at, None)):
            if g[rows].size:
                more, cut = _split(g[rows].sum(0), w[rows].sum(0))
                gain += more
                for columns in (slice(0, cut), slice(cut, None)):
                    values[rows, columns] = _leaf(g[rows, columns].sum(), w[rows, columns].sum())
        if gain > best[0]:
            best = (gain, values.T if turned else values)
    return best


@dataclass
class AdditiveModel:
    intercept: float
    edges: list[np.ndarray]                              # between each feature's bins
    tables: list[np.ndarray]                             # a value for each bin
    pairs: list[tuple[int, int, np.ndarray]]             # features, values of their coarse grid

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, features[:, i], "right") for i, e in enumerate(self.edges)]

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        bins = self.bins(features)
        total = np.full(len(features), self.intercept)
        for table, own in zip(self.tables, bins, strict=True):
            total += table[own]
        for a, b, grid in self.pairs:
            total += grid[bins[a] * COARSE // BINS, bins[b] * COARSE // BINS]
        return sigmoid(total)


def fit(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Learn from rows of finite features and 0/1 labels.

    Without rows every score is 0.5; with labels of one kind only, the
    scores lean to that label as far as the number of rows bears out.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = [np.unique(np.quantile(column, quantiles)) if len(labels) else np.zeros(0) for column in features.T]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, [np.zeros(BINS) for _ in edges], [])
    if labels.min(initial=1) == labels.max(initial=0):
        return model
    bins = model.bins(features)
    total = np.full(len(labels), model.intercept)
    for _ in range(ROUNDS):
        for table, own in zip(model.tables, bins, strict=True):
            p = sigmoid(total)
            step = RATE * _tree(np.bincount(own, labels - p, BINS), np.bincount(own, p * (1 - p), BINS))
            table += step
            total += step[own]
    coarse = [b * COARSE // BINS for b in bins]

    def grid(a: int, b: int) -> tuple[float, np.ndarray]:
        p, cell = sigmoid(total), coarse[a] * COARSE + coarse[b]
        sums = [np.bincount(cell, x, COARSE * COARSE).reshape(COARSE, COARSE) for x in (labels - p, p * (1 - p))]
        return _grid_tree(*sums)

    chosen = sorted(combinations(range(len(edges)), 2), key=lambda ab: -grid(*ab)[0])[:PAIRS]
    model.pairs = [(a, b, np.zeros((COARSE, COARSE))) for a, b in chosen]
    for _ in range(PAIR_ROUNDS):
        for a, b, values in model.pairs:
            step = RATE * grid(a, b)[1]
            values += step
            total += step[coarse[a], coarse[b]]
    return model
