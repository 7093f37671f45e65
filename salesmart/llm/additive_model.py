"""A generalised additive model with pairwise interactions, for yes-or-no labels.

Features are cut into quantile bins. Boosting goes round the features in turn; each step fits
a tree of three leaves to one feature and adds it to that feature's lookup table. Pairs of
features that explain most of what is left get small two-way tables in the same manner.
A score is the sum of one entry from each table.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BINS, PAIR_BINS, PAIRS = 32, 8, 8
ROUNDS, PAIR_ROUNDS, RATE = 200, 60, 0.1
SMOOTH = 5.0


class Model(NamedTuple):
    intercept: float
    cuts: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]


def bins_of(values: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    """The bin of every value; ``values`` has a column for each feature."""
    found = np.zeros(values.shape, np.int64)
    for at, c in enumerate(cuts):
        found[:, at] = np.searchsorted(c, values[:, at], "right")
    return found


def coarse(bins: np.ndarray) -> np.ndarray:
    return bins * PAIR_BINS // BINS


def chances(model: Model, values: np.ndarray) -> np.ndarray:
    """The chance of label 1 for each row of ``values``."""
    bins = bins_of(np.nan_to_num(values), model.cuts)
    total = np.full(len(values), model.intercept)
    for table, at in zip(model.tables, bins.T, strict=True):
        total += table[at]
    for a, b, table in model.pairs:
        total += table[coarse(bins[:, a]), coarse(bins[:, b])]
    return 1 / (1 + np.exp(-total))


def _leaf(gradient: float, weight: float) -> float:
    return gradient / (weight + SMOOTH)


def _best_cut(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """The gain of the best cut of a histogram and how many bins lie below it."""
    g, h = np.cumsum(gradient), np.cumsum(weight)
    gains = g[:-1] ** 2 / (h[:-1] + SMOOTH) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + SMOOTH) - g[-1] ** 2 / (h[-1] + SMOOTH)
    return (float(gains.max()), int(gains.argmax()) + 1) if len(gains) else (0.0, len(gradient))


def _three_leaves(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    _, first = _best_cut(gradient, weight)
    low, high = _best_cut(gradient[:first], weight[:first]), _best_cut(gradient[first:], weight[first:])
    second = low[1] if low[0] >= high[0] else first + high[1]
    edges = sorted({0, first, second, len(gradient)})
    return np.concatenate([np.full(b - a, _leaf(gradient[a:b].sum(), weight[a:b].sum())) for a, b in zip(edges[:-1], edges[1:], strict=True)])


def _four_leaves(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The gain and values of the best tree with one cut along each side of a two-way histogram."""
    best = (-1.0, np.zeros_like(gradient))
    g, h = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (gradient, weight))
    n = len(gradient)
    for i in range(1, n):
        for j in range(1, n):
            parts = [(slice(a, b), slice(c, d)) for a, b in ((0, i), (i, n)) for c, d in ((0, j), (j, n))]
            sums = [tuple(x[r.stop, c.stop] - x[r.start, c.stop] - x[r.stop, c.start] + x[r.start, c.start] for x in (g, h)) for r, c in parts]
            gain = sum(a * a / (b + SMOOTH) for a, b in sums)
            if gain > best[0]:
                values = np.zeros_like(gradient)
                for (r, c), (a, b) in zip(parts, sums, strict=True):
                    values[r, c] = _leaf(a, b)
                best = (gain, values)
    return best


def fit(values: np.ndarray, labels: np.ndarray) -> Model:
    """Fit the model. Without rows of both labels every chance is near the share of label 1."""
    values = np.nan_to_num(values.astype(float))
    n, width = values.shape
    share = (labels.sum() + 1) / (n + 2)
    intercept = float(np.log(share / (1 - share)))
    cuts = [np.unique(np.quantile(v, np.linspace(0, 1, BINS + 1)[1:-1])) if n else np.empty(0) for v in values.T]
    tables = [np.zeros(BINS) for _ in range(width)]
    if not 0 < labels.sum() < n:
        return Model(intercept, cuts, tables, [])
    bins, total = bins_of(values, cuts), np.full(n, intercept)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    for _ in range(ROUNDS):
        for table, at in zip(tables, bins.T, strict=True):
            gradient, weight = (np.bincount(at, x, BINS) for x in slopes())
            step = RATE * _three_leaves(gradient, weight)
            table += step
            total += step[at]

    small = coarse(bins)
    cells = {(a, b): small[:, a] * PAIR_BINS + small[:, b] for a in range(width) for b in range(a)}

    def tree(at: np.ndarray) -> tuple[float, np.ndarray]:
        return _four_leaves(*(np.bincount(at, x, PAIR_BINS**2).reshape(PAIR_BINS, -1) for x in slopes()))

    chosen = sorted(cells, key=lambda pair: -tree(cells[pair])[0])[:PAIRS]
    pairs = {pair: np.zeros((PAIR_BINS, PAIR_BINS)) for pair in chosen}
    for _ in range(PAIR_ROUNDS):
        for pair, table in pairs.items():
            step = RATE * tree(cells[pair])[1]
            table += step
            total += step.ravel()[cells[pair]]
    return Model(intercept, cuts, tables, [(a, b, table) for (a, b), table in pairs.items()])
