"""Gradient-boosted trees on counted feature combinations.

Features are small whole numbers, so a corpus of any size comes down to one
row per distinct combination with its numbers of positive and negative cases.
Trees of depth two are fitted on these counts and turned into a SQL expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass
class Trees:
    """``(feature, cut, (feature, cut, low, high) below, the same above)``."""

    base: float
    trees: list[tuple]

    def score(self, features: Column) -> Column:
        """Log odds of a struct of features, in order."""
        total = F.lit(self.base)
        value = lambda i: features.getField(f"f{i}")
        for feature, cut, below, above in self.trees:
            leaf = lambda t: F.when(value(t[0]) <= t[1], t[2]).otherwise(t[3])
            total = total + F.when(value(feature) <= cut, leaf(below)).otherwise(leaf(above))
        return total

    def predict(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        for feature, cut, below, above in self.trees:
            low, high = (np.where(x[:, t[0]] <= t[1], t[2], t[3]) for t in (below, above))
            total += np.where(x[:, feature] <= cut, low, high)
        return total


def _split(x: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> tuple[float, int, float, float, float]:
    """Best gain, feature, cut and the two leaf values."""
    value = lambda g, h: g / (h + 1.0)
    best = (0.0, 0, np.inf, value(slope.sum(), curve.sum()), value(slope.sum(), curve.sum()))
    for i in range(x.shape[1]):
        for cut in np.unique(x[:, i])[:-1]:
            low = x[:, i] <= cut
            g, h = slope[low].sum(), curve[low].sum()
            rest_g, rest_h = slope.sum() - g, curve.sum() - h
            gain = g * value(g, h) + rest_g * value(rest_g, rest_h) - slope.sum() * value(slope.sum(), curve.sum())
            if gain > best[0] + 1e-9:
                best = (gain, i, float(cut), value(g, h), value(rest_g, rest_h))
    return best


def fit(x: np.ndarray, positive: np.ndarray, negative: np.ndarray, rounds: int = 20, rate: float = 0.5) -> Trees:
    """Fit trees to combinations ``x`` with their counts."""
    odds = float(np.log((positive.sum() + 0.5) / (negative.sum() + 0.5)))
    model = Trees(odds, [])
    if not len(x) or not positive.sum() or not negative.sum():
        return model
    total, weight = np.full(len(x), odds), positive + negative
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-total))
        slope, curve = positive - weight * p, weight * p * (1 - p)
        _, feature, cut, *_ = _split(x, slope, curve)
        low, sides = x[:, feature] <= cut, []
        for side in (low, ~low):
            _, f, c, a, b = _split(x[side], slope[side], curve[side]) if side.any() else (0, 0, np.inf, 0.0, 0.0)
            sides.append((f, min(c, 1e9), float(rate * np.clip(a, -4, 4)), float(rate * np.clip(b, -4, 4))))
        tree = (feature, min(cut, 1e9), *sides)
        model.trees.append(tree)
        total += Trees(0.0, [tree]).predict(x)
    return model
