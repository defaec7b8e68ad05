"""Small gradient-boosted trees that are scored as Spark column expressions."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass
class Split:
    """Goes left if feature ``at`` is at most ``limit``; leaves are numbers."""

    at: int
    limit: float
    left: Split | float
    right: Split | float

    def column(self, features: Column) -> Column:
        left, right = (s.column(features) if isinstance(s, Split) else F.lit(float(s)) for s in (self.left, self.right))
        return F.when(features[self.at] <= self.limit, left).otherwise(right)

    def values(self, x: np.ndarray) -> np.ndarray:
        left, right = (s.values(x) if isinstance(s, Split) else s for s in (self.left, self.right))
        return np.where(x[:, self.at] <= self.limit, left, right)


@dataclass
class BoostedTrees:
    """A sum of trees: the log-odds of label 1."""

    base: float = 0.0
    trees: list[Split] = field(default_factory=list)

    def score(self, features: Column) -> Column:
        odds = F.lit(float(self.base))
        for tree in self.trees:
            odds = odds + tree.column(features)
        return 1 / (1 + F.exp(-odds))

    def chances(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.base + sum(t.values(x) for t in self.trees) + np.zeros(len(x)))))


def _limits(values: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Where to try splits: up to 16 quantiles of the examples, each counted ``weight`` times."""
    order = np.argsort(values, kind="stable")
    upto = np.cumsum(weight[order])
    at = np.searchsorted(upto, np.floor(np.linspace(0, 1, 17)[:-1] * (upto[-1] - 1)), side="right")
    return np.unique(values[order][at])


def _grow(x: np.ndarray, examples: np.ndarray, slope: np.ndarray, curve: np.ndarray, depth: int, rate: float) -> Split | float:
    total, weight = slope.sum(), curve.sum()
    best = (1e-3, None, None)
    for at in range(x.shape[1]) if depth else ():
        for limit in _limits(x[:, at], examples):
            left = x[:, at] <= limit
            a, b = slope[left].sum(), curve[left].sum()
            if 0 < left.sum() < len(left):
                gain = a * a / (b + 1) + (total - a) ** 2 / (weight - b + 1) - total * total / (weight + 1)
                if gain > best[0]:
                    best = (gain, at, limit)
    if best[1] is None:
        return float(rate * total / (weight + 1))
    left = x[:, best[1]] <= best[2]
    return Split(best[1], float(best[2]), *(_grow(x[s], examples[s], slope[s], curve[s], depth - 1, rate) for s in (left, ~left)))


def fit_trees(x: np.ndarray, label: np.ndarray, weight: np.ndarray, trees: int = 20, depth: int = 3,
              rate: float = 0.4) -> BoostedTrees:
    """Fit to logistic loss by second-order gradient boosting. Each row of ``x`` stands for
    ``weight`` examples, a whole number."""
    positive = (label * weight).sum()
    model = BoostedTrees(float(np.log((positive + 1) / (weight.sum() - positive + 1))))
    odds = np.full(len(label), model.base)
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        tree = _grow(x, weight, weight * (label - chance), weight * chance * (1 - chance), depth, rate)
        if not isinstance(tree, Split):
            break
        model.trees.append(tree)
        odds = odds + tree.values(x)
    return model
