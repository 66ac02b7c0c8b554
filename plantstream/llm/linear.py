"""Linear models over hashed features of texts, trained in numpy on a bounded sample."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Features are hashed into this many columns.
WIDTH = 1 << 18


class Features(NamedTuple):
    """Sparse matrix: value of ``column`` for text ``row``, without repeated positions."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    rows: int

    def take(self, chosen: np.ndarray) -> Features:
        """The rows in the boolean array ``chosen``, numbered anew."""
        new = np.cumsum(chosen) - 1
        own = chosen[self.row]
        return Features(new[self.row[own]], self.column[own], self.value[own], int(chosen.sum()))


def count_features(row: np.ndarray, hashes: np.ndarray, rows: int) -> Features:
    """How often each hashed feature occurs in each text."""
    key = row.astype(np.int64) * WIDTH + (hashes & np.uint64(WIDTH - 1)).astype(np.int64)
    key, n = np.unique(key, return_counts=True)
    return Features(key // WIDTH, key % WIDTH, n.astype(float), rows)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def telling_columns(x: Features, y: np.ndarray, most: int, least_rows: int = 3) -> np.ndarray:
    """The columns whose presence differs most between the classes."""
    n = np.bincount(x.column, minlength=WIDTH)
    return telling_counts(n, np.bincount(x.column, y[x.row], minlength=WIDTH), y.mean(), most, least_rows)


def telling_counts(n: np.ndarray, positive: np.ndarray, base: float, most: int, least_rows: int = 3) -> np.ndarray:
    """The same from counts: how many texts have each column, and how many of these are
    positive, as ``base`` of all texts are.  Ranks by the z-score of the difference."""
    z = np.abs(positive - n * base) / np.sqrt(n * base * (1 - base) + 1e-9)
    z[n < least_rows] = 0
    best = np.argsort(-z, kind="stable")[:most]
    return best[z[best] > 2]


def fit_linear(
    x: Features, dense: np.ndarray, y: np.ndarray, columns: np.ndarray, steps: int = 150, shrink: float = 1e-3
) -> tuple[np.ndarray, np.ndarray]:
    """Logistic regression on chosen ``columns`` and some dense ones, for labels between 0
    and 1.  Returns a weight for every hashed column, and those of the dense columns
    with the constant last."""
    place = np.full(WIDTH, -1)
    place[columns] = np.arange(len(columns))
    used = place[x.column] >= 0
    row, column, value = x.row[used], place[x.column[used]], x.value[used]
    dense = np.column_stack([dense, np.ones(x.rows)])
    w = np.zeros(len(columns) + dense.shape[1])
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        score = np.bincount(row, w[column] * value, minlength=x.rows) + dense @ w[len(columns) :]
        error = (sigmoid(score) - y) / max(1, x.rows)
        slope = np.concatenate([np.bincount(column, error[row] * value, minlength=len(columns)), error @ dense])
        slope[:-1] += shrink * w[:-1]
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        w -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(WIDTH)
    weights[columns] = w[: len(columns)]
    return weights, w[len(columns) :]


def linear_score(x: Features, dense: np.ndarray, model: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    weights, rest = model
    return np.bincount(x.row, weights[x.column] * x.value, minlength=x.rows) + np.column_stack([dense, np.ones(x.rows)]) @ rest
