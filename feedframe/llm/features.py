"""Hashed sparse features with one weight for each label."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BITS = 18
SIZE = 1 << BITS


def bucket(ids: np.ndarray, template: int) -> np.ndarray:
    """The weights' row of each feature; every template hashes its ids in its own way."""
    return ((ids ^ np.uint64(template)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BITS)).astype(np.int64)


@dataclass
class Features:
    """``feature[i]`` is one feature of row ``row[i]``, out of ``rows`` rows."""

    row: np.ndarray
    feature: np.ndarray
    rows: int
    size: int = SIZE

    def numbered(self) -> tuple[np.ndarray, Features]:
        """The features that occur, and the same rows with these numbered from 0: less to learn."""
        seen, feature = np.unique(self.feature, return_inverse=True)
        return seen, Features(self.row, feature, self.rows, len(seen))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """The sum of each row's weights, for each label."""
        return np.stack([np.bincount(self.row, w[self.feature], minlength=self.rows) for w in weights], axis=1)

    def gradient(self, error: np.ndarray) -> np.ndarray:
        """What each weight adds to the error of the rows that use it."""
        return np.stack([np.bincount(self.feature, e[self.row], minlength=self.size) for e in error.T])


class AdaGrad:
    """Gradient steps that shrink where gradients have been large."""

    def __init__(self, shape: tuple[int, ...], rate: float):
        self.squares, self.rate = np.full(shape, 1e-8), rate

    def step(self, weights: np.ndarray, gradient: np.ndarray) -> None:
        self.squares += gradient * gradient
        weights += self.rate * gradient / np.sqrt(self.squares)
