"""Mergeable summary statistics: means, co-moments and ranges."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True, eq=False)
class Moments:
    """A fixed-size summary of weighted rows.

    ``scatter`` holds the summed products of deviations from the mean. Keeping it centred, and merging
    by the pairwise update of Chan, Golub and LeVeque, is numerically stable for columns far from zero.
    """

    rows: int
    weight: float
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, weights: np.ndarray) -> Moments:
        """Compute the moments of an array of shape (columns, rows)."""
        mean = np.average(values, axis=1, weights=weights)
        centred = values - mean[:, None]
        scatter = (centred * weights) @ centred.T
        return cls(
            len(weights),
            weights.sum(),
            mean,
            values.min(axis=1),
            values.max(axis=1),
            scatter,
        )

    def __add__(self, other: Moments) -> Moments:
        weight = self.weight + other.weight
        delta = other.mean - self.mean
        return Moments(
            self.rows + other.rows,
            weight,
            self.mean + delta * (other.weight / weight),
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.weight * other.weight / weight),
        )

    @property
    def varies(self) -> np.ndarray:
        """Boolean mask of non-constant columns. Uses the range, which unlike the variance is exact."""
        return self.low < self.high

    def correlation(self, columns: np.ndarray) -> np.ndarray:
        """Return the Pearson correlation matrix of ``columns``, which must be non-constant."""
        scatter = self.scatter[np.ix_(columns, columns)]
        norms = np.sqrt(scatter.diagonal())
        return np.clip(scatter / np.outer(norms, norms), -1.0, 1.0)

    def to_vector(self) -> np.ndarray:
        header = [len(self.mean), self.rows, self.weight]
        return np.concatenate(
            [header, self.mean, self.low, self.high, self.scatter.ravel()]
        )

    @classmethod
    def from_vector(cls, vector: np.ndarray) -> Moments:
        n_columns, n_rows, weight = vector[:3]
        body = vector[3:].reshape(-1, int(n_columns))
        return cls(int(n_rows), float(weight), body[0], body[1], body[2], body[3:])
