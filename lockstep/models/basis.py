"""Standardised feature space shared by all models fitted on the same training rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from lockstep.models.logistic import LogisticModel
from lockstep.models.moments import Moments
from lockstep.models.newton import NO_PENALTY, Penalty, newton_step
from lockstep.models.tasks import LossDerivativesAggregator, ErrorAggregator, CellSubset

# A column is collinear if earlier columns leave less than this fraction of its variance unexplained.
COLLINEARITY_TOLERANCE = 1e-11
# Sharing a term's pairwise products across models only pays off when at least this many models use the term.
MIN_MODELS_FOR_SHARING = 7

Terms = tuple[int, ...]


@dataclass(frozen=True, eq=False)
class ReferencePoint:
    """A weight vector over all terms at which the mean loss has a known gradient and mean curvature."""

    weights: np.ndarray
    gradient: np.ndarray
    curvature: float


class WarmStart(NamedTuple):
    """Initial weights for all terms, and their mean squared log-odds distance from the reference point."""

    weights: np.ndarray
    distance: float


class Basis:
    """Standardised model terms: term 0 is the intercept, and the rest are the non-constant features.

    The training rows must contain both classes.
    """

    def __init__(self, feature_names: Sequence[str], moments: Moments):
        self.features = np.flatnonzero(moments.varies[:-1])
        self.size = 1 + len(self.features)
        self.centre = moments.mean[self.features]
        self._names = feature_names
        self._all_centres = moments.mean[:-1]
        variance = moments.scatter.diagonal()[self.features] / moments.weight
        self.scale = np.sqrt(variance * moments.rows / (moments.rows - 1))
        self._term_of = {
            feature_names[feature]: term
            for term, feature in enumerate(self.features, start=1)
        }
        if out_of_range := [
            name
            for name, term in self._term_of.items()
            if not 0 < self.scale[term - 1] < np.inf
        ]:
            raise ValueError(
                f"the variance of {', '.join(out_of_range)} does not fit in a double"
            )

        self._products = np.eye(self.size)
        self._products[1:, 1:] = moments.correlation(self.features) * (
            1 - 1 / moments.rows
        )
        base_rate = moments.mean[-1]
        weights, gradient = np.zeros((2, self.size))
        weights[0] = np.log(base_rate / (1 - base_rate))
        gradient[1:] = -moments.scatter[self.features, -1] / moments.weight / self.scale
        self.intercept_only = ReferencePoint(
            weights, gradient, base_rate * (1 - base_rate)
        )
        self.intercept_only_loss = -(
            base_rate * np.log(base_rate) + (1 - base_rate) * np.log1p(-base_rate)
        )

    def terms(self, variables: Iterable[str]) -> Terms:
        """Return the term indices of the intercept and the non-constant variables."""
        return (
            0,
            *sorted(
                {self._term_of[name] for name in variables if name in self._term_of}
            ),
        )

    def independent(self, terms: Terms) -> Terms:
        """Drop terms that are linearly dependent on earlier ones."""
        return tuple(
            terms[index]
            for index in find_independent_columns(self._products[np.ix_(terms, terms)])
        )

    def guess(
        self, terms: Terms, reference: ReferencePoint, penalty: Penalty = NO_PENALTY
    ) -> WarmStart:
        """Estimate the optimal weights with a Newton step from ``reference``, using its mean curvature for all rows."""
        active = np.array(terms)
        weights = np.zeros(self.size)
        weights[active] = reference.weights[active]
        hessian = self._products[active] * reference.curvature
        gradient = reference.gradient[active] + hessian @ (weights - reference.weights)
        weights[active] += newton_step(
            weights[active], gradient, hessian[:, active], penalty
        )
        delta = weights - reference.weights
        return WarmStart(weights, delta @ self._products @ delta)

    def model(self, variables: Iterable[str], weights: np.ndarray) -> LogisticModel:
        """Convert standardised weights of all terms to a model on the original scale. Constant columns get weight 0."""
        coefficients = weights[1:] / self.scale
        coefficients_by_name = dict(zip(self._term_of, coefficients.tolist()))
        intercept = float(weights[0] - coefficients @ self.centre)
        return LogisticModel(
            intercept, {name: coefficients_by_name.get(name, 0.0) for name in variables}
        )

    def weights(self, model: LogisticModel) -> np.ndarray:
        """Convert a model to standardised weights. Inverse of :meth:`model`."""
        coefficients = np.array(
            [model.weights.get(name, 0.0) for name in self._term_of]
        )
        return np.concatenate(
            [[model.intercept + coefficients @ self.centre], coefficients * self.scale]
        )

    def landmark(self, model: LogisticModel) -> ReferencePoint:
        """Build a reference point from a model fitted on similar data, assuming it is optimal for these rows.

        Columns that are constant in these rows are absorbed into the intercept.
        """
        weights = self.weights(model)
        weights[0] = model.intercept + self._all_centres @ [
            model.weights.get(name, 0.0) for name in self._names
        ]
        return ReferencePoint(
            weights, np.zeros(self.size), self.intercept_only.curvature
        )

    def scaled_moments(self, moments: Moments) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean and covariance of the standardised terms over another set of rows."""
        mean = np.ones(self.size)
        covariance = np.zeros((self.size, self.size))
        mean[1:] = (moments.mean[self.features] - self.centre) / self.scale
        covariance[1:, 1:] = (
            moments.scatter[np.ix_(self.features, self.features)] / moments.weight
        )
        covariance[1:, 1:] /= np.outer(self.scale, self.scale)
        return mean, covariance

    def scaled_gradient(self, gradient: np.ndarray) -> np.ndarray:
        """Convert a gradient over the intercept and all unscaled features to one over the standardised terms."""
        return np.concatenate(
            [
                gradient[:1],
                (gradient[1 + self.features] - gradient[0] * self.centre) / self.scale,
            ]
        )

    def unscaled_gradient(self, gradient: np.ndarray) -> np.ndarray:
        """Convert a standardised gradient back to the original scale. Inverse of :meth:`scaled_gradient`."""
        unscaled = gradient[0] * np.concatenate([[1.0], self._all_centres])
        unscaled[1 + self.features] += gradient[1:] * self.scale
        return unscaled

    def curve_probe(
        self,
        subsets: Sequence[CellSubset],
        weights: np.ndarray,
        hessian_mask: np.ndarray,
    ) -> LossDerivativesAggregator:
        """Build a loss, gradient and Hessian aggregator for ``weights`` of shape (models, terms).

        ``hessian_mask`` marks the terms in each model's Hessian; an all-false row skips that model's Hessian.
        """
        hessian_models = np.flatnonzero(hessian_mask.any(axis=1))
        is_shared = hessian_mask.sum(axis=0) >= max(
            MIN_MODELS_FOR_SHARING, len(hessian_models) / 2
        )
        unshared_indices = np.nonzero(hessian_mask & ~is_shared)
        return LossDerivativesAggregator(
            subsets,
            self.features,
            self.centre,
            self.scale,
            weights,
            hessian_models,
            np.flatnonzero(is_shared),
            unshared_indices,
        )

    def error_probe(
        self, subsets: Sequence[CellSubset], weights: np.ndarray, metric: str
    ) -> ErrorAggregator:
        return ErrorAggregator(
            subsets, self.features, self.centre, self.scale, weights, metric
        )


def find_independent_columns(correlation: np.ndarray) -> list[int]:
    """Return the indices of the columns that are linearly independent of earlier ones."""
    with suppress(np.linalg.LinAlgError):
        if np.all(
            np.square(np.linalg.cholesky(correlation).diagonal())
            > COLLINEARITY_TOLERANCE
        ):
            return list(range(len(correlation)))
    residual = correlation.copy()
    independent_columns = []
    for column in range(len(correlation)):
        pivot = residual[column, column]
        if pivot > COLLINEARITY_TOLERANCE:
            independent_columns.append(column)
            residual -= residual[column, :, None] * (residual[column] / pivot)
    return independent_columns
