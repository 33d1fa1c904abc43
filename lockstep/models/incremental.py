"""Incremental logistic regression that replaces historical rows with compact summary statistics.

The summary holds the mean and covariance of the features in each *cell*: the rows that share a label and a
magnitude bucket. These merge exactly, in any order. A model's log-odds are a sum over the features and so nearly
normal within a cell, which gives the historical loss at *any* weights by one-dimensional quadrature. The gradient
error of that approximation is measured on each batch while it is available, and stored as a correction term.

Unlike a quadratic expansion around the previous weights, this retains information from single-label batches
and stays valid after large weight changes. Outliers fall into separate cells, so they do not distort the rest.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
from numpy.polynomial.hermite_e import hermegauss
from pyspark.sql import Column
from pyspark.sql import functions as F

from lockstep.models.basis import Basis
from lockstep.models.logistic import LogisticModel
from lockstep.models.moments import Moments
from lockstep.models.newton import NewtonSolver, Penalty
from lockstep.models.packed import PackedRows
from lockstep.models.tasks import LossDerivatives

# Keeps the weights finite while the data seen so far is separable, at a negligible cost in loss.
WEAK_RIDGE_PENALTY = Penalty(1e-9)

_NODES, _NODE_WEIGHTS = hermegauss(41)
_NODE_WEIGHTS /= _NODE_WEIGHTS.sum()

# Moments keyed by (label, magnitude bucket).
CellMoments = Mapping[tuple[int, str], Moments]


def order_of_magnitude(value: Column) -> Column:
    """Return the signed base-4 order of magnitude, ``sign(value) * floor(log4(1 + abs(value)))``."""
    return (
        F.signum(value) * F.floor(F.log(4.0, 1 + F.abs(value.cast("double"))))
    ).cast("int")


def magnitude_bucket(variables: Sequence[str], typical_orders: Sequence[int]) -> Column:
    """Bucket each row by the variable whose order of magnitude deviates most from ``typical_orders``.

    Rows with no deviation share one bucket. The range of a double bounds the number of buckets,
    regardless of the row count.
    """
    orders = [order_of_magnitude(F.col(name)) for name in variables]
    deviations = (
        F.struct(
            F.abs(order - typical).alias("by"),
            F.concat(F.lit(f"{name}: "), order).alias("name"),
        )
        for name, order, typical in zip(variables, orders, typical_orders, strict=True)
    )
    outlier_bucket = F.array_max(F.array(*deviations))["name"]
    return F.when(
        F.array(*orders) == F.lit(list(typical_orders)),
        f"usual: {list(typical_orders)}",
    ).otherwise(outlier_bucket)


@dataclass(frozen=True, eq=False)
class IncrementalModel:
    """A model and the summary statistics of all rows it has been trained on.

    Attributes:
        cells: the moments of the rows in each cell.
        correction: exact minus approximate summed gradient, for the intercept and each unscaled feature.
        model: None until both labels have been seen.
    """

    cells: CellMoments = field(default_factory=dict)
    correction: np.ndarray | None = None
    model: LogisticModel | None = None

    @property
    def rows(self) -> int:
        return sum(moments.rows for moments in self.cells.values())

    def learn(self, batch: PackedRows) -> IncrementalModel:
        """Return the state after training on a batch, which must be grouped by integer label and :func:`magnitude_bucket`."""
        batch_moments = {tuple(cell): batch.moments([cell]) for cell in batch.cells()}
        merged = {**self.cells}
        for cell, moments in batch_moments.items():
            merged[cell] = merged[cell] + moments if cell in merged else moments
        if not batch_moments or len({label for label, _ in merged}) < 2:
            return IncrementalModel(merged, self.correction, self.model)

        basis = Basis(batch.features, reduce(operator.add, merged.values()))
        n_rows = sum(moments.rows for moments in merged.values())
        correction = (
            np.zeros(1 + len(batch.features))
            if self.correction is None
            else self.correction
        )
        scaled_correction = basis.scaled_gradient(correction)

        baseline = basis.intercept_only.weights
        cold_start = basis.guess(
            tuple(range(basis.size)), basis.intercept_only, WEAK_RIDGE_PENALTY
        ).weights
        guess = basis.weights(self.model) if self.model else cold_start
        solver = NewtonSolver(
            baseline,
            basis.intercept_only_loss + scaled_correction @ baseline / n_rows,
            cold_start - baseline,
            guess,
            WEAK_RIDGE_PENALTY,
        )
        gradient_error = np.zeros(basis.size)
        while not solver.done:
            trial = solver.trial
            aggregator = basis.curve_probe(
                batch.parts(batch.cells()),
                trial[None],
                np.ones((1, basis.size), dtype=bool),
            )
            new = LossDerivatives(
                *(
                    values[0]
                    for values in aggregator.read(
                        batch.measure([aggregator])[aggregator]
                    )
                )
            )
            old = _gaussian_loss_derivatives(basis, self.cells, trial)
            loss = new.loss + old.loss + scaled_correction @ trial
            gradient = new.gradient + old.gradient + scaled_correction
            if solver.report(
                loss / n_rows, gradient / n_rows, (new.hessian + old.hessian) / n_rows
            ):
                gradient_error = (
                    new.gradient
                    + old.gradient
                    - _gaussian_loss_derivatives(basis, merged, trial).gradient
                )
        model = basis.model(batch.features, solver.weights + solver.last_step)
        return IncrementalModel(
            merged, correction + basis.unscaled_gradient(gradient_error), model
        )

    def to_document(self) -> dict:
        return {
            "cells": [
                [*cell, moments.to_vector().tolist()]
                for cell, moments in self.cells.items()
            ],
            "correction": None if self.correction is None else self.correction.tolist(),
            "model": self.model
            and {"intercept": self.model.intercept, "weights": self.model.weights},
        }

    @classmethod
    def from_document(cls, document: dict) -> IncrementalModel:
        return cls(
            {
                tuple(cell): Moments.from_vector(np.array(vector))
                for *cell, vector in document["cells"]
            },
            document["correction"] and np.array(document["correction"]),
            document["model"] and LogisticModel(**document["model"]),
        )


def _gaussian_loss_derivatives(
    basis: Basis, cells: CellMoments, weights: np.ndarray
) -> LossDerivatives:
    """Approximate the summed loss and its derivatives, assuming normally distributed log-odds within each cell."""
    loss = 0.0
    gradient = np.zeros(basis.size)
    hessian = np.zeros((basis.size, basis.size))
    for (label, _), moments in cells.items():
        mean, covariance = basis.scaled_moments(moments)
        log_odds_std = max(np.sqrt(max(weights @ covariance @ weights, 0.0)), 1e-6)
        direction = covariance @ weights / log_odds_std
        # Each quadrature node represents the rows with one log-odds value, by their conditional mean and covariance.
        points = mean + np.outer(_NODES, direction)
        log_odds = points @ weights
        mass = moments.rows * _NODE_WEIGHTS
        probability = np.exp(-np.logaddexp(0, -log_odds))
        curvature = mass * probability * (1 - probability)
        loss += mass @ (np.logaddexp(0, log_odds) - label * log_odds)
        gradient += (mass * (probability - label)) @ points
        hessian += (points.T * curvature) @ points
        hessian += (covariance - np.outer(direction, direction)) * (
            (mass * probability) @ _NODES / log_odds_std
        )
    return LossDerivatives(loss, gradient, hessian)
