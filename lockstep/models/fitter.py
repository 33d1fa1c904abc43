"""Fit and score any number of logistic regressions as a batch.

Each pass over the data updates every unfinished model: the executors aggregate each model's loss, gradient,
Hessian and test error, and only those sums return to the driver. The number of passes therefore does not grow
with the number of models. A model that differs from a fitted one by a single column is warm-started from that
solution and usually needs two passes.
"""

from __future__ import annotations

import bisect
import itertools
import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from lockstep.models.basis import Basis, ReferencePoint, Terms
from lockstep.models.logistic import LogisticModel
from lockstep.models.newton import NO_PENALTY, TOLERANCE, NewtonSolver, Penalty
from lockstep.models.packed import Cell, PackedRows
from lockstep.models.tasks import ROW_ERROR_FUNCTIONS, Aggregator

log = logging.getLogger(__name__)

# Limits the data sent to and collected from executors in one pass. Remaining models are deferred to later passes.
MOST_HESSIAN_ENTRIES = 2_000_000
# A fit warm-started from a similar model restarts without it if it has not converged after this many passes.
# With separable labels, the result depends on the starting point.
WARM_START_PASSES = 5


class UnusableCohortError(ValueError):
    """Raised when the rows cannot be used to fit or score a model."""


@dataclass(frozen=True)
class TrainTestSplit:
    """The cells a model is trained on, and the groups of cells it is evaluated on.

    The score is the absolute mean row error within each group, averaged over the groups.
    """

    train: tuple[Cell, ...]
    test_groups: tuple[tuple[Cell, ...], ...] = ()

    @classmethod
    def of(cls, train: tuple[Cell, ...], test: tuple[Cell, ...]) -> TrainTestSplit:
        """Create a split whose test rows form a single group."""
        return cls(train, (test,) if test else ())

    @property
    def test(self) -> tuple[Cell, ...]:
        return tuple(itertools.chain.from_iterable(self.test_groups))


class FitRequest(NamedTuple):
    """A model to fit. ``like`` is a warm-start model from similar data; it saves passes without changing the result."""

    split: TrainTestSplit
    variables: Sequence[str]
    penalty: Penalty = NO_PENALTY
    like: LogisticModel | None = None


@dataclass(frozen=True)
class FitResult:
    """A fitted model.

    Attributes:
        objective: mean train log-loss plus the penalty.
        score: the metric on the split's test rows; NaN if it has none.
        converged: false if there is no finite optimum, such as when a column perfectly separates the labels.
    """

    model: LogisticModel
    objective: float
    score: float
    converged: bool


class _Solution(NamedTuple):
    landmark: ReferencePoint
    weights: np.ndarray
    objective: float
    score: float
    converged: bool


class Fitter:
    """Fits models on packed rows and caches the results, so that no model is fitted twice.

    Constant columns get weight 0. Without a penalty, so do columns that are collinear with earlier ones, and
    variable lists that differ only in such columns share one fit and one score.
    """

    def __init__(
        self, packed: PackedRows, metric: str = "log_loss", tolerance: float = TOLERANCE
    ):
        if metric not in ROW_ERROR_FUNCTIONS:
            raise ValueError(
                f"unknown metric {metric!r}; the built-in ones are {', '.join(ROW_ERROR_FUNCTIONS)}"
            )
        self.packed = packed
        self.tolerance = tolerance
        self.passes = 0
        self._metric = metric
        self._families: dict[tuple[TrainTestSplit, Penalty], _ModelFamily] = {}

    def fit(
        self,
        requests: Sequence[FitRequest],
        before_pass: Callable[[], None] | None = None,
    ) -> list[FitResult]:
        """Fit the requested models and return the results in request order.

        ``before_pass`` may call :meth:`estimate` to include upcoming models in the same passes.
        """
        models = self._start(requests)
        while any(terms in family.running for family, terms in models):
            if before_pass:
                before_pass()
            self._run_pass()
        return [
            family.result(terms, request.variables)
            for (family, terms), request in zip(models, requests)
        ]

    def estimate(self, requests: Sequence[FitRequest]) -> list[float] | None:
        """Queue models for upcoming passes. Return their current scores if all are done or nearly so, else None."""
        models = self._start(requests)
        if all(family.is_near(terms) for family, terms in models):
            return [family.best[terms].score for family, terms in models]
        return None

    def abandon(self) -> None:
        """Discard all model families with unfinished fits, so that a failed fit does not also break later passes."""
        self._families = {
            key: family for key, family in self._families.items() if not family.running
        }

    def _start(
        self, requests: Sequence[FitRequest]
    ) -> list[tuple[_ModelFamily, Terms]]:
        if (
            unknown_columns := set()
            .union(*(request.variables for request in requests))
            .difference(self.packed.features)
        ):
            raise ValueError(
                f"not among the packed columns: {', '.join(sorted(unknown_columns))}"
            )
        family_requests = [
            (self._family(split, penalty), variables, like)
            for split, variables, penalty, like in requests
        ]
        return [
            (family, family.start(variables, self.tolerance, like))
            for family, variables, like in family_requests
        ]

    def _family(self, split: TrainTestSplit, penalty: Penalty) -> _ModelFamily:
        if (family := self._families.get((split, penalty))) is None:
            if not self.packed.has_both_labels(split.train):
                raise UnusableCohortError("the train rows do not have both labels")
            family = self._families[split, penalty] = _ModelFamily(
                self.packed, split, penalty, self._metric
            )
        return family

    def _run_pass(self) -> None:
        capacity = math.ceil(
            MOST_HESSIAN_ENTRIES / (1 + len(self.packed.features)) ** 2
        )
        scheduled = {}
        for family in self._families.values():
            if models := list(itertools.islice(family.running, capacity)):
                scheduled[family] = models, family.probes(models)
                capacity -= len(models)
        sums = self.packed.measure(
            [
                aggregator
                for _, aggregators in scheduled.values()
                for aggregator in aggregators
            ]
        )
        self.passes += 1
        for family, (models, aggregators) in scheduled.items():
            family.advance(models, aggregators, sums)


class _ModelFamily:
    """The models that share a split and a penalty."""

    def __init__(
        self, packed: PackedRows, split: TrainTestSplit, penalty: Penalty, metric: str
    ):
        self.running: dict[Terms, NewtonSolver] = {}
        self.best: dict[Terms, _Solution] = {}
        self._fallbacks: dict[Terms, NewtonSolver] = {}
        self._terms_of: dict[tuple[str, ...], Terms] = {}
        self._basis = Basis(packed.features, packed.moments(split.train))
        self._penalty = penalty
        self._metric = metric
        self._has_warned = False
        self._train = packed.parts(split.train)
        self._train_weight = packed.weight(split.train)
        self._groups = [packed.parts(group) for group in split.test_groups]
        self._group_weights = [packed.weight(group) for group in split.test_groups]

    def start(
        self, variables: Sequence[str], tolerance: float, like: LogisticModel | None
    ) -> Terms:
        """Start fitting the model for ``variables`` unless it is already running or fitted, and return its terms."""
        basis, variables = self._basis, tuple(variables)
        if variables not in self._terms_of:
            terms = basis.terms(variables)
            self._terms_of[variables] = (
                terms if self._penalty.strength else basis.independent(terms)
            )
        terms = self._terms_of[variables]
        if terms not in self.best and terms not in self.running:
            self.running[terms] = self._descent(terms, tolerance, like)
            if like:
                self._fallbacks[terms] = self._descent(terms, tolerance)
        return terms

    def is_near(self, terms: Terms) -> bool:
        """Return whether a model is finished or close to convergence."""
        return terms in self.best and (
            terms not in self.running or self.running[terms].is_near
        )

    def probes(self, models: Sequence[Terms]) -> list[Aggregator]:
        """Build the next pass's aggregators: the training loss and its derivatives, then each test group's error."""
        term_mask = np.zeros((len(models), self._basis.size), dtype=bool)
        for row, terms in zip(term_mask, models):
            row[list(terms)] = True
        weights = np.zeros(term_mask.shape)
        weights[term_mask] = np.concatenate(
            [self.running[terms].trial for terms in models]
        )
        term_mask[[not self.running[terms].needs_hessian for terms in models]] = False
        error_aggregators = [
            self._basis.error_probe(subsets, weights, self._metric)
            for subsets in self._groups
        ]
        return [
            self._basis.curve_probe(self._train, weights, term_mask),
            *error_aggregators,
        ]

    def advance(
        self,
        models: Sequence[Terms],
        aggregators: Sequence[Aggregator],
        sums: Mapping[Aggregator, np.ndarray],
    ) -> None:
        """Update each model's solver with the results of a pass and record any improved solutions."""
        loss_aggregator, *error_aggregators = aggregators
        derivatives = loss_aggregator.read(sums[loss_aggregator] / self._train_weight)
        final_steps = np.zeros_like(loss_aggregator.weights)
        improved = []
        for row, terms in enumerate(models):
            solver = self.running[terms]
            active = np.array(terms)
            hessian = (
                derivatives.hessian[row, active][:, active]
                if solver.needs_hessian
                else None
            )
            accepted = solver.report(
                derivatives.loss[row], derivatives.gradient[row, active], hessian
            )
            is_stalled = not solver.converged and (
                solver.done or solver.passes >= WARM_START_PASSES
            )
            if is_stalled and terms in self._fallbacks:
                self.running[terms] = self._fallbacks.pop(terms)
                self.best.pop(terms, None)
                continue
            if accepted:
                final_steps[row, active] = solver.last_step
                improved.append((row, terms, solver))
            if solver.done:
                del self.running[terms]

        # A small final step needs no extra pass: the score is extrapolated from the error's gradient.
        errors = [
            aggregator.read(sums[aggregator] / group_weight, final_steps)
            for aggregator, group_weight in zip(error_aggregators, self._group_weights)
        ]
        scores = np.abs(errors).mean(axis=0) if errors else np.full(len(models), np.nan)
        for row, terms, solver in improved:
            reference = ReferencePoint(
                loss_aggregator.weights[row],
                derivatives.gradient[row].copy(),
                solver.hessian[0, 0],
            )
            weights = reference.weights + final_steps[row]
            self.best[terms] = _Solution(
                reference, weights, solver.objective, scores[row], solver.converged
            )

    def result(self, terms: Terms, variables: Sequence[str]) -> FitResult:
        best = self.best[terms]
        if not best.converged and not self._has_warned:
            log.warning(
                "the labels are separable by %s, so such models get very large weights",
                ", ".join(variables),
            )
            self._has_warned = True
        return FitResult(
            self._basis.model(variables, best.weights),
            float(best.objective),
            float(best.score),
            best.converged,
        )

    def _descent(
        self, terms: Terms, tolerance: float, like: LogisticModel | None = None
    ) -> NewtonSolver:
        """Create a solver warm-started from ``like`` or from the closest model that differs by one term.

        The intercept-only model is the fallback.
        """
        basis, active = self._basis, np.array(terms)
        neighbours = (_toggle_term(terms, term) for term in range(1, basis.size))
        references = [
            basis.intercept_only,
            *(
                self.best[neighbour].landmark
                for neighbour in neighbours
                if self.is_near(neighbour)
            ),
        ]
        candidates = [
            basis.guess(terms, reference, self._penalty) for reference in references
        ]
        fallback_weights = basis.intercept_only.weights[active]
        warm_start = min(candidates, key=lambda candidate: candidate.distance)
        if like:
            warm_start = basis.guess(terms, basis.landmark(like))
        first_step = candidates[0].weights[active] - fallback_weights
        return NewtonSolver(
            fallback_weights,
            basis.intercept_only_loss,
            first_step,
            warm_start.weights[active],
            self._penalty,
            tolerance,
        )


def _toggle_term(terms: Terms, term: int) -> Terms:
    """Return ``terms`` with ``term`` removed if present, or inserted in sorted order if absent."""
    index = bisect.bisect_left(terms, term)
    if terms[index : index + 1] == (term,):
        return terms[:index] + terms[index + 1 :]
    return (*terms[:index], term, *terms[index:])
