"""Newton solver that computes a model's next trial weights from the aggregates of each data pass."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Convergence threshold on the step norm, in standard deviations. The error after such a step is about its square.
TOLERANCE = 2e-5
# Below this step norm, the estimate of the final model is accurate enough to schedule the next fits.
NEAR_OPTIMUM_THRESHOLD = 0.05
# Below this step norm, the Hessian changes so little that the next pass can reuse it.
HESSIAN_REUSE_THRESHOLD = 7e-4
# Stop when the predicted improvement falls below this, which indicates separable data.
MIN_IMPROVEMENT = 1e-14
# Allowed increase in mean loss due to floating-point summation order.
OBJECTIVE_NOISE = 1e-13
# If even this fraction of a step does not lower the loss, the weights are optimal to numerical precision.
MIN_STEP_SIZE = 1e-12
# Iteration limits, far above what any fit needs. Reaching one raises an error instead of returning a result.
MOST_PASSES = 1000
MOST_SWEEPS = 1_000_000


class ConvergenceError(ArithmeticError):
    """Raised when a fit reaches an iteration limit without converging."""


@dataclass(frozen=True)
class Penalty:
    """An elastic-net penalty on the standardised weights, excluding the intercept.

    ``strength`` and ``l1_share`` correspond to ``regParam`` and ``elasticNetParam`` in MLlib.
    """

    strength: float = 0.0
    l1_share: float = 0.0

    def __post_init__(self) -> None:
        if self.strength < 0 or not 0 <= self.l1_share <= 1:
            raise ValueError(
                "a penalty needs a strength of 0 or more and an l1_share within 0..1"
            )

    @property
    def l1(self) -> float:
        return self.strength * self.l1_share

    @property
    def l2(self) -> float:
        return self.strength * (1 - self.l1_share)

    def of(self, weights: np.ndarray) -> float:
        if not self.strength:
            return 0.0
        return (
            self.l1 * np.abs(weights[1:]).sum()
            + self.l2 * np.square(weights[1:]).sum() / 2
        )


NO_PENALTY = Penalty()


def newton_step(
    weights: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, penalty: Penalty
) -> np.ndarray:
    """Return the weight update that minimises the quadratic approximation of the loss plus the penalty."""
    hessian = hessian.copy()
    diagonal = hessian.reshape(-1)[:: len(hessian) + 1]
    # Separable data leaves directions with zero curvature; slight damping keeps the system non-singular.
    diagonal += diagonal * 1e-13 + 1e-30
    if penalty.l2:
        diagonal[1:] += penalty.l2
        gradient = gradient + np.append(0.0, penalty.l2 * weights[1:])
    if penalty.l1:
        return _coordinate_descent(weights, gradient, hessian, penalty.l1) - weights
    return -np.linalg.solve(hessian, gradient)


def _coordinate_descent(
    start: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, l1: float
) -> np.ndarray:
    """Soft-threshold one weight at a time (Friedman, Hastie and Tibshirani, 2010)."""
    weights = start.tolist()
    current_gradient = gradient.copy()
    for _ in range(MOST_SWEEPS):
        max_change = 0.0
        for index, curvature in enumerate(hessian.diagonal().tolist()):
            unpenalised = weights[index] - current_gradient.item(index) / curvature
            threshold = l1 / curvature if index else 0.0
            new_weight = unpenalised - max(-threshold, min(threshold, unpenalised))
            if change := new_weight - weights[index]:
                weights[index] = new_weight
                current_gradient += hessian[index] * change
                max_change = max(max_change, abs(change))
        if max_change < 1e-11:
            return np.array(weights)
    raise ConvergenceError(
        f"the penalised weights did not settle in {MOST_SWEEPS} sweeps; drop nearly collinear columns"
    )


class NewtonSolver:
    """Newton's method for one model. The caller evaluates ``trial`` on the data and calls :meth:`report`.

    The solver starts from a baseline point with a known objective and Newton step, and first tries a guess that
    may be much closer to the optimum. Whenever a trial is worse than the best point, it backtracks towards it.

    Attributes:
        weights: the best point evaluated so far.
        objective: the mean loss plus penalty at ``weights``.
        is_near: whether the Newton step from ``weights`` is small enough to apply without evaluating it.
        hessian: the latest Hessian reported at an accepted point.
        needs_hessian: false if ``trial`` is so close to that point that the next report may omit the Hessian.
    """

    def __init__(
        self,
        weights: np.ndarray,
        objective: float,
        step: np.ndarray,
        guess: np.ndarray,
        penalty: Penalty = NO_PENALTY,
        tolerance: float = TOLERANCE,
    ):
        self.weights = weights
        self.objective = objective
        self.trial = guess
        self.is_near = self.converged = self.done = False
        self.hessian: np.ndarray | None = None
        self.needs_hessian = True
        self.passes = 0
        self._step = step
        self._stride = 2.0
        self._penalty = penalty
        self._tolerance = tolerance

    @property
    def last_step(self) -> np.ndarray:
        """The Newton step still to be added to ``weights`` if near the optimum, otherwise zero."""
        return self._step * self.is_near

    def report(
        self, loss: float, gradient: np.ndarray, hessian: np.ndarray | None
    ) -> bool:
        """Record the mean loss and its derivatives at ``trial``; return whether it is the new best point."""
        self.passes += 1
        objective = loss + self._penalty.of(self.trial)
        accepted = objective <= self.objective + OBJECTIVE_NOISE
        self.needs_hessian = True
        if accepted:
            hessian_staleness = float(np.linalg.norm(self.trial - self.weights))
            if hessian is not None:
                self.hessian, hessian_staleness = hessian, 0.0
            self.weights, self.objective = self.trial, objective
            self._aim(gradient, self.hessian, hessian_staleness)
        else:
            self._stride = 1.0 if self._stride > 1 else self._stride / 4
            self.done = self._stride < MIN_STEP_SIZE
        if self.passes >= MOST_PASSES and not self.done:
            raise ConvergenceError(
                f"a fit was still gaining after {MOST_PASSES} passes"
            )
        self.trial = self.weights + self._stride * self._step
        return accepted

    def _aim(
        self, gradient: np.ndarray, hessian: np.ndarray, hessian_staleness: float
    ) -> None:
        """Compute the next step and check for convergence.

        ``hessian_staleness`` is the distance from the point where the Hessian was evaluated. It adds an error
        of about that distance times the step norm.
        """
        step = newton_step(self.weights, gradient, hessian, self._penalty)
        step_norm = float(np.linalg.norm(step))
        improvement = self._penalty.of(self.weights) - self._penalty.of(
            self.weights + step
        )
        improvement -= step @ (gradient + hessian @ step / 2)
        self.is_near = step_norm <= max(NEAR_OPTIMUM_THRESHOLD, self._tolerance)
        if (
            step_norm <= self._tolerance
            and step_norm * hessian_staleness <= self._tolerance**2
        ):
            self.objective -= improvement
            self.done = self.converged = True
        elif improvement < MIN_IMPROVEMENT and not hessian_staleness:
            self.done = True
        else:
            # If a column separates the labels, Newton's method repeats the same step indefinitely, so increase the step size.
            is_repeated_step = np.linalg.norm(step - self._step) < step_norm / 5
            max_step_norm = 4 + 2 * np.linalg.norm(self.weights)
            self._stride = min(
                self._stride * 4 if is_repeated_step else 1.0, max_step_norm / step_norm
            )
            self.needs_hessian = bool(
                hessian_staleness
                or is_repeated_step
                or step_norm > HESSIAN_REUSE_THRESHOLD
            )
        self._step = step
