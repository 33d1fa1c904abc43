"""Greedy searches over feature subsets.

A search does no scoring itself: it reports which subsets it needs scored, and advances once it has their scores.
:func:`run_searches` advances any number of searches together, so that they share each pass over the data.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lockstep.models.fitter import TrainTestSplit
from lockstep.models.scorer import CohortScorer
from lockstep.operators.subsets import Move, Subset, SubsetSpace
from lockstep.sources.small import create_small_df

TRACE_SCHEMA = "step int, variables array<string>, length int, score double"

# Scores within this tolerance are tied, so floating-point noise cannot cause a redundant column to be selected.
TIE_TOLERANCE = 1e-8


@dataclass(frozen=True)
class StopRule:
    """Early stopping rule: stop once the last ``patience`` moves improved the score by less than ``min_gain`` in total."""

    patience: int = 3
    min_gain: float = 0.0005
    tie: float = TIE_TOLERANCE

    def __post_init__(self) -> None:
        if self.patience < 1 or self.tie < 0:
            raise ValueError(
                "a stop rule needs a patience of 1 or more and a tie of 0 or more"
            )


DEFAULT_STOP_RULE = StopRule()


class Step(NamedTuple):
    """A subset on the search path, its score, and the feature added or dropped to reach it (None at the start)."""

    variables: Subset
    score: float
    feature: str | None = None


def find_best_index(scores: Sequence[float], tie: float = TIE_TOLERANCE) -> int | None:
    """Return the index of the first score within ``tie`` of the lowest finite score, or None if none is finite."""
    min_score = min(filter(math.isfinite, scores), default=math.nan)
    return next(
        (
            index
            for index, score in enumerate(scores)
            if min_score <= score <= min_score + tie
        ),
        None,
    )


class GreedySearch:
    """Base search that always takes the best allowed move. Subclasses define the moves and stopping criteria."""

    def __init__(
        self, space: SubsetSpace, start: Iterable[str], tie: float = TIE_TOLERANCE
    ):
        self.space = space
        self.start = space.subset(start)
        self.tie = tie
        self.scores: dict[Subset, float] = {}
        self.path: list[Step] = []
        self.stop_reason: str | None = None

    @property
    def current(self) -> Subset:
        return self.path[-1].variables if self.path else self.start

    def copy(self) -> GreedySearch:
        """Return a copy of this search that can be advanced independently."""
        clone = copy.copy(self)
        clone.scores, clone.path = dict(self.scores), list(self.path)
        return clone

    def moves(self) -> list[Move]:
        """Return the moves allowed from the current subset."""
        return self.space.moves(self.current)

    def objection(self, best_step: Step) -> str | None:
        """Return a reason to stop instead of taking the best move, or None to continue."""
        return None

    def unscored(self) -> list[Subset]:
        """Return the subsets that :meth:`advance` needs and that have not been scored yet."""
        required = [self.current, *(move.variables for move in self.moves())]
        return [subset for subset in required if subset not in self.scores]

    def next_score(self) -> float:
        """Return the lowest finite score among the neighbouring subsets, or NaN if there is none."""
        return min(
            filter(
                math.isfinite, (self.scores[move.variables] for move in self.moves())
            ),
            default=math.nan,
        )

    def advance(self) -> None:
        """Take one move, or set ``stop_reason``."""
        if not self.path:
            if not math.isfinite(self.scores[self.start]):
                raise ValueError(
                    f"the metric gave {self.scores[self.start]} for the starting subset"
                )
            self.path.append(Step(self.start, self.scores[self.start]))
        next_steps = [
            Step(move.variables, self.scores[move.variables], move.feature)
            for move in self.moves()
        ]
        best_index = find_best_index([step.score for step in next_steps], self.tie)
        self.stop_reason = (
            "exhausted"
            if best_index is None
            else self.objection(next_steps[best_index])
        )
        if not self.stop_reason:
            self.path.append(next_steps[best_index])


class HillClimbSearch(GreedySearch):
    """Adds or drops one unit at a time, until no move improves the score (``optimum``) or progress stalls (``plateau``).

    The plateau rule considers past steps only, so it stops the search even if the next move would be a large improvement.
    """

    def __init__(
        self,
        space: SubsetSpace,
        start: Iterable[str],
        rule: StopRule = DEFAULT_STOP_RULE,
    ):
        super().__init__(space, start, rule.tie)
        self.rule = rule

    def objection(self, best_step: Step) -> str | None:
        score = self.path[-1].score
        patience = self.rule.patience
        if score - self.next_score() <= self.tie:
            return "optimum"
        if (
            len(self.path) > patience
            and self.path[-1 - patience].score - score < self.rule.min_gain
        ):
            return "plateau"
        return None


class ForwardSearch(GreedySearch):
    """Forward selection: starts from the forced columns and adds up to ``steps`` units, even if the score worsens."""

    def __init__(self, space: SubsetSpace, steps: int):
        super().__init__(space, ())
        self.steps = steps

    def moves(self) -> list[Move]:
        if len(self.path[1:]) >= self.steps:
            return []
        return [move for move in super().moves() if move.action == "add"]


class BackwardSearch(GreedySearch):
    """Backward elimination: drops units from the full set while the score stays within ``slack`` of the best so far."""

    def __init__(self, space: SubsetSpace, slack: float):
        super().__init__(space, space.candidates)
        self.slack = slack

    def moves(self) -> list[Move]:
        return [move for move in super().moves() if move.action == "drop"]

    def objection(self, best_step: Step) -> str | None:
        return (
            "too costly"
            if best_step.score - min(step.score for step in self.path) > self.slack
            else None
        )


def step_searches(
    scorer: CohortScorer,
    searches: Sequence[tuple[TrainTestSplit, GreedySearch]],
    look_ahead: bool = True,
) -> Iterator[None]:
    """Advance all searches by one step at a time, yielding after each, until all have stopped.

    With ``look_ahead``, fits for the likely next step start speculatively while the current ones converge, which
    roughly halves the number of passes. Moves use final scores only, so the search paths are the same either way.
    """
    while active := [
        (split, search) for split, search in searches if not search.stop_reason
    ]:
        pending = [
            (search, split, subset)
            for split, search in active
            for subset in search.unscored()
        ]
        before_pass = (
            partial(_prefetch_next_step, scorer, active) if look_ahead else None
        )
        scores = scorer.score(
            [(split, subset) for _, split, subset in pending], before_pass
        )
        for (search, _, subset), score in zip(pending, scores, strict=True):
            search.scores[subset] = score
        for _, search in active:
            search.advance()
        yield


def _prefetch_next_step(
    scorer: CohortScorer, searches: Sequence[tuple[TrainTestSplit, GreedySearch]]
) -> None:
    """Advance a copy of each search using estimated scores, which queues the subsets it requests for fitting."""
    for split, search in searches:
        speculative_search = search.copy()
        while not speculative_search.stop_reason:
            subsets = speculative_search.unscored()
            estimates = scorer.estimate([(split, subset) for subset in subsets])
            if estimates is None:
                break
            speculative_search.scores.update(zip(subsets, estimates))
            speculative_search.advance()


def run_searches(
    scorer: CohortScorer, searches: Sequence[tuple[TrainTestSplit, GreedySearch]]
) -> None:
    """Run each search to completion on its train/test split."""
    for _ in step_searches(scorer, searches):
        pass


def build_trace_df(spark: SparkSession, path: Sequence[Step]) -> DataFrame:
    """Convert a search path to a DataFrame with one row per step. The last row is the selected subset."""
    rows = [
        (index, step.variables, len(step.variables), step.score)
        for index, step in enumerate(path)
    ]
    return create_small_df(spark, rows, TRACE_SCHEMA)
