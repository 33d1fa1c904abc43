"""Scores feature subsets on a train and a test cohort, with a built-in or custom metric."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.functions.values import month_number
from lockstep.models.fitter import (
    FitResult,
    Fitter,
    FitRequest,
    TrainTestSplit,
    UnusableCohortError,
)
from lockstep.models.logistic import LogisticModel, predict_with_all
from lockstep.models.newton import NO_PENALTY, Penalty
from lockstep.models.packed import Cell, PackedRows
from lockstep.models.tasks import ROW_ERROR_FUNCTIONS
from lockstep.sources.small import create_small_df
from lockstep.study import TEST, TRAIN, Study

# An evaluator receives the test rows once per model, with ``model_no``, ``probability``, the label, the keys and
# the pass-through columns. It returns one row of ``model_no`` and ``score`` per model; lower is better.
Evaluator = Callable[[DataFrame], DataFrame]
Metric = str | Evaluator
ScoreRequests = Sequence[tuple[TrainTestSplit, Sequence[str]]]

_MONTH_COLUMN = "month_no"


class CohortScorer:
    """Caches usable cohorts on the executors and scores subsets of the study's candidate features on them.

    Args:
        cohorts_df: usable rows with a ``cohort`` column.
        metric: ``log_loss``, ``brier``, ``rate_error`` or an :data:`Evaluator`. Built-in metrics are
            aggregated during the fitting passes; an evaluator costs one extra Spark job per batch of subsets.
        by: additional grouping columns, such as a fold or a segment, that :meth:`split` can filter on.
        features: the columns that the subsets use. Defaults to all candidates.
    """

    def __init__(
        self,
        cohorts_df: DataFrame,
        study: Study,
        metric: Metric = "log_loss",
        by: Sequence[str] = (),
        penalty: Penalty = NO_PENALTY,
        features: Sequence[str] | None = None,
    ):
        if not callable(metric) and metric not in ROW_ERROR_FUNCTIONS:
            raise ValueError(
                f"unknown metric {metric!r}; the built-in ones are {', '.join(ROW_ERROR_FUNCTIONS)}"
            )
        self.spark = cohorts_df.sparkSession
        self.study = study
        self.penalty = penalty
        self._keys = ["cohort", *by]
        if metric == "rate_error":
            cohorts_df = cohorts_df.withColumn(_MONTH_COLUMN, month_number(study.date))
            self._keys.append(_MONTH_COLUMN)
        self.packed = PackedRows(
            cohorts_df,
            study.candidates if features is None else features,
            study.label,
            self._keys,
        )
        self.fitter = Fitter(self.packed, "log_loss" if callable(metric) else metric)
        self._evaluator = metric if callable(metric) else None
        if self._evaluator:
            columns = dict.fromkeys([*self._keys, *study.columns])
            self._scored_rows = (
                cohorts_df.filter(F.col("cohort") != TRAIN).select(*columns).persist()
            )

    def __enter__(self) -> CohortScorer:
        return self

    def __exit__(self, *_: object) -> None:
        self.packed.close()
        if self._evaluator:
            self._scored_rows.unpersist()

    def split(
        self, predicate: Callable[[Cell], bool] | None = None, test: str = TEST
    ) -> TrainTestSplit:
        """Return a split of the train cohort and the cohort named ``test``, over the cells matching ``predicate``."""
        return self._split_of(self.packed.cells(predicate), test)

    def splits_by(self, column: str) -> dict[object, TrainTestSplit]:
        """Return a train/test split for each distinct value of ``column``, one of the ``by`` columns."""
        cells_by_value = defaultdict(list)
        for cell in self.packed.cells():
            cells_by_value[cell[column]].append(cell)
        return {
            value: self._split_of(cells, TEST)
            for value, cells in cells_by_value.items()
        }

    def fault(self, split: TrainTestSplit) -> str | None:
        """Return the reason the split cannot be scored, or None if it is valid."""
        if not split.train:
            return "the train cohort has no usable rows"
        if not self.packed.has_both_labels(split.train):
            return "the train cohort has only one label"
        if not split.test:
            return "the test cohort has no usable rows"
        return None

    def validate(self, split: TrainTestSplit) -> tuple[int, int]:
        """Return the train and test row counts, or raise if the split cannot be scored."""
        if reason := self.fault(split):
            raise UnusableCohortError(reason)
        return self.packed.count(split.train), self.packed.count(split.test)

    def fit(
        self, requests: ScoreRequests, before_pass: Callable[[], None] | None = None
    ) -> list[FitResult]:
        """Fit and score each (split, feature subset) pair, sharing the data passes between them.

        With a built-in metric, ``before_pass`` is called before each pass and may use :meth:`estimate`.
        """
        if not self._evaluator:
            return self.fitter.fit(
                [FitRequest(*pair, self.penalty) for pair in requests], before_pass
            )
        fits = self.fitter.fit(
            [
                FitRequest(TrainTestSplit(split.train), variables, self.penalty)
                for split, variables in requests
            ]
        )
        scores = self._evaluate(
            [(split, fit.model) for (split, _), fit in zip(requests, fits)]
        )
        return [replace(fit, score=score) for fit, score in zip(fits, scores)]

    def score(
        self, requests: ScoreRequests, before_pass: Callable[[], None] | None = None
    ) -> list[float]:
        return [fit.score for fit in self.fit(requests, before_pass)]

    def estimate(self, requests: ScoreRequests) -> list[float] | None:
        """Queue subsets for the upcoming passes. Return their provisional scores if all have nearly converged."""
        return self.fitter.estimate(
            [FitRequest(*pair, self.penalty) for pair in requests]
        )

    def _split_of(self, cells: Sequence[Cell], test: str) -> TrainTestSplit:
        test_groups = defaultdict(list)
        for cell in cells:
            if cell.cohort == test:
                test_groups[
                    cell[_MONTH_COLUMN] if _MONTH_COLUMN in self._keys else None
                ].append(cell)
        return TrainTestSplit(
            tuple(cell for cell in cells if cell.cohort == TRAIN),
            tuple(map(tuple, test_groups.values())),
        )

    def _evaluate(
        self, models: Sequence[tuple[TrainTestSplit, LogisticModel]]
    ) -> list[float]:
        """Call the evaluator once for all models. Models with a missing score get NaN."""
        if not models:
            return []
        indices_by_split: dict[TrainTestSplit, list[int]] = defaultdict(list)
        for index, (split, _) in enumerate(models):
            indices_by_split[split].append(index)
        prediction_dfs, model_order = [], []
        for split, indices in indices_by_split.items():
            rows = predict_with_all(
                self._rows_of(split.test),
                [models[i][1] for i in indices],
                self.study.carried,
            )
            prediction_dfs.append(
                rows.withColumn("model_no", F.col("model_no") + len(model_order))
            )
            model_order += indices
        scores_df = self._evaluator(
            reduce(DataFrame.unionByName, prediction_dfs)
        ).select("model_no", "score")
        rows = scores_df.limit(len(models) + 1).collect()
        scores_by_model_no = {
            row.model_no: math.nan if row.score is None else float(row.score)
            for row in rows
        }
        if len(scores_by_model_no) < len(rows) or not scores_by_model_no.keys() <= set(
            range(len(models))
        ):
            raise ValueError(
                "an evaluator must return at most one row for each model_no that it was given"
            )
        scores_by_index = {
            model_order[model_no]: score
            for model_no, score in scores_by_model_no.items()
        }
        return [scores_by_index.get(index, math.nan) for index in range(len(models))]

    def _rows_of(self, cells: Sequence[Cell]) -> DataFrame:
        df = self._scored_rows
        if len(cells) == len(self.packed.cells(lambda cell: cell.cohort != TRAIN)):
            return df
        keys_df = create_small_df(
            self.spark, cells, df.select(*self._keys).schema.toDDL()
        )
        return df.join(
            keys_df,
            [df[key].eqNullSafe(keys_df[key]) for key in self._keys],
            "left_semi",
        )
