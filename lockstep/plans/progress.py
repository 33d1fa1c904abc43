"""Checkpointing for hill-climbing searches, so that a later run can resume."""

from __future__ import annotations

import json
from dataclasses import asdict

import numpy as np

from lockstep.models.fitter import TrainTestSplit
from lockstep.models.scorer import CohortScorer
from lockstep.operators.search import HillClimbSearch, Step
from lockstep.sources.folders import Folder, Journal


class SearchCheckpoint:
    """Checkpoints a new search to a folder, restoring any state that an earlier run saved there.

    Entry 0 holds the search settings and input statistics, so that scores are never reused with different settings
    or data. Each later entry holds the path so far and the scores added by one step.
    """

    def __init__(
        self,
        folder: Folder,
        search: HillClimbSearch,
        scorer: CohortScorer,
        split: TrainTestSplit,
        metric_id: str,
    ):
        self._journal = Journal(folder)
        self._climb = search
        run_metadata = _build_run_metadata(search, scorer, split, metric_id)
        num_entries = len(self._journal)
        if not num_entries:
            self._journal.write(0, run_metadata)
        elif not _is_same_run(self._journal.read(0), run_metadata):
            raise ValueError(
                f"the progress in {folder.path} belongs to other settings or other rows"
            )
        for entry in map(self._journal.read, range(1, num_entries)):
            search.scores.update(
                (tuple(variables), score) for variables, score in entry["scores"]
            )
            search.path = [
                Step(tuple(variables), score, feature)
                for variables, score, feature in entry["path"]
            ]
            search.stop_reason = entry["stop_reason"]
        self._next = max(num_entries, 1)
        self._saved = set(search.scores)

    def save(self) -> None:
        search = self._climb
        new_scores = [
            (subset, score)
            for subset, score in search.scores.items()
            if subset not in self._saved
        ]
        self._journal.write(
            self._next,
            {
                "scores": new_scores,
                "path": search.path,
                "stop_reason": search.stop_reason,
            },
        )
        self._next += 1
        self._saved = set(search.scores)


def _build_run_metadata(
    search: HillClimbSearch, scorer: CohortScorer, split: TrainTestSplit, metric_id: str
) -> dict:
    cohort_moments = [
        scorer.packed.moments(cells) for cells in (split.train, split.test)
    ]
    settings = {
        "units": search.space.units,
        "start": search.start,
        "rule": asdict(search.rule),
        "metric": metric_id,
        "penalty": asdict(scorer.penalty),
        "rows": [moments.rows for moments in cohort_moments],
    }
    return json.loads(
        json.dumps(
            {
                "settings": settings,
                "means": [moments.mean.tolist() for moments in cohort_moments],
            }
        )
    )


def _is_same_run(saved: dict, current: dict) -> bool:
    return saved["settings"] == current["settings"] and np.allclose(
        saved["means"], current["means"], rtol=1e-9, atol=1e-12
    )
