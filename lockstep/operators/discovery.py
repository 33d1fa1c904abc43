"""Propose segments by recursively splitting on binary flags wherever separate models predict better."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lockstep.models.fitter import FitRequest, TrainTestSplit
from lockstep.models.packed import FlagFilters, FilteredCell
from lockstep.models.scorer import CohortScorer, ScoreRequests
from lockstep.operators.cohorts import get_usable_cohort_rows
from lockstep.operators.search import HillClimbSearch, find_best_index, run_searches
from lockstep.operators.subsets import Subset, SubsetSpace
from lockstep.sources.small import create_small_df
from lockstep.study import HOLDOUT, TEST, TRAIN, Study

_SCHEMA = (
    "predicate string, parent string, depth int, verdict string, n_train bigint, n_holdout bigint,"
    " variables array<string>, holdout_loss double, parent_holdout_loss double"
)


@dataclass(eq=False)
class _SegmentNode:
    """A segment defined by flag filters, with its selected features and holdout losses."""

    flags: FlagFilters
    steering: TrainTestSplit
    holdout: TrainTestSplit
    variables: Subset
    parent: _SegmentNode | None = None
    loss: float | None = None
    parent_loss: float | None = None
    verdict: str = "proposed"


# The two children of a node: flag unset, then flag set.
_NodeSplit = list[_SegmentNode]


def propose_segments(
    source: DataFrame,
    study: Study,
    flags: Sequence[str],
    initial_features: Sequence[str],
    min_rows_per_label: int = 50,
    min_gain: float = 0.0005,
) -> DataFrame:
    """Grow a tree of segments, one level at a time.

    Each segment is split on each of ``flags`` (0/1 candidates), with one model per child, and the best split on
    the test cohort is kept. Both children then select their own features by hill climbing. Since those choices
    are biased towards splitting, a split is accepted only if it also improves holdout log-loss by more than
    ``min_gain``. The three periods should not overlap. A branch stops growing when its split is rejected, or no
    split leaves ``min_rows_per_label`` train rows of each label in both children.

    Returns one row per segment of the tree: its SQL ``predicate``, ready for a selection job, its features,
    and the holdout log-loss on its rows of its own model and of its parent's. The ``proposed`` segments
    partition the study's rows. The others were ``split`` further, or are children of a ``rejected`` split.
    """
    with CohortScorer(get_usable_cohort_rows(source, study), study) as scorer:
        builder = _SegmentTreeBuilder(scorer, flags, min_rows_per_label, min_gain)
        nodes = level = builder.roots(initial_features)
        while level:
            level = builder.children(
                [
                    node
                    for node in level
                    if node.verdict == "proposed" and node.holdout.test
                ]
            )
            nodes = nodes + level
        rows = [
            (
                _build_predicate(study, node),
                node.parent and _build_predicate(study, node.parent),
                len(node.flags),
                node.verdict,
                scorer.packed.count(node.steering.train),
                scorer.packed.count(node.holdout.test),
                node.variables,
                node.loss,
                node.parent_loss,
            )
            for node in nodes
        ]
    return create_small_df(source.sparkSession, rows, _SCHEMA)


class _SegmentTreeBuilder:
    """Builds the tree level by level, fitting all segments of a level in the same passes over the data."""

    def __init__(
        self,
        scorer: CohortScorer,
        flags: Sequence[str],
        min_rows_per_label: int,
        min_gain: float,
    ):
        self._scorer = scorer
        self._space = SubsetSpace(scorer.study.candidates)
        self._cohorts = {cell.cohort: cell for cell in scorer.packed.cells()}
        self._flags = flags
        self._least_per_label = max(1, min_rows_per_label)
        self._min_gain = min_gain

    def roots(self, initial_features: Sequence[str]) -> list[_SegmentNode]:
        """Return the root node with its selected features, or an empty list if its cohorts cannot be scored."""
        root = _SegmentNode(
            (),
            self._scorer.split(),
            self._scorer.split(test=HOLDOUT),
            self._space.subset(initial_features),
        )
        if self._scorer.fault(root.steering):
            return []
        self._climb([root])
        if root.holdout.test:
            (root.loss,) = self._score([(root.holdout, root.variables)], like=[root])
        return [root]

    def children(self, level: Sequence[_SegmentNode]) -> list[_SegmentNode]:
        """Return both children of the best split of each node in the level, whether accepted or rejected."""
        if not level:
            return []
        splits = self._best_cuts(self._possible_cuts(level))
        children = [child for split in splits for child in split]
        self._climb(children)
        child_requests = [(child.holdout, child.variables) for child in children]
        parent_requests = [
            (
                TrainTestSplit(c.parent.holdout.train, c.holdout.test_groups),
                c.parent.variables,
            )
            for c in children
        ]
        losses = self._score(
            child_requests + parent_requests,
            like=[*children, *(child.parent for child in children)],
        )
        for child, loss, parent_loss in zip(children, losses, losses[len(children) :]):
            child.loss, child.parent_loss = loss, parent_loss
        for split in splits:
            accepted = (
                self._mean(
                    {child.holdout: child.parent_loss - child.loss for child in split}
                )
                > self._min_gain
            )
            for child in split:
                child.parent.verdict, child.verdict = (
                    ("split", "proposed") if accepted else ("proposed", "rejected")
                )
        return children

    def _possible_cuts(self, level: Sequence[_SegmentNode]) -> list[list[_NodeSplit]]:
        """Return, for each node, the candidate splits that leave enough rows in both children."""
        candidate_splits = [
            [
                [self._side(node, flag, is_set) for is_set in (False, True)]
                for flag in self._flags
            ]
            for node in level
        ]
        cells_by_child = {
            child: (*child.steering.train, *child.steering.test, *child.holdout.test)
            for splits in candidate_splits
            for split in splits
            for child in split
        }
        non_empty_cells = set(
            self._scorer.packed.narrow(
                [cell for cells in cells_by_child.values() for cell in cells]
            )
        )

        def is_large_enough(child: _SegmentNode) -> bool:
            if not non_empty_cells.issuperset(cells_by_child[child]):
                return False
            return (
                min(self._scorer.packed.label_counts(child.steering.train))
                >= self._least_per_label
            )

        return [
            [split for split in splits if all(map(is_large_enough, split))]
            for splits in candidate_splits
        ]

    def _best_cuts(
        self, candidate_splits: Sequence[Sequence[_NodeSplit]]
    ) -> list[_NodeSplit]:
        """Return the best-scoring split of each node that has candidate splits.

        Each child is scored with its parent's features and with all candidate features, which also detects a
        feature whose effects in the two children cancel out in the parent.
        """
        children = [
            child for splits in candidate_splits for split in splits for child in split
        ]
        requests = [
            (child.steering, features)
            for child in children
            for features in (child.variables, self._space.candidates)
        ]
        scores = self._score(
            requests, like=[child.parent for child in children for _ in range(2)]
        )
        best_scores = dict(zip(children, map(min, scores[::2], scores[1::2])))
        return [
            splits[
                find_best_index(
                    [
                        self._mean(
                            {child.steering: best_scores[child] for child in split}
                        )
                        for split in splits
                    ]
                )
            ]
            for splits in candidate_splits
            if splits
        ]

    def _score(
        self, requests: ScoreRequests, like: Sequence[_SegmentNode]
    ) -> list[float]:
        """Score each subset on its split, warm-starting from its fit on the ``like`` node (the same or more rows)."""
        warm_starts = self._scorer.fit(
            [
                (node.steering, features)
                for (_, features), node in zip(requests, like, strict=True)
            ]
        )
        fit_requests = [
            FitRequest(*request, like=fit.model if fit.converged else None)
            for request, fit in zip(requests, warm_starts)
        ]
        return [fit.score for fit in self._scorer.fitter.fit(fit_requests)]

    def _side(self, parent: _SegmentNode, flag: str, is_set: bool) -> _SegmentNode:
        flags = (*parent.flags, (flag, is_set))
        train, test, holdout = (
            (FilteredCell(self._cohorts[cohort], flags),)
            for cohort in (TRAIN, TEST, HOLDOUT)
        )
        return _SegmentNode(
            flags,
            TrainTestSplit.of(train, test),
            TrainTestSplit.of(train, holdout),
            parent.variables,
            parent,
        )

    def _climb(self, nodes: Sequence[_SegmentNode]) -> None:
        searches = [
            (node.steering, HillClimbSearch(self._space, node.variables))
            for node in nodes
        ]
        run_searches(self._scorer, searches)
        for node, (_, search) in zip(nodes, searches):
            node.variables = search.current

    def _mean(self, values: Mapping[TrainTestSplit, float]) -> float:
        """Return the mean of the per-split values, weighted by each split's test row count."""
        row_counts = {split: self._scorer.packed.count(split.test) for split in values}
        return sum(values[split] * count for split, count in row_counts.items()) / sum(
            row_counts.values()
        )


def _build_predicate(study: Study, node: _SegmentNode) -> str:
    conditions = (
        f"{flag} = 1" if is_set else f"{flag} is distinct from 1"
        for flag, is_set in node.flags
    )
    return " and ".join([f"({study.segment})", *conditions])
