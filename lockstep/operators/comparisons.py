"""Compare feature subsets on a single train/test split.

All subsets in a comparison are fitted in the same passes over the data. The result is empty unless the test
cohort has rows and the train cohort contains both labels.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame

from lockstep.models.fitter import FitRequest
from lockstep.models.newton import Penalty
from lockstep.models.scorer import CohortScorer, Metric
from lockstep.operators.cohorts import get_usable_cohort_rows
from lockstep.operators.search import find_best_index
from lockstep.operators.subsets import Subset, SubsetSpace
from lockstep.sources.small import infer_decimal_type, create_small_df
from lockstep.study import Study

MAX_SHORTLIST_SIZE = 16


def compute_subset_scores(
    source: DataFrame,
    study: Study,
    subsets: Sequence[Subset],
    metric: Metric = "log_loss",
) -> list[float]:
    """Return the test score of each subset in order, or an empty list if the split cannot be scored."""
    with _scorer(source, study, subsets, metric) as scorer:
        split = scorer.split()
        return (
            []
            if scorer.fault(split)
            else scorer.score([(split, subset) for subset in subsets])
        )


def compare_feature_lists(
    source: DataFrame,
    study: Study,
    feature_lists: Mapping[int, Subset],
    metric: Metric = "log_loss",
) -> DataFrame:
    """Score each feature list, returning one row per list ID."""
    scores = compute_subset_scores(source, study, list(feature_lists.values()), metric)
    rows = [
        (list_id, subset, len(subset), score)
        for (list_id, subset), score in zip(feature_lists.items(), scores)
    ]
    return create_small_df(
        source.sparkSession,
        rows,
        "list_id bigint, variables array<string>, length int, score double",
    )


def compare_variants(
    source: DataFrame,
    study: Study,
    variants: Mapping[str, Subset],
    metric: Metric = "log_loss",
) -> DataFrame:
    """Score each named variant and report the train and test row counts, which are the same for all variants."""
    rows = []
    with _scorer(source, study, variants.values(), metric) as scorer:
        split = scorer.split()
        if not scorer.fault(split):
            scores = scorer.score([(split, subset) for subset in variants.values()])
            rows = [
                (name, *scorer.validate(split), score)
                for name, score in zip(variants, scores)
            ]
    return create_small_df(
        source.sparkSession,
        rows,
        "variant string, n_train bigint, n_test bigint, score double",
    )


def compare_neighbours(
    source: DataFrame, study: Study, current: Iterable[str], metric: Metric = "log_loss"
) -> DataFrame:
    """Score ``current`` (candidate 0) and each single-feature add or drop, and flag the best. Ties favour ``current``."""
    space = SubsetSpace(study.candidates)
    current = space.subset(current)
    moves = space.moves(current)
    scores = compute_subset_scores(
        source, study, [current, *(move.variables for move in moves)], metric
    )
    changes = [(None, "keep"), *((move.feature, move.action) for move in moves)]
    best_index = find_best_index(scores)
    rows = [
        (index, *changes[index], score, index == best_index)
        for index, score in enumerate(scores)
    ]
    schema = (
        "candidate_no int, feature string, action string, score double, is_best boolean"
    )
    return create_small_df(source.sparkSession, rows, schema)


def compare_unexplored_neighbours(
    source: DataFrame,
    study: Study,
    current: Iterable[str],
    explored: Iterable[Subset],
    metric: Metric = "log_loss",
) -> DataFrame:
    """Score each single-feature add or drop, skipping ``explored`` subsets and their neighbours."""
    space = SubsetSpace(study.candidates)
    explored = [frozenset(subset) for subset in explored]
    moves = [
        move
        for move in space.moves(space.subset(current))
        if all(
            len(subset.symmetric_difference(move.variables)) > 1 for subset in explored
        )
    ]
    scores = compute_subset_scores(
        source, study, [move.variables for move in moves], metric
    )
    rows = [
        (move.feature, move.action, move.variables, score)
        for move, score in zip(moves, scores)
    ]
    schema = "feature string, action string, variables array<string>, score double"
    return create_small_df(source.sparkSession, rows, schema)


def estimate_neighbours(
    source: DataFrame, study: Study, current: Iterable[str], tolerance: float = 0.02
) -> DataFrame:
    """Estimate the log-loss after each add or drop, within the passes that fit the current model.

    A neighbour stops early once its Newton step is below ``tolerance``. That step is applied without another pass,
    and its test error is approximated to first order. Only the current model is fitted to full precision.
    """
    space = SubsetSpace(study.candidates)
    current = space.subset(current)
    rows = []
    with CohortScorer(get_usable_cohort_rows(source, study), study) as scorer:
        split = scorer.split()
        if not scorer.fault(split):
            moves = space.moves(current)
            scorer.estimate([(split, current)])
            scorer.fitter.tolerance = tolerance
            score, *estimates = scorer.score(
                [(split, current), *((split, move.variables) for move in moves)]
            )
            rows = [
                (move.feature, move.action, score, estimate)
                for move, estimate in zip(moves, estimates)
            ]
    schema = (
        "feature string, action string, current_score double, estimated_score double"
    )
    return create_small_df(source.sparkSession, rows, schema)


def compare_all_subsets(
    source: DataFrame,
    study: Study,
    shortlist: Sequence[str],
    metric: Metric = "log_loss",
) -> DataFrame:
    """Score every subset of a shortlist and flag the best of each size. Bit n of ``mask`` selects ``shortlist[n]``."""
    if len(shortlist) > MAX_SHORTLIST_SIZE:
        raise ValueError(
            f"{len(shortlist)} columns have too many subsets to try; search them instead"
        )
    subsets = [
        tuple(name for bit, name in enumerate(shortlist) if mask >> bit & 1)
        for mask in range(2 ** len(shortlist))
    ]
    scores = compute_subset_scores(source, study, subsets, metric)
    masks_by_length = defaultdict(list)
    for mask in range(len(scores)):
        masks_by_length[mask.bit_count()].append(mask)
    rows = []
    for length, masks in masks_by_length.items():
        best_index = find_best_index([scores[mask] for mask in masks])
        rows += [
            (mask, length, scores[mask], index == best_index)
            for index, mask in enumerate(masks)
        ]
    return create_small_df(
        source.sparkSession,
        sorted(rows),
        "mask int, length int, score double, best_of_length boolean",
    )


def compute_lasso_path(
    source: DataFrame, study: Study, strengths: Sequence[Decimal]
) -> DataFrame:
    """Return the penalised train loss, test log-loss and selected features for each L1 penalty strength."""
    rows = []
    with CohortScorer(get_usable_cohort_rows(source, study), study) as scorer:
        split = scorer.split()
        if not scorer.fault(split):
            requests = [
                FitRequest(split, study.candidates, Penalty(float(strength), 1.0))
                for strength in strengths
            ]
            for strength, fit in zip(strengths, scorer.fitter.fit(requests)):
                selected_features = [
                    name for name, weight in fit.model.weights.items() if weight
                ]
                rows.append((strength, fit.objective, fit.score, selected_features))
    schema = f"penalty {infer_decimal_type(strengths)}, objective double, score double, variables array<string>"
    return create_small_df(source.sparkSession, rows, schema)


def _scorer(
    source: DataFrame, study: Study, subsets: Iterable[Subset], metric: Metric
) -> CohortScorer:
    """Create a scorer that loads only the features used by the subsets."""
    used_features = set().union(*subsets)
    features = [name for name in study.candidates if name in used_features]
    return CohortScorer(
        get_usable_cohort_rows(source, study), study, metric, features=features
    )
