"""Feature selection searches that run directly on a DataFrame and return summary reports.

Unless stated otherwise, a report is empty if the test cohort is empty or the train cohort is missing a class.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame

from lockstep.models.scorer import CohortScorer, Metric
from lockstep.operators.cohorts import assign_loan_fold, get_usable_cohort_rows
from lockstep.operators.search import (
    DEFAULT_STOP_RULE,
    BackwardSearch,
    HillClimbSearch,
    ForwardSearch,
    GreedySearch,
    StopRule,
    find_best_index,
    run_searches,
    build_trace_df,
)
from lockstep.operators.subsets import SubsetSpace
from lockstep.sources.small import infer_decimal_type, create_small_df
from lockstep.study import HOLDOUT, Study


def run_study_searches(
    source_df: DataFrame,
    study: Study,
    searches: Sequence[GreedySearch],
    metric: Metric = "log_loss",
) -> None:
    """Run the searches together on the study's cohorts. Their paths stay empty if the cohorts cannot be scored."""
    with CohortScorer(
        get_usable_cohort_rows(source_df, study), study, metric
    ) as scorer:
        split = scorer.split()
        if not scorer.fault(split):
            run_searches(scorer, [(split, search) for search in searches])


def run_hill_climb(
    source_df: DataFrame,
    study: Study,
    initial_features: Iterable[str] | None = None,
    seed: int = 0,
    forced: Iterable[str] = (),
    groups: Iterable[Iterable[str]] = (),
    metric: Metric = "log_loss",
    rule: StopRule = DEFAULT_STOP_RULE,
) -> DataFrame:
    """Run one hill climb and return its trace.

    The search starts from ``initial_features``, or by default from a third of the candidates sampled with ``seed``.
    """
    space = SubsetSpace(study.candidates, forced, groups)
    search = HillClimbSearch(
        space,
        space.random_subset(seed) if initial_features is None else initial_features,
        rule,
    )
    run_study_searches(source_df, study, [search], metric)
    return build_trace_df(source_df.sparkSession, search.path)


def run_multi_start_hill_climb(
    source_df: DataFrame,
    study: Study,
    seeds: Sequence[int],
    metric: Metric = "log_loss",
) -> DataFrame:
    """Run one randomly initialised hill climb per seed and return each final step, flagging the best.

    Searches that reach the same feature subset share model fits.
    """
    space = SubsetSpace(study.candidates)
    searches = [HillClimbSearch(space, space.random_subset(seed)) for seed in seeds]
    run_study_searches(source_df, study, searches, metric)
    paths = [search.path for search in searches if search.path]
    best_index = find_best_index([path[-1].score for path in paths])
    rows = [
        (seed, len(path) - 1, path[-1].variables, path[-1].score, index == best_index)
        for index, (seed, path) in enumerate(zip(seeds, paths))
    ]
    schema = "seed int, last_step int, variables array<string>, score double, is_best boolean"
    return create_small_df(source_df.sparkSession, rows, schema)


def compare_plateau_thresholds(
    source_df: DataFrame,
    study: Study,
    initial_features: Sequence[str],
    min_gains: Sequence[Decimal],
    metric: Metric = "log_loss",
) -> DataFrame:
    """Return a hill climb's last step, stop reason and best next-step score for each plateau threshold.

    The searches follow the same path, so together they need no more fits than the longest one.
    """
    space = SubsetSpace(study.candidates)
    searches = [
        HillClimbSearch(space, initial_features, StopRule(min_gain=float(gain)))
        for gain in min_gains
    ]
    run_study_searches(source_df, study, searches, metric)
    rows = [
        (
            gain,
            len(search.path) - 1,
            search.path[-1].score,
            search.next_score(),
            search.stop_reason,
        )
        for gain, search in zip(min_gains, searches)
        if search.path
    ]
    schema = f"min_gain {infer_decimal_type(min_gains)}, last_step int, score double, next_score double, stop_reason string"
    return create_small_df(source_df.sparkSession, rows, schema)


def run_forward_selection(
    source_df: DataFrame, study: Study, steps: int, metric: Metric = "log_loss"
) -> DataFrame:
    """Start with no features and add the best remaining one ``steps`` times."""
    search = ForwardSearch(SubsetSpace(study.candidates), steps)
    run_study_searches(source_df, study, [search], metric)
    rows = [
        (index, step.feature, step.variables, step.score)
        for index, step in enumerate(search.path)
    ]
    return create_small_df(
        source_df.sparkSession,
        rows,
        "step int, added string, variables array<string>, score double",
    )


def run_backward_elimination(
    source_df: DataFrame, study: Study, slack: float, metric: Metric = "log_loss"
) -> DataFrame:
    """Start with all features and drop the least useful while the score stays within ``slack`` of the best."""
    search = BackwardSearch(SubsetSpace(study.candidates), slack)
    run_study_searches(source_df, study, [search], metric)
    rows = [
        (index, step.feature, len(step.variables), step.score)
        for index, step in enumerate(search.path)
    ]
    return create_small_df(
        source_df.sparkSession,
        rows,
        "step int, dropped string, length int, score double",
    )


def run_hill_climb_with_holdout(
    source_df: DataFrame,
    study: Study,
    initial_features: Sequence[str],
    metric: Metric = "log_loss",
) -> DataFrame:
    """Run a hill climb, then score each step on the study's holdout cohort (null if that cohort is empty)."""
    search = HillClimbSearch(SubsetSpace(study.candidates), initial_features)
    with CohortScorer(
        get_usable_cohort_rows(source_df, study), study, metric
    ) as scorer:
        search_split = scorer.split()
        holdout_split = scorer.split(test=HOLDOUT)
        if not scorer.fault(search_split):
            run_searches(scorer, [(search_split, search)])
        if scorer.fault(holdout_split):
            holdout_scores = [None] * len(search.path)
        else:
            holdout_scores = scorer.score(
                [(holdout_split, step.variables) for step in search.path]
            )
    rows = [
        (index, step.variables, step.score, holdout_scores[index])
        for index, step in enumerate(search.path)
    ]
    schema = "step int, variables array<string>, score double, holdout_score double"
    return create_small_df(source_df.sparkSession, rows, schema)


def compute_selection_frequency(
    source_df: DataFrame,
    study: Study,
    initial_features: Sequence[str],
    n_folds: int = 5,
    metric: Metric = "log_loss",
) -> DataFrame:
    """Count how many hill climbs select each candidate, with each climb excluding a different fold of loans."""
    space = SubsetSpace(study.candidates)
    cohorts_df = get_usable_cohort_rows(source_df, study).withColumn(
        "fold", assign_loan_fold(study, n_folds)
    )
    with CohortScorer(cohorts_df, study, metric, by=["fold"]) as scorer:
        splits = [
            scorer.split(lambda cell, excluded_fold=fold: cell.fold != excluded_fold)
            for fold in range(n_folds)
        ]
        runs = [
            (split, HillClimbSearch(space, initial_features))
            for split in splits
            if not scorer.fault(split)
        ]
        run_searches(scorer, runs)
    selection_counts = Counter(name for _, search in runs for name in search.current)
    rows = [(name, selection_counts[name]) for name in study.candidates]
    return create_small_df(
        source_df.sparkSession, rows, "feature string, times_chosen int"
    )
