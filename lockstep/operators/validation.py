"""Model validation across folds, months, segments and product groups.

Rows are packed once and grouped into cells, and all models share each pass over the data. No group is ever
collected into a single task, so a skewed group costs no more than its proportional share of the work.
"""

import datetime as dt
import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.functions.losses import squared_error
from lockstep.functions.values import is_probability, month_number
from lockstep.models.fitter import Fitter, FitRequest, TrainTestSplit
from lockstep.models.packed import PackedRows
from lockstep.models.scorer import CohortScorer
from lockstep.operators.cohorts import (
    assign_loan_fold,
    get_usable_cohort_rows,
    filter_usable_rows,
)
from lockstep.operators.segments import Segments, split_by_segment
from lockstep.operators.subsets import Subset
from lockstep.sources.small import collect_config_rows, create_small_df
from lockstep.study import TEST, TRAIN, Study

GROUPS_AT_ONCE = 1000


def cross_validate(
    source_df: DataFrame,
    study: Study,
    feature_lists: Mapping[int, Subset],
    num_folds: int = 5,
) -> DataFrame:
    """Cross-validate each feature list on the train cohort, split by loan, and return the log-loss per held-out fold."""
    train_df = get_usable_cohort_rows(source_df, study.only(TRAIN)).withColumn(
        "fold", assign_loan_fold(study, num_folds)
    )
    used_features = set().union(*feature_lists.values())
    with PackedRows(
        train_df,
        [name for name in study.candidates if name in used_features],
        study.label,
        ["fold"],
    ) as packed:
        keys, requests = [], []
        for held_out in packed.cells():
            split = TrainTestSplit.of(
                tuple(cell for cell in packed.cells() if cell != held_out), (held_out,)
            )
            if packed.has_both_labels(split.train):
                keys += [
                    (list_id, held_out.fold, packed.count(split.test))
                    for list_id in feature_lists
                ]
                requests += [
                    FitRequest(split, subset) for subset in feature_lists.values()
                ]
        rows = [
            (*key, fit.score) for key, fit in zip(keys, Fitter(packed).fit(requests))
        ]
    return create_small_df(
        source_df.sparkSession,
        rows,
        "list_id bigint, fold int, n_rows bigint, log_loss double",
    )


def back_test(
    source_df: DataFrame,
    study: Study,
    variables: Sequence[str],
    window_months: int = 12,
) -> DataFrame:
    """Score each calendar month with a model trained on the preceding ``window_months``, ignoring the study's periods."""
    usable_df = filter_usable_rows(source_df, study).withColumn(
        "month_no", month_number(study.date)
    )
    with PackedRows(usable_df, variables, study.label, ["month_no"]) as packed:
        windows = (
            TrainTestSplit.of(
                tuple(
                    cell
                    for cell in packed.cells()
                    if 0 < test_cell.month_no - cell.month_no <= window_months
                ),
                (test_cell,),
            )
            for test_cell in sorted(packed.cells())
        )
        splits = [split for split in windows if packed.has_both_labels(split.train)]
        fits = Fitter(packed).fit([FitRequest(split, variables) for split in splits])
        rate_errors = packed.mean_errors(
            [(split.test, fit.model, "rate_error") for split, fit in zip(splits, fits)]
        )
        rows = []
        for split, fit, rate_error in zip(splits, fits, rate_errors):
            year, month = divmod(split.test[0].month_no, 12)
            close_rate = float(packed.moments(split.test).mean[-1])
            row_counts = packed.count(split.train), packed.count(split.test)
            rows.append(
                (
                    dt.date(year, month + 1, 1),
                    *row_counts,
                    fit.score,
                    close_rate + rate_error,
                    close_rate,
                )
            )
    schema = "month_start date, n_train bigint, n_test bigint, log_loss double, expected_rate double, close_rate double"
    return create_small_df(source_df.sparkSession, rows, schema)


def compare_segment_and_pooled_models(
    source_df: DataFrame, study: Study, segments: Segments, variables: Sequence[str]
) -> DataFrame:
    """Return each segment's test log-loss under its own model and under a pooled model fitted on all train rows."""
    # The pooled model's rows form an extra segment. Its name is longer than any real one to avoid collisions.
    pooled_name = "*" * (1 + max(map(len, segments), default=0))
    cohorts_df = split_by_segment(
        get_usable_cohort_rows(source_df, study),
        {**segments, pooled_name: F.col("cohort") == TRAIN},
    )
    with CohortScorer(
        cohorts_df, study, by=["segment_name"], features=variables
    ) as scorer:
        pooled_train = scorer.split(lambda cell: cell.segment_name == pooled_name).train
        splits = scorer.splits_by("segment_name")
        splits = {
            name: split for name, split in splits.items() if not scorer.fault(split)
        }
        paired_splits = [
            split
            for segment_split in splits.values()
            for split in (
                segment_split,
                TrainTestSplit(pooled_train, segment_split.test_groups),
            )
        ]
        loss_pairs = itertools.batched(
            scorer.score([(split, variables) for split in paired_splits]), 2
        )
        rows = [
            (name, *scorer.validate(split), *pair)
            for (name, split), pair in zip(splits.items(), loss_pairs)
        ]
    schema = "segment_name string, n_train bigint, n_test bigint, own_loss double, pooled_loss double"
    return create_small_df(source_df.sparkSession, rows, schema)


def compare_champion_challenger(
    source_df: DataFrame,
    study: Study,
    variables: Sequence[str],
    by: str,
    score: str,
    min_rows_per_label: int = 50,
    margin: float = 1e-6,
) -> DataFrame:
    """Compare the test Brier score of an existing ``score`` column with that of a newly fitted model, per group.

    A group needs at least ``min_rows_per_label`` train rows of each label, and the challenger must win by more
    than ``margin``. Groups are fitted in batches of at most ``GROUPS_AT_ONCE``.
    """
    in_train = F.col("cohort") == TRAIN
    in_test = F.col("cohort") == TEST
    label = F.col(study.label)
    cohorts_df = (
        get_usable_cohort_rows(source_df.filter(F.col(by).isNotNull()), study)
        .filter(in_train | is_probability(score))
        .select("cohort", by, score, study.label, *variables)
        .persist()
    )
    groups_df = (
        cohorts_df.groupBy(by)
        .agg(
            F.count_if(in_test).alias("n_test"),
            F.avg(F.when(in_test, squared_error(F.col(score), label))).alias("brier"),
            F.least(
                *(F.count_if(in_train & (label == value)) for value in (0, 1))
            ).alias("rarer_label"),
        )
        .filter(
            (F.col("n_test") > 0) & (F.col("rarer_label") >= max(1, min_rows_per_label))
        )
    )
    rows = []
    try:
        for batch in itertools.batched(
            collect_config_rows(groups_df, "groups with a model of their own"),
            GROUPS_AT_ONCE,
        ):
            batch_df = cohorts_df.filter(F.col(by).isin([group[by] for group in batch]))
            with CohortScorer(
                batch_df, study, "brier", by=[by], features=variables
            ) as scorer:
                splits = scorer.splits_by(by)
                challenger_scores = scorer.score(
                    [(splits[group[by]], variables) for group in batch]
                )
            for group, challenger_brier in zip(batch, challenger_scores):
                winner = (
                    "challenger"
                    if group.brier - challenger_brier > margin
                    else "champion"
                )
                rows.append(
                    (group[by], group.n_test, group.brier, challenger_brier, winner)
                )
    finally:
        cohorts_df.unpersist()
    key_ddl = groups_df.select(by).schema.toDDL()
    schema = f"{key_ddl}, n_holdout bigint, champion_brier double, challenger_brier double, winner string"
    return create_small_df(source_df.sparkSession, rows, schema)
