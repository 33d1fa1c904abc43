"""Build cohorts from a dated table by filtering on segment, period and completeness."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lockstep.functions.values import (
    is_finite,
    is_valid_label,
    magnitude,
    evaluate_once,
)
from lockstep.study import Study

MAGNITUDE_COLUMN = "_magnitude"


def in_any_period(study: Study) -> Column:
    """Return whether a row's date falls in at least one cohort's period."""
    return reduce(
        operator.or_, (period.contains(study.date) for period in study.periods.values())
    )


def with_magnitude(df: DataFrame, study: Study) -> DataFrame:
    """Add :data:`MAGNITUDE_COLUMN`, which is null for incomplete rows and finite if all candidates are finite."""
    return df.withColumn(MAGNITUDE_COLUMN, evaluate_once(magnitude(study.candidates)))


def assign_loan_fold(study: Study, n_folds: int) -> Column:
    """Return a row's zero-based fold. All rows of a loan share a fold, which prevents train/test leakage."""
    return F.pmod(study.entity, F.lit(n_folds)).cast("int")


def select_with_pass_through(
    df: DataFrame, study: Study, columns: Sequence[str]
) -> DataFrame:
    """Select the given columns followed by the pass-through columns, without duplicates."""
    return df.select(*dict.fromkeys([*columns, *study.pass_through]))


def filter_segment_rows(source: DataFrame, study: Study) -> DataFrame:
    """Return the rows that match the segment predicate. Rows where it evaluates to null are dropped."""
    return source.filter(study.segment)


def load_cohort(
    source: DataFrame, study: Study, cohort: str, columns: Sequence[str]
) -> DataFrame:
    """Select the given columns from the segment's rows in one cohort's period, including incomplete rows."""
    return select_with_pass_through(
        filter_segment_rows(source, study).filter(
            study.periods[cohort].contains(study.date)
        ),
        study,
        columns,
    )


def filter_complete_rows(source: DataFrame, study: Study) -> DataFrame:
    """Return the segment's rows in which no candidate is null or NaN.

    The filter covers all candidates, not just those of one model, so every subset is evaluated on the same rows.
    """
    return (
        with_magnitude(filter_segment_rows(source, study), study)
        .filter(F.col(MAGNITUDE_COLUMN).isNotNull())
        .drop(MAGNITUDE_COLUMN)
    )


def filter_usable_rows(source: DataFrame, study: Study) -> DataFrame:
    """Return the segment's rows that are usable for training: the label is 0 or 1 and every candidate is finite."""
    labelled_df = filter_segment_rows(source, study).filter(is_valid_label(study.label))
    return (
        with_magnitude(labelled_df, study)
        .filter(is_finite(MAGNITUDE_COLUMN))
        .drop(MAGNITUDE_COLUMN)
    )


def assign_cohorts(df: DataFrame, study: Study) -> DataFrame:
    """Explode each row into one row per period that contains its date, with the period's name in ``cohort``.

    All cohorts are built in a single scan, even if their periods overlap.
    """
    cohort_names = F.array(
        *(
            F.when(period.contains(study.date), name)
            for name, period in study.periods.items()
        )
    )
    return (
        df.filter(in_any_period(study))
        .withColumn("cohort", F.explode(cohort_names))
        .filter("cohort IS NOT NULL")
    )


def get_complete_cohort_rows(source: DataFrame, study: Study) -> DataFrame:
    """Return the complete rows of every cohort, regardless of label, with a ``cohort`` column."""
    return assign_cohorts(filter_complete_rows(source, study), study)


def get_usable_cohort_rows(source: DataFrame, study: Study) -> DataFrame:
    """Return the usable rows of every cohort, with a ``cohort`` column."""
    return assign_cohorts(filter_usable_rows(source, study), study)


def get_cohort_names(source: DataFrame, study: Study) -> DataFrame:
    """Return one row per cohort, so that reports can include empty cohorts."""
    return source.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(study.periods))).alias("cohort")
    )


def count_funnel(source: DataFrame, study: Study) -> DataFrame:
    """Count each cohort's rows after each successive filter: period, segment, completeness, usability and label 1."""
    last_stage = (
        F.when(~F.expr(study.segment).eqNullSafe(True), 0)
        .when(F.col(MAGNITUDE_COLUMN).isNull(), 1)
        .when(~(is_valid_label(study.label) & is_finite(MAGNITUDE_COLUMN)), 2)
        .when(F.col(study.label) == 0, 3)
        .otherwise(4)
    )
    in_period_df = with_magnitude(source.filter(in_any_period(study)), study)
    daily_df = in_period_df.groupBy(
        F.col(study.date).cast("date").alias(study.date), last_stage.alias("reached")
    ).count()
    counts_df = assign_cohorts(daily_df, study).unionByName(
        get_cohort_names(source, study), allowMissingColumns=True
    )
    stages = ("n_period", "n_segment", "n_complete", "n_usable", "n_closed")
    return counts_df.groupBy("cohort").agg(
        *(
            F.sum(F.when(F.col("reached") >= i, F.col("count")).otherwise(0)).alias(
                stage
            )
            for i, stage in enumerate(stages)
        )
    )


def preview_cohort_rows(
    df: DataFrame, study: Study, columns: Sequence[str], limit: int = 5
) -> DataFrame:
    """Return up to ``limit`` arbitrary rows from each cohort, along with the cohort's total row count."""
    preview_dfs = [
        df.filter(period.contains(study.date))
        .select(F.lit(name).alias("cohort"), *columns)
        .limit(limit)
        for name, period in study.periods.items()
    ]
    counts_df = (
        assign_cohorts(df, study)
        .groupBy("cohort")
        .agg(F.count("*").alias("cohort_rows"))
    )
    row_no = F.row_number().over(Window.partitionBy("cohort").orderBy(*columns))
    joined_df = reduce(DataFrame.unionByName, preview_dfs).join(counts_df, "cohort")
    return joined_df.select("cohort", row_no.alias("row_no"), "cohort_rows", *columns)
