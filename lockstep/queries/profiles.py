"""Queries that profile the candidate features."""

from pyspark.sql import DataFrame, SparkSession

from lockstep import book
from lockstep.operators import profiles
from lockstep.operators.cohorts import get_usable_cohort_rows
from lockstep.operators.segments import split_by_segment
from lockstep.queries import sql_fragments as sql
from lockstep.queries.audits import configured_segments
from lockstep.sources.tables import read_observations
from lockstep.study import TRAIN


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per cohort and feature, and the rows that dropping each feature would recover."""
    return profiles.count_missing_values(
        read_observations(spark, data_dir), book.FULL_PORTFOLIO_STUDY
    )


MISSING_VALUES_SQL = f"""
WITH cells AS (
    SELECT cohort, len([x FOR x IN [{sql.CANDIDATE_LIST}] IF x IS NULL OR isnan(x)]) AS gaps, {sql.UNNEST_CANDIDATES}
    FROM {sql.COHORT_ROWS})
SELECT cohort, feature, count(gaps) FILTER (value IS NULL) AS n_null, count(*) FILTER (isnan(value)) AS n_nan,
       count(*) FILTER (isinf(value)) AS n_infinite,
       count(*) FILTER (gaps = 1 AND (value IS NULL OR isnan(value))) AS n_sole_gap
FROM (SELECT feature, unnest(['train', 'test']) AS cohort FROM {sql.CANDIDATE_NAMES})
LEFT JOIN cells USING (cohort, feature) GROUP BY cohort, feature"""


def candidate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train-period summary statistics per segment and feature, and flag constant features."""
    segmented_df = split_by_segment(
        _read_train_period(spark, data_dir), configured_segments(spark, data_dir)
    )
    return profiles.compute_summary_stats(
        segmented_df, book.FULL_PORTFOLIO_STUDY, by="segment_name"
    )


CANDIDATE_SUMMARIES_SQL = f"""
WITH {sql.SEGMENT_MEMBERS}
SELECT segment_name, feature, count(*) AS n_values, avg(value) AS mean, stddev_pop(value) AS std_dev,
       min(value) AS min_value, max(value) AS max_value, min(value) = max(value) AS is_constant
FROM (SELECT segment_name, {sql.UNNEST_CANDIDATES} FROM members JOIN numbered USING (row_no) WHERE {sql.IN_TRAIN})
WHERE isfinite(value) GROUP BY segment_name, feature"""


def approx_candidate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven approximate percentiles of each candidate feature for the train and test periods."""
    return profiles.compute_approx_percentiles(
        read_observations(spark, data_dir),
        book.FULL_PORTFOLIO_STUDY,
        [1, 5, 25, 50, 75, 95, 99],
    )


def candidate_auc_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's univariate AUC for closed versus lost rate locks, to shortlist features for a search."""
    return profiles.compute_univariate_auc(
        _read_train_period(spark, data_dir), book.FULL_PORTFOLIO_STUDY
    )


CANDIDATE_AUC_SQL = f"""
WITH ranked AS (
    SELECT feature, label,
           rank() OVER (PARTITION BY feature ORDER BY value)
           + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS mid_rank
    FROM (SELECT label, {sql.UNNEST_CANDIDATES} FROM loan_observations WHERE {sql.IN_TRAIN} AND {sql.IS_LABELLED})
    WHERE isfinite(value))
SELECT feature, count(*) FILTER (label = 1) AS n_closed, count(*) FILTER (label = 0) AS n_lost,
       (sum(mid_rank * label) - n_closed * (n_closed + 1) / 2) / nullif(n_closed * n_lost, 0) AS auc
FROM {sql.CANDIDATE_NAMES} LEFT JOIN ranked USING (feature) GROUP BY feature"""


def candidate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate feature's quarterly population stability index (PSI) against the train period."""
    return profiles.compute_psi(
        read_observations(spark, data_dir), book.FULL_PORTFOLIO_STUDY
    )


STABILITY_INDEX_SQL = f"""
WITH cells AS MATERIALIZED (
    SELECT CAST(date_trunc('quarter', observation_dt) AS DATE) AS quarter_start, {sql.IN_TRAIN} AS in_train,
           {sql.UNNEST_CANDIDATES}
    FROM loan_observations),
edges AS (
    SELECT feature, list_distinct([sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)]) AS edges
    FROM (SELECT feature, list_sort(list(value)) AS sorted FROM cells WHERE in_train AND isfinite(value) GROUP BY 1)),
binned AS MATERIALIZED (
    SELECT feature, quarter_start, in_train,
           CASE WHEN isfinite(value) THEN len([e FOR e IN coalesce(edges, []) IF e < value]) ELSE 10 END AS bin,
           count(*) AS n
    FROM cells LEFT JOIN edges USING (feature) GROUP BY 1, 2, 3, 4),
expected AS (
    SELECT feature, bin, sum(n) / sum(sum(n)) OVER (PARTITION BY feature) AS share
    FROM binned WHERE in_train GROUP BY feature, bin),
shares AS (
    SELECT feature, quarter_start, n_rows, greatest(n / n_rows, 0.0001) AS a, greatest(share, 0.0001) AS e
    FROM (SELECT feature, quarter_start, sum(n) AS n_rows, unnest(range(11)) AS bin FROM binned GROUP BY 1, 2)
    LEFT JOIN (SELECT feature, quarter_start, bin, sum(n) AS n FROM binned GROUP BY 1, 2, 3)
        USING (feature, quarter_start, bin)
    LEFT JOIN expected USING (feature, bin))
SELECT feature, quarter_start, CAST(n_rows AS BIGINT) AS n_rows, sum((a - e) * ln(a / e)) AS psi
FROM shares WHERE EXISTS (FROM expected) GROUP BY feature, quarter_start, n_rows"""


def candidate_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the candidate features to identify redundant ones."""
    study = book.FULL_PORTFOLIO_STUDY.only(TRAIN)
    return profiles.compute_correlations(
        get_usable_cohort_rows(read_observations(spark, data_dir), study), study
    )


def candidate_collinearity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag constant or collinear features within a segment and compute variance inflation factors for the rest."""
    study = book.RETURNING_GOVT_STUDY.only(TRAIN)
    return profiles.check_collinearity(
        get_usable_cohort_rows(read_observations(spark, data_dir), study), study
    )


def _read_train_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_observations(spark, data_dir).filter(
        book.TRAIN_PERIOD.contains("observation_dt")
    )
