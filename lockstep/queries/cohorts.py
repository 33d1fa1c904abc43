"""Queries that build, count and preview cohorts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep import book
from lockstep.functions.values import as_vector
from lockstep.operators import cohorts
from lockstep.operators.subsets import get_subset_by_list_name
from lockstep.queries import sql_fragments as sql
from lockstep.sources.tables import read_observations, read_table
from lockstep.study import TRAIN

_KEYS = ("loannumber", "observation_dt")
_PASS_THROUGH = ", ".join(book.PASS_THROUGH_COLUMNS)


def scan_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the baseline features for returning government-loan clients in the train period."""
    return cohorts.load_cohort(
        read_observations(spark, data_dir),
        book.RETURNING_GOVT_STUDY,
        TRAIN,
        book.BASELINE_FEATURES,
    )


TRAIN_COHORT_SQL = f"""
SELECT {", ".join(book.BASELINE_FEATURES)}, {_PASS_THROUGH} FROM loan_observations
WHERE {sql.IN_TRAIN} AND {book.RETURNING_GOVT_STUDY.segment}"""


def filter_segment_in_or(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the train period's credit columns for a segment whose predicate uses IN and OR."""
    columns = ["creditscore", "dti", "ltv"]
    return cohorts.load_cohort(
        read_observations(spark, data_dir), book.READY_ARM_STUDY, TRAIN, columns
    )


READY_ADJUSTABLE_ROWS_SQL = f"""
SELECT creditscore, dti, ltv, {_PASS_THROUGH} FROM loan_observations
WHERE {sql.IN_TRAIN} AND {book.READY_ARM_STUDY.segment}"""


def project_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the baseline features and pass-through columns of every observation."""
    return cohorts.select_with_pass_through(
        read_observations(spark, data_dir),
        book.FULL_PORTFOLIO_STUDY,
        book.BASELINE_FEATURES,
    )


BASE_COLUMNS_SQL = f"SELECT {', '.join(book.BASELINE_FEATURES)}, {_PASS_THROUGH} FROM loan_observations"


def filter_date_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations in the test period, inclusive of its start and end dates."""
    in_period = book.TEST_PERIOD.contains("observation_dt")
    return (
        read_observations(spark, data_dir)
        .filter(in_period)
        .select(*book.FULL_PORTFOLIO_STUDY.carried)
    )


TEST_PERIOD_ROWS_SQL = f"SELECT {', '.join(book.FULL_PORTFOLIO_STUDY.carried)} FROM loan_observations WHERE {sql.IN_TEST}"


def filter_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all observations of returning government-loan clients."""
    study = book.RETURNING_GOVT_STUDY
    return cohorts.filter_segment_rows(
        read_observations(spark, data_dir), study
    ).select(*study.carried)


RETURNING_GOVT_ROWS_SQL = f"""
SELECT {", ".join(book.FULL_PORTFOLIO_STUDY.carried)} FROM loan_observations WHERE {book.RETURNING_GOVT_STUDY.segment}"""


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys and labels of observations with no missing candidate features."""
    return cohorts.filter_complete_rows(
        read_observations(spark, data_dir), book.FULL_PORTFOLIO_STUDY
    ).select(*_KEYS, "label")


COMPLETE_ROWS_SQL = f"SELECT loannumber, observation_dt, label FROM loan_observations WHERE {sql.IS_COMPLETE}"


def split_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys and labels of the train and test observations. Rows in both periods appear twice."""
    cohorts_df = cohorts.assign_cohorts(
        read_observations(spark, data_dir), book.FULL_PORTFOLIO_STUDY
    )
    return cohorts_df.select("cohort", *_KEYS, "label")


ROWS_BY_PERIOD_SQL = (
    f"SELECT cohort, loannumber, observation_dt, label FROM {sql.COHORT_ROWS}"
)


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the complete rows in the full portfolio's train and test cohorts."""
    funnel_df = cohorts.count_funnel(
        read_observations(spark, data_dir), book.FULL_PORTFOLIO_STUDY
    )
    return funnel_df.select("cohort", F.col("n_complete").alias("n_rows"))


COHORT_SIZES_SQL = f"""
SELECT cohort, count(*) FILTER ({sql.IS_COMPLETE}) AS n_rows
FROM {sql.COHORT_NAMES} LEFT JOIN {sql.COHORT_ROWS} USING (cohort) GROUP BY cohort"""


def count_cohort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining in each of a segment's cohorts after each successive filter."""
    return cohorts.count_funnel(
        read_observations(spark, data_dir), book.RETURNING_GOVT_STUDY
    )


COHORT_FUNNEL_SQL = f"""
SELECT cohort, count(observation_dt) AS n_period, count(*) FILTER (chosen) AS n_segment,
       count(*) FILTER (chosen AND {sql.IS_COMPLETE}) AS n_complete,
       count(*) FILTER (chosen AND {sql.IS_USABLE}) AS n_usable,
       count(*) FILTER (chosen AND {sql.IS_USABLE} AND label = 1) AS n_closed
FROM {sql.COHORT_NAMES}
LEFT JOIN (SELECT *, {book.RETURNING_GOVT_STUDY.segment} AS chosen FROM {sql.COHORT_ROWS}) USING (cohort)
GROUP BY cohort"""


def preview_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and five sample rows for each of a segment's cohorts."""
    complete_df = cohorts.filter_complete_rows(
        read_observations(spark, data_dir), book.RETURNING_GOVT_STUDY
    )
    return cohorts.preview_cohort_rows(
        complete_df, book.RETURNING_GOVT_STUDY, [*_KEYS, "creditscore", "dti", "label"]
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recently loaded observations as a quick data freshness check."""
    columns = ["loaded_at", *_KEYS, "hedgegroup", "label"]
    return (
        read_observations(spark, data_dir)
        .select(columns)
        .orderBy(*map(F.desc, columns))
        .limit(5)
    )


LATEST_ROWS_SQL = """
SELECT loaded_at, loannumber, observation_dt, hedgegroup, label FROM loan_observations
ORDER BY ALL DESC NULLS LAST LIMIT 5"""


def assemble_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the incumbent government-loan model's features into one vector per complete observation."""
    incumbent_features = get_subset_by_list_name(
        read_table(spark, data_dir, "variable_lists"),
        "incumbent_govt",
        book.CANDIDATE_FEATURES,
    )
    complete_df = cohorts.filter_complete_rows(
        read_observations(spark, data_dir), book.FULL_PORTFOLIO_STUDY
    )
    return complete_df.select(
        *_KEYS, "label", as_vector(incumbent_features).alias("features")
    )


INCUMBENT_VECTORS_SQL = f"""
WITH chosen AS (
    SELECT coalesce(flatten(list(variables)), []) AS names FROM variable_lists WHERE list_name = 'incumbent_govt')
SELECT loannumber, observation_dt, label,
       list_where([{sql.CANDIDATE_LIST}], [list_contains(names, c) FOR c IN {list(book.CANDIDATE_FEATURES)}]) AS features
FROM loan_observations, chosen WHERE {sql.IS_COMPLETE}"""


def assemble_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the baseline features into one vector per usable train row of returning government-loan clients."""
    train_df = cohorts.get_usable_cohort_rows(
        read_observations(spark, data_dir), book.RETURNING_GOVT_STUDY.only(TRAIN)
    )
    return train_df.select(
        *_KEYS, "label", as_vector(book.BASELINE_FEATURES).alias("features")
    )


BASE_VECTORS_SQL = f"""
SELECT loannumber, observation_dt, label, [{", ".join(book.BASELINE_FEATURES)}] AS features FROM loan_observations
WHERE {sql.IN_TRAIN} AND {book.RETURNING_GOVT_STUDY.segment} AND {sql.IS_USABLE}"""
