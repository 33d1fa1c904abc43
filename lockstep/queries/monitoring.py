"""Queries that monitor the performance of production scores and models."""

from pyspark.sql import DataFrame, SparkSession

from lockstep import book
from lockstep.operators import evaluation
from lockstep.operators.scorecards import apply_scorecards
from lockstep.queries import sql_fragments as sql
from lockstep.sources.tables import read_observations, read_table


def evaluate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the upstream score's error metrics and AUC per product group for the test period."""
    return evaluation.compute_error_metrics_with_auc(
        _read_scored_test_outcomes(spark, data_dir),
        book.FULL_PORTFOLIO_STUDY,
        by="hedgegroup",
    )


SCORE_QUALITY_SQL = f"""
WITH scored AS (
    SELECT hedgegroup, label, loanlevel_score AS p, {sql.MONTH_START} AS month,
           rank() OVER (PARTITION BY hedgegroup ORDER BY p)
           + (count(*) OVER (PARTITION BY hedgegroup, p) - 1) / 2 AS mid_rank,
           abs(avg(p - label) OVER (PARTITION BY hedgegroup, month)) AS month_gap,
           count(*) OVER (PARTITION BY hedgegroup, month) AS month_rows
    FROM loan_observations WHERE {sql.IN_TEST} AND {sql.IS_SCORED})
SELECT hedgegroup, count(*) AS n_rows,
       avg(-ln(greatest(CASE WHEN label = 1 THEN p ELSE 1 - p END, 1e-15))) AS log_loss,
       avg((p - label) ** 2) AS brier, sum(month_gap / month_rows) / count(DISTINCT month) AS rate_error,
       (sum(mid_rank * label) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0) AS auc
FROM scored GROUP BY hedgegroup"""


def calibration_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the upstream score's calibration and cumulative fallout capture rate by ascending decile."""
    return evaluation.compute_calibration(
        _read_scored_test_outcomes(spark, data_dir), book.FULL_PORTFOLIO_STUDY
    )


CALIBRATION_SQL = f"""
SELECT decile, count(*) AS n_rows, min(p) AS min_score, max(p) AS max_score, avg(p) AS mean_score,
       avg(label) AS close_rate,
       sum(sum(1 - label)) OVER (ORDER BY decile) / nullif(sum(sum(1 - label)) OVER (), 0) AS fallout_caught
FROM (SELECT label, loanlevel_score AS p,
             CAST(1 + 10 * (rank() OVER (ORDER BY p) - 1) // count(*) OVER () AS INT) AS decile
      FROM loan_observations WHERE {sql.IN_TEST} AND {sql.IS_SCORED})
GROUP BY decile"""


def daily_close_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute predicted and actual amount-weighted close rates per product group, daily and over a rolling 30 days."""
    return evaluation.compute_amount_weighted_rates(
        _read_scored_outcomes(spark, data_dir),
        book.FULL_PORTFOLIO_STUDY,
        "hedgegroup",
        "loanamount",
    )


DAILY_RATES_SQL = f"""
SELECT hedgegroup, observation_dt, n_rows, locked_amount,
       expected / locked_amount AS expected_rate, actual / locked_amount AS actual_rate,
       sum(expected) OVER recent / sum(locked_amount) OVER recent AS expected_rate_30d,
       sum(actual) OVER recent / sum(locked_amount) OVER recent AS actual_rate_30d
FROM (SELECT hedgegroup, observation_dt, count(*) AS n_rows, sum(loanamount) AS locked_amount,
             sum(loanamount * loanlevel_score) AS expected, sum(loanamount * label) AS actual
      FROM loan_observations WHERE {sql.IS_SCORED} AND {sql.HAS_AMOUNT} GROUP BY hedgegroup, observation_dt)
WINDOW recent AS (PARTITION BY hedgegroup ORDER BY observation_dt RANGE INTERVAL 29 DAYS PRECEDING)"""


def accuracy_first_and_last_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the upstream score on each loan's first and last day only, so long-lived loans do not dominate."""
    return evaluation.evaluate_first_and_last_day(
        _read_scored_outcomes(spark, data_dir), book.FULL_PORTFOLIO_STUDY
    )


FIRST_AND_LAST_DAY_SQL = f"""
WITH scored AS (
    SELECT loannumber, observation_dt, loanlevel_score, label, min({sql.MONTH_START}) OVER loan AS month_start,
           min(observation_dt) OVER loan AS first_day, max(observation_dt) OVER loan AS last_day
    FROM loan_observations WHERE {sql.IS_SCORED} WINDOW loan AS (PARTITION BY loannumber)),
moments AS (
    SELECT 'first' AS moment, * FROM scored WHERE observation_dt = first_day
    UNION ALL SELECT 'last', * FROM scored WHERE observation_dt = last_day)
SELECT month_start, moment, count(*) AS n_loans, avg(p) AS mean_score, avg(y) AS close_rate, avg((p - y) ** 2) AS brier
FROM (SELECT month_start, moment, avg(loanlevel_score) AS p, avg(label) AS y
      FROM moments GROUP BY month_start, moment, loannumber)
GROUP BY month_start, moment"""


def score_with_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each observation's closing probability with the stored model in effect for its product group and date."""
    models_df = read_table(spark, data_dir, "stored_models")
    scored_df = apply_scorecards(
        read_observations(spark, data_dir),
        models_df,
        book.FULL_PORTFOLIO_STUDY,
        by="hedgegroup",
    )
    return scored_df.select(
        "loannumber", "observation_dt", "hedgegroup", "model_id", "probability"
    )


STORED_MODEL_SCORES_SQL = f"""
SELECT loannumber, observation_dt, hedgegroup, model_id, probability FROM {sql.SCORED_BY_STORED_MODELS}"""


def _read_scored_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.get_scored_outcomes(
        read_observations(spark, data_dir), book.FULL_PORTFOLIO_STUDY, "loanlevel_score"
    )


def _read_scored_test_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_scored_outcomes(spark, data_dir).filter(
        book.TEST_PERIOD.contains("observation_dt")
    )
