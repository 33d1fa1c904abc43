"""Streaming queries that run over the loan portfolio tables until all available input is processed."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep import book
from lockstep.queries import sql_fragments as sql
from lockstep.queries.deliveries import NUMBERED_JSON_LINES_SQL, PERKS_FEED, RATES_FEED
from lockstep.sources.folders import WorkFolder
from lockstep.sources.tables import SCHEMAS, read_table_stream, read_table
from lockstep.streaming.cohorts import CohortStream
from lockstep.streaming.features import FeedUpsertStream, FeatureJoinStream
from lockstep.streaming.monitors import CloseRateMonitor, ExpectedClosingsStream
from lockstep.streaming.refresh import ModelRefreshStream


def stream_stage_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally stage a segment's cohorts and return row, loan and closing counts per cohort and day."""
    job = CohortStream(
        spark,
        _create_work_dir(spark),
        book.RETURNING_GOVT_STUDY,
        SCHEMAS["loan_observations"],
    )
    staged_df = job.catch_up(_observations(spark, data_dir))
    return staged_df.groupBy("cohort", "observation_dt").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("loannumber").alias("n_loans"),
        F.count_if(F.col("label") == 1).alias("n_closed"),
    )


STAGED_DAYS_SQL = f"""
SELECT cohort, observation_dt, count(*) AS n_rows, count(DISTINCT loannumber) AS n_loans,
       count(*) FILTER (label = 1) AS n_closed
FROM {sql.COHORT_ROWS} WHERE {book.RETURNING_GOVT_STUDY.segment} AND {sql.IS_COMPLETE} GROUP BY cohort, observation_dt"""


def stream_feature_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the loyalty-perk feed, quarantine invalid lines and upsert the latest record per loan and day."""
    job = FeedUpsertStream(spark, _create_work_dir(spark), PERKS_FEED)
    return job.catch_up(read_table_stream(spark, data_dir, "feature_json_lines"))


CURRENT_PERKS_SQL = f"""
SELECT loannumber, observation_dt, line_id, perk_amount, member_years FROM ({NUMBERED_JSON_LINES_SQL})
WHERE verdict = 'ok' QUALIFY line_id = max(line_id) OVER (PARTITION BY loannumber, observation_dt)"""


def stream_join_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join observations to the rate records that arrive up to 720 hours before or after them."""
    job = FeatureJoinStream(
        spark, _create_work_dir(spark), RATES_FEED, patience=dt.timedelta(hours=720)
    )
    return job.catch_up(
        _observations(spark, data_dir),
        read_table_stream(spark, data_dir, "new_features"),
    )


INTERVAL_JOIN_SQL = f"""
SELECT loannumber, observation_dt, label, record_id, rate_ratio, rate_spread
FROM loan_observations JOIN (SELECT DISTINCT * FROM {sql.TYPED_FEATURES}) USING (loannumber, observation_dt)
WHERE loaded_at BETWEEN received_at - INTERVAL 720 HOURS AND received_at + INTERVAL 720 HOURS"""


def stream_expected_closings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming observations with the stored models and update the expected closing volume per day."""
    models_df = read_table(spark, data_dir, "stored_models")
    job = ExpectedClosingsStream(
        spark,
        _create_work_dir(spark),
        book.FULL_PORTFOLIO_STUDY,
        models_df,
        by="hedgegroup",
        amount="loanamount",
    )
    return job.catch_up(_observations(spark, data_dir))


EXPECTED_CLOSINGS_SQL = f"""
SELECT observation_dt, count(*) AS n_rows, count(probability) AS n_scored,
       coalesce(sum(probability * loanamount), 0) AS expected_amount
FROM {sql.SCORED_BY_STORED_MODELS} WHERE {sql.HAS_AMOUNT} GROUP BY observation_dt"""


def stream_close_rate_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual closings per product group and week, and flag drift that warrants a model search."""
    job = CloseRateMonitor(
        spark,
        _create_work_dir(spark),
        book.FULL_PORTFOLIO_STUDY,
        by="hedgegroup",
        score="loanlevel_score",
    )
    return job.catch_up(_observations(spark, data_dir))


WEEKLY_CLOSINGS_SQL = f"""
SELECT hedgegroup, CAST(date_trunc('week', observation_dt) AS DATE) AS week_start, count(*) AS n_rows,
       count(*) FILTER (CAST(loaded_at AS DATE) - observation_dt > 7) AS n_late,
       count(*) FILTER (label = 1) AS n_closed, sum(loanlevel_score) AS expected_closed,
       n_rows >= 20
       AND abs(n_closed - expected_closed) > 3 * sqrt(sum(loanlevel_score * (1 - loanlevel_score))) AS alert
FROM loan_observations WHERE {sql.IS_SCORED} GROUP BY hedgegroup, week_start"""


def stream_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the baseline model's coefficients as labelled observations arrive."""
    return ModelRefreshStream(
        spark, _create_work_dir(spark), book.BASELINE_FEATURES
    ).catch_up(_observations(spark, data_dir))


def _observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_stream(spark, data_dir, "loan_observations")


def _create_work_dir(spark: SparkSession) -> str:
    return WorkFolder(spark, "stream").path
