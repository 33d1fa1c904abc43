"""Queries that create, refresh and drop cohort staging tables, and write results."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep import book
from lockstep.operators.cohorts import get_complete_cohort_rows
from lockstep.operators.features import require_valid_dates
from lockstep.queries import sql_fragments as sql
from lockstep.session import use_small_splits
from lockstep.sources.folders import WorkFolder
from lockstep.sources.results import ERROR_SCHEMA, ResultStore
from lockstep.sources.small import create_small_df
from lockstep.sources.staging import StagingArea
from lockstep.sources.tables import loaded_before, read_observations, read_table
from lockstep.study import TEST, Period, Study

_ADJUSTABLE_ROWS = (
    f"FROM {sql.COHORT_ROWS} WHERE {book.ARM_STUDY.segment} AND {sql.IS_COMPLETE}"
)
_LAST_FULL_MONTH = Period.of("2020-03-01", "2020-03-31")
_INITIAL_LOAD_CUTOFF = "2020-03-16"


def stage_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage a segment's complete train and test rows as ORC tables and read them back. The tables are not dropped."""
    study = book.RETURNING_GOVT_STUDY
    staging = StagingArea(spark, "returning_govt")
    _stage_complete_cohorts(staging, read_observations(spark, data_dir), study)
    return staging.read_all(study.columns, study.periods)


STAGED_COHORTS_SQL = f"""
SELECT cohort, {", ".join(book.RETURNING_GOVT_STUDY.columns)} FROM {sql.COHORT_ROWS}
WHERE {book.RETURNING_GOVT_STUDY.segment} AND {sql.IS_COMPLETE}"""


def refresh_staged_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the test cohort as of mid-March, refresh it with rows loaded later, and compare daily row counts."""
    study = book.FULL_PORTFOLIO_STUDY.only(TEST)
    complete_df = get_complete_cohort_rows(read_observations(spark, data_dir), study)
    is_initial_load = loaded_before(_INITIAL_LOAD_CUTOFF)
    with StagingArea(spark, "whole_book") as staging:
        staging.stage(
            complete_df.filter(is_initial_load).select("cohort", *study.columns), [TEST]
        )
        counts_before_df = _count_rows_per_day(staging, "rows_before")
        staging.refresh(
            TEST, complete_df, arrivals=complete_df.filter(~is_initial_load)
        )
        counts_after_df = _count_rows_per_day(staging, "rows_after")
    daily_counts_df = counts_before_df.join(
        counts_after_df, study.date, "right"
    ).fillna({"rows_before": 0})
    return daily_counts_df.withColumn(
        "changed", F.col("rows_before") != F.col("rows_after")
    )


ROWS_BEFORE_AND_AFTER_SQL = f"""
SELECT observation_dt, count(*) FILTER (loaded_at < '{_INITIAL_LOAD_CUTOFF}') AS rows_before, count(*) AS rows_after,
       rows_before != rows_after AS changed
FROM loan_observations WHERE {sql.IN_TEST} AND {sql.IS_COMPLETE} GROUP BY observation_dt"""


def sink_orc_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the adjustable-rate train and test cohorts and count rows per partition. The tables are not dropped."""
    staging = StagingArea(spark, "adjustable")
    _stage_complete_cohorts(staging, read_observations(spark, data_dir), book.ARM_STUDY)
    return (
        staging.read_all()
        .groupBy("cohort", "observation_dt")
        .agg(F.count("*").alias("n_rows"))
    )


PARTITION_SIZES_SQL = f"""
SELECT cohort, observation_dt, count(*) AS n_rows {_ADJUSTABLE_ROWS} GROUP BY cohort, observation_dt"""


def scan_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the adjustable-rate train and test cohorts and read selected columns for one month by table name."""
    staging = StagingArea(spark, "adjustable")
    _stage_complete_cohorts(staging, read_observations(spark, data_dir), book.ARM_STUDY)
    return staging.read(
        TEST,
        ["loannumber", "observation_dt", "label", *book.BASELINE_FEATURES],
        _LAST_FULL_MONTH,
    )


STAGED_MONTH_SQL = f"""
SELECT loannumber, observation_dt, label, {", ".join(book.BASELINE_FEATURES)}
{_ADJUSTABLE_ROWS} AND cohort = '{TEST}' AND {sql.in_period(_LAST_FULL_MONTH)}"""


def staging_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows visible in each cohort's cached staging table before and after a refresh."""
    study, report_rows = book.ARM_STUDY, []
    complete_df = get_complete_cohort_rows(read_observations(spark, data_dir), study)
    is_initial_load = loaded_before(_INITIAL_LOAD_CUTOFF)
    with StagingArea(spark, "adjustable") as staging, use_small_splits(spark):
        staging.stage(
            complete_df.filter(is_initial_load).select("cohort", *study.columns),
            list(study.periods),
        )
        for cohort in study.periods:
            spark.catalog.cacheTable(staging.tables[cohort])
            count_before, cohort_df = staging.read(cohort).count(), complete_df.filter(
                F.col("cohort") == cohort
            )
            refreshed_dates = staging.refresh(
                cohort, cohort_df, arrivals=cohort_df.filter(~is_initial_load)
            )
            report_rows.append(
                (
                    cohort,
                    count_before,
                    staging.read(cohort).count(),
                    len(refreshed_dates),
                )
            )
    return create_small_df(
        spark,
        report_rows,
        "cohort string, rows_before bigint, rows_after bigint, n_days bigint",
    )


REFRESH_TOTALS_SQL = f"""
SELECT cohort, count(*) FILTER (loaded_at < '{_INITIAL_LOAD_CUTOFF}') AS rows_before, count(loaded_at) AS rows_after,
       count(DISTINCT observation_dt) FILTER (loaded_at >= '{_INITIAL_LOAD_CUTOFF}') AS n_days
FROM (VALUES ('train'), ('test')) AS cohorts(cohort) LEFT JOIN (SELECT * {_ADJUSTABLE_ROWS}) AS staged USING (cohort)
GROUP BY cohort"""


def staging_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage both cohorts temporarily and count their rows, plus the tables and directories before and after cleanup."""
    with StagingArea(spark, "adjustable") as staging:
        row_counts = _stage_complete_cohorts(
            staging, read_observations(spark, data_dir), book.ARM_STUDY
        )
        n_staged_objects = len(staging.leftovers())
    report_row = (sum(row_counts.values()), n_staged_objects, len(staging.leftovers()))
    return create_small_df(
        spark, [report_row], "n_rows bigint, staged_during int, staged_left int"
    )


STAGING_CLEANUP_SQL = f"SELECT count(*) AS n_rows, 3 AS staged_during, 0 AS staged_left {_ADJUSTABLE_ROWS}"


def sink_json_keep_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write row counts per product group as of mid-March and again for all rows, then read back both versions."""
    observations_df = read_observations(spark, data_dir)
    result_store = ResultStore(spark, WorkFolder(spark, "results").path)
    for snapshot_df in (
        observations_df.filter(loaded_before(_INITIAL_LOAD_CUTOFF)),
        observations_df,
    ):
        result_store.write(
            "book_size",
            snapshot_df.groupBy("hedgegroup").agg(F.count("*").alias("n_rows")),
        )
    return result_store.read_versions("book_size", "hedgegroup string, n_rows bigint")


BOOK_SIZE_VERSIONS_SQL = f"""
SELECT 'previous' AS version, hedgegroup, count(*) AS n_rows FROM loan_observations
WHERE loaded_at < '{_INITIAL_LOAD_CUTOFF}' GROUP BY hedgegroup
UNION ALL SELECT 'current', hedgegroup, count(*) FROM loan_observations GROUP BY hedgegroup"""


def sink_error_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the rate record dates and return the persisted error record, or an empty DataFrame if all are valid."""
    result_store = ResultStore(spark, WorkFolder(spark, "results").path)
    with suppress(ValueError), result_store.recording_errors():
        require_valid_dates(
            read_table(spark, data_dir, "new_features"), "observation_dt"
        )
        return create_small_df(spark, [], ERROR_SCHEMA)
    return result_store.read(result_store.error_name, ERROR_SCHEMA)


def _count_rows_per_day(staging: StagingArea, count_col: str) -> DataFrame:
    """Count the staged test rows per day. The counts are collected eagerly because the table is about to change."""
    counts = staging.read(TEST).groupBy(staging.date).count().collect()
    return create_small_df(
        staging.spark, counts, f"{staging.date} date, {count_col} bigint"
    )


def _stage_complete_cohorts(
    staging: StagingArea, source_df: DataFrame, study: Study
) -> dict[str, int]:
    return staging.stage(
        get_complete_cohort_rows(source_df, study).select("cohort", *study.columns),
        list(study.periods),
    )
