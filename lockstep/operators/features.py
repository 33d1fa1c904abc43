"""Validate newly delivered features and join them to the observations."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lockstep.functions.parsing import parse_date
from lockstep.functions.values import month_start
from lockstep.sources.folders import CheckpointManager
from lockstep.sources.stored import get_latest_per_key
from lockstep.study import Study


def join_features(
    observations_df: DataFrame,
    features_df: DataFrame,
    study: Study,
    feature_cols: Sequence[str],
) -> DataFrame:
    """Inner join ``feature_cols`` on loan and date. Unmatched rows are dropped; duplicate keys fan out.

    Both sides grow with the data, so the join strategy is left to Spark: adaptive query execution broadcasts
    a side that turns out to be small at runtime, and splits skewed partitions.
    """
    join_keys = [study.entity, study.date]
    dated_df = observations_df.withColumn(study.date, F.col(study.date).cast("date"))
    return dated_df.join(features_df.select(*join_keys, *feature_cols), join_keys)


@contextmanager
def latest_records(
    features_df: DataFrame, study: Study, order_cols: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield the latest record per loan and date, checkpointed to the shared directory while the context is open.

    Joining directly to the aggregate would impose its partitioning on the observations, and Spark could not
    split skewed partitions.
    """
    with CheckpointManager() as checkpoints:
        yield checkpoints.write(
            get_latest_per_key(features_df, [study.entity, study.date], order_cols)
        )


def require_unique_keys(features_df: DataFrame, key_cols: Sequence[str]) -> None:
    """Raise ``ValueError`` on duplicate keys, since a join would duplicate the matching observations."""
    if duplicate := features_df.groupBy(*key_cols).count().filter("count > 1").first():
        *key, count = duplicate
        raise ValueError(
            f"the new features have {count} records for {', '.join(map(str, key))}"
        )


def compute_join_coverage(
    observations_df: DataFrame, features_df: DataFrame, study: Study
) -> DataFrame:
    """Count the rows that :func:`join_features` would drop or duplicate per month, without running the join."""
    join_keys = [study.entity, study.date]
    union_df = observations_df.select(
        *join_keys, F.lit(True).alias("observed")
    ).unionByName(features_df.select(*join_keys, F.lit(False).alias("observed")))
    key_counts_df = (
        union_df.groupBy(*join_keys)
        .agg(
            F.count_if("observed").alias("rows"),
            F.count_if(~F.col("observed")).alias("records"),
        )
        .filter(F.col(study.date).isNotNull())
    )
    n_rows = F.col("rows")
    n_matches = F.when(F.col(study.entity).isNotNull(), F.col("records")).otherwise(0)
    return key_counts_df.groupBy(month_start(study.date).alias("month_start")).agg(
        F.sum(n_rows).alias("n_observations"),
        F.sum(F.when(n_matches == 0, n_rows).otherwise(0)).alias("n_lost"),
        F.sum(F.when(n_matches > 1, n_rows).otherwise(0)).alias("n_multiplied"),
        F.sum(n_rows * n_matches).alias("n_pairs"),
        F.sum(F.when(n_rows * n_matches == 0, F.col("records")).otherwise(0)).alias(
            "n_orphans"
        ),
    )


def summarise_dates(df: DataFrame, date_col: str) -> DataFrame:
    """Summarise a date or string column in one row: distinct dates, their row counts and the unparsed row count.

    Rows are aggregated by date first, so the array sizes depend on the number of dates rather than the table size.
    """
    is_string = isinstance(df.schema[date_col].dataType, StringType)
    parsed_date = (
        parse_date(F.col(date_col)) if is_string else F.col(date_col).cast("date")
    )
    daily_counts_df = (
        df.groupBy(date_col)
        .count()
        .groupBy(parsed_date.alias("day"))
        .agg(F.sum("count").alias("rows"))
    )
    is_parsed = F.col("day").isNotNull()
    return daily_counts_df.agg(
        F.sort_array(F.collect_list(F.when(is_parsed, F.struct("day", "rows")))).alias(
            "days"
        ),
        F.coalesce(F.sum(F.when(~is_parsed, F.col("rows"))), F.lit(0)).alias(
            "n_unparsed"
        ),
    ).select(
        F.col("days.day").alias("dates"),
        F.col("days.rows").alias("counts"),
        "n_unparsed",
    )


def require_valid_dates(df: DataFrame, date_col: str) -> None:
    """Raise ``ValueError`` with the invalid row count if any date is missing or unparseable."""
    if n_unparsed := summarise_dates(df, date_col).first().n_unparsed:
        raise ValueError(
            f"{n_unparsed} records have no month-day-year date in {date_col}"
        )
