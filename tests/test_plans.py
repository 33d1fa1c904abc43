"""Test the physical plan properties that determine performance at scale."""

import re
from contextlib import ExitStack

import pytest
from pyspark.sql import functions as F

from lockstep import book
from lockstep.operators.features import join_features, latest_records
from lockstep.operators.fitting import with_loan_weights
from lockstep.queries import cohorts, deliveries, models, monitoring, profiles, storage
from lockstep.session import setting
from lockstep.sources.folders import CheckpointManager


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain(query):
        result_df = query(spark, odd_dir)
        capsys.readouterr()
        result_df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_operators(plan, name):
    return len(re.findall(rf"(?m)^\(\d+\) {name}\b", plan))


def get_plan_field(plan, name):
    return " ".join(re.findall(rf"(?m)^{name}: (.*)$", plan))


def test_segment_and_period_filters_are_pushed_down_past_completeness_check(plan_of):
    pushed_filters = get_plan_field(plan_of(cohorts.assemble_vector), "PushedFilters")
    assert "EqualTo(hedgegroup,GOVT_15YR)" in pushed_filters
    assert "GreaterThanOrEqual(observation_dt,2018-01-01)" in pushed_filters


def test_period_filter_prunes_staged_table_partitions(plan_of):
    assert "2020-03-01" in get_plan_field(
        plan_of(storage.scan_staged), "PartitionFilters"
    )


@pytest.mark.parametrize(
    ("query", "scans", "shuffles"),
    [
        (cohorts.split_by_period, 1, 0),
        (cohorts.assemble_vectors, 1, 0),
        (deliveries.type_new_features, 1, 0),
        (deliveries.new_feature_coverage, 2, 2),
        (models.predict_holdout, 1, 0),
        (profiles.missing_value_report, 1, 1),
        (profiles.candidate_profile, 1, 1),
        (monitoring.daily_close_rate, 1, 2),
    ],
)
def test_plan_has_expected_scans_and_shuffles_and_no_expensive_operators(
    plan_of, query, scans, shuffles
):
    plan = plan_of(query)
    assert (
        count_operators(plan, "Scan parquet"),
        count_operators(plan, "Exchange"),
    ) == (scans, shuffles)
    assert not re.search(
        "EvalPython|MapInArrow|CartesianProduct|NestedLoop|SinglePartition", plan
    )


@pytest.fixture
def hot_rows(spark):
    """Yield a DataFrame with a third of its rows on one key, with AQE thresholds lowered to simulate skew at scale."""
    skew_conf = {
        "spark.sql.shuffle.partitions": 64,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with ExitStack() as stack:
        for key, value in skew_conf.items():
            stack.enter_context(setting(spark, key, value))
        yield spark.range(0, 90_000, numPartitions=32).selectExpr(
            "IF(id % 3 = 0, 0, id) AS loannumber",
            "DATE '2019-06-28' AS observation_dt",
            "xxhash64(id) AS x",
        )


def largest_task_share(df):
    partition_sizes = [
        size
        for _, size in df.groupBy(F.spark_partition_id())
        .agg(F.count_if(F.col("x") != 0))
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("cached", [False, True])
def test_feature_join_splits_skewed_key(hot_rows, cached):
    features_df = (
        hot_rows.select("loannumber", "observation_dt")
        .filter("loannumber > 0")
        .withColumn("spread", F.lit(1.0))
    )
    features_df = features_df.withColumn(
        "loannumber", F.expr("IF(loannumber = 1, 0, loannumber)")
    )
    joined_df = join_features(
        hot_rows, features_df, book.FULL_PORTFOLIO_STUDY, ["spread"]
    )
    assert largest_task_share(joined_df.persist() if cached else joined_df) < 0.1
    joined_df.unpersist()


def test_latest_records_join_splits_skewed_key(hot_rows):
    with latest_records(
        hot_rows.withColumnRenamed("x", "spread"), book.FULL_PORTFOLIO_STUDY, ["spread"]
    ) as latest_df:
        assert (
            largest_task_share(
                join_features(
                    hot_rows, latest_df, book.FULL_PORTFOLIO_STUDY, ["spread"]
                )
            )
            < 0.1
        )


def test_loan_weights_avoid_partition_skew(hot_rows):
    with CheckpointManager() as checkpoints:
        assert (
            largest_task_share(with_loan_weights(hot_rows, "loannumber", checkpoints))
            < 0.1
        )


def test_settings_are_restored_when_overlapping_contexts_exit_in_fifo_order(spark):
    key = "spark.sql.shuffle.partitions"
    first = ExitStack()
    second = ExitStack()
    original = spark.conf.get(key)
    first.enter_context(setting(spark, key, 11))
    second.enter_context(setting(spark, key, 12))
    first.close()
    assert spark.conf.get(key) == "12"
    second.close()
    assert spark.conf.get(key) == original
