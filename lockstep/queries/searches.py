"""Feature selection queries that run directly on the source tables, without staging or persisting results."""

from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lockstep import book
from lockstep.operators import explorations
from lockstep.operators.discovery import propose_segments
from lockstep.operators.evaluation import hedge_gap
from lockstep.operators.features import join_features, latest_records
from lockstep.operators.search import StopRule
from lockstep.operators.subsets import get_subset_by_list_name
from lockstep.queries.deliveries import RATES_FEED
from lockstep.sources.tables import read_observations, read_table


def stepwise_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run hill climbing for returning government-loan clients, starting from the first third of the candidates."""
    return explorations.run_hill_climb(
        read_observations(spark, data_dir),
        book.RETURNING_GOVT_STUDY,
        book.FIRST_THIRD_FEATURES,
    )


def search_random_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run hill climbing for adjustable-rate loans, starting from a seeded random third of the candidates."""
    return explorations.run_hill_climb(
        read_observations(spark, data_dir), book.ARM_STUDY, seed=42
    )


def search_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run hill climbing, starting from the features of the incumbent adjustable-rate model."""
    incumbent_features = get_subset_by_list_name(
        read_table(spark, data_dir, "variable_lists"),
        "incumbent_adjustable",
        book.CANDIDATE_FEATURES,
    )
    return explorations.run_hill_climb(
        read_observations(spark, data_dir), book.ARM_STUDY, incumbent_features
    )


def search_forced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run hill climbing for approved adjustable-rate loans, always including the three underwriting features."""
    forced_features = ["creditscore", "dti", "ltv"]
    return explorations.run_hill_climb(
        read_observations(spark, data_dir),
        book.READY_ARM_STUDY,
        seed=42,
        forced=forced_features,
    )


def search_new_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run hill climbing with the rate features prepended to the candidates, using the latest record per loan and date."""
    study = book.RETURNING_GOVT_STUDY.with_new_candidates(RATES_FEED.features)
    rates_df = RATES_FEED.typed(read_table(spark, data_dir, "new_features"))
    with latest_records(
        rates_df.filter(RATES_FEED.has_keys()), study, ["received_at", "record_id"]
    ) as latest_rates_df:
        joined_df = join_features(
            read_observations(spark, data_dir),
            latest_rates_df,
            study,
            RATES_FEED.features,
        )
        return explorations.run_hill_climb(joined_df, study, book.BASELINE_FEATURES)


def search_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run hill climbing from the baseline for all 15-year government loans, reporting each step's change and gain."""
    trace_df = explorations.run_hill_climb(
        read_observations(spark, data_dir), book.GOVT_STUDY, book.BASELINE_FEATURES
    )
    step_window = Window.orderBy("step")
    previous_features = F.lag("variables").over(step_window)
    return trace_df.select(
        "*",
        F.get(F.array_except("variables", previous_features), 0).alias("added"),
        F.get(F.array_except(previous_features, "variables"), 0).alias("dropped"),
        (F.lag("score").over(step_window) - F.col("score")).alias("gain"),
    )


def search_plateau_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run hill climbing with 10x the default plateau threshold, reporting the three-step gain used for early stopping."""
    stop_rule = StopRule(min_gain=0.005)
    trace_df = explorations.run_hill_climb(
        read_observations(spark, data_dir),
        book.RETURNING_GOVT_STUDY,
        book.FIRST_THIRD_FEATURES,
        rule=stop_rule,
    )
    lagged_score = F.lag("score", stop_rule.patience).over(Window.orderBy("step"))
    return trace_df.withColumn("recent_gain", lagged_score - F.col("score"))


def search_multi_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hill climbing results from four random starts, since a single run can stop at a poor local optimum."""
    return explorations.run_multi_start_hill_climb(
        read_observations(spark, data_dir), book.RETURNING_GOVT_STUDY, range(1, 5)
    )


def search_plateau_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where hill climbing stops under four plateau thresholds, and the improvement that each forgoes."""
    thresholds = [Decimal(value) for value in ("0.03", "0.005", "0.001", "0.0005")]
    return explorations.compare_plateau_thresholds(
        read_observations(spark, data_dir),
        book.RETURNING_GOVT_STUDY,
        book.FIRST_THIRD_FEATURES,
        thresholds,
    )


def search_rate_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run hill climbing to minimise the monthly close rate error, since hedging depends on that rate."""
    observations_df = read_observations(spark, data_dir)
    stop_rule = StopRule(tie=1e-6)
    return explorations.run_hill_climb(
        observations_df,
        book.RETURNING_GOVT_STUDY,
        book.FIRST_THIRD_FEATURES,
        metric="rate_error",
        rule=stop_rule,
    )


def search_custom_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run hill climbing with a custom evaluator: the mis-hedged share of the loan amount by month and hedge status."""
    study = book.RETURNING_GOVT_STUDY.with_pass_through("loanamount")
    evaluator = partial(hedge_gap, study=study, amount="loanamount", by=["hedgestatus"])
    return explorations.run_hill_climb(
        read_observations(spark, data_dir),
        study,
        book.FIRST_THIRD_FEATURES,
        metric=evaluator,
    )


def search_grouped_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run hill climbing with the status features and the suspense reason features each added or dropped as a group."""
    feature_groups = [book.STATUS_GROUP_FEATURES, book.SUSPENSE_REASON_FEATURES]
    return explorations.run_hill_climb(
        read_observations(spark, data_dir),
        book.RETURNING_GOVT_STUDY,
        book.FIRST_THIRD_FEATURES,
        groups=feature_groups,
    )


def search_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run forward selection from zero to ten features to show the score at each model size."""
    return explorations.run_forward_selection(
        read_observations(spark, data_dir), book.RETURNING_GOVT_STUDY, steps=10
    )


def search_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run backward elimination to reduce the full model to a smaller one with a comparable score."""
    return explorations.run_backward_elimination(
        read_observations(spark, data_dir), book.RETURNING_GOVT_STUDY, slack=0.0005
    )


def search_untouched_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run hill climbing with late 2019 as the validation period, and score a 2020 holdout to expose selection bias."""
    study = book.RETURNING_GOVT_STUDY.with_periods(
        test=book.VALIDATION_PERIOD, holdout=book.HOLDOUT_PERIOD
    )
    return explorations.run_hill_climb_with_holdout(
        read_observations(spark, data_dir), study, book.FIRST_THIRD_FEATURES
    )


def search_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's selection frequency over five hill climbing runs, each excluding one fold of the loans."""
    return explorations.compute_selection_frequency(
        read_observations(spark, data_dir),
        book.RETURNING_GOVT_STUDY,
        book.FIRST_THIRD_FEATURES,
    )


def discover_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find segments of the 15-year government loans, split by flags and statuses, that benefit from separate models."""
    study = book.GOVT_STUDY.with_periods(
        test=book.VALIDATION_PERIOD, holdout=book.HOLDOUT_PERIOD
    )
    return propose_segments(
        read_observations(spark, data_dir),
        study,
        book.BINARY_FEATURES,
        book.BASELINE_FEATURES,
    )
