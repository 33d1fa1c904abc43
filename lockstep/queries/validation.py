"""Model validation queries: cross-validation, backtesting, significance tests and model comparisons."""

from pyspark.sql import DataFrame, SparkSession

from lockstep import book
from lockstep.operators import inference, validation
from lockstep.operators.nonlinear import predict_with_residual_forest
from lockstep.queries.audits import configured_segments
from lockstep.queries.models import load_proposed_lists
from lockstep.sources.tables import read_observations

_OUT_OF_TIME_STUDY = book.FULL_PORTFOLIO_STUDY.with_periods(
    test=book.OUT_OF_TIME_PERIOD
)


def cross_validate_by_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation on the proposed feature lists, keeping each loan within a single fold."""
    feature_lists = load_proposed_lists(spark, data_dir)
    return validation.cross_validate(
        read_observations(spark, data_dir), book.RETURNING_GOVT_STUDY, feature_lists
    )


def rolling_back_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each month with a baseline model trained on the preceding year, to check stability over time."""
    return validation.back_test(
        read_observations(spark, data_dir),
        book.FULL_PORTFOLIO_STUDY,
        book.BASELINE_FEATURES,
    )


def fit_segment_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-segment baseline models with the pooled model, to find segments that benefit from their own."""
    segments = configured_segments(spark, data_dir)
    return validation.compare_segment_and_pooled_models(
        read_observations(spark, data_dir),
        book.FULL_PORTFOLIO_STUDY,
        segments,
        book.BASELINE_FEATURES,
    )


def champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a challenger model per product group with the production score on out-of-time data."""
    features = (*book.BASELINE_FEATURES, "hassuspense", "status_age_businessdays")
    observations_df = read_observations(spark, data_dir)
    return validation.compare_champion_challenger(
        observations_df, _OUT_OF_TIME_STUDY, features, "hedgegroup", "loanlevel_score"
    )


def weight_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline model's coefficients with unadjusted and loan-clustered standard errors."""
    return inference.compute_standard_errors(
        read_observations(spark, data_dir),
        book.FULL_PORTFOLIO_STUDY,
        book.BASELINE_FEATURES,
    )


def bootstrap_score_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the bootstrap to test whether each of three candidate features significantly improves the baseline model."""
    observations_df = read_observations(spark, data_dir)
    candidate_features = ["ltv", "tenure", "isrelo"]
    return inference.bootstrap_feature_gains(
        observations_df,
        book.RETURNING_GOVT_STUDY,
        book.BASELINE_FEATURES,
        candidate_features,
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the permutation importance of each feature in the baseline model."""
    return inference.compute_permutation_losses(
        read_observations(spark, data_dir),
        book.FULL_PORTFOLIO_STUDY,
        book.BASELINE_FEATURES,
    )


def nonlinear_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict out-of-time closing probabilities with a non-linear model, as a benchmark for the logistic models."""
    predictions_df = predict_with_residual_forest(
        read_observations(spark, data_dir), _OUT_OF_TIME_STUDY
    )
    return predictions_df.select("loannumber", "observation_dt", "label", "probability")
