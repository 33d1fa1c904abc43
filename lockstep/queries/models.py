"""Queries that fit, apply and compare models for given feature lists."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from lockstep import book
from lockstep.operators import comparisons, fitting
from lockstep.operators.evaluation import compute_error_metrics
from lockstep.operators.features import join_features
from lockstep.operators.subsets import Subset, get_subsets_by_list_id
from lockstep.queries.deliveries import RATES_FEED
from lockstep.sources.small import create_small_df
from lockstep.sources.tables import read_observations, read_table
from lockstep.study import TEST, TRAIN

_SHORTLIST = (
    "banker_performance",
    "creditscore",
    "dti",
    "highltv",
    "interestrate",
    "ltv",
    "nocashamt",
    "ispurchaseloan",
)


def load_proposed_lists(spark: SparkSession, data_dir: str) -> dict[int, Subset]:
    """Load the feature lists entered by analysts, keyed by ``list_id``."""
    return get_subsets_by_list_id(
        read_table(spark, data_dir, "variable_lists"), book.CANDIDATE_FEATURES
    )


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a loan closing model for returning government-loan clients and return its coefficients.

    A feature that is constant within the segment gets a coefficient of 0.
    """
    features = (*book.BASELINE_FEATURES, "retentionclient")
    model = fitting.fit_model(
        read_observations(spark, data_dir), book.RETURNING_GOVT_STUDY, features
    )
    return create_small_df(
        spark, model.terms() if model else [], "term string, weight double"
    )


def predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the baseline model on the train period and predict each usable test observation's closing probability."""
    predictions_df = fitting.fit_and_predict(
        read_observations(spark, data_dir),
        book.FULL_PORTFOLIO_STUDY,
        book.BASELINE_FEATURES,
        [TEST],
    )
    return predictions_df.select("loannumber", "observation_dt", "label", "probability")


def score_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the baseline model once and compute its error metrics for the train, backtest and test periods."""
    study = book.RETURNING_GOVT_STUDY.with_periods(back_test=book.BACK_TEST_PERIOD)
    return fitting.compute_cohort_errors(
        read_observations(spark, data_dir), study, book.BASELINE_FEATURES
    )


def evaluate_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training error metrics of the full-portfolio baseline model per product group."""
    predictions_df = fitting.fit_and_predict(
        read_observations(spark, data_dir),
        book.FULL_PORTFOLIO_STUDY,
        book.BASELINE_FEATURES,
        [TRAIN],
    )
    return compute_error_metrics(
        predictions_df, book.FULL_PORTFOLIO_STUDY, ["hedgegroup"]
    )


def score_subset_loan_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and evaluate the baseline model with equal weight per loan, regardless of its observation count."""
    return fitting.compute_loan_weighted_scores(
        read_observations(spark, data_dir),
        book.FULL_PORTFOLIO_STUDY,
        book.BASELINE_FEATURES,
    )


def score_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test log loss of each feature list proposed by analysts."""
    feature_lists = load_proposed_lists(spark, data_dir)
    return comparisons.compare_feature_lists(
        read_observations(spark, data_dir), book.RETURNING_GOVT_STUDY, feature_lists
    )


def score_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the baseline model and each neighbour (one feature added or dropped), and flag the best."""
    return comparisons.compare_neighbours(
        read_observations(spark, data_dir),
        book.RETURNING_GOVT_STUDY,
        book.BASELINE_FEATURES,
    )


def best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single feature change, if any, that most improves the baseline model for adjustable-rate loans."""
    neighbours_df = comparisons.compare_neighbours(
        read_observations(spark, data_dir), book.ARM_STUDY, book.BASELINE_FEATURES
    )
    return neighbours_df.filter("is_best").select("feature", "action", "score")


def score_unseen_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the neighbours of a two-feature credit model, skipping those already explored for the proposed lists."""
    observations_df = read_observations(spark, data_dir)
    explored_subsets = load_proposed_lists(spark, data_dir).values()
    return comparisons.compare_unexplored_neighbours(
        observations_df,
        book.RETURNING_GOVT_STUDY,
        ["creditscore", "dti"],
        explored_subsets,
    )


def approx_neighbour_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the effect of adding or dropping each feature on the full-portfolio baseline model."""
    return comparisons.estimate_neighbours(
        read_observations(spark, data_dir),
        book.FULL_PORTFOLIO_STUDY,
        book.BASELINE_FEATURES,
    )


def best_subset_exhaustive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all 256 subsets of the eight shortlisted features and flag the best of each size."""
    return comparisons.compare_all_subsets(
        read_observations(spark, data_dir), book.RETURNING_GOVT_STUDY, _SHORTLIST
    )


def new_feature_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lift of the two rate features over the baseline, separately and together, on the same rows."""
    study = book.RETURNING_GOVT_STUDY.with_new_candidates(RATES_FEED.features)
    rates_df = RATES_FEED.typed(read_table(spark, data_dir, "new_features"))
    joined_df = join_features(
        read_observations(spark, data_dir), rates_df, study, RATES_FEED.features
    )
    added_features = {
        "base": (),
        "ratio": ("rate_ratio",),
        "spread": ("rate_spread",),
        "both": RATES_FEED.features,
    }
    variants = {
        name: book.BASELINE_FEATURES + features
        for name, features in added_features.items()
    }
    return comparisons.compare_variants(joined_df, study, variants)


def lasso_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features selected at four L1 regularisation strengths, as an alternative to hill climbing."""
    l1_penalties = [Decimal(value) for value in ("0.03", "0.01", "0.003", "0.001")]
    return comparisons.compute_lasso_path(
        read_observations(spark, data_dir), book.RETURNING_GOVT_STUDY, l1_penalties
    )
