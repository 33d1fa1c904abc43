"""Check that every deterministic model query matches its brute-force reference implementation."""

import pytest

from lockstep.queries import models, profiles, searches, validation
from tests.support import expected
from tests.support.results import assert_rows_equal

SINGLE_FIT_QUERIES = [
    models.fit_logistic,
    models.predict_holdout,
    models.score_subset,
    models.evaluate_train,
    models.score_subset_loan_weighted,
    models.score_subsets,
    models.score_neighbours,
    models.best_candidate,
    models.score_unseen_neighbours,
    models.best_subset_exhaustive,
    models.new_feature_lift,
    validation.cross_validate_by_loan,
    validation.rolling_back_test,
    validation.fit_segment_models,
    validation.champion_challenger,
    validation.weight_significance,
    profiles.candidate_correlations,
    profiles.candidate_collinearity,
]


def assert_matches_reference(spark, query, data_dir):
    assert_rows_equal(
        query(spark, data_dir),
        getattr(expected, query.__name__)(data_dir),
        tolerance=2e-9,
    )


@pytest.mark.parametrize("query", [*SINGLE_FIT_QUERIES, searches.stepwise_search])
def test_query_matches_brute_force_on_medium_dataset(spark, medium_dir, query):
    assert_matches_reference(spark, query, medium_dir)
