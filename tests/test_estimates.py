"""Check that approximate, sampling and model selection queries stay within known bounds of the exact result."""

from collections import Counter
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lockstep import Period, Study, book
from lockstep.operators import validation as validation_operators
from lockstep.operators.cohorts import get_usable_cohort_rows
from lockstep.operators.discovery import propose_segments
from lockstep.operators.nonlinear import predict_with_residual_forest
from lockstep.queries import cohorts, models, profiles, searches, validation
from lockstep.queries.storage import STAGED_COHORTS_SQL
from lockstep.sources.tables import read_observations
from tests.support import brute_force as bf
from tests.support import expected, odd_book
from tests.support.results import assert_rows_equal, run_sql


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_preview_returns_source_rows_and_total_cohort_counts(spark, data_dir):
    preview_df = cohorts.preview_cohorts(spark, data_dir)
    columns = "cohort, loannumber, observation_dt, creditscore, dti, label"
    rows = run_sql(f"SELECT {columns} FROM ({STAGED_COHORTS_SQL})", data_dir).fetchall()
    sizes = Counter(row[0] for row in rows)
    assert_rows_equal(
        preview_df.select("cohort", "row_no", "cohort_rows"),
        [(c, n, sizes[c]) for c in sizes for n in range(1, 6)],
    )
    assert Counter(
        repr(tuple(row)) for row in preview_df.select(columns.split(", ")).collect()
    ) <= Counter(map(repr, rows))


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    rows = bf.table(data_dir, "loan_observations")
    rows_by_cohort = dict(
        zip(
            ("train", "test"),
            bf.cohorts(rows.assign(day=pd.to_datetime(rows.observation_dt))),
        )
    )
    estimates = profiles.approx_candidate_quantiles(spark, data_dir).collect()
    assert len(estimates) == 2 * 45 * 7
    for cohort, feature, percentile, n_values, estimate in estimates:
        values = rows_by_cohort[cohort][feature].to_numpy()
        values = values[np.isfinite(values)]
        min_rank = (values < estimate).sum() + 1
        max_rank = (values <= estimate).sum()
        tolerance = 0.001 * len(values) + 1
        assert n_values == len(values)
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance <= percentile * n_values / 100 <= max_rank + tolerance
        )


def test_approx_neighbour_scores_are_close_to_exact_scores(spark, data_dir):
    score = bf.make_scorer(*bf.cohorts(bf.load_usable_rows(data_dir)))
    estimates = models.approx_neighbour_scores(spark, data_dir).collect()
    for row, feature, subset in zip(
        estimates, bf.ALL_FEATURES, bf.neighbour_subsets(bf.BASE_FEATURES), strict=True
    ):
        assert (row.feature, row.action) == (
            feature,
            "drop" if feature in bf.BASE_FEATURES else "add",
        )
        assert row.current_score == pytest.approx(
            score(tuple(bf.BASE_FEATURES)), abs=1e-9
        )
        assert row.estimated_score == pytest.approx(score(subset), abs=1e-4)


def test_lasso_path_matches_proximal_gradient_solution(spark, data_dir):
    train, test = bf.cohorts(bf.load_usable_rows(data_dir, bf.RETURNING_SEGMENT))
    features = [name for name in bf.ALL_FEATURES if train[name].nunique() > 1]
    x, x_test = (
        bf.build_design_matrix(
            (rows[features] - train[features].mean()) / train[features].std(), features
        )
        for rows in (train, test)
    )
    step_size = 4 * len(x) / np.linalg.norm(x, 2) ** 2
    path = models.lasso_path(spark, data_dir).collect()
    assert [row.penalty for row in path] == [
        Decimal(text) for text in ("0.03", "0.01", "0.003", "0.001")
    ]
    for row in path:
        l1_penalties, weights = np.append(
            np.full(len(features), float(row.penalty)), 0
        ), np.zeros(len(features) + 1)
        for _ in range(3000):
            weights -= (
                step_size
                * x.T
                @ (bf.sigmoid(x @ weights) - train.label.to_numpy())
                / len(x)
            )
            weights -= np.clip(
                weights, -step_size * l1_penalties, step_size * l1_penalties
            )
        expected_objective = bf.log_loss(
            bf.sigmoid(x @ weights), train
        ) + l1_penalties @ abs(weights)
        assert row.objective == pytest.approx(expected_objective, abs=1e-9)
        assert row.score == pytest.approx(
            bf.log_loss(bf.sigmoid(x_test @ weights), test), abs=1e-7
        )
        interchangeable = {"cashout", "nocashamt", *book.STATUS_GROUP_FEATURES}
        assert (
            set(row.variables)
            ^ {name for name, weight in zip(features, weights) if weight}
            <= interchangeable
        )


def test_resampled_errors_are_close_to_the_clustered_formula(spark, data_dir):
    train, test = bf.cohorts(bf.load_usable_rows(data_dir, bf.RETURNING_SEGMENT))
    base_losses = bf.compute_log_losses(bf.predict(train, test, bf.BASE_FEATURES), test)
    gains = validation.bootstrap_score_gain(spark, data_dir).collect()
    assert [row.feature for row in gains] == ["ltv", "tenure", "isrelo"]
    for row in gains:
        new_losses = bf.compute_log_losses(
            bf.predict(train, test, [*bf.BASE_FEATURES, row.feature]), test
        )
        loan_residuals = (
            pd.Series(base_losses - new_losses - (base_losses - new_losses).mean())
            .groupby(test.loannumber.to_numpy())
            .sum()
        )
        assert (row.base_loss, row.new_loss) == pytest.approx(
            (base_losses.mean(), new_losses.mean()), abs=1e-9
        )
        assert row.gain_std_error == pytest.approx(
            np.linalg.norm(loan_residuals) / len(test), rel=0.25
        )


def test_resampled_errors_are_accurate_with_skewed_loan_key(spark, tmp_path):
    observations = odd_book.tables()["loan_observations"]
    loan_numbers = np.where(
        np.arange(len(observations)) % 2, odd_book.HOT_LOAN, observations["loannumber"]
    )
    data_dir = odd_book.write(
        {"loan_observations": observations.set_column(0, "loannumber", [loan_numbers])},
        tmp_path,
    )
    test_resampled_errors_are_close_to_the_clustered_formula(spark, data_dir)


def test_permutation_importance_matches_random_permutations_and_is_deterministic(
    spark, data_dir
):
    train, test = bf.cohorts(bf.load_usable_rows(data_dir))
    weights = bf.fit(train, bf.BASE_FEATURES)
    x = bf.build_design_matrix(test, bf.BASE_FEATURES)
    rng = np.random.default_rng(0)
    importance = validation.permutation_importance(spark, data_dir).collect()
    assert [row.feature for row in importance] == bf.BASE_FEATURES
    for row, weight, column in zip(importance, weights, x.T):
        logit_deltas = (weight * (rng.permutation(column) - column) for _ in range(200))
        permuted_losses = [
            bf.log_loss(bf.sigmoid(x @ weights + delta), test) for delta in logit_deltas
        ]
        assert row.base_loss == pytest.approx(
            bf.log_loss(bf.sigmoid(x @ weights), test), abs=1e-9
        )
        assert row.shuffled_loss == pytest.approx(
            np.mean(permuted_losses), abs=5 * np.std(permuted_losses)
        )
    assert_rows_equal(validation.permutation_importance(spark, data_dir), importance)


def test_forest_is_no_worse_than_full_logistic_model(spark, data_dir):
    rows = bf.load_usable_rows(data_dir)
    train = bf.filter_period(rows, bf.TRAIN_PERIOD)
    test = bf.filter_period(rows, bf.AFTER_TRAIN_PERIOD)
    result_df = validation.nonlinear_challenger(spark, data_dir)
    assert_rows_equal(
        result_df.drop("probability"),
        zip(test.loannumber, test.observation_dt, test.label),
    )
    predictions = result_df.toArrow().to_pandas()
    assert predictions.probability.between(0, 1, inclusive="neither").all()
    assert bf.log_loss(predictions.probability, predictions) < 1.01 * bf.log_loss(
        bf.predict(train, test, bf.ALL_FEATURES), test
    )


def test_forest_learns_interaction_regardless_of_test_labels_and_row_order(
    spark, odd_dir
):
    study = book.FULL_PORTFOLIO_STUDY.with_periods(test=book.OUT_OF_TIME_PERIOD)
    xor_label = ((F.col("dti") > 36) != (F.col("isqlms") == 1)).cast("double")
    df = read_observations(spark, odd_dir).withColumn("label", xor_label)
    flipped_df = df.withColumn(
        "label", F.expr("IF(observation_dt >= '2019-09-01', 1 - label, label)")
    )
    flipped_df = flipped_df.repartition(5)
    predictions, flipped_predictions = (
        predict_with_residual_forest(source_df, study).toArrow().to_pandas()
        for source_df in (df, flipped_df)
    )
    assert bf.log_loss(predictions.probability, predictions) < 0.6
    assert sorted(predictions.probability) == pytest.approx(
        sorted(flipped_predictions.probability), abs=1e-12
    )


def test_discovery_finds_known_segments_and_predicates_partition_rows(spark, odd_dir):
    tree = searches.discover_segments(spark, odd_dir).collect()
    assert tree[0].verdict == "split"
    assert [
        node.predicate.partition(" and ")[2] for node in tree if node.depth == 1
    ] == [
        "hassuspense is distinct from 1",
        "hassuspense = 1",
    ]
    train_df = get_usable_cohort_rows(
        read_observations(spark, odd_dir), book.FULL_PORTFOLIO_STUDY.only("train")
    )
    proposed = [node for node in tree if node.verdict == "proposed"]
    assert [train_df.where(node.predicate).count() for node in proposed] == [
        node.n_train for node in proposed
    ]
    assert sum(node.n_train for node in proposed) == tree[0].n_train
    assert (
        sum(node.holdout_loss * node.n_holdout for node in proposed)
        < tree[0].holdout_loss * tree[0].n_holdout
    )


def test_discovery_keeps_splitting_while_loss_improves(spark):
    rng = np.random.default_rng(0)
    flags = ["a", "b", "c"]
    rows = pd.DataFrame(rng.integers(0, 2, (30_000, 3)) * 1.0, columns=flags).assign(
        x=rng.normal(size=30_000)
    )
    slope = (
        1 - 2 * rows.a - 4 * rows.a * rows.b * (1 - 2 * rows.c) + 2 * rows.a * rows.b
    )
    cohort_dates = {
        name: f"2020-01-0{day}"
        for day, name in enumerate(("train", "test", "holdout"), start=1)
    }
    rows["label"] = (rng.random(len(rows)) < bf.sigmoid(slope * rows.x)) * 1.0
    rows["observation_dt"] = rng.choice(list(cohort_dates.values()), len(rows))
    study = Study(
        (*flags, "x"),
        {name: Period.of(date, date) for name, date in cohort_dates.items()},
    )
    tree = propose_segments(spark.createDataFrame(rows), study, flags, ["x"]).collect()
    assert max(node.depth for node in tree if node.verdict == "proposed") == 3


def test_champion_challenger_is_unchanged_when_groups_are_fitted_in_batches(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(validation_operators, "GROUPS_AT_ONCE", 3)
    assert_rows_equal(
        validation.champion_challenger(spark, odd_dir),
        expected.champion_challenger(odd_dir),
    )


@pytest.mark.parametrize("tables", ["one_label_dir", "empty_dir"])
@pytest.mark.parametrize(
    "query",
    [
        models.approx_neighbour_scores,
        models.lasso_path,
        validation.bootstrap_score_gain,
        validation.permutation_importance,
        validation.nonlinear_challenger,
        searches.discover_segments,
    ],
)
def test_returns_no_rows_for_single_class_or_empty_input(spark, request, query, tables):
    assert query(spark, request.getfixturevalue(tables)).collect() == []
