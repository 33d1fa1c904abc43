"""Test the shared-pass solver on edge-case data against brute-force and MLlib references."""

import math

import numpy as np
import pandas as pd
import pytest

from lockstep import book
from lockstep.models import fitter as fitter_module
from lockstep.models import newton, tasks
from lockstep.models import packed as packed_module
from lockstep.models.fitter import (
    Fitter,
    FitRequest,
    TrainTestSplit,
    UnusableCohortError,
)
from lockstep.models.newton import NO_PENALTY, ConvergenceError, Penalty
from lockstep.models.packed import FilteredCell, PackedRows
from lockstep.models.scorer import CohortScorer
from lockstep.operators.cohorts import get_usable_cohort_rows
from lockstep.operators.comparisons import compare_neighbours, estimate_neighbours
from lockstep.operators.evaluation import compute_error_metrics
from lockstep.operators.fitting import fit_mllib_model, fit_model
from lockstep.operators.search import HillClimbSearch, step_searches
from lockstep.operators.subsets import SubsetSpace
from lockstep.sources.tables import read_observations
from tests.support import brute_force as bf


@pytest.fixture(scope="module")
def frame():
    rng = np.random.default_rng(1)
    a, b, c = rng.normal(size=(3, 3000))
    label = (rng.random(3000) < bf.sigmoid(0.3 + a - b / 2)) * 1.0
    return pd.DataFrame(
        {
            "a": a,
            "b": b,
            "c": c,
            "twin": a,
            "sum": a + 2 * b + 1,
            "constant": 0.1,
            "far": np.rint(a * 64) + 2.0**30,
            "tiny": b * 1e-40,
            "count": rng.integers(0, 300, size=3000),
            "rare": (np.arange(3000) < 30) * label,
            "copy_of_label": label,
            "outlier": np.where(np.arange(3000) == label.argmax(), 1e5, a),
            "part": np.where(np.arange(3000) < 2000, "train", "test"),
            "label": label,
        }
    )


@pytest.fixture(scope="module")
def packed(spark, frame):
    with PackedRows(
        spark.createDataFrame(frame), frame.columns[:-2], "label", by=["part"]
    ) as packed_rows:
        yield packed_rows


@pytest.fixture(scope="module")
def split(packed):
    return TrainTestSplit.of(
        *(
            packed.cells(lambda cell, part=part: cell.part == part)
            for part in ("train", "test")
        )
    )


def reference_score(pdf, columns):
    return bf.make_scorer(pdf[pdf.part == "train"], pdf[pdf.part == "test"])(
        tuple(columns)
    )


@pytest.mark.parametrize(
    ("columns", "same_as"),
    [
        ([], []),
        (["constant"], []),
        (["a", "twin"], ["a"]),
        (["a", "b", "sum", "constant"], ["a", "b"]),
        (["tiny", "count"], ["b", "count"]),
        (["outlier"], ["outlier"]),
    ],
)
def test_score_is_robust_to_collinearity_scale_and_outliers(
    packed, split, frame, columns, same_as
):
    (fit,) = Fitter(packed).fit([FitRequest(split, columns)])
    assert fit.converged
    assert fit.score == pytest.approx(reference_score(frame, same_as), abs=1e-9)


def test_score_is_invariant_to_large_column_offset(packed, split, frame):
    (fit,) = Fitter(packed).fit([FitRequest(split, ["far"])])
    assert fit.score == pytest.approx(
        reference_score(frame.assign(far=frame.far - 2.0**30), ["far"]), abs=1e-9
    )


def test_only_earliest_collinear_column_gets_nonzero_weight(packed, split):
    (fit,) = Fitter(packed).fit([FitRequest(split, ["twin", "constant", "a"])])
    assert (
        fit.model.weights["twin"]
        == fit.model.weights["constant"]
        == 0
        != fit.model.weights["a"]
    )


@pytest.mark.parametrize("columns", [["a", "rare"], ["copy_of_label", "b"]])
def test_separable_fit_stops_early_with_finite_weights(packed, split, columns, caplog):
    fitter = Fitter(packed)
    (fit,) = fitter.fit([FitRequest(split, columns)])
    assert not fit.converged and "separable" in caplog.text
    assert fitter.passes < 20
    assert all(
        map(math.isfinite, [fit.score, *(weight for _, weight in fit.model.terms())])
    )


def test_separable_neighbour_does_not_affect_next_fit(packed, split, frame):
    fitter = Fitter(packed)
    fitter.fit(
        [
            FitRequest(split, ["a", "b", "copy_of_label"]),
            FitRequest(split, ["a", "b", "rare"]),
        ]
    )
    (fit,) = fitter.fit([FitRequest(split, ["a", "b"])])
    assert fit.score == pytest.approx(reference_score(frame, ["a", "b"]), abs=1e-9)


def test_fits_share_passes_and_are_cached(packed, split):
    requests = [
        FitRequest(split, list(names))
        for names in ("a", "b", "c", "ab", "ac", "bc", "abc")
    ]
    fitter = Fitter(packed)
    initial_fits = fitter.fit(requests)
    passes = fitter.passes
    assert passes <= 5
    assert fitter.fit(requests) == initial_fits
    assert fitter.passes == passes


def test_warm_start_reduces_passes_without_changing_score(packed, split, frame):
    (full_data_fit,) = Fitter(packed).fit(
        [FitRequest(TrainTestSplit(packed.cells()), ["a", "b"])]
    )
    cold_fitter = Fitter(packed)
    warm_fitter = Fitter(packed)
    cold_fitter.fit([FitRequest(split, ["a", "b"])])
    (fit,) = warm_fitter.fit([FitRequest(split, ["a", "b"], like=full_data_fit.model)])
    assert warm_fitter.passes < cold_fitter.passes
    assert fit.score == pytest.approx(reference_score(frame, ["a", "b"]), abs=1e-9)


def test_separable_fit_is_identical_with_and_without_warm_start(packed, split):
    (base_fit,) = Fitter(packed).fit([FitRequest(split, ["a"])])
    cold_fits, warm_fits = (
        Fitter(packed).fit([FitRequest(split, ["a", "rare"], like=initial_model)])
        for initial_model in (None, base_fit.model)
    )
    assert warm_fits == cold_fits


def test_small_step_converges_without_recomputing_hessian():
    solver = newton.NewtonSolver(np.ones(1), 0.5, -np.ones(1), guess=np.full(1, 1e-4))
    solver.report(5e-9, solver.trial, np.eye(1))
    assert not solver.done and not solver.needs_hessian
    solver.report(0.0, solver.trial, None)
    assert solver.converged and solver.weights == pytest.approx([0], abs=1e-15)


def test_filtered_parts_of_a_cell_expand_each_block_once(
    packed, split, frame, monkeypatch
):
    (cell,), original_expand, calls = split.train, tasks._expand, []
    filtered_cells = packed.narrow(
        [FilteredCell(cell, (("rare", is_set),)) for is_set in (False, True)]
    )
    parts = packed.parts(filtered_cells)
    blocks = packed._blocks.where(packed._blocks.key == parts[0].cell).toArrow()
    monkeypatch.setattr(
        tasks, "_expand", lambda *args: calls.append(args) or original_expand(*args)
    )
    list(tasks.part_moments(len(packed.features) + 2, parts, blocks.to_batches()))
    assert len(calls) == len(blocks)
    assert [packed.count([filtered_cell]) for filtered_cell in filtered_cells] == [
        2000 - frame.rare.sum(),
        frame.rare.sum(),
    ]


def test_tree_aggregation_and_pass_size_limit_do_not_change_weights(
    spark, frame, monkeypatch
):
    monkeypatch.setattr(packed_module, "FAN_IN", 2)
    monkeypatch.setattr(packed_module, "MOST_FETCHED", 2)
    monkeypatch.setattr(packed_module, "MOST_TASK_VALUES", 2500)
    monkeypatch.setattr(fitter_module, "MOST_HESSIAN_ENTRIES", 1)
    with PackedRows(
        spark.createDataFrame(frame).repartition(20), ["a", "b", "c"], "label"
    ) as packed_rows:
        fits = Fitter(packed_rows).fit(
            [
                FitRequest(TrainTestSplit(packed_rows.cells()), names)
                for names in (["a"], ["b", "c"])
            ]
        )
    for fit in fits:
        assert [weight for _, weight in fit.model.terms()] == pytest.approx(
            bf.fit(frame, fit.model.weights), abs=1e-9
        )


@pytest.mark.parametrize(("dealt_by", "is_resized"), [("a", False), ("part", True)])
def test_repartitions_only_when_partitions_are_skewed(
    spark, frame, monkeypatch, capsys, dealt_by, is_resized
):
    monkeypatch.setattr(packed_module, "MOST_TASK_VALUES", 1500)
    with PackedRows(
        spark.createDataFrame(frame).repartition(6, dealt_by), ["a"], "label"
    ) as packed_rows:
        packed_rows._blocks.explain()
    assert ("RoundRobinPartitioning" in capsys.readouterr().out) == is_resized


def test_lost_cached_blocks_are_recomputed(spark, frame):
    with PackedRows(
        spark.createDataFrame(frame).repartition(20), ["a", "b"], "label"
    ) as packed_rows:

        def drop_cached_blocks():
            master = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().master()
            for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
                master.removeRdd(rdd_id, True)

        (fit,) = Fitter(packed_rows).fit(
            [FitRequest(TrainTestSplit(packed_rows.cells()), ["a", "b"])],
            before_pass=drop_cached_blocks,
        )
    assert [weight for _, weight in fit.model.terms()] == pytest.approx(
        bf.fit(frame, ["a", "b"]), abs=1e-9
    )


def test_rejects_invalid_requests(packed, split):
    with pytest.raises(UnusableCohortError):
        Fitter(packed).fit([FitRequest(TrainTestSplit(()), ["a"])])
    with pytest.raises(ValueError, match="unheard"):
        Fitter(packed).fit([FitRequest(split, ["unheard"])])
    with pytest.raises(ValueError, match="unknown metric"):
        Fitter(packed, "accuracy")


@pytest.mark.parametrize("penalty", [NO_PENALTY, Penalty(0.05), Penalty(0.02, 0.5)])
def test_weights_match_mllib(spark, small_dir, penalty):
    args = (
        read_observations(spark, small_dir),
        book.FULL_PORTFOLIO_STUDY,
        book.BASELINE_FEATURES,
        penalty,
    )
    model = fit_model(*args)
    mllib_model = fit_mllib_model(*args).stages[-1]
    assert [weight for _, weight in model.terms()] == pytest.approx(
        [*mllib_model.coefficients, mllib_model.intercept], abs=1e-4
    )


@pytest.mark.parametrize("metric", ["log_loss", "brier", "rate_error"])
def test_built_in_metrics_match_equivalent_spark_evaluator(spark, odd_dir, metric):
    study = book.FULL_PORTFOLIO_STUDY

    def evaluator(predictions_df):
        return compute_error_metrics(
            predictions_df, study, ["model_no"]
        ).withColumnRenamed(metric, "score")

    def compute_scores(metric_or_evaluator):
        cohorts_df = get_usable_cohort_rows(read_observations(spark, odd_dir), study)
        with CohortScorer(
            cohorts_df, study, metric_or_evaluator, by=["hedgestatus"]
        ) as scorer:
            splits = scorer.splits_by("hedgestatus")
            return scorer.score(
                [
                    (splits[hedge_status], names)
                    for names in (book.BASELINE_FEATURES, ())
                    for hedge_status in (None, "open")
                ]
            )

    assert compute_scores(metric) == pytest.approx(compute_scores(evaluator), abs=1e-9)


def test_evaluator_must_return_one_score_per_model(spark, odd_dir):
    cohorts_df = get_usable_cohort_rows(
        read_observations(spark, odd_dir), book.GOVT_STUDY
    )
    with CohortScorer(
        cohorts_df,
        book.GOVT_STUDY,
        lambda df: df.withColumnRenamed("probability", "score"),
    ) as scorer:
        with pytest.raises(ValueError, match="at most one row"):
            scorer.score([(scorer.split(), book.BASELINE_FEATURES)])


def test_look_ahead_reduces_passes_without_changing_search_path(spark, medium_dir):
    def run_hill_climb(look_ahead):
        study = book.RETURNING_GOVT_STUDY
        search = HillClimbSearch(
            SubsetSpace(study.candidates), book.FIRST_THIRD_FEATURES
        )
        with CohortScorer(
            get_usable_cohort_rows(read_observations(spark, medium_dir), study), study
        ) as scorer:
            list(step_searches(scorer, [(scorer.split(), search)], look_ahead))
        return [step.variables for step in search.path], scorer.fitter.passes

    (path, passes), (baseline_path, baseline_passes) = run_hill_climb(
        True
    ), run_hill_climb(False)
    assert path == baseline_path
    assert passes < 0.6 * baseline_passes


@pytest.mark.parametrize(
    ("limit", "penalty"),
    [("MOST_PASSES", NO_PENALTY), ("MOST_SWEEPS", Penalty(0.001, 1.0))],
)
def test_fit_raises_at_iteration_limit(packed, split, monkeypatch, limit, penalty):
    monkeypatch.setattr(newton, limit, 1)
    with pytest.raises(ConvergenceError):
        Fitter(packed).fit([FitRequest(split, ["a", "b"], penalty)])


def test_estimates_need_no_more_passes_and_fewer_evaluations_than_exact_scores(
    spark, medium_dir, monkeypatch
):
    models_per_pass = []
    original_measure = PackedRows.measure

    def measure_spy(self, probes):
        models_per_pass[-1].append(len(probes[0].weights))
        return original_measure(self, probes)

    monkeypatch.setattr(PackedRows, "measure", measure_spy)
    for compare in (compare_neighbours, estimate_neighbours):
        models_per_pass.append([])
        compare(
            read_observations(spark, medium_dir),
            book.FULL_PORTFOLIO_STUDY,
            book.BASELINE_FEATURES,
        )
    exact_counts, estimated_counts = models_per_pass
    assert len(estimated_counts) <= len(exact_counts) and sum(
        estimated_counts
    ) < 0.75 * sum(exact_counts)
