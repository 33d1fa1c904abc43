"""Test search logic with stubbed scores instead of fitted models. Subsets are strings of one-letter feature names."""

import logging
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lockstep.operators.search import (
    BackwardSearch,
    HillClimbSearch,
    ForwardSearch,
    StopRule,
    run_searches,
)
from lockstep.operators.subsets import SubsetSpace


class StubScorer:
    """Return preset scores (2.0 for unlisted subsets) and negated estimates that deliberately reverse the ranking."""

    def __init__(self, scores):
        self.scores = scores
        self.asked = []

    def score(self, requests, before_pass):
        before_pass()
        self.asked += ["".join(subset) for _, subset in requests]
        return [self.scores.get("".join(subset), 2.0) for _, subset in requests]

    def estimate(self, requests):
        return [-self.scores.get("".join(subset), 2.0) for _, subset in requests]


def run_stubbed_search(search, scores):
    scorer = StubScorer(scores)
    run_searches(scorer, [(None, search)])
    return ["".join(step.variables) for step in search.path], scorer.asked


PLATEAU_SCORES = {"a": 1.0, "ab": 0.9999, "abc": 0.9998, "abcd": 0.9997, "abcde": 0.1}


@pytest.mark.parametrize(
    ("candidates", "scores", "path", "n_scored", "reason"),
    [
        pytest.param("abc", {"a": 1.0}, ["a"], 4, "optimum", id="start is best"),
        pytest.param(
            "abc",
            {"a": 1.0, "ab": 1.0 - 1e-12},
            ["a"],
            4,
            "optimum",
            id="staying wins a tie",
        ),
        pytest.param(
            "abc",
            {"a": 1, "ab": 0.5, "ac": 0.5 - 1e-12},
            ["a", "ab"],
            6,
            "optimum",
            id="first wins a tie",
        ),
        pytest.param(
            "abc",
            {"a": 1.0, "ab": 0.8, "b": 0.5},
            ["a", "ab", "b"],
            7,
            "optimum",
            id="add then drop",
        ),
        pytest.param(
            "abcde",
            PLATEAU_SCORES,
            ["a", "ab", "abc", "abcd"],
            16,
            "plateau",
            id="plateau gives up a gain",
        ),
        pytest.param(
            "abcde",
            PLATEAU_SCORES | {"abcd": 0.999},
            [*PLATEAU_SCORES],
            19,
            "optimum",
            id="plateau not reached",
        ),
        pytest.param(
            "ab", {"a": 1.0, "": 0.5}, ["a", ""], 4, "optimum", id="empty subset"
        ),
        pytest.param(
            "abc",
            {"a": 1.0, "ab": math.nan, "ac": 0.5},
            ["a", "ac"],
            6,
            "optimum",
            id="NaN never wins",
        ),
        pytest.param("a", {"a": 1.0}, ["a"], 2, "optimum", id="one candidate"),
    ],
)
def test_hill_climb_path_and_stop_reason(candidates, scores, path, n_scored, reason):
    search = HillClimbSearch(SubsetSpace(candidates), "a")
    actual_path, scored_subsets = run_stubbed_search(search, scores)
    assert (actual_path, len(scored_subsets), search.stop_reason) == (
        path,
        n_scored,
        reason,
    )


def test_zero_tie_tolerance_accepts_any_improvement():
    path, _ = run_stubbed_search(
        HillClimbSearch(SubsetSpace("ab"), "a", StopRule(tie=0)),
        {"a": 1.0, "ab": 1.0 - 1e-12},
    )
    assert path == ["a", "ab"]


def test_forced_feature_is_added_to_initial_subset_and_never_dropped():
    path, scored_subsets = run_stubbed_search(
        HillClimbSearch(SubsetSpace("abc", forced="a"), "b"),
        {"ab": 1.0, "a": 0.5, "b": 0.1},
    )
    assert (path, len(scored_subsets)) == (["ab", "a"], 4)


def test_grouped_features_are_added_and_dropped_together():
    path, scored_subsets = run_stubbed_search(
        HillClimbSearch(SubsetSpace("abcd", groups=["db"]), "a"),
        {"a": 1.0, "ab": 0.1, "abd": 0.5},
    )
    assert path == ["a", "abd"]
    assert all(("b" in subset) == ("d" in subset) for subset in scored_subsets)


def test_non_finite_initial_score_raises():
    with pytest.raises(ValueError, match="starting subset"):
        run_stubbed_search(HillClimbSearch(SubsetSpace("ab"), "a"), {"a": math.nan})


def test_forward_search_adds_without_improvement_and_stops_when_candidates_are_exhausted():
    scores = {"": 1.0, "b": 1.5}
    assert run_stubbed_search(ForwardSearch(SubsetSpace("abc"), steps=2), scores)[
        0
    ] == ["", "b", "ab"]
    assert run_stubbed_search(ForwardSearch(SubsetSpace("abc"), steps=9), scores)[
        0
    ] == ["", "b", "ab", "abc"]


def test_backward_search_tolerance_is_relative_to_best_score():
    scores = {"abcd": 1.0, "bcd": 0.9, "cd": 0.96, "d": 1.02}
    assert run_stubbed_search(BackwardSearch(SubsetSpace("abcd"), slack=0.1), scores)[
        0
    ] == ["abcd", "bcd", "cd"]


def test_random_subset_is_seeded_and_samples_a_third_of_unforced_candidates():
    space = SubsetSpace("abcdefghijk", forced="k")
    assert space.random_subset(1) == space.random_subset(1) != space.random_subset(2)
    assert len(space.random_subset(1)) == 1 + 4


def test_unknown_initial_features_are_ignored_with_warning(caplog):
    with caplog.at_level(logging.WARNING):
        assert SubsetSpace("abc").subset(["c", "x", None, "a", "a"]) == ("a", "c")
    assert "'x'" in caplog.text


@pytest.mark.parametrize(
    "settings_", [{"forced": "x"}, {"groups": ["ax"]}, {"groups": ["ab", "bc"]}]
)
def test_rejects_invalid_forced_and_grouped_features(settings_):
    with pytest.raises(ValueError):
        SubsetSpace("abc", **settings_)


ALL_SUBSETS = [
    "".join(name for bit, name in enumerate("abcde") if mask >> bit & 1)
    for mask in range(32)
]
variable_sets = st.sets(st.sampled_from("abcde"))


@settings(database=None, deadline=None)
@given(
    st.fixed_dictionaries(dict.fromkeys(ALL_SUBSETS, st.floats(0, 1))),
    variable_sets,
    variable_sets,
)
def test_hill_climb_improves_one_feature_at_a_time_and_never_rescores(
    scores, start, forced
):
    path, scored_subsets = run_stubbed_search(
        HillClimbSearch(SubsetSpace("abcde", forced), start), scores
    )
    assert len(scored_subsets) == len(set(scored_subsets))
    assert all(forced <= set(subset) for subset in scored_subsets)
    for previous, current in zip(path, path[1:]):
        assert scores[current] < scores[previous]
        assert len(set(previous) ^ set(current)) == 1
