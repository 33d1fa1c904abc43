import datetime as dt

import pytest

from lockstep import Period, Study
from lockstep.operators.cohorts import count_funnel, get_usable_cohort_rows
from lockstep.sources.small import create_small_df
from tests.support.results import assert_rows_equal

PERIODS = {
    "train": Period.of("2019-01-01", "2019-01-31"),
    "test": Period.of("2019-01-31", "2019-02-28"),
}


def test_period_bounds_are_inclusive():
    assert PERIODS["train"].shared_days(PERIODS["test"]) == 1
    assert PERIODS["train"].shared_days(Period.of("2020-01-01", "2020-01-01")) == 0
    with pytest.raises(ValueError, match="before it starts"):
        Period.of("2019-01-02", "2019-01-01")


@pytest.mark.parametrize(
    "candidates", [(), ("a", "a"), ("a", "label"), ("a", "probability")]
)
def test_rejects_invalid_candidate_features(candidates):
    with pytest.raises(ValueError):
        Study(candidates, PERIODS)


def test_supports_custom_schema_with_timestamps_and_existing_cohort_column(spark):
    evening = dt.datetime(2019, 1, 31, 22)
    df = create_small_df(
        spark,
        [
            (1, evening, "old", 3, True, 1),
            (2, evening, "new", 3, True, 0),
            (3, evening, "old", None, True, 0),
        ],
        "deal int, seen timestamp_ntz, cohort string, visits int, member boolean, won int",
    )
    study = Study(
        ("visits", "member"),
        PERIODS,
        "cohort = 'old'",
        label="won",
        entity="deal",
        date="seen",
    )
    assert_rows_equal(
        get_usable_cohort_rows(df, study).select("cohort", "deal"),
        [("train", 1), ("test", 1)],
    )
    assert_rows_equal(
        count_funnel(df, study), [("train", 3, 2, 1, 1, 1), ("test", 3, 2, 1, 1, 1)]
    )
