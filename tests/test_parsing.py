import datetime as dt
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lockstep.functions.parsing import parse_date, parse_identifier, parse_number
from lockstep.functions.values import magnitude
from lockstep.sources.small import create_small_df


def parse_values(spark, parse, texts):
    df = create_small_df(spark, [(text,) for text in texts], "text string")
    return df.select(parse(F.col("text"))).toArrow().column(0).to_pylist()


def test_parse_date_accepts_month_day_year_with_or_without_padding(spark):
    texts = ["2-3-2019", "02-03-2019", "  2-03-2019 ", "2-29-2020", "1-1-0001"]
    expected_dates = [dt.date(2019, 2, 3)] * 3 + [
        dt.date(2020, 2, 29),
        dt.date(1, 1, 1),
    ]
    assert parse_values(spark, parse_date, texts) == expected_dates


def test_parse_date_returns_null_for_invalid_input(spark):
    texts = [
        None,
        "",
        "2-29-2019",
        "13-1-2019",
        "2019-03-04",
        "3-4-19",
        "3/4/2019",
        "3-4-2019 10:00",
        "3-4-2019\n",
    ]
    assert parse_values(spark, parse_date, [*texts, "1-1-0000", "٢-٣-٢٠١٩"]) == [
        None
    ] * (len(texts) + 2)


@pytest.mark.parametrize("text", [None, "02-30-2019"])
def test_strict_parse_date_raises_with_invalid_value_in_message(spark, text):
    with pytest.raises(
        PySparkException, match=f"not a month-day-year date: {text or 'null'}"
    ):
        parse_values(
            spark, lambda column: parse_date(column, strict=True), ["2-3-2019", text]
        )


def test_parse_identifier_accepts_one_to_eighteen_digits(spark):
    texts = ["7", " 007 ", "9" * 18, "9" * 19, "-7", "+7", "7.0", "7e1", "", None]
    assert parse_values(spark, parse_identifier, texts) == [
        7,
        7,
        10**18 - 1,
        *[None] * 7,
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.text("0123456789+-.eE d,\t", max_size=7), min_size=100, max_size=100)
)
def test_parse_number_matches_python_float_for_finite_decimals(spark, texts):
    def parse_with_python(text):
        try:
            number = float(text)
        except ValueError:
            return None
        return (
            number if math.isfinite(number) and not re.search("[\tN]", text) else None
        )

    texts += ["1e999", "NaN", "-.5", "3.", "+2", "1e3", "1d"]
    assert parse_values(spark, parse_number, texts) == [
        parse_with_python(text) for text in texts
    ]


def test_magnitude_distinguishes_missing_infinite_and_large_values(spark):
    inf, max_double = math.inf, 1.7976931348623157e308
    rows = [(max_double, max_double), (inf, -inf), (inf, None), (math.nan, 1.0)]
    df = create_small_df(spark, rows, "a double, `b.c` double")
    magnitudes = [value for (value,) in df.select(magnitude(["a", "b.c"])).collect()]
    assert math.isfinite(magnitudes[0])
    assert magnitudes[1:] == [inf, None, None]
