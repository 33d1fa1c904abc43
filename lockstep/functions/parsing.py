"""Parse raw strings from supplier feeds into typed columns.

Spark's casts accept values that suppliers may not send (``1d``, ``NaN``, a date followed by a time), so
each string is validated against a regex first. Leading and trailing spaces are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lockstep.functions.values import finite_or_null

_IDENTIFIER_PATTERN = r"\A *+[0-9]{1,18} *+\z"
_NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_MONTH_DAY_YEAR_PATTERN = r"\A *+([0-9]{1,2})-([0-9]{1,2})-(?!0000)([0-9]{4}) *+\z"


def parse_identifier(text: Column) -> Column:
    """Parse 1 to 18 digits as a bigint. Return null for any other input."""
    return F.when(text.rlike(_IDENTIFIER_PATTERN), text.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal with optional sign and exponent as a double. Return null for any other input."""
    return finite_or_null(F.when(text.rlike(_NUMBER_PATTERN), text).try_cast("double"))


def parse_date(text: Column, strict: bool = False) -> Column:
    """Parse a month-day-year string such as ``2-3-2019`` or ``02-03-2019`` as a date.

    Nulls, other formats and invalid dates return null, or fail the job when ``strict`` is set.
    """
    year_first = F.regexp_replace(text, _MONTH_DAY_YEAR_PATTERN, "$3-$1-$2")
    parsed_date = F.when(
        text.rlike(_MONTH_DAY_YEAR_PATTERN), year_first.try_cast("date")
    )
    if not strict:
        return parsed_date
    return F.coalesce(
        parsed_date,
        F.raise_error(F.format_string("not a month-day-year date: %s", text)),
    )
