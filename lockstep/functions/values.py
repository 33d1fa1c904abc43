"""Column predicates, simple transformations and SQL expression helpers."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def date_literal(day: dt.date) -> str:
    return f"DATE '{day.isoformat()}'"


def balanced_sum_sql(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced expression tree, so hundreds of terms do not nest too deeply for the analyzer."""
    mid = len(terms) // 2
    return (
        f"({balanced_sum_sql(terms[:mid])} + {balanced_sum_sql(terms[mid:])})"
        if mid
        else terms[0]
    )


def evaluate_once(value: Column) -> Column:
    """Evaluate an expression once per row, in its own generated method. Use it in ``withColumn``.

    Catalyst copies a plain projection into every filter that references it and inlines it in the scan loop, which
    the JVM then recompiles whenever a rare branch is first taken. A single-element explode prevents both.
    Filters on other columns are still pushed down to the scan.
    """
    return F.explode(F.array(value))


def magnitude(columns: Sequence[str]) -> Column:
    """Reduce columns to one value that is null if any is null or NaN, else infinite if any is infinite, else finite.

    This generates far less code than a check per column, which keeps wide scans within the JVM's JIT size limit.
    """
    scale = 0.5 / len(columns)
    return F.expr(
        f"nanvl({balanced_sum_sql([f'abs({scale!r}D * double({quoted(name)}))' for name in columns])}, NULL)"
    )


def is_finite(column: str | Column) -> Column:
    """Check that a value is neither NaN nor infinite; null for null input. Spark orders NaN above infinity."""
    return F.abs(column) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(value), value)


def is_valid_label(column: str) -> Column:
    """Check that a label is exactly 0 or 1. Never returns null."""
    return F.col(column).isNotNull() & F.col(column).isin(0, 1)


def is_probability(column: str) -> Column:
    """Check that a value is in [0, 1]. Returns false for NaN."""
    return F.col(column).between(0, 1)


def is_valid_amount(column: str) -> Column:
    """Check that a monetary amount is finite and positive."""
    return is_finite(column) & (F.col(column) > 0)


def is_in_dates(column: str, dates: Sequence[dt.date]) -> Column:
    """Check that a date is in ``dates``, using a predicate that supports partition pruning and file skipping."""
    return (
        F.expr(f"{quoted(column)} IN ({', '.join(map(date_literal, dates))})")
        if dates
        else F.lit(False)
    )


def month_start(column: str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(column, "month")


def month_number(column: str) -> Column:
    """Return the number of calendar months since January of year 0."""
    return F.year(column) * 12 + F.month(column) - 1


def as_vector(columns: Sequence[str]) -> Column:
    """Assemble the columns, in order, into an array of doubles. The array is empty if there are no columns."""
    return F.expr(
        f"CAST(array({', '.join(f'double({quoted(name)})' for name in columns)}) AS array<double>)"
    )


def string_array_literal(values: Sequence[str]) -> Column:
    """Return an ``array<string>`` literal."""
    return F.lit(list(values)).cast("array<string>")
