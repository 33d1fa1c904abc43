"""Study configuration: the columns, segment filter and cohort periods used for modelling."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN = "train"
TEST = "test"
HOLDOUT = "holdout"
BACK_TEST = "back_test"

# Columns that the library adds to a cohort's rows.
RESERVED_COLUMNS = frozenset(
    {
        "cohort",
        "segment_name",
        "fold",
        "month_no",
        "model_no",
        "probability",
        "row_weight",
    }
)


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    first: dt.date
    last: dt.date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the period ends on {self.last}, before it starts on {self.first}"
            )

    @classmethod
    def of(cls, first: str | dt.date, last: str | dt.date) -> Period:
        """Build a period from two dates or ISO date strings."""
        return cls(dt.date.fromisoformat(str(first)), dt.date.fromisoformat(str(last)))

    def shared_days(self, other: Period) -> int:
        """Return the number of days on which the two periods overlap."""
        return max(
            0, (min(self.last, other.last) - max(self.first, other.first)).days + 1
        )

    def contains(self, column: str) -> Column:
        """Return a predicate for whether a date or timestamp column falls within the period."""
        return F.col(column).cast("date").between(self.first, self.last)


@dataclass(frozen=True)
class Study:
    """Configuration for a modelling task on a table of dated observations.

    Attributes:
        candidates: numeric candidate feature columns. Their order breaks ties.
        periods: the date range of each cohort, keyed by cohort name. Periods may overlap.
        segment: SQL predicate that filters the rows; it may reference any column of the table.
        pass_through: extra columns retained for inspection and custom metrics.
        label: the binary (0/1) target column.
        entity: the ID column of the entity that is observed repeatedly, such as a loan.
        date: the observation date column.
    """

    candidates: tuple[str, ...]
    periods: Mapping[str, Period]
    segment: str = "true"
    pass_through: tuple[str, ...] = ()
    label: str = "label"
    entity: str = "loannumber"
    date: str = "observation_dt"

    def __post_init__(self) -> None:
        if not self.candidates:
            raise ValueError("a study needs at least one candidate column")
        if len(set(self.candidates)) < len(self.candidates):
            raise ValueError("a candidate column is listed twice")
        if self.label in self.candidates:
            raise ValueError(f"the label {self.label!r} cannot be a candidate")
        if conflicts := RESERVED_COLUMNS.intersection(self.columns):
            raise ValueError(
                f"rename {', '.join(sorted(conflicts))}: the library uses that name itself"
            )

    @property
    def carried(self) -> list[str]:
        """The key, pass-through and label columns, deduplicated."""
        return list(
            dict.fromkeys([self.entity, self.date, *self.pass_through, self.label])
        )

    @property
    def columns(self) -> list[str]:
        """All cohort columns: the ``carried`` columns followed by the candidate features."""
        return list(dict.fromkeys([*self.carried, *self.candidates]))

    def only(self, *cohorts: str) -> Study:
        """Return a copy restricted to the named cohorts."""
        return replace(self, periods={name: self.periods[name] for name in cohorts})

    def with_periods(self, **periods: Period) -> Study:
        """Return a copy with the given cohort periods added or replaced."""
        return replace(self, periods={**self.periods, **periods})

    def with_new_candidates(self, columns: Sequence[str]) -> Study:
        """Return a copy with newly joined columns prepended to the candidate features."""
        return replace(self, candidates=(*columns, *self.candidates))

    def with_pass_through(self, *columns: str) -> Study:
        """Return a copy with additional pass-through columns."""
        return replace(self, pass_through=(*self.pass_through, *columns))
