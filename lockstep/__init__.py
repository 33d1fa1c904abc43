"""Lockstep: feature selection for binary classification on large, date-stamped tables."""

from lockstep.study import Period, Study

__all__ = ["Period", "Study"]
