"""Subsets of the candidate features, and the add/drop moves between them."""

from __future__ import annotations

import hashlib
import logging
import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.functions.values import string_array_literal
from lockstep.sources.small import collect_config_rows

log = logging.getLogger(__name__)

# Column names in candidate order.
Subset = tuple[str, ...]


class Move(NamedTuple):
    """The addition or removal of one unit, and the resulting subset."""

    unit: Subset
    action: str
    variables: Subset

    @property
    def feature(self) -> str:
        return ", ".join(self.unit)


class SubsetSpace:
    """The search space of feature subsets.

    Args:
        candidates: the candidate columns, in tie-breaking order.
        forced: candidates included in every subset.
        groups: sets of candidates that are added and dropped as one unit, such as the levels of a category.
            Each ungrouped candidate is its own unit.
    """

    def __init__(
        self,
        candidates: Sequence[str],
        forced: Iterable[str] = (),
        groups: Iterable[Iterable[str]] = (),
    ):
        self.candidates = tuple(candidates)
        forced, groups = set(forced), [frozenset(group) for group in groups]
        if unknown := forced.union(*groups).difference(candidates):
            raise ValueError(
                f"forced or grouped, but no candidate: {', '.join(sorted(unknown))}"
            )
        unit_by_name = {
            name: self._ordered(group) for group in groups for name in group
        }
        if len(unit_by_name) < sum(map(len, groups)):
            raise ValueError("a candidate is in two groups")
        units = dict.fromkeys(unit_by_name.get(name, (name,)) for name in candidates)
        self.units = [unit for unit in units if forced.isdisjoint(unit)]
        self.forced = frozenset(candidates).difference(*self.units)
        self._moves: dict[Subset, list[Move]] = {}

    def subset(self, names: Iterable[str | None]) -> Subset:
        """Return the smallest valid subset containing the named candidates. Unknown names are ignored with a warning."""
        names = set(names)
        if unknown := names.difference(self.candidates):
            log.warning(
                "ignoring names that are no candidate: %s",
                ", ".join(sorted(map(repr, unknown))),
            )
        return self._ordered(
            self.forced.union(
                *(unit for unit in self.units if names.intersection(unit))
            )
        )

    def random_subset(self, seed: int) -> Subset:
        """Return the forced columns plus a random third of the other units.

        Units are ranked by a hash of seed and name, so the sample is reproducible across machines and versions.
        """
        ranked = sorted(
            self.units,
            key=lambda unit: hashlib.md5(
                f"{seed}:{unit[0]}".encode(), usedforsecurity=False
            ).digest(),
        )
        return self._ordered(self.forced.union(*ranked[: math.ceil(len(ranked) / 3)]))

    def moves(self, subset: Subset) -> list[Move]:
        """Return every move that adds or drops one unit, in candidate order."""
        if subset not in self._moves:
            selected = frozenset(subset)
            self._moves[subset] = [
                Move(
                    unit,
                    "drop" if unit[0] in selected else "add",
                    self._ordered(selected.symmetric_difference(unit)),
                )
                for unit in self.units
            ]
        return list(self._moves[subset])

    def reach(self, path: Sequence[Subset]) -> list[int]:
        """Return, for each step of a path, the cumulative count of distinct subsets visited or one move away."""
        seen, counts = set(), []
        for subset in path:
            seen.update([subset], (move.variables for move in self.moves(subset)))
            counts.append(len(seen))
        return counts

    def _ordered(self, names: frozenset[str]) -> Subset:
        return tuple(name for name in self.candidates if name in names)


def clean_feature_lists(lists_df: DataFrame, candidates: Sequence[str]) -> DataFrame:
    """Filter each manually entered ``variables`` array to exact candidate matches, in candidate order."""
    raw_names = F.coalesce("variables", string_array_literal([]))
    return lists_df.withColumn(
        "variables",
        F.filter(
            string_array_literal(candidates),
            lambda name: F.array_contains(raw_names, name),
        ),
    )


def get_subsets_by_list_id(
    lists_df: DataFrame, candidates: Sequence[str]
) -> dict[int, Subset]:
    """Return the subset for each feature list, keyed by ``list_id``."""
    rows = collect_config_rows(
        clean_feature_lists(lists_df, candidates).select("list_id", "variables"),
        "column lists",
    )
    return {list_id: tuple(variables) for list_id, variables in sorted(rows)}


def get_subset_by_list_name(
    lists_df: DataFrame, list_name: str, candidates: Sequence[str]
) -> Subset:
    """Return the candidates that appear in any feature list named ``list_name``."""
    names_df = lists_df.filter(F.col("list_name") == list_name).select(
        F.explode("variables").alias("name")
    )
    matched_names = {
        row.name
        for row in names_df.filter(F.col("name").isin(*candidates)).distinct().collect()
    }
    return tuple(name for name in candidates if name in matched_names)
