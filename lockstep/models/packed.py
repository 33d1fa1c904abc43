"""Rows cached on the executors as numeric blocks for repeated aggregation passes."""

from __future__ import annotations

import json
import math
import operator
from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lockstep.functions.values import as_vector, quoted
from lockstep.models import tasks
from lockstep.models.logistic import LogisticModel
from lockstep.models.moments import Moments
from lockstep.session import setting, use_small_splits
from lockstep.sources.splits import repartition_large_row_groups

# Partial results are tree-aggregated, FAN_IN per task, until few enough remain to collect to the driver.
FAN_IN = 32
MOST_FETCHED = 16
# A task needs enough values to justify its scheduling overhead, and its blocks should fit comfortably in memory.
MIN_VALUES_PER_TASK = 400_000
MOST_TASK_VALUES = 24_000_000

_WEIGHT_COLUMN = "_row_weight"
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# At this value Spark skips the Arrow batch size check after every row, which is slower than filling the batch.
# Numeric rows have a fixed width, so the per-batch row limit also bounds the size in bytes.
_UNLIMITED_BATCH_BYTES = 2**31 - 1

FlagFilters = tuple[tuple[str, bool], ...]


class FilteredCell(NamedTuple):
    """The rows of a cell in which each feature named in ``flags`` is 1 (true) or is not (false)."""

    cell: Row
    flags: FlagFilters


Cell = Row | FilteredCell


class PackedRows:
    """The numeric columns of a table, read once and cached in blocks.

    The ``by`` columns (strings, integers or booleans) group rows into *cells*. A model is fitted or scored
    on any union of cells, so folds and overlapping windows need no copies of the rows. The caller must keep
    the number of cells small. The blocks retain their lineage, so Spark recomputes them if an executor is lost.

    Features must be finite, labels 0 or 1 and weights positive. Pass ``keep=False`` to compute only the
    moments, without caching anything.
    """

    def __init__(
        self,
        rows: DataFrame,
        features: Sequence[str],
        label: str,
        by: Sequence[str] = (),
        weight: str | None = None,
        keep: bool = True,
    ):
        self.features = tuple(features)
        self._width = len(self.features) + 2
        weighted_df = rows.withColumn(
            _WEIGHT_COLUMN, F.col(weight) if weight else F.lit(1.0)
        )
        vectors_df = weighted_df.select(
            *map(quoted, by),
            as_vector([*self.features, label, _WEIGHT_COLUMN]).alias("_values"),
        )
        unshuffled_df = vectors_df.mapInArrow(
            partial(tasks.pack, keep), tasks.PACKED_SCHEMA
        )
        packed_df = (
            repartition_large_row_groups(unshuffled_df) if keep else unshuffled_df
        )
        self._caches = [packed_df.persist()] if keep else []
        self._blocks = packed_df.filter("is_block").drop("is_block")
        try:
            with use_small_splits(rows.sparkSession), setting(
                rows.sparkSession, _BATCH_BYTES_CONF, _UNLIMITED_BATCH_BYTES
            ):
                self._partitions = packed_df.rdd.getNumPartitions()
                moment_vectors = self._gather(
                    packed_df.filter("NOT is_block").drop("is_block"),
                    tasks.merge_moments,
                )
            partition_sizes = moment_vectors.pop(tasks.PARTITION_SIZES_KEY, None)
            self._parts = {
                Row(**dict(zip(by, json.loads(key)))): tasks.CellSubset(key)
                for key in sorted(moment_vectors)
            }
            self._moments = {
                cell: Moments.from_vector(moment_vectors[subset.cell])
                for cell, subset in self._parts.items()
            }
            self._cells = tuple(self._parts)
            if keep and moment_vectors:
                mean_partition_size = self.count(self._cells) / self._partitions
                self._resize(
                    largest=(
                        Moments.from_vector(partition_sizes).high[0]
                        if packed_df is unshuffled_df
                        else mean_partition_size
                    )
                )
        except BaseException:
            self.close()
            raise

    def __enter__(self) -> PackedRows:
        return self

    def __exit__(self, *_: object) -> None:
        self.close()

    def close(self) -> None:
        while self._caches:
            self._caches.pop().unpersist()

    def cells(self, keep: Callable[[Cell], bool] | None = None) -> tuple[Cell, ...]:
        """Return the non-empty cells, optionally filtered by the ``keep`` predicate."""
        return tuple(cell for cell in self._cells if keep is None or keep(cell))

    def narrow(self, filtered_cells: Sequence[FilteredCell]) -> list[FilteredCell]:
        """Register filtered cells for use as cells, in one pass and without copying rows. Return the non-empty ones."""
        subsets = [
            tasks.CellSubset(
                self._parts[cell].cell,
                tuple((self.features.index(name), is_set) for name, is_set in flags),
            )
            for cell, flags in filtered_cells
        ]
        moment_vectors = self._reduce(
            self._blocks,
            partial(tasks.part_moments, self._width, subsets),
            tasks.merge_moments,
        )
        self._parts.update(zip(filtered_cells, subsets))
        self._moments.update(
            (filtered_cells[int(index)], Moments.from_vector(vector))
            for index, vector in moment_vectors.items()
        )
        return [cell for cell in filtered_cells if cell in self._moments]

    def parts(self, cells: Iterable[Cell]) -> list[tasks.CellSubset]:
        """Return the ``CellSubset`` that identifies each cell in executor tasks."""
        return [self._parts[cell] for cell in cells]

    def count(self, cells: Iterable[Cell]) -> int:
        return sum(self._moments[cell].rows for cell in cells)

    def weight(self, cells: Iterable[Cell]) -> float:
        return sum(self._moments[cell].weight for cell in cells)

    def has_both_labels(self, cells: Sequence[Cell]) -> bool:
        labels = {
            bound[-1]
            for cell in cells
            for bound in (self._moments[cell].low, self._moments[cell].high)
        }
        return len(labels) > 1

    def label_counts(self, cells: Sequence[Cell]) -> tuple[int, int]:
        """Return the row counts for label 0 and label 1, assuming unweighted rows."""
        n_positives = sum(
            int(np.rint(self._moments[cell].mean[-1] * self._moments[cell].rows))
            for cell in cells
        )
        return self.count(cells) - n_positives, n_positives

    def moments(self, cells: Iterable[Cell]) -> Moments:
        """Return the moments of the features followed by the label, merged over one or more cells."""
        return reduce(operator.add, (self._moments[cell] for cell in cells))

    def measure(
        self, aggregators: Sequence[tasks.Aggregator]
    ) -> dict[tasks.Aggregator, np.ndarray]:
        """Compute the sums of all aggregators in one pass, reading only the cells they reference."""
        cell_keys = sorted(
            {subset.cell for aggregator in aggregators for subset in aggregator.parts}
        )
        blocks_df = (
            self._blocks
            if len(cell_keys) == len(self._cells)
            else self._blocks.filter(F.col("key").isin(cell_keys))
        )
        sums = self._reduce(
            blocks_df, partial(tasks.measure_probes, self._width, aggregators), np.add
        )
        return {
            aggregator: sums[str(index)] for index, aggregator in enumerate(aggregators)
        }

    def mean_errors(
        self, requests: Sequence[tuple[Sequence[Cell], LogisticModel, str]]
    ) -> list[float]:
        """Return the signed mean row error for each (cells, fitted model, metric) request, in a single pass."""
        n_features = len(self.features)
        identity_scaling = (
            np.arange(n_features),
            np.zeros(n_features),
            np.ones(n_features),
        )
        aggregators = []
        for cells, model, metric in requests:
            weights = np.array(
                [
                    [
                        model.intercept,
                        *(model.weights.get(name, 0.0) for name in self.features),
                    ]
                ]
            )
            aggregators.append(
                tasks.ErrorAggregator(
                    self.parts(cells), *identity_scaling, weights, metric
                )
            )
        sums = self.measure(aggregators) if aggregators else {}
        return [
            float(aggregator.read(sums[aggregator])[0]) / self.weight(cells)
            for aggregator, (cells, *_) in zip(aggregators, requests)
        ]

    def _reduce(
        self, blocks_df: DataFrame, map_fn: Callable, merge_fn: tasks.MergeFunction
    ) -> dict[str, np.ndarray]:
        """Run one pass: ``map_fn`` maps blocks to keyed vectors, and ``merge_fn`` reduces them by key."""
        with setting(blocks_df.sparkSession, _BATCH_BYTES_CONF, "8m"):
            totals = self._gather(
                blocks_df.mapInArrow(
                    partial(tasks.summarise, map_fn, merge_fn), tasks.KEYED_SCHEMA
                ),
                merge_fn,
            )
        # The first pass after a repartition materialises the new cache, so the upstream one can be unpersisted.
        if len(self._caches) > 1:
            self._caches.pop(0).unpersist()
        return totals

    def _gather(
        self, partials_df: DataFrame, merge_fn: tasks.MergeFunction
    ) -> dict[str, np.ndarray]:
        """Collect and merge the per-partition vectors by key, using tree aggregation if there are many partitions."""
        combine_fn = partial(tasks.summarise, tasks.decode, merge_fn)
        n_partitions = self._partitions
        while n_partitions > MOST_FETCHED:
            n_partitions = math.ceil(n_partitions / FAN_IN)
            partials_df = partials_df.repartition(n_partitions).mapInArrow(
                combine_fn, tasks.KEYED_SCHEMA
            )
        return tasks.merge_by_key(
            tasks.decode(partials_df.toArrow().to_batches()), merge_fn
        )

    def _resize(self, largest: float) -> None:
        """Repartition the blocks if there are far too many partitions, or the ``largest`` has too many rows.

        This speeds up every later pass. The shuffle is skipped if the partitioning is already close to the target.
        """
        n_rows = self.count(self.cells())
        n_values = n_rows * self._width
        n_cores = self._blocks.sparkSession.sparkContext.defaultParallelism
        target_partitions = math.ceil(
            max(
                min(n_cores, n_values / MIN_VALUES_PER_TASK),
                n_values / MOST_TASK_VALUES,
            )
        )
        if (
            self._partitions > 2 * target_partitions
            or largest > 2.5 * n_rows / target_partitions
        ):
            # Round up to full waves of tasks; a partial last wave would leave cores idle in every pass.
            target_partitions += -target_partitions % min(n_cores, target_partitions)
            self._blocks, self._partitions = (
                self._blocks.repartition(target_partitions).persist(),
                target_partitions,
            )
            self._caches.append(self._blocks)
