"""NumPy helpers for processing Arrow batches within a task.

This module is pickled by value, so the library does not need to be installed on the executors.
"""

import sys
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterable[pa.RecordBatch]


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length arrays of doubles to a (rows, columns) matrix. Nulls become NaN."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(1, len(vectors)))


def group_row_indices(
    keys: Sequence[pa.Array], num_rows: int
) -> Iterator[tuple[tuple, np.ndarray]]:
    """Yield each distinct key tuple in a batch, including null keys, with its row indices in ascending order."""
    group_ids = np.zeros(num_rows, dtype=np.int64)
    for key in keys:
        codes = key.dictionary_encode(null_encoding="encode").indices.to_numpy()
        group_ids = (
            pa.array(group_ids * num_rows + codes)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
    order = np.argsort(group_ids, kind="stable")
    for indices in np.split(order, np.cumsum(np.bincount(group_ids)))[:-1]:
        yield tuple(key[indices[0]].as_py() for key in keys), indices


def totals_before(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    """Yield the exclusive running total per key within a partition, given batches of ``(*keys, count)`` columns."""
    totals = Counter()
    for *keys, count_col in batches:
        counts = count_col.to_numpy()
        prior_totals = np.empty(len(count_col), dtype=np.int64)
        for key, indices in group_row_indices(keys, len(count_col)):
            running_totals = totals[key] + np.cumsum(counts[indices])
            prior_totals[indices], totals[key] = (
                running_totals - counts[indices],
                running_totals[-1],
            )
        yield pa.array(prior_totals)


def count_bins(edges: Sequence[Sequence[float]], batches: Batches) -> Batches:
    """Aggregate each batch of ``(*keys, vector)`` rows to one row per key, with concatenated per-column histograms.

    Each column has one bin per upper bound in its ``edges``, an overflow bin, and a bin for non-finite values.
    """
    bin_offsets = np.cumsum([0, *(len(column_edges) + 2 for column_edges in edges)])
    for batch in filter(len, batches):
        *keys, vectors = batch.columns
        bins = np.empty((len(edges), len(batch)), dtype=np.int32)
        for col_idx, values in enumerate(np.ascontiguousarray(as_matrix(vectors).T)):
            edges_below = (values > np.reshape(edges[col_idx], (-1, 1))).sum(
                axis=0, dtype=np.int32
            )
            bins[col_idx] = np.where(
                np.isfinite(values),
                bin_offsets[col_idx] + edges_below,
                bin_offsets[col_idx + 1] - 1,
            )
        groups = [indices for _, indices in group_row_indices(keys, len(batch))]
        counts = [
            np.bincount(bins.take(indices, axis=1).ravel(), minlength=bin_offsets[-1])
            for indices in groups
        ]
        group_keys = batch.select(range(len(keys))).take(
            [indices[0] for indices in groups]
        )
        yield group_keys.append_column("counts", pa.array(counts))
