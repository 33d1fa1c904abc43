"""NumPy helpers for flattened ragged arrays, where list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each value's parent list."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def argsort_chains(keys: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Argsort items by key, breaking ties by the successor's key, and so on. Every chain must reach a unique key.

    Uses prefix doubling: each pass doubles the compared length for tied items and advances ``successors`` in place.
    """
    order = np.argsort(keys, kind="stable")
    ranks = np.empty(len(keys), dtype=np.int64)
    tied_positions = np.arange(len(keys))
    keys = keys[order]
    while True:
        is_run_start = run_start_mask(keys)
        ranks[order[tied_positions]] = np.maximum.accumulate(
            tied_positions * is_run_start
        )
        tied_positions = tied_positions[~(is_run_start & np.roll(is_run_start, -1))]
        if not len(tied_positions):
            return order
        items = order[tied_positions]
        keys = ranks[items] << 32 | ranks[successors[items]]
        key_order = np.argsort(keys)
        order[tied_positions], keys, successors[items] = (
            items[key_order],
            keys[key_order],
            successors[successors[items]],
        )


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of an Arrow list column. The column must not contain nulls."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


class Spans(NamedTuple):
    """Half-open index ranges into the flattened values. Each lies within one parent list, given by ``owners``."""

    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray

    @classmethod
    def from_lists(cls, column: pa.Array, offsets: np.ndarray) -> Spans:
        """Build spans from an Arrow list column. Inverse of :meth:`as_lists`."""
        spans = column.flatten()
        parent_indices = offsets_to_parent_indices(
            lengths_to_offsets(column.value_lengths().to_numpy())
        )
        starts, ends = (
            spans.field(name).to_numpy() + offsets[parent_indices]
            for name in ("start", "end")
        )
        return cls(starts, ends, parent_indices)

    def merged(self) -> Spans:
        """Merge overlapping and adjacent spans, sorted by start. Spans from different lists are never merged."""
        order = np.argsort(self.starts, kind="stable")
        starts = self.starts[order]
        max_ends = np.maximum.accumulate(self.ends[order])
        parent_indices = self.owners[order]
        is_span_start = run_start_mask(parent_indices)
        is_span_start[1:] |= starts[1:] > max_ends[:-1]
        return Spans(
            starts[is_span_start],
            max_ends[np.roll(is_span_start, -1)],
            parent_indices[is_span_start],
        )

    def as_lists(self, offsets: np.ndarray) -> pa.ListArray:
        """Convert sorted spans to an Arrow column of type ``SPANS_SCHEMA``, relative to the start of each list."""
        list_starts = offsets[self.owners]
        spans = pa.StructArray.from_arrays(
            [self.starts - list_starts, self.ends - list_starts], ["start", "end"]
        )
        return as_lists(spans, np.searchsorted(self.owners, np.arange(len(offsets))))
