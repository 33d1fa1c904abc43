"""An external-memory priority queue with bounded memory use and batched push and pop."""

import bisect
import os
import tempfile
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

MAX_RUNS_IN_MEMORY = 64


@dataclass(frozen=True)
class SpillConfig:
    """A task's spill directory and the maximum number of tuples it may hold in memory.

    Spill files are anonymous and are deleted when the task ends, so a retry starts from scratch. If ``folder`` is not
    set, in-memory files are used instead.
    """

    tuples_in_memory: int = 2**19
    folder: str | None = None

    @property
    def chunk(self) -> int:
        """The number of values to process per chunk."""
        return max(16, self.tuples_in_memory // 16)

    def chunks(self, length: int, size: int | None = None) -> list[slice]:
        size = size or self.chunk
        return [
            slice(start, min(start + size, length)) for start in range(0, length, size)
        ]

    def file(self) -> BinaryIO:
        return (
            tempfile.TemporaryFile(dir=self.folder)
            if self.folder
            else open(os.memfd_create("tuples"), "w+b")
        )

    def zeros(self, length: int, dtype: type | np.dtype) -> np.ndarray:
        """Return a writable, zero-filled array backed by a spill file."""
        with self.file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=max(1, length)))[
                :length
            ]


class DiskArray:
    """An append-only array that is written to disk incrementally, then memory-mapped for reading."""

    def __init__(self, space: SpillConfig, dtype: type):
        self._file, self._dtype = space.file(), dtype

    def append(self, values: np.ndarray) -> None:
        self._file.write(np.ascontiguousarray(values, self._dtype).ravel().data)

    def finish(self) -> np.ndarray:
        with self._file as file:
            file.flush()
            return (
                np.asarray(np.memmap(file, self._dtype, "r"))
                if file.tell()
                else np.empty(0, self._dtype)
            )


class ExternalPriorityQueue:
    """A min-priority queue of integer (key, value) rows. Keys must be unique.

    Rows are stored as sorted runs, which are merged and spilled when they exceed the memory limit. Rows are only popped
    from the head of a run, so disk I/O is sequential.
    """

    def __init__(self, space: SpillConfig):
        self._space = space
        self._in_memory: list[np.ndarray] = []
        self._on_disk: list[np.ndarray] = []
        self._held = 0

    def push(self, rows: np.ndarray) -> None:
        """Add a batch of rows, which must already be sorted by key."""
        self._in_memory.append(rows)
        self._held += len(rows)
        if (
            self._held > self._space.tuples_in_memory
            or len(self._in_memory) > MAX_RUNS_IN_MEMORY
        ):
            run = _merge_runs(self._in_memory)
            self._in_memory, self._held = [run], len(run)
            if 2 * len(run) > self._space.tuples_in_memory:
                spill = DiskArray(self._space, np.int64)
                spill.append(run)
                self._on_disk.append(spill.finish().reshape(-1, 2))
                self._in_memory, self._held = [], 0

    def adopt(self, run: np.ndarray) -> None:
        """Add a sorted run that is already on disk."""
        self._on_disk.append(run)

    def pop(self, count: int) -> np.ndarray:
        """Remove and return up to ``count`` rows with the smallest keys, in sorted order."""
        runs = self._on_disk + self._in_memory
        if not runs:
            return np.empty((0, 2), dtype=np.int64)
        # Sample one key per stride of rows to find a cutoff key that covers slightly more than ``count`` rows.
        stride = max(1, count // (8 * len(runs)))
        samples = np.sort(
            np.concatenate(
                [run[stride - 1 : count + stride : stride, 0] for run in runs]
            )
        )
        samples_needed = -(-count // stride)
        cutoff_key = (
            samples[samples_needed - 1]
            if len(samples) >= samples_needed
            else np.iinfo(np.int64).max
        )
        rows = _merge_runs(
            [run[: _count_rows_up_to(run, cutoff_key, count)] for run in runs]
        )[:count]
        for run_list in (self._on_disk, self._in_memory):
            remaining = (
                run[_count_rows_up_to(run, rows[-1, 0], count) :]
                for run in run_list
                if len(run)
            )
            run_list[:] = list(filter(len, remaining))
        return rows


def _count_rows_up_to(run: np.ndarray, key: int, limit: int) -> int:
    return bisect.bisect_right(run[:limit, 0], key)


def _merge_runs(runs: list[np.ndarray]) -> np.ndarray:
    rows = np.concatenate(runs)
    return (
        rows.take(rows[:, 0].argsort(kind="stable"), axis=0) if len(runs) > 1 else rows
    )
