"""Helpers that reduce the memory footprint of Python workers between tasks."""

import ctypes
from collections.abc import Iterable, Iterator
from contextlib import suppress

import pyarrow as pa


def release_memory() -> None:
    """Return freed memory to the OS. Spark reuses workers, which would otherwise stay at their peak memory usage."""
    pa.default_memory_pool().release_unused()
    # malloc_trim is only needed, and only available, with glibc.
    with suppress(AttributeError, OSError):
        ctypes.CDLL("libc.so.6").malloc_trim(0)


def iter_then_release_memory[Batch](batches: Iterable[Batch]) -> Iterator[Batch]:
    """Yield all of a task's batches, then call :func:`release_memory`."""
    yield from batches
    release_memory()
