"""Spark session setup and utilities. Jobs produce the same results in a session created elsewhere."""

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Defaults, applied only if not already set by the cluster or on the command line.
PREFERRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if a downstream aggregation could have reused the join's partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Maximum input file bytes per cached partition. Cached rows can be up to ten times their compressed size.
CACHED_SPLIT_BYTES = 16 * 2**20

# Active :func:`setting` overrides per (session, key): the original value, then each open block's value.
_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_overrides_lock = threading.Lock()


def start_session(
    name: str = "lockstep", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resource sizes come from ``settings`` or ``spark-submit``."""
    # Clean up a result's checkpoint files once the result is no longer referenced.
    builder = SparkSession.builder.appName(name).config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", True
    )
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    for key, value in PREFERRED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Apply ``func`` to each item independently in a thread pool, inheriting the caller's Spark job group."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Override a Spark SQL config value for the duration of a ``with`` block.

    Jobs that share the session may enter and exit these blocks in any order. The most recently entered block that
    is still open takes precedence, and the last one to exit restores the original value.
    """
    token = object()
    with _overrides_lock:
        original_value = spark.conf.get(key, None)
        spark.conf.set(key, str(value))
        value_stack = _overrides.setdefault((spark, key), {"original": original_value})
        value_stack[token] = str(value)
    try:
        yield
    finally:
        with _overrides_lock:
            del value_stack[token]
            if len(value_stack) == 1:
                del _overrides[spark, key]
            if (latest_value := next(reversed(value_stack.values()))) is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, latest_value)


def use_small_splits(spark: SparkSession) -> AbstractContextManager:
    """Cap the input split size of file scans first executed in this block, so each split fits in task memory.

    By default Spark uses larger splits as a table grows, and cached partitions grow with them.
    """
    key = "spark.sql.files.maxPartitionBytes"
    configured_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            spark.conf.get(key)
        )
    )
    return setting(spark, key, min(configured_bytes, CACHED_SPLIT_BYTES))
