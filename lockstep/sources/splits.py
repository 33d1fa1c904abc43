"""Repartitioning to limit cached partition size when source files cannot be read in small splits."""

import math
import re
from collections import defaultdict
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructType

from lockstep import session
from lockstep.functions.values import quoted
from lockstep.sources.folders import Folder

# Skipping files with these extensions avoids a directory listing for each date partition of a staged table.
_NON_PARQUET_EXTENSIONS = (".orc", ".avro", ".csv", ".json", ".txt")
_PARQUET_MAGIC = b"PAR1"


def repartition_large_row_groups(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it is read from large Parquet row groups; otherwise return the same DataFrame.

    A row group is read by a single task regardless of split size, so :func:`~lockstep.session.use_small_splits` alone
    does not bound cached partition size. Rows are shuffled into as many partitions as small splits would have produced.
    """
    file_sizes = _get_file_sizes(df)
    max_bytes = 2 * session.CACHED_SPLIT_BYTES
    large_files = [
        path
        for path, size in file_sizes.items()
        if size > max_bytes and _is_parquet(df.sparkSession, path)
    ]
    if (
        not large_files
        or _estimate_max_split_bytes(df.sparkSession, large_files) <= max_bytes
    ):
        return df
    # Unlike round-robin partitioning, hashing avoids sorting a whole row group. The partition ID spreads duplicate rows.
    hash_columns = [
        quoted(field.name)
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
    ]
    num_partitions = math.ceil(sum(file_sizes.values()) / session.CACHED_SPLIT_BYTES)
    return df.repartition(
        num_partitions, F.xxhash64(F.spark_partition_id(), *hash_columns)
    )


def _get_file_sizes(df: DataFrame) -> dict[str, int]:
    """Return the size in bytes of each input file that may be Parquet, listing each directory once."""
    names_by_folder = defaultdict(set)
    # Use a copy: inputFiles() finalises a DataFrame's query plan, which would then bypass a cache created later.
    for uri in df.select("*").inputFiles():
        folder, _, name = unquote(uri).rpartition("/")
        if not name.endswith(_NON_PARQUET_EXTENSIONS):
            names_by_folder[folder].add(name)
    return {
        f"{folder}/{name}": size
        for folder in names_by_folder
        for name, size in Folder(df.sparkSession, folder).sizes().items()
        if name in names_by_folder[folder]
    }


def _is_parquet(spark: SparkSession, path: str) -> bool:
    """Detect Parquet by extension, falling back to magic bytes because Hive and Trino write files without one."""
    folder, _, name = path.rpartition("/")
    return (
        name.endswith(".parquet")
        or Folder(spark, folder).last_bytes(name, len(_PARQUET_MAGIC)) == _PARQUET_MAGIC
    )


def _estimate_max_split_bytes(spark: SparkSession, paths: Iterable[str]) -> float:
    """Estimate the most bytes that any one small split reads from these Parquet files. No data columns are read."""
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    with session.use_small_splits(spark):
        files_df = spark.read.schema(StructType()).parquet(*escaped_paths)
        metadata_df = files_df.select(
            "_metadata.file_path", "_metadata.file_size", "_metadata.file_block_start"
        )
        split_counts_df = metadata_df.groupBy(*metadata_df.columns).count()
        max_share_df = split_counts_df.groupBy("file_path", "file_size").agg(
            (F.max("count") / F.sum("count")).alias("share")
        )
        return (
            max_share_df.agg(F.max(F.col("share") * F.col("file_size"))).first()[0] or 0
        )
