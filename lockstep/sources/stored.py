"""Parquet tables with incremental batch writes that are atomic and idempotent."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.functions.values import is_in_dates, quoted
from lockstep.sources.folders import Folder, Journal, WorkFolder
from lockstep.sources.small import collect_config_rows, create_small_df

# Maps each ISO date to its data files, with paths relative to the table directory.
Manifest = Mapping[str, Sequence[str]]


class BatchTable:
    """An append-only table partitioned by batch ID."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema

    def __len__(self) -> int:
        """Return the number of committed batches."""
        return sum(name.startswith("batch_no=") for name in self.folder.names())

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch unless it is already committed, and return its stored rows."""
        batch_dir = self.folder / f"batch_no={batch_id}"
        if not batch_dir.exists():
            with WorkFolder(self.spark, "_draft", self.folder.path) as staging_dir:
                df.write.parquet((staging_dir / "rows").path)
                (staging_dir / "rows").move_to(batch_dir)
        return self.spark.read.schema(self.schema).parquet(batch_dir.path)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID below ``before``."""
        if before == 0 or not self.folder.exists():
            return create_small_df(self.spark, [], self.schema)
        df = self.spark.read.schema(f"{self.schema}, batch_no bigint").parquet(
            self.folder.path
        )
        return (df if before is None else df.filter(F.col("batch_no") < before)).drop(
            "batch_no"
        )


class DatePartitionedBatchTable:
    """An append-only table that prunes files by date, so reads never list or open unrelated files.

    Batch IDs are consecutive from 0. Each batch commits a cumulative manifest of data files by date.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, date: str):
        self.folder = Folder(spark, path)
        self.schema = schema
        self._date = date
        self._listings = Journal(self.folder / "_batches")

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch unless it is already committed, and return its stored rows."""
        old_manifest = self._listing(batch_id)
        if batch_id >= len(self._listings):
            added_files = _write_by_day(
                df, self._date, WorkFolder(self.folder.spark, "batch", self.folder.path)
            )
            self._listings.write(
                batch_id,
                old_manifest
                | {
                    day: [*old_manifest.get(day, ()), *files]
                    for day, files in added_files.items()
                },
            )
        return _read_files(
            self.folder,
            self.schema,
            _get_manifest_files(self._listing(batch_id + 1))
            - _get_manifest_files(old_manifest),
        )

    def read(self, dates: Sequence[dt.date], before: int) -> DataFrame:
        """Read the rows for the given dates from batches with an ID below ``before``."""
        files = _get_manifest_files(
            _filter_manifest(self._listing(before), map(str, dates))
        )
        return _read_files(self.folder, self.schema, files).filter(
            is_in_dates(self._date, dates)
        )

    def _listing(self, num_batches: int) -> dict[str, Sequence[str]]:
        return self._listings.read(num_batches - 1) if num_batches else {}


class UpsertTable:
    """A table that keeps the latest row per key, as ordered by the ``order_by`` columns.

    The date column must be part of the key. A merge rewrites the affected dates to new files and then commits a
    manifest of each date's current files, so merges are atomic for readers. Concurrent writers are not
    supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        order_by: Sequence[str],
        date: str,
    ):
        if date not in keys:
            raise ValueError(
                f"{date} must be part of the key, or one key could lie in two days"
            )
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self._keys = list(keys)
        self._newest_by = list(order_by)
        self._date = date
        self._day = F.coalesce(
            F.col(date).cast("string"),
            F.raise_error("cannot merge a row without a date"),
        )
        self._listings = Journal(self.folder / "_current")
        self._written: dict[str, WorkFolder] = {}

    def read(self) -> DataFrame:
        return self._read(self._listing(len(self._listings)))

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert rows, keeping the latest per key. Merges are idempotent and order-independent."""
        self._merge(
            updates_df,
            [day for (day,) in updates_df.select(self._day).distinct().collect()],
        )

    def merge_in_turn(self, updates_df: DataFrame, delivery: Column) -> None:
        """Process a backlog with one merge per distinct value of ``delivery``, in ascending order."""
        updates_df = updates_df.persist()
        try:
            delivery_dates_df = (
                updates_df.groupBy(delivery.alias("delivery"))
                .agg(F.collect_set(self._day))
                .orderBy("delivery")
            )
            for delivery_value, affected_dates in collect_config_rows(
                delivery_dates_df, "deliveries"
            ):
                self._merge(
                    updates_df.filter(delivery.eqNullSafe(delivery_value)),
                    affected_dates,
                )
        finally:
            updates_df.unpersist()

    def superseded(self) -> list[str]:
        """Return the data directories that neither the current nor the previous manifest references.

        Each run cleans up its own. Those left by earlier runs should be removed by a retention job between merges.
        """
        version = len(self._listings)
        referenced_dirs = {
            _get_top_level_dir(file)
            for offset in (0, 1)
            for file in _get_manifest_files(self._listing(max(0, version - offset)))
        }
        return [
            name
            for name in self.folder.names()
            if name.startswith("merge-") and name not in referenced_dirs
        ]

    def _merge(self, updates_df: DataFrame, affected_dates: Sequence[str]) -> None:
        if not affected_dates:
            return
        version = len(self._listings)
        old_manifest = self._listing(version)
        output_dir = WorkFolder(self.spark, "merge", self.folder.path)
        self._written[output_dir.name] = output_dir
        merged_df = get_latest_per_key(
            self._read(_filter_manifest(old_manifest, affected_dates)).unionByName(
                updates_df
            ),
            self._keys,
            self._newest_by,
        )
        new_manifest = old_manifest | _write_by_day(
            merged_df.withColumn("_merge", F.lit(output_dir.name)),
            self._date,
            output_dir,
        )
        self._listings.write(version, new_manifest)
        for name in self._written.keys() - map(
            _get_top_level_dir,
            _get_manifest_files(old_manifest) | _get_manifest_files(new_manifest),
        ):
            self._written.pop(name).remove()

    def _listing(self, version: int) -> dict[str, Sequence[str]]:
        return self._listings.read(version - 1) if version else {}

    def _read(self, manifest: Manifest) -> DataFrame:
        """Read the manifest's dates, filtering out other dates in the same files, which may have been superseded."""
        df = _read_files(
            self.folder, f"{self.schema}, _merge string", _get_manifest_files(manifest)
        )
        current_versions_sql = (
            ", ".join(
                f"'{day} {_get_top_level_dir(files[0])}'"
                for day, files in manifest.items()
            )
            or "NULL"
        )
        return df.filter(
            f"concat_ws(' ', {quoted(self._date)}, _merge) IN ({current_versions_sql})"
        ).drop("_merge")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``. Partial aggregation reduces hot keys before the shuffle."""
    value_columns = [name for name in df.columns if name not in keys]
    latest_row = F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("winner")
    return (
        df.groupBy(*keys).agg(latest_row).select(*keys, "winner.*").select(*df.columns)
    )


def _write_by_day(df: DataFrame, date: str, output_dir: WorkFolder) -> Manifest:
    """Write rows clustered by date and return their manifest. Spark coalesces small dates and splits skewed ones."""
    df.hint("rebalance", date).sortWithinPartitions(date).write.mode("append").parquet(
        output_dir.path
    )
    written_df = df.sparkSession.read.schema(df.schema).parquet(output_dir.path)
    manifest = defaultdict(list)
    for day, file_name in (
        written_df.select(F.col(date).cast("string"), "_metadata.file_name")
        .distinct()
        .collect()
    ):
        manifest[day].append(f"{output_dir.name}/{file_name}")
    return manifest


def _read_files(table_dir: Folder, schema: str, files: Iterable[str]) -> DataFrame:
    paths = sorted(f"{table_dir.path}/{file}" for file in files)
    return (
        table_dir.spark.read.schema(schema).parquet(*paths)
        if paths
        else create_small_df(table_dir.spark, [], schema)
    )


def _filter_manifest(manifest: Manifest, dates: Iterable[str]) -> Manifest:
    return {day: manifest[day] for day in dates if day in manifest}


def _get_manifest_files(manifest: Manifest) -> set[str]:
    return {file for files in manifest.values() for file in files}


def _get_top_level_dir(file: str) -> str:
    return file.partition("/")[0]
