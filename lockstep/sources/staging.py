"""Staging of cohorts as date-partitioned ORC tables scoped to a single run."""

from __future__ import annotations

import datetime as dt
import logging
import math
import re
import uuid
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from functools import partial, reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.functions.values import is_in_dates, quoted, sql_string_literal
from lockstep.session import run_concurrently, setting, use_small_splits
from lockstep.sources.folders import Folder, Journal, WorkFolder
from lockstep.sources.splits import repartition_large_row_groups
from lockstep.study import Period

log = logging.getLogger(__name__)

# Each write task sorts its rows by date, using about eight bytes per value.
VALUES_PER_WRITE_TASK = 24_000_000

_CONTENTS = "_contents"
_TABLE_OPTIONS = {
    # Allows a refresh to overwrite individual date partitions.
    "partitionOverwriteMode": "dynamic",
    # ORC allocates several buffers of this size per column and file. The default uses about 60 MB per date partition.
    "orc.compress.size": "16384",
    "compression": "snappy",
}


class StagedCohorts:
    """Read-only access to staged catalog tables, keyed by cohort name and partitioned by ``date``."""

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, str],
        date: str = "observation_dt",
    ):
        self.spark = spark
        self.tables = dict(tables)
        self.date = date

    @staticmethod
    def reopen(spark: SparkSession, path: str) -> StagedCohorts:
        """Open the cohorts in a :class:`StagingArea` directory, registering any tables missing from the catalog."""
        journal = Journal(Folder(spark, path) / _CONTENTS)
        if not journal:
            raise FileNotFoundError(f"nothing is staged under {path}")
        manifest = journal.read(len(journal) - 1)
        for table, (location, schema) in manifest["places"].items():
            if not spark.catalog.tableExists(table):
                ddl = f"CREATE TABLE {table} ({schema}) USING orc PARTITIONED BY ({quoted(manifest['date'])})"
                spark.sql(f"{ddl} LOCATION {sql_string_literal(f'{path}/{location}')}")
                with _limit_listing_parallelism(spark):
                    spark.catalog.recoverPartitions(table)
        return StagedCohorts(spark, manifest["tables"], manifest["date"])

    def read(
        self, cohort: str, columns: Sequence[str] = ("*",), period: Period | None = None
    ) -> DataFrame:
        """Read a cohort's table, pruning partitions to ``period`` if given."""
        df = self.spark.table(self.tables[cohort])
        return (df.filter(period.contains(self.date)) if period else df).select(
            *columns
        )

    def read_all(
        self,
        columns: Sequence[str] = ("*",),
        periods: Mapping[str, Period] | None = None,
    ) -> DataFrame:
        """Union all tables with a ``cohort`` column, filtering each to its entry in ``periods`` if it has one."""
        cohort_dfs = (
            self.read(cohort, columns, (periods or {}).get(cohort)).select(
                F.lit(cohort).alias("cohort"), "*"
            )
            for cohort in self.tables
        )
        return reduce(DataFrame.unionByName, cohort_dfs)


class StagingArea(StagedCohorts):
    """A set of uniquely named catalog tables stored under one new directory.

    When used as a context manager, it drops the tables and deletes their files on both success and failure.

    Args:
        run_name: included in the table names to make them identifiable in the catalog.
        date: the date column that every table is partitioned by.
        parent: the parent directory; defaults to the cluster's shared scratch directory.
        database: the database to register the tables in; defaults to the current database.
    """

    def __init__(
        self,
        spark: SparkSession,
        run_name: str,
        date: str = "observation_dt",
        parent: str | None = None,
        database: str | None = None,
    ):
        super().__init__(spark, {}, date)
        self.folder = WorkFolder(spark, "staging", parent)
        self._places: dict[str, tuple[str, str]] = {}
        self._prefix = f"staged_{_sanitise_identifier(run_name)}_{uuid.uuid4().hex}"
        self._database = database

    def __enter__(self) -> StagingArea:
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()

    def stage(self, df: DataFrame, cohorts: Sequence[str]) -> dict[str, int]:
        """Write each of ``cohorts`` to its own table and return the row count per cohort.

        The source is scanned once. Staging a cohort again overwrites its table.
        """
        df = repartition_large_row_groups(
            self._dated(df).filter(F.col("cohort").isin(*cohorts))
        )
        # This storage level is serialised and therefore compressed. The default uses eight bytes per double, even for flags.
        df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            daily_counts = {cohort: {} for cohort in cohorts}
            with use_small_splits(self.spark):
                for cohort, day, count in (
                    df.groupBy("cohort", self.date).count().collect()
                ):
                    daily_counts[cohort][day] = count

            def write_cohort(cohort: str) -> None:
                self._write(
                    cohort,
                    df.filter(F.col("cohort") == cohort).drop("cohort"),
                    daily_counts[cohort],
                )

            with _limit_listing_parallelism(self.spark):
                run_concurrently(self.spark, write_cohort, cohorts)
        finally:
            df.unpersist()
        journal = Journal(self.folder / _CONTENTS)
        journal.write(
            len(journal),
            {"date": self.date, "tables": self.tables, "places": self._places},
        )
        row_counts = {
            cohort: sum(counts.values()) for cohort, counts in daily_counts.items()
        }
        log.info(
            "staged %s",
            ", ".join(
                f"{count} rows as {self.tables[cohort]}"
                for cohort, count in row_counts.items()
            ),
        )
        return row_counts

    def refresh(self, cohort: str, df: DataFrame, arrivals: DataFrame) -> list[dt.date]:
        """Rebuild from ``df`` the partitions whose dates appear in ``arrivals``, and return those dates.

        Whole partitions are overwritten, so the refresh is idempotent. Files in other partitions are untouched.
        """
        table = self.tables[cohort]
        affected_dates = sorted(
            day
            for (day,) in self._dated(arrivals).select(self.date).distinct().collect()
        )
        if affected_dates:
            updates_df = (
                self._dated(df)
                .filter(is_in_dates(self.date, affected_dates))
                .select(*self.spark.table(table).columns)
            )
            daily_counts = dict(updates_df.groupBy(self.date).count().collect())
            with _limit_listing_parallelism(self.spark):
                repartition_by_day(
                    updates_df, self.date, daily_counts
                ).write.insertInto(table, overwrite=True)
                self.spark.catalog.refreshTable(table)
                self._list_files(table)
        return affected_dates

    def remove(self) -> None:
        """Drop the tables and delete their files. Failures are logged, so they neither stop cleanup nor mask a job error."""
        drop_steps = [
            partial(self.spark.sql, f"DROP TABLE IF EXISTS {table}")
            for table in self.tables.values()
        ]
        for cleanup_step in (*drop_steps, self.folder.remove):
            try:
                cleanup_step()
            except Exception:
                log.exception(
                    "could not remove all that was staged under %s", self.folder.path
                )

    def leftovers(self) -> list[str]:
        """List the staging tables and directory that still exist."""
        tables = [
            table
            for table in self.tables.values()
            if self.spark.catalog.tableExists(table)
        ]
        return [*tables, self.folder.path] if self.folder.exists() else tables

    def _dated(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.date, F.col(self.date).cast("date"))

    def _write(
        self, cohort: str, df: DataFrame, daily_counts: Mapping[dt.date, int]
    ) -> None:
        if cohort != _sanitise_identifier(cohort):
            raise ValueError(
                f"a staged cohort's name takes lower-case letters, digits and underscores, not {cohort!r}"
            )
        table_name = f"{self._prefix}_{cohort}"
        self.tables[cohort] = (
            f"{quoted(self._database)}.{table_name}" if self._database else table_name
        )
        location = self.folder / f"{cohort}-{uuid.uuid4().hex[:8]}"
        writer = repartition_by_day(df, self.date, daily_counts).write.options(
            **_TABLE_OPTIONS
        )
        writer.saveAsTable(
            self.tables[cohort],
            format="orc",
            mode="overwrite",
            partitionBy=self.date,
            path=location.path,
        )
        self._places[self.tables[cohort]] = (
            location.name,
            df.schema.toNullable().toDDL(),
        )
        self._list_files(self.tables[cohort])

    def _list_files(self, table: str) -> None:
        """Warm Spark's file listing cache for the table, so subsequent reads can reuse it."""
        self.spark.table(table).inputFiles()


def staged_tables(spark: SparkSession, run_name: str) -> list[str]:
    """List the staging tables for ``run_name`` that still exist in the current database."""
    return [
        row.tableName
        for row in spark.sql(
            f"SHOW TABLES LIKE 'staged_{_sanitise_identifier(run_name)}_*'"
        ).collect()
    ]


def repartition_by_day(
    df: DataFrame, date: str, daily_counts: Mapping[dt.date, int]
) -> DataFrame:
    """Repartition for a date-partitioned write: one file per day, with skewed days salted across several tasks."""
    total_rows = sum(daily_counts.values())
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        num_cores, math.ceil(total_rows * len(df.columns) / VALUES_PER_WRITE_TASK)
    )
    skewed_day_buckets = {
        day: math.ceil(2 * count * num_partitions / total_rows)
        for day, count in daily_counts.items()
        if 2 * count * num_partitions > total_rows
    }
    if not skewed_day_buckets:
        return df.repartition(num_partitions, date)
    first_day = min(skewed_day_buckets)
    buckets_by_offset = (
        skewed_day_buckets.get(first_day + dt.timedelta(offset), 1)
        for offset in range((max(skewed_day_buckets) - first_day).days + 1)
    )
    num_buckets = F.get(
        F.expr(f"array({', '.join(map(str, buckets_by_offset))})"),
        F.datediff(date, F.lit(first_day)),
    )
    # Include the input partition ID in the hash to spread duplicate rows across salt buckets.
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), df.columns[0]), num_buckets)
    return df.repartition(num_partitions, date, salt)


def _limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Cap partition discovery parallelism. The default of one task per directory takes longer than reading the data."""
    num_cores = spark.sparkContext.defaultParallelism
    return setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", num_cores
    )


def _sanitise_identifier(text: str) -> str:
    return re.sub(r"[^a-z0-9_]", "_", text.lower())[:40]
