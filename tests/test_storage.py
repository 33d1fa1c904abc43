"""Tests for staging tables, upsert and batch tables, and storage utilities."""

import datetime as dt
import itertools
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lockstep.sources.folders import (
    CheckpointManager,
    Folder,
    Journal,
    WorkFolder,
    get_shared_dir,
)
from lockstep.sources.small import (
    broadcast_if_small,
    collect_config_rows,
    create_small_df,
)
from lockstep.sources.staging import (
    StagedCohorts,
    StagingArea,
    repartition_by_day,
    staged_tables,
)
from lockstep.sources.stored import BatchTable, UpsertTable, DatePartitionedBatchTable
from tests.support.results import assert_rows_equal

JAN, FEB, MAR = (dt.date(2019, month, 1) for month in (1, 2, 3))


def cohort_rows(spark, *rows):
    return create_small_df(
        spark,
        [("train", *row) for row in rows],
        "cohort string, x int, observation_dt date",
    )


def numbers(spark, *values):
    return create_small_df(spark, [(value,) for value in values], "x int")


def make_failing_df(spark):
    return spark.range(1).select(F.raise_error("broken input").cast("int").alias("x"))


def test_restaging_overwrites_all_partitions(spark, tmp_path):
    with StagingArea(spark, "Again & again", parent=str(tmp_path)) as area:
        area.stage(cohort_rows(spark, (1, JAN), (2, FEB)), ["train"])
        assert area.stage(
            cohort_rows(spark, (3, FEB), (3, FEB)), ["train", "test"]
        ) == {"train": 2, "test": 0}
        assert_rows_equal(area.read_all(), [("train", 3, FEB)] * 2)


def test_failed_run_drops_only_its_own_tables(spark, tmp_path):
    (tmp_path / "unrelated.txt").touch()
    with StagingArea(spark, "shared name", parent=str(tmp_path)) as other_area:
        other_area.stage(cohort_rows(spark, (1, JAN)), ["train"])
        with pytest.raises(KeyError), StagingArea(
            spark, "shared name", parent=str(tmp_path)
        ) as area:
            area.stage(cohort_rows(spark, (2, JAN)), ["train"])
            assert len(staged_tables(spark, "shared name")) == 2
            raise KeyError
        assert area.leftovers() == []
        assert_rows_equal(other_area.read("train"), [(1, JAN)])
    assert [path.name for path in tmp_path.iterdir()] == ["unrelated.txt"]


def test_refresh_is_idempotent_and_rewrites_only_affected_partitions(spark, tmp_path):
    source_df = cohort_rows(spark, (1, JAN), (2, FEB), (3, FEB), (4, MAR))
    with StagingArea(spark, "refresh", parent=str(tmp_path)) as area:
        area.stage(source_df.filter("x < 3"), ["train"])
        spark.catalog.cacheTable(area.tables["train"])
        assert area.read("train").count() == 2
        january_files = list(tmp_path.rglob(f"observation_dt={JAN}/*.orc"))
        for _ in range(2):
            assert area.refresh("train", source_df, source_df.filter("x >= 3")) == [
                FEB,
                MAR,
            ]
            assert_rows_equal(area.read_all(), source_df.collect())
        assert (
            list(tmp_path.rglob(f"observation_dt={JAN}/*.orc")) == january_files != []
        )


def test_staging_area_reopens_without_catalog_entry(spark, tmp_path):
    df = cohort_rows(spark, (1, JAN), (2, FEB))
    with StagingArea(spark, "reopened", parent=str(tmp_path / "it's here")) as area:
        area.stage(cohort_rows(spark, (9, MAR)), ["train", "test"])
        area.stage(df, ["train"])
        spark.sql(f"DROP TABLE {area.tables['train']}")
        assert_rows_equal(
            StagedCohorts.reopen(spark, area.folder.path).read_all(), df.collect()
        )
    assert area.leftovers() == []
    with pytest.raises(FileNotFoundError):
        StagedCohorts.reopen(spark, area.folder.path)


def test_skewed_day_of_duplicate_rows_is_split_across_partitions(spark):
    df = spark.range(0, 9000, numPartitions=64).select(F.lit(JAN).alias("day"))
    partition_sizes_df = (
        repartition_by_day(df, "day", {JAN: 9000})
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert (
        partition_sizes_df.agg(F.max("count")).first()[0] < 9000
        or spark.sparkContext.defaultParallelism == 1
    )


def make_current_table(spark, path):
    return UpsertTable(
        spark,
        str(path),
        "loan int, day date, version int, x int",
        ["loan", "day"],
        ["version"],
        "day",
    )


def merge(table, *rows):
    table.merge(create_small_df(table.spark, rows, table.schema))


def test_merge_is_order_independent_and_idempotent(spark, tmp_path):
    batches = [
        [(1, JAN, 1, 10), (None, JAN, 1, 5)],
        [(1, JAN, 2, None), (1, FEB, 1, 30)],
        [(None, JAN, 3, 6)],
    ]
    for index, permutation in enumerate(
        itertools.islice(itertools.permutations(batches), 0, None, 5)
    ):
        table = make_current_table(spark, tmp_path / str(index))
        for batch in (*permutation, permutation[0], []):
            merge(table, *batch)
        assert_rows_equal(
            table.read(), [(1, JAN, 2, None), (1, FEB, 1, 30), (None, JAN, 3, 6)]
        )


def test_interrupted_merge_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    merge(make_current_table(spark, tmp_path), (1, JAN, 1, 10))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Journal, "write", lambda *_: 1 / 0)
        merge(make_current_table(spark, tmp_path), (1, JAN, 2, 20), (2, FEB, 1, 1))
    assert_rows_equal(make_current_table(spark, tmp_path).read(), [(1, JAN, 1, 10)])


def test_superseded_merges_are_deleted_only_for_current_run(spark, tmp_path):
    merge(make_current_table(spark, tmp_path), (1, JAN, 0, 0))
    (previous_run_dir,) = tmp_path.glob("merge-*")
    table = make_current_table(spark, tmp_path)
    for version in range(1, 5):
        merge(table, (1, JAN, version, version))
    assert previous_run_dir.exists() and table.superseded() == [previous_run_dir.name]
    assert len(list(tmp_path.glob("merge-*"))) == 3


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = make_current_table(spark, tmp_path)
    january_rows = [(1, JAN.replace(day=day), 1, day) for day in range(1, 31)]
    merge(table, *january_rows)
    existing_dirs = set(tmp_path.glob("merge-*"))
    merge(table, (1, JAN, 2, 0))
    (new_dir,) = set(tmp_path.glob("merge-*")) - existing_dirs
    assert spark.read.parquet(str(new_dir)).count() == 1
    assert_rows_equal(table.read(), [(1, JAN, 2, 0), *january_rows[1:]])


def test_read_by_date_prunes_other_partitions(spark, tmp_path):
    table = DatePartitionedBatchTable(spark, str(tmp_path), "day date, x int", "day")
    days = [*(JAN.replace(day=day) for day in range(1, 30)), JAN]
    for batch_id, day in [*enumerate(days), (29, FEB)]:
        stored_df = table.append(
            batch_id, create_small_df(spark, [(day, batch_id)], table.schema)
        )
    assert_rows_equal(stored_df, [(JAN, 29)])
    assert len(table.read([JAN], before=30).inputFiles()) == 2
    assert_rows_equal(table.read([JAN, FEB], before=29), [(JAN, 0)])


def test_checkpoints_are_deleted_on_context_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    with CheckpointManager() as checkpoints:
        assert checkpoints.write(spark.range(9).repartition(2)).count() == 9
        assert len(set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints) == 1
    assert not set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "table"), "x int")
    assert table.read().count() == 0
    table.append(0, numbers(spark, 1, 1))
    with pytest.raises(PySparkException):
        table.append(1, make_failing_df(spark))
    for _ in range(2):
        table.append(1, numbers(spark, 2))
    assert_rows_equal(table.read(), [(1,), (1,), (2,)])
    assert_rows_equal(table.read(before=1), [(1,), (1,)])


def test_journal_counts_entries_and_rejects_overwrites(spark, tmp_path):
    journal = Journal(Folder(spark, str(tmp_path / "journal")))
    for entry_id in range(10):
        assert len(journal) == entry_id
        journal.write(entry_id, {"entry": entry_id})
    with pytest.raises(FileExistsError):
        journal.write(9, "again")
    assert (len(journal), journal.read(9)) == (10, {"entry": 9})


def test_work_folder_is_created_in_checkpoint_dir(spark):
    with WorkFolder(spark, "trial") as work_folder:
        assert Path(work_folder.path).parent == Path(
            spark.conf.get("spark.checkpoint.dir")
        )
        assert Path(work_folder.path).is_dir()
    assert not work_folder.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(fake_spark)


def test_collect_and_broadcast_enforce_row_limits(spark):
    df = spark.range(5)
    assert len(collect_config_rows(df, "rules", limit=5)) == 5
    with pytest.raises(ValueError, match="at most 4 rules"):
        collect_config_rows(df, "rules", limit=4)
    assert broadcast_if_small(df, limit=4) is df
    assert_rows_equal(broadcast_if_small(df, limit=5), df.collect())
