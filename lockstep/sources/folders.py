"""Directory and checkpoint utilities for Hadoop-compatible file systems and the cluster's shared scratch space."""

from __future__ import annotations

import bisect
import json
import tempfile
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors.

    It must be configured on a cluster. Only local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lockstep-"))
    return sc.getCheckpointDir()


def checkpoint_to_shared_dir(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory, so all readers see the same result even after executor loss.

    Upstream shuffle files are cleaned up immediately, since the checkpoint truncates the lineage.
    """
    spark = df.sparkSession
    shared_dir = get_shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir)
    df_copy = df.select("*")
    checkpointed_df = df_copy.checkpoint()
    df_copy._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed_df


class CheckpointManager:
    """Context manager that checkpoints intermediate results and deletes their files on exit."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, Folder] = {}

    def write(self, df: DataFrame) -> DataFrame:
        checkpointed_df = checkpoint_to_shared_dir(df)
        path = (
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        self._folders[checkpointed_df] = Folder(df.sparkSession, path)
        return checkpointed_df

    def remove(self, checkpointed_df: DataFrame) -> None:
        """Delete a managed checkpoint without waiting for the context to exit."""
        folder = self._folders.pop(checkpointed_df)
        folder._file_system.delete(folder._hadoop_path, True)

    def __enter__(self) -> CheckpointManager:
        return self

    def __exit__(self, *_: object) -> None:
        for checkpointed_df in list(self._folders):
            self.remove(checkpointed_df)


class Folder:
    """A handle to a directory that may not exist yet. It exposes no delete operations."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def mounted_path(self) -> str | None:
        """The local path that tasks can open directly, or None if the URI scheme is not ``file``."""
        uri = self._file_system.makeQualified(self._hadoop_path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def sizes(self) -> dict[str, int]:
        """Return the size in bytes of each entry, keyed by name."""
        return {
            entry.getPath().getName(): entry.getLen()
            for entry in self._file_system.listStatus(self._hadoop_path)
        }

    def last_bytes(self, name: str, num_bytes: int) -> bytes:
        """Read the last ``num_bytes`` bytes of a file, or the whole file if it is shorter."""
        path = (self / name)._hadoop_path
        stream = self._file_system.open(path)
        try:
            stream.seek(
                max(0, self._file_system.getFileStatus(path).getLen() - num_bytes)
            )
            return bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._hadoop_path)
        )

    def move_to(self, target: Folder) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def write_document(self, name: str, content: Any) -> None:
        """Write a small JSON file atomically, failing if it already exists."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def read_document(self, name: str) -> Any:
        stream = self._file_system.open((self / name)._hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()


class WorkFolder(Folder):
    """A new, uniquely named working directory. This is the only kind of directory that the library deletes."""

    def __init__(self, spark: SparkSession, prefix: str, parent: str | None = None):
        super().__init__(
            spark, f"{parent or get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
        )
        self._file_system.mkdirs(self._hadoop_path)

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)

    def __enter__(self) -> WorkFolder:
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()


class Journal:
    """An append-only log of JSON entries that persists a job's state so that a later run can resume."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def __len__(self) -> int:
        """Count the entries by binary search, since listing a stream's journal would get slower with every batch."""
        upper_bound = 1
        while not self._lacks(upper_bound - 1):
            upper_bound *= 2
        return bisect.bisect_left(
            range(upper_bound), True, lo=upper_bound // 2, key=self._lacks
        )

    def write(self, index: int, content: Any) -> None:
        """Append an entry at ``index``, which must be the next one. Fails if another writer has already written it."""
        self.folder.write_document(_format_entry_name(index), content)

    def read(self, index: int) -> Any:
        return self.folder.read_document(_format_entry_name(index))

    def _lacks(self, index: int) -> bool:
        return not (self.folder / _format_entry_name(index)).exists()


def _format_entry_name(index: int) -> str:
    return f"{index:010d}.json"
