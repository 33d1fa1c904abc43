"""Streaming job that incrementally stages a segment's cohorts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from lockstep.operators.cohorts import get_complete_cohort_rows
from lockstep.sources.folders import Folder
from lockstep.sources.small import create_small_df
from lockstep.streaming.base import StreamJob
from lockstep.study import Study

_DATA, _SCHEMA = "cohorts", "schema.json"


class CohortStream(StreamJob):
    """Appends the segment's complete rows to an ORC dataset of cohorts.

    Spark's file sink logs the files of each committed batch, giving exactly-once output across restarts.
    The data is partitioned by cohort only, since partitioning by date would create a small file per date per batch.
    """

    def __init__(
        self, spark: SparkSession, path: str, study: Study, source_schema: str
    ):
        super().__init__(spark, path)
        self._study = study
        if not (Folder(spark, path) / _SCHEMA).exists():
            schema = self._cohorts(create_small_df(spark, [], source_schema)).schema
            Folder(spark, path).write_document(_SCHEMA, schema.toDDL())

    def read(self) -> DataFrame:
        return read_streamed_cohorts(self.spark, self.path)

    def _cohorts(self, observations_df: DataFrame) -> DataFrame:
        return get_complete_cohort_rows(observations_df, self._study).select(
            *self._study.columns, "cohort"
        )

    def _writer(self, observations_df: DataFrame) -> DataStreamWriter:
        writer = self._cohorts(observations_df).writeStream
        return (
            writer.format("orc")
            .partitionBy("cohort")
            .option("path", f"{self.path}/{_DATA}")
        )


def read_streamed_cohorts(spark: SparkSession, path: str) -> DataFrame:
    """Read the rows staged by a :class:`CohortStream`, including ``cohort``. Safe while the stream is running."""
    job_dir = Folder(spark, path)
    schema = job_dir.read_document(_SCHEMA)
    data_dir = job_dir / _DATA
    return (
        spark.read.schema(schema).orc(data_dir.path)
        if data_dir.exists()
        else create_small_df(spark, [], schema)
    )
