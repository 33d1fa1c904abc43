"""Streaming aggregations that compute monitoring metrics over incoming observations."""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lockstep.functions.values import is_valid_amount
from lockstep.operators.evaluation import get_scored_outcomes
from lockstep.operators.scorecards import apply_scorecards
from lockstep.session import setting
from lockstep.sources.stored import UpsertTable
from lockstep.streaming.base import StreamJob
from lockstep.study import Study

# Use few partitions: the state is small, and each state store partition writes a file per micro-batch.
STATE_PARTITIONS = 4


class _PersistedAggregateStream(StreamJob):
    """A streaming aggregation that upserts its updated groups into a table after each micro-batch.

    The state holds one row per group and the number of groups is bounded by the date range, so late rows never
    need to be dropped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        date: str,
    ):
        super().__init__(spark, path)
        table_schema = f"{schema}, batch_no bigint"
        self._table = UpsertTable(
            spark, f"{path}/figures", table_schema, keys, ["batch_no"], date
        )

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        with setting(self.spark, "spark.sql.shuffle.partitions", STATE_PARTITIONS):
            return super().start(*streams, every=every)

    def read(self) -> DataFrame:
        return self._table.read().drop("batch_no")

    @abstractmethod
    def figures(self, observations_df: DataFrame) -> DataFrame:
        """Compute the aggregate metrics from a streaming or batch DataFrame."""

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = batch_df.withColumn(
            "batch_no", F.lit(batch_id).cast("bigint")
        ).persist()
        try:
            self._table.merge(batch_df)
        finally:
            batch_df.unpersist()

    def _writer(self, observations_df: DataFrame) -> DataStreamWriter:
        return (
            self.figures(observations_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.take_batch)
        )


class ExpectedClosingsStream(_PersistedAggregateStream):
    """Computes the daily rate-locked loan amount expected to close, according to the stored models."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        study: Study,
        models_df: DataFrame,
        by: str,
        amount: str,
    ):
        schema = (
            f"{study.date} date, n_rows bigint, n_scored bigint, expected_amount double"
        )
        super().__init__(spark, path, schema, [study.date], study.date)
        self._study = study
        self._models = models_df
        self._by = by
        self._amount = amount

    def figures(self, observations_df: DataFrame) -> DataFrame:
        scored_df = apply_scorecards(
            observations_df.filter(is_valid_amount(self._amount)),
            self._models,
            self._study,
            self._by,
        )
        return scored_df.groupBy(self._study.date).agg(
            F.count("*").alias("n_rows"),
            F.count("probability").alias("n_scored"),
            F.coalesce(
                F.sum(F.col("probability") * F.col(self._amount)), F.lit(0.0)
            ).alias("expected_amount"),
        )


class CloseRateMonitor(_PersistedAggregateStream):
    """Compares predicted and actual closings per group and week.

    ``alert`` is set for a week with at least ``min_rows`` rows whose closings are more than ``z_threshold`` standard
    deviations from the ``score`` column's prediction. Rows loaded over ``late_days`` after their date count as late.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        study: Study,
        by: str,
        score: str,
        min_rows: int = 20,
        z_threshold: float = 3.0,
        late_days: int = 7,
    ):
        schema = (
            f"{by} string, week_start date, n_rows bigint, n_late bigint, n_closed bigint, expected_closed double,"
            " alert boolean"
        )
        super().__init__(spark, path, schema, [by, "week_start"], "week_start")
        self._study = study
        self._by = by
        self._score = score
        self._least_rows = min_rows
        self._sigmas = z_threshold
        self._late_days = late_days

    def figures(self, observations_df: DataFrame) -> DataFrame:
        study, p = self._study, F.col("probability")
        n_closed = F.count_if(F.col(study.label) == 1)
        is_anomalous = F.abs(n_closed - F.sum(p)) > self._sigmas * F.sqrt(
            F.sum(p * (1 - p))
        )
        return (
            get_scored_outcomes(observations_df, study, self._score)
            .groupBy(self._by, F.trunc(study.date, "week").alias("week_start"))
            .agg(
                F.count("*").alias("n_rows"),
                F.count_if(
                    F.datediff(F.col("loaded_at").cast("date"), study.date)
                    > self._late_days
                ).alias("n_late"),
                n_closed.alias("n_closed"),
                F.sum(p).alias("expected_closed"),
                ((F.count("*") >= self._least_rows) & is_anomalous).alias("alert"),
            )
        )
