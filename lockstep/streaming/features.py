"""Streaming jobs that ingest feature feeds and join them to a stream of observations."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lockstep.sources.deliveries import FeatureFeed, FileFeed
from lockstep.sources.stored import BatchTable, UpsertTable, DatePartitionedBatchTable
from lockstep.streaming.base import StreamJob


class FeedUpsertStream(StreamJob):
    """Upserts the latest record per loan and date from a stream of ``line_id`` and ``raw_line``.

    The record with the highest ``line_id`` is kept, regardless of arrival order. Rejected lines go to ``quarantine``.
    """

    def __init__(self, spark: SparkSession, path: str, delivery: FileFeed):
        super().__init__(spark, path)
        self._delivery = delivery
        self._columns = [*delivery.keys, "line_id", *delivery.features]
        schema = f"{delivery.key_schema}, line_id bigint, {delivery.feature_schema}"
        self._records = UpsertTable(
            spark, f"{path}/records", schema, delivery.keys, ["line_id"], delivery.date
        )
        self.quarantine = BatchTable(
            spark,
            f"{path}/quarantine",
            "line_id bigint, raw_line string, verdict string",
        )

    def read(self) -> DataFrame:
        return self._records.read()

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = self._delivery.parse(
            batch_df.select("line_id", "raw_line")
        ).persist()
        try:
            self.quarantine.append(
                batch_id,
                parsed_df.filter("verdict != 'ok'").select(
                    "line_id", "raw_line", "verdict"
                ),
            )
            self._records.merge(
                parsed_df.filter("verdict = 'ok'").select(*self._columns)
            )
        finally:
            parsed_df.unpersist()

    def _writer(self, lines_df: DataFrame) -> DataStreamWriter:
        return lines_df.writeStream.foreachBatch(self.take_batch)


class FeatureJoinStream(StreamJob):
    """Joins a stream of observations to a stream of raw feature records on loan and date.

    Rows match only if ``loaded_at`` and ``received_at`` are at most ``patience`` apart. Redelivered records
    are deduplicated by ``record_id``.

    Spark's built-in stream-stream join must either drop rows behind a watermark or keep every row in its state
    store. This job stores the history in Parquet tables instead. Each micro-batch reads only the files for its own
    dates and runs a regular batch join against them, so adaptive query execution can split skewed keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        delivery: FeatureFeed,
        patience: dt.timedelta,
        label: str = "label",
    ):
        super().__init__(spark, path)
        self._delivery = delivery
        self._patience = patience
        self._label = label
        key_schema = delivery.key_schema
        payload_schema = f"record_id bigint, {delivery.feature_schema}"
        labelled_schema = f"{key_schema}, {label} double"
        observation_schema = f"{labelled_schema}, loaded_at timestamp_ntz"
        record_schema = f"{key_schema}, {payload_schema}, received_at timestamp_ntz"
        self._observations = DatePartitionedBatchTable(
            spark, f"{path}/observations", observation_schema, delivery.date
        )
        self._records = DatePartitionedBatchTable(
            spark, f"{path}/records", record_schema, delivery.date
        )
        self._pairs = BatchTable(
            spark, f"{path}/pairs", f"{labelled_schema}, {payload_schema}"
        )

    def read(self) -> DataFrame:
        return self._pairs.read()

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store a micro-batch and its new join matches. Only earlier batches are read, so retries are idempotent."""
        feed = self._delivery
        is_record = F.col("record_id").isNotNull()
        batch_df = batch_df.persist()
        try:
            dates = [day for (day,) in batch_df.select(feed.date).distinct().collect()]
            prior_observations_df = self._observations.read(dates, before=batch_id)
            prior_records_df = self._records.read(dates, before=batch_id)
            observations_df = batch_df.filter(~is_record).select(
                *prior_observations_df.columns
            )
            records_df = (
                batch_df.filter(is_record).select(*prior_records_df.columns).distinct()
            )
            observations_df = self._observations.append(batch_id, observations_df)
            records_df = self._records.append(
                batch_id, records_df.join(prior_records_df, "record_id", "left_anti")
            )
        finally:
            batch_df.unpersist()
        joined_df = self._pair(
            observations_df, prior_records_df.unionByName(records_df)
        ).unionByName(self._pair(prior_observations_df, records_df))
        self._pairs.append(batch_id, joined_df)

    def _pair(self, observations_df: DataFrame, records_df: DataFrame) -> DataFrame:
        feed = self._delivery
        within_tolerance = F.abs(F.col("loaded_at") - F.col("received_at")) <= F.lit(
            self._patience
        )
        joined_df = observations_df.join(records_df, feed.keys).filter(within_tolerance)
        return joined_df.select(*feed.keys, self._label, "record_id", *feed.features)

    def _writer(
        self, observations_df: DataFrame, raw_features_df: DataFrame
    ) -> DataStreamWriter:
        feed = self._delivery
        labels_df = _select_with_event_time(
            observations_df, [*feed.keys, self._label], "loaded_at"
        )
        records_df = _select_with_event_time(
            feed.typed(raw_features_df),
            [*feed.keys, "record_id", *feed.features],
            "received_at",
        )
        combined_df = labels_df.unionByName(
            records_df, allowMissingColumns=True
        ).filter(feed.has_keys())
        return combined_df.writeStream.foreachBatch(self.take_batch)


def _select_with_event_time(
    df: DataFrame, columns: Sequence[str], event_time_col: str
) -> DataFrame:
    return df.select(*columns, F.col(event_time_col).cast("timestamp_ntz"))
