"""Streaming job that incrementally trains a model on incoming labelled observations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lockstep.functions.values import is_finite, is_valid_label, magnitude
from lockstep.models.incremental import (
    IncrementalModel,
    order_of_magnitude,
    magnitude_bucket,
)
from lockstep.models.packed import PackedRows
from lockstep.sources.folders import Folder, Journal
from lockstep.sources.small import create_small_df
from lockstep.streaming.base import StreamJob


class ModelRefreshStream(StreamJob):
    """Updates a logistic regression from each micro-batch, using summary statistics in place of earlier rows.

    After each batch, the weights and summary statistics are committed together under ``models`` as one JSON
    document keyed by batch ID. A batch whose document already exists has been trained on and is skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        variables: Sequence[str],
        label: str = "label",
    ):
        super().__init__(spark, path)
        self._variables = variables
        self._label = label
        self._published = Journal(Folder(spark, f"{path}/models"))

    def current(self) -> IncrementalModel:
        num_batches = len(self._published)
        return (
            IncrementalModel.from_document(self._published.read(num_batches - 1))
            if num_batches
            else IncrementalModel()
        )

    def read(self) -> DataFrame:
        """Return each term's weight and the training row count. Empty until both classes have been seen."""
        state = self.current()
        rows = (
            [(*term, state.rows) for term in state.model.terms()] if state.model else []
        )
        return create_small_df(
            self.spark, rows, "term string, weight double, n_rows bigint"
        )

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < len(self._published):
            return
        mode_exprs = (
            F.mode(order_of_magnitude(F.col(name)), deterministic=True)
            for name in self._variables
        )
        typical_orders = [order or 0 for order in batch_df.agg(*mode_exprs).first()]
        group_columns = {
            "_outcome": F.col(self._label).cast("int"),
            "_region": magnitude_bucket(self._variables, typical_orders),
        }
        with PackedRows(
            batch_df.withColumns(group_columns),
            self._variables,
            self._label,
            by=list(group_columns),
        ) as packed_rows:
            self._published.write(
                batch_id, self.current().learn(packed_rows).to_document()
            )

    def _writer(self, observations_df: DataFrame) -> DataStreamWriter:
        valid_df = observations_df.filter(
            is_valid_label(self._label) & is_finite(magnitude(self._variables))
        )
        return valid_df.select(*self._variables, self._label).writeStream.foreachBatch(
            self.take_batch
        )
