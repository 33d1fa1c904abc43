"""Base class for the streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


class StreamJob(ABC):
    """A restartable streaming job with a dedicated directory for its checkpoint and output."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``5 minutes``), or ``availableNow`` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self._writer(*streams)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, stop the query, and return the stored output."""
        query = self.start(*streams)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output."""

    @abstractmethod
    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations to the input streams and configure its sink."""
