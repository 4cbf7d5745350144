"""Base class for streams that write to stored tables with exactly-once semantics."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from placetally.sources.folders import join_path


class TableStream(ABC):
    """A stream that stores its output tables and checkpoint in one folder.

    Writes are idempotent because every table uses the batch ID as its commit ID. After a failure,
    Spark replays the last batch with the same rows, and tables that already committed it skip it.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit one micro-batch of prepared rows to the output tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output committed so far."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` (e.g. '1 minute'), or else ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.write)
            .option("checkpointLocation", self.path("checkpoint"))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last call, and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def path(self, name: str) -> str:
        return join_path(self.folder, name)
