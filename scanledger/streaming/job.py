"""Base class for streaming jobs: checkpointing, triggers and tables updated by each micro-batch."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from scanledger.scratch import scratch_scope
from scanledger.session import shuffles_sized_to_cluster
from scanledger.sources.tables import Table

Clock = Callable[[], datetime]


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under `folder`.

    Each micro-batch writes only the rows it changes. On restart, Spark replays the last unfinished batch, so
    `commit` must be idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, source: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every `interval` (e.g. "1 minute"). If unset, process available data and stop."""
        with scratch_scope(self.spark):
            self.prepare()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(source)
            .writeStream.outputMode("update")
            .foreachBatch(self._commit_and_tidy)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        with shuffles_sized_to_cluster(self.spark):
            return writer.start()

    def drain(self, source: DataFrame) -> DataFrame:
        """Process all available data and return the `result`."""
        self.start(source).awaitTermination()
        return self.result()

    def prepare(self) -> None:
        """Write any initial state before the query starts."""

    def transform(self, source: DataFrame) -> DataFrame:
        """Apply the streaming transformations. New and updated output rows are passed to `commit`."""
        return source

    @abstractmethod
    def commit(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last micro-batch."""

    def table(
        self,
        name: str,
        schema: StructType,
        key: Sequence[str] = (),
        indexed: bool = False,
    ) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", schema, key, indexed=indexed)

    def _commit_and_tidy(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.commit(batch, batch_id)
