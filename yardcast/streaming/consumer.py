"""Base class for stream consumers: query startup, checkpoint recovery and triggers."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from yardcast.operators.frames import get_shuffle_partitions
from yardcast.sources.workspace import Workspace

# One split of compressed input expands to roughly this many partitions of rows.
_PARTITIONS_PER_SPLIT = 8


class MicroBatchConsumer(ABC):
    """Processes a stream's micro-batches and writes tables to one output directory."""

    # Checkpoint name. Also identifies which consumer owns the output directory.
    name: str

    def __init__(self, out: Workspace):
        self.out = out

    @abstractmethod
    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch and write its output. A restart may replay the last batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result of all micro-batches processed so far."""

    def finish(self) -> None:
        """Write any final output when a run ends, whether it completed, was stopped or failed."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, resuming from the output directory's checkpoint if there is one.

        By default, the query stops after processing all available data. With a trigger
        ``interval`` such as ``"5 seconds"``, it keeps polling for new files.
        """
        checkpoint = f"checkpoint/{self.name}"
        if self.out.exists("checkpoint") and not self.out.exists(checkpoint):
            raise ValueError(f"{self.out.root} holds the tables of another stream job")
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = stream_df.writeStream.foreachBatch(self._run_batch).trigger(**trigger)
        return writer.option("checkpointLocation", self.out.path(checkpoint)).start()

    def run(self, stream_df: DataFrame, interval: str | None = None) -> DataFrame:
        """Start the query, await termination, call `finish` and return the `result`."""
        query = self.start(stream_df, interval)
        try:
            query.awaitTermination()
        finally:
            query.stop()
            self.finish()
        return self.result()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # A shuffle partition count tuned for the full history would split a small batch into
        # thousands of tiny tasks and files. The batch has its own session, so scale it down there.
        target_partitions = _PARTITIONS_PER_SPLIT * max(
            batch_df.rdd.getNumPartitions(), 1
        )
        num_partitions = min(target_partitions, get_shuffle_partitions(self.out.spark))
        batch_df.sparkSession.conf.set("spark.sql.shuffle.partitions", num_partitions)
        self.handle(batch_df, batch_id)
