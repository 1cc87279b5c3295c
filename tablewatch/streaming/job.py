"""Shared streaming job infrastructure: file source, checkpointing and triggers."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tablewatch.sources.folders import Folder

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_START_LOCK = Lock()


def read_file_stream(landing_folder: Folder, schema: StructType | str) -> DataFrame:
    """The Parquet files that land in a folder, as a stream with a declared schema."""
    return landing_folder.spark.readStream.schema(schema).parquet(landing_folder.path)


class StreamJob(ABC):
    """A streaming job that keeps its checkpoint and tables under ``output`` and resumes from there on restart."""

    # Spark writes a state file per partition and micro-batch, regardless of state size. Jobs with little state can set
    # a lower partition count here; otherwise the session's shuffle partition count applies.
    state_partitions: int | None = None

    def __init__(self, output: Folder):
        self.output = output

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the job's stream writer. It must be idempotent, since Spark may replay the last micro-batch."""

    @abstractmethod
    def results(self) -> DataFrame:
        """Return the results written so far."""

    def follow(self, stream: DataFrame, every: str = "1 minute") -> StreamingQuery:
        """Start the job with a processing-time trigger. It runs until the returned query is stopped."""
        return self._start(stream, processingTime=every)

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, finish any deferred work, then stop."""
        self.drain(stream)
        self.settle()

    def drain(self, stream: DataFrame) -> None:
        """Process the available micro-batches as a running job would, leaving deferred work pending."""
        self._start(stream, availableNow=True).awaitTermination()

    def settle(self) -> None:
        """Finish any work that was deferred because later batches could have changed its result."""

    def replay(self, batches: Sequence[DataFrame]) -> DataFrame:
        """Write each batch to the landing folder and process it, restarting between batches, and return the results."""
        landing_folder = self.output / "landing"
        for batch_number, batch_df in enumerate(batches, 1):
            batch_df.write.mode("append").parquet(landing_folder.path)
            process_stream = (
                self.catch_up if batch_number == len(batches) else self.drain
            )
            process_stream(read_file_stream(landing_folder, batch_df.schema))
        return self.results()

    def _start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        checkpoint_folder = self.output / "progress" / type(self).__name__
        writer = (
            self.writer(stream)
            .option("checkpointLocation", checkpoint_folder.path)
            .trigger(**trigger)
        )
        with _shuffle_partitions(stream.sparkSession, self.state_partitions):
            return writer.start()


@contextmanager
def _shuffle_partitions(
    spark: SparkSession, num_partitions: int | None
) -> Iterator[None]:
    """Temporarily override the session's shuffle partition count.

    There is no per-query option for this, but a query copies the session configuration when it starts.
    """
    with _START_LOCK:
        original_value = spark.conf.get(_SHUFFLE_PARTITIONS)
        spark.conf.set(_SHUFFLE_PARTITIONS, num_partitions or original_value)
        try:
            yield
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS, original_value)
