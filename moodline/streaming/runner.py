"""Helpers for starting and managing a job's streaming queries."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from moodline.storage.scratch import scratch_scope

BATCH_INTERVAL = "10 seconds"

# With one row per window, state stays small regardless of message volume.
_WINDOW_STATE_SETTINGS = {"spark.sql.shuffle.partitions": 2}


def foreach_batch_writer(
    stream: DataFrame, process_batch: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Return a writer that calls `process_batch` with each micro-batch and its id.

    `process_batch` must be idempotent. The id is stable across replays and unique across
    checkpoints.
    """

    @scratch_scope()
    def run_batch(batch: DataFrame, epoch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch, f"{query_id}-{epoch_id:09d}")

    return stream.writeStream.foreachBatch(run_batch)


def file_sink_writer(
    stream: DataFrame, path: str, file_format: str = "parquet"
) -> DataStreamWriter:
    """Return a writer for Spark's file sink, whose commit log hides output from failed batches."""
    return stream.writeStream.format(file_format).option("path", path)


class Runner:
    """Runs a job's streaming queries, each with its own checkpoint subdirectory.

    In live mode, queries run concurrently until stopped, with a ten-second trigger by default.
    Otherwise, each `start` call blocks until its queries have processed all available input, so a
    single run clears the job's backlog.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        live: bool = False,
        interval: str = BATCH_INTERVAL,
    ):
        self.spark = spark
        self.checkpoint = checkpoint
        self.queries: list[StreamingQuery] = []
        self._live = live
        self._trigger = {"processingTime": interval} if live else {"availableNow": True}

    @cached_property
    def window_session(self) -> SparkSession:
        """A copy of the session with few shuffle partitions, for queries with little state."""
        session = self.spark.newSession()
        inherited_conf = session.conf.getAll
        for name, value in (self.spark.conf.getAll | _WINDOW_STATE_SETTINGS).items():
            if inherited_conf.get(name) != value:
                session.conf.set(name, value)
        return session

    def start(self, **writers: DataStreamWriter) -> None:
        """Start writers that do not depend on each other."""
        for name, writer in writers.items():
            self._launch(name, writer)
        if not self._live:
            self.wait()

    def start_windowed(
        self, window_writer: DataStreamWriter, **other_writers: DataStreamWriter
    ) -> None:
        """Start the job's window aggregation in update mode, along with any other writers."""
        self.start(windows=window_writer.outputMode("update"), **other_writers)

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        active_queries = self.queries
        try:
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        except BaseException:
            self.stop()
            raise

    def stop(self) -> None:
        """Stop all queries. A new runner can resume them from the same checkpoint."""
        for query in self.queries:
            query.stop()

    def _launch(self, name: str, writer: DataStreamWriter) -> None:
        writer = writer.option(
            "checkpointLocation", f"{self.checkpoint}/queries/{name}"
        )
        self.queries.append(writer.trigger(**self._trigger).start())
