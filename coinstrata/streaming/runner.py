"""Base classes for streaming jobs, with checkpoint recovery and progress logging."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from coinstrata.sources.dated import DatePartitionedDataset
from coinstrata.sources.tables import stream_table
from coinstrata.sources.warehouse import Warehouse
from coinstrata.streaming.batch_log import BatchLog, MergeFunction

log = logging.getLogger(__name__)

_POLL_SECONDS = 10


class StreamJob(ABC):
    """A streaming job that reads ``table``. Its state and checkpoints are stored in the warehouse
    under ``name``, so any later process can resume it."""

    name: str
    table: str

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by sink name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output so far, or a summary of it."""

    def path(self, *parts: str) -> str:
        """Return a path under the job's directory."""
        return self.warehouse.path("streams", self.name, *parts)

    def start(
        self, stream: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start a query for each sink.

        With a trigger ``interval`` such as ``"1 minute"``, the queries run indefinitely. Otherwise
        they process all available data and stop.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return [
            writer.trigger(**trigger).start(
                checkpointLocation=self.path("progress", sink_name)
            )
            for sink_name, writer in self.writers(stream).items()
        ]

    def run(self, stream: DataFrame, interval: str | None = None) -> None:
        """Start the queries and log progress until they terminate. Stop all if one fails."""
        last_logged_ids = dict.fromkeys(self.start(stream, interval), -1)
        try:
            terminated = False
            while not terminated:
                terminated = all(
                    [query.awaitTermination(_POLL_SECONDS) for query in last_logged_ids]
                )
                last_logged_ids = {
                    query: self._log_batches(query, last_logged_ids[query])
                    for query in last_logged_ids
                }
        finally:
            for query in last_logged_ids:
                query.stop()

    def run_on_files(self, data_dir: str, interval: str | None = None) -> DataFrame:
        """Run on the files of the job's input table and return the ``result``."""
        self.run(stream_table(self.warehouse.spark, data_dir, self.table), interval)
        return self.result()

    def _log_batches(self, query: StreamingQuery, last_logged_id: int) -> int:
        for progress in query.recentProgress:
            if progress.numInputRows and progress.batchId > last_logged_id:
                last_logged_id = progress.batchId
                log.info(
                    "%s: batch %d took %d ms",
                    self.name,
                    progress.batchId,
                    progress.batchDuration,
                )
        return last_logged_id


class MicroBatchJob(StreamJob):
    """A job that updates stored tables one micro-batch at a time."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent when the latest batch is replayed.

        Spark reads all columns of ``batch_df`` each time it is used.
        """

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"batches": stream.writeStream.foreachBatch(self.process)}

    @staticmethod
    def stamped(df: DataFrame, batch_id: int) -> DataFrame:
        """Add the ``batch_id`` column."""
        return df.withColumn("batch_id", F.lit(batch_id).cast("long"))

    def batch_log(
        self,
        name: str,
        schema: str | StructType,
        merge_fn: MergeFunction = lambda df: df,
        time: str | None = None,
    ) -> BatchLog:
        """Return the batch log that stores the named part of the job's state."""
        return BatchLog(self.warehouse.spark, self.path(name), schema, merge_fn, time)

    def dataset(
        self,
        name: str,
        schema: str | StructType,
        date_column: str,
        *subpartition_columns: str,
    ) -> DatePartitionedDataset:
        """Return a date-partitioned dataset under the job's directory."""
        return DatePartitionedDataset(
            self.warehouse.spark,
            self.path(name),
            schema,
            date_column,
            subpartition_columns,
        )
