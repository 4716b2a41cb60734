"""Shared base for streaming jobs: checkpoint and output paths, plus append, complete-mode and foreachBatch sinks."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from topicsieve.runtime.session import overridden
from topicsieve.sources.versions import VersionedTable

Trigger = Mapping[str, object]

# Process all available data, then stop. Pass `{"processingTime": "1 minute"}` to keep a job running.
AVAILABLE_NOW: Trigger = {"availableNow": True}

# The aggregates have only a few rows per collection, and each state store partition writes several files per batch.
_STATE_PARTITIONS = 4
# A query reads its partition count from the session config at startup, so overrides of that setting must not overlap.
_START_LOCK = threading.Lock()


def read_inbox(
    spark: SparkSession, folder: str, schema: StructType | str, **options: object
) -> DataFrame:
    """Stream Parquet files from a directory tree. Options such as `maxBytesPerTrigger` control the batch size."""
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **options)
        .parquet(folder)
    )


class StreamJob(ABC):
    """Base class for jobs that store checkpoints and results in one shared directory and resume from it on restart."""

    def __init__(
        self, spark: SparkSession, folder: str, trigger: Trigger = AVAILABLE_NOW
    ):
        self.spark = spark
        self.folder = folder
        self._trigger = trigger

    @abstractmethod
    def start(self, *streams: DataFrame) -> list[StreamingQuery]:
        """Start the job's queries on its input streams."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has published so far."""

    def catch_up(self, *streams: DataFrame) -> None:
        """Start the job and block until its queries terminate."""
        queries = self.start(*streams)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _versions(self, name: str, schema: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}", schema)

    def _writer(self, df: DataFrame, name: str) -> DataStreamWriter:
        checkpoint_dir = f"{self.folder}/checkpoints/{name}"
        return df.writeStream.trigger(**self._trigger).option(
            "checkpointLocation", checkpoint_dir
        )

    def _append(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> StreamingQuery:
        """Append to a Parquet table. The file sink's metadata log hides files from uncommitted batches."""
        return self._writer(df, name).start(
            f"{self.folder}/{name}", "parquet", partitionBy=list(partition_by)
        )

    def _appended(self, name: str, schema: str) -> DataFrame:
        struct_type = StructType.fromDDL(schema)
        return (
            self.spark.read.schema(struct_type)
            .parquet(f"{self.folder}/{name}")
            .select(struct_type.names)
        )

    def _publish(
        self, agg_df: DataFrame, name: str, table: VersionedTable
    ) -> StreamingQuery:
        """Write a small aggregate as a new table version after each batch. Complete mode never drops late data."""
        writer = (
            self._writer(agg_df, name)
            .outputMode("complete")
            .foreachBatch(lambda df, _: table.write(df))
        )
        with _START_LOCK, overridden(
            self.spark, {"spark.sql.shuffle.partitions": _STATE_PARTITIONS}
        ):
            return writer.start()

    def _each_batch(
        self, df: DataFrame, name: str, handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call `handler` with each batch and its ID, at least once: the last batch may be retried after a failure."""
        return self._writer(df, name).foreachBatch(handler).start()
