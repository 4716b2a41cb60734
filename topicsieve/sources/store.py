"""A persisted copy of the shared document table, with upserts to the `relevance` column by row key."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from topicsieve.operators.documents import upsert_relevance
from topicsieve.operators.scores import latest_scores
from topicsieve.runtime.files import HadoopFileSystem
from topicsieve.runtime.sizing import estimate_input_bytes
from topicsieve.sources.versions import VersionedTable

_UPDATES_SCHEMA = "record_id string, run string, probability double"
# Compact logged updates into a new snapshot once they exceed this fraction of the latest snapshot's size.
_MAX_BACKLOG_RATIO = 0.25


class DocumentStore:
    """A merge-on-read document table, stored as snapshots plus a log of the updates since the latest snapshot.

    The first write copies the `initial` table, which is not read again. A failed write leaves the store unchanged.
    An additional `run` column records the run that produced each document's relevance.
    """

    def __init__(self, folder: str, initial: DataFrame):
        spark = initial.sparkSession
        self._files = HadoopFileSystem(spark)
        self._schema_path = _schema_path(folder)
        self._initial = initial.withColumn("run", lit(None).cast("string"))
        self._snapshots = VersionedTable(
            spark, f"{folder}/snapshots", self._initial.schema
        )
        self._log = VersionedTable(spark, f"{folder}/updates", _UPDATES_SCHEMA)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "DocumentStore":
        """Open an existing store using the schema saved in its folder."""
        schema = StructType.fromJson(
            json.loads(HadoopFileSystem(spark).read_text(_schema_path(folder)))
        )
        return cls(folder, spark.read.schema(schema).parquet())

    def create(self) -> None:
        """Write the initial table as the first snapshot, unless the store already has one."""
        if not self._files.exists(self._schema_path):
            self._write_snapshot(self.read())

    def read(self) -> DataFrame:
        """Read the documents with all committed updates applied."""
        snapshot = self._snapshot()
        pending_versions = self._backlog()
        if not pending_versions:
            return snapshot
        updates = latest_scores(self._log.read(pending_versions), ["record_id"])
        return upsert_relevance(snapshot, updates).select(snapshot.columns)

    def load(self, updates: DataFrame) -> DataFrame:
        """Bulk load updates by writing a new snapshot.

        Returns the snapshot read back from storage, including each row's `outcome` and any extra columns in `updates`.
        """
        return self._write_snapshot(upsert_relevance(self.read(), updates))

    def upsert(self, updates: DataFrame) -> None:
        """Append a small batch of updates to the log, making it immediately visible to readers.

        The cost of appending is independent of table size. The table is only rewritten when the log needs compaction.
        """
        self.create()
        self._log.write(
            updates.select("record_id", "run", "probability"), self._next_number()
        )
        if estimate_input_bytes(
            self._log.read(self._backlog())
        ) > _MAX_BACKLOG_RATIO * estimate_input_bytes(self._snapshot()):
            self._write_snapshot(self.read())

    def _write_snapshot(self, df: DataFrame) -> DataFrame:
        snapshot = self._snapshots.write(df, self._next_number())
        if not self._files.exists(self._schema_path):
            self._files.write_text(self._schema_path, self._initial.schema.json())
        return snapshot

    def _snapshot(self) -> DataFrame:
        return (
            self._snapshots.latest() if self._snapshots.newest() >= 0 else self._initial
        )

    def _backlog(self) -> list[int]:
        return self._log.numbers(after=self._snapshots.newest())

    def _next_number(self) -> int:
        return max(self._snapshots.newest(), self._log.newest()) + 1


def _schema_path(folder: str) -> str:
    return f"{folder}/schema.json"
