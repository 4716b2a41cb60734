"""A hash-bucketed state table that a stream updates once per micro-batch."""

import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from topicsieve.runtime.files import HadoopFileSystem
from topicsieve.runtime.sizing import ConfigurableLimit, collect_small

# Number of buckets in a new table. With more buckets, a small batch reads and rewrites less of a large table.
STATE_BUCKETS = ConfigurableLimit("spark.topicsieve.stateBuckets", 16)


class BucketedTable:
    """A keyed table where each batch reads and rewrites only the affected buckets instead of all previous batches.

    A batch commits by writing a manifest that lists the current folder of every bucket. Nothing is overwritten, and
    a batch without a manifest is uncommitted. Folders not referenced by the last two manifests are no longer read.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, key: str):
        self._spark = spark
        self._files = HadoopFileSystem(spark)
        self._folder = folder
        self._schema = schema
        self._key = key

    def read(self) -> DataFrame:
        """Read the table as of the latest committed batch."""
        manifest_names = filter(
            str.isdigit, self._files.names(f"{self._folder}/manifests")
        )
        return self._rows(
            self._manifest(max(map(int, manifest_names), default=-1)) or []
        )

    def update(
        self,
        batch_id: int,
        batch_df: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
    ) -> tuple[DataFrame, DataFrame]:
        """Merge a materialized batch into the table using `merge`, and return the affected buckets before and after.

        Batch ids must be consecutive from 0. Replaying a batch is idempotent and returns the same result.
        """
        old_manifest = (
            self._manifest(batch_id - 1)
            if batch_id
            else [None] * STATE_BUCKETS.of(self._spark)
        )
        if old_manifest is None:
            raise ValueError(f"batch {batch_id - 1} is missing from {self._folder}")
        if (new_manifest := self._manifest(batch_id)) is None:
            bucket_col = pmod(xxhash64(self._key), lit(len(old_manifest))).alias(
                "bucket"
            )
            affected_buckets = {
                row.bucket
                for row in collect_small(batch_df.select(bucket_col).distinct())
            }
            merged_df = merge(
                self._rows(old_manifest[i] for i in affected_buckets).unionByName(
                    batch_df
                )
            )
            attempt = f"batch-{batch_id}-{uuid.uuid4().hex}"
            writer = merged_df.select("*", bucket_col).hint("rebalance", "bucket").write
            writer.parquet(f"{self._folder}/{attempt}", partitionBy="bucket")
            new_manifest = [
                f"{attempt}/bucket={i}" if i in affected_buckets else path
                for i, path in enumerate(old_manifest)
            ]
            self._files.write_text(
                self._manifest_path(batch_id), json.dumps(new_manifest)
            )
        return self._rows(set(old_manifest) - set(new_manifest)), self._rows(
            set(new_manifest) - set(old_manifest)
        )

    def _manifest(self, batch_id: int) -> list[str | None] | None:
        path = self._manifest_path(batch_id)
        return (
            json.loads(self._files.read_text(path))
            if self._files.exists(path)
            else None
        )

    def _manifest_path(self, batch_id: int) -> str:
        return f"{self._folder}/manifests/{batch_id}"

    def _rows(self, bucket_paths: Iterable[str | None]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *(f"{self._folder}/{path}" for path in bucket_paths if path)
        )
