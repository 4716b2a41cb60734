"""Size estimates and limits for broadcasting, collecting and partitioning."""

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicsieve.runtime.files import HadoopFileSystem
from topicsieve.runtime.scratch import materialize

KIB = 1024
MIB = 1024 * KIB


@dataclass(frozen=True)
class ConfigurableLimit:
    """A size limit that a session setting can override."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum stored size of a broadcast table.
BROADCAST_BYTES = ConfigurableLimit("spark.topicsieve.broadcastBytes", 16 * MIB)
# Target stored size per partition when a table is range partitioned.
PARTITION_BYTES = ConfigurableLimit("spark.topicsieve.sliceBytes", 16 * MIB)
# Maximum rows collected to the driver. Only small tables are collected: a few rows per collection, or the stop words.
COLLECT_ROWS = ConfigurableLimit("spark.topicsieve.collectRows", 200_000)

_MAX_PARTITIONS = 100_000
_MIN_TASK_BYTES = 128 * KIB
_MAX_REPARTITION_BYTES = 1024 * MIB


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the size of the files, checkpoints and local tables that a DataFrame reads, without running a job.

    This is an upper bound on the DataFrame's own size as long as it only filters, projects or aggregates its input.
    A source of unknown size is treated as very large.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = 0
    for leaf in (leaves.apply(i) for i in range(leaves.size())):
        if (
            leaf.nodeName() == "LogicalRDD"
            and leaf.rdd().getCheckpointFile().isDefined()
        ):
            total_bytes += HadoopFileSystem(df.sparkSession).size(
                leaf.rdd().getCheckpointFile().get()
            )
        else:
            total_bytes += int(str(leaf.computeStats().sizeInBytes()))
    return total_bytes


def can_broadcast(table: DataFrame) -> bool:
    return estimate_input_bytes(table) <= BROADCAST_BYTES.of(table.sparkSession)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is small enough, or a sort-merge join hint otherwise.

    The merge hint is needed because Spark estimates a checkpoint's size from its original plan, which is unreliable.
    """
    return table.hint("broadcast" if can_broadcast(table) else "merge")


def prepare_lookup_table(table: DataFrame) -> DataFrame:
    """Prepare a computed lookup table for a join with a large DataFrame whose join keys may be skewed.

    The table is materialized and measured. A small table is broadcast, which avoids shuffling the other side.
    Otherwise, both join inputs are plain shuffles, which adaptive query execution requires in order to split a
    skewed partition; an aggregation feeding the join directly would prevent that.
    """
    return broadcast_if_small(materialize(table))


def fits_single_partition(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame fits within the target partition size."""
    return estimate_input_bytes(df) <= PARTITION_BYTES.of(df.sparkSession)


def task_count(df: DataFrame) -> int:
    """Return the task count for the target partition size, increased to use every core if the input is large enough."""
    spark = df.sparkSession
    input_bytes = estimate_input_bytes(df)
    min_tasks = min(
        spark.sparkContext.defaultParallelism, math.ceil(input_bytes / _MIN_TASK_BYTES)
    )
    return max(
        1,
        min_tasks,
        min(_MAX_PARTITIONS, math.ceil(input_bytes / PARTITION_BYTES.of(spark))),
    )


def compact_partitions(df: DataFrame) -> DataFrame:
    """Coalesce a DataFrame based on its input size and materialize it. Assumes it is no larger than its input.

    Without this, iterative unions and shuffles multiply the partitions, and every later scan runs a task for each.
    """
    return materialize(df.coalesce(task_count(df)))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across the available cores, since each file may be a single row group.

    Large scans and scans of many files are already parallel and are returned unchanged.
    """
    n_tasks = min(task_count(df), df.sparkSession.sparkContext.defaultParallelism)
    if (
        estimate_input_bytes(df) > _MAX_REPARTITION_BYTES
        or len(df.inputFiles()) >= n_tasks
    ):
        return df
    return df.repartition(n_tasks)


def collect_small(table: DataFrame) -> list[Row]:
    """Collect a small table to the driver. Raises `ValueError` if it exceeds the `COLLECT_ROWS` limit."""
    limit = COLLECT_ROWS.of(table.sparkSession)
    rows = table.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(
            f"more than {limit} rows of {table.columns}; raise {COLLECT_ROWS.setting} if that is intended"
        )
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows. Using Arrow gives it a known size and avoids Python workers."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    )
