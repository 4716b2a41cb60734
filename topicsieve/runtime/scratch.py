"""Checkpoints and scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from topicsieve.runtime.files import HadoopFileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under `spark.checkpoint.dir`. The setting is optional only in local mode."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="topicsieve-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    return HadoopFileSystem(spark).temporary_folder(get_shared_folder(spark), "scratch")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame. Use for results that are reused or must be stable across retries."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_numbered(rows: DataFrame) -> DataFrame:
    """Add a unique `row_no` column and checkpoint the result, so that the ids are stable across task retries."""
    return materialize(rows.withColumn("row_no", monotonically_increasing_id()))
