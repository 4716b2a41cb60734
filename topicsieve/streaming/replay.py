"""Replay archived tables through a streaming job, simulating a backfill from an existing archive."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor, lit, pmod, unix_seconds, xxhash64

from topicsieve.runtime.files import HadoopFileSystem
from topicsieve.runtime.sizing import repartition_small_scan
from topicsieve.sources.score_files import watch_score_files, write_score_files
from topicsieve.sources.text_folders import watch_text_folders, write_text_folders
from topicsieve.streaming.job import StreamJob, read_inbox

N_DELIVERIES = 3


def replay(
    job: StreamJob, *tables: DataFrame, n_deliveries: int = N_DELIVERIES
) -> DataFrame:
    """Hash-partition the tables into deliveries, feed them to the job's input directories, and return its final result.

    The job starts and stops once per delivery, so it resumes from its checkpoints as it would under a
    scheduler.
    """
    fs = HadoopFileSystem(job.spark)
    input_dirs = [f"{job.folder}/inbox-{index}" for index in range(len(tables))]
    with fs.staging_folder(job.folder) as staging_dir:
        for index, table in enumerate(tables):
            fs.make_folder(input_dirs[index])
            df = repartition_small_scan(table).withColumn(
                "delivery", expr(f"pmod(xxhash64(*), {n_deliveries})")
            )
            df.write.parquet(f"{staging_dir}/{index}", partitionBy="delivery")

        streams = [
            read_inbox(job.spark, input_dir, table.schema)
            for input_dir, table in zip(input_dirs, tables)
        ]
        for delivery_id in range(n_deliveries):
            for index, input_dir in enumerate(input_dirs):
                if fs.exists(
                    partition_dir := f"{staging_dir}/{index}/delivery={delivery_id}"
                ):
                    fs.move(partition_dir, f"{input_dir}/{delivery_id}")
            job.catch_up(*streams)
    return job.result()


def replay_text_folders(
    job: StreamJob, lines: DataFrame, n_deliveries: int = N_DELIVERIES
) -> DataFrame:
    """Like `replay`, but write tweet lines as text files, split into equal `delivered_at` intervals."""
    epoch_seconds = unix_seconds("delivered_at")
    min_ts, max_ts = (
        value or 0
        for value in lines.agg(F.min(epoch_seconds), F.max(epoch_seconds)).first()
    )
    delivery_col = floor(
        (epoch_seconds - min_ts) * n_deliveries / (max_ts - min_ts + 1)
    )
    return _replay_files(
        job, lines, delivery_col, n_deliveries, write_text_folders, watch_text_folders
    )


def replay_score_files(
    job: StreamJob, lines: DataFrame, n_deliveries: int = N_DELIVERIES
) -> DataFrame:
    """Like `replay`, but write whole score files, grouped by file name hash, so runs may arrive out of order."""
    delivery_col = pmod(xxhash64("file_name"), lit(n_deliveries))
    return _replay_files(
        job, lines, delivery_col, n_deliveries, write_score_files, watch_score_files
    )


def _replay_files(
    job: StreamJob,
    lines: DataFrame,
    delivery_col: Column,
    n_deliveries: int,
    write: Callable,
    read_stream: Callable,
) -> DataFrame:
    input_dir = f"{job.folder}/inbox"
    for delivery_id in range(n_deliveries):
        write(lines.filter(delivery_col == delivery_id), input_dir)
        job.catch_up(read_stream(job.spark, input_dir))
    return job.result()
