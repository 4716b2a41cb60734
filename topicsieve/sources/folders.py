"""Write one folder per partition key in a single job, and read multiple folders in a single scan."""

import math
import re
from collections.abc import Callable, Collection, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import expr

from topicsieve.runtime.files import FileEntry, HadoopFileSystem
from topicsieve.runtime.sizing import MIB, estimate_input_bytes

_BYTES_PER_SALT = 8 * MIB
_SALTS_PER_CORE = 8
_PARALLEL_MOVES = 8
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def cluster_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a materialized DataFrame by `key` to reduce the number of output files.

    Unless the table is small, keys are salted to spread a hot key across tasks, even if its rows are duplicates.
    Spark splits any partition that is still too large.
    """
    max_salts = _SALTS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
    n_salts = min(
        max_salts, max(1, math.ceil(estimate_input_bytes(rows) / _BYTES_PER_SALT))
    )
    salt = expr(f"pmod(bigint(hash(*)) + spark_partition_id(), {n_salts})")
    return rows.withColumn("salt", salt).hint("rebalance", key, "salt").drop("salt")


def write_folders(
    rows: DataFrame,
    parent: str,
    key: str,
    get_folder_name: Callable[[str], str],
    file_format: str,
    expected_values: Collection[str] = (),
    append: bool = False,
    **options: object,
) -> None:
    """Partition rows by `key` and write each partition to a new folder `get_folder_name(value)` under `parent`.

    The job writes to a staging folder through Spark's commit protocol, so task retries never duplicate rows. Each
    folder is then moved into place before its success marker is written. Any of `expected_values` without rows gets
    an empty folder. With `append`, new files are added to existing folders.
    """
    fs = HadoopFileSystem(rows.sparkSession)
    with fs.staging_folder(parent) as staging:
        rows.write.partitionBy(key).format(file_format).options(**options).save(staging)
        partition_names = (
            entry.name
            for entry in fs.entries(staging)
            if entry.name.startswith(f"{key}=")
        )
        staged_partitions = {
            unquote(name.removeprefix(f"{key}=")): name for name in partition_names
        }

        def commit_partition(value: str) -> None:
            target = f"{parent}/{get_folder_name(value)}"
            if value in staged_partitions and append and fs.exists(target):
                for name in fs.names(f"{staging}/{staged_partitions[value]}"):
                    fs.move(
                        f"{staging}/{staged_partitions[value]}/{name}",
                        f"{target}/{name}",
                    )
                return
            if value in staged_partitions:
                fs.move(f"{staging}/{staged_partitions[value]}", target)
            fs.mark_complete(target)

        with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
            list(
                pool.map(
                    commit_partition, sorted({*staged_partitions, *expected_values})
                )
            )


def list_committed_entries(spark: SparkSession, parent: str) -> list[FileEntry]:
    """List the visible entries under `parent`, skipping folders without a success marker as they may be incomplete."""
    fs = HadoopFileSystem(spark)
    visible_entries = (
        entry for entry in fs.entries(parent) if not entry.name.startswith(("_", "."))
    )
    return [
        entry
        for entry in visible_entries
        if not entry.is_folder or fs.is_complete(f"{parent}/{entry.name}")
    ]


def read_entries(
    reader: DataFrameReader, parent: str, entries: Iterable[FileEntry]
) -> DataFrame:
    """Read files and folders under `parent`, adding an `entry_name` column that identifies each row's source.

    The reader must have its format and schema set.
    """
    paths_by_depth: dict[int, list[str]] = {}
    for name, is_folder in entries:
        paths_by_depth.setdefault(2 if is_folder else 1, []).append(
            f"{parent}/{_escape_glob(name)}"
        )

    def read_paths(depth: int, paths: list[str]) -> DataFrame:
        segment_sql = f"substring_index(substring_index(_metadata.file_path, '/', -{depth}), '/', 1)"
        return reader.load(paths).selectExpr("*", _entry_name_sql(segment_sql))

    return reduce(
        DataFrame.union,
        [
            read_paths(depth, paths)
            for depth, paths in (paths_by_depth or {1: []}).items()
        ],
    )


def read_entries_stream(
    spark: SparkSession, parent: str, **options: object
) -> DataFrame:
    """Stream `raw_line` and `entry_name` from text files that arrive in a folder or its subfolders.

    Each file is read only once, so it must appear atomically: write it elsewhere, or under a name that starts with `_`
    or `.`, and then move it into place. Options such as `maxBytesPerTrigger` control the micro-batch size.
    """
    # By default, Spark ignores files modified more than a week before the newest file.
    options = {"recursiveFileLookup": True, "maxFileAge": "36500d", **options}
    lines = (
        spark.readStream.format("text")
        .schema("raw_line string")
        .options(**options)
        .load(_escape_glob(parent))
    )
    path_sql = "regexp_replace(_metadata.file_path, '^[^/]*(//[^/]*)?/', '')"
    return lines.selectExpr(
        "raw_line",
        _entry_name_sql(
            f"split_part({path_sql}, '/', {HadoopFileSystem(spark).depth(parent) + 1})"
        ),
    )


def safe_line_sql(text_sql: str) -> str:
    """Build a SQL expression that prepends a space to text starting with U+FEFF.

    Readers drop U+FEFF at the start of a file as a byte order mark. The space prevents this, and is removed when the
    line is trimmed during parsing.
    """
    return rf"if(startswith({text_sql}, '\uFEFF'), concat(' ', {text_sql}), {text_sql})"


def line_reader(spark: SparkSession) -> DataFrameReader:
    """Return a UTF-8 text reader that produces one `raw_line` per row."""
    return spark.read.format("text").schema("raw_line string")


def _escape_glob(path: str) -> str:
    return _GLOB_CHARACTER.sub(r"\\\g<0>", path)


def _entry_name_sql(segment_sql: str) -> str:
    return f"url_decode(replace({segment_sql}, '+', '%2B')) AS entry_name"
