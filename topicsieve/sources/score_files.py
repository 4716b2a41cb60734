"""Score files, named `<run>_<collection id>_<collection name>` and containing `<record id><TAB><probability>` lines."""

import re

from pyspark.sql import DataFrame, SparkSession

from topicsieve.runtime.files import HadoopFileSystem
from topicsieve.sources.folders import (
    safe_line_sql,
    cluster_by_key,
    list_committed_entries,
    line_reader,
    read_entries,
    read_entries_stream,
    write_folders,
)

_HIDDEN_FILE_PREFIX = re.compile(r"^[_.]")


def read_score_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the score files in a folder as `file_name` and `raw_line` rows.

    A score file is either a single file or a folder of part files. Folders without a success marker are in progress
    or abandoned, and are skipped.
    """
    if not HadoopFileSystem(spark).exists(folder):
        raise FileNotFoundError(folder)
    return _extract_file_name(
        read_entries(line_reader(spark), folder, list_committed_entries(spark, folder))
    )


def watch_score_files(spark: SparkSession, folder: str, **options: object) -> DataFrame:
    """Stream `file_name` and `raw_line` from score files as they arrive. See `read_entries_stream`."""
    return _extract_file_name(read_entries_stream(spark, folder, **options))


def write_score_files(lines: DataFrame, folder: str) -> None:
    """Write `file_name` and `raw_line` rows as score files, URL-encoding the names to be valid on any file system."""
    df = lines.selectExpr(
        "url_encode(file_name) AS file_name", f"{safe_line_sql('raw_line')} AS raw_line"
    )
    write_folders(
        cluster_by_key(df, "file_name"),
        folder,
        "file_name",
        _escape_hidden_prefix,
        "text",
    )


def _extract_file_name(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        "coalesce(try_url_decode(entry_name), entry_name) AS file_name", "raw_line"
    )


def _escape_hidden_prefix(encoded_name: str) -> str:
    return _HIDDEN_FILE_PREFIX.sub(lambda match: f"%{ord(match[0]):02X}", encoded_name)
