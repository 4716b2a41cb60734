"""Raw collection text, stored as `<record id><TAB><text>` lines in a folder or single file named `z_<collection id>`."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from topicsieve.runtime.files import HadoopFileSystem
from topicsieve.sources.folders import (
    safe_line_sql,
    cluster_by_key,
    line_reader,
    read_entries,
    read_entries_stream,
    write_folders,
)

FOLDER_PREFIX = "z_"


def read_text_folders(
    spark: SparkSession, data_dir: str, only: Collection[str] | None = None
) -> DataFrame:
    """Read the text folders under `data_dir` in a single scan, as `collection_id` and `raw_line` rows.

    If `only` is given, other collections are pruned before the scan. A collection without a folder produces no rows.
    """
    fs = HadoopFileSystem(spark)
    if not fs.exists(data_dir):
        raise FileNotFoundError(data_dir)
    entries = [
        entry for entry in fs.entries(data_dir) if entry.name.startswith(FOLDER_PREFIX)
    ]
    if only is not None:
        selected_names = {FOLDER_PREFIX + collection_id for collection_id in only}
        entries = [entry for entry in entries if entry.name in selected_names]
    return _extract_collection_id(read_entries(line_reader(spark), data_dir, entries))


def watch_text_folders(
    spark: SparkSession, data_dir: str, **options: object
) -> DataFrame:
    """Stream `collection_id` and `raw_line` from files arriving in new or existing folders. See `read_entries_stream`."""
    return _extract_collection_id(
        read_entries_stream(spark, data_dir, **options).filter(
            f"startswith(entry_name, '{FOLDER_PREFIX}')"
        )
    )


def write_text_folders(lines: DataFrame, data_dir: str) -> None:
    """Write `collection_id` and `raw_line` rows as text folders, appending files to any that already exist."""
    df = cluster_by_key(
        lines.selectExpr("collection_id", f"{safe_line_sql('raw_line')} AS raw_line"),
        "collection_id",
    )
    write_folders(
        df,
        data_dir,
        "collection_id",
        lambda id_: FOLDER_PREFIX + id_,
        "text",
        append=True,
    )


def _extract_collection_id(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        f"substring(entry_name, {len(FOLDER_PREFIX) + 1}) AS collection_id", "raw_line"
    )
