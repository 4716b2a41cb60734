"""The manually maintained JSON catalog: `{"collections": [{"Id": ..., "name": ..., "type": ..., "FP": [...]}, ...]}`."""

import json
from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from topicsieve.runtime.files import HadoopFileSystem
from topicsieve.runtime.sizing import collect_small, create_local_dataframe
from topicsieve.sources import schemas

# Maps each column name to its JSON field.
JSON_FIELDS_BY_COLUMN = {
    "collection_id": "Id",
    "collection_name": "name",
    "collection_type": "type",
    "pattern_words": "FP",
}

_FILE_SCHEMA = "collections array<struct<Id string, name string, type string, FP array<string>>>, unreadable string"


class CatalogError(ValueError):
    """Raised when the catalog file is malformed or fails validation."""


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Load and validate a catalog file. Later edits to the file do not affect the returned DataFrame."""
    _validate_json_syntax(spark, path)
    documents = collect_small(
        spark.read.schema(_FILE_SCHEMA).json(
            path, multiLine=True, columnNameOfCorruptRecord="unreadable"
        )
    )
    if (
        len(documents) != 1
        or documents[0].unreadable is not None
        or documents[0].collections is None
    ):
        raise CatalogError(
            f'{path} is not one JSON object with a list of "collections"'
        )

    entries = documents[0].collections
    for position, entry in enumerate(entries, start=1):
        if entry is None or entry["Id"] is None or entry["name"] is None:
            raise CatalogError(f'entry {position} of {path} lacks its "Id" or "name"')
    duplicate_ids = sorted(
        id_
        for id_, count in Counter(entry["Id"] for entry in entries).items()
        if count > 1
    )
    if duplicate_ids:
        raise CatalogError(
            f"{path} lists these ids more than once: {', '.join(duplicate_ids)}"
        )

    rows = (
        {column: entry[field] for column, field in JSON_FIELDS_BY_COLUMN.items()}
        for entry in entries
    )
    return create_local_dataframe(spark, rows, schemas.CATALOG)


def _validate_json_syntax(spark: SparkSession, path: str) -> None:
    """Check that the whole file is valid JSON.

    Spark stops parsing after the first object, so an extra closing brace would silently drop the remaining entries.
    """
    for (text,) in collect_small(spark.read.text(path, wholetext=True)):
        try:
            json.loads(text.encode("utf-8"))
        except json.JSONDecodeError as error:
            raise CatalogError(f"{path} is not valid JSON: {error}") from error


def write_catalog(catalog: DataFrame, path: str) -> None:
    """Write a catalog to a new JSON file, indented for manual editing. Null fields are omitted."""
    entries = [
        {
            field: row[column]
            for column, field in JSON_FIELDS_BY_COLUMN.items()
            if row[column] is not None
        }
        for row in sorted(collect_small(catalog), key=lambda row: row.collection_id)
    ]
    text = json.dumps({"collections": entries}, ensure_ascii=False, indent=2)
    HadoopFileSystem(catalog.sparkSession).write_text(path, text + "\n")


def collection_ids(df: DataFrame) -> list[str]:
    """Return the sorted collection ids of a DataFrame with one row per collection."""
    return sorted(
        row.collection_id for row in collect_small(df.select("collection_id"))
    )
