"""Predefined queries over a folder of the archive's Parquet tables. Each takes `(spark, data_dir)`.

Queries that write files create a new folder under `spark.topicsieve.outputDir` (by default, the cluster's shared
folder) and log its path. The exception is the export of relevant records, which always uses the same folder. The
`*_sql` modules contain the equivalent DuckDB SQL, used as a reference in tests.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "records",
    "words",
    "patterns",
    "labels",
    "runs",
    "classifiers",
    "experiments",
    "scores",
    "documents",
    "streams",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of the topic modules, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
