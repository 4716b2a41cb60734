"""Helpers for building small tables and comparing results."""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from topicsieve.queries.shared_sql import SHARED_CTES
from topicsieve.runtime.sizing import create_local_dataframe
from topicsieve.sources import schemas

LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.topicsieve.broadcastBytes": -1,
    "spark.topicsieve.sliceBytes": 2000,
    "spark.topicsieve.keyRows": 50,
    "spark.topicsieve.shardTerms": 300,
    "spark.topicsieve.weightsPerWave": 150_000,
    "spark.topicsieve.fanIn": 4,
    "spark.topicsieve.sketchesPerTask": 2,
}


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    column_names = StructType.fromDDL(schema).names
    return create_local_dataframe(
        spark, (dict(zip(column_names, row, strict=True)) for row in rows), schema
    )


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples."""
    return _sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def group_rows(rows: Iterable, *keys: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return dict(groups)


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against an archive's tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in schemas.SCHEMAS_BY_TABLE:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def select(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query with the shared CTEs prepended and return its rows."""
    return run_sql(data_dir, f"{SHARED_CTES} {sql}")[1]


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def read_output_lines(output_dir: str | Path) -> list[str]:
    """Read the lines of all part files in an output directory, in file name order."""
    return [
        line
        for part in sorted(Path(output_dir).glob("part-*"))
        for line in part.read_text("utf-8").split("\n")[:-1]
    ]


def get_file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Map every file under a directory to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is not None, round(value, 9) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)
