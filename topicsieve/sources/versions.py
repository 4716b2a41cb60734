"""Versioned tables. Each write commits a new version, so readers never see a partial write."""

import math
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from topicsieve.runtime.files import HadoopFileSystem

_VERSION_FOLDER = re.compile(r"v(\d+)-[0-9a-f]+")


class VersionedTable:
    """A table stored as one Parquet folder per version under a root folder. Concurrent writers are not supported.

    A version becomes visible once its write is committed. Every attempt writes to a unique folder, so nothing is
    overwritten and a failed attempt leaves earlier versions unchanged.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType | str):
        self._spark = spark
        self._files = HadoopFileSystem(spark)
        self._root = root
        self._schema = schema

    def _committed(self, predicate: Callable[[int], bool]) -> Iterator[tuple[int, str]]:
        """Yield `(version, folder)` for the committed versions that match `predicate`, newest first.

        Success markers are checked lazily, and only for matching versions.
        """
        for match in map(
            _VERSION_FOLDER.fullmatch, reversed(self._files.names(self._root))
        ):
            if (
                match
                and predicate(int(match[1]))
                and self._files.is_complete(folder := f"{self._root}/{match[0]}")
            ):
                yield int(match[1]), folder

    def numbers(self, after: int = -1) -> list[int]:
        """Return the committed version numbers greater than `after`, in ascending order."""
        return sorted(dict(self._committed(lambda version: version > after)))

    def newest(self, before: float = math.inf) -> int:
        """Return the latest committed version number less than `before`, or -1 if there is none."""
        return next(
            (
                version
                for version, _ in self._committed(lambda version: version < before)
            ),
            -1,
        )

    def read(self, versions: Iterable[int]) -> DataFrame:
        """Read the union of the given committed versions."""
        requested = set(versions)
        folders = dict(self._committed(requested.__contains__))
        return self._spark.read.schema(self._schema).parquet(
            *(folders[version] for version in sorted(requested))
        )

    def latest(self, before: float = math.inf) -> DataFrame:
        """Read the latest committed version less than `before`. Returns an empty DataFrame if there is none."""
        return self.read({self.newest(before)} - {-1})

    def write(
        self,
        rows: DataFrame,
        number: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Commit rows as version `number` (the next version by default) and return them read back from storage.

        Existing versions are never overwritten, so a write with an explicit version number is idempotent.
        """
        if number is None:
            number = self.newest() + 1
        if (folder := dict(self._committed(number.__eq__)).get(number)) is None:
            folder = f"{self._root}/v{number:08d}-{uuid.uuid4().hex}"
            writer = rows.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer.parquet(folder, partitionBy=list(partition_by))
        return self._spark.read.schema(rows.schema).parquet(folder).select(rows.columns)


def write_version(
    rows: DataFrame, root: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace the table at `root` by writing its next version, and return the rows read back from storage."""
    return VersionedTable(rows.sparkSession, root, rows.schema).write(
        rows, partition_by=partition_by
    )
