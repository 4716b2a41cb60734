"""File system utilities for any storage that Spark supports: local, HDFS or an object store."""

import json
import posixpath
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


class FileEntry(NamedTuple):
    name: str
    is_folder: bool


class HadoopFileSystem:
    """Thin wrapper around the Hadoop FileSystem calls that PySpark does not expose."""

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._settings = spark._jsc.hadoopConfiguration()
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def entries(self, folder: str) -> list[FileEntry]:
        """Return a folder's direct children sorted by name, or an empty list if the folder does not exist."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            FileEntry(status.getPath().getName(), status.isDirectory())
            for status in fs.listStatus(hadoop_path)
        )

    def names(self, folder: str) -> list[str]:
        return [entry.name for entry in self.entries(folder)]

    def depth(self, path: str) -> int:
        """Return the number of components in the absolute path."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).depth()

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. Raises `FileExistsError` if the target exists."""
        fs, hadoop_path = self._locate(target)
        if fs.exists(hadoop_path):
            raise FileExistsError(target)
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(self._path(source), hadoop_path):
            raise OSError(f"could not move {source} to {target}")

    def make_folder(self, folder: str) -> None:
        fs, hadoop_path = self._locate(folder)
        fs.mkdirs(hadoop_path)

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            raise FileNotFoundError(path)
        stream = fs.open(hadoop_path)
        try:
            return stream.readAllBytes().decode("utf-8")
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Atomically create a small UTF-8 file. Raises `FileExistsError` if the path exists."""
        if self.exists(path):
            raise FileExistsError(path)
        temp_path = posixpath.join(
            posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}"
        )
        self._create(temp_path, text.encode("utf-8"))
        self.move(temp_path, path)

    def _create(self, path: str, content: bytes) -> None:
        fs, hadoop_path = self._locate(path)
        # Skip the checksum sidecar file, which would make reads fail after a manual edit.
        if is_instance_of(self._gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem"):
            fs = fs.getRawFileSystem()
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_json_lines(
        self, path: str, records: Iterable[Mapping[str, object]]
    ) -> None:
        self.write_text(path, "".join(json.dumps(record) + "\n" for record in records))

    def mark_complete(self, folder: str) -> None:
        self._create(f"{folder}/{SUCCESS_MARKER}", b"")

    def is_complete(self, folder: str) -> bool:
        return self.exists(f"{folder}/{SUCCESS_MARKER}")

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Yield a unique hidden staging path under `parent` and delete it recursively on exit."""
        folder = f"{parent}/_staging-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(folder)
        try:
            yield folder
        finally:
            fs.delete(hadoop_path, True)

    def temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a folder under `parent` that is deleted when the application exits."""
        folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(folder)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return folder
