"""Run outputs: one per collection, named by run timestamp, collection id and collection name."""

import logging
import re
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, DataFrameReader

from topicsieve.runtime.files import FileEntry, HadoopFileSystem
from topicsieve.runtime.sizing import collect_small
from topicsieve.sources.folders import (
    cluster_by_key,
    line_reader,
    read_entries,
    write_folders,
)

log = logging.getLogger(__name__)

# Readers split output names on underscores, so ids must not contain any.
_VALID_ID_REGEX = re.compile("[A-Za-z0-9-]+")


@dataclass(frozen=True)
class Run:
    """A run's output folder and the timestamp used in its output names. Reusing a timestamp resumes that run."""

    folder: str
    time: datetime = field(default_factory=lambda: datetime.now(UTC))

    @property
    def stamp(self) -> str:
        return self.time.strftime("%Y%m%d-%H%M%S")


def add_output_names(catalog: DataFrame, timestamp: str, suffix: str = "") -> DataFrame:
    """Return each `collection_id` with its `output_name`: `<timestamp>_<id>_<sanitized name><suffix>`."""
    safe_name_sql = "regexp_replace(trim(collection_name), '[^A-Za-z0-9-]', '_')"
    return catalog.selectExpr(
        "collection_id",
        f"concat('{timestamp}_', collection_id, '_', {safe_name_sql}, '{suffix}') AS output_name",
    )


class RunOutputs:
    """Reads and writes one kind of run output, such as score files, in a dedicated subfolder.

    Each collection's output is a folder of part files. It is committed once it has a success marker, and committed
    outputs are never rewritten.
    """

    def __init__(self, run: Run, kind: str, catalog: DataFrame, suffix: str = ""):
        self._spark = catalog.sparkSession
        self._files = HadoopFileSystem(self._spark)
        self._stamp = run.stamp
        self.folder = f"{run.folder}/{kind}"
        self.names: dict[str, str] = dict(
            sorted(collect_small(add_output_names(catalog, run.stamp, suffix)))
        )
        invalid_ids = [
            collection_id
            for collection_id in self.names
            if not _VALID_ID_REGEX.fullmatch(collection_id)
        ]
        if invalid_ids:
            raise ValueError(
                f"collection ids may hold only ASCII letters, digits and '-': {invalid_ids}"
            )

    def _started(self) -> list[str]:
        existing_names = {entry.name for entry in self._files.entries(self.folder)}
        return [
            collection_id
            for collection_id, name in self.names.items()
            if name in existing_names
        ]

    def path(self, collection_id: str) -> str:
        return f"{self.folder}/{self.names[collection_id]}"

    def finished(self) -> list[str]:
        """Return the ids of the collections whose output is committed."""
        return [
            collection_id
            for collection_id in self._started()
            if self._files.is_complete(self.path(collection_id))
        ]

    def write(
        self,
        rows: DataFrame,
        collection_ids: Collection[str],
        file_format: str,
        columns: Sequence[str],
        order: Sequence[str] = (),
        **options: object,
    ) -> None:
        """Write the outputs of the given collections in one job. `columns` are SQL expressions over `rows`.

        With `order`, each output is sorted across its part files when they are read in file name order.
        """
        pending_ids = sorted(set(collection_ids).difference(self.finished()))
        if not pending_ids:
            return
        for collection_id in set(pending_ids).intersection(self._started()):
            log.warning(
                "setting the half-written output %s aside", self.path(collection_id)
            )
            self._files.move(
                self.path(collection_id),
                f"{self.folder}/_incomplete/{uuid.uuid4().hex}",
            )

        rows = rows.filter(rows.collection_id.isin(pending_ids))
        ordered_df = rows.orderBy("collection_id", *order) if order else rows
        output_df = ordered_df.selectExpr("collection_id", *columns)
        if not order:
            output_df = cluster_by_key(output_df, "collection_id")
        write_folders(
            output_df,
            self.folder,
            "collection_id",
            self.names.__getitem__,
            file_format,
            pending_ids,
            **options,
        )

    def read(self, reader: DataFrameReader | None = None) -> DataFrame:
        """Read all committed outputs and add a `collection_id` column. Reads text lines if no reader is given."""
        entries = [
            FileEntry(self.names[collection_id], True)
            for collection_id in self.finished()
        ]
        df = read_entries(reader or line_reader(self._spark), self.folder, entries)
        return df.selectExpr(
            "split_part(entry_name, '_', 2) AS collection_id", "* EXCEPT (entry_name)"
        )

    def reports(self) -> list[str]:
        """Return the paths of this run's reports, one for each attempt that made progress."""
        folder = f"{self.folder}/_reports"
        return [
            f"{folder}/{name}"
            for name, _ in self._files.entries(folder)
            if name.startswith(self._stamp)
        ]

    def write_report(self, records: Sequence[Mapping[str, object]]) -> None:
        """Write a new JSON Lines report to the `_reports` subfolder."""
        self._files.write_json_lines(
            f"{self.folder}/_reports/{self._stamp}-{len(self.reports()) + 1}.json",
            records,
        )
