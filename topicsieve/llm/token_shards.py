"""Sharded storage for a tokenized corpus, with one wavelet matrix per shard for reads, counts and searches.

The output directory contains `shards/`, with one Zstandard-compressed Parquet file per shard, and `manifest/`, with
each shard's global token offset. A shard file has a single row: document ids and end offsets, plus the bit planes and
their rank directory. Spark's writer commits the files, so any file system works and task retries leave no partial
output. The manifest is written last; a directory without one is incomplete.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from topicsieve.llm.batches import (
    unflatten_lists,
    flatten_bytes,
    select_id_and_text,
    build_token_ids_array,
    token_ids_type,
    share,
    slice_batches,
)
from topicsieve.llm.library_encoder import LibraryEncoder
from topicsieve.llm.numbering import with_offsets
from topicsieve.llm.wavelet import WaveletMatrix
from topicsieve.runtime.sizing import broadcast_if_small, task_count

SHARDS_SCHEMA = "shard bigint, n_tokens bigint, doc_ids array<bigint>, doc_ends array<bigint>, planes binary, ranks binary"
MANIFEST_SCHEMA = "shard bigint, start bigint, n_tokens bigint"

_LOOKUP_BATCH_SIZE = 1 << 16


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 1 << 22,
) -> "TokenShards":
    """Encode each full `text` with the tokenizers library, append `end_id`, and write the tokens in `doc_id` order.

    Documents are never split across shards. A shard is flushed when it reaches `shard_tokens` tokens or its partition
    ends. Null or empty text produces only `end_id`. All rows are written, including duplicates; null ids sort last,
    and ties are broken by a hash of the text. Other columns are ignored. `path` must not already contain shards.
    """
    spark = docs.sparkSession
    broadcast_encoder = share(spark, LibraryEncoder(tokenizer_path))

    def build_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        builder = _ShardBuilder(TaskContext.get().partitionId() << 32)
        for batch in slice_batches(batches, "text"):
            ids, offsets = broadcast_encoder.value.encode(*flatten_bytes(batch["text"]))
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            start = 0
            while start < batch.num_rows:
                end = min(
                    batch.num_rows,
                    np.searchsorted(
                        offsets, offsets[start] + shard_tokens - builder.n_tokens
                    ),
                )
                builder.add(
                    batch["doc_id"][start:end],
                    ids[offsets[start] : offsets[end]],
                    offsets[start : end + 1],
                )
                start = end
                if builder.n_tokens >= shard_tokens:
                    yield builder.as_row()
                    builder = _ShardBuilder(builder.number + 1)
        if builder.n_tokens:
            yield builder.as_row()

    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text")]
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(task_count(docs), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    options = {
        "maxRecordsPerFile": 1,
        "compression": "zstd",
        "parquet.enable.dictionary": False,
    }
    sorted_docs.mapInArrow(build_shards, SHARDS_SCHEMA).write.options(
        **options
    ).parquet(f"{path}/shards")

    sizes = (
        spark.read.schema(SHARDS_SCHEMA)
        .parquet(f"{path}/shards")
        .selectExpr("shard", "n_tokens", "shard >> 32 AS task")
    )
    manifest = with_offsets(sizes, [], ["task"], ["shard"], col("n_tokens"), "start")
    manifest.select("shard", "start", "n_tokens").write.parquet(f"{path}/manifest")
    return TokenShards(spark, path)


class TokenShards:
    """Reader for the output of `write_token_shards`. Positions are zero-based token offsets into the whole corpus."""

    def __init__(self, spark: SparkSession, path: str):
        self._manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/manifest")
        shards = spark.read.schema(SHARDS_SCHEMA).parquet(f"{path}/shards")
        self._shards = shards.join(
            broadcast_if_small(self._manifest.drop("n_tokens")), "shard"
        )

    def documents(self, packed: bool = False) -> DataFrame:
        """Return `doc_id`, `start`, `n_tokens` and `token_ids` (little-endian uint32 if `packed`) per document."""

        def unpack_documents(shard: _Shard) -> Iterator[dict]:
            yield {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.offsets[:-1],
                "n_tokens": np.diff(shard.offsets),
                "token_ids": build_token_ids_array(
                    shard.matrix.values(), shard.offsets, packed
                ),
            }

        schema = f"doc_id bigint, start bigint, n_tokens bigint, token_ids {token_ids_type(packed)}"
        return _map_shards(self._shards, unpack_documents, schema)

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return `position` and `token_id` in [`start`, `end`), reading bit planes only from overlapping shards."""

        def read_tokens(shard: _Shard) -> Iterator[dict]:
            for positions in _iter_range_chunks(
                max(start - shard.start, 0), min(end - shard.start, shard.matrix.length)
            ):
                yield {
                    "position": shard.start + positions,
                    "token_id": shard.matrix.access(positions),
                }

        overlapping = self._manifest.filter(
            f"start < {end} AND start + n_tokens > {start}"
        )
        first_shard, last_shard = overlapping.agg(
            F.min("shard"), F.max("shard")
        ).first()
        shards = self._shards.filter(col("shard").between(first_shard, last_shard))
        return _map_shards(shards, read_tokens, "position bigint, token_id bigint")

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return `token_id` and `n_occurrences` for a small set of ids, using two rank queries per id and shard."""

        def count_occurrences(shard: _Shard) -> Iterator[dict]:
            for token_id in set(token_ids):
                yield {"token_id": [token_id], "n": [shard.count(token_id)]}

        shard_counts = _map_shards(
            self._shards, count_occurrences, "token_id bigint, n bigint"
        )
        return shard_counts.groupBy("token_id").agg(F.sum("n").alias("n_occurrences"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return the `position`, `doc_id` and document-relative `offset` of every occurrence of `token_id`."""

        def find_occurrences(shard: _Shard) -> Iterator[dict]:
            for occurrences in _iter_range_chunks(0, shard.count(token_id)):
                positions = shard.matrix.select(token_id, occurrences)
                doc_indices = np.searchsorted(shard.offsets, positions, "right") - 1
                offsets = positions - shard.offsets[doc_indices]
                yield {
                    "position": shard.start + positions,
                    "doc_id": shard.doc_ids.take(doc_indices),
                    "offset": offsets,
                }

        return _map_shards(
            self._shards,
            find_occurrences,
            "position bigint, doc_id bigint, offset bigint",
        )


class _ShardBuilder:
    def __init__(self, number: int):
        self.number, self.n_tokens = number, 0
        self._doc_ids, self._ids, self._ends = [], [], []

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._doc_ids.append(doc_ids)
        self._ids.append(token_ids)
        self._ends.append(self.n_tokens + offsets[1:] - offsets[0])
        self.n_tokens += len(token_ids)

    def as_row(self) -> pa.RecordBatch:
        matrix = WaveletMatrix.of(np.concatenate(self._ids))
        doc_ends = np.concatenate(self._ends)
        list_offsets = np.array([0, len(doc_ends)])
        return pa.record_batch(
            {
                "shard": [self.number],
                "n_tokens": [self.n_tokens],
                "doc_ids": unflatten_lists(
                    pa.concat_arrays(self._doc_ids), list_offsets
                ),
                "doc_ends": unflatten_lists(doc_ends, list_offsets),
                "planes": [matrix.planes.tobytes()],
                "ranks": [matrix.ones_before.tobytes()],
            }
        )


@dataclass(frozen=True)
class _Shard:
    start: int
    doc_ids: pa.Array
    offsets: np.ndarray
    matrix: WaveletMatrix

    def count(self, token_id: int) -> int:
        return int(self.matrix.rank(token_id, np.array([self.matrix.length]))[0])


def _map_shards(
    shards: DataFrame, read_shard: Callable[[_Shard], Iterable[dict]], schema: str
) -> DataFrame:
    def read_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                matrix = WaveletMatrix.from_bytes(
                    *(row[name].as_py() for name in ("n_tokens", "planes", "ranks"))
                )
                offsets = np.append(0, row["doc_ends"].values.to_numpy())
                shard = _Shard(
                    row["start"].as_py(), row["doc_ids"].values, offsets, matrix
                )
                yield from map(pa.record_batch, read_shard(shard))

    return shards.mapInArrow(read_batches, schema)


def _iter_range_chunks(start: int, end: int) -> Iterator[np.ndarray]:
    for chunk_start in range(start, end, _LOOKUP_BATCH_SIZE):
        yield np.arange(chunk_start, min(chunk_start + _LOOKUP_BATCH_SIZE, end))
