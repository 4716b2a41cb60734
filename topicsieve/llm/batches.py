"""Convert text and token ids between Spark, Arrow and NumPy without allocating a Python object per value."""

import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

# Bytes of text a task processes at a time. Its working memory is a few dozen times this.
SLICE_BYTES = 2 * 1024 * 1024


def sanitize_text(column: str) -> Column:
    """Cast a column to valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and the full sanitized `text`, to avoid name collisions with an operator's own columns."""
    return docs.select(
        col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into slices of about `size` bytes or list items in `column`. The last row may overshoot."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        sizes = length_fn(batch[column]).fill_null(0).to_numpy()
        starts = np.unique(sizes_to_offsets(sizes)[:-1] // size, return_index=True)[
            1
        ].tolist()
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)
    # Python workers are reused, and would otherwise hold their peak memory while other stages need it.
    pa.default_memory_pool().release_unused()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + size) into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def flatten_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Flatten a string or binary array into its concatenated bytes and value offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def unflatten_bytes(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from bytes and offsets without copying the data. Inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list array into its concatenated items and list offsets. Nulls are treated as empty."""
    return lists.flatten(), sizes_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def unflatten_lists(items: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from items and offsets. Inverse of `flatten_lists`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), items)


def token_ids_type(packed: bool) -> str:
    """Return the Spark type for token ids: binary (little-endian uint32) if `packed`, otherwise an integer array."""
    return "binary" if packed else "array<int>"


def build_token_ids_array(
    ids: np.ndarray, offsets: np.ndarray, packed: bool
) -> pa.Array:
    """Build an Arrow array of token ids matching `token_ids_type`."""
    return (
        unflatten_bytes(ids.astype("<u4"), 4 * offsets)
        if packed
        else unflatten_lists(ids.astype(np.int32), offsets)
    )


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object from this package along with its code. Python workers cache it across tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)
