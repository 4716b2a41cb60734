"""Incremental token counting that avoids re-encoding a whole document after an edit.

Each document has a segment tree over its pre-tokens, held in two array columns that can be persisted with it. A leaf
covers a short run of whole pre-tokens, and each node stores the character and token counts of its subtree. An edit
looks up the affected leaves by character offset, including the context that pre-token boundaries depend on. Only those
leaves are re-encoded, and their ancestors' sums are updated. The counts are exact.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from topicsieve.llm.batches import (
    flatten_bytes,
    flatten_lists,
    select_id_and_text,
    share,
    slice_batches,
    sanitize_text,
)
from topicsieve.llm.bpe import Vocabulary, load_vocabulary
from topicsieve.llm.pieces import SPACE

EDITS_TYPE = "array<struct<position: bigint, removed: bigint, inserted: string>>"
TREES_SCHEMA = "doc_id bigint, text string, n_tokens bigint, char_sums array<int>, token_sums array<int>"
EDITED_TREES_SCHEMA = (
    f"{TREES_SCHEMA}, n_tokens_before bigint, n_edits bigint, encoded_chars bigint"
)

_LEAF_BYTES = 128

Leaves = tuple[list[int], list[int]]


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Count each document's byte-level BPE tokens and build its segment tree, without a shuffle.

    Returns `doc_id`, `text`, `n_tokens`, `char_sums` and `token_sums` for every input row, including duplicates and
    rows with a null `doc_id`. Null text is treated as empty and has no tokens. Other columns are ignored.
    """
    return _map_batches(
        select_id_and_text(docs), tokenizer_path, [_with_trees], TREES_SCHEMA
    )


def count_and_edit(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Run `count_tokens` and `apply_edits` in one pass, for documents that have `edits` but no segment trees yet."""
    input_df = docs.select(
        col("doc_id").cast("bigint"),
        sanitize_text("text").alias("text"),
        _valid_edits_column(),
    )
    return _map_batches(
        input_df, tokenizer_path, [_with_trees, _edit_batch], EDITED_TREES_SCHEMA
    )


def apply_edits(counts_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Apply the `edits` column to the output of `count_tokens` or a previous call, and update the token counts.

    An edit replaces `removed` code points at the zero-based `position` with `inserted`. Edits are applied in array
    order, each to the result of the previous one. Ranges are clamped to the text. A null array, edit or position is a
    no-op; a null `removed` is treated as 0 and a null `inserted` as empty. Rows are processed independently, including
    duplicates; other columns are ignored.

    Returns the `count_tokens` columns plus `n_tokens_before`, `n_edits` and `encoded_chars` (characters re-encoded).
    """
    input_df = counts_df.select(
        "doc_id", "text", "n_tokens", "char_sums", "token_sums", _valid_edits_column()
    )
    return _map_batches(input_df, tokenizer_path, [_edit_batch], EDITED_TREES_SCHEMA)


def _map_batches(
    df: DataFrame, tokenizer_path: str, transforms: list[Callable], schema: str
) -> DataFrame:
    broadcast_vocabulary = share(df.sparkSession, load_vocabulary(tokenizer_path))

    def transform_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            for transform in transforms:
                batch = transform(batch, broadcast_vocabulary.value)
            yield batch

    return df.mapInArrow(transform_batches, schema)


def _valid_edits_column() -> Column:
    fields = "edit.position, greatest(edit.removed, 0), make_valid_utf8(coalesce(edit.inserted, ''))"
    edits = f"transform(filter(edits, edit -> edit.position IS NOT NULL), edit -> struct({fields}))"
    return expr(f"coalesce(cast({edits} AS {EDITS_TYPE}), array()) AS edits")


def _with_trees(batch: pa.RecordBatch, vocabulary: Vocabulary) -> pa.RecordBatch:
    trees = [
        SegmentTree.over(*leaves)
        for leaves in _compute_leaf_counts(batch["text"], vocabulary)
    ]
    return pa.record_batch(
        dict(zip(batch.column_names, batch.columns)) | _tree_columns(trees)
    )


def _edit_batch(batch: pa.RecordBatch, vocabulary: Vocabulary) -> pa.RecordBatch:
    trees = list(
        map(
            SegmentTree,
            _to_python_lists(batch["char_sums"]),
            _to_python_lists(batch["token_sums"]),
        )
    )
    buffers = list(
        map(_EditBuffer, batch["text"].to_pylist(), trees, batch["edits"].to_pylist())
    )
    _apply_edits_in_rounds(buffers, vocabulary)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "text": [buffer.text for buffer in buffers],
            **_tree_columns(trees),
            "n_tokens_before": batch["n_tokens"],
            "n_edits": [len(buffer.edits) for buffer in buffers],
            "encoded_chars": [buffer.encoded_chars for buffer in buffers],
        }
    )


@dataclass
class SegmentTree:
    """Character and token sums in heap layout: the root is 1, node n has children 2n and 2n + 1. Leaves may be empty."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, leaf_chars: list[int], leaf_tokens: list[int]) -> "SegmentTree":
        return cls(_build_segment_tree(leaf_chars), _build_segment_tree(leaf_tokens))

    def find(self, position: int) -> tuple[int, int]:
        """Return the leaf containing `position`, clamped to the text, and that leaf's starting character offset."""
        position = max(0, min(position, self.chars[1] - 1))
        node = 1
        offset = 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= offset + self.chars[node]:
                offset += self.chars[node]
                node += 1
        return node, offset

    def replace(self, first: int, last: int, leaves: Leaves) -> None:
        """Replace leaves `first` through `last`, merging adjacent pairs of new leaves if needed.

        If they still do not fit, the tree is rebuilt from its leaf counts.
        """
        n_slots, n_new = last - first + 1, len(leaves[0])
        for sums, counts in zip((self.chars, self.tokens), leaves):
            if n_new > 2 * n_slots:
                sums[:] = _build_segment_tree(
                    _strip_padding(
                        sums[len(sums) // 2 : first] + counts + sums[last + 1 :]
                    )
                )
                continue
            sums[first : last + 1] = [
                sum(counts[i * n_new // n_slots : (i + 1) * n_new // n_slots])
                for i in range(n_slots)
            ]
            low, high = first // 2, last // 2
            while low:
                for node in range(low, high + 1):
                    sums[node] = sums[2 * node] + sums[2 * node + 1]
                low, high = low // 2, high // 2


@dataclass
class _EditBuffer:
    text: str
    tree: SegmentTree
    edits: list[dict]
    encoded_chars: int = 0

    def splice(
        self, position: int, removed: int, inserted: str, context: int
    ) -> tuple[int, int, str]:
        """Apply one edit to the text. Return the first and last stale leaves and the region to re-encode."""
        start, end = (
            max(0, min(offset, len(self.text)))
            for offset in (position, position + removed)
        )
        first, region_start = self.tree.find(start - context)
        last, last_start = self.tree.find(end + context)
        region = (
            self.text[region_start:start]
            + inserted
            + self.text[end : last_start + self.tree.chars[last]]
        )
        self.text = self.text[:start] + inserted + self.text[end:]
        self.encoded_chars += len(region)
        return first, last, region


def _apply_edits_in_rounds(buffers: list[_EditBuffer], vocabulary: Vocabulary) -> None:
    """Apply one edit per buffer in each round, so that the affected regions can be encoded as a batch."""
    edit_index = 0
    while buffers := [buffer for buffer in buffers if edit_index < len(buffer.edits)]:
        stale = [
            buffer.splice(**buffer.edits[edit_index], context=vocabulary.splitter.reach)
            for buffer in buffers
        ]
        regions = pa.array([region for _, _, region in stale], pa.large_string())
        for buffer, (first, last, _), leaves in zip(
            buffers, stale, _compute_leaf_counts(regions, vocabulary)
        ):
            buffer.tree.replace(first, last, leaves)
        edit_index += 1


def _compute_leaf_counts(texts: pa.Array, vocabulary: Vocabulary) -> list[Leaves]:
    """Split each text into leaves and return their character and token counts.

    Only a text's last leaf may end in whitespace, because whitespace pre-tokenization depends on what follows it.
    """
    data, offsets = flatten_bytes(texts)
    bounds = vocabulary.splitter.bounds(data, offsets)
    _, token_offsets = vocabulary.encode_pretokens(data, bounds)
    stable_bounds = bounds[1:][vocabulary.splitter.kinds(data)[bounds[1:] - 1] != SPACE]
    text_starts = np.repeat(
        offsets[:-1], np.diff(np.searchsorted(stable_bounds, offsets, "right"))
    )
    splits = np.union1d(
        offsets,
        stable_bounds[
            np.diff((stable_bounds - text_starts) // _LEAF_BYTES, prepend=0) > 0
        ],
    )

    continuations = np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 == 0b10)
    chars = np.diff(splits - np.searchsorted(continuations, splits)).tolist()
    tokens = np.diff(token_offsets[np.searchsorted(bounds, splits)]).tolist()
    return [
        (chars[start:end], tokens[start:end])
        for start, end in pairwise(np.searchsorted(splits, offsets).tolist())
    ]


def _build_segment_tree(leaves: list[int]) -> list[int]:
    width = 1 << max(0, len(leaves) - 1).bit_length()
    sums = [0] * width + leaves + [0] * (width - len(leaves))
    for node in range(width - 1, 0, -1):
        sums[node] = sums[2 * node] + sums[2 * node + 1]
    return sums


def _strip_padding(leaves: list[int]) -> list[int]:
    """Drop empty leaves. A leaf has tokens if and only if it has characters, so the two arrays stay aligned."""
    return [leaf for leaf in leaves if leaf]


def _to_python_lists(column: pa.ListArray) -> list[list[int]]:
    items, offsets = flatten_lists(column)
    items = items.to_numpy().tolist()
    return [items[start:end] for start, end in pairwise(offsets.tolist())]


def _tree_columns(trees: list[SegmentTree]) -> dict[str, pa.Array]:
    return {
        "n_tokens": pa.array([tree.tokens[1] for tree in trees], pa.int64()),
        "char_sums": pa.array([tree.chars for tree in trees], pa.list_(pa.int32())),
        "token_sums": pa.array([tree.tokens for tree in trees], pa.list_(pa.int32())),
    }
