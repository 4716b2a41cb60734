"""Near-duplicate embedding detection using an inverted multi-index with exact verification.

Identical vectors are deduplicated first. Each distinct vector is assigned to its nearest grid cell and probes the next
nearest cells within the slack needed for the target recall. For each cell and label, assigned vectors are compared with
probing vectors in double precision, in blocks of bounded size. Tasks emit link counts and a spanning forest rather than
all matching pairs.

In a large near-duplicate cluster, the core is the set of vectors so close to the hub that every pair is guaranteed to
match. Links within a core are counted without pairwise comparison, so core vectors are only compared with the other
vectors in their cells.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from topicsieve.llm.batches import (
    unflatten_lists,
    flatten_lists,
    concat_ranges,
    share,
    slice_batches,
)
from topicsieve.llm.blocks import (
    pair_blocks_across_parts,
    split_into_blocks,
    pair_blocks,
)
from topicsieve.llm.components import union_pairs, with_component_ids
from topicsieve.llm.multi_index import Grid, Hubs, fit_index, l2_normalize
from topicsieve.operators.joins import join_by_key
from topicsieve.runtime.scratch import materialize, materialize_numbered

_CONTENT_HASH_COLUMNS = ("content_high", "content_low")
_BUCKET_COLUMNS = ("label", "n_dimensions", "cell")
_SAMPLE_PER_CODEWORD = 32
_MIN_SAMPLE_SIZE = 4096


@dataclass(frozen=True)
class IndexSettings:
    """Tuning parameters for the inverted multi-index.

    `target_recall` applies to pairs at the similarity threshold; recall is higher for more similar pairs. The grid has
    one cell per `cell_size` vectors of the largest label, capped by the codebook size that `max_sample` vectors can
    train. Only that sample is collected to the driver. A task compares blocks of about `block_size` vectors each.
    """

    target_recall: float = 0.999
    cell_size: int = 32
    max_sample: int = 65_536
    block_size: int = 1024


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each row of `vec_id`, `embedding` and `label`.

    Two rows are linked if they share a label and dimension and the search finds a cosine similarity of at least
    `min_cosine`. `n_links` counts a row's direct links, `component_id` is the minimum `vec_id` in its connected
    component, and `kept` flags the row with that id.

    Rows are never linked if the label is null, or if the vector is null, empty, all zeros or contains a null or
    non-finite value. Each input row produces one output row, and duplicate rows link to each other. A null `vec_id` is
    used as the component id only if the component has no other id. Other columns are ignored.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    is_valid = (
        "label IS NOT NULL AND exists(embedding, x -> x != 0) "
        "AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )
    hash_exprs = (
        f"xxhash64({salt}, label, embedding) AS {name}"
        for salt, name in enumerate(_CONTENT_HASH_COLUMNS)
    )
    rows = vectors.selectExpr(
        "bigint(vec_id) AS vec_id",
        "label",
        f"if({is_valid}, embedding, NULL) AS embedding",
    )
    rows = rows.selectExpr("*", *hash_exprs)
    distinct_vectors = (
        rows.filter("embedding IS NOT NULL")
        .groupBy(*_CONTENT_HASH_COLUMNS, "label", "embedding")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
        .transform(materialize_numbered)
        .withColumnRenamed("row_no", "node")
    )

    indexed_vectors = materialize(
        _assign_cells_and_hubs(
            distinct_vectors,
            *_fit_index_on_sample(distinct_vectors, min_cosine, settings),
        )
    )
    links = materialize(
        _verify_candidates(
            _build_candidate_blocks(indexed_vectors, settings.block_size), min_cosine
        ).union(_build_core_links(indexed_vectors))
    )
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked_vectors = (
        with_component_ids(distinct_vectors.drop("label", "embedding"), links)
        .join(degrees.hint("merge"), "node", "left")
        .selectExpr(
            *_CONTENT_HASH_COLUMNS,
            "coalesce(n_links, 0) + copies - 1 AS n_links",
            "component_id",
        )
        .filter("n_links > 0")
    )
    return (
        join_by_key(
            rows.select("vec_id", *_CONTENT_HASH_COLUMNS),
            linked_vectors,
            _CONTENT_HASH_COLUMNS,
            "left",
        )
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", expr("vec_id <=> component_id"))
    )


def _fit_index_on_sample(
    distinct_vectors: DataFrame, min_cosine: float, settings: IndexSettings
) -> tuple[Grid, Hubs]:
    n_vectors, max_label_count = (
        distinct_vectors.groupBy("label")
        .count()
        .agg(F.sum("count"), F.max("count"))
        .first()
    )
    if not n_vectors:
        return Grid((np.zeros((1, 1)), np.zeros((1, 1))), 0.0), Hubs(
            np.zeros((0, 2)), min_cosine
        )
    target_codewords = math.ceil(math.sqrt(max_label_count / settings.cell_size))
    n_codewords = max(
        1, min(target_codewords, settings.max_sample // _SAMPLE_PER_CODEWORD)
    )
    sample_size = min(
        settings.max_sample, max(_MIN_SAMPLE_SIZE, _SAMPLE_PER_CODEWORD * n_codewords)
    )
    sampled_rows = (
        distinct_vectors.filter(
            f"pmod(content_low, {n_vectors}) < {2 * sample_size + 64}"
        )
        .orderBy(*_CONTENT_HASH_COLUMNS)
        .limit(sample_size)
    )
    values, offsets = flatten_lists(
        sampled_rows.select("embedding").toArrow()["embedding"].combine_chunks()
    )
    lengths, frequencies = np.unique(np.diff(offsets), return_counts=True)
    sample = _to_unit_matrix(values.to_numpy(), offsets, lengths[frequencies.argmax()])
    return fit_index(sample, n_codewords, min_cosine, settings.target_recall)


def _assign_cells_and_hubs(
    distinct_vectors: DataFrame, grid: Grid, hubs: Hubs
) -> DataFrame:
    """Add the `cells` each vector probes, primary cell first, and the `hub` whose core contains it (0 if none)."""
    broadcast_index = share(distinct_vectors.sparkSession, (grid, hubs))
    rows = distinct_vectors.select("node", "copies", "label", "embedding")

    def index_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grid, hubs = broadcast_index.value
        for batch in slice_batches(batches, "embedding", 1024 * grid.n_dimensions):
            values, offsets = flatten_lists(batch["embedding"])
            vectors = _to_unit_matrix(values.to_numpy(), offsets, grid.n_dimensions)
            hub_ids = np.where(
                np.diff(offsets) == grid.n_dimensions, hubs.of(vectors), 0
            )
            yield batch.append_column(
                "cells", unflatten_lists(*grid.traverse(vectors))
            ).append_column("hub", pa.array(hub_ids))

    return rows.mapInArrow(
        index_batches, f"{rows.schema.toDDL()}, cells array<bigint>, hub bigint"
    )


def _build_candidate_blocks(indexed_vectors: DataFrame, block_size: int) -> DataFrame:
    """Build block pairs that cover each pair of vectors probing a `cell` once, excluding pairs in the same core."""
    probes = indexed_vectors.selectExpr(
        "*", "size(embedding) AS n_dimensions", "explode(cells) AS cell"
    )
    item = struct("node", "copies", "embedding", "cells")
    columns = ["cell", "items", "visitors"]
    non_core_pairs = pair_blocks(
        split_into_blocks(probes.filter("hub = 0"), _BUCKET_COLUMNS, item, block_size),
        _BUCKET_COLUMNS,
    )
    core_bucket_probes = join_by_key(
        probes,
        probes.filter("hub > 0").select(*_BUCKET_COLUMNS).distinct(),
        _BUCKET_COLUMNS,
        "semi",
    )
    cross_core_pairs = pair_blocks_across_parts(
        core_bucket_probes, _BUCKET_COLUMNS, "hub", item, block_size
    )
    return non_core_pairs.select(columns).union(cross_core_pairs.select(columns))


def _verify_candidates(block_pairs: DataFrame, min_cosine: float) -> DataFrame:
    """Compare each block pair and return each linked `node`, its `n_links` there and a `neighbour` in its component."""

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "items", 1 << 15):
            blocks = zip(
                batch["cell"].to_pylist(),
                _iter_blocks(batch["items"]),
                _iter_blocks(batch["visitors"]),
            )
            columns = zip(
                *(
                    _compare_blocks(cell, block, other_block, min_cosine)
                    for cell, block, other_block in blocks
                )
            )
            yield pa.record_batch(
                list(map(np.concatenate, columns)), ["node", "neighbour", "n_links"]
            )

    return block_pairs.mapInArrow(
        verify_batches, "node bigint, neighbour bigint, n_links bigint"
    )


def _build_core_links(indexed_vectors: DataFrame) -> DataFrame:
    """Return `node`, `neighbour` and `n_links` for links within each core, as a star graph around its minimum node."""
    core_keys = ["label", "hub"]
    members = indexed_vectors.filter("hub > 0").select(*core_keys, "node", "copies")
    cores = members.groupBy(*core_keys).agg(
        F.min("node").alias("neighbour"), F.sum("copies").alias("n_rows")
    )
    return join_by_key(members, cores, core_keys, "inner").selectExpr(
        "node", "neighbour", "n_rows - copies AS n_links"
    )


@dataclass(frozen=True)
class _Block:
    nodes: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    cells: np.ndarray
    cell_offsets: np.ndarray

    @property
    def homes(self) -> np.ndarray:
        return self.cells[self.cell_offsets[:-1]]

    def links(
        self, cell: int, queries: "_Block", min_cosine: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of matching pairs between this block's vectors assigned to `cell` and `queries`.

        If two vectors probe each other's primary cell, the pair is reported only in the cell of the smaller node.
        """
        assigned_indices = np.flatnonzero(self.homes == cell)
        left, right = np.nonzero(
            self.vectors[assigned_indices] @ queries.vectors.T >= min_cosine
        )
        left = assigned_indices[left]
        probe_keys = (
            np.repeat(np.arange(len(self.nodes)), np.diff(self.cell_offsets)) << 40
            | self.cells
        )
        is_redundant = (self.nodes[left] >= queries.nodes[right]) & np.isin(
            left << 40 | queries.homes[right], probe_keys
        )
        return left[~is_redundant], right[~is_redundant]


def _iter_blocks(column: pa.ListArray) -> Iterator[_Block | None]:
    items, offsets = flatten_lists(column)
    nodes, copies, embeddings, cells = items.flatten()
    (values, value_offsets), (cells, cell_offsets) = flatten_lists(
        embeddings
    ), flatten_lists(cells)
    nodes, copies, values, cells = (
        array.to_numpy() for array in (nodes, copies, values, cells)
    )
    for start, end in pairwise(offsets.tolist()):
        if start == end:
            yield None
            continue
        vectors = l2_normalize(
            values[value_offsets[start] : value_offsets[end]].reshape(end - start, -1)
        )
        bounds = cell_offsets[start : end + 1]
        yield _Block(
            nodes[start:end],
            copies[start:end],
            vectors,
            cells[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )


def _compare_blocks(
    cell: int, block: _Block, other_block: _Block | None, min_cosine: float
) -> tuple[np.ndarray, ...]:
    if other_block is None:
        nodes, copies, (left, right) = (
            block.nodes,
            block.copies,
            block.links(cell, block, min_cosine),
        )
    else:
        nodes = np.append(block.nodes, other_block.nodes)
        copies = np.append(block.copies, other_block.copies)
        forward_links = block.links(cell, other_block, min_cosine)
        reverse_links = other_block.links(cell, block, min_cosine)
        left = np.append(forward_links[0], reverse_links[1])
        right = len(block.nodes) + np.append(forward_links[1], reverse_links[0])
    roots = np.arange(len(nodes))
    n_links = np.zeros(len(nodes), np.int64)
    np.add.at(n_links, left, copies[right])
    np.add.at(n_links, right, copies[left])
    union_pairs(roots, left, right)
    return nodes[n_links > 0], nodes[roots[n_links > 0]], n_links[n_links > 0]


def _to_unit_matrix(values: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Return L2-normalized vectors, padded or truncated to `width`. Used for indexing only, not for verification."""
    sizes = np.minimum(np.diff(offsets), width)
    matrix = np.zeros((len(sizes), width))
    matrix[np.arange(width) < sizes[:, None]] = values[
        concat_ranges(offsets[:-1], sizes)
    ]
    return l2_normalize(matrix)
