"""Near-duplicate detection with SimHash fingerprints and BK-trees.

Fingerprints are deduplicated, then bucketed so that any two within the Hamming radius share a bucket: if the 64 bits
are split into m bands, the two match on at least m - radius of them (Manku et al., "Detecting Near-Duplicates for Web
Crawling", 2007). Large buckets are split into several shards, and each shard is indexed by a BK-tree. Each tree is
broadcast to the later shards of its bucket, or joined to them if the trees are too large to broadcast. Tasks emit a
spanning forest of the edges they find, so a dense cluster yields no more rows than a sparse one. No match is missed.
"""

from collections.abc import Iterable, Iterator
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    lit,
    struct,
)
from xxhash import xxh64_intdigest

from topicsieve.llm.batches import (
    unflatten_lists,
    flatten_bytes,
    flatten_lists,
    sizes_to_offsets,
    slice_batches,
    sanitize_text,
)
from topicsieve.llm.bk_trees import build_trees, search_trees
from topicsieve.llm.blocks import split_into_blocks, pair_blocks
from topicsieve.llm.components import union_pairs, with_component_ids
from topicsieve.llm.selection import row_key, filter_by_row_keys
from topicsieve.operators.joins import join_by_key
from topicsieve.runtime.scratch import materialize

HASH_SEED = 42

_BUCKET_COLUMNS = ("mask", "bits")
# Bands are added until the expected bucket size meets the target, subject to the limit on buckets per fingerprint.
_TARGET_BUCKET_SIZE = 128
_MAX_BUCKETS_PER_FINGERPRINT = 128


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, shard_size: int = 2048
) -> DataFrame:
    """Cluster near-duplicate documents and return `doc_id`, `fingerprint` and `component_id`.

    Fingerprints within Hamming distance `radius` are connected, and `component_id` is the minimum `doc_id` in the
    connected component. It is null only if all ids in the component are null.

    Text is split on ASCII whitespace, and A-Z is lowercased. Text shorter than `shingle_words` forms a single shingle.
    Null or blank text has fingerprint 0, which is matched like any other, and a tied bit vote resolves to 0. Returns
    one row per input row, including duplicates; other columns are ignored. `shard_size` limits the size of each
    BK-tree and does not affect the result.
    """
    return _assign_components(docs, shingle_words, radius, shard_size).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, shard_size: int = 2048
) -> DataFrame:
    """Keep the row with the minimum `doc_id` in each `find_near_duplicates` component, preserving all columns.

    Ties are broken by a hash of the text. Among rows with the same id and text, an arbitrary one is kept.
    """
    clustered = _assign_components(
        docs, shingle_words, radius, shard_size, row_key().alias("row_key")
    )
    candidates = materialize(
        clustered.groupBy("root", "component_id", "doc_id", "row_key").count()
    )
    representatives = (
        candidates.groupBy("root")
        .agg(
            expr("min(row_key) FILTER (WHERE doc_id <=> component_id) AS winner"),
            expr("sum(count) AS n_rows"),
        )
        .filter("n_rows > 1")
    )
    cluster_members = materialize(
        join_by_key(candidates, representatives, ["root"], "inner")
    )
    unique_docs = filter_by_row_keys(
        docs, cluster_members.filter("row_key != winner OR count > 1"), listed=False
    )
    duplicate_keys = cluster_members.filter("row_key = winner AND count > 1")
    if duplicate_keys.count() == 0:
        return unique_docs
    return unique_docs.union(
        filter_by_row_keys(docs, duplicate_keys, listed=True).transform(
            _deduplicate_by_row_key
        )
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = 4, *extra_cols: Column
) -> DataFrame:
    """Return `doc_id`, `extra_cols` and each row's 64-bit SimHash `fingerprint` as a signed bigint."""
    input_df = docs.select(
        col("doc_id").cast("bigint"), *extra_cols, sanitize_text("text").alias("text")
    )

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            fingerprints = _majority_bits(
                *_shingle_hashes(batch["text"], shingle_words)
            )
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints)
            )

    return input_df.mapInArrow(
        fingerprint_batches,
        f"{input_df.drop('text').schema.toDDL()}, fingerprint bigint",
    )


def find_spanning_links(
    fingerprints: DataFrame, radius: int, shard_size: int
) -> DataFrame:
    """Return (`node`, `neighbour`) edges that yield the same connected components as all pairs within `radius`.

    `fingerprints` must be deduplicated and materialized.
    """
    masks = array(
        *(lit(mask).cast("bigint") for mask in band_masks(fingerprints.count(), radius))
    )
    bucketed = fingerprints.select("node", explode(masks).alias("mask")).withColumn(
        "bits", expr("node & mask")
    )
    shards = split_into_blocks(bucketed, _BUCKET_COLUMNS, col("node"), shard_size)

    def index_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "items", 1 << 18):
            nodes, offsets = flatten_lists(batch["items"])
            yield batch.append_column(
                "slots",
                unflatten_lists(build_trees(nodes.to_numpy(), offsets), offsets),
            )

    def search_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "items", 1 << 16):
            (nodes, offsets), (probes, probe_offsets) = flatten_lists(
                batch["items"]
            ), flatten_lists(batch["probes"])
            nodes = nodes.to_numpy()
            probes = probes.to_numpy()
            slots = batch["slots"].flatten().to_numpy()
            distinct, inverse = np.unique(
                np.concatenate([nodes, probes]), return_inverse=True
            )
            roots = np.arange(len(distinct))
            tree_ids = np.repeat(np.arange(batch.num_rows), np.diff(probe_offsets))
            for probe_indices, match_indices in search_trees(
                nodes, slots, offsets, probes, tree_ids, radius
            ):
                union_pairs(
                    roots, inverse[len(nodes) + probe_indices], inverse[match_indices]
                )
            non_root = roots != np.arange(len(distinct))
            yield pa.record_batch(
                {"node": distinct[non_root], "neighbour": distinct[roots[non_root]]}
            )

    trees = materialize(
        shards.mapInArrow(index_batches, f"{shards.schema.toDDL()}, slots array<int>")
    )
    searches = pair_blocks(trees, _BUCKET_COLUMNS).selectExpr(
        "items", "slots", "coalesce(visitors, items) AS probes"
    )
    return searches.mapInArrow(search_batches, "node bigint, neighbour bigint")


def band_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within `radius` match under at least one mask."""
    if not 0 <= radius < 64:
        raise ValueError("the radius must be from 0 to 63 bits")
    masks: list[int] = []
    for n_bands in range(radius + 1, 65):
        boundaries = [64 * band // n_bands for band in range(n_bands + 1)]
        bands = [(1 << end) - (1 << start) for start, end in pairwise(boundaries)]
        candidate_masks = [
            sum(subset) for subset in combinations(bands, n_bands - radius)
        ]
        if len(candidate_masks) > _MAX_BUCKETS_PER_FINGERPRINT:
            break
        masks = candidate_masks
        if (
            n_fingerprints >> min(mask.bit_count() for mask in masks)
            <= _TARGET_BUCKET_SIZE
        ):
            break
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_components(
    docs: DataFrame,
    shingle_words: int,
    radius: int,
    shard_size: int,
    *extra_cols: Column,
) -> DataFrame:
    fingerprints = materialize(compute_fingerprints(docs, shingle_words, *extra_cols))
    nodes = fingerprints.groupBy(col("fingerprint").alias("node"))
    nodes = materialize(
        nodes.agg(F.min("doc_id").alias("first_id"), count("*").alias("copies"))
    )
    components = with_component_ids(
        nodes, find_spanning_links(nodes, radius, shard_size)
    )
    duplicates = components.filter(
        "copies > 1 OR root != node OR NOT component_id <=> first_id"
    )
    duplicates = duplicates.selectExpr("node AS fingerprint", "root", "component_id")
    return join_by_key(fingerprints, duplicates, ["fingerprint"], "left").withColumns(
        {
            "root": coalesce("root", "fingerprint"),
            "component_id": coalesce("component_id", "doc_id"),
        }
    )


def _deduplicate_by_row_key(docs: DataFrame) -> DataFrame:
    return (
        docs.groupBy(row_key().alias("key"))
        .agg(first(struct("*")).alias("row"))
        .select("row.*")
    )


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes and the offsets of each text within it."""
    data, offsets = flatten_bytes(texts)
    data, hashes = data.lower(), []
    for start, end in pairwise(offsets.tolist()):
        words = data[start:end].split()
        shingles = map(
            b" ".join,
            zip(*(words[skip:] for skip in range(min(shingle_words, len(words))))),
        )
        hashes.append(
            np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
        )
    return np.concatenate(hashes), sizes_to_offsets(list(map(len, hashes)))


def _majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one fingerprint per group of hashes, keeping the bits set in more than half of them."""
    n_hashes = np.diff(offsets)
    fingerprints = np.zeros(len(offsets) - 1, np.uint64)
    nonempty = np.flatnonzero(n_hashes)
    # Count two bit positions per pass, one in each 32-bit half of a 64-bit sum.
    for bit in range(32):
        votes = (
            np.add.reduceat((hashes >> bit) & (1 << 32 | 1), offsets[nonempty])
            .view(np.uint32)
            .reshape(-1, 2)
        )
        fingerprints[nonempty] |= (votes > n_hashes[nonempty, None] // 2).astype(
            np.uint32
        ).view(np.uint64).ravel() << bit
    return fingerprints.view(np.int64)
