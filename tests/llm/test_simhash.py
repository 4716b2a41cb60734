"""Test SimHash grouping against reference fingerprints and brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    connected_components,
    documents,
    random_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, table, collect_sorted_tuples
from topicsieve.llm import simhash
from topicsieve.llm.bk_trees import build_trees, search_trees
from topicsieve.llm.components import with_component_ids
from topicsieve.llm.queries import group_near_duplicates


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def brute_force_near_duplicates(rows: list[tuple]) -> list[tuple]:
    fingerprints = [fingerprint(text) for _, text in rows]
    edges = [
        pair
        for pair in combinations(range(len(rows)), 2)
        if (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count() <= 4
    ]
    components = connected_components(range(len(rows)), edges)
    member_ids = [
        [rows[member][0] for member in components[i] if rows[member][0] is not None]
        for i in range(len(rows))
    ]
    return [
        (row[0], bits, min(group, default=None))
        for row, bits, group in zip(rows, fingerprints, member_ids)
    ]


def make_clustered_fingerprints(seed: int, n: int) -> np.ndarray:
    """Generate dense clusters and chains of fingerprints by flipping a few bits of earlier ones."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < n:
        base = rng.choice(
            [0, fingerprints[-1], rng.choice(fingerprints), rng.getrandbits(64)]
        )
        fingerprints.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    return (
        np.random.default_rng(seed)
        .permutation(np.unique(np.array(fingerprints, np.uint64)))
        .view(np.int64)
    )


def find_pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int
) -> set[tuple[int, int]]:
    return set(
        zip(
            *np.nonzero(
                np.bitwise_count((left[:, None] ^ right).view(np.uint64)) <= radius
            )
        )
    )


@pytest.mark.parametrize("radius", [0, 4, 40])
def test_bk_tree_search_matches_brute_force(radius):
    fingerprints = make_clustered_fingerprints(1, 1200)[:900]
    offsets = np.array([0, 1, 300, 900])
    probes = np.tile(fingerprints, 3)
    tree_ids = np.repeat(np.arange(3), len(fingerprints))
    results = search_trees(
        fingerprints,
        build_trees(fingerprints, offsets),
        offsets,
        probes,
        tree_ids,
        radius,
    )
    pairs = [
        pair
        for probe_indices, nodes in results
        for pair in zip(probe_indices % len(fingerprints), nodes)
    ]
    assert len(pairs) == len(set(pairs)) and set(pairs) == find_pairs_within_radius(
        fingerprints, fingerprints, radius
    )


@pytest.mark.parametrize("n_prints", [10, 10**7, 10**10, 10**13])
def test_at_least_one_band_matches_at_hamming_distance_four(n_prints):
    masks = simhash.band_masks(n_prints, 4)
    rng = random.Random(2)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in masks)


def test_spanning_links_preserve_components_for_large_buckets_and_chains(spark):
    fingerprints = make_clustered_fingerprints(3, 700)
    nodes_df = table(
        spark,
        "node bigint, first_id bigint",
        ((int(bits), i) for i, bits in enumerate(fingerprints)),
    )
    components_df = with_component_ids(
        nodes_df, simhash.find_spanning_links(nodes_df, radius=4, shard_size=16)
    )
    expected = connected_components(
        range(len(fingerprints)),
        find_pairs_within_radius(fingerprints, fingerprints, 4),
    )
    assert collect_sorted_tuples(components_df.select("first_id", "component_id")) == [
        (i, min(expected[i])) for i in range(len(fingerprints))
    ]


def test_handles_edge_case_rows_and_skewed_group(spark, as_if_large):
    rng = random.Random(4)
    base_text = random_text(rng, 600)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (9, "IT'S  the SAME\nrow twice."),
        (10, "É é"),
        (11, "é é"),
    ]
    rows += [(100 + n, base_text + " more" * (n % 4)) for n in range(300)]
    actual = collect_sorted_tuples(simhash.find_near_duplicates(documents(spark, rows)))
    assert_same_rows(
        ((doc_id, bits % 2**64, group_id) for doc_id, bits, group_id in actual),
        brute_force_near_duplicates(rows),
    )


def test_deduplication_keeps_one_full_row_per_group(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (9, "IT'S  the SAME\nrow twice."),
        (None, "Another row without an id"),
        (None, ""),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    expected = [rows[i] for i in (0, 3, 5, 6, 7, 8, 10)]
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        (row[:2] for row in collect_sorted_tuples(deduplicated_df)), expected
    )


def test_empty_table(spark):
    assert (
        collect_sorted_tuples(simhash.find_near_duplicates(documents(spark, []))) == []
    )


def test_query_matches_brute_force(spark, sample_dir):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_sample_rows(sample_dir, "documents")
    ]
    expected = [
        (doc_id, f"{bits:016x}", group_id)
        for doc_id, bits, group_id in brute_force_near_duplicates(rows)
    ]
    assert_same_rows(
        collect_sorted_tuples(group_near_duplicates(spark, sample_dir)), expected
    )
