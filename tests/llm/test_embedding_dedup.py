"""Test multi-index embedding deduplication against brute-force search."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.support import connected_components, with_conflicting_columns
from tests.support import assert_same_rows, table, collect_sorted_tuples
from topicsieve.llm.blocks import pair_blocks_across_parts
from topicsieve.llm.embedding_dedup import IndexSettings, find_near_duplicate_vectors
from topicsieve.llm.multi_index import Grid, fit_index, l2_normalize
from topicsieve.llm.queries import group_similar_vectors

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def make_vectors_at_cosine(
    vectors: np.ndarray, cosines: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal


def brute_force_adjacency(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    unit_vectors = l2_normalize(vectors)
    return (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )


@pytest.mark.parametrize("slack", [0, 0.3, 100])
def test_traversal_visits_cells_within_slack_in_distance_order(slack):
    rng = np.random.default_rng(1)
    left_codebook = rng.random((5, 3))
    right_codebook = rng.random((7, 2))
    vectors = rng.random((50, 5))
    centroids = np.array(
        [[*left, *right] for left in left_codebook for right in right_codebook]
    )
    cells, offsets = Grid((left_codebook, right_codebook), slack).traverse(vectors)
    for vector, visited in zip(vectors, np.split(cells, offsets[1:-1]), strict=True):
        distances = ((centroids - vector) ** 2).sum(axis=1)
        assert visited.tolist() == [
            cell
            for cell in distances.argsort()
            if distances[cell] <= distances.min() + slack
        ]


def test_query_has_high_recall_and_no_false_positives_near_threshold(spark, tmp_path):
    rng = np.random.default_rng(2)
    originals = l2_normalize(rng.standard_normal((3000, 64)))
    vectors = np.vstack(
        [
            originals,
            3 * make_vectors_at_cosine(originals, rng.uniform(0.977, 0.985, 3000), rng),
        ]
    ).astype("f4")
    labels = np.tile(np.arange(3000) % 2, 2)
    rows = zip(range(6000), vectors.tolist(), labels.tolist())
    table(spark, VECTORS_SCHEMA, rows).write.parquet(f"{tmp_path}/embeddings.parquet")

    ids, degrees, component_ids, is_kept = map(
        np.array,
        zip(*collect_sorted_tuples(group_similar_vectors(spark, str(tmp_path)))),
    )
    expected_degrees = brute_force_adjacency(vectors, labels).sum(axis=1)
    assert (
        degrees <= expected_degrees
    ).all() and degrees.sum() >= 0.99 * expected_degrees.sum() > 0
    assert (component_ids == np.where(degrees, ids % 3000, ids)).all() and (
        is_kept == (ids == component_ids)
    ).all()


def test_dense_cluster_spanning_blocks_and_cells_counts_each_edge_once(
    spark, as_if_large
):
    rng = np.random.default_rng(3)
    cluster = make_vectors_at_cosine(
        np.tile(np.eye(6)[0], (200, 1)), rng.uniform(0.96, 1, 200), rng
    )
    vectors = np.vstack(
        [
            cluster,
            cluster[:20],
            np.tile(cluster[0], (80, 1)),
            rng.standard_normal((100, 6)),
        ]
    ).astype("f4")
    vectors_df = table(
        spark,
        VECTORS_SCHEMA,
        ((i, vector, 1) for i, vector in enumerate(vectors.tolist())),
    )
    result_df = find_near_duplicate_vectors(
        vectors_df, settings=IndexSettings(target_recall=1, cell_size=8, block_size=32)
    )

    adjacency = brute_force_adjacency(vectors, np.ones(len(vectors)))
    component_ids = [
        min(component)
        for component in connected_components(
            range(len(vectors)), zip(*np.nonzero(adjacency))
        ).values()
    ]
    assert collect_sorted_tuples(result_df) == [
        (i, adjacency[i].sum(), component_id, i == component_id)
        for i, component_id in enumerate(component_ids)
    ]


def test_tight_cluster_shares_one_hub_and_same_hub_pairs_meet_threshold():
    rng = np.random.default_rng(4)
    cosines = np.append(np.full(300, 0.9999), rng.uniform(0.98, 1, 300))
    cluster = make_vectors_at_cosine(np.tile(np.eye(4)[0], (600, 1)), cosines, rng)
    vectors = np.vstack([cluster, l2_normalize(rng.standard_normal((100, 4)))])
    hub_ids = fit_index(vectors, 4, 0.98, 0.99)[1].of(vectors)
    assert (
        len(set(hub_ids[:300])) == 1
        and hub_ids[0] > 0
        and (hub_ids[300:600] == 0).any()
    )
    assert (vectors @ vectors.T)[
        (hub_ids[:, None] == hub_ids) & (hub_ids > 0)
    ].min() >= 0.98


def test_pairs_only_rows_from_different_parts(spark):
    parts = [0] * 9 + [1] * 60 + [2]
    rows = [("a", part, node) for node, part in enumerate(parts)] + [
        ("b", 1, 100),
        ("b", 1, 101),
    ]
    block_pairs_df = pair_blocks_across_parts(
        table(spark, "cell string, hub int, node bigint", rows),
        ["cell"],
        "hub",
        col("node"),
        4,
    )
    pairs = [
        sorted((left, right))
        for row in block_pairs_df.collect()
        for left in row["items"]
        for right in row.visitors
    ]
    assert sorted(pairs) == [
        [left, right]
        for left in range(70)
        for right in range(70)
        if parts[left] < parts[right]
    ]


def test_adjacent_clusters_with_border_points_and_two_labels_match_brute_force(spark):
    rng = np.random.default_rng(5)
    centroids = np.repeat(
        l2_normalize(np.array([[1, 0, 0, 0, 0, 0], [1, 0.25, 0, 0, 0, 0]])), 150, axis=0
    )
    clusters = make_vectors_at_cosine(
        centroids, np.where(np.arange(300) % 5, 0.999, 0.99), rng
    )
    vectors = np.vstack([clusters, clusters[::7], rng.standard_normal((60, 6))]).astype(
        "f4"
    )
    labels = rng.integers(2, size=len(vectors))
    vectors_df = table(
        spark,
        VECTORS_SCHEMA,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
    )
    result_df = find_near_duplicate_vectors(
        vectors_df, settings=IndexSettings(target_recall=1, cell_size=8, block_size=16)
    )

    adjacency = brute_force_adjacency(vectors, labels)
    component_ids = [
        min(component)
        for component in connected_components(
            range(len(vectors)), zip(*np.nonzero(adjacency))
        ).values()
    ]
    assert collect_sorted_tuples(result_df) == [
        (i, adjacency[i].sum(), component_id, i == component_id)
        for i, component_id in enumerate(component_ids)
    ]


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    isolated_rows = [
        (10 * i + copy, vector, 1)
        for i, vector in enumerate(invalid_vectors, 1)
        for copy in (0, 1)
    ]
    isolated_rows += [
        (80, [1.0, 0.0], None),
        (81, [1.0, 0.0], None),
        (82, [1.0, 0.0], 2),
        (83, [1.0, 0.0, 0.0], 1),
    ]
    connected_rows = [
        (3, [1.0, 0.0], 1),
        (3, [1.0, 0.0], 1),
        (None, [3e38, 1e36], 1),
        (5, [1e-40, -0.0], 1),
    ]
    high_dim_rows = [(6, [1.0] * 5000, 1), (7, [2.0] * 5000, 1)]
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(
            table(spark, VECTORS_SCHEMA, isolated_rows + connected_rows + high_dim_rows)
        )
    )
    expected = [(row[0], 0, row[0], True) for row in isolated_rows] + [
        (row[0], 3, 3, row[0] == 3) for row in connected_rows
    ]
    assert_same_rows(
        collect_sorted_tuples(result_df), [*expected, (6, 1, 6, True), (7, 1, 6, False)]
    )


def test_empty_table(spark):
    assert (
        collect_sorted_tuples(
            find_near_duplicate_vectors(table(spark, VECTORS_SCHEMA, []))
        )
        == []
    )
