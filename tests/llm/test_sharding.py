"""Test that balanced label propagation always keeps shards balanced and cuts edges only when necessary."""

import random
import zlib
from collections import Counter

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_no_python_udfs,
    documents,
    read_sample_rows,
)
from tests.support import assert_same_rows, group_rows, table, collect_sorted_tuples
from topicsieve.llm.queries import assign_shards
from topicsieve.llm.sharding import shard_documents


def assert_balanced_and_contiguous(rows: list, n_shards: int) -> None:
    by_shard = group_rows(rows, "shard")
    sizes = [len(by_shard.get(shard, [])) for shard in range(n_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard)))
        for shard in by_shard.values()
    )


def test_edge_case_rows_get_same_slots_regardless_of_input_order(spark):
    rows = [*EDGE_CASE_DOCUMENTS, *((100 + n, f"text {n % 70}") for n in range(90))]
    sharded_df = shard_documents(documents(spark, rows), 3)
    assert_no_python_udfs(sharded_df)
    assert_balanced_and_contiguous(assignments := sharded_df.collect(), 3)
    expected_metadata = [
        (doc_id, len(data := (text or "").encode()), zlib.crc32(data))
        for doc_id, text in rows
    ]
    assert_same_rows((row[:3] for row in assignments), expected_metadata)
    assert all(
        len({row.shard for row in group}) == 1
        for group in group_rows(assignments, "text_crc32").values()
    )
    assert_same_rows(
        collect_sorted_tuples(
            shard_documents(documents(spark, rows[::-1]).repartition(5), 3)
        ),
        assignments,
    )


def test_oversized_group_fills_one_shard_and_overflows(spark, as_if_large):
    rows = [(n, "hot" if n % 3 == 0 else f"text {n}") for n in range(600)]
    assignments = shard_documents(
        documents(spark, rows), 10, max_iterations=1
    ).collect()
    assert_balanced_and_contiguous(assignments, 10)
    assert (
        max(Counter(row.shard for row in assignments if row.doc_id % 3 == 0).values())
        == 60
    )


def test_full_shards_swap_documents_to_reduce_edge_cut(spark):
    rng = random.Random(1)
    edges = [
        (n, n // 100 * 100 + rng.randrange(100)) for n in range(200) for _ in range(25)
    ]
    edges_df = table(
        spark, "doc_id bigint, linked_id bigint", [*edges, (None, 1), (1, 999)]
    )
    docs = documents(spark, ((n, f"text {n}") for n in range(200)))
    assignments = shard_documents(docs, 2, edges_df).collect()
    assert_balanced_and_contiguous(assignments, 2)
    shard_by_doc = {row.doc_id: row.shard for row in assignments}
    assert sum(
        shard_by_doc[src] != shard_by_doc[dst] for src, dst in edges
    ) < 0.1 * len(edges)


def test_empty_table_and_more_shards_than_rows(spark):
    assert collect_sorted_tuples(shard_documents(documents(spark, []), 4)) == []
    assert_balanced_and_contiguous(
        shard_documents(documents(spark, [(1, "a"), (2, "b")]), 4).collect(), 4
    )


def test_query_colocates_nearly_all_duplicates(spark, sample_dir):
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_sample_rows(sample_dir, "documents")
    }
    assignments = assign_shards(spark, sample_dir).collect()
    assert_balanced_and_contiguous(assignments, 40)
    assert_same_rows(
        (
            (row.doc_id, row.size, row.text_crc32, row.law, row.grown_shard)
            for row in assignments
        ),
        (
            (doc_id, len(text) + 16, zlib.crc32(text), "rows", None)
            for doc_id, text in texts.items()
        ),
    )
    shards_per_group = [
        {row.shard for row in group}
        for group in group_rows(assignments, "text_crc32").values()
        if len(group) > 1
    ]
    assert (
        sum(len(shards) == 1 for shards in shards_per_group)
        >= 0.95 * len(shards_per_group)
        > 0
    )
