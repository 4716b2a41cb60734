"""Test that the pipeline drops injected bad rows and keeps the rest. All texts and benchmark items are synthetic."""

import random

import numpy as np

import corpus_pipeline
from tests.llm.support import encode_text, random_text, with_conflicting_columns
from tests.support import table, collect_sorted_tuples

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"


def write_tables(
    spark, data_dir: object, docs: list[tuple], benchmark_items: list[tuple]
) -> str:
    with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, docs)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, "item_id bigint, text string", benchmark_items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_drops_only_expected_rows(spark, tmp_path, byte_level):
    rng = random.Random(1)
    benchmark_text = random_text(rng, 30)
    original_text = random_text(rng, 20_000)
    clean_rows = [(n, random_text(rng, 80), "aa", "web") for n in range(20)]
    clean_rows += [
        (20, original_text, "aa", None),
        (21, random_text(rng, 80, "zé çu or"), "bb", "web"),
    ]
    clean_rows += [
        (22, f"{random_text(rng, 900)} {benchmark_text}", None, "web"),
        (None, random_text(rng, 50), "aa", "web"),
    ]
    bad_rows_by_stage = [
        [(30, None, "aa", "web"), (31, "", None, None), (32, "12 34 !!", "aa", "web")],
        [
            (40, original_text.upper(), "aa", "web"),
            (41, f"{original_text} kalo", "aa", "web"),
            clean_rows[0],
        ],
        [(50, f"{random_text(rng, 60)}. {benchmark_text.title()}!", "aa", "web")],
    ]
    data_dir = write_tables(
        spark, tmp_path, sum(bad_rows_by_stage, clean_rows), [(1, benchmark_text)]
    )

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for stage_number, (name, stage) in enumerate(corpus_pipeline.STAGES, 1):
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        input_docs, docs = docs, spark.read.parquet(f"{data_dir}/{name}")
        if stage_number <= len(bad_rows_by_stage):
            assert docs.dtypes == input_docs.dtypes
            assert [
                row[:4] for row in collect_sorted_tuples(docs)
            ] == collect_sorted_tuples(
                table(
                    spark,
                    DOCUMENTS_SCHEMA,
                    sum(bad_rows_by_stage[stage_number:], clean_rows),
                )
            )
    token_ids_by_doc = {
        row.doc_id: np.frombuffer(row.token_ids, "<u4").tolist()
        for row in docs.collect()
    }
    assert token_ids_by_doc == {
        doc_id: encode_text(byte_level, text) for doc_id, text, _, _ in clean_rows
    }


def test_empty_tables(spark, tmp_path):
    result_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, [], [(1, "an item")])
    )
    assert (
        result_df.columns[:2] == ["doc_id", "n_tokens"]
        and collect_sorted_tuples(result_df) == []
    )
