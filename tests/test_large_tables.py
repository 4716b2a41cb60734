"""Test one query per family using the large-table execution plans, plus cases that need a larger archive."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import odd_archive
from tests import test_open_queries as properties
from tests.support import LARGE_DATA_SETTINGS, select, collect_sorted_tuples
from topicsieve.plans.publishing import read_export
from topicsieve.queries import (
    classifiers,
    documents,
    experiments,
    labels,
    patterns,
    records,
    runs,
    scores,
    streams,
    words,
)
from topicsieve.queries.archive import OUTPUT_FOLDER_SETTING, Archive
from topicsieve.runtime.session import overridden

SQL_TESTED_QUERIES = [
    patterns.rate_mined_patterns,
    streams.stream_score_records,
    records.scan_collections,
    words.tf_idf,
    labels.compare_candidate_patterns,
    scores.area_under_roc,
    documents.score_unscored_documents,
]
PROPERTY_TESTED_QUERIES = {
    experiments.best_classifier: properties.test_every_kind_of_classifier_learns,
    runs.resume_classification: properties.test_resumed_run_has_every_record_once,
    classifiers.persist_models: properties.test_reloaded_models_give_the_same_scores,
}


def run_queries_concurrently(spark, data_dir: str, queries: list) -> dict:
    with ThreadPoolExecutor(6) as pool:
        return {
            query: pool.submit(
                lambda query_fn: query_fn(spark, data_dir).collect(), query
            )
            for query in queries
        }


@pytest.fixture(scope="module")
def large_results(spark, odd_dir) -> dict:
    # This partition size is still small enough to split the training sets into multiple partitions.
    with overridden(
        spark, {**LARGE_DATA_SETTINGS, "spark.topicsieve.sliceBytes": 20_000}
    ):
        return run_queries_concurrently(
            spark, odd_dir, [*PROPERTY_TESTED_QUERIES, *SQL_TESTED_QUERIES]
        )


@pytest.mark.parametrize(
    "query", PROPERTY_TESTED_QUERIES, ids=lambda query: query.__name__
)
def test_properties_hold_with_large_table_plans(large_results, odd_dir, query):
    ground_truth = properties.GroundTruth(
        select(odd_dir, "SELECT collection_id, record_id, label, words FROM labelled")
    )
    PROPERTY_TESTED_QUERIES[query](large_results[query].result(), ground_truth)


def test_row_keys_are_unique_in_partitioned_table(spark, odd_dir, tmp_path):
    archive = Archive(spark, odd_dir)
    archive.catalog.write.parquet(f"{tmp_path}/collections.parquet")
    archive.table("tweet_lines").write.parquet(
        f"{tmp_path}/tweet_lines.parquet", partitionBy="collection_id"
    )
    keys = collect_sorted_tuples(
        Archive(spark, str(tmp_path)).keyed_records().select("row_key")
    )
    assert len(set(keys)) == len(keys) == archive.records().count()


def test_rerunning_export_overwrites_previous_output(spark, odd_dir, tmp_path):
    rescored_tables = odd_archive.tables() | {
        "score_lines": [("20240401-000000_1_x", "1-2\t0.9")]
    }
    with overridden(spark, {OUTPUT_FOLDER_SETTING: tmp_path / "out"}):
        assert scores.export_relevant_records(spark, odd_dir).count() > 1
        rerun_rows = collect_sorted_tuples(
            scores.export_relevant_records(
                spark, odd_archive.write(tmp_path, rescored_tables)
            )
        )
    assert (
        len(rerun_rows) == 1
        and collect_sorted_tuples(read_export(spark, f"{tmp_path}/out/relevant"))
        == rerun_rows
    )
