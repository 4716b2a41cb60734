"""Tests for scans, shuffles and broadcasts in physical plans."""

import re

import pytest

from tests.support import (
    assert_same_rows,
    get_executed_plan,
    group_rows,
    table,
    collect_sorted_tuples,
)
from topicsieve.learning.scoring import Scorer, newest_models
from topicsieve.operators import evaluation, features, labeling, ordering, records
from topicsieve.operators.joins import WordLookupTable, join_by_key
from topicsieve.plans.rescoring import score_texts
from topicsieve.queries.archive import Archive
from topicsieve.runtime.scratch import materialize
from topicsieve.runtime.session import overridden
from topicsieve.runtime.sizing import (
    collect_small,
    prepare_lookup_table,
    estimate_input_bytes,
)


def test_labeling_counting_and_scoring_avoid_shuffles_and_python_udfs(
    spark, sample_dir
):
    archive = Archive(spark, sample_dir)
    parsed_df = records.parse_records(archive.table("tweet_lines"))
    labelled_df = labeling.label_records(parsed_df, archive.catalog, archive.stop_words)
    for result_df in (
        labelled_df.filter("label = 1").select("record_id", "words"),
        features.word_counts(
            records.with_words(parsed_df).select("record_id", "words")
        ),
        score_texts(parsed_df, Scorer(newest_models(archive.models())))
        .filter("prediction = 1")
        .select("probability"),
    ):
        plan = get_executed_plan(result_df)
        assert not re.search(
            "ShuffleQueryStage|Python|Arrow|Cartesian|NestedLoop", plan
        )
        assert plan.count("regexp_extract_all") == 1
        assert (
            "ReadSchema: struct<collection_id:string,raw_line:string>" in plan
            or "struct<raw_line:string>" in plan
        )


def test_top_n_applies_partial_limit_before_shuffle(spark):
    top_df = ordering.top_n_per_group(
        spark.range(1000).selectExpr("id % 3 AS key", "id"), ["key"], ["id"], 20, "rank"
    )
    assert re.search(r"WindowGroupLimit .* Partial", get_executed_plan(top_df))


def test_large_group_avoids_single_window_partition(spark, as_if_large):
    df = spark.range(3000).selectExpr("'hot' AS key", "id")
    assert "Window" not in get_executed_plan(
        ordering.with_row_number(df, ["key"], ["id"], "rank")
    )
    plan = get_executed_plan(ordering.with_running_totals(df, ["key"], ["id"], ["id"]))
    assert re.search(r"windowspecdefinition\(key#\d+, slice#", plan)
    assert "hashpartitioning" not in plan.split("SortMergeJoin")[0]


def test_lookup_broadcast_uses_measured_size_not_source_size(spark):
    df = spark.range(10)
    filtered_df = spark.range(10**6).filter("id < 5")
    exploded_df = spark.range(1).selectExpr("explode(sequence(1L, 200000)) AS id")
    conf = {
        "spark.topicsieve.broadcastBytes": 100_000,
        "spark.sql.autoBroadcastJoinThreshold": 100_000,
    }
    with overridden(spark, conf):
        assert "BroadcastExchange" in get_executed_plan(
            df.join(prepare_lookup_table(filtered_df), "id", "left")
        )
        assert "BroadcastExchange" not in get_executed_plan(
            df.join(prepare_lookup_table(exploded_df), "id", "left")
        )
    assert estimate_input_bytes(materialize(exploded_df)) > 100_000


def test_aqe_splits_skewed_partition_when_lookup_is_too_large_to_broadcast(
    spark, as_if_large
):
    df = spark.range(0, 90_000, 1, 16).selectExpr(
        "if(id % 3 = 0, '0', string(id)) AS record_id", "sha1(string(id))"
    )
    verdicts_df = evaluation.majority_verdicts(
        spark.range(1000).selectExpr("string(id) AS record_id", "1 AS relevant")
    )
    conf = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "400k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with overridden(spark, conf):
        assert "skew=true" in get_executed_plan(
            df.join(prepare_lookup_table(verdicts_df), "record_id", "left")
        )


@pytest.mark.parametrize(
    ("how", "hot_id"), [("inner", "0"), ("left", "0"), ("left_anti", "unknown")]
)
def test_salted_join_spreads_hot_key_across_partitions(spark, as_if_large, how, hot_id):
    df = spark.range(0, 9000, 1, 16).selectExpr(
        f"if(id % 3 = 0, '{hot_id}', string(id)) AS record_id"
    )
    verdicts_df = spark.range(1000).selectExpr(
        "string(id) AS record_id", "id % 2 AS verdict"
    )
    salted_df = evaluation.with_verdicts(df, verdicts_df, how)
    unsalted_df = df.join(verdicts_df, "record_id", how)
    assert collect_sorted_tuples(salted_df) == collect_sorted_tuples(unsalted_df)

    def get_hot_key_partitions(joined_df):
        return {
            partition_id
            for id_, partition_id in collect_sorted_tuples(
                joined_df.selectExpr("record_id", "spark_partition_id()")
            )
            if id_ == hot_id
        }

    # AQE would otherwise coalesce these tiny partitions into one.
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert len(get_hot_key_partitions(unsalted_df)) == 1
        assert len(get_hot_key_partitions(salted_df)) >= min(
            3, spark.sparkContext.defaultParallelism // 2
        )


def test_unmatched_rows_skip_shuffle_when_joining_large_verdicts_table(spark):
    df = spark.range(0, 20_000, 1, 4).selectExpr(
        "nullif(string(id), '7') AS record_id", "id DIV 5000 AS origin"
    )
    verdicts_df = spark.range(0, 200_000, 20).selectExpr(
        "string(id) AS record_id", "id % 3 % 2 AS verdict"
    )
    conf = {
        "spark.topicsieve.broadcastBytes": 50_000,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, conf):
        rows = (
            evaluation.with_verdicts(df, verdicts_df)
            .selectExpr("*", "spark_partition_id() AS task")
            .collect()
        )
    assert_same_rows(
        (row[:3] for row in rows),
        collect_sorted_tuples(df.join(verdicts_df, "record_id", "left")),
    )
    unshuffled = [
        part
        for part in group_rows(rows, "task").values()
        if len({row.origin for row in part}) == 1
    ]
    assert 16_000 < sum(map(len, unshuffled)) <= 19_000


@pytest.mark.parametrize(
    ("how", "key_type"),
    [("left_semi", "bigint"), ("left_anti", "bigint"), ("inner", "int")],
)
def test_sparse_join_prefilter_preserves_all_matches(spark, how, key_type):
    df = spark.range(4000).selectExpr("id", f"{key_type}(nullif(id DIV 2, 5)) AS key")
    lookup_df = spark.range(0, 100_000, 5).selectExpr("nullif(id, 10) AS key")
    with overridden(spark, {"spark.topicsieve.broadcastBytes": 50_000}):
        assert collect_sorted_tuples(
            join_by_key(df, lookup_df, ["key"], how, sparse=True)
        ) == collect_sorted_tuples(df.join(lookup_df, "key", how))


def test_large_vocabulary_join_shuffles_only_rare_words(spark):
    vocabulary_df = spark.range(1, 50_000).selectExpr(
        "id AS word", "100000 DIV id AS df"
    )
    tokens_df = spark.sql("SELECT explode(array(1L, 1, 2, 40000, 99999, NULL)) AS word")
    with overridden(spark, {"spark.topicsieve.broadcastBytes": 100_000}):
        joined_df = WordLookupTable(vocabulary_df, ["word"], count="df").attach_to(
            tokens_df
        )
        assert re.search(
            r"SortMergeJoin.*BroadcastHashJoin[^\n]*LeftAnti",
            get_executed_plan(joined_df),
            re.DOTALL,
        )
    assert collect_sorted_tuples(joined_df) == [
        (None, None),
        (1, 100_000),
        (1, 100_000),
        (2, 50_000),
        (40_000, 2),
        (99_999, None),
    ]


def test_collect_small_enforces_row_limit(spark):
    with overridden(spark, {"spark.topicsieve.collectRows": 5}):
        assert len(collect_small(spark.range(5))) == 5
        with pytest.raises(ValueError, match="collectRows"):
            collect_small(spark.range(6))
