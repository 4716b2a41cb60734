"""Tests for random sampling and ranking."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import count_distinct, rand, spark_partition_id

from tests.support import (
    LARGE_DATA_SETTINGS,
    get_executed_plan,
    table,
    collect_sorted_tuples,
)
from topicsieve.operators import labeling, ordering, sampling
from topicsieve.runtime.session import overridden


@pytest.fixture(scope="module")
def source(spark):
    """Return two groups of 3,000 rows. Half of the rows in one group are duplicates."""
    return spark.range(6000).selectExpr(
        "id % 2 AS part", "if(id % 4 = 0, -1, id) AS value"
    )


@pytest.fixture(scope="module")
def keyed(source):
    return sampling.with_row_keys(source).cache()


def test_row_keys_are_unique_and_independent_of_row_order(source, keyed):
    assert Counter(row[:2] for row in collect_sorted_tuples(keyed)) == Counter(
        collect_sorted_tuples(source)
    )
    assert keyed.select("row_key").distinct().count() == 6000
    assert collect_sorted_tuples(
        sampling.with_row_keys(source.orderBy(rand(1)).repartition(5))
    ) == collect_sorted_tuples(keyed)


def test_row_keys_shuffle_only_duplicate_rows(source, keyed, monkeypatch):
    shuffled_counts = []
    number_duplicates = sampling._numbered_copies
    monkeypatch.setattr(
        sampling,
        "_numbered_copies",
        lambda df: shuffled_counts.append(df.count()) or number_duplicates(df),
    )
    assert "ShuffleQueryStage" not in get_executed_plan(sampling.with_row_keys(source))
    with overridden(source.sparkSession, LARGE_DATA_SETTINGS):
        assert collect_sorted_tuples(
            sampling.with_row_keys(source)
        ) == collect_sorted_tuples(keyed)
    assert shuffled_counts[0] == 1500 < shuffled_counts[1]


def test_large_duplicate_group_is_spread_across_partitions(spark):
    keyed_df = sampling.with_row_keys(spark.range(400_001).selectExpr("'same' AS line"))
    partition_counts_df = keyed_df.groupBy(spark_partition_id()).agg(
        count_distinct("row_key")
    )
    partition_sizes = [n for _, n in collect_sorted_tuples(partition_counts_df)]
    assert sum(partition_sizes) == 400_001
    assert len(partition_sizes) >= min(4, spark.sparkContext.defaultParallelism)


@pytest.mark.parametrize(
    "margin", [sampling._MARGIN, "-0.01"], ids=["usual", "too tight"]
)
def test_samples_are_exact_even_when_prefilter_undersamples(
    spark, keyed, monkeypatch, margin
):
    monkeypatch.setattr(sampling, "_MARGIN", margin)
    quotas_df = table(
        spark,
        "part bigint, group_size bigint, quota bigint",
        [(0, 3000, 400), (1, 3000, 400)],
    )
    sample_df = sampling.sample_per_group(keyed, quotas_df, ["part"], 400, "seed")
    flagged_df = sampling.flag_exact_sample(keyed, quotas_df, ["part"], "seed", "drawn")
    expected_df = ordering.top_n_per_group(
        keyed, ["part"], [sampling.uniform("row_key", "seed")], 400, "sample_no"
    )

    assert collect_sorted_tuples(
        sample_df.select(expected_df.columns)
    ) == collect_sorted_tuples(expected_df)
    assert collect_sorted_tuples(
        flagged_df.filter("drawn").drop("drawn")
    ) == collect_sorted_tuples(expected_df.drop("sample_no"))
    assert flagged_df.count() == 6000
    assert 150 < expected_df.filter("value = -1").count() < 250
    assert 150 < expected_df.filter("part = 1 AND value < 3000").count() < 250


@pytest.mark.parametrize(
    ("balanced", "expected"), [(False, 1000 * 5 / 6), (True, 1000)]
)
def test_negative_sampling_rate_holds_for_duplicate_rows(spark, balanced, expected):
    labeled_df = sampling.with_row_keys(
        spark.range(6000).selectExpr("'1' AS collection_id", "int(id < 1000) AS label")
    )
    flagged_df = labeling.mark_training_set(
        labeled_df, labeling.class_counts(labeled_df), balanced
    )
    counts_by_label = dict(
        collect_sorted_tuples(flagged_df.filter("in_training").groupBy("label").count())
    )
    assert counts_by_label == {1: 1000, 0: pytest.approx(expected, abs=80)}


def test_row_numbers_and_running_totals(spark, any_size):
    rng = random.Random(1)
    values_by_key = {
        "hot": [rng.randrange(9) for _ in range(3000)],
        "cold": [4, 2],
        "single": [7],
    }
    rows = [
        (key, position, value)
        for key, values in values_by_key.items()
        for position, value in enumerate(values)
    ]
    unordered_df = table(
        spark, "key string, place int, value int", rng.sample(rows, len(rows))
    )
    ranked_df = ordering.with_row_number(unordered_df, ["key"], ["place"], "rank")
    assert collect_sorted_tuples(ranked_df) == sorted(
        (key, position, value, position + 1) for key, position, value in rows
    )

    totals_df = ordering.with_running_totals(
        unordered_df, ["key"], ["place"], ["value"]
    )
    assert collect_sorted_tuples(
        totals_df.select("key", "place", "running_value", "total_value")
    ) == sorted(
        (key, position, running_total, sum(values))
        for key, values in values_by_key.items()
        for position, running_total in enumerate(accumulate(values))
    )
