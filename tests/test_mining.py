"""Tests for frequent itemset mining, validated against brute force and Spark ML."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.ml.fpm import FPGrowth

from tests.support import get_file_mtimes, table, collect_sorted_tuples
from topicsieve.operators import patterns
from topicsieve.operators.baskets import Shards
from topicsieve.operators.mining import (
    MinSupport,
    closed_itemsets,
    frequent_itemsets,
    top_itemsets,
)
from topicsieve.plans.corpus import Corpus
from topicsieve.plans.mining import PatternTable, preview_patterns
from topicsieve.runtime.session import overridden
from topicsieve.sources.schemas import BASKETS, CATALOG


def random_baskets(seed: int, n: int, groups: str = "abc") -> list[tuple]:
    rng = random.Random(seed)
    return [
        (
            rng.choice(groups),
            sorted(
                {
                    f"t{int(rng.paretovariate(0.7)) % 14}"
                    for _ in range(rng.randrange(10))
                }
            ),
            rng.choice([1, 1, 1, 2, 25]),
        )
        for _ in range(n)
    ]


def exact_itemset_counts(baskets: list[tuple]) -> Counter:
    counts = Counter()
    for group, basket, copies in baskets:
        for size in range(len(basket) + 1):
            counts.update(
                {(group, items): copies for items in combinations(basket, size)}
            )
    return counts


def brute_force_frequent_itemsets(
    baskets: list[tuple], support: MinSupport, max_size: int | None = None
) -> dict:
    counts = exact_itemset_counts(baskets)
    return {
        (group, items): n
        for (group, items), n in counts.items()
        if 0 < len(items) <= (max_size or math.inf)
        and n >= max(support.floor, Fraction(str(support.share)) * counts[group, ()])
    }


def collect_itemset_counts(itemsets) -> dict:
    rows = collect_sorted_tuples(itemsets.select("collection_id", "items", "freq"))
    counts = {(group, tuple(items)): freq for group, items, freq in rows}
    assert len(counts) == len(rows)
    return counts


@pytest.mark.parametrize("max_size", [None, 3])
def test_frequent_itemsets_match_brute_force(spark, any_size, max_size):
    baskets = random_baskets(1, 900)
    itemsets_df = frequent_itemsets(table(spark, BASKETS, baskets), max_size=max_size)
    assert collect_itemset_counts(itemsets_df) == brute_force_frequent_itemsets(
        baskets, MinSupport(), max_size
    )


def test_only_multi_shard_groups_are_recounted(spark, monkeypatch):
    baskets = random_baskets(5, 400, "a") + random_baskets(6, 20, "b")
    recounted = set()
    original_count = Shards.count

    def count_spy(shards, itemsets, conditions):
        recounted.update(collect_sorted_tuples(itemsets.select("collection_id")))
        return original_count(shards, itemsets, conditions)

    monkeypatch.setattr(Shards, "count", count_spy)
    monkeypatch.setattr("topicsieve.operators.baskets._ONE_BLOCK_BYTES", 0)
    with overridden(spark, {"spark.topicsieve.shardTerms": 150}):
        assert collect_itemset_counts(
            frequent_itemsets(table(spark, BASKETS, baskets))
        ) == brute_force_frequent_itemsets(baskets, MinSupport())
    assert recounted == {("a",)}


def test_closed_itemsets_match_brute_force_and_collapse_long_retweet_to_one_row(
    spark, any_size
):
    baskets = random_baskets(7, 300, "a")
    retweet = [f"w{n:02}" for n in range(45)]
    frequent = brute_force_frequent_itemsets(baskets, MinSupport())
    expected = [("b", retweet, 8, True)]
    for (group, items), n in frequent.items():
        superset_counts = [
            count for (_, other), count in frequent.items() if set(items) < set(other)
        ]
        if n not in superset_counts:
            expected.append((group, list(items), n, not superset_counts))
    closed_df = closed_itemsets(
        table(spark, BASKETS, [*baskets, *[("b", retweet, 1)] * 8])
    )
    assert collect_sorted_tuples(closed_df.drop("n_records")) == sorted(expected)


def test_top_itemsets_match_brute_force_and_prune_long_retweet(spark, any_size):
    baskets = random_baskets(8, 600, "ab")
    retweet = [f"w{n:03}" for n in range(300)]
    # Frequency ties are broken in descending lexicographic order, so only the retweet's last words can matter.
    frequent = brute_force_frequent_itemsets(
        [*baskets, ("c", retweet[-12:], 8)], MinSupport(), 4
    )
    expected = {}
    for group in "abc":
        candidates = [
            (n, items)
            for (group_id, items), n in frequent.items()
            if group_id == group and len(items) > 1
        ]
        expected |= {(group, items): n for n, items in sorted(candidates)[-20:]}
    assert (
        collect_itemset_counts(
            top_itemsets(
                table(spark, BASKETS, [*baskets, *[("c", retweet, 1)] * 8]), 20, 4
            )
        )
        == expected
    )


def test_small_itemsets_of_long_duplicated_page_are_balanced_across_partitions(spark):
    itemsets_df = frequent_itemsets(
        table(spark, BASKETS, [("a", [f"w{n:02}" for n in range(50)], 8)]), max_size=4
    )
    partition_sizes = [
        n
        for _, n in collect_sorted_tuples(
            itemsets_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
    ]
    assert (
        sum(partition_sizes)
        == itemsets_df.select("items").distinct().count()
        == sum(math.comb(50, n) for n in (1, 2, 3, 4))
    )
    assert (
        max(partition_sizes)
        <= 2 * sum(partition_sizes) / spark.sparkContext.defaultParallelism
    )


def test_frequent_itemsets_match_spark_ml_fpgrowth(spark):
    baskets_df = table(
        spark, BASKETS, [("a", basket, 1) for _, basket, _ in random_baskets(2, 333)]
    )
    expected = (
        FPGrowth(itemsCol="basket", minSupport=0.02)
        .fit(baskets_df)
        .freqItemsets.collect()
    )
    itemsets_df = frequent_itemsets(baskets_df, support=MinSupport(0.02, floor=1))
    assert collect_itemset_counts(itemsets_df) == {
        ("a", tuple(sorted(row["items"]))): row.freq for row in expected
    }


def test_pattern_ranking_counts_empty_baskets_toward_support_threshold(spark):
    texts = [
        "bridge closes flood river",
        "flood rising river",
        "bridge flood",
        "cheap hotels",
        "cheap river",
        "",
    ]
    baskets_df = table(spark, BASKETS, [("1", text.split(), 1) for text in texts])

    def get_ranked_patterns(min_support: float) -> list[str]:
        ranked_df = patterns.rank_patterns(
            frequent_itemsets(baskets_df, support=MinSupport(min_support, floor=1))
        )
        return [
            f"{row.freq} {row.pattern}"
            for row in ranked_df.orderBy("pattern_rank").collect()
        ]

    assert get_ranked_patterns(0.3) == [
        "3 river",
        "3 flood",
        "2 flood river",
        "2 cheap",
        "2 bridge flood",
        "2 bridge",
    ]
    assert get_ranked_patterns(0.4) == ["3 river", "3 flood"]


def test_support_threshold_has_no_floating_point_error(spark):
    sizes_df = table(spark, "n bigint", [(100,), (101,), (10**13,)])
    assert collect_sorted_tuples(
        sizes_df.select(MinSupport(0.07, floor=1).min_count("n"))
    ) == [(7,), (8,), (7 * 10**11,)]


def test_enumerates_all_subsets_of_heavily_duplicated_text(spark):
    retweet = [f"w{n:02}" for n in range(16)]
    itemsets_df = frequent_itemsets(
        table(spark, BASKETS, [("a", retweet, 10**9), ("a", retweet[:2], 1)])
    )
    summary_df = itemsets_df.selectExpr(
        "count(*)", "count(DISTINCT items)", "count_if(freq = 1000000001)"
    )
    assert collect_sorted_tuples(summary_df) == [(2**16 - 1, 2**16 - 1, 3)]


def test_raises_when_result_is_too_large(spark):
    baskets_df = table(spark, BASKETS, [("a", [f"w{n:03}" for n in range(70)], 8)])
    with pytest.raises(Exception, match="in a has .* mine with a max_size"):
        frequent_itemsets(baskets_df)


def test_long_text_just_below_min_support_does_not_cause_candidate_explosion(spark):
    words = [f"w{n:02}" for n in range(60)]
    baskets = [("a", words, 999), *(("a", [word], 1000) for word in words)]
    with overridden(spark, {"spark.topicsieve.shardTerms": 30}):
        itemsets_df = frequent_itemsets(
            table(spark, BASKETS, baskets), support=MinSupport(0.001, floor=1000)
        )
    assert collect_itemset_counts(itemsets_df) == {
        ("a", (word,)): 1999 for word in words
    }


def test_pattern_table_updates_are_incremental_and_idempotent(spark, tmp_path):
    batches = [
        random_baskets(3, 400, "ab"),
        random_baskets(4, 150, "bc"),
        [("a", [], 700), ("c", ["new"], 9)],
    ]
    pattern_table = PatternTable(spark, str(tmp_path))
    seen_baskets = []
    for batch_id, batch in enumerate(batches):
        changes = pattern_table.update(batch_id, table(spark, BASKETS, batch)).collect()
        old_counts, old_frequent = exact_itemset_counts(
            seen_baskets
        ), brute_force_frequent_itemsets(seen_baskets, MinSupport())
        seen_baskets += batch
        new_counts, new_frequent = exact_itemset_counts(
            seen_baskets
        ), brute_force_frequent_itemsets(seen_baskets, MinSupport())

        assert {
            (row.collection_id, tuple(row["items"])): (
                row.old_freq,
                row.freq,
                row.status,
            )
            for row in changes
        } == {
            key: (old_counts[key], new_counts[key], status)
            for status, keys in (
                ("kept", old_frequent.keys() & new_frequent),
                ("added", new_frequent.keys() - old_frequent),
                ("dropped", old_frequent.keys() - new_frequent),
            )
            for key in keys
        }
        assert collect_itemset_counts(pattern_table.current()) == new_frequent

    mtimes = get_file_mtimes(tmp_path)
    pattern_table.update(2, table(spark, BASKETS, batches[2]))
    assert get_file_mtimes(tmp_path) == mtimes


def test_preview_approximates_frequencies_for_large_collection(spark):
    text_expr = "if(id % 3 = 0, 'hot copy', if(id % 21 = 1, 'river flood', if(id % 99 = 2, 'too rare', '')))"
    records_df = spark.range(150_000).selectExpr(
        "'1' AS collection_id", "id AS row_key", f"{text_expr} AS raw_text"
    )
    preview_df = preview_patterns(
        Corpus(table(spark, CATALOG, []), records_df, stop_words=())
    )
    estimates = {row.pattern: row.est_freq for row in preview_df.collect()}
    assert estimates == pytest.approx(
        {"copy hot": 50_000, "flood river": 150_000 / 21}, rel=0.1
    )
    assert estimates["copy hot"] != 50_000
