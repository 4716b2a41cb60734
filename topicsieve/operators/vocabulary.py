"""Exact and approximate vocabulary statistics for collections."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
)

from topicsieve.functions import text
from topicsieve.functions.dates import utc_day
from topicsieve.runtime.scratch import materialize
from topicsieve.runtime.sizing import prepare_lookup_table

# 2^15 registers give a HyperLogLog sketch a standard error of 0.6%.
_SKETCH_BITS = 15
# Partial sketches are merged in this many groups first, so that no task has to merge them all.
_NUM_MERGE_GROUPS = 64


def word_frequencies(records: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Compute the occurrence count, document frequency and support of each word in each collection."""
    # The empty string is never a word, so appending it to every record as a sentinel counts records in the same pass.
    sorted_words = text.evaluate_once(expr("sort_array(array_append(words, ''))"))
    counts = materialize(
        records.withColumn("ordered", sorted_words)
        .selectExpr("collection_id", "ordered", "posexplode(ordered) AS (place, word)")
        .groupBy("collection_id", "word")
        .agg(
            expr("count(*) AS n_occurrences"),
            expr(
                "count_if(get(ordered, place + 1) IS DISTINCT FROM word) AS n_records"
            ),
        )
    )
    collection_sizes = counts.filter("word = ''").selectExpr(
        "collection_id", "n_records AS collection_size"
    )
    return (
        counts.filter("word != ''")
        .join(prepare_lookup_table(collection_sizes), "collection_id")
        .selectExpr(
            "collection_id",
            "word",
            "n_occurrences",
            "n_records",
            "n_records / collection_size AS support",
        )
        .withColumn("is_stop_word", text.is_stop_word("word", stop_words))
    )


def collection_growth(records: DataFrame) -> DataFrame:
    """Count records, new IDs and new words per collection and `delivered_at` day, with running totals."""
    # One pass finds each day's record count and the day each ID and word was first seen. A prefix distinguishes them.
    tagged_keys = (
        "concat(array(concat('@', delivery_day), concat('#', record_id)), words)"
    )
    running_window = Window.partitionBy("collection_id").orderBy("delivery_day")
    return (
        records.withColumn("delivery_day", utc_day("delivered_at"))
        .selectExpr("collection_id", "delivery_day", f"explode({tagged_keys}) AS fact")
        .groupBy("collection_id", "fact")
        .agg(expr("min(delivery_day) AS delivery_day"), expr("count(*) AS n"))
        .groupBy("collection_id", "delivery_day")
        .agg(
            expr("sum(if(left(fact, 1) = '@', n, 0)) AS n_records"),
            expr("count_if(left(fact, 1) = '#') AS n_new_ids"),
            expr("count_if(left(fact, 1) NOT IN ('@', '#')) AS n_new_words"),
        )
        .withColumns(
            {
                "total_records": F.sum("n_records").over(running_window),
                "total_ids": F.sum("n_new_ids").over(running_window),
                "total_words": F.sum("n_new_words").over(running_window),
            }
        )
    )


def approx_vocabulary_size(records: DataFrame) -> DataFrame:
    """Estimate distinct word and ID counts per collection and overall (`all`), in one pass that shuffles sketches."""
    is_first_position = "coalesce(place, 0) = 0"
    sketches = materialize(
        records.selectExpr(
            "collection_id", "record_id", "posexplode_outer(words) AS (place, word)"
        )
        .groupBy(
            "collection_id",
            expr(f"spark_partition_id() % {_NUM_MERGE_GROUPS} AS merge_group"),
        )
        .agg(
            expr(f"count_if({is_first_position}) AS n"),
            expr(f"hll_sketch_agg(word, {_SKETCH_BITS}) AS words"),
            expr(
                f"hll_sketch_agg(if({is_first_position}, record_id, NULL), {_SKETCH_BITS}) AS ids"
            ),
        )
    )
    estimates = [
        expr("coalesce(sum(n), 0) AS n_records"),
        _estimate_distinct_count("words"),
        _estimate_distinct_count("ids"),
    ]
    overall = sketches.select(lit("all").alias("collection_id"), *estimates)
    return sketches.groupBy("collection_id").agg(*estimates).union(overall)


def _estimate_distinct_count(sketch_col: str) -> Column:
    """Merge HyperLogLog sketches and estimate the distinct count from their registers alone.

    A sketch that has never been merged uses an estimator that depends on input order. A union with itself disables
    that estimator, so neither input order nor duplicates can change the result.
    """
    merged = hll_union_agg(sketch_col)
    return hll_sketch_estimate(hll_union(merged, merged)).alias(f"est_{sketch_col}")


def approx_frequent_terms(records: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find the `terms` that make up at least `min_share` of all occurrences, in one pass with a frequent-items sketch.

    The sketch is sized for an error of at most 0.1 * `min_share`, so every term that reaches `min_share` is reported
    and no term below 0.8 * `min_share` is.
    """
    max_items_tracked = round(40 / min_share)
    top_k = round(2 / min_share)
    return (
        records.selectExpr("explode_outer(terms) AS term")
        .filter("term IS NOT NULL")
        .groupBy(expr(f"spark_partition_id() % {_NUM_MERGE_GROUPS} AS merge_group"))
        .agg(
            expr("count(*) AS n"),
            expr(f"approx_top_k_accumulate(term, {max_items_tracked}) AS sketch"),
        )
        .groupBy(lit("all"))
        .agg(
            expr("sum(n) AS total_terms"),
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
        .selectExpr(
            "total_terms",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (term, est_count)",
        )
        .filter(f"est_count >= {0.9 * min_share}D * total_terms")
        .select("term", "est_count", "total_terms")
    )
