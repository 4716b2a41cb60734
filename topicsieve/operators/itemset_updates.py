"""Incremental updates of frequent itemsets as new baskets arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, when

from topicsieve.operators import mining
from topicsieve.operators.baskets import (
    count_itemsets,
    group_sizes,
    prune_baskets,
    term_counts,
)
from topicsieve.operators.mining import MinSupport
from topicsieve.runtime.scratch import materialize
from topicsieve.runtime.sizing import broadcast_if_small, prepare_lookup_table

_ITEMSET_KEYS = ["collection_id", "items"]


def count_new_records(new_baskets: DataFrame) -> DataFrame:
    """Return a materialized table with the number of new records per collection, `n_new`."""
    return materialize(group_sizes(new_baskets).withColumnRenamed("n_records", "n_new"))


def with_incremental_counts(
    itemsets: DataFrame, new_baskets: DataFrame, new_record_counts: DataFrame
) -> DataFrame:
    """Add each stored itemset's count in the new baskets, `gain`, and its collection's `n_new`."""
    freq_deltas = count_itemsets(new_baskets, itemsets).withColumnRenamed(
        "freq", "gain"
    )
    return (
        itemsets.join(freq_deltas, _ITEMSET_KEYS, "left")
        .join(broadcast_if_small(new_record_counts), "collection_id", "left")
        .fillna(0, ["gain", "n_new"])
    )


def update_itemsets(
    stored_itemsets: DataFrame,
    old_baskets: DataFrame,
    new_baskets: DataFrame,
    support: MinSupport = MinSupport(),
) -> DataFrame:
    """Incrementally update the itemsets mined from `old_baskets` with `new_baskets`.

    Returns the itemsets that were or now are frequent, with `old_freq`, `freq`, `n_records` and a `status`. Stored
    itemsets only need counting in the new baskets, and an itemset's old count is its total minus its new count.
    """
    new_record_counts = count_new_records(new_baskets)
    added_itemsets = _find_newly_frequent_itemsets(
        stored_itemsets, old_baskets, new_baskets, new_record_counts, support
    )
    all_itemsets = stored_itemsets.selectExpr("*", "false AS added").unionByName(
        added_itemsets.selectExpr("*", "true AS added")
    )
    is_dropped = col("freq") < support.min_count("n_records")
    return (
        with_incremental_counts(
            materialize(all_itemsets), new_baskets, new_record_counts
        )
        .selectExpr(
            *_ITEMSET_KEYS,
            "if(added, freq, freq + gain) AS freq",
            "if(added, n_records, n_records + n_new) AS n_records",
            "if(added, freq - gain, freq) AS old_freq",
            "added",
        )
        .withColumn(
            "status",
            when(col("added"), "added").when(is_dropped, "dropped").otherwise("kept"),
        )
        .drop("added")
    )


def _find_newly_frequent_itemsets(
    stored_itemsets: DataFrame,
    old_baskets: DataFrame,
    new_baskets: DataFrame,
    new_record_counts: DataFrame,
    support: MinSupport,
) -> DataFrame:
    """Return the itemsets that are frequent across all baskets but not yet stored.

    Such an itemset was below the old support threshold, so its count in the new baskets must exceed the increase in
    the threshold, as must the count of each of its terms (Cheung et al., 1996). The old baskets are therefore read
    once, only for the collections that have new records, and pruned to those terms.
    """
    old_sizes = stored_itemsets.groupBy("collection_id").agg(
        expr("max(n_records) AS n_old")
    )
    threshold_delta = support.min_count("(n_old + n_new)") - support.min_count("n_old")
    # The old size of a collection with no stored itemsets is unknown. Use a delta of 0 so that no term is ruled out.
    threshold_deltas = new_record_counts.join(
        old_sizes, "collection_id", "left"
    ).select(
        "collection_id",
        when(isnull("n_old"), 0).otherwise(threshold_delta).alias("rise"),
    )
    candidate_terms = (
        term_counts(new_baskets)
        .join(prepare_lookup_table(threshold_deltas), "collection_id")
        .filter("freq > rise")
    )
    combined_baskets = old_baskets.join(
        broadcast_if_small(new_record_counts), "collection_id", "left_semi"
    ).unionByName(new_baskets)
    pruned_baskets = materialize(prune_baskets(combined_baskets, candidate_terms))
    return mining.frequent_itemsets(pruned_baskets, support=support).join(
        stored_itemsets, _ITEMSET_KEYS, "left_anti"
    )
