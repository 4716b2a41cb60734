"""Exact frequent-itemset mining for many groups of baskets at once (see `baskets`).

Spark ML's FPGrowth mines one group per fit, and can neither limit itemset size nor skip unwanted itemsets. Every miner
here first counts the terms, prunes each basket to its group's frequent terms, and merges the resulting duplicate
baskets. At a support of 2%, a group has at most 50 times as many frequent terms as its average basket length,
regardless of group size. This preprocessing reads the baskets three times, so they should be materialized.

All miners return the keys, the sorted `items`, their `freq` and the group's `n_records`.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, element_at, expr, lit

from topicsieve.operators import itemset_search
from topicsieve.operators.baskets import (
    COLLECTION_KEYS,
    Shards,
    group_sizes,
    term_counts,
)
from topicsieve.operators.ordering import top_n_per_group
from topicsieve.runtime.scratch import materialize
from topicsieve.runtime.session import register_pickle_by_value
from topicsieve.runtime.sizing import prepare_lookup_table, task_count

register_pickle_by_value(itemset_search)

# A heavily duplicated basket is split into pieces that weigh at most this fraction of a shard's support threshold.
_MAX_PIECE_WEIGHT_FRACTION = 0.05
# When spare cores are available, a shard gets one search task per this many terms in the longest basket.
_TERMS_PER_SEARCH_TASK = 32
_SUBSETS_PER_CHUNK = 2**14
# Fail fast instead of trying to enumerate more than 2^40 itemsets from a single text.
_MAX_OPTIONAL_TERMS = 40


@dataclass(frozen=True)
class MinSupport:
    """Minimum support: a frequent itemset occurs in at least `share` of its group's records and in `floor` or more.

    Without a floor, every subset of every text in a group of up to 50 records would be frequent.
    """

    share: float = 0.02
    floor: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.share <= 1 or self.floor < 1:
            raise ValueError(
                f"a share in (0, 1] and a floor of at least 1 are needed, not {self}"
            )

    def min_count(self, n_records: str) -> Column:
        """Return the minimum support count for a group of size `n_records`."""
        return expr(self.as_sql(n_records))

    def as_sql(self, n_records: str = "n_records") -> str:
        """Return `min_count` as SQL, using decimal arithmetic so that 2% of 350 is exactly 7."""
        return f"bigint(greatest(ceil({n_records} * CAST('{self.share}' AS DECIMAL(16, 15))), {self.floor}))"


def frequent_itemsets(
    baskets: DataFrame,
    keys: Sequence[str] = COLLECTION_KEYS,
    support: MinSupport = MinSupport(),
    max_size: int | None = None,
) -> DataFrame:
    """Mine all frequent itemsets of up to `max_size` terms in each group.

    Uses the Partition algorithm of Savasere, Omiecinski and Navathe (1995). Each shard is mined with a proportional
    share of the support threshold, since a frequent itemset must be locally frequent in at least one shard. For groups
    with multiple shards, these candidates are then recounted across all shards.
    """
    shards = _build_frequent_term_shards(baskets, keys, support)
    local_itemsets = materialize(_mine_shards(shards, support, max_size))
    single_shard = local_itemsets.filter("n_shards = 1").drop("n_shards")
    if shards.sizes.filter("n_shards > 1").isEmpty():
        return single_shard
    candidates = materialize(
        local_itemsets.filter("n_shards > 1").select(*keys, "items").distinct()
    )
    recounted = shards.count(candidates, {"freq": "true"}).join(
        shards.sizes, list(keys)
    )
    return single_shard.union(
        materialize(
            recounted.filter(f"freq >= {support.as_sql()}").select(single_shard.columns)
        )
    )


def top_itemsets(
    baskets: DataFrame,
    n: int,
    max_size: int,
    keys: Sequence[str] = COLLECTION_KEYS,
    support: MinSupport = MinSupport(),
) -> DataFrame:
    """Return each group's top `n` frequent itemsets of 2 to `max_size` terms, by `freq` then `items`, both descending.

    Removing an itemset's smallest term gives one that is at least as frequent and has lexicographically greater items,
    so it ranks higher. Itemsets of each size can therefore be generated by prepending one term to the top itemsets of
    the previous size, without enumerating any others.
    """
    shards = _build_frequent_term_shards(baskets, keys, support)
    frontier = _singleton_itemsets(shards)
    top_n = None
    for size in range(2, max_size + 1):
        extended = shards.extensions(frontier, support.as_sql()).filter(
            "term < items[0]"
        )
        extended = extended.selectExpr(
            *keys, "array_prepend(items, term) AS items", "freq", "n_records"
        )
        candidates = extended if top_n is None else top_n.union(extended)
        top_n = materialize(
            top_n_per_group(
                candidates, keys, [desc("freq"), desc("items")], n, "place"
            ).drop("place")
        )
        frontier = top_n.filter(f"size(items) = {size}")
    return top_n


def closed_itemsets(
    baskets: DataFrame,
    keys: Sequence[str] = COLLECTION_KEYS,
    support: MinSupport = MinSupport(),
) -> DataFrame:
    """Mine the frequent itemsets with no superset of equal `freq`. `is_maximal` flags those with no frequent superset.

    Each pass counts the terms that co-occur with the seed itemsets. The terms present in all of a seed's records form
    its closure in one step, so a heavily duplicated text costs one row per term rather than per subset. The other
    frequent terms produce the next seeds. A seed stores its most recently added term last and is pruned if its closure
    adds a smaller term, so each closed itemset is generated exactly once (Uno et al., "LCM ver. 2", 2004).
    """
    shards = _build_frequent_term_shards(baskets, keys, support)
    seeds, levels = _singleton_itemsets(shards), []
    while not levels or not seeds.isEmpty():
        closed = materialize(
            shards.extensions(seeds, support.as_sql())
            .groupBy(*keys, "n_records", col("items").alias("seed"))
            .agg(
                expr("max(freq) AS freq"),
                expr("sort_array(collect_list(struct(term, freq))) AS beside"),
            )
            .withColumn("added", element_at("seed", -1))
            .withColumn(
                "items", expr("filter(beside, other -> other.freq = freq).term")
            )
            .filter("forall(array_except(items, seed), term -> term > added)")
            .selectExpr(
                *keys,
                "items",
                "freq",
                "n_records",
                "size(items) = size(beside) AS is_maximal",
                "filter(beside, other -> other.freq < freq AND other.term > added).term AS next_terms",
            )
        )
        levels.append(closed.drop("next_terms"))
        seeds = closed.selectExpr("*", "explode(next_terms) term").selectExpr(
            *keys, "array_append(items, term) items"
        )
    return reduce(DataFrame.union, levels)


def _build_frequent_term_shards(
    baskets: DataFrame, keys: Sequence[str], support: MinSupport
) -> Shards:
    counts = term_counts(baskets, keys).join(
        prepare_lookup_table(group_sizes(baskets, keys)), list(keys)
    )
    return Shards(baskets, counts.filter(f"freq >= {support.as_sql()}"), keys)


def _singleton_itemsets(shards: Shards) -> DataFrame:
    return term_counts(shards.merged, shards.keys).selectExpr(
        *shards.keys, "array(term) AS items"
    )


def _mine_shards(
    shards: Shards, support: MinSupport, max_size: int | None
) -> DataFrame:
    """Mine each shard, splitting the search by first term into parallel lanes. `freq` is the shard-local count.

    The weight of a heavily duplicated basket is distributed evenly across shards. If assigned to a single shard, it
    could make all of its subsets candidates even though none is globally frequent.
    """
    keys = shards.keys
    group_cols = [*shards.keys, "n_records", "n_shards"]
    parallelism = shards.merged.sparkSession.sparkContext.defaultParallelism
    n_pieces = f"least(n_shards, copies, ceil(copies * n_shards / ({support.as_sql()} * {_MAX_PIECE_WEIGHT_FRACTION}D)))"
    n_lanes = f"least(ceil(longest / {_TERMS_PER_SEARCH_TASK}), ceil({parallelism} / n_shards))"
    sharded_baskets = (
        shards.merged.filter("size(basket) > 0")
        .join(shards.sizes, keys)
        .selectExpr("*", f"{n_pieces} AS pieces", f"{n_lanes} AS n_lanes")
        .selectExpr("*", "explode(sequence(1, pieces)) AS piece")
        .selectExpr(
            *group_cols,
            "basket",
            "(pmod(xxhash64(basket), n_shards) + piece) % n_shards AS shard",
            "copies / pieces AS weight",
            f"({support.as_sql()} - 0.5D) / n_shards AS min_weight",
            "n_lanes",
            "explode(sequence(0, n_lanes - 1)) AS lane",
        )
    )
    search_shard = itemset_search.search_shard

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return search_shard(pa.Table.from_batches(batches), group_cols, max_size)

    group_schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in sharded_baskets.dtypes
        if name in group_cols
    )
    core_itemsets = (
        sharded_baskets.repartition(
            max(parallelism, task_count(shards.merged)), *group_cols, "shard", "lane"
        )
        .groupBy(*group_cols, "shard", "lane")
        .applyInArrow(
            search,
            f"{group_schema}, core array<string>, optional array<string>, weight double",
        )
    )
    itemsets = (
        _expand_all_subsets(core_itemsets, keys, parallelism)
        if max_size is None
        else _expand_bounded_subsets(core_itemsets, max_size, parallelism)
    )
    return itemsets.selectExpr(
        *keys,
        "sort_array(items) AS items",
        "bigint(weight) AS freq",
        "n_records",
        "n_shards",
    )


def _expand_all_subsets(
    core_itemsets: DataFrame, keys: Sequence[str], n_tasks: int
) -> DataFrame:
    """Return one `items` row per core and subset of its optional terms, spreading large expansions across tasks."""
    error_message = (
        f"concat('one frequent text in ', concat_ws(' ', {', '.join(keys)}), ' has 2^', size(optional), "
        "' frequent subsets; mine with a max_size, or mine the closed sets')"
    )
    max_bitmask = f"if(size(optional) > {_MAX_OPTIONAL_TERMS}, raise_error({error_message}), shiftleft(1L, size(optional)) - 1)"
    return (
        core_itemsets.withColumn("last", expr(max_bitmask))
        .withColumn("first", expr(f"explode(sequence(0L, last, {_SUBSETS_PER_CHUNK}))"))
        .repartition(n_tasks, "core", "first")
        .withColumn(
            "subset",
            expr(
                f"explode(sequence(first, least(first + {_SUBSETS_PER_CHUNK - 1}, last)))"
            ),
        )
        .withColumn(
            "items",
            expr(
                "concat(core, filter(optional, (term, place) -> getbit(subset, place) = 1))"
            ),
        )
    )


def _expand_bounded_subsets(
    core_itemsets: DataFrame, max_size: int, n_tasks: int
) -> DataFrame:
    """Expand each core with subsets of its optional terms, up to `max_size` items in total.

    Each step either appends a later optional term or ends the itemset. Rows are repartitioned after the first step.
    """
    expanded = core_itemsets.withColumnRenamed("core", "items").withColumn(
        "place", lit(-1)
    )
    next_position = f"if(size(items) < {max_size}, least(place + 1, size(optional)), size(optional))"
    for step in range(max_size - 1):
        expanded = expanded.withColumn(
            "place", expr(f"explode(sequence({next_position}, size(optional)))")
        )
        expanded = expanded.withColumn(
            "items", expr("concat(items, slice(optional, place + 1, 1))")
        )
        if step == 0:
            remaining = f"slice(optional, place + 2, if(size(items) < {max_size}, size(optional), 0))"
            expanded = expanded.withColumns(
                {"optional": expr(remaining), "place": lit(-1)}
            ).repartition(n_tasks, "items")
    return expanded
