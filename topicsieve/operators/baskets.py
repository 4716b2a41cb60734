"""Basket tables and itemset support counting.

A basket table has grouping key columns, a `basket` array of distinct terms, and `copies`, the number of records that
the row represents.
"""

import copy
from collections.abc import Callable, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicsieve.functions import text
from topicsieve.operators import itemset_counts
from topicsieve.runtime.scratch import materialize
from topicsieve.runtime.session import register_pickle_by_value
from topicsieve.runtime.sizing import (
    KIB,
    ConfigurableLimit,
    broadcast_if_small,
    prepare_lookup_table,
    estimate_input_bytes,
    task_count,
)

register_pickle_by_value(itemset_counts)

# Target number of term occurrences per basket shard or itemset block. Each needs about 50 bytes of working memory.
SHARD_TERMS = ConfigurableLimit("spark.topicsieve.shardTerms", 1_000_000)
# Itemset tables up to this size use a single block, which avoids counting their terms first.
_ONE_BLOCK_BYTES = 256 * KIB

COLLECTION_KEYS = ("collection_id",)


def group_sizes(baskets: DataFrame, keys: Sequence[str] = COLLECTION_KEYS) -> DataFrame:
    """Return `n_records` per group, including records with empty baskets."""
    return baskets.groupBy(*keys).agg(expr("sum(copies) AS n_records"))


def term_counts(baskets: DataFrame, keys: Sequence[str] = COLLECTION_KEYS) -> DataFrame:
    """Count the records containing each `term` per group, as `freq`."""
    terms = baskets.selectExpr(*keys, "copies", "explode(basket) AS term")
    return terms.groupBy(*keys, "term").agg(expr("sum(copies) AS freq"))


def prune_baskets(
    baskets: DataFrame,
    terms: DataFrame,
    keys: Sequence[str] = COLLECTION_KEYS,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Restrict baskets to their group's `terms`, then merge rows with identical baskets and `carried` columns.

    Each group's terms are collected into a single row, so they must be a small set, such as its frequent terms.
    """
    allowed_terms = terms.groupBy(*keys).agg(
        expr("sort_array(collect_set(term)) AS wanted")
    )
    pruned = baskets.join(
        prepare_lookup_table(allowed_terms), list(keys), "left"
    ).withColumn(
        "basket",
        text.evaluate_once(expr("coalesce(array_intersect(wanted, basket), array())")),
    )
    return pruned.groupBy(*keys, *carried, "basket").agg(expr("sum(copies) AS copies"))


def count_itemsets(
    baskets: DataFrame, itemsets: DataFrame, keys: Sequence[str] = COLLECTION_KEYS
) -> DataFrame:
    """Return the support count (`freq`) of each materialized itemset in its group, omitting zero counts."""
    return Shards.for_sets(baskets, itemsets, keys).count(itemsets, {"freq": "true"})


class Shards:
    """Pruned and merged baskets, hash-partitioned into shards of bounded size.

    Baskets are never joined to the itemsets they contain. Each task processes a tile (one shard and one block of its
    group's itemsets) and returns one row per itemset, so common terms and large groups do not become hot keys.
    """

    def __init__(
        self,
        baskets: DataFrame,
        terms: DataFrame,
        keys: Sequence[str],
        carried: Sequence[str] = (),
    ):
        self.keys = list(keys)
        self.merged = materialize(prune_baskets(baskets, terms, keys, carried))
        self.sizes = prepare_lookup_table(
            self.merged.groupBy(*keys).agg(
                expr(f"{self._n_parts('basket')} AS n_shards"),
                expr("sum(copies) AS n_records"),
                expr("max(size(basket)) AS longest"),
            )
        )

    @classmethod
    def for_sets(
        cls,
        baskets: DataFrame,
        itemsets: DataFrame,
        keys: Sequence[str] = COLLECTION_KEYS,
        carried: Sequence[str] = (),
    ) -> "Shards":
        """Build shards restricted to the terms in `itemsets`."""
        return cls(
            baskets, itemsets.selectExpr(*keys, "explode(items) AS term"), keys, carried
        )

    def count(self, itemsets: DataFrame, conditions: Mapping[str, str]) -> DataFrame:
        """Count the records that contain each itemset's `items` and satisfy each named SQL condition.

        `itemsets` must be deduplicated and materialized. The empty itemset matches every record. Itemsets whose counts
        are all 0 are omitted.
        """
        weights = [
            f"if({condition}, copies, 0) AS {name}"
            for name, condition in conditions.items()
        ]
        count_fn = partial(itemset_counts.count_sets, weights=list(conditions))
        counts = self._in_tiles(
            itemsets,
            weights,
            count_fn,
            ", ".join(f"{name} bigint" for name in conditions),
        )
        return counts.groupBy(*self.keys, "items").agg(
            *(F.sum(name).alias(name) for name in conditions)
        )

    def extensions(self, itemsets: DataFrame, min_count: str) -> DataFrame:
        """Return each `term` that co-occurs with an itemset in at least `min_count` records, with its `freq`.

        `itemsets` must be deduplicated and materialized. The terms include the itemset's own items. `min_count` is a
        SQL expression over `n_records`, which is also returned.
        """
        weights = ["copies", f"if(n_shards = 1, {min_count}, 1) AS min_freq"]
        return (
            self._in_tiles(
                itemsets,
                weights,
                itemset_counts.count_extensions,
                "term string, freq bigint",
            )
            .groupBy(*self.keys, "items", "term")
            .agg(expr("sum(freq) AS freq"))
            .join(self.sizes.select(*self.keys, "n_records"), self.keys)
            .where(f"freq >= {min_count}")
        )

    def without_holders(self, itemsets: DataFrame) -> "Shards":
        """Return a copy that excludes baskets containing their group's itemset, and groups with no itemset.

        `itemsets` must be materialized and have at most one row per group.
        """
        joined = self.merged.join(
            broadcast_if_small(itemsets.select(*self.keys, "items")), self.keys
        )
        filtered = copy.copy(self)
        filtered.merged = materialize(
            joined.where(~text.contains_all("basket", "items")).drop("items")
        )
        return filtered

    def _n_parts(self, terms: str) -> str:
        return f"greatest(1, ceil(sum(size({terms})) / {SHARD_TERMS.of(self.merged.sparkSession)}))"

    def _in_tiles(
        self,
        itemsets: DataFrame,
        weights: Sequence[str],
        count_fn: Callable,
        result_ddl: str,
    ) -> DataFrame:
        keys = self.keys
        tile_keys = [*self.keys, "shard", "block"]
        if estimate_input_bytes(itemsets) <= _ONE_BLOCK_BYTES:
            grid = self.sizes.withColumn("n_blocks", expr("1L"))
        else:
            block_counts = itemsets.groupBy(*keys).agg(
                expr(f"{self._n_parts('items')} AS n_blocks")
            )
            grid = prepare_lookup_table(block_counts.join(self.sizes, keys))
        hash_shard = "pmod(xxhash64(basket), n_shards) AS shard"
        all_shards = "explode(sequence(0, n_shards - 1)) shard"
        hash_block = "pmod(xxhash64(items), n_blocks) AS block"
        all_blocks = "explode(sequence(0, n_blocks - 1)) block"
        tiled_baskets = self.merged.join(grid, keys).selectExpr(
            *keys, hash_shard, all_blocks, "basket", *weights
        )
        tiled_itemsets = (
            itemsets.select(*keys, "items")
            .join(grid, keys)
            .selectExpr(*keys, all_shards, hash_block, "items")
        )

        key_ddl = ", ".join(
            f"{name} {dtype}"
            for name, dtype in tiled_itemsets.drop("shard", "block").dtypes
        )
        schema = StructType.fromDDL(f"{key_ddl}, {result_ddl}")
        arrow_schema = to_arrow_schema(schema)

        def count_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
            if not (shard.num_rows and block.num_rows):
                return arrow_schema.empty_table()
            return count_fn(shard, block.select([*keys, "items"])).cast(arrow_schema)

        n_tasks = max(task_count(self.merged), task_count(itemsets))
        left, right = (
            df.toDF(*df.columns).repartition(n_tasks, *tile_keys).groupBy(*tile_keys)
            for df in (tiled_baskets, tiled_itemsets)
        )
        return left.cogroup(right).applyInArrow(count_tile, schema)
