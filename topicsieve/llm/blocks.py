"""Split arbitrarily large buckets into bounded blocks for pairwise comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    struct,
)

from topicsieve.operators.joins import join_by_key
from topicsieve.runtime.scratch import materialize
from topicsieve.runtime.sizing import can_broadcast, compact_partitions


def split_into_blocks(
    df: DataFrame, bucket_cols: Sequence[str], item: Column, block_size: int
) -> DataFrame:
    """Return one row per `block` of each bucket, with the bucket's `n_blocks` and the block's `items`.

    Buckets with more than `block_size` rows are hash-partitioned on `node`, which must be unique within a bucket.
    """
    return _build_all_blocks(df, bucket_cols, item, block_size).filter(
        "n_blocks > 1 OR size(items) > 1"
    )


def pair_blocks(blocks: DataFrame, bucket_cols: Sequence[str]) -> DataFrame:
    """Emit each block once with null `visitors`, and once with the items of each later block in its bucket.

    Only multi-block buckets need a join. Their blocks are broadcast if their measured size is small enough. Otherwise
    each block pair gets its own join key, which spreads the pairs across all tasks and avoids skew.
    """
    skewed_blocks = compact_partitions(blocks.filter("n_blocks > 1"))
    left = skewed_blocks.filter("block < n_blocks - 1")
    right = skewed_blocks.filter("block > 0").selectExpr(
        *bucket_cols, "block AS later", "items AS visitors"
    )
    if can_broadcast(skewed_blocks):
        right = right.repartition(
            blocks.sparkSession.sparkContext.defaultParallelism, *bucket_cols, "later"
        )
        pairs = right.join(broadcast(left), list(bucket_cols)).filter("block < later")
    else:
        left = left.selectExpr(
            "*", "explode(sequence(block + 1, n_blocks - 1)) AS later"
        )
        right = right.selectExpr("*", "explode(sequence(0, later - 1)) AS block")
        pairs = left.join(right.hint("merge"), [*bucket_cols, "block", "later"])
    return blocks.unionByName(pairs.drop("later"), allowMissingColumns=True)


def pair_blocks_across_parts(
    df: DataFrame,
    bucket_cols: Sequence[str],
    part_col: str,
    item: Column,
    block_size: int,
) -> DataFrame:
    """Return block pairs (`items`, `visitors`) that cover each pair of a bucket's rows from different parts once.

    The number of parts per bucket must be bounded. The larger part's n blocks are salted into about sqrt(n) groups
    (`lane`) and the smaller part's blocks are replicated to each, so no task copies a block n times or reads all n.
    """
    sized_part = struct("n_blocks", part_col)
    blocks = materialize(
        _build_all_blocks(df, [*bucket_cols, part_col], item, block_size)
    )
    parts = (
        blocks.groupBy(*bucket_cols)
        .agg(collect_set(sized_part).alias("parts"))
        .filter("size(parts) > 1")
    )
    joined = join_by_key(blocks, parts, bucket_cols, "inner")
    joined = joined.select(
        *bucket_cols,
        "block",
        "items",
        sized_part.alias("own"),
        explode("parts").alias("other"),
    )
    larger_side = joined.filter("own > other").selectExpr(
        *bucket_cols,
        "own AS host",
        "other AS guest",
        "block % ceil(sqrt(own.n_blocks)) AS lane",
        "explode(sequence(0, other.n_blocks - 1)) AS guest_block",
        "items",
    )
    smaller_side = joined.filter("own < other").selectExpr(
        *bucket_cols,
        "other AS host",
        "own AS guest",
        "explode(sequence(0, ceil(sqrt(other.n_blocks)) - 1)) AS lane",
        "block AS guest_block",
        "items AS visitors",
    )
    return larger_side.join(
        smaller_side.hint("merge"),
        [*bucket_cols, "host", "guest", "lane", "guest_block"],
    )


def _build_all_blocks(
    df: DataFrame, bucket_cols: Sequence[str], item: Column, block_size: int
) -> DataFrame:
    block_counts = df.groupBy(*bucket_cols).agg(
        ceil(count("*") / block_size).alias("n_blocks")
    )
    return (
        join_by_key(df, block_counts.filter("n_blocks > 1"), bucket_cols, "left")
        .fillna(1, ["n_blocks"])
        .groupBy(
            *bucket_cols, "n_blocks", expr("pmod(xxhash64(node), n_blocks) AS block")
        )
        .agg(collect_list(item).alias("items"))
    )
