"""Distributed prefix sums and row numbering for tables and groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright, xxhash64

from topicsieve.runtime.sizing import task_count

_MIN_BUCKETS = 1024
_BUCKETS_PER_TASK = 4


def with_offsets(
    df: DataFrame,
    group_by: Sequence[str],
    bucket_by: Sequence[str],
    order_by: Sequence[str],
    weight: Column,
    name: str,
) -> DataFrame:
    """Add the exclusive prefix sum of `weight` within each group, ordered by `bucket_by` and then `order_by`.

    Rows are sorted per bucket, never per group: only bucket totals are combined across a group. The input is read
    twice, and the `group_by` and `bucket_by` columns must not contain nulls.
    """
    keys = [*group_by, *bucket_by]
    totals = df.groupBy(*keys).agg(F.sum(weight).alias("cell_weight"))
    offsets = totals.select(
        *keys,
        _exclusive_prefix_sum(col("cell_weight"), group_by, bucket_by).alias(
            "cell_offset"
        )
    )
    return (
        df.join(offsets.hint("shuffle_hash"), keys)
        .withColumn(
            name, col("cell_offset") + _exclusive_prefix_sum(weight, keys, order_by)
        )
        .drop("cell_offset")
    )


def with_row_numbers(
    df: DataFrame,
    group_by: Sequence[str],
    id_cols: Sequence[str],
    name: str,
    order_by: Sequence[str] = (),
    weight: Column | None = None,
) -> DataFrame:
    """Number the materialized rows of each group from 0, ordered by `order_by` and then by a deterministic hash.

    `id_cols` must uniquely identify each row. Each row reserves `weight` consecutive numbers.
    """
    n_buckets = max(
        _MIN_BUCKETS, 1 << (_BUCKETS_PER_TASK * task_count(df)).bit_length()
    )
    # Buckets are hash ranges, so the order does not depend on the number of buckets.
    hashed = df.withColumn("draw", xxhash64(*id_cols))
    hashed = hashed.withColumn(
        "bucket", shiftright("draw", 65 - n_buckets.bit_length())
    )
    weight = lit(1) if weight is None else weight
    return with_offsets(
        hashed, group_by, [*order_by, "bucket"], ["draw", *id_cols], weight, name
    ).drop("draw", "bucket")


def _exclusive_prefix_sum(
    weight: Column, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(weight).over(preceding_window), lit(0))
