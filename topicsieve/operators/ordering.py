"""Per-group row numbers and running totals that scale to groups too large for a single task.

A window partitioned by the keys sends each group to one task, so it is used only when the whole table fits in one.
Otherwise the table is range-partitioned by the keys and sort order. Each partition is computed independently, then
offset by the totals of the preceding partitions. Keys must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from topicsieve.runtime.scratch import materialize
from topicsieve.runtime.sizing import (
    fits_single_partition,
    prepare_lookup_table,
    task_count,
)

SortOrder = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows of each group, with their row number in `rank_col`.

    For `n` up to 1,000, Spark limits every input partition to `n` rows per group before the shuffle.
    """
    return df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    ).filter(f"{rank_col} <= {n}")


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, rank_col: str
) -> DataFrame:
    """Add `rank_col`, the 1-based row number within each group, as a bigint."""
    df = materialize(df)
    if fits_single_partition(df):
        return df.withColumn(
            rank_col,
            row_number()
            .over(Window.partitionBy(*keys).orderBy(*order_by))
            .cast("bigint"),
        )

    sorted_df = _assign_range_partitions(df, keys, order_by).sortWithinPartitions(
        *keys, *order_by
    )
    numbered = materialize(
        sorted_df.withColumn("serial", monotonically_increasing_id())
    )
    offsets = (
        numbered.groupBy(*keys, "slice")
        .agg(expr("count(*) AS n"), expr("max(serial) AS last_serial"))
        .withColumns(_running_sum_columns(keys, ["slice"], ["n"]))
        .selectExpr(*keys, "slice", "running_n - last_serial AS shift")
    )
    return numbered.join(prepare_lookup_table(offsets), [*keys, "slice"]).selectExpr(
        *df.columns, f"serial + shift AS {rank_col}"
    )


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, measures: Sequence[str]
) -> DataFrame:
    """Add `running_<measure>`, the group's cumulative sum including the current row, and `total_<measure>`."""
    df = materialize(df)
    if fits_single_partition(df):
        return df.withColumns(
            _running_sum_columns(keys, order_by, measures)
            | _group_total_columns(keys, measures)
        )

    partition_keys = [*keys, "slice"]
    partitioned = materialize(_assign_range_partitions(df, keys, order_by))
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(*(F.sum(measure).alias(measure) for measure in measures))
        .withColumns(
            _running_sum_columns(keys, ["slice"], measures)
            | _group_total_columns(keys, measures)
        )
        .selectExpr(
            *partition_keys,
            *(
                f"running_{measure} - {measure} AS before_{measure}"
                for measure in measures
            ),
            *(f"total_{measure}" for measure in measures),
        )
    )
    return (
        partitioned.join(prepare_lookup_table(offsets), partition_keys)
        .repartitionById(task_count(df), "slice")
        .withColumns(_running_sum_columns(partition_keys, order_by, measures))
        .withColumns(
            {
                f"running_{measure}": expr(f"before_{measure} + running_{measure}")
                for measure in measures
            }
        )
        .drop("slice", *(f"before_{measure}" for measure in measures))
    )


def _assign_range_partitions(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add each row's range partition ID as `slice`. The bounds are sampled, so the result must be materialized."""
    return df.repartitionByRange(task_count(df), *keys, *order_by).withColumn(
        "slice", spark_partition_id()
    )


def _running_sum_columns(
    keys: Sequence[str], order_by: SortOrder, measures: Sequence[str]
) -> dict[str, Column]:
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return {
        f"running_{measure}": F.sum(measure).over(running_window)
        for measure in measures
    }


def _group_total_columns(
    keys: Sequence[str], measures: Sequence[str]
) -> dict[str, Column]:
    group_window = Window.partitionBy(*keys)
    return {
        f"total_{measure}": F.sum(measure).over(group_window) for measure in measures
    }
