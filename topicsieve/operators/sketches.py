"""Quantile sketches that compactly summarize distributions of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from topicsieve.runtime.sizing import ConfigurableLimit

# Maximum number of partial quantile sketches that one task merges.
SKETCHES_PER_TASK = ConfigurableLimit("spark.topicsieve.sketchesPerTask", 2000)


def quantile_points(
    df: DataFrame, keys: Sequence[str], column: str, n_points: int
) -> DataFrame:
    """Estimate evenly spaced quantiles of a column. Each `point` is an observed value representing `n` / `n_points` rows.

    A group gets `n_points` points per batch of input partitions, so no task has to merge all of its sketches. Ranks
    among the weighted points are within 1.5 / `n_points` of the true ranks.
    """
    midpoints = ", ".join(f"{(i + 0.5) / n_points}D" for i in range(n_points))
    return (
        df.groupBy(
            *keys,
            expr(
                f"spark_partition_id() DIV {SKETCHES_PER_TASK.of(df.sparkSession)} AS part"
            ),
        )
        .agg(
            expr("count(*) AS n"),
            expr(
                f"percentile_approx({column}, array({midpoints}), {n_points}) AS points"
            ),
        )
        .select(*keys, "n", explode("points").alias("point"))
    )
