"""Probability calibration of scores against human labels, using isotonic regression."""

import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, floor, lag, lead, when

from topicsieve.operators.joins import join_by_key
from topicsieve.runtime.scratch import materialize
from topicsieve.runtime.session import register_pickle_by_value
from topicsieve.runtime.sizing import task_count

register_pickle_by_value(sys.modules[__name__])

_POOLS_SCHEMA = (
    "collection_id string, low double, high double, n bigint, n_relevant bigint"
)
# Number of bins for the range join. Each score is compared only with the curve segments that overlap its bin.
_NUM_LOOKUP_BINS = 1024


def fit_isotonic_regression(labeled_scores: DataFrame) -> DataFrame:
    """Fit a non-decreasing least-squares regression of `verdict` on `probability`.

    Returns one fitted `value` per score interval [`low`, `high`]. Adjacent violators can be pooled in any order, so
    each range partition is pooled locally first. The remaining pools have strictly increasing positive rates, so n
    pairs reduce to at most about n^(2/3) pools. Only those are shuffled to a single task for the final merge.
    """
    levels = materialize(
        labeled_scores.groupBy("collection_id", col("probability").alias("low"))
        .agg(expr("count(*) AS n"), expr("sum(verdict) AS n_relevant"))
        .selectExpr("collection_id", "low", "low AS high", "n", "n_relevant")
    )

    def pool_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _pool_adjacent_violators(pa.table(batch)).to_batches()

    sort_keys = ["collection_id", "low"]
    sorted_levels = levels.repartitionByRange(
        task_count(levels), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    pools = (
        sorted_levels.mapInArrow(pool_batches, _POOLS_SCHEMA)
        .groupBy("collection_id")
        .applyInArrow(_pool_adjacent_violators, _POOLS_SCHEMA)
    )
    return pools.selectExpr("collection_id", "low", "high", "n_relevant / n AS value")


def apply_calibration(scores: DataFrame, steps: DataFrame) -> DataFrame:
    """Add a `calibrated` column, using the fitted value within a step and linear interpolation between steps.

    The column is null for collections with no fitted steps.
    """
    window = Window.partitionBy("collection_id").orderBy("low")
    segments = steps.withColumns(
        {
            "start": when(lag("low").over(window).isNull(), 0.0).otherwise(col("low")),
            "end": lead("low").over(window),
            "rise": lead("value").over(window) - col("value"),
        }
    )
    bins = f"sequence(floor(start * {_NUM_LOOKUP_BINS}), floor(coalesce(end, 1) * {_NUM_LOOKUP_BINS}))"
    binned = scores.withColumn("bin", floor(col("probability") * _NUM_LOOKUP_BINS))
    interpolation = "if(probability > high AND end IS NOT NULL, rise * ((probability - high) / (end - high)), 0)"
    return (
        join_by_key(
            binned,
            segments.withColumn("bin", expr(f"explode({bins})")),
            ["collection_id", "bin"],
            "left",
        )
        .filter(
            "coalesce(probability >= start, true) AND coalesce(probability < end, true)"
        )
        .selectExpr(*scores.columns, f"value + {interpolation} AS calibrated")
    )


def _pool_adjacent_violators(levels: pa.Table) -> pa.Table:
    """Merge adjacent pools in each collection until positive rates strictly increase, using integer arithmetic."""
    sorted_levels = levels.sort_by(
        [("collection_id", "ascending"), ("low", "ascending")]
    )
    pools = []
    for collection_id, low, high, n, n_relevant in zip(
        *(column.to_pylist() for column in sorted_levels.columns)
    ):
        while pools:
            prev_id, prev_low, _, prev_n, prev_relevant = pools[-1]
            if prev_id != collection_id or prev_relevant * n < n_relevant * prev_n:
                break
            low = prev_low
            n = prev_n + n
            n_relevant = prev_relevant + n_relevant
            pools.pop()
        pools.append((collection_id, low, high, n, n_relevant))
    return pa.table(list(map(list, zip(*pools))), names=levels.column_names)
