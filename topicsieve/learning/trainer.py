"""Train many linear classifiers using shared passes over the data.

Tuning one collection takes 41 fits. Spark ML runs each as a separate series of jobs, which adds up to thousands of
scans for a catalog. Here one scan covers every collection, fold and hyperparameter set: tasks sum each model's loss
and gradient over their partition, Spark merges the partial sums, and each optimizer takes one step. A full grid search
takes about a dozen scans of the cached examples, and a large collection is split across as many tasks as it needs.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, floor, spark_partition_id

from topicsieve.functions.hashing import hash_codes, uniform
from topicsieve.learning import partition_sums
from topicsieve.learning.descent import OWLQNOptimizer, Moments, naive_bayes_weights
from topicsieve.learning.partition_sums import AggregationRequest, Weights
from topicsieve.learning.settings import LINEAR_SVM, N_FOLDS, NAIVE_BAYES, FitSpec
from topicsieve.operators.evaluation import area_under_roc
from topicsieve.runtime.session import register_pickle_by_value
from topicsieve.runtime.sizing import ConfigurableLimit, collect_small, task_count

register_pickle_by_value(partition_sums)

# Maximum number of weights fitted per batch of models. This bounds the data sent to and returned by tasks.
MAX_WEIGHTS_PER_BATCH = ConfigurableLimit("spark.topicsieve.weightsPerWave", 4_000_000)
# Number of partial sums per model merged at each node of the tree aggregation.
FAN_IN = ConfigurableLimit("spark.topicsieve.fanIn", 64)

# Up to this many weights, partial sums are cheaper to collect than to shuffle.
_SMALL_WEIGHT_COUNT = 100_000


@dataclass(frozen=True, eq=False)
class Model:
    """A fitted model. Each weight is a TF-IDF coefficient multiplied by the `idf` of its bucket."""

    fit: FitSpec
    weights: Weights
    idf: np.ndarray
    converged: bool = True


def with_random_folds(df: DataFrame, key: str = "row_key") -> DataFrame:
    """Add a deterministic pseudorandom `fold` column. Rows with the same key get the same fold."""
    return df.withColumn("fold", floor(uniform(key, "folds") * N_FOLDS).cast("int"))


def prepare_hashed_examples(
    df: DataFrame, token_cols: Sequence[str] = ("words",)
) -> DataFrame:
    """Hash the token columns and select the columns that `Trainer` requires. Rows must have a `label` and a `fold`."""
    hashed_cols = (hash_codes(column).alias(column) for column in token_cols)
    return df.select("collection_id", "row_key", "label", "fold", *hashed_cols)


class Trainer:
    """Fits and evaluates models on one set of examples, which stay cached until the `with` block ends.

    Examples must come from materialized rows and have `collection_id`, `row_key`, `label`, `fold` and arrays of integer
    token codes. A token's bucket is its code modulo the model's `num_features`.
    """

    def __init__(self, examples: DataFrame):
        self._spark = examples.sparkSession
        self._wave_size = MAX_WEIGHTS_PER_BATCH.of(self._spark)
        self._n_partitions = task_count(examples)
        # Range partitioning limits collections (and so partial sums) per partition and splits large collections evenly.
        repartitioned = examples.repartitionByRange(
            self._n_partitions, "collection_id", "row_key"
        )
        self._examples = repartitioned.sortWithinPartitions(
            "collection_id", "row_key"
        ).drop("row_key")

    def __enter__(self) -> "Trainer":
        self._examples.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        return self

    def __exit__(self, *_: object) -> None:
        self._examples.unpersist()

    def fit(self, specs: Sequence[FitSpec]) -> list[Model]:
        """Fit one model per spec, preserving order. IDF is computed from each spec's own training folds."""
        return [
            model
            for batch_slice in self._waves(specs)
            for model in self._fit_together(specs[batch_slice])
        ]

    def test_auc(self, models: Sequence[Model]) -> list[float | None]:
        """Return each model's exact ROC AUC on its test folds, or None if either class is missing."""
        return self._test(
            models,
            lambda scored: area_under_roc(scored, ["request"], "margin", "label"),
            "auc",
        )

    def test_log_loss(self, models: Sequence[Model]) -> list[float | None]:
        """Return each model's mean log loss on its test folds, or None if they are empty."""
        loss = expr(
            "avg(log1p(exp(-abs(margin))) + greatest(margin, 0) - label * margin) AS loss"
        )
        return self._test(
            models, lambda scored: scored.groupBy("request").agg(loss), "loss"
        )

    def _waves(self, specs: Sequence[FitSpec]) -> Iterator[slice]:
        start = n_weights = 0
        for i, spec in enumerate(specs):
            if n_weights and n_weights + spec.setting.num_features > self._wave_size:
                yield slice(start, i)
                start, n_weights = i, 0
            n_weights += spec.setting.num_features
        if n_weights:
            yield slice(start, None)

    def _fit_together(self, specs: Sequence[FitSpec]) -> Iterator[Model]:
        unique_requests = list(
            dict.fromkeys(_build_request(spec, spec.train_folds) for spec in specs)
        )
        totals = self._sum(unique_requests, partition_sums.moments)
        moments_by_request = {
            request: Moments.from_sums(sums, request.width)
            for request, sums in zip(unique_requests, totals)
        }
        moments = {
            spec: moments_by_request[_build_request(spec, spec.train_folds)]
            for spec in specs
        }
        optimizers = {
            spec: OWLQNOptimizer(spec.setting, moments[spec])
            for spec in specs
            if spec.setting.classifier != NAIVE_BAYES
        }

        while active := {
            spec: optimizer
            for spec, optimizer in optimizers.items()
            if not optimizer.done
        }:
            trials = [
                _build_request(spec, spec.train_folds, optimizer.trial())
                for spec, optimizer in active.items()
            ]
            for optimizer, sums in zip(
                active.values(), self._sum(trials, partition_sums.loss_and_gradient)
            ):
                optimizer.observe(sums)

        for spec in specs:
            if spec in optimizers:
                weights = optimizers[spec].best()
                yield Model(
                    spec,
                    weights,
                    optimizers[spec].idf[weights.buckets],
                    optimizers[spec].converged,
                )
            else:
                weights = naive_bayes_weights(moments[spec])
                yield Model(spec, weights, np.ones(len(weights.buckets)))

    def _sum(
        self, requests: Sequence[AggregationRequest], measure: Callable
    ) -> list[np.ndarray | float]:
        """Sum `measure` over each request's examples in a single pass. Requests with no examples get 0."""
        partition_fn = partial(
            partition_sums.sum_partition, requests=requests, measure=measure
        )
        partials = self._examples.mapInArrow(partition_fn, "request int, total binary")
        partials = partials.withColumn("part", spark_partition_id())

        # Each extra partition may add another set of partial sums for the collection with the most weights. Tree-reduce
        # adjacent partitions until that overhead fits the budget, so the collected size does not grow with the data.
        weight_counts = Counter()
        for request in requests:
            weight_counts[request.collection_id] += request.width
        collect_budget = min(
            self._wave_size, max(weight_counts.total(), _SMALL_WEIGHT_COUNT)
        )
        max_groups = max(1, collect_budget // max(weight_counts.values()))
        group_size = 1
        while math.ceil(self._n_partitions / group_size) > max_groups:
            group_size *= FAN_IN.of(self._spark)
            grouped = partials.groupBy(
                "request", expr(f"part DIV {group_size} AS neighbourhood")
            )
            partials = grouped.applyInArrow(
                partition_sums.merge_totals, "request int, part int, total binary"
            )

        totals: list[np.ndarray | float] = [0.0] * len(requests)
        collected = partials.toArrow().sort_by("part")
        for request_idx, total in zip(
            collected["request"].to_pylist(), collected["total"]
        ):
            totals[request_idx] = totals[request_idx] + np.frombuffer(total.as_buffer())
        return totals

    def _test(
        self,
        models: Sequence[Model],
        metric_fn: Callable[[DataFrame], DataFrame],
        metric_col: str,
    ) -> list:
        metrics = []
        for batch_slice in self._waves([model.fit for model in models]):
            requests = [
                _build_request(model.fit, model.fit.test_folds, model.weights)
                for model in models[batch_slice]
            ]
            partition_fn = partial(partition_sums.score_partition, requests=requests)
            scored = self._examples.mapInArrow(
                partition_fn, "request int, label int, margin double"
            )
            metric_by_request = dict(
                collect_small(metric_fn(scored).select("request", metric_col))
            )
            metrics += [
                metric_by_request.get(request_idx)
                for request_idx in range(len(requests))
            ]
        return metrics


def _build_request(
    spec: FitSpec, folds: tuple[int, ...], weights: Weights | None = None
) -> AggregationRequest:
    hinge = weights is not None and spec.setting.classifier == LINEAR_SVM
    return AggregationRequest(
        spec.collection_id,
        spec.setting.tokens,
        spec.setting.num_features,
        folds,
        weights,
        hinge,
    )
