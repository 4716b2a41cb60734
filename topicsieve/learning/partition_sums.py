"""Executor-side code for `trainer.Trainer`: aggregate one partition of examples for many models at once."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Weights(NamedTuple):
    """Sparse linear model weights. Each token in `buckets[i]` adds `values[i]` to the intercept."""

    intercept: float
    buckets: np.ndarray
    values: np.ndarray


class AggregationRequest(NamedTuple):
    """Specifies the examples to process for a model, and its current weights, if any."""

    collection_id: str
    tokens: str
    width: int
    folds: tuple[int, ...]
    weights: Weights | None = None
    hinge: bool = False


class ExampleBatch(NamedTuple):
    """A batch of examples as a sparse count matrix. Token `i` belongs to example `rows[i]` and bucket `buckets[i]`."""

    labels: np.ndarray
    rows: np.ndarray
    buckets: np.ndarray


def moments(examples: ExampleBatch, request: AggregationRequest) -> np.ndarray:
    """Compute the fields of `descent.Moments`, concatenated into a flat array."""
    labels, rows, buckets = examples
    cells, counts = np.unique(rows * request.width + buckets, return_counts=True)
    cell_rows, cell_buckets = np.divmod(cells, request.width)
    summands = (
        None,
        counts,
        counts**2,
        counts * labels[cell_rows],
        1 / np.bincount(rows)[cell_rows],
    )
    bucket_sums = (
        np.bincount(cell_buckets, summand, request.width) for summand in summands
    )
    return np.concatenate([[len(labels), labels.sum()], *bucket_sums])


def _compute_margins(examples: ExampleBatch, request: AggregationRequest) -> np.ndarray:
    weights = np.zeros(request.width)
    weights[request.weights.buckets] = request.weights.values
    return request.weights.intercept + np.bincount(
        examples.rows, weights[examples.buckets], len(examples.labels)
    )


def compute_losses_and_gradients(
    labels: np.ndarray, margins: np.ndarray | float, hinge: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return each example's logistic or squared hinge loss and its gradient with respect to the margin."""
    signs = 2 * labels - 1
    if hinge:
        slack = np.maximum(1 - signs * margins, 0)
        return slack**2, -2 * signs * slack
    losses = np.logaddexp(0, -signs * margins)
    return losses, signs * np.expm1(-losses)


def loss_and_gradient(
    examples: ExampleBatch, request: AggregationRequest
) -> np.ndarray:
    """Return the total loss, followed by its gradients with respect to the intercept and each bucket's weight."""
    losses, margin_grads = compute_losses_and_gradients(
        examples.labels, _compute_margins(examples, request), request.hinge
    )
    weight_grads = np.bincount(
        examples.buckets, margin_grads[examples.rows], request.width
    )
    return np.concatenate([[losses.sum(), margin_grads.sum()], weight_grads])


def sum_partition(
    batches: Iterable[pa.RecordBatch],
    requests: Sequence[AggregationRequest],
    measure: Callable[[ExampleBatch, AggregationRequest], np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Sum `measure` over a partition. Emit one row per matching request: its index and its total as raw doubles."""
    totals: dict[int, np.ndarray] = {}
    for request_idx, examples in _iter_request_examples(batches, requests):
        totals[request_idx] = totals.get(request_idx, 0.0) + measure(
            examples, requests[request_idx]
        )
    serialized_totals = pa.array(
        [total.tobytes() for total in totals.values()], pa.binary()
    )
    yield pa.record_batch(
        {"request": pa.array(list(totals), pa.int32()), "total": serialized_totals}
    )


def merge_totals(totals: pa.Table) -> pa.Table:
    """Merge one request's partial sums from `sum_partition`, sorting by `part` so that the result is deterministic."""
    totals = totals.sort_by("part")
    merged = sum(np.frombuffer(total) for total in totals["total"].to_pylist())
    return (
        totals.slice(0, 1)
        .drop_columns("total")
        .append_column("total", [[merged.tobytes()]])
    )


def score_partition(
    batches: Iterable[pa.RecordBatch], requests: Sequence[AggregationRequest]
) -> Iterator[pa.RecordBatch]:
    """Yield the label and margin of every example selected by each request."""
    for request_idx, examples in _iter_request_examples(batches, requests):
        yield pa.record_batch(
            {
                "request": np.full(len(examples.labels), request_idx, np.int32),
                "label": examples.labels.astype(np.int32),
                "margin": _compute_margins(examples, requests[request_idx]),
            }
        )


def _iter_request_examples(
    batches: Iterable[pa.RecordBatch], requests: Sequence[AggregationRequest]
) -> Iterator[tuple[int, ExampleBatch]]:
    """Yield (request index, examples) pairs for each batch. Requests with the same input share an `ExampleBatch`."""
    groups_by_collection: dict[str, dict[tuple, dict[int, list[int]]]] = {}
    for request_idx, request in enumerate(requests):
        groups = groups_by_collection.setdefault(request.collection_id, {})
        groups.setdefault((request.tokens, request.folds), {}).setdefault(
            request.width, []
        ).append(request_idx)

    for batch in batches:
        for collection_id in groups_by_collection.keys() & set(
            pc.unique(batch["collection_id"]).to_pylist()
        ):
            collection_batch = batch.filter(
                pc.equal(batch["collection_id"], collection_id)
            )
            for (tokens_col, folds), indices_by_num_features in groups_by_collection[
                collection_id
            ].items():
                selected = collection_batch.select(["label", tokens_col]).filter(
                    np.isin(collection_batch["fold"], folds)
                )
                labels = selected["label"].to_numpy().astype(float)
                rows = pc.list_parent_indices(selected[tokens_col]).to_numpy()
                codes = selected[tokens_col].flatten().to_numpy()
                for num_features, request_indices in indices_by_num_features.items():
                    examples = ExampleBatch(
                        labels, rows, (codes % num_features).astype(np.intp)
                    )
                    yield from (
                        (request_idx, examples) for request_idx in request_indices
                    )
