"""The predict job: label records by pattern, tune a classifier per collection, and write score files."""

from collections.abc import Collection, Sequence
from contextlib import nullcontext
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from topicsieve.learning import tuning
from topicsieve.learning.scoring import Scorer, build_model_table
from topicsieve.learning.settings import DEFAULT_GRID, Hyperparams
from topicsieve.operators.evaluation import training_error
from topicsieve.plans.corpus import Corpus, TrainingData
from topicsieve.plans.reports import (
    DONE,
    CollectionMetrics,
    JobResult,
    account,
    file_report,
    labelling_status,
)
from topicsieve.runtime.scratch import materialize
from topicsieve.runtime.session import meanwhile
from topicsieve.runtime.sizing import collect_small, create_local_dataframe
from topicsieve.sources.folders import safe_line_sql
from topicsieve.sources.models import save_models
from topicsieve.sources.outputs import RunOutputs, Run

SCORES_FOLDER = "predictions"
# Number of collections trained and written per batch. An interrupted run loses at most one batch of work.
COLLECTIONS_PER_GROUP = 32

_SCORED_SCHEMA = "collection_id string, record_id string, n_words bigint, label int, probability double, prediction int"


def write_scores(outputs: RunOutputs, scored: DataFrame, ids: Collection[str]) -> None:
    """Write the given collections' scores as `<record id><TAB><probability>` lines, without a header."""
    outputs.write(
        scored,
        ids,
        "text",
        [rf"concat({safe_line_sql('record_id')}, '\t', probability)"],
    )


def classify(
    data: TrainingData,
    ids: Sequence[str],
    grid: Sequence[Hyperparams] = DEFAULT_GRID,
    run: Run | None = None,
) -> tuple[DataFrame, CollectionMetrics]:
    """Tune and refit a model for each of the given trainable collections, and score all of their records.

    Returns the scored records and each collection's selected hyperparameters and training error. If `run` is given,
    the models are saved under its name.
    """
    views = sorted({params.tokens for params in grid})
    if len(views) != 1:
        raise ValueError(
            f"a grid needs settings that all learn from the same tokens, not from {views}"
        )
    with data.trainer(ids, views) as trainer:
        best_trials = tuning.select_best_models(trainer, ids, grid)

    models = build_model_table(
        data.spark, [trial.model for trial in best_trials], run and run.time
    )
    with (
        meanwhile(data.spark, save_models, models, data.corpus.catalog, run)
        if run
        else nullcontext()
    ):
        scored = materialize(
            Scorer(models)
            .score(data.viewed(data.marked(ids), views), *views)
            .withColumn("n_words", expr("bigint(size(words))"))
            .select(
                "collection_id",
                "record_id",
                "n_words",
                "label",
                "probability",
                "prediction",
                "in_training",
            )
        )
    training_errors = {
        row.collection_id: row
        for row in collect_small(
            training_error(scored.filter("in_training"), data.counts)
        )
    }
    metrics = {
        trial.collection_id: {
            "status": DONE,
            **training_errors[trial.collection_id].asDict(),
            "num_features": trial.setting.num_features,
            "penalty": trial.setting.penalty,
            "mean_auc": trial.mean_auc,
            "n_weights": len(trial.model.weights.buckets),
        }
        for trial in best_trials
    }
    return scored.drop("in_training"), metrics


def skipped(data: TrainingData) -> CollectionMetrics:
    """Return the skip reason and record count for each non-empty collection that cannot be trained."""
    return {
        collection_id: {
            "status": labelling_status(counts, needs_model=True),
            "n_records": counts.n_records,
        }
        for collection_id, counts in data.sizes.items()
        if not counts.trainable
    }


class PredictionJob:
    """One attempt of a resumable predict run. Previously completed collections are not re-read, retrained or rewritten."""

    def __init__(
        self, corpus: Corpus, run: Run, grid: Sequence[Hyperparams] = DEFAULT_GRID
    ):
        self.outputs = RunOutputs(run, SCORES_FOLDER, corpus.catalog)
        finished_ids = self.outputs.finished()
        self._data = TrainingData(
            corpus.only(self.outputs.names.keys() - finished_ids)
            if finished_ids
            else corpus
        )
        self._grid = grid
        self._run = run
        self._facts = {
            collection_id: {"status": DONE, "resumed": True}
            for collection_id in finished_ids
        }
        self._facts |= skipped(self._data)
        self._scored: list[DataFrame] = []

    @property
    def pending(self) -> list[str]:
        """The ids of the trainable collections that have no complete output yet."""
        return [
            collection_id
            for collection_id in self._data.trainable
            if collection_id not in self._facts
        ]

    def complete(self, ids: Sequence[str]) -> None:
        """Train the given pending collections in batches, save their models, and write their scores."""
        for batch_ids in batched(ids, COLLECTIONS_PER_GROUP):
            scored, metrics = classify(self._data, batch_ids, self._grid, self._run)
            write_scores(self.outputs, scored, batch_ids)
            self._scored.append(scored)
            self._facts |= metrics

    def finish(self) -> JobResult:
        """Process all pending collections and report on the run. The result holds the records scored in this attempt."""
        self.complete(self.pending)
        should_write_report = self._scored or not self.outputs.reports()
        report = (file_report if should_write_report else account)(
            self.outputs, self._facts
        )
        scored = reduce(
            DataFrame.union,
            self._scored
            or [create_local_dataframe(self._data.spark, [], _SCORED_SCHEMA)],
        )
        return JobResult(scored, self.outputs, report)


def run_prediction(
    corpus: Corpus, run: Run, grid: Sequence[Hyperparams] = DEFAULT_GRID
) -> JobResult:
    """Run the predict job to completion, resuming from an earlier attempt if there is one."""
    return PredictionJob(corpus, run, grid).finish()
