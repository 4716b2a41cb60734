"""Publish scores to downstream teams through the shared document table or an export of the relevant records."""

import logging
import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from topicsieve.learning.scoring import Scorer, newest_models
from topicsieve.learning.settings import DEFAULT_GRID, Hyperparams
from topicsieve.operators import scores
from topicsieve.operators.documents import documents_to_records
from topicsieve.operators.records import filter_by_catalog
from topicsieve.plans.corpus import Corpus, TrainingData
from topicsieve.plans.prediction import classify, skipped
from topicsieve.plans.reports import file_report
from topicsieve.plans.rescoring import score_texts
from topicsieve.runtime.scratch import materialize
from topicsieve.sources.folders import cluster_by_key
from topicsieve.sources.outputs import RunOutputs, Run
from topicsieve.sources.score_files import read_score_files
from topicsieve.sources.store import DocumentStore
from topicsieve.sources.versions import VersionedTable, write_version

log = logging.getLogger(__name__)

DOCUMENTS_FOLDER = "documents"

_EXPORT_SCHEMA = "collection_id string, record_id string, raw_text string, run string, probability double"


def open_store(run: Run, initial_documents: DataFrame) -> DocumentStore:
    """Open the copy of the document table in the run's output folder. All runs that use the folder share it."""
    return DocumentStore(f"{run.folder}/{DOCUMENTS_FOLDER}", initial_documents)


def load_scores(spark: SparkSession, folder: str, run: Run) -> DataFrame:
    """Return the valid scores from a folder of score files, and write per-file rejection counts to a run audit."""
    validated_lines = materialize(
        scores.validate_score_lines(read_score_files(spark, folder))
    )
    audit_path = f"{run.folder}/audits/{run.stamp}-{uuid.uuid4().hex}"
    scores.audit_score_files(validated_lines).write.json(audit_path)
    log.info(
        "the lines and files that were rejected in %s are counted in %s",
        folder,
        audit_path,
    )
    return scores.accepted(validated_lines)


def write_histograms(spark: SparkSession, folder: str, run: Run) -> DataFrame:
    """Write the histograms of all score files in a folder as one table, and return the written table."""
    probabilities = materialize(
        scores.parse_scores(read_score_files(spark, folder)).drop("record_id")
    )
    return write_version(
        scores.probability_histogram(probabilities), f"{run.folder}/histograms"
    )


def import_scores(store: DocumentStore, saved_scores: DataFrame) -> DataFrame:
    """Load the latest score for each record id into the store, and return the store's rows with their `outcome`."""
    return store.load(scores.latest_scores(saved_scores, ["record_id"]))


def classify_documents(
    store: DocumentStore,
    catalog: DataFrame,
    stop_words: Collection[str],
    run: Run,
    grid: Sequence[Hyperparams] = DEFAULT_GRID,
) -> DataFrame:
    """Label, train on and score the stored documents. Returns the store's rows, with a `label` on those rescored."""
    data = TrainingData(
        Corpus(
            catalog,
            filter_by_catalog(documents_to_records(store.read()), catalog),
            stop_words,
        )
    )
    scored, metrics = classify(data, data.trainable, grid)
    updated = store.load(
        scored.select("record_id", lit(run.stamp).alias("run"), "probability", "label")
    )
    file_report(
        RunOutputs(run, DOCUMENTS_FOLDER, catalog), metrics | skipped(data), named=False
    )
    return updated


def backfill_relevance(store: DocumentStore, models: DataFrame, run: Run) -> DataFrame:
    """Score documents that have text and a model but null relevance. Returns the store's rows with their `outcome`."""
    scored = score_texts(
        documents_to_records(store.read().filter("relevance IS NULL")),
        Scorer(newest_models(models)),
    )
    return store.load(
        scored.select("record_id", lit(run.stamp).alias("run"), "probability")
    )


def export_relevant(
    records: DataFrame, current_scores: DataFrame, folder: str
) -> DataFrame:
    """Write the records currently predicted relevant, partitioned by collection, and return the written table.

    The export is written as the next version in `folder`, so it replaces the previous one only once it is complete.
    """
    relevant = scores.with_current_scores(
        records, current_scores.filter("prediction = 1")
    )
    export_df = relevant.select(
        "collection_id", "record_id", "raw_text", "run", "probability"
    )
    return write_version(
        cluster_by_key(export_df, "collection_id"),
        folder,
        partition_by=["collection_id"],
    )


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest version that `export_relevant` wrote to `folder`."""
    return (
        VersionedTable(spark, folder, _EXPORT_SCHEMA)
        .latest()
        .selectExpr("collection_id", "* EXCEPT (collection_id)")
    )
