"""Queries on the document table shared with the search index. Updates are applied to a persisted copy."""

from pyspark.sql import DataFrame, SparkSession

from topicsieve.operators import documents
from topicsieve.plans import publishing
from topicsieve.queries.archive import Archive, new_run
from topicsieve.sources.outputs import Run
from topicsieve.sources.store import DocumentStore


def _store(archive: Archive, run: Run) -> DocumentStore:
    return publishing.open_store(run, archive.table("document_store"))


def upsert_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the score files into the table's relevance column by row key, and return each row's outcome."""
    archive = Archive(spark, data_dir)
    run = new_run(spark)
    saved_scores = publishing.load_scores(spark, archive.score_files(), run)
    return publishing.import_scores(_store(archive, run), saved_scores).drop("run")


def classify_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the table's documents and write their relevance back, without intermediate score files."""
    archive = Archive(spark, data_dir)
    run = new_run(spark)
    stored = publishing.classify_documents(
        _store(archive, run), archive.catalog, archive.stop_words, run
    )
    return stored.selectExpr(
        "record_id",
        "collection_id",
        "outcome = 'updated' AS rescored",
        "label",
        "relevance",
    )


def score_unscored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the relevance of newly loaded tweets and pages using the saved models."""
    archive = Archive(spark, data_dir)
    run = new_run(spark)
    stored = publishing.backfill_relevance(
        _store(archive, run), archive.table("saved_models"), run
    )
    return stored.selectExpr(
        "record_id", "collection_id", "relevance", "outcome = 'updated' AS newly_scored"
    )


def relevance_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute search facet counts of relevant, irrelevant and unscored documents by collection and type."""
    return documents.relevance_facets(Archive(spark, data_dir).table("document_store"))


def reconcile_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the table against the current scores to detect missing or stale imports."""
    archive = Archive(spark, data_dir)
    return documents.reconcile_scores(
        archive.table("document_store"), archive.current_scores()
    )
