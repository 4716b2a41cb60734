"""Queries that replay the archive's tables through the streaming jobs in batches, restarting between batches."""

from pyspark.sql import DataFrame, SparkSession

from topicsieve.functions import text
from topicsieve.queries.archive import Archive, new_run
from topicsieve.streaming.folders import ScoreAndUpsert, ScoreLedger
from topicsieve.streaming.replay import replay, replay_score_files, replay_text_folders
from topicsieve.streaming.scores import (
    RunningEvaluation,
    ScoreHistogram,
    UpsertRelevance,
)
from topicsieve.streaming.shortlist import Shortlist
from topicsieve.streaming.tweets import (
    ClassCounts,
    DailyRelevance,
    IngestRecords,
    OnlineClassifier,
    ScoreRecords,
)


def stream_ingest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, clean and tokenize incoming lines, and append them to the records table."""
    archive = Archive(spark, data_dir)
    job = IngestRecords(archive.catalog, archive.stop_words, new_run(spark).folder)
    records = replay(job, archive.table("tweet_lines"))
    return records.withColumns(
        {column: text.join_tokens(column) for column in ("words", "terms")}
    )


def stream_positive_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running class counts per collection to show when it is ready for training."""
    archive = Archive(spark, data_dir)
    return replay(
        ClassCounts(archive.catalog, archive.stop_words, new_run(spark).folder),
        archive.table("tweet_lines"),
    )


def stream_shortlist_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an exact pattern shortlist per collection as new records arrive."""
    archive = Archive(spark, data_dir)
    return replay(
        Shortlist(archive.catalog, archive.stop_words, new_run(spark).folder),
        archive.table("tweet_lines"),
    )


def stream_update_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each collection's classifier one batch at a time, then score all records with the final models."""
    archive = Archive(spark, data_dir)
    job = OnlineClassifier(archive.catalog, archive.stop_words, new_run(spark).folder)
    replay(job, archive.table("tweet_lines"))
    return job.score(archive.lines())


def stream_score_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming tweets with their collection's latest saved model."""
    archive = Archive(spark, data_dir)
    job = ScoreRecords(
        archive.catalog, archive.table("saved_models"), new_run(spark).folder
    )
    return replay(job, archive.table("tweet_lines"))


def stream_daily_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each collection's share of relevant records by capture date, updating past dates when late data arrives."""
    archive = Archive(spark, data_dir)
    job = DailyRelevance(
        archive.catalog, archive.table("saved_models"), new_run(spark).folder
    )
    return replay(job, archive.table("tweet_lines"))


def stream_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each run's score histogram incrementally as its lines arrive."""
    return replay(
        ScoreHistogram(spark, new_run(spark).folder),
        Archive(spark, data_dir).table("score_lines"),
    )


def stream_upsert_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming scores into a copy of the document table, handling out-of-order arrivals."""
    archive = Archive(spark, data_dir)
    job = UpsertRelevance(archive.table("document_store"), new_run(spark).folder)
    return replay(job, archive.table("score_lines")).select(
        "record_id", "collection_id", "relevance", "run"
    )


def stream_evaluate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each collection's running accuracy from the score and judgment streams."""
    archive = Archive(spark, data_dir)
    job = RunningEvaluation(spark, new_run(spark).folder)
    return replay(job, archive.table("score_lines"), archive.table("judgments"))


def stream_score_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch a folder of score files and count each run's accepted, rejected and still-current lines."""
    return replay_score_files(
        ScoreLedger(spark, new_run(spark).folder),
        Archive(spark, data_dir).table("score_lines"),
    )


def stream_folders_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch the text folders, score each new file once and upsert the relevance scores into the document table."""
    archive = Archive(spark, data_dir)
    tables = (
        archive.catalog,
        archive.table("saved_models"),
        archive.table("document_store"),
    )
    documents = replay_text_folders(
        ScoreAndUpsert(*tables, new_run(spark).folder), archive.table("tweet_lines")
    )
    return documents.select("record_id", "collection_id", "relevance", "n_scores")
