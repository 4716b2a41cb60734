"""Queries that load, parse, clean and tokenize the collections."""

from pyspark.sql import DataFrame, SparkSession

from topicsieve.functions import text
from topicsieve.operators import records
from topicsieve.queries.archive import Archive, new_run
from topicsieve.sources.catalog import read_catalog
from topicsieve.sources.text_folders import read_text_folders
from topicsieve.sources.versions import write_version


def load_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog from its JSON file without normalizing the pattern words."""
    return read_catalog(spark, Archive(spark, data_dir).catalog_file()).selectExpr(
        "collection_id",
        "collection_name",
        "collection_type",
        "array_join(pattern_words, ' ') AS pattern_text",
        "coalesce(array_size(array_compact(pattern_words)), 0) AS n_words",
    )


def scan_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines, records and IDs per text folder, flagging folders that are missing or not in the catalog."""
    archive = Archive(spark, data_dir)
    return records.collection_inventory(
        read_text_folders(spark, archive.text_folders()), archive.catalog
    )


def missing_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog entries that every job skips because they have no lines or only malformed ones."""
    archive = Archive(spark, data_dir)
    return records.missing_collections(archive.catalog, archive.records()).select(
        "collection_id", "collection_name"
    )


def parse_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ID and text from each well-formed line of a catalogued collection, keeping duplicates."""
    archive = Archive(spark, data_dir)
    parsed = records.parse_records(
        records.join_catalog(archive.table("tweet_lines"), archive.catalog)
    )
    return parsed.select("collection_id", "collection_name", "record_id", "raw_text")


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write malformed lines and their rejection reasons to a quarantine folder so none are silently dropped."""
    rejected = records.malformed_lines(Archive(spark, data_dir).lines())
    return write_version(rejected, f"{new_run(spark).folder}/quarantine")


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove mentions, URLs, punctuation, non-ASCII characters and short tokens from each record's text."""
    parsed = Archive(spark, data_dir).records()
    return parsed.select(
        "collection_id", "record_id", text.cleaned("raw_text").alias("clean_text")
    )


def tokenize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's space-separated words (for classifiers), terms (for labels) and basket (for mining)."""
    archive = Archive(spark, data_dir)
    tokens = records.with_terms(archive.words(), archive.stop_words).withColumn(
        "basket", text.sorted_distinct("terms")
    )
    return tokens.withColumns(
        {column: text.join_tokens(column) for column in ("words", "terms", "basket")}
    )
