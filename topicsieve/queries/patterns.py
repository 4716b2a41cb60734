"""Frequent itemset mining. A user selects one of the mined patterns to label a collection's relevant texts."""

from pyspark.sql import DataFrame, SparkSession

from topicsieve.functions.dates import utc_week
from topicsieve.operators import pattern_quality, patterns
from topicsieve.plans.corpus import Corpus
from topicsieve.plans.mining import (
    PatternTable,
    preview_patterns,
    read_patterns,
    run_mining,
)
from topicsieve.queries.archive import Archive, new_run
from topicsieve.runtime.scratch import materialize

_RANKED_COLUMNS = ["collection_id", "pattern", "freq", "pattern_rank"]


def _baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(Archive(spark, data_dir).tweets().baskets())


def mine_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run mining mode: read the text folders, and write each collection's ranked frequent itemsets of any size."""
    return run_mining(
        Archive(spark, data_dir).tweets_from_files(), new_run(spark)
    ).rows.select(_RANKED_COLUMNS)


def write_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run mining and read back the output files from which a user selects a pattern."""
    return read_patterns(
        run_mining(Archive(spark, data_dir).tweets(), new_run(spark)).outputs
    )


def mine_webpages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and write the frequent itemsets of up to four words in the full text of each collection's web pages."""
    pages = Archive(spark, data_dir).webpages()
    return run_mining(
        pages, new_run(spark), max_size=patterns.MAX_CANDIDATE_TERMS
    ).rows.select(_RANKED_COLUMNS)


def shortlist_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent patterns of two to four words in each collection."""
    return patterns.shortlist_patterns(
        patterns.top_candidate_patterns(_baskets(spark, data_dir))
    )


def closed_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed frequent itemsets, dropping the redundant subsets caused by retweets without losing any counts."""
    return patterns.closed_patterns(_baskets(spark, data_dir))


def distinctive_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pattern's frequency inside and outside its collection, to identify event-specific patterns."""
    return patterns.distinctive_patterns(_baskets(spark, data_dir))


def greedy_pattern_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to ten patterns per collection by greedy set cover: each matches the most records not yet covered."""
    return patterns.greedy_set_cover(_baskets(spark, data_dir))


def rate_mined_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all mined patterns of two to four words by F1 score on the judged records."""
    return pattern_quality.rank_patterns_by_f1(
        materialize(Archive(spark, data_dir).judged_baskets())
    )


def weekly_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine patterns for each week of `collected_at`, to detect vocabulary drift and stale patterns."""
    dated_baskets = (
        Archive(spark, data_dir)
        .tweets()
        .baskets("collected_at")
        .filter("collected_at IS NOT NULL")
    )
    weekly_baskets = dated_baskets.withColumn(
        "week_start", utc_week("collected_at")
    ).drop("collected_at")
    return patterns.weekly_patterns(materialize(weekly_baskets))


def update_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pattern table as of a week before the latest delivery, add the final week, and return the changes."""
    archive = Archive(spark, data_dir)
    is_old = archive.is_old()
    baskets = archive.tweets().baskets("delivered_at")

    table = PatternTable(spark, f"{new_run(spark).folder}/pattern_table")
    table.update(0, baskets.filter(is_old).drop("delivered_at"))
    changes = table.update(1, baskets.filter(~is_old).drop("delivered_at"))
    return patterns.with_pattern_columns(changes).selectExpr(
        "collection_id", "pattern", "old_freq", "freq AS new_freq", "status"
    )


def approx_frequent_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each collection's patterns of two to four words, sampling large collections for speed."""
    archive = Archive(spark, data_dir)
    return preview_patterns(
        Corpus(archive.catalog, archive.keyed_records(), archive.stop_words)
    )
