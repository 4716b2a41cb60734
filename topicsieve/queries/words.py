"""Queries for vocabulary statistics and text features."""

from pyspark.sql import DataFrame, SparkSession

from topicsieve.operators import features, vocabulary
from topicsieve.operators.records import with_baskets, with_terms, with_words
from topicsieve.queries.archive import Archive
from topicsieve.runtime.scratch import materialize


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every word's counts and support per collection, for choosing thresholds and additional stop words."""
    archive = Archive(spark, data_dir)
    return vocabulary.word_frequencies(archive.words(), archive.stop_words)


def collection_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each collection's growth in records, distinct IDs and vocabulary by delivery date."""
    return vocabulary.collection_growth(with_words(Archive(spark, data_dir).records()))


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct word and ID counts per collection and overall, for sizing hashed feature vectors and tables."""
    return vocabulary.approx_vocabulary_size(Archive(spark, data_dir).words())


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stop word candidates: terms estimated to make up at least 0.1% of all term occurrences in the archive."""
    archive = Archive(spark, data_dir)
    return vocabulary.approx_frequent_terms(
        with_terms(archive.words(), archive.stop_words)
    )


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fixed-width hashed term frequencies per record, without a vocabulary. Colliding counts are summed."""
    return features.term_frequencies(Archive(spark, data_dir).words())


def tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for each record's words, using per-collection document frequencies."""
    weights = features.tf_idf(materialize(Archive(spark, data_dir).words()))
    return weights.select("collection_id", "record_id", "word", "tf", "df", "weight")


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each collection's top 100 terms by chi-square statistic against the label."""
    corpus = Archive(spark, data_dir).tweets()
    return features.select_features(with_baskets(corpus.labelled(), corpus.stop_words))
