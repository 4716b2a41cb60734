"""Weak labels, training sets, and quality checks for the labelling patterns."""

from pyspark.sql import DataFrame, SparkSession

from topicsieve.functions import text
from topicsieve.learning import centroids
from topicsieve.operators import evaluation, labeling, pattern_quality
from topicsieve.operators.records import with_baskets, with_terms
from topicsieve.plans import training_sets
from topicsieve.plans.modes import get_catalog_path
from topicsieve.queries.archive import Archive, new_run
from topicsieve.runtime.scratch import materialize
from topicsieve.sources.catalog import write_catalog

_LABELLED_COLUMNS = ["collection_id", "record_id", "label"]


def match_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's weak label: 1 if it contains all words of its collection's pattern, else 0."""
    return Archive(spark, data_dir).tweets().labelled().select(_LABELLED_COLUMNS)


def exclude_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the negative records with their missing pattern words, to identify near matches."""
    corpus = Archive(spark, data_dir).tweets()
    negatives = labeling.negatives(with_terms(corpus.labelled(), corpus.stop_words))
    return negatives.select(
        "collection_id",
        "record_id",
        text.join_tokens("lacking").alias("lacking"),
        "n_held",
    )


def positive_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each collection's class counts, its negative sampling rate, and whether it is trainable."""
    return labeling.class_counts(Archive(spark, data_dir).tweets().labelled()).drop(
        "has_pattern"
    )


def label_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run training mode: read the text folders, and export all positives and a random sample of negatives."""
    result = training_sets.export_training_sets(
        Archive(spark, data_dir).tweets_from_files(), new_run(spark)
    )
    return result.rows.select(*_LABELLED_COLUMNS, "in_training")


def write_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the training sets and read back each record's ID, clean text, words and label."""
    outputs = training_sets.export_training_sets(
        Archive(spark, data_dir).tweets(), new_run(spark)
    ).outputs
    return outputs.read(training_sets.training_set_reader(spark)).withColumn(
        "words", text.join_tokens("words")
    )


def balanced_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a training set with exactly equal class sizes by randomly downsampling the majority class."""
    result = training_sets.export_training_sets(
        Archive(spark, data_dir).tweets(), new_run(spark), equal_classes=True
    )
    return result.rows.select(*_LABELLED_COLUMNS, "in_training")


def review_training_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write CSVs of 20 random positives and 20 random negatives per collection, for manual review of the pattern."""
    return training_sets.export_training_review_sample(
        Archive(spark, data_dir).tweets(), new_run(spark)
    )


def representative_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 records closest to their class centroid for each collection and class."""
    samples = centroids.representative_samples(
        Archive(spark, data_dir).tweets().labelled_once()
    )
    return samples.select(
        "collection_id", "label", "sample_rank", "record_id", "similarity"
    )


def evaluate_weak_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether most weak labels agree with the human verdicts, for each collection and class."""
    archive = Archive(spark, data_dir)
    return evaluation.evaluate_weak_labels(
        archive.tweets().labelled(), archive.verdicts()
    )


def check_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which words of the configured patterns can never match, and which are the most selective."""
    corpus = Archive(spark, data_dir).tweets()
    return pattern_quality.check_patterns(
        corpus.baskets(), corpus.catalog, corpus.stop_words
    )


def positive_set_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much one heavily retweeted text dominates a pattern's matches, which would cause overfitting."""
    corpus = Archive(spark, data_dir).tweets()
    return pattern_quality.basket_concentration(
        with_baskets(corpus.labelled().filter("label = 1"), corpus.stop_words)
    )


def compare_candidate_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each candidate pattern would change its collection's positives, and its agreement with verdicts."""
    archive = Archive(spark, data_dir)
    candidates = archive.table("pattern_candidates")
    return pattern_quality.compare_candidates(
        archive.judged_baskets(), candidates, archive.catalog
    )


def refine_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try patterns in order until both classes exceed 50% agreement, and write a catalog with the accepted ones."""
    archive = Archive(spark, data_dir)
    candidates = archive.table("pattern_candidates")
    trials = materialize(
        pattern_quality.refine_patterns(
            archive.judged_baskets(), candidates, archive.catalog
        )
    )
    refined_catalog = pattern_quality.with_patterns(
        archive.catalog, trials.filter("accepted"), keep_others=True
    )
    write_catalog(refined_catalog, get_catalog_path(new_run(spark)))
    return trials
