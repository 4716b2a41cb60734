"""Queries over score files from previous runs: distributions, run-to-run changes and accuracy."""

from pyspark.sql import DataFrame, SparkSession

from topicsieve.operators import calibration, evaluation, scores
from topicsieve.plans import publishing, training_sets
from topicsieve.queries.archive import Archive, new_run, output_root
from topicsieve.runtime.scratch import materialize


def _load_judged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    archive = Archive(spark, data_dir)
    judged_scores = evaluation.with_verdicts(
        archive.saved_scores(), archive.verdicts(), how="inner"
    )
    return scores.current_scores(judged_scores, carried=["verdict"])


def read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all runs' score files into one validated, typed table and report counts of rejected lines and files."""
    return publishing.load_scores(
        spark, Archive(spark, data_dir).score_files(), new_run(spark)
    )


def latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest score and predicted class per record, deduplicated within and across runs."""
    return Archive(spark, data_dir).current_scores()


def probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten-bin histograms from all runs' score files and write them to a table."""
    return publishing.write_histograms(
        spark, Archive(spark, data_dir).score_files(), new_run(spark)
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seven percentiles of each run's scores, for comparing runs and setting thresholds."""
    return scores.approx_quantiles(Archive(spark, data_dir).saved_scores())


def collection_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each collection's scored records that are predicted relevant to its event."""
    archive = Archive(spark, data_dir)
    return scores.collection_relevance(archive.current_scores(), archive.catalog)


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scores between each collection's consecutive runs, for review before a new run replaces the old."""
    return scores.compare_runs(Archive(spark, data_dir).saved_scores())


def evaluate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each collection's confusion matrix, accuracy, precision, recall and F1 against human verdicts."""
    return evaluation.with_classification_metrics(
        evaluation.confusion_counts(_load_judged_scores(spark, data_dir))
    )


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each collection's current scores against human verdicts."""
    auc_df = evaluation.area_under_roc(
        _load_judged_scores(spark, data_dir),
        ["collection_id"],
        "probability",
        "verdict",
    )
    return auc_df.withColumnsRenamed(
        {"n_positives": "n_relevant", "n_negatives": "n_irrelevant"}
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each collection's full ROC and precision-recall curves, for choosing a better threshold than 0.5."""
    return evaluation.threshold_sweep(_load_judged_scores(spark, data_dir))


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate current scores against verdicts with isotonic regression so they are comparable across collections."""
    archive = Archive(spark, data_dir)
    current_scores = materialize(
        archive.current_scores().select("collection_id", "record_id", "probability")
    )
    judged_scores = evaluation.with_verdicts(
        current_scores, archive.verdicts(), how="inner"
    )
    return calibration.apply_calibration(
        current_scores, calibration.fit_isotonic_regression(judged_scores)
    )


def pattern_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predictions with pattern labels to show whether the classifier generalizes beyond the pattern."""
    archive = Archive(spark, data_dir)
    return evaluation.label_agreement(
        archive.tweets().labelled(), archive.current_scores()
    )


def review_prediction_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a random sample of twenty records per collection and predicted class for manual review."""
    archive = Archive(spark, data_dir)
    run = new_run(spark)
    return training_sets.export_prediction_review_sample(
        archive.records(), archive.current_scores(), archive.catalog, run
    )


def export_relevant_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export records predicted relevant to `relevant`, partitioned by collection, overwriting the previous export."""
    archive = Archive(spark, data_dir)
    return publishing.export_relevant(
        archive.records(), archive.current_scores(), f"{output_root(spark)}/relevant"
    )
