"""Hyperparameter tuning and comparisons of training strategies."""

from pyspark.sql import DataFrame, SparkSession

from topicsieve.learning.settings import DEFAULT_GRID
from topicsieve.plans import experiments
from topicsieve.plans.corpus import TrainingData
from topicsieve.queries.archive import Archive, new_run


def _load_training_data(spark: SparkSession, data_dir: str) -> TrainingData:
    return TrainingData(Archive(spark, data_dir).tweets())


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the hashed feature count and penalty for each collection, then refit and save the best model."""
    trials = experiments.run_grid_search(
        _load_training_data(spark, data_dir), DEFAULT_GRID, new_run(spark)
    )
    return trials.select(
        "collection_id", "num_features", "penalty", "n_positives", "mean_auc", "is_best"
    )


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hyperparameters, held-out ROC AUC and training error of each collection's best model."""
    return experiments.describe_best_models(
        _load_training_data(spark, data_dir), DEFAULT_GRID
    )


def adaptive_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune hashed feature count, penalty and elastic-net mix beyond the grid, choosing trials from previous results."""
    return experiments.run_adaptive_search(_load_training_data(spark, data_dir)).drop(
        "classifier", "tokens", "n_positives"
    )


def best_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate logistic regression, naive Bayes and a linear SVM, and save each collection's best model."""
    trials = experiments.run_grid_search(
        _load_training_data(spark, data_dir),
        experiments.CLASSIFIER_GRID,
        new_run(spark),
    )
    return trials.select(
        "collection_id", "classifier", "n_positives", "mean_auc", "is_best"
    )


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a feature ablation to measure the effect of removing stop words or the pattern's words."""
    return experiments.compare_feature_sets(_load_training_data(spark, data_dir))


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute held-out ROC AUC for increasing fractions of the training set, to show how much data is needed."""
    return experiments.learning_curve(_load_training_data(spark, data_dir))


def representative_training_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare training on each collection's most representative records with random ones, evaluated on verdicts."""
    archive = Archive(spark, data_dir)
    return experiments.compare_centroid_and_random_sampling(
        TrainingData(archive.tweets()), archive.verdicts()
    )
