"""Queries that train several types of classifier without hyperparameter tuning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from topicsieve.learning import bayes, centroids
from topicsieve.learning.scoring import Scorer, build_model_table
from topicsieve.operators import evaluation
from topicsieve.operators.features import token_counts_by_label
from topicsieve.operators.records import with_terms, with_words
from topicsieve.plans import classifiers
from topicsieve.plans.corpus import TrainingData
from topicsieve.queries.archive import Archive, new_run
from topicsieve.runtime.scratch import materialize, materialize_numbered
from topicsieve.sources.models import load_models, save_models

_LABELLED_COLUMNS = ["collection_id", "record_id", "label"]


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the default logistic regression for each collection, and return its per-word weights."""
    data = TrainingData(Archive(spark, data_dir).tweets())
    return classifiers.word_weights(
        data.records_of(), build_model_table(spark, classifiers.fit_models(data))
    )


def training_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training error of each collection's default classifier."""
    data = TrainingData(Archive(spark, data_dir).tweets())
    scorer = Scorer(build_model_table(spark, classifiers.fit_models(data)))
    return evaluation.training_error(scorer.score(data.training_set()), data.counts)


def persist_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload each collection's model, then score every record with both the original and the reloaded one."""
    data = TrainingData(Archive(spark, data_dir).tweets())
    run = new_run(spark)
    models = build_model_table(spark, classifiers.fit_models(data), run.time)
    save_models(models, data.corpus.catalog, run)

    reloaded_scores = Scorer(load_models(spark, run.folder)).score(data.records)
    scored = Scorer(models).score(
        reloaded_scores.selectExpr(
            *_LABELLED_COLUMNS, "words", "probability AS reloaded_probability"
        )
    )
    return scored.select(*_LABELLED_COLUMNS, "probability", "reloaded_probability")


def converged_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each collection's elastic net to convergence on all records, and return interpretable per-word weights."""
    return classifiers.fit_elastic_net_coefficients(
        Archive(spark, data_dir).tweets().labelled_once()
    )


def ensemble_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the probabilities of three classifiers, trained on words, word pairs and the pattern's context words."""
    return classifiers.ensemble_scores(TrainingData(Archive(spark, data_dir).tweets()))


def train_on_judgments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on human verdicts instead of pattern labels, as a benchmark for the weakly supervised classifier."""
    archive = Archive(spark, data_dir)
    return classifiers.score_from_judgments(
        with_words(evaluation.with_verdicts(archive.records(), archive.verdicts()))
    )


def naive_bayes_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's log-odds with a naive Bayes baseline trained on its collection's terms and weak labels."""
    corpus = Archive(spark, data_dir).tweets()
    records = materialize_numbered(
        with_terms(corpus.labelled(), corpus.stop_words).select(
            *_LABELLED_COLUMNS, "terms"
        )
    )
    scored = bayes.with_log_odds(
        records, "terms", materialize(token_counts_by_label(records, "terms"))
    )
    # Classify zero log-odds as negative, with a tolerance for floating-point error.
    return scored.withColumn("prediction", expr("int(log_odds > 1e-9)"))


def centroid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record to the class with the most similar TF-IDF centroid."""
    scored = centroids.centroid_scores(
        Archive(spark, data_dir).tweets().labelled_once()
    )
    return scored.select(
        *_LABELLED_COLUMNS, "positive_similarity", "negative_similarity", "prediction"
    )


def multiclass_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one multiclass classifier on the positives of all events, and predict each record's event."""
    return bayes.classify_across_collections(
        Archive(spark, data_dir).tweets().labelled_once(keep_unlabelled=True)
    )
