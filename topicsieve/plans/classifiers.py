"""Classifiers fitted without tuning: a baseline, a fully converged elastic net, an ensemble, and a human-label model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from topicsieve.functions import hashing
from topicsieve.functions.scores import prediction, sigmoid
from topicsieve.learning.scoring import Scorer, build_model_table
from topicsieve.learning.settings import (
    ALL_FOLDS,
    N_FOLDS,
    FitSpec,
    Hyperparams,
    make_holdout_fit,
)
from topicsieve.learning.trainer import (
    Model,
    Trainer,
    prepare_hashed_examples,
    with_random_folds,
)
from topicsieve.operators.features import inverse_document_frequencies
from topicsieve.operators.joins import dictionary_lookup_sql, pack_dictionaries
from topicsieve.operators.labeling import class_counts
from topicsieve.operators.mining import MinSupport
from topicsieve.operators.records import filter_by_catalog
from topicsieve.plans.corpus import TrainingData
from topicsieve.runtime.scratch import materialize, materialize_numbered
from topicsieve.runtime.sizing import (
    broadcast_if_small,
    collect_small,
    prepare_lookup_table,
)
from topicsieve.sources.catalog import collection_ids

INTERCEPT = "(intercept)"
ENSEMBLE_MEMBERS = ("words", "pairs", "context")

# Verdicts are scarce and noisy, and no single word predicts them, so use many features with stronger regularization.
JUDGMENT_MODEL_SETTING = Hyperparams(
    penalty=0.05, l1_ratio=0.2, max_iter=15, standardize=False
)
MIN_JUDGED_IDS = 2


def fit_models(
    data: TrainingData,
    params: Hyperparams = Hyperparams(),
    ids: Sequence[str] | None = None,
) -> list[Model]:
    """Fit one model per collection on its training set. Defaults to all trainable collections."""
    with data.trainer(ids) as trainer:
        return trainer.fit(
            [
                FitSpec(collection_id, params)
                for collection_id in (data.trainable if ids is None else ids)
            ]
        )


def word_weights(records: DataFrame, hashed_models: DataFrame) -> DataFrame:
    """Return the hash `bucket` and per-occurrence log-odds contribution of each word in each collection."""
    model_params = hashed_models.select("collection_id", "num_features", "intercept")
    weights = hashed_models.selectExpr("collection_id", "inline(weights)").selectExpr(
        "collection_id", "bucket", "idf * coefficient AS weight"
    )
    return (
        records.selectExpr("collection_id", "explode(words) AS word")
        .distinct()
        .join(broadcast_if_small(model_params), "collection_id")
        .withColumn("bucket", hashing.bucket("word", "num_features"))
        .join(prepare_lookup_table(weights), ["collection_id", "bucket"], "left")
        .selectExpr(
            "collection_id",
            "word",
            "bucket",
            "coalesce(weight, 0D) AS weight",
            "intercept",
        )
    )


def ensemble_scores(
    data: TrainingData, views: Sequence[str] = ENSEMBLE_MEMBERS
) -> DataFrame:
    """Fit one model per feature view and return each record's per-model probabilities and their mean."""
    with data.trainer(views=views) as trainer:
        models = trainer.fit(
            [
                FitSpec(id_, Hyperparams(tokens=view))
                for id_ in data.trainable
                for view in views
            ]
        )

    scored = data.corpus.with_views(data.records_of())
    for view in views:
        scorer = Scorer(
            build_model_table(
                data.spark,
                [model for model in models if model.fit.setting.tokens == view],
            )
        )
        scored = (
            scorer.margins(scored, view)
            .withColumn(f"p_{view}", sigmoid("margin"))
            .drop("model_id", "margin")
        )
    probability_cols = [f"p_{view}" for view in views]
    mean_sql = f"({' + '.join(probability_cols)}) / {len(views)}"
    averaged = scored.selectExpr(
        "collection_id",
        "record_id",
        "label",
        *probability_cols,
        f"{mean_sql} AS probability",
    )
    return averaged.withColumn("prediction", prediction("probability"))


def fit_elastic_net_coefficients(
    labelled: DataFrame,
    min_doc_fraction: float = 0.01,
    tolerance: float = 5e-4,
    max_iter: int = 1000,
) -> DataFrame:
    """Fit each collection's elastic net to convergence on all records, with one unscaled TF-IDF feature per word.

    The vocabulary is the words that occur in at least `min_doc_fraction` of the records. Its size is bounded by the
    average record length divided by that fraction, so it stays small regardless of the collection's size.
    The input must be materialized and have a `row_no`. Raises `RuntimeError` if a model does not converge within
    `max_iter` iterations.
    """
    trainable_counts = materialize(class_counts(labelled).filter("trainable"))
    records = filter_by_catalog(labelled, trainable_counts)
    features = materialize(
        inverse_document_frequencies(records)
        .filter(
            col("df") >= MinSupport(min_doc_fraction, floor=1).min_count("n_records")
        )
        .withColumn(
            "bucket",
            expr("row_number() OVER (PARTITION BY collection_id ORDER BY word) - 1"),
        )
    )
    vocab_sizes = dict(collect_small(features.groupBy("collection_id").count()))
    bucket_lookup = pack_dictionaries(
        features.withColumn("feature", xxhash64("word")), ["collection_id"], "bucket"
    )
    bucket_ids_sql = f"array_compact(transform(words, token -> {dictionary_lookup_sql('xxhash64(token)')}))"
    examples = records.join(bucket_lookup, "collection_id", "left").selectExpr(
        "collection_id",
        "row_no AS row_key",
        "label",
        "0 AS fold",
        f"{bucket_ids_sql} AS words",
    )
    specs = [
        FitSpec(
            id_,
            Hyperparams(
                num_features=vocab_sizes.get(id_, 1),
                standardize=False,
                max_iter=max_iter,
                tolerance=tolerance,
            ),
        )
        for id_ in collection_ids(trainable_counts)
    ]
    with Trainer(materialize(examples)) as trainer:
        models = trainer.fit(specs)
    if unconverged_ids := [
        model.fit.collection_id for model in models if not model.converged
    ]:
        raise RuntimeError(
            f"the models of the collections {unconverged_ids} have not converged after {max_iter} passes"
        )

    model_table = build_model_table(labelled.sparkSession, models)
    weights = model_table.selectExpr("collection_id", "inline(weights)").select(
        "collection_id", "bucket", "coefficient"
    )
    coefficients = features.join(
        weights, ["collection_id", "bucket"], "left"
    ).selectExpr(
        "collection_id", "word", "df", "coalesce(coefficient, 0D) AS coefficient"
    )
    intercepts = model_table.join(trainable_counts, "collection_id")
    return coefficients.union(
        intercepts.selectExpr(
            "collection_id", f"'{INTERCEPT}'", "n_records", "intercept"
        )
    )


def score_from_judgments(
    judged_records: DataFrame, params: Hyperparams = JUDGMENT_MODEL_SETTING
) -> DataFrame:
    """Train on each collection's judged records to predict `verdict` from `words`, then score all of its records.

    Unjudged records are scored by a model trained on all judged ones. Judged records get out-of-fold predictions,
    with folds grouped by record id, so their probabilities can be compared with their verdicts without leakage.
    """
    spark = judged_records.sparkSession
    records = with_random_folds(judged_records, key="record_id")
    # Deduplicate so that each verdict counts once, even if its record was delivered more than once.
    examples = records.select("collection_id", "record_id", "verdict", "fold", "words")
    judged = materialize_numbered(examples.filter("verdict IS NOT NULL").distinct())
    ids = collection_ids(
        judged.groupBy("collection_id", "verdict")
        .agg(expr("count(DISTINCT record_id) AS n_ids"))
        .groupBy("collection_id")
        .agg(expr(f"count_if(n_ids >= {MIN_JUDGED_IDS}) AS n_classes"))
        .filter("n_classes = 2")
    )

    specs = [
        spec
        for id_ in ids
        for spec in (
            *(make_holdout_fit(id_, params, fold) for fold in ALL_FOLDS),
            FitSpec(id_, params),
        )
    ]
    with Trainer(
        prepare_hashed_examples(
            judged.withColumnsRenamed({"row_no": "row_key", "verdict": "label"})
        )
    ) as trainer:
        models = trainer.fit(specs)

    # Within a collection, each model is identified by its held-out fold.
    held_out_folds = [
        spec.test_folds[0] if spec.test_folds else N_FOLDS for spec in specs
    ]
    records = records.withColumn(
        "model_id", expr(f"bigint(if(verdict IS NULL, {N_FOLDS}, fold))")
    )
    scored = Scorer(build_model_table(spark, models, ids=held_out_folds)).score(
        records, on=["collection_id", "model_id"]
    )
    return scored.select("collection_id", "record_id", "verdict", "probability")
