"""Experiments that compare hyperparameters, classifiers, features and training sets on held-out records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, size

from topicsieve.functions.hashing import uniform
from topicsieve.learning import tuning
from topicsieve.learning.centroids import SIMILARITY_DECIMALS, own_class_similarity
from topicsieve.learning.scoring import build_model_table
from topicsieve.learning.settings import CLASSIFIERS, FitSpec, Hyperparams
from topicsieve.learning.trainer import Trainer, prepare_hashed_examples
from topicsieve.learning.tuning import Trial
from topicsieve.operators import labeling
from topicsieve.operators.evaluation import with_verdicts
from topicsieve.operators.joins import join_by_key
from topicsieve.operators.ordering import with_row_number
from topicsieve.operators.sampling import flag_exact_sample
from topicsieve.plans.corpus import TrainingData
from topicsieve.plans.prediction import classify
from topicsieve.runtime.scratch import materialize, materialize_numbered
from topicsieve.runtime.sizing import (
    broadcast_if_small,
    collect_small,
    create_local_dataframe,
)
from topicsieve.sources.models import save_models
from topicsieve.sources.outputs import Run

CLASSIFIER_GRID = tuple(
    Hyperparams(classifier=classifier) for classifier in sorted(CLASSIFIERS)
)
FEATURE_SETS = ("words", "terms", "context")
TRAIN_PERCENTS = (10, 25, 50, 100)
HOLDOUT_DIVISOR = 5

_TRIALS_SCHEMA = (
    "collection_id string, step_no int, classifier string, tokens string, num_features int, penalty double, "
    "l1_ratio double, n_positives bigint, mean_auc double, mean_log_loss double, is_best boolean"
)
_BEST_MODELS_SCHEMA = (
    "collection_id string, num_features int, penalty double, mean_auc double, n_weights int, n_training bigint, "
    "error_rate double"
)


def _build_trials_df(
    data: TrainingData, trials_by_step: Sequence[Sequence[Trial]]
) -> DataFrame:
    best_trials = tuning.get_best_trials(
        trial for trials in trials_by_step for trial in trials
    )
    rows = (
        {
            **vars(trial),
            **vars(trial.setting),
            "step_no": step_no,
            "n_positives": data.sizes[trial.collection_id].n_positives,
            "is_best": trial is best_trials[trial.collection_id],
        }
        for step_no, trials in enumerate(trials_by_step, start=1)
        for trial in trials
    )
    return create_local_dataframe(data.spark, rows, _TRIALS_SCHEMA)


def run_grid_search(
    data: TrainingData, grid: Sequence[Hyperparams], run: Run
) -> DataFrame:
    """Cross-validate the grid, save each collection's best model refitted on all folds, and return the trials."""
    with data.trainer() as trainer:
        trials = tuning.grid_search(trainer, data.trainable, grid)
    best_models = [trial.model for trial in tuning.get_best_trials(trials).values()]
    save_models(
        build_model_table(data.spark, best_models, run.time), data.corpus.catalog, run
    )
    return _build_trials_df(data, [trials])


def describe_best_models(data: TrainingData, grid: Sequence[Hyperparams]) -> DataFrame:
    """Summarize the model the predict job would select for each collection. `n_weights` counts its non-zero weights."""
    _, metrics = classify(data, data.trainable, grid)
    return create_local_dataframe(data.spark, metrics.values(), _BEST_MODELS_SCHEMA)


def run_adaptive_search(
    data: TrainingData, n_steps: int = 3, trials_per_step: int = 3
) -> DataFrame:
    """Run `tuning.adaptive_search` and return its trials."""
    with data.trainer() as trainer:
        return _build_trials_df(
            data,
            tuning.adaptive_search(trainer, data.trainable, n_steps, trials_per_step),
        )


def compare_feature_sets(
    data: TrainingData, views: Sequence[str] = FEATURE_SETS
) -> DataFrame:
    """Cross-validate the default model on each feature view using the same folds, and report vocabulary sizes."""
    candidates = [
        (collection_id, Hyperparams(tokens=view))
        for collection_id in data.trainable
        for view in views
    ]
    with data.trainer(views=views) as trainer:
        trials = tuning.cross_validate(trainer, candidates)

    # These views filter each word independently of its neighbours, so they can be applied directly to the vocabulary.
    vocabulary = (
        data.records_of()
        .selectExpr("collection_id", "explode(words) AS word")
        .distinct()
    )
    vocab_sizes = (
        data.corpus.with_views(
            vocabulary.selectExpr("collection_id", "array(word) AS words")
        )
        .groupBy("collection_id")
        .agg(*(F.sum(size(view)).alias(view) for view in views))
        .unpivot("collection_id", list(views), "tokens", "n_vocabulary")
    )
    return (
        _build_trials_df(data, [trials])
        .join(vocab_sizes, ["collection_id", "tokens"])
        .selectExpr(
            "collection_id", "tokens AS feature_set", "n_vocabulary", "mean_auc"
        )
    )


def learning_curve(
    data: TrainingData, percents: Sequence[int] = TRAIN_PERCENTS
) -> DataFrame:
    """Compute ROC AUC on a stratified 20% holdout for balanced training sets of increasing `percents` of the rest.

    The records of each class are ordered randomly. The first 20% are held out, and each training set is a prefix of
    the remainder, so smaller training sets are subsets of larger ones.
    """
    class_keys = ["collection_id", "label"]
    held_out_fold = len(percents)
    random_order = [uniform("row_key", "learning curve"), "row_key"]
    train_rank_sql = f"place - group_size DIV {HOLDOUT_DIVISOR}"
    max_per_class_sql = f"(smaller_class - smaller_class DIV {HOLDOUT_DIVISOR})"
    when_clauses = " ".join(
        f"WHEN {train_rank_sql} <= ({max_per_class_sql} * {percent} + 99) DIV 100 THEN {fold}"
        for fold, percent in enumerate(percents)
    )
    examples = (
        with_row_number(
            prepare_hashed_examples(data.records_of().withColumn("fold", lit(0))),
            class_keys,
            random_order,
            "place",
        )
        .join(broadcast_if_small(labeling.class_sizes(data.counts)), class_keys)
        .withColumn(
            "fold",
            expr(
                f"CASE WHEN {train_rank_sql} <= 0 THEN {held_out_fold} {when_clauses} END"
            ),
        )
        .filter("fold IS NOT NULL")
    )
    curve_points = [
        (id_, fold) for id_ in data.trainable for fold in range(len(percents))
    ]
    specs = [
        FitSpec(id_, Hyperparams(), tuple(range(fold + 1)), (held_out_fold,))
        for id_, fold in curve_points
    ]
    results = _fit_and_evaluate(examples, specs)
    rows = (
        {**result, "train_percent": percents[fold]}
        for (_, fold), result in zip(curve_points, results)
    )
    schema = "collection_id string, train_percent int, n_training bigint, n_held_out bigint, auc double"
    return create_local_dataframe(data.spark, rows, schema)


def compare_centroid_and_random_sampling(
    data: TrainingData, verdicts: DataFrame
) -> DataFrame:
    """Train on the records nearest their class centroid and on a random sample, and evaluate both against verdicts.

    Both samples take half the minority class size from each class. Judged records are excluded from the samples and
    the centroids. `gain` is the ROC AUC of the centroid sample minus that of the random sample.
    """
    class_keys = ["collection_id", "label"]
    columns = [*class_keys, "row_key", "words", "verdict"]
    records = materialize_numbered(
        with_verdicts(data.records_of(), verdicts).select(columns)
    )
    unjudged = records.filter("verdict IS NULL").drop("verdict")
    quotas = materialize(
        labeling.class_sizes(labeling.class_counts(unjudged)).withColumn(
            "quota", expr("(smaller_class + 1) DIV 2")
        )
    )
    similarity_order = [F.round("similarity", SIMILARITY_DECIMALS).desc(), "row_key"]
    nearest = (
        with_row_number(
            own_class_similarity(unjudged), class_keys, similarity_order, "place"
        )
        .join(broadcast_if_small(quotas), class_keys)
        .filter("place <= quota")
    )
    centroid_sample = join_by_key(
        unjudged, nearest.select("row_no"), ["row_no"], "left_semi", sparse=True
    )
    random_sample = flag_exact_sample(
        unjudged, quotas, class_keys, "random training set", "drawn"
    ).filter("drawn")
    judged = records.filter("verdict IS NOT NULL").withColumn("label", col("verdict"))

    def prepare_fold(df: DataFrame, fold: int) -> DataFrame:
        return prepare_hashed_examples(df.withColumn("fold", lit(fold)))

    examples = (
        prepare_fold(centroid_sample, 0)
        .union(prepare_fold(random_sample, 1))
        .union(prepare_fold(judged, 2))
    )
    specs = [
        FitSpec(id_, train_folds=(fold,), test_folds=(2,))
        for id_ in data.trainable
        for fold in (0, 1)
    ]
    results = _fit_and_evaluate(examples, specs)
    rows = (
        {
            **centroid,
            "n_judged": centroid["n_held_out"],
            "representative_auc": centroid["auc"],
            "random_auc": baseline["auc"],
        }
        for centroid, baseline in zip(results[::2], results[1::2])
    )
    schema = "collection_id string, n_training bigint, n_judged bigint, representative_auc double, random_auc double"
    return create_local_dataframe(data.spark, rows, schema).withColumn(
        "gain", expr("representative_auc - random_auc")
    )


def _fit_and_evaluate(
    examples: DataFrame, specs: Sequence[FitSpec]
) -> list[dict[str, object]]:
    """Fit each spec and return its collection id, training and test set sizes, and ROC AUC."""
    examples = materialize(
        examples.select("collection_id", "row_key", "label", "fold", "words")
    )
    fold_sizes = {
        (id_, fold): n
        for id_, fold, n in collect_small(
            examples.groupBy("collection_id", "fold").count()
        )
    }
    with Trainer(examples) as trainer:
        aucs = trainer.test_auc(trainer.fit(specs))
    return [
        {
            "collection_id": spec.collection_id,
            "n_training": sum(
                fold_sizes.get((spec.collection_id, fold), 0)
                for fold in spec.train_folds
            ),
            "n_held_out": sum(
                fold_sizes.get((spec.collection_id, fold), 0)
                for fold in spec.test_folds
            ),
            "auc": auc,
        }
        for spec, auc in zip(specs, aucs)
    ]
