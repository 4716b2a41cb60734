"""Test trainer parity with Spark ML, tuning and scoring. Examples are random words from two synthetic topics."""

import random
import re
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IDF
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col, expr, lit

from tests.support import (
    LARGE_DATA_SETTINGS,
    get_executed_plan,
    table,
    collect_sorted_tuples,
)
from topicsieve.functions.hashing import buckets
from topicsieve.learning import tuning
from topicsieve.learning.scoring import (
    Scorer,
    assign_best_collection,
    build_model_table,
)
from topicsieve.learning.settings import (
    CLASSIFIERS,
    NAIVE_BAYES,
    FitSpec,
    Hyperparams,
    make_holdout_fit,
)
from topicsieve.learning.trainer import (
    FAN_IN,
    MAX_WEIGHTS_PER_BATCH,
    Model,
    Trainer,
    prepare_hashed_examples,
)
from topicsieve.plans.classifiers import (
    fit_elastic_net_coefficients,
    score_from_judgments,
)
from topicsieve.runtime.session import overridden
from topicsieve.runtime.sizing import PARTITION_BYTES, estimate_input_bytes

SCHEMA = (
    "collection_id string, row_key bigint, label int, fold int, words array<string>"
)
SMALL_HASH_PARAMS = Hyperparams(num_features=16)


def make_synthetic_examples(collection_id: str, n: int, seed: int) -> list[tuple]:
    rng, examples = random.Random(seed), []
    for i in range(n):
        label = int(rng.random() < 0.4)
        words = [
            f"w{int(rng.gauss(40 + 14 * label, 20))}" for _ in range(rng.randrange(12))
        ]
        examples.append((collection_id, i, label, i % 5, words))
    return examples


def to_dense_weights(model: Model) -> np.ndarray:
    weights = np.zeros(model.fit.setting.num_features)
    weights[model.weights.buckets] = model.weights.values
    return np.append(weights, model.weights.intercept)


def fit(texts, *specs: FitSpec) -> list[Model]:
    with Trainer(prepare_hashed_examples(texts)) as trainer:
        return trainer.fit(specs)


@pytest.fixture(scope="module")
def texts(spark):
    return table(spark, SCHEMA, make_synthetic_examples("a", 600, seed=1))


@pytest.fixture(scope="module")
def count_vectors(texts):
    counts = expr(
        f"transform(sequence(0, {SMALL_HASH_PARAMS.num_features - 1}), b -> size(filter(used, u -> u = b)))"
    )
    return texts.withColumn(
        "used", buckets("words", SMALL_HASH_PARAMS.num_features)
    ).withColumn("counts", array_to_vector(counts))


@pytest.mark.parametrize("standardize", [True, False])
def test_logistic_regression_matches_spark_ml(texts, count_vectors, standardize):
    idf_model = IDF(inputCol="counts", outputCol="features").fit(count_vectors)
    estimator = LogisticRegression(
        regParam=0.02, elasticNetParam=0.8, standardization=standardize, tol=1e-10
    )
    expected = estimator.fit(idf_model.transform(count_vectors).coalesce(1))

    [model] = fit(
        texts,
        FitSpec(
            "a",
            replace(
                SMALL_HASH_PARAMS,
                penalty=0.02,
                standardize=standardize,
                max_iter=100,
                tolerance=1e-8,
            ),
        ),
    )
    expected_weights = expected.coefficients.toArray() * idf_model.idf.toArray()
    assert to_dense_weights(model) == pytest.approx(
        [*expected_weights, expected.intercept], abs=1e-4
    )
    assert model.idf == pytest.approx(idf_model.idf.toArray()[model.weights.buckets])
    assert 0 < len(model.weights.buckets) < SMALL_HASH_PARAMS.num_features


def test_naive_bayes_matches_spark_ml(texts, count_vectors):
    log_likelihoods = (
        NaiveBayes(featuresCol="counts").fit(count_vectors).theta.toArray()
    )
    [model] = fit(
        texts, FitSpec("a", replace(SMALL_HASH_PARAMS, classifier=NAIVE_BAYES))
    )
    assert to_dense_weights(model)[:-1] == pytest.approx(
        log_likelihoods[1] - log_likelihoods[0]
    )


def test_classifiers_generalize_and_scorer_reproduces_holdout_auc(spark, texts):
    with Trainer(prepare_hashed_examples(texts)) as trainer:
        models = trainer.fit(
            [
                make_holdout_fit("a", Hyperparams(classifier=classifier), fold=0)
                for classifier in CLASSIFIERS
            ]
        )
        aucs = trainer.test_auc(models)
    scored_df = Scorer(build_model_table(spark, models)).margins(
        texts.filter("fold = 0")
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="margin", numBins=0)
    assert aucs == pytest.approx(
        [evaluator.evaluate(scored_df.filter(f"model_id = {n}")) for n in range(3)],
        abs=1e-3,
    )
    assert min(aucs) > 0.7


def test_model_is_independent_of_other_collections_holdout_folds_and_partitioning(
    spark, texts
):
    spec = make_holdout_fit("a", Hyperparams(), fold=0)
    [baseline_model] = fit(texts.filter("fold != 0"), spec)
    multi_task_conf = {
        PARTITION_BYTES.setting: 6000,
        FAN_IN.setting: 4,
        MAX_WEIGHTS_PER_BATCH.setting: 20_000,
    }
    with overridden(spark, multi_task_conf):
        _, multi_task_model = fit(
            table(spark, SCHEMA, make_synthetic_examples("b", 200, seed=2)).union(
                texts
            ),
            FitSpec("b"),
            spec,
        )
    assert to_dense_weights(multi_task_model) == pytest.approx(
        to_dense_weights(baseline_model), abs=1e-9
    )


def test_collected_aggregate_size_is_independent_of_partition_count(
    spark, texts, monkeypatch
):
    spec = FitSpec("a", Hyperparams(max_iter=2))
    sizes = []
    original_to_arrow = type(texts).toArrow
    [single_task_model] = fit(texts, spec)

    def to_arrow_spy(df):
        arrow_table = original_to_arrow(df)
        sizes.append(arrow_table.nbytes)
        return arrow_table

    monkeypatch.setattr(type(texts), "toArrow", to_arrow_spy)
    with overridden(
        spark, {PARTITION_BYTES.setting: estimate_input_bytes(texts) // 24}
    ):
        [multi_task_model] = fit(texts, spec)
    # Expect five sums for the moments and one per gradient, each taking 8 bytes per weight.
    assert [round(size / 8 / spec.setting.num_features) for size in sizes] == [5, 1, 1]
    assert to_dense_weights(multi_task_model) == pytest.approx(
        to_dense_weights(single_task_model), abs=1e-9
    )


def test_missing_class_or_empty_text_yields_intercept_only_model(spark):
    rows = [("one class", 1, 1, 0, ["a"]), ("one class", 2, 1, 1, ["b"])]
    rows += [("blank", 1, 1, 0, []), ("blank", 2, 0, 0, [])]
    models = fit(
        table(spark, SCHEMA, rows),
        FitSpec("one class"),
        FitSpec("blank"),
        FitSpec("absent"),
    )
    assert [len(model.weights.buckets) for model in models] == [0, 0, 0]
    assert [model.weights.intercept for model in models] == pytest.approx(
        [np.log(4), 0, 0]
    )


def test_very_long_text_does_not_stall_training(spark):
    examples = [
        (*row[:4], row[4] + ["flood"] * row[2])
        for row in make_synthetic_examples("a", 300, seed=3)
    ]
    examples = table(
        spark,
        SCHEMA,
        [*examples, ("a", -1, 1, 0, ["flood", *(f"rare{n}" for n in range(5000))])],
    )
    scored_df = Scorer(build_model_table(spark, fit(examples, FitSpec("a")))).score(
        examples
    )
    assert scored_df.filter("prediction != label").count() == 0


def test_single_class_folds_yield_chance_level_auc(spark):
    examples_df = table(
        spark, SCHEMA, [("a", n, n % 2, n % 2, ["word"] * (n % 2)) for n in range(10)]
    )
    with Trainer(prepare_hashed_examples(examples_df)) as trainer:
        trials = tuning.grid_search(trainer, ["a"], [SMALL_HASH_PARAMS, Hyperparams()])
    assert [trial.mean_auc for trial in trials] == [0.5, 0.5]
    best_trial = tuning.get_best_trials(trials)["a"]
    assert best_trial.setting == SMALL_HASH_PARAMS and best_trial.model.fit == FitSpec(
        "a", SMALL_HASH_PARAMS
    )


def test_adaptive_search_proposes_params_near_best_trials():
    rng = np.random.default_rng(0)
    history = [
        tuning.Trial("a", Hyperparams(num_features), auc)
        for num_features, auc in ((8192, 0.9), (64, 0.6), (128, 0.65))
    ]
    assert (
        np.median(
            [tuning._propose_params(history, rng).num_features for _ in range(20)]
        )
        > 4000
    )


def test_judged_records_are_scored_without_label_leakage(spark):
    """Each record ID has a unique word, which leaks its verdict to any model trained on that ID."""
    rows = [
        ("a", f"id{n}", n % 2, [f"own{n}"] * 3) for n in range(12) for _ in range(5)
    ]
    judged_df = table(
        spark,
        "collection_id string, record_id string, verdict int, words array<string>",
        rows,
    )
    unjudged_df = judged_df.selectExpr(
        "collection_id", "concat('new', verdict)", "int(NULL)", "words"
    )
    scored_rows = score_from_judgments(judged_df.union(unjudged_df)).collect()
    assert all(
        abs(row.probability - int(row.record_id[-1])) < 0.2
        for row in scored_rows
        if row.verdict is None
    )
    assert all(
        abs(row.probability - row.verdict) > 0.35
        for row in scored_rows
        if row.verdict is not None
    )


def test_assigns_best_collection_across_models_with_different_num_features(
    spark, texts
):
    combined_df = texts.union(
        texts.withColumns({"collection_id": lit("b"), "label": 1 - col("label")})
    )
    models_df = build_model_table(
        spark, fit(combined_df, FitSpec("a"), FitSpec("b", Hyperparams(1000)))
    )
    records_df = texts.selectExpr(
        "collection_id", "string(row_key) AS record_id", "words"
    )
    assigned_df = assign_best_collection(records_df, models_df)
    expected = dict(
        collect_sorted_tuples(
            Scorer(models_df).score(records_df).select("record_id", "probability")
        )
    )
    assert dict(
        collect_sorted_tuples(assigned_df.select("record_id", "own_probability"))
    ) == pytest.approx(expected)
    assert 200 < assigned_df.filter("misfiled").count() < 450


def test_raises_when_model_does_not_converge(texts):
    with pytest.raises(RuntimeError, match="not converged"):
        fit_elastic_net_coefficients(
            texts.withColumnRenamed("row_key", "row_no"), max_iter=1
        )


@pytest.fixture(scope="module")
def wide_models(spark):
    """Build 25 models of 10,000 words each. In model m, word n has weight 1 if n % 25 == m, else -1 / (n + 2)."""
    weight_expr = "if(n % 25 = id, 1, -1 / (n + 2))"
    entry_expr = f"named_struct('word', 'w' || n, 'bucket', int(NULL), 'idf', 1D, 'coefficient', {weight_expr})"
    columns = [
        "id AS model_id",
        "string(id) AS collection_id",
        "0.1D AS intercept",
        "int(NULL) AS num_features",
    ]
    return spark.range(25).selectExpr(
        *columns, f"transform(sequence(0, 9999), n -> {entry_expr}) AS weights"
    )


def test_assigns_best_collection_without_collecting_wide_models(spark, wide_models):
    records_df = spark.sql(
        "SELECT '3' AS collection_id, 'r' AS record_id, array('w9982', 'unknown') AS words"
    )
    best_probability, own_probability = (
        pytest.approx(1 / (1 + np.exp(-0.1 - weight))) for weight in (1, -1 / 9984)
    )
    assert collect_sorted_tuples(assign_best_collection(records_df, wide_models)) == [
        ("3", "r", "7", best_probability, own_probability, True)
    ]


def test_large_model_plan_gives_same_margins_without_shuffling_by_collection(
    spark, wide_models
):
    rows = [
        (str(n % 3), [f"w{n * k % 11_000}" for k in range(n % 9)])
        for n in range(0, 4000, 7)
    ]
    records_df = table(spark, "collection_id string, words array<string>", rows)
    models_df = wide_models.filter("model_id < 2")
    expected = collect_sorted_tuples(Scorer(models_df).margins(records_df))
    with overridden(spark, LARGE_DATA_SETTINGS):
        margins_df = Scorer(models_df).margins(records_df)
        assert not re.search(
            r"hashpartitioning\(collection_id#\d+, \d+\)|slots",
            get_executed_plan(margins_df),
        )
        assert collect_sorted_tuples(margins_df) == expected
