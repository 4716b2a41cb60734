"""Score records with existing models, and retrain only the collections whose model is missing or stale."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from topicsieve.learning.scoring import Scorer, build_model_table, newest_models
from topicsieve.operators.records import filter_by_catalog, with_words
from topicsieve.operators.sampling import sample_per_group
from topicsieve.plans.classifiers import fit_models
from topicsieve.plans.corpus import Corpus, TrainingData
from topicsieve.plans.prediction import SCORES_FOLDER, write_scores
from topicsieve.plans.reports import DONE, NO_MODEL, JobResult, file_report
from topicsieve.runtime.scratch import materialize
from topicsieve.runtime.sizing import collect_small, prepare_lookup_table
from topicsieve.sources.catalog import collection_ids
from topicsieve.sources.models import load_models, save_models
from topicsieve.sources.outputs import RunOutputs, Run

ESTIMATE_SAMPLE_SIZE = 2000


def score_texts(records: DataFrame, scorer: Scorer) -> DataFrame:
    """Tokenize and score the records of collections that have a model. Supports streaming DataFrames."""
    return scorer.score(with_words(filter_by_catalog(records, scorer.collections())))


def run_scoring(
    records: DataFrame, catalog: DataFrame, models: DataFrame, run: Run
) -> JobResult:
    """Score records with their collection's latest model, and write a score file for each collection with a model."""
    scorer = Scorer(newest_models(models))
    scored = score_texts(records, scorer).select(
        "collection_id", "record_id", "model_id", "probability", "prediction"
    )
    return _write_run_outputs(scored, scorer, RunOutputs(run, SCORES_FOLDER, catalog))


def rescore(corpus: Corpus, models_folder: str, run: Run) -> JobResult:
    """Score a corpus with the latest models saved under `models_folder` and write score files, without retraining.

    Each model is applied to the token view it was trained on. The result includes the `label` from the current pattern.
    """
    models = materialize(
        newest_models(load_models(corpus.catalog.sparkSession, models_folder))
    )
    views_by_id = dict(
        collect_small(models.selectExpr("collection_id", "coalesce(tokens, 'words')"))
    )
    records = corpus.labelled(keep_unlabelled=True).drop("pattern")
    tokens_col = col("words")
    for view in set(views_by_id.values()) - {"words"}:
        matching_ids = [
            collection_id
            for collection_id in views_by_id
            if views_by_id[collection_id] == view
        ]
        tokens_col = when(col("collection_id").isin(matching_ids), col(view)).otherwise(
            tokens_col
        )

    scorer = Scorer(models)
    scored = scorer.score(
        corpus.with_views(records).withColumn("seen", tokens_col), "seen"
    )
    scored = scored.select(
        "collection_id", "record_id", "label", "probability", "prediction"
    )
    return _write_run_outputs(
        scored, scorer, RunOutputs(run, SCORES_FOLDER, corpus.catalog)
    )


def _write_run_outputs(
    scored: DataFrame, scorer: Scorer, outputs: RunOutputs
) -> JobResult:
    scored = materialize(scored)
    ids_with_model = outputs.names.keys() & collection_ids(scorer.collections())
    write_scores(outputs, scored, ids_with_model)
    report_entries = {
        id_: {"status": DONE if id_ in ids_with_model else NO_MODEL}
        for id_ in outputs.names
    }
    return JobResult(scored, outputs, file_report(outputs, report_entries))


def find_collections_to_retrain(records: DataFrame, models: DataFrame) -> list[str]:
    """Return IDs of collections with no model, or with over a third of their records delivered since last training."""
    last_trained = prepare_lookup_table(
        models.groupBy("collection_id").agg(expr("max(trained_at) AS trained_at"))
    )
    return collection_ids(
        records.join(last_trained, "collection_id", "left")
        .groupBy("collection_id")
        .agg(
            expr(
                "3 * count_if(trained_at IS NULL OR delivered_at > trained_at) > count(*) AS outgrown"
            )
        )
        .filter("outgrown")
    )


def retrain_and_score(corpus: Corpus, models: DataFrame, run: Run) -> DataFrame:
    """Retrain trainable collections with a missing or stale model, then score all records and add a `retrained` flag.

    New models are saved in the run's folder, from which later runs load them in addition to the given `models`.
    """
    spark = models.sparkSession
    existing = models.unionByName(load_models(spark, run.folder))
    data = TrainingData(
        corpus.only(find_collections_to_retrain(corpus.records, existing))
    )
    new_models = build_model_table(spark, fit_models(data), run.time)
    save_models(new_models, corpus.catalog, run)

    is_retrained = col("collection_id").isin(data.trainable)
    scored = run_scoring(
        corpus.records,
        corpus.catalog,
        existing.filter(~is_retrained).unionByName(new_models),
        run,
    ).rows
    return scored.withColumn("retrained", is_retrained)


def estimate_relevance(
    keyed_records: DataFrame, models: DataFrame, n: int = ESTIMATE_SAMPLE_SIZE
) -> DataFrame:
    """Estimate each collection's fraction of relevant records by scoring `n` random ones. Requires a `row_key`."""
    scorer = Scorer(newest_models(models))
    records = filter_by_catalog(keyed_records, scorer.collections())
    group_sizes = records.groupBy("collection_id").agg(expr("count(*) AS group_size"))
    return (
        score_texts(
            sample_per_group(records, group_sizes, ["collection_id"], n, "estimate"),
            scorer,
        )
        .groupBy("collection_id")
        .agg(
            expr("max(group_size) AS n_records"),
            expr("count(*) AS n_sampled"),
            expr("avg(prediction) AS est_share"),
        )
        .withColumn(
            "std_error",
            expr(
                "sqrt(est_share * (1 - est_share) / n_sampled * (1 - n_sampled / n_records))"
            ),
        )
    )
