"""End-to-end pipelines that read raw text and patterns, tune a classifier per collection and write score files."""

from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from topicsieve.learning.settings import PENALTY_GRID
from topicsieve.operators import evaluation
from topicsieve.plans import modes
from topicsieve.plans.corpus import Corpus
from topicsieve.plans.prediction import PredictionJob, run_prediction
from topicsieve.plans.rescoring import rescore
from topicsieve.queries.archive import Archive, new_run
from topicsieve.runtime.scratch import create_scratch_folder
from topicsieve.sources.outputs import Run
from topicsieve.sources.text_folders import write_text_folders

# A fixed run time keeps the output names of `run_modes` deterministic.
_RUN_TIME = datetime(2024, 5, 1, 12, tzinfo=UTC)


def classify_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run predict mode: label, tune, refit and write each record's relevance probability."""
    result = run_prediction(
        Archive(spark, data_dir).tweets_from_files(), new_run(spark)
    )
    return result.rows.drop("n_words")


def classify_then_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run predict mode on a week-old snapshot, then append the newer lines and rescore with the saved models."""
    archive = Archive(spark, data_dir)
    run = new_run(spark)
    text_root = create_scratch_folder(spark)
    lines = archive.table("tweet_lines")
    is_old = archive.is_old()
    catalog_path = archive.catalog_file()

    def append_and_load_corpus(batch: DataFrame) -> Corpus:
        write_text_folders(batch, text_root)
        return Corpus.from_files(spark, catalog_path, text_root, archive.stop_words)

    predicted = run_prediction(
        append_and_load_corpus(lines.filter(is_old)), run
    ).rows.drop("n_words")
    rescore_run = Run(
        run.folder, max(datetime.now(UTC), run.time + timedelta(seconds=1))
    )
    scored = rescore(
        append_and_load_corpus(lines.filter(~is_old)), run.folder, rescore_run
    ).rows
    return predicted.selectExpr("'predict' AS run_mode", "*").union(
        scored.selectExpr("'score'", "*")
    )


def evaluate_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pattern with the classifier trained on its labels, using human verdicts as ground truth."""
    archive = Archive(spark, data_dir)
    scored = run_prediction(archive.tweets(), new_run(spark)).rows
    return evaluation.compare_pattern_to_model(scored, archive.verdicts())


def classify_webpages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run predict mode on the full text of each collection's web pages, training the models on pages only."""
    return run_prediction(Archive(spark, data_dir).webpages(), new_run(spark)).rows


def mine_then_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine patterns, then classify using each collection's most frequent pattern instead of a manually chosen one."""
    result = modes.mine_then_classify(Archive(spark, data_dir).tweets(), new_run(spark))
    return result.rows.select(
        "collection_id", "record_id", "pattern", "label", "probability", "prediction"
    )


def run_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the mining, training and predict modes, and report on every collection and output.

    Predict mode tunes only the regularization penalty here.
    """
    archive = Archive(spark, data_dir)
    run = new_run(spark, _RUN_TIME)
    inputs = (archive.catalog_file(), archive.text_folders(), run, archive.stop_words)
    return reduce(
        DataFrame.union,
        [
            modes.run_mode(spark, mode, *inputs, grid=PENALTY_GRID)
            for mode in modes.MODES
        ],
    )


def resume_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a predict run after half of its collections, resume it and summarize the resulting score files.

    Only the regularization penalty is tuned here.
    """
    corpus = Archive(spark, data_dir).tweets_from_files()
    run = new_run(spark)
    first_attempt = PredictionJob(corpus, run, PENALTY_GRID)
    first_attempt.complete(first_attempt.pending[: len(first_attempt.pending) // 2])
    first_attempt_ids = first_attempt.outputs.finished()

    probability = r"try_cast(split_part(raw_line, '\t', 2) AS DOUBLE)"
    return (
        run_prediction(corpus, run, PENALTY_GRID)
        .outputs.read()
        .groupBy("collection_id")
        .agg(
            expr("count(*) AS n_lines"),
            expr(r"count(DISTINCT split_part(raw_line, '\t', 1)) AS n_ids"),
            expr(f"count(*) - count_if({probability} BETWEEN 0 AND 1) AS n_invalid"),
        )
        .withColumn(
            "attempt",
            when(col("collection_id").isin(first_attempt_ids), 1).otherwise(2),
        )
    )
