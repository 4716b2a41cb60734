"""Command-line interface. Run `python -m topicsieve --help` for usage."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from topicsieve.learning.settings import DEFAULT_GRID
from topicsieve.operators.mining import MinSupport
from topicsieve.plans import modes, publishing, rescoring
from topicsieve.plans.corpus import Corpus
from topicsieve.queries import all_queries
from topicsieve.queries.archive import OUTPUT_FOLDER_SETTING
from topicsieve.runtime.session import build_session, overridden
from topicsieve.runtime.sizing import create_local_dataframe
from topicsieve.sources.catalog import read_catalog
from topicsieve.sources.models import load_models
from topicsieve.sources.outputs import Run
from topicsieve.sources.score_files import watch_score_files
from topicsieve.sources.stop_words import read_stop_words
from topicsieve.sources.text_folders import watch_text_folders
from topicsieve.sources.versions import write_version
from topicsieve.streaming.folders import ScoreAndUpsert, ScoreLedger
from topicsieve.streaming.job import AVAILABLE_NOW, Trigger

_MAX_DISPLAY_ROWS = 200


def _run_mode(spark: SparkSession, run: Run, options: argparse.Namespace) -> DataFrame:
    stop_words = _stop_words(spark, options)
    mode_kwargs = {}
    if options.command == modes.MINING:
        mode_kwargs = {
            "support": MinSupport(options.min_support, options.min_count),
            "max_size": options.max_size,
        }
    elif options.command == modes.PREDICT:
        mode_kwargs = {
            "grid": [
                replace(params, tokens=options.learn_from) for params in DEFAULT_GRID
            ]
        }
    return modes.run_mode(
        spark,
        options.command,
        options.catalog,
        options.data,
        run,
        stop_words,
        **mode_kwargs,
    )


def _score(spark: SparkSession, run: Run, options: argparse.Namespace) -> DataFrame:
    corpus = Corpus.from_files(
        spark, options.catalog, options.data, _stop_words(spark, options)
    )
    report = rescoring.rescore(corpus, options.models or options.output, run).report
    return create_local_dataframe(
        spark, report, "collection_id string, status string, output_name string"
    )


def _watch_texts(
    spark: SparkSession, run: Run, options: argparse.Namespace
) -> DataFrame:
    catalog_df = read_catalog(spark, options.catalog)
    models_df = load_models(spark, options.models or options.output)
    job = ScoreAndUpsert(
        catalog_df,
        models_df,
        spark.read.parquet(options.documents),
        run.folder,
        _trigger(options),
    )
    job.catch_up(watch_text_folders(spark, options.data))
    return job.result().selectExpr(
        "count(*) AS n_documents", "count_if(n_scores > 0) AS n_scored"
    )


def _watch_scores(
    spark: SparkSession, run: Run, options: argparse.Namespace
) -> DataFrame:
    job = ScoreLedger(spark, run.folder, _trigger(options))
    job.catch_up(watch_score_files(spark, options.scores))
    return job.result().orderBy("collection_id", "run")


def _write_histograms(
    spark: SparkSession, run: Run, options: argparse.Namespace
) -> DataFrame:
    return publishing.write_histograms(spark, options.scores, run).orderBy(
        "collection_id", "run", "bin_no"
    )


def _import_scores(
    spark: SparkSession, run: Run, options: argparse.Namespace
) -> DataFrame:
    store = publishing.open_store(run, spark.read.parquet(options.documents))
    scores_df = publishing.load_scores(spark, options.scores, run)
    return publishing.import_scores(store, scores_df).groupBy("outcome").count()


def _run_query(spark: SparkSession, run: Run, options: argparse.Namespace) -> DataFrame:
    with overridden(spark, {OUTPUT_FOLDER_SETTING: run.folder}):
        return write_version(
            all_queries()[options.name](spark, options.tables),
            f"{run.folder}/{options.name}",
        )


def _stop_words(
    spark: SparkSession, options: argparse.Namespace
) -> frozenset[str] | None:
    return read_stop_words(spark, options.stop_words) if options.stop_words else None


def _trigger(options: argparse.Namespace) -> Trigger:
    return {"processingTime": options.every} if options.every else AVAILABLE_NOW


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="topicsieve",
        description="Score how relevant texts are to their collection.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: object, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=handler)
        subparser.add_argument(
            "--output",
            required=True,
            help="folder for the outputs; earlier ones are left alone",
        )
        subparser.add_argument(
            "--run-time",
            type=_parse_utc_time,
            help="ISO time that names the outputs; repeat it to resume",
        )
        return subparser

    def add_corpus_arguments(subparser: argparse.ArgumentParser) -> None:
        subparser.add_argument("--catalog", required=True, help="the JSON catalog")
        subparser.add_argument(
            "--data", required=True, help="folder that holds the text folders z_<id>"
        )
        subparser.add_argument(
            "--stop-words",
            help="file with one stop word per line (default: Spark's English list)",
        )

    for mode, summary in (
        (modes.MINING, "write each collection's frequent word sets, ranked"),
        (modes.TRAINING, "export each collection's training set"),
        (
            modes.PREDICT,
            "tune a classifier per collection and write every record's probability of relevance",
        ),
    ):
        subparser = add_command(mode, _run_mode, summary)
        add_corpus_arguments(subparser)
        if mode == modes.MINING:
            subparser.add_argument(
                "--min-support",
                type=float,
                default=MinSupport.share,
                help="least share of the records",
            )
            subparser.add_argument(
                "--min-count",
                type=int,
                default=MinSupport.floor,
                help="least number of records",
            )
            subparser.add_argument(
                "--max-size", type=int, help="most words in a set (default: no limit)"
            )
        if mode == modes.PREDICT:
            help_text = "all words, the words without stop words, or those without the pattern's own words as well"
            subparser.add_argument(
                "--learn-from",
                choices=("words", "terms", "context"),
                default="words",
                help=help_text,
            )

    score_parser = add_command(
        "score",
        _score,
        "write every record's probability under the saved models, without training",
    )
    watch_parser = add_command(
        "watch",
        _watch_texts,
        "score each new text file once, into a copy of the document table",
    )
    for subparser in (score_parser, watch_parser):
        add_corpus_arguments(subparser)
        subparser.add_argument(
            "--models", help="the --output of the predict runs, if it is another folder"
        )
    watch_parser.add_argument(
        "--documents",
        required=True,
        help="Parquet table to start from, unless a copy exists already",
    )

    watch_scores_parser = add_command(
        "watch-scores",
        _watch_scores,
        "keep current scores and an account of each run's score files",
    )
    watch_scores_parser.add_argument(
        "--scores", required=True, help="folder of score files"
    )
    for subparser in (watch_parser, watch_scores_parser):
        subparser.add_argument(
            "--every",
            help="keep looking at this interval, like '1 minute' (default: stop when done)",
        )

    subparser = add_command(
        "histogram", _write_histograms, "write a ten-bin histogram of each score file"
    )
    subparser.add_argument("--scores", required=True, help="folder of score files")

    subparser = add_command(
        "import", _import_scores, "load score files into a copy of the document table"
    )
    subparser.add_argument("--scores", required=True, help="folder of score files")
    subparser.add_argument(
        "--documents",
        required=True,
        help="Parquet table to start from, unless a copy exists already",
    )

    subparser = add_command(
        "query", _run_query, "run a ready-made query over the archive's tables"
    )
    subparser.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    subparser.add_argument(
        "--tables", required=True, help="folder that holds the tables as <name>.parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("topicsieve").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"topicsieve {options.command}"
    )
    run = (
        Run(options.output, options.run_time)
        if options.run_time
        else Run(options.output)
    )
    options.action(spark, run, options).show(_MAX_DISPLAY_ROWS, truncate=80)
