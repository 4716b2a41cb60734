"""Entry points for the three run modes, and for chaining mining and prediction without manual pattern selection."""

from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from topicsieve.functions import text
from topicsieve.learning.settings import DEFAULT_GRID, Hyperparams
from topicsieve.operators.mining import MinSupport
from topicsieve.operators.pattern_quality import with_patterns
from topicsieve.operators.patterns import shortlist_patterns
from topicsieve.operators.records import join_catalog
from topicsieve.plans.corpus import Corpus
from topicsieve.plans.mining import run_mining
from topicsieve.plans.prediction import run_prediction
from topicsieve.plans.reports import JobResult
from topicsieve.plans.training_sets import export_training_sets, training_set_reader
from topicsieve.runtime.files import HadoopFileSystem
from topicsieve.runtime.sizing import collect_small, create_local_dataframe
from topicsieve.sources.catalog import read_catalog, write_catalog
from topicsieve.sources.outputs import Run

MINING, TRAINING, PREDICT = MODES = ("FPM", "training", "predict")

_SUMMARY_SCHEMA = "run_mode string, collection_id string, n_records bigint, status string, output_name string, n_written bigint"


def run_mode(
    spark: SparkSession,
    mode: str,
    catalog_path: str,
    data_dir: str,
    run: Run,
    stop_words: Collection[str] | None = None,
    support: MinSupport = MinSupport(),
    max_size: int | None = None,
    grid: Sequence[Hyperparams] = DEFAULT_GRID,
) -> DataFrame:
    """Run one mode over a JSON catalog and its text folders.

    Returns one row per catalog entry with its status, output name, and the row count read back from that output.
    """
    if mode not in MODES:
        raise ValueError(f"the mode must be one of {', '.join(MODES)}, not {mode!r}")

    corpus = Corpus.from_files(spark, catalog_path, data_dir, stop_words)
    if mode == MINING:
        result = run_mining(corpus, run, support, max_size)
    elif mode == TRAINING:
        result = export_training_sets(corpus, run)
    else:
        result = run_prediction(corpus, run, grid)

    output_df = result.outputs.read(
        training_set_reader(spark) if mode == TRAINING else None
    )
    output_counts = dict(collect_small(output_df.groupBy("collection_id").count()))
    summary = []
    for entry in result.report:
        n_written = output_counts.get(entry["collection_id"], 0)
        # A resumed collection's input is not re-read, so use its output count: score files have one line per record.
        summary.append(
            {"run_mode": mode, "n_records": n_written, **entry, "n_written": n_written}
        )
    return create_local_dataframe(spark, summary, _SUMMARY_SCHEMA)


def get_catalog_path(run: Run) -> str:
    """Return the path of the catalog written by a run that selects patterns."""
    return f"{run.folder}/catalogs/{run.stamp}.json"


def mine_then_classify(
    corpus: Corpus,
    run: Run,
    support: MinSupport = MinSupport(),
    grid: Sequence[Hyperparams] = DEFAULT_GRID,
) -> JobResult:
    """Mine patterns, write a catalog that selects each collection's top pattern, then reload it and classify."""
    spark = corpus.catalog.sparkSession
    catalog_path = get_catalog_path(run)
    if not HadoopFileSystem(spark).exists(catalog_path):
        top_patterns = shortlist_patterns(
            run_mining(corpus, run, support).rows, length=1
        )
        write_catalog(
            with_patterns(corpus.catalog, top_patterns, keep_others=False), catalog_path
        )

    catalog = read_catalog(spark, catalog_path)
    result = run_prediction(replace(corpus, catalog=catalog), run, grid)
    selected_patterns = catalog.select(
        "collection_id", text.join_tokens("pattern_words").alias("pattern")
    )
    return replace(result, rows=join_catalog(result.rows, selected_patterns))
