"""Export training sets, and export samples for manual review."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import expr, xxhash64

from topicsieve.functions import text
from topicsieve.operators import labeling
from topicsieve.operators.sampling import sample_per_group
from topicsieve.plans.corpus import Corpus, TrainingData
from topicsieve.plans.reports import DONE, JobResult, file_report, labelling_status
from topicsieve.runtime.scratch import materialize
from topicsieve.runtime.sizing import prepare_lookup_table
from topicsieve.sources.catalog import collection_ids
from topicsieve.sources.outputs import RunOutputs, Run

TRAINING_FOLDER = "training"
SAMPLE_SIZE = 20

_REVIEW_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def training_set_reader(spark: SparkSession) -> DataFrameReader:
    """Return a Parquet reader with the schema of exported training sets."""
    return spark.read.format("parquet").schema(
        "record_id string, clean_text string, words array<string>, label int"
    )


def export_training_sets(
    corpus: Corpus, run: Run, equal_classes: bool = False
) -> JobResult:
    """Write each collection's training set as Parquet. Return all labelled records with an `in_training` flag."""
    outputs = RunOutputs(run, TRAINING_FOLDER, corpus.catalog)
    data = TrainingData(corpus, keep_text=True)
    flag_training_rows = (
        labeling.mark_equal_classes if equal_classes else labeling.mark_training_set
    )
    flagged = flag_training_rows(data.records, data.counts)

    report_entries = {
        collection_id: {
            "status": labelling_status(size, needs_model=False),
            "n_records": size.n_records,
        }
        for collection_id, size in data.sizes.items()
    }
    export_ids = [
        collection_id
        for collection_id, entry in report_entries.items()
        if entry["status"] == DONE
    ]
    training_set = flagged.filter("in_training").withColumn(
        "clean_text", text.cleaned("raw_text")
    )
    outputs.write(
        training_set,
        export_ids,
        "parquet",
        ["record_id", "clean_text", "words", "label"],
    )
    return JobResult(flagged, outputs, file_report(outputs, report_entries))


def export_training_review_sample(
    corpus: Corpus, run: Run, n: int = SAMPLE_SIZE
) -> DataFrame:
    """Sample `n` positives and `n` negatives from each collection, and write one review CSV per collection."""
    data = TrainingData(corpus, keep_text=True)
    sample = sample_per_group(
        data.records,
        labeling.class_sizes(data.counts),
        ["collection_id", "label"],
        n,
        "labels",
    )
    columns = ["label", "sample_no", "record_id", "raw_text"]
    return _write_review_csvs(
        sample, RunOutputs(run, "label_sheets", corpus.catalog), columns
    )


def export_prediction_review_sample(
    records: DataFrame,
    scores: DataFrame,
    catalog: DataFrame,
    run: Run,
    n: int = SAMPLE_SIZE,
) -> DataFrame:
    """Sample `n` scored records per collection and predicted class, and write one review CSV per collection.

    Sampling runs on record IDs; the text is joined in afterwards, for the sampled rows only.
    """
    join_keys = ["collection_id", "record_id"]
    group_keys = ["collection_id", "prediction"]
    eligible = materialize(
        scores.join(records.select(*join_keys).distinct(), join_keys).withColumn(
            "row_key", xxhash64(*join_keys)
        )
    )
    group_sizes = eligible.groupBy(*group_keys).agg(expr("count(*) AS group_size"))
    sampled_scores = prepare_lookup_table(
        sample_per_group(eligible, group_sizes, group_keys, n, "predictions")
    )
    sample = (
        records.join(sampled_scores, join_keys)
        .groupBy(*sampled_scores.columns)
        .agg(expr("min(raw_text) AS raw_text"))
    )
    columns = ["prediction", "sample_no", "record_id", "probability", "raw_text"]
    return _write_review_csvs(
        sample, RunOutputs(run, "prediction_sheets", catalog), columns
    )


def _write_review_csvs(
    sample: DataFrame, outputs: RunOutputs, columns: Sequence[str]
) -> DataFrame:
    """Write CSV files sorted by the first two columns, with an empty `relevant` column for reviewers to fill in."""
    sample = materialize(
        sample.selectExpr("collection_id", *columns, "group_size AS n_in_class")
    )
    export_ids = collection_ids(sample.select("collection_id").distinct())
    output_columns = [*columns, "CAST(NULL AS INT) AS relevant"]
    outputs.write(
        sample,
        export_ids,
        "csv",
        output_columns,
        order=columns[:2],
        **_REVIEW_CSV_OPTIONS
    )
    return sample
