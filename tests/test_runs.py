"""End-to-end tests of file-based runs, as launched from the CLI. The tweets are synthetic."""

import json
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    get_file_mtimes,
    read_output_lines,
    table,
    collect_sorted_tuples,
)
from topicsieve import cli
from topicsieve.learning.settings import Hyperparams
from topicsieve.operators.scores import parse_scores, unscored_records
from topicsieve.plans import prediction, rescoring, training_sets
from topicsieve.plans.corpus import Corpus
from topicsieve.runtime.files import HadoopFileSystem
from topicsieve.sources import schemas
from topicsieve.sources.models import load_models
from topicsieve.sources.outputs import Run
from topicsieve.sources.score_files import read_score_files

NOON = datetime(2024, 5, 1, 12, tzinfo=UTC)
UNTUNED_GRID = [Hyperparams(max_iter=3)]

TWEETS = [
    "River flood closes the bridge",
    "#Flood warning: river rising, river rising http://t.example/a1",
    '@mayor the flood reached the "bridge", again',
    "Cheap flights and hotels",
    "River cruise, cheap tickets",
    "RT @bob: ok",
]


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inputs")
    entries = [
        {"Id": "1", "name": "river flood ", "type": "binary", "FP": ["river", "flood"]},
        {"Id": "2", "name": "absent", "type": "binary", "FP": ["storm"]},
        {"Id": "3", "name": "offers", "type": "binary", "FP": ["cheap"]},
    ]
    (input_dir / "catalog.json").write_text(json.dumps({"collections": entries}))
    for collection_id in "13":
        (input_dir / f"z_{collection_id}").mkdir()
        lines = [f"{collection_id}-{i}\t{text}\n" for i, text in enumerate(TWEETS * 10)]
        (input_dir / f"z_{collection_id}" / "part-0").write_text(
            "".join(lines) + "malformed\n"
        )
    return input_dir


@pytest.fixture(scope="module")
def corpus(spark, inputs):
    return Corpus.from_files(spark, str(inputs / "catalog.json"), str(inputs))


def start(command, inputs, output_dir, *extra_args):
    path_args = [
        "--catalog",
        inputs / "catalog.json",
        "--data",
        inputs,
        "--output",
        output_dir,
    ]
    cli.main(
        [command, *map(str, path_args), "--run-time", "2024-05-01T12:00", *extra_args]
    )


def read_report(output_dir, attempt=1):
    lines = (
        (output_dir / "_reports" / f"20240501-120000-{attempt}.json")
        .read_text()
        .splitlines()
    )
    return {entry["collection_id"]: entry for entry in map(json.loads, lines)}


def test_training_mode_exports_only_training_records(spark, corpus, tmp_path):
    result = training_sets.export_training_sets(corpus, Run(str(tmp_path), NOON))
    exported_df = result.outputs.read(training_sets.training_set_reader(spark))
    keys = ["collection_id", "record_id", "label"]
    assert collect_sorted_tuples(exported_df.select(keys)) == collect_sorted_tuples(
        result.rows.filter("in_training").select(keys)
    )
    expected_row = (
        "1",
        "1-0",
        "River flood closes the bridge",
        ["river", "flood", "closes", "the", "bridge"],
        1,
    )
    assert collect_sorted_tuples(exported_df)[0] == expected_row


def test_review_sample_round_trips_through_csv(spark, corpus, tmp_path):
    sample_df = training_sets.export_training_review_sample(
        corpus, Run(str(tmp_path), NOON), n=40
    )
    csv_df = spark.read.csv(
        str(tmp_path / "label_sheets" / "20240501-120000_3_offers"),
        header=True,
        escape='"',
    )
    expected_df = sample_df.filter("collection_id = '3'").select(
        "record_id", "raw_text"
    )
    assert collect_sorted_tuples(
        csv_df.select("record_id", "raw_text")
    ) == collect_sorted_tuples(expected_df)


def test_context_model_ignores_pattern_words(spark, tmp_path):
    texts = ["flood bridge closed", "cheap hotel offers"] * 10 + [
        "bridge closed",
        "flood",
    ]
    records_df = table(
        spark,
        "collection_id string, record_id string, raw_text string",
        [("1", t, t) for t in texts],
    )
    corpus = Corpus(
        table(spark, schemas.CATALOG, [("1", "flood", None, ["flood"])]),
        records_df,
        stop_words=(),
    )
    result = prediction.run_prediction(
        corpus, Run(str(tmp_path)), [Hyperparams(tokens="context")]
    )
    scores = dict(collect_sorted_tuples(result.rows.select("record_id", "probability")))
    assert (
        scores["bridge closed"]
        == scores["flood bridge closed"]
        > 0.5
        > scores["cheap hotel offers"]
    )


def test_run_resumes_after_publish_failure(corpus, tmp_path, monkeypatch):
    run = Run(str(tmp_path), NOON)
    mark_complete = HadoopFileSystem.mark_complete
    classify = prediction.classify
    complete_dir, partial_dir = (
        tmp_path / "predictions" / f"20240501-120000_{name}"
        for name in ("1_river_flood", "3_offers")
    )

    def fail_on_second_output(fs, folder):
        if folder == str(partial_dir):
            next(partial_dir.glob("part-*")).write_text("3-0\t0.1\n3-")
            raise OSError("meant to fail")
        mark_complete(fs, folder)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="meant to fail"):
        patch.setattr(HadoopFileSystem, "mark_complete", fail_on_second_output)
        prediction.run_prediction(corpus, run, UNTUNED_GRID)

    trained_ids = []
    mtimes_before = get_file_mtimes(complete_dir)
    monkeypatch.setattr(
        prediction,
        "classify",
        lambda *args: trained_ids.extend(args[1]) or classify(*args),
    )
    prediction.run_prediction(corpus, run, UNTUNED_GRID)
    assert trained_ids == ["3"] and get_file_mtimes(complete_dir) == mtimes_before
    assert sorted(
        line.split("\t")[0] for line in read_output_lines(partial_dir)
    ) == sorted(f"3-{i}" for i in range(60))

    mtimes_before = get_file_mtimes(tmp_path)
    prediction.run_prediction(corpus, run, UNTUNED_GRID)
    assert trained_ids == ["3"] and get_file_mtimes(tmp_path) == mtimes_before


def test_later_run_reuses_saved_models_and_preserves_earlier_outputs(
    spark, corpus, tmp_path
):
    dated_corpus = Corpus(
        corpus.catalog,
        corpus.records.withColumn("delivered_at", lit(NOON - timedelta(1))),
        (),
    )
    empty_models_df = table(spark, schemas.MODELS, [])
    first_df = rescoring.retrain_and_score(
        dated_corpus.only(["1"]), empty_models_df, Run(str(tmp_path), NOON)
    )
    mtimes_before = get_file_mtimes(tmp_path)
    second_df = rescoring.retrain_and_score(
        dated_corpus, empty_models_df, Run(str(tmp_path), NOON + timedelta(1))
    )

    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert collect_sorted_tuples(
        second_df.select("collection_id", "retrained").distinct()
    ) == [("1", False), ("3", True)]
    assert collect_sorted_tuples(
        second_df.filter("NOT retrained").drop("retrained")
    ) == collect_sorted_tuples(first_df.drop("retrained"))
    models_df = load_models(spark, str(tmp_path))
    assert collect_sorted_tuples(models_df.select("collection_id", "num_features")) == [
        ("1", 10000),
        ("3", 10000),
    ]
    scores_df = parse_scores(read_score_files(spark, str(tmp_path / "predictions")))
    assert unscored_records(corpus.records, scores_df).isEmpty()
