"""Fault tolerance tests for streaming jobs. Results on full archives are compared against SQL elsewhere."""

import random
from pathlib import Path

import pytest

from tests.support import assert_same_rows, table, collect_sorted_tuples
from topicsieve.operators import evaluation
from topicsieve.operators.scores import current_scores
from topicsieve.queries.archive import Archive
from topicsieve.runtime.session import overridden
from topicsieve.sources import schemas
from topicsieve.sources.buckets import STATE_BUCKETS, BucketedTable
from topicsieve.sources.text_folders import watch_text_folders
from topicsieve.streaming import scores, tweets
from topicsieve.streaming.folders import ScoreAndUpsert
from topicsieve.streaming.job import read_inbox
from topicsieve.streaming.replay import replay
from topicsieve.streaming.shortlist import Shortlist

LINES, SCORES = ["tweet_lines"], ["score_lines"]
FACTS_SCHEMA = "record_id string, collection_id string, score struct<run string, probability double>, vote int"
JOBS = {
    "ingest": (
        lambda a, folder: tweets.IngestRecords(a.catalog, a.stop_words, folder),
        LINES,
    ),
    "class counts": (
        lambda a, folder: tweets.ClassCounts(a.catalog, a.stop_words, folder),
        LINES,
    ),
    "classifier": (
        lambda a, folder: tweets.OnlineClassifier(a.catalog, a.stop_words, folder),
        LINES,
    ),
    "shortlist": (lambda a, folder: Shortlist(a.catalog, a.stop_words, folder), LINES),
    "upsert": (
        lambda a, folder: scores.UpsertRelevance(a.table("document_store"), folder),
        SCORES,
    ),
    "evaluation": (
        lambda a, folder: scores.RunningEvaluation(a.catalog.sparkSession, folder),
        [*SCORES, "judgments"],
    ),
}


def delete_batch_commit(job_dir: Path, batch_id: int) -> list[Path]:
    """Delete a batch's checkpoint commit files so Spark reruns it, simulating a crash just before the commit."""
    commit_files = [
        file
        for name in (batch_id, f".{batch_id}.crc")
        for file in job_dir.glob(f"checkpoints/*/commits/{name}")
    ]
    for commit_file in commit_files:
        commit_file.unlink()
    return commit_files


@pytest.mark.parametrize("name", JOBS)
def test_reprocessing_uncommitted_batch_is_idempotent(spark, odd_dir, tmp_path, name):
    archive, (make_job, input_tables) = Archive(spark, odd_dir), JOBS[name]
    expected = collect_sorted_tuples(
        replay(
            make_job(archive, str(tmp_path)),
            *map(archive.table, input_tables),
            n_deliveries=2,
        )
    )

    commit_files = delete_batch_commit(tmp_path, 1)
    job = make_job(archive, str(tmp_path))
    job.catch_up(
        *(
            read_inbox(spark, f"{tmp_path}/inbox-{i}", schemas.SCHEMAS_BY_TABLE[name])
            for i, name in enumerate(input_tables)
        )
    )

    assert commit_files and all(commit_file.exists() for commit_file in commit_files)
    assert_same_rows(collect_sorted_tuples(job.result()), expected)


def test_every_ingested_line_is_parsed_or_quarantined(spark, odd_dir, tmp_path):
    archive = Archive(spark, odd_dir)
    job = tweets.IngestRecords(archive.catalog, archive.stop_words, str(tmp_path))
    n_records = replay(job, archive.table("tweet_lines"), n_deliveries=1).count()
    assert 0 < job.malformed().count() == archive.lines().count() - n_records


def test_later_scores_and_judgments_update_published_metrics(spark, tmp_path):
    batches = [
        ([("a", None, None, 1)], []),
        ([("a", "1", ("run 2", 0.9), None)], [("1", 1, 0, 0, 0, 1.0)]),
        (
            [("a", "1", ("run 3", 0.2), None), ("a", "1", ("run 1", 0.99), None)],
            [("1", 0, 0, 1, 0, 0.0)],
        ),
        ([("a", None, None, -1)], []),
        ([("a", None, None, -1)], [("1", 0, 0, 0, 1, 1.0)]),
    ]
    job = scores.RunningEvaluation(spark, str(tmp_path))
    for batch_id, (batch, expected_metrics) in enumerate(batches):
        job.add_batch(table(spark, FACTS_SCHEMA, batch), batch_id)
        assert collect_sorted_tuples(job.result()) == expected_metrics


def test_streaming_evaluation_matches_batch_query_with_bounded_file_reads(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(1)
    file_counts = []
    read_buckets = BucketedTable._rows

    def make_random_fact() -> tuple:
        record_id = str(rng.randrange(60))
        score = (str(rng.randrange(9)), rng.random())
        return rng.choice(
            [
                (record_id, "1", score, None),
                (record_id, None, None, rng.choice([1, -1])),
            ]
        )

    def read_and_count_files(state_table, buckets):
        file_counts[-1] += len((df := read_buckets(state_table, buckets)).inputFiles())
        return df

    monkeypatch.setattr(BucketedTable, "_rows", read_and_count_files)
    batches = [[make_random_fact() for _ in range(20)] for _ in range(30)]
    with overridden(
        spark, {STATE_BUCKETS.setting: 2, "spark.sql.leafNodeDefaultParallelism": 1}
    ):
        for batch_id, batch in enumerate(batches):
            file_counts.append(0)
            restarted_job = scores.RunningEvaluation(spark, str(tmp_path))
            restarted_job.add_batch(table(spark, FACTS_SCHEMA, batch), batch_id)

    facts_df = table(spark, FACTS_SCHEMA, sum(batches, []))
    verdicts_df = evaluation.majority_verdicts(
        facts_df.selectExpr("record_id", "(vote + 1) DIV 2 AS relevant")
    )
    scores_df = current_scores(
        facts_df.filter("vote IS NULL").select("collection_id", "record_id", "score.*")
    )
    expected_df = evaluation.confusion_counts(scores_df.join(verdicts_df, "record_id"))
    assert collect_sorted_tuples(
        restarted_job.result().drop("accuracy")
    ) == collect_sorted_tuples(expected_df)
    assert max(file_counts) == file_counts[1]


def test_new_text_files_are_scored_exactly_once_across_restarts(
    spark, odd_dir, tmp_path
):
    # The tweets are synthetic.
    archive = Archive(spark, odd_dir)
    input_dir = tmp_path / "in [box]"
    job_dir = tmp_path / "job"

    def write_files_and_restart(files: dict[str, str]) -> ScoreAndUpsert:
        for name, content in files.items():
            (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
            (input_dir / name).write_text(content)
        job = ScoreAndUpsert(
            archive.catalog,
            archive.models(),
            archive.table("document_store"),
            str(job_dir),
        )
        job.catch_up(watch_text_folders(spark, str(input_dir)))
        return job

    write_files_and_restart(
        {"z_1/monday": "x\triver flood\nx\tcheap\n", "notes/1": "x\triver\n"}
    )
    write_files_and_restart(
        {
            "z_1/tuesday": "x\tcheap\nbroken\n",
            "z_2/tuesday": "y\tstorm\n",
            "z_4/a": "z\tno model\n",
        }
    )
    assert delete_batch_commit(job_dir, 1)
    scored_df = write_files_and_restart({}).result().filter("n_scores > 0")
    assert collect_sorted_tuples(
        scored_df.selectExpr("record_id", "n_scores", "relevance > 0.5")
    ) == [("x", 3, True), ("y", 1, False)]


def test_shortlist_reruns_mining_only_when_top_patterns_may_have_changed(
    spark, tmp_path, monkeypatch
):
    job = Shortlist(table(spark, schemas.CATALOG, []), (), str(tmp_path), length=1)
    mine_calls = []
    original_mine = job._mine
    monkeypatch.setattr(
        job,
        "_mine",
        lambda baskets: mine_calls.append(baskets) or original_mine(baskets),
    )
    early_items = ["flood", "river"]
    late_items = ["clean", "crews"]

    job.add_batch(
        table(spark, schemas.BASKETS, [("1", early_items, 100), ("1", late_items, 7)]),
        0,
    )
    job.add_batch(
        table(spark, schemas.BASKETS, [("1", early_items, 1), ("1", late_items, 50)]), 1
    )
    assert (collect_sorted_tuples(job.result()), len(mine_calls)) == (
        [("1", 1, "flood river", 101)],
        1,
    )
    job.add_batch(table(spark, schemas.BASKETS, [("1", late_items, 45)]), 2)
    assert (collect_sorted_tuples(job.result()), len(mine_calls)) == (
        [("1", 1, "clean crews", 102)],
        2,
    )
