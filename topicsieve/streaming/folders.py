"""Streaming jobs that monitor directories of text files: tweets per collection and score files per run."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit
from pyspark.sql.streaming import StreamingQuery

from topicsieve.functions.scores import prediction
from topicsieve.operators import scores
from topicsieve.plans.prediction import SCORES_FOLDER, write_scores
from topicsieve.runtime.files import HadoopFileSystem
from topicsieve.runtime.scratch import materialize
from topicsieve.sources.buckets import BucketedTable
from topicsieve.sources.catalog import collection_ids
from topicsieve.sources.outputs import RunOutputs, Run
from topicsieve.sources.score_files import read_score_files
from topicsieve.sources.store import DocumentStore
from topicsieve.streaming.job import AVAILABLE_NOW, StreamJob, Trigger
from topicsieve.streaming.tweets import ScoringJob

_RECORD_KEYS = ["collection_id", "record_id"]
_RUN_KEYS = ["collection_id", "run"]


class ScoreAndUpsert(ScoringJob):
    """Scores each batch of lines, writes its score files, and upserts the scores into a copy of the document table.

    All batches share one run, identified by the job's first start time, so each record ID keeps its highest
    probability. Score file names include the batch ID, and a retried batch only writes the missing files.
    """

    def __init__(
        self,
        catalog: DataFrame,
        models: DataFrame,
        documents: DataFrame,
        folder: str,
        trigger: Trigger = AVAILABLE_NOW,
    ):
        super().__init__(catalog, models, folder, trigger)
        self._catalog = catalog
        self._store = DocumentStore(f"{folder}/store", documents)
        fs = HadoopFileSystem(self.spark)
        first_start_path = f"{folder}/first_start.txt"
        fs.make_folder(f"{folder}/{SCORES_FOLDER}")
        if not fs.exists(first_start_path):
            fs.write_text(first_start_path, datetime.now(UTC).isoformat())
        self._run = Run(folder, datetime.fromisoformat(fs.read_text(first_start_path)))

    def start(self, lines: DataFrame) -> list[StreamingQuery]:
        self._store.create()
        return [self._each_batch(lines, "store", self.add_batch)]

    def add_batch(self, lines: DataFrame, batch_id: int) -> None:
        scored = self._scored(lines).select(
            *_RECORD_KEYS, lit(self._run.stamp).alias("run"), "probability"
        )
        scored = materialize(scored)
        outputs = RunOutputs(
            self._run, SCORES_FOLDER, self._catalog, suffix=f"-{batch_id}"
        )
        write_scores(
            outputs, scored, collection_ids(scored.select("collection_id").distinct())
        )
        self._store.upsert(scores.latest_scores(scored, ["record_id"]))

    def result(self) -> DataFrame:
        """Return the document store with `n_scores`, the number of score lines written for each record ID."""
        written_scores = scores.parse_scores(
            read_score_files(self.spark, f"{self.folder}/{SCORES_FOLDER}")
        )
        counts = written_scores.groupBy("record_id").agg(expr("count(*) AS n_scores"))
        return (
            self._store.read().join(counts, "record_id", "left").fillna(0, ["n_scores"])
        )


class ScoreLedger(StreamJob):
    """Maintains the latest score for each record as score files arrive, and publishes summary counts per run.

    Counts are updated incrementally: each batch retracts the old scores in the affected buckets and adds the new ones.
    """

    _COUNTS = ("n_lines", "n_scores", "n_rejected", "n_current", "n_relevant")

    def __init__(
        self, spark: SparkSession, folder: str, trigger: Trigger = AVAILABLE_NOW
    ):
        super().__init__(spark, folder, trigger)
        score_schema = (
            "collection_id string, record_id string, run string, probability double"
        )
        counts_ddl = ", ".join(f"{column} bigint" for column in self._COUNTS)
        self._current = BucketedTable(
            spark, f"{folder}/current", score_schema, "record_id"
        )
        self._account = self._versions(
            "account", f"collection_id string, run string, {counts_ddl}"
        )
        self._strays = self._versions("strays", "file_name string, n_lines bigint")

    def start(self, lines: DataFrame) -> list[StreamingQuery]:
        return [
            self._each_batch(
                scores.validate_score_lines(lines), "account", self.add_batch
            )
        ]

    def result(self) -> DataFrame:
        return self._account.latest()

    def current_scores(self) -> DataFrame:
        return self._current.read()

    def stray_files(self) -> DataFrame:
        """Return the files that were skipped because their names do not identify a run and collection."""
        return self._strays.read(self._strays.numbers())

    def add_batch(self, validated_lines: DataFrame, batch_id: int) -> None:
        validated_lines = materialize(validated_lines)
        audit = scores.audit_score_files(validated_lines)
        self._strays.write(
            audit.filter("NOT well_named").select("file_name", "n_lines"), batch_id
        )
        before, after = self._current.update(
            batch_id,
            scores.accepted(validated_lines),
            lambda df: scores.latest_scores(df, _RECORD_KEYS),
        )
        run_counts = self._account.latest(before=batch_id)
        batch_counts = scores.with_run(audit.filter("well_named")).withColumn(
            "n_scores", expr("n_lines - n_rejected")
        )
        for delta in (
            batch_counts,
            _to_count_deltas(before, -1),
            _to_count_deltas(after, 1),
        ):
            run_counts = run_counts.unionByName(delta, allowMissingColumns=True)
        sum_exprs = (
            coalesce(F.sum(column), lit(0)).alias(column) for column in self._COUNTS
        )
        self._account.write(run_counts.groupBy(*_RUN_KEYS).agg(*sum_exprs), batch_id)


def _to_count_deltas(current_scores: DataFrame, sign: int) -> DataFrame:
    return current_scores.withColumns(
        {"n_current": lit(sign), "n_relevant": sign * prediction("probability")}
    )
