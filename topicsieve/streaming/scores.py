"""Streaming jobs that consume score lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from topicsieve.functions.scores import prediction
from topicsieve.operators import evaluation
from topicsieve.operators.scores import latest_scores, parse_scores, unit_histogram
from topicsieve.runtime.scratch import materialize
from topicsieve.sources.buckets import BucketedTable
from topicsieve.sources.store import DocumentStore
from topicsieve.streaming.job import AVAILABLE_NOW, StreamJob, Trigger


class ScoreHistogram(StreamJob):
    """Publishes a fixed-bin score histogram for each run, updated as its lines arrive."""

    _SCHEMA = "collection_id string, run string, bin_no int, n_scores bigint"

    def start(self, lines: DataFrame) -> list[StreamingQuery]:
        return [
            self._publish(
                unit_histogram(parse_scores(lines)),
                "bins",
                self._versions("bins", self._SCHEMA),
            )
        ]

    def result(self) -> DataFrame:
        return self._versions("bins", self._SCHEMA).latest()


class UpsertRelevance(StreamJob):
    """Upserts each batch of scores into a copy of the document table.

    The store keeps the latest score per record ID regardless of arrival order, so late or retried batches are safe.
    """

    def __init__(
        self, documents: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW
    ):
        super().__init__(documents.sparkSession, folder, trigger)
        self._store = DocumentStore(f"{folder}/store", documents)

    def start(self, lines: DataFrame) -> list[StreamingQuery]:
        self._store.create()
        return [self._each_batch(parse_scores(lines), "store", self.add_batch)]

    def add_batch(self, scores: DataFrame, _batch_id: int) -> None:
        self._store.upsert(latest_scores(scores, ["record_id"]))

    def result(self) -> DataFrame:
        return self._store.read()


class RunningEvaluation(StreamJob):
    """Publishes a running confusion matrix for each collection from streams of scores and judgments.

    Either side can arrive first, with unbounded delay, and can invalidate an earlier match, which a watermarked
    stream-stream join cannot handle. Instead, the job stores the latest scores and vote total for each record ID. Each
    batch retracts the old score-judgment pairs from the counts and adds the new ones, for the affected buckets only.
    """

    def __init__(
        self, spark: SparkSession, folder: str, trigger: Trigger = AVAILABLE_NOW
    ):
        super().__init__(spark, folder, trigger)
        schema = "record_id string, collection_id string, score struct<run string, probability double>, vote bigint"
        self._state = BucketedTable(spark, f"{folder}/state", schema, "record_id")
        self._figures = self._versions(
            "figures",
            "collection_id string, tp bigint, fp bigint, fn bigint, tn bigint, accuracy double",
        )

    def start(
        self, score_lines: DataFrame, judgments: DataFrame
    ) -> list[StreamingQuery]:
        scores = parse_scores(score_lines).selectExpr(
            "record_id", "collection_id", "struct(run, probability) AS score"
        )
        votes = judgments.selectExpr("record_id", f"{evaluation.VOTE_EXPR} AS vote")
        return [
            self._each_batch(
                scores.unionByName(votes, allowMissingColumns=True),
                "figures",
                self.add_batch,
            )
        ]

    def result(self) -> DataFrame:
        return self._figures.latest()

    def add_batch(self, facts: DataFrame, batch_id: int) -> None:
        before, after = self._state.update(
            batch_id, materialize(facts), _aggregate_scores_and_votes
        )
        deltas = _compute_confusion_deltas(
            before.selectExpr("*", "-1 AS change").union(after.selectExpr("*", "1"))
        )
        counts = (
            self._figures.latest(before=batch_id)
            .drop("accuracy")
            .unionByName(deltas)
            .groupBy("collection_id")
            .agg(*(F.sum(cell).alias(cell) for cell in evaluation.CONFUSION_CELLS))
        )
        self._figures.write(
            evaluation.with_classification_metrics(counts).filter(
                "accuracy IS NOT NULL"
            ),
            batch_id,
        )


def _aggregate_scores_and_votes(facts: DataFrame) -> DataFrame:
    """Return each record ID's latest score per collection, plus its vote total in a row with a null `collection_id`."""
    return facts.groupBy("record_id", "collection_id").agg(
        expr("max(score) AS score"), expr("sum(vote) AS vote")
    )


def _compute_confusion_deltas(states: DataFrame) -> DataFrame:
    """Return the confusion counts of the new state (`change` = 1) minus those of the old state (`change` = -1)."""
    labels = states.filter("vote != 0").selectExpr(
        "record_id", "change", "int(vote > 0) AS verdict"
    )
    scores = states.filter("collection_id IS NOT NULL").withColumn(
        "prediction", prediction("score.probability")
    )
    return evaluation.confusion_counts(
        scores.join(labels, ["record_id", "change"]), weight="change"
    )
