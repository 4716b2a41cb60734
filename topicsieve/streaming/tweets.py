"""Streaming jobs that consume tweet lines. The catalog, stop words and saved models are static inputs."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, sort_array
from pyspark.sql.streaming import StreamingQuery

from topicsieve.functions import hashing
from topicsieve.functions.dates import utc_day
from topicsieve.functions.scores import prediction, sigmoid
from topicsieve.learning.bayes import with_log_odds
from topicsieve.learning.scoring import Scorer, newest_models
from topicsieve.operators import labeling
from topicsieve.operators.features import token_counts_by_label
from topicsieve.operators.records import (
    filter_by_catalog,
    malformed_lines,
    parse_records,
    with_terms,
    with_words,
)
from topicsieve.plans.rescoring import score_texts
from topicsieve.runtime.scratch import materialize_numbered
from topicsieve.streaming.job import AVAILABLE_NOW, StreamJob, Trigger


class CatalogJob(StreamJob):
    """Base class for jobs that process lines from the collections in the catalog."""

    def __init__(
        self,
        catalog: DataFrame,
        stop_words: Collection[str],
        folder: str,
        trigger: Trigger = AVAILABLE_NOW,
    ):
        super().__init__(catalog.sparkSession, folder, trigger)
        self._catalog = catalog
        self._stop_words = stop_words

    def _labelled(self, lines: DataFrame) -> DataFrame:
        return labeling.label_records(
            parse_records(lines), self._catalog, self._stop_words
        )


class IngestRecords(CatalogJob):
    """Appends tokenized records to a table partitioned by collection, and malformed lines to a quarantine table."""

    def start(self, lines: DataFrame) -> list[StreamingQuery]:
        lines = filter_by_catalog(lines, self._catalog)
        records = with_terms(with_words(parse_records(lines)), self._stop_words).select(
            "collection_id",
            "record_id",
            utc_day("delivered_at").alias("delivery_day"),
            "words",
            "terms",
        )
        return [
            self._append(
                records.hint("rebalance", "collection_id"),
                "records",
                partition_by=["collection_id"],
            ),
            self._append(malformed_lines(lines), "malformed"),
        ]

    def result(self) -> DataFrame:
        return self._appended(
            "records",
            "collection_id string, record_id string, delivery_day date, words array<string>, terms array<string>",
        )

    def malformed(self) -> DataFrame:
        return self._appended(
            "malformed",
            "collection_id string, raw_line string, n_fields int, reason string",
        )


class ClassCounts(CatalogJob):
    """Publishes each collection's running class counts, and whether it has enough data to train a model."""

    _SCHEMA = "collection_id string, n_records bigint, n_positives bigint, positive_fraction double, trainable boolean"

    def start(self, lines: DataFrame) -> list[StreamingQuery]:
        counts = labeling.class_counts(self._labelled(lines))
        return [self._publish(counts, "counts", self._versions("counts", self._SCHEMA))]

    def result(self) -> DataFrame:
        return self._versions("counts", self._SCHEMA).latest()


class OnlineClassifier(CatalogJob):
    """Incrementally trains a naive Bayes model per collection on hashed word features.

    The model is a table of token counts that each batch adds to, so it does not depend on batch boundaries. Models are
    versioned by batch ID, which makes updates idempotent: a retried batch is not counted twice.
    """

    _SCHEMA = (
        "collection_id string, token int, in_positives bigint, in_negatives bigint"
    )

    def start(self, lines: DataFrame) -> list[StreamingQuery]:
        return [
            self._each_batch(
                self._hashed(lines).drop("record_id"), "models", self.learn
            )
        ]

    def learn(self, batch_df: DataFrame, batch_id: int) -> None:
        models = self._versions("models", self._SCHEMA)
        counts = models.latest(before=batch_id).unionByName(
            token_counts_by_label(batch_df, "tokens")
        )
        sum_exprs = (
            F.sum(column).alias(column) for column in ("in_positives", "in_negatives")
        )
        models.write(counts.groupBy("collection_id", "token").agg(*sum_exprs), batch_id)

    def result(self) -> DataFrame:
        return self._versions("models", self._SCHEMA).latest()

    def score(self, lines: DataFrame) -> DataFrame:
        """Score a table of lines with the latest models, for collections with enough examples of both classes."""
        records = materialize_numbered(self._hashed(lines))
        return (
            with_log_odds(records, "tokens", self.result(), labeling.MIN_CLASS_SIZE)
            .withColumn("probability", sigmoid("log_odds"))
            .withColumn("prediction", prediction("probability"))
            .drop("log_odds")
        )

    def _hashed(self, lines: DataFrame) -> DataFrame:
        tokens = sort_array(hashing.buckets("words", hashing.DEFAULT_HASH_WIDTH))
        return self._labelled(lines).select(
            "collection_id", "record_id", "label", tokens.alias("tokens")
        )


class ScoringJob(StreamJob):
    """Base class for jobs that score lines with the latest saved model for each collection in the catalog."""

    def __init__(
        self,
        catalog: DataFrame,
        models: DataFrame,
        folder: str,
        trigger: Trigger = AVAILABLE_NOW,
    ):
        super().__init__(catalog.sparkSession, folder, trigger)
        self._scorer = Scorer(newest_models(filter_by_catalog(models, catalog)))

    def _scored(self, lines: DataFrame) -> DataFrame:
        return score_texts(parse_records(lines), self._scorer)


class ScoreRecords(ScoringJob):
    """Appends the score of every record to a table."""

    def start(self, lines: DataFrame) -> list[StreamingQuery]:
        scored = self._scored(lines).select(
            "collection_id", "record_id", "model_id", "probability", "prediction"
        )
        return [self._append(scored, "scores")]

    def result(self) -> DataFrame:
        return self._appended(
            "scores",
            "collection_id string, record_id string, model_id bigint, probability double, prediction int",
        )


class DailyRelevance(ScoringJob):
    """Publishes the fraction of relevant records per collection and `collected_at` date. Late data is never dropped."""

    _SCHEMA = (
        "collection_id string, collected_day date, n_records bigint, n_relevant bigint, relevant_share double, "
        "mean_probability double"
    )

    def start(self, lines: DataFrame) -> list[StreamingQuery]:
        daily_stats = (
            self._scored(lines.filter("collected_at IS NOT NULL"))
            .groupBy("collection_id", utc_day("collected_at").alias("collected_day"))
            .agg(
                expr("count(*) AS n_records"),
                expr("count_if(prediction = 1) AS n_relevant"),
                expr("avg(prediction) AS relevant_share"),
                expr("avg(probability) AS mean_probability"),
            )
        )
        return [
            self._publish(daily_stats, "days", self._versions("days", self._SCHEMA))
        ]

    def result(self) -> DataFrame:
        return self._versions("days", self._SCHEMA).latest()
