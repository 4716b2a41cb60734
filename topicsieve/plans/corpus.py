"""The input corpus shared by most jobs, and the labelled training data derived from it."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, xxhash64

from topicsieve.functions import text
from topicsieve.learning.trainer import (
    Trainer,
    prepare_hashed_examples,
    with_random_folds,
)
from topicsieve.operators import labeling
from topicsieve.operators.records import (
    join_catalog,
    parse_records,
    with_baskets,
    with_terms,
    with_words,
)
from topicsieve.operators.sampling import with_row_keys
from topicsieve.runtime.scratch import materialize, materialize_numbered
from topicsieve.runtime.session import meanwhile
from topicsieve.runtime.sizing import collect_small, create_local_dataframe
from topicsieve.sources.catalog import collection_ids, read_catalog
from topicsieve.sources.stop_words import load_english_stop_words
from topicsieve.sources.text_folders import read_text_folders


@dataclass(frozen=True)
class Corpus:
    """A catalog, the records of its collections (`collection_id`, `record_id`, `raw_text`), and the stop words."""

    catalog: DataFrame
    records: DataFrame
    stop_words: Collection[str]

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        catalog_path: str,
        data_dir: str,
        stop_words: Collection[str] | None = None,
    ) -> "Corpus":
        """Read a JSON catalog and its collections' text folders. Stop words default to Spark's English list."""
        catalog = read_catalog(spark, catalog_path)
        lines = read_text_folders(spark, data_dir, only=collection_ids(catalog))
        return cls(
            catalog,
            parse_records(lines),
            load_english_stop_words() if stop_words is None else stop_words,
        )

    def only(self, ids: Collection[str]) -> "Corpus":
        """Return a copy with the records filtered to the given collections. The catalog is unchanged."""
        return replace(
            self, records=self.records.filter(col("collection_id").isin(list(ids)))
        )

    def baskets(self, *extra_cols: str) -> DataFrame:
        """Return one basket per record in the mining input schema, passing through `extra_cols`."""
        baskets = with_baskets(with_words(self.records), self.stop_words)
        return baskets.selectExpr(
            "collection_id", *extra_cols, "basket", "1L AS copies"
        )

    def labelled(self, keep_unlabelled: bool = False) -> DataFrame:
        """Return the records with their `words` and weak `label`."""
        return labeling.label_records(
            self.records, self.catalog, self.stop_words, keep_unlabelled
        )

    def labelled_once(self, keep_unlabelled: bool = False) -> DataFrame:
        """Materialize the records' ids, `words` and `label` with a `row_no`, for jobs that make multiple passes."""
        labelled = self.labelled(keep_unlabelled)
        return materialize_numbered(
            labelled.select("collection_id", "record_id", "label", "words")
        )

    def with_views(self, tokenized: DataFrame) -> DataFrame:
        """Add feature views derived from `words`: `terms`, `pairs` (bigrams) and `context` (terms not in the pattern)."""
        context = expr("filter(terms, term -> NOT array_contains(pattern, term))")
        joined = join_catalog(
            with_terms(tokenized, self.stop_words),
            labeling.catalog_patterns(self.catalog),
        )
        return joined.withColumns(
            {"pairs": text.make_bigrams("words"), "context": context}
        ).drop("pattern")


class TrainingData:
    """A corpus that is keyed, tokenized and labelled once, for jobs that sample from it and then score it.

    `records` holds the labelled records and `counts` their `labeling.class_counts`. `sizes` holds the same counts for
    every non-empty collection, keyed by collection id.
    """

    def __init__(self, corpus: Corpus, keep_text: bool = False):
        self.corpus = corpus
        self.spark = corpus.records.sparkSession
        columns = ["collection_id", "record_id", "raw_text"]
        hashed_corpus = replace(
            corpus,
            records=corpus.records.select(
                *columns, xxhash64(*columns).alias("content")
            ),
        )
        labelled = hashed_corpus.labelled(keep_unlabelled=True).drop("pattern")
        records = materialize(labelled if keep_text else labelled.drop("raw_text"))
        counts = labeling.class_counts(records)

        with meanwhile(self.spark, collect_small, counts) as counts_future:
            self.records = with_row_keys(
                records.filter("label IS NOT NULL"), "content"
            ).drop("content")
        self.sizes = {row.collection_id: row for row in counts_future.result()}
        self.counts = create_local_dataframe(
            self.spark,
            (row.asDict() for row in self.sizes.values() if row.has_pattern),
            counts.schema.toDDL(),
        )
        self.trainable = sorted(
            collection_id for collection_id, row in self.sizes.items() if row.trainable
        )

    def records_of(self, ids: Collection[str] | None = None) -> DataFrame:
        """Return the records of the given collections. Defaults to all trainable collections."""
        return self.records.filter(
            col("collection_id").isin(self.trainable if ids is None else list(ids))
        )

    def marked(self, ids: Collection[str] | None = None) -> DataFrame:
        """Return `records_of(ids)` with an `in_training` flag."""
        return labeling.mark_training_set(self.records_of(ids), self.counts)

    def training_set(self, ids: Collection[str] | None = None) -> DataFrame:
        """Return all positives and the sampled negatives, each assigned a random `fold`."""
        return with_random_folds(
            self.marked(ids).filter("in_training").drop("in_training")
        )

    def viewed(self, records: DataFrame, views: Collection[str]) -> DataFrame:
        """Apply `Corpus.with_views` unless the records already have the requested feature view columns."""
        return (
            records
            if set(views) <= set(records.columns)
            else self.corpus.with_views(records)
        )

    def trainer(
        self, ids: Collection[str] | None = None, views: Sequence[str] = ("words",)
    ) -> Trainer:
        """Create a trainer for the given feature views of the `training_set`."""
        return Trainer(
            prepare_hashed_examples(self.viewed(self.training_set(ids), views), views)
        )
