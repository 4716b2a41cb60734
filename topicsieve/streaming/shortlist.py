"""Incrementally maintain an exact shortlist of frequent patterns for each collection."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when
from pyspark.sql.streaming import StreamingQuery

from topicsieve.operators.itemset_updates import (
    count_new_records,
    with_incremental_counts,
)
from topicsieve.operators.mining import MinSupport
from topicsieve.operators.patterns import (
    SHORTLIST_LENGTH,
    shortlist_patterns,
    top_candidate_patterns,
)
from topicsieve.operators.records import filter_by_catalog, parse_records
from topicsieve.plans.corpus import Corpus
from topicsieve.runtime.scratch import materialize
from topicsieve.sources.catalog import collection_ids
from topicsieve.sources.schemas import BASKETS, ITEMSETS
from topicsieve.streaming.job import AVAILABLE_NOW, Trigger
from topicsieve.streaming.tweets import CatalogJob

_SHORTLIST_SCHEMA = (
    "collection_id string, shortlist_rank int, pattern string, freq bigint"
)
_TRACKED_ITEMSETS_PER_RANK = 25


class Shortlist(CatalogJob):
    """Publishes the pattern shortlist after each batch, covering all records seen so far.

    The job tracks the top few hundred itemsets from a collection's last mining pass, and each batch only increments
    their counts. `ceiling` is an upper bound on any untracked itemset's count: its maximum possible count at that pass
    plus the records added since. While a full shortlist exceeds this bound, it is exact and earlier batches are not
    read. Otherwise the collection is re-mined from its stored baskets. Triggering this takes growth proportional to
    the collection's size, so it becomes less frequent over time.
    """

    def __init__(
        self,
        catalog: DataFrame,
        stop_words: Collection[str],
        folder: str,
        trigger: Trigger = AVAILABLE_NOW,
        support: MinSupport = MinSupport(),
        length: int = SHORTLIST_LENGTH,
    ):
        super().__init__(catalog, stop_words, folder, trigger)
        self._support = support
        self._length = length
        self._baskets = self._versions("baskets", BASKETS)
        self._tracked = self._versions("tracked", f"{ITEMSETS}, ceiling bigint")
        self._published = self._versions("shortlist", _SHORTLIST_SCHEMA)

    def start(self, lines: DataFrame) -> list[StreamingQuery]:
        corpus = Corpus(
            self._catalog,
            parse_records(filter_by_catalog(lines, self._catalog)),
            self._stop_words,
        )
        return [self._each_batch(corpus.baskets(), "shortlist", self.add_batch)]

    def result(self) -> DataFrame:
        return self._published.latest()

    def add_batch(self, baskets: DataFrame, batch_id: int) -> None:
        batch_df = self._baskets.write(baskets, batch_id)
        if self._tracked.newest(before=batch_id) < 0:
            tracked = self._mine(batch_df)
        else:
            batch_counts = count_new_records(batch_df)
            tracked = materialize(
                _update_tracked_counts(
                    self._tracked.latest(before=batch_id), batch_df, batch_counts
                )
            )
            if stale_ids := self._uncertain(tracked, batch_counts):
                is_stale = col("collection_id").isin(stale_ids)
                history = self._baskets.read(
                    version
                    for version in self._baskets.numbers()
                    if version <= batch_id
                )
                tracked = tracked.filter(~is_stale).unionByName(
                    self._mine(history.filter(is_stale))
                )
        self._published.write(
            shortlist_patterns(self._tracked.write(tracked, batch_id), self._length),
            batch_id,
        )

    def _mine(self, baskets: DataFrame) -> DataFrame:
        n_tracked = _TRACKED_ITEMSETS_PER_RANK * self._length
        window = Window.partitionBy("collection_id")
        min_tracked_freq = when(
            count("*").over(window) == n_tracked, F.min("freq").over(window)
        )
        upper_bound = min_tracked_freq.otherwise(
            self._support.min_count("n_records") - 1
        )
        return top_candidate_patterns(baskets, n_tracked, self._support).withColumn(
            "ceiling", upper_bound
        )

    def _uncertain(self, tracked: DataFrame, batch_counts: DataFrame) -> list[str]:
        """Return the IDs of collections to re-mine: those with new records and no full shortlist above `ceiling`."""
        exact_df = (
            tracked.filter("freq > ceiling")
            .groupBy("collection_id")
            .count()
            .filter(f"count >= {self._length}")
        )
        return sorted(
            set(collection_ids(batch_counts)).difference(collection_ids(exact_df))
        )


def _update_tracked_counts(
    tracked: DataFrame, batch_df: DataFrame, batch_counts: DataFrame
) -> DataFrame:
    increments = {"freq": "gain", "n_records": "n_new", "ceiling": "n_new"}
    sum_exprs = {
        column: expr(f"{column} + {increment}")
        for column, increment in increments.items()
    }
    return (
        with_incremental_counts(tracked, batch_df, batch_counts)
        .withColumns(sum_exprs)
        .drop("gain", "n_new")
    )
