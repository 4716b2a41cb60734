"""The frequent pattern mining job, and a pattern table that is updated incrementally with each delivery."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from topicsieve.functions.hashing import uniform
from topicsieve.operators import mining
from topicsieve.operators.baskets import group_sizes
from topicsieve.operators.itemset_updates import update_itemsets
from topicsieve.operators.mining import MinSupport
from topicsieve.operators.patterns import mine_candidate_patterns, rank_patterns
from topicsieve.plans.corpus import Corpus
from topicsieve.plans.reports import DONE, JobResult, file_report
from topicsieve.runtime.scratch import materialize
from topicsieve.runtime.session import meanwhile
from topicsieve.runtime.sizing import collect_small, prepare_lookup_table
from topicsieve.sources.outputs import RunOutputs, Run
from topicsieve.sources.schemas import BASKETS, ITEMSETS
from topicsieve.sources.versions import VersionedTable

PATTERNS_FOLDER = "patterns"
_PREVIEW_COUNT = 1000


def run_mining(
    corpus: Corpus,
    run: Run,
    support: MinSupport = MinSupport(),
    max_size: int | None = None,
) -> JobResult:
    """Mine and rank each collection's frequent itemsets, and write them as `<freq> <pattern>` lines."""
    outputs = RunOutputs(run, PATTERNS_FOLDER, corpus.catalog, suffix=".txt")
    baskets = materialize(corpus.baskets())
    with meanwhile(
        baskets.sparkSession, collect_small, group_sizes(baskets)
    ) as sizes_future:
        patterns = rank_patterns(
            mining.frequent_itemsets(baskets, support=support, max_size=max_size)
        )
    sizes = dict(sizes_future.result())
    outputs.write(
        patterns, sizes, "text", ["concat(freq, ' ', pattern)"], order=["pattern_rank"]
    )
    metrics = {
        collection_id: {"status": DONE, "n_records": n_records}
        for collection_id, n_records in sizes.items()
    }
    return JobResult(patterns, outputs, file_report(outputs, metrics))


def read_patterns(outputs: RunOutputs) -> DataFrame:
    """Read `collection_id`, `pattern` and `freq` from a mining run's output files."""
    return outputs.read().selectExpr(
        "collection_id",
        "split(raw_line, ' ', 2)[1] AS pattern",
        "bigint(substring_index(raw_line, ' ', 1)) AS freq",
    )


def preview_patterns(
    keyed_corpus: Corpus, support: MinSupport = MinSupport()
) -> DataFrame:
    """Estimate each collection's candidate patterns and their `est_freq` from a random sample.

    Records must have a `row_key`. Only the sample is tokenized and mined. It is sized so that an itemset at minimum
    support has an expected count of 1,000, which puts a 25% error seven standard deviations away. Smaller collections
    are mined in full.
    """
    records = keyed_corpus.records
    sizes = prepare_lookup_table(
        records.groupBy("collection_id").agg(expr("count(*) AS collection_size"))
    )
    sample_fraction = lit(_PREVIEW_COUNT / support.share) / col("collection_size")
    sample = records.join(sizes, "collection_id").filter(
        uniform("row_key", "preview") < sample_fraction
    )
    return (
        mine_candidate_patterns(
            materialize(replace(keyed_corpus, records=sample).baskets()),
            support=support,
        )
        .join(sizes, "collection_id")
        .selectExpr(
            "collection_id",
            "pattern",
            "bigint(round(freq / n_records * collection_size)) AS est_freq",
        )
    )


class PatternTable:
    """Incrementally maintained frequent itemsets, stored in a folder together with each delivery's baskets."""

    def __init__(
        self, spark: SparkSession, folder: str, support: MinSupport = MinSupport()
    ):
        self._support = support
        self._baskets = VersionedTable(spark, f"{folder}/baskets", BASKETS)
        self._patterns = VersionedTable(
            spark, f"{folder}/patterns", f"{ITEMSETS}, old_freq bigint, status string"
        )

    def update(self, delivery_no: int, baskets: DataFrame) -> DataFrame:
        """Apply a delivery and return the previously or currently frequent itemsets, as in `update_itemsets`.

        Deliveries must be applied in ascending order. Idempotent: reapplying a delivery is a no-op.
        """
        applied_versions = self._patterns.numbers()
        if delivery_no in applied_versions:
            return self._patterns.read([delivery_no])
        if applied_versions and delivery_no < applied_versions[-1]:
            raise ValueError(
                f"delivery {delivery_no} comes after delivery {applied_versions[-1]} was added"
            )

        new_baskets = self._baskets.write(baskets, delivery_no)
        if applied_versions:
            changes = update_itemsets(
                self.current(),
                self._baskets.read(applied_versions),
                new_baskets,
                self._support,
            )
        else:
            itemsets = mining.frequent_itemsets(new_baskets, support=self._support)
            changes = itemsets.selectExpr("*", "0L AS old_freq", "'added' AS status")
        return self._patterns.write(changes, delivery_no)

    def current(self) -> DataFrame:
        """Return the itemsets that are frequent over all deliveries applied so far."""
        return (
            self._patterns.latest()
            .filter("status != 'dropped'")
            .drop("old_freq", "status")
        )
