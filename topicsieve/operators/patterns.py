"""Reports on mined itemsets that help users choose a collection's pattern."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, explode, expr, lag, lit, size

from topicsieve.functions import text
from topicsieve.operators import mining
from topicsieve.operators.baskets import (
    COLLECTION_KEYS,
    Shards,
    count_itemsets,
    group_sizes,
)
from topicsieve.operators.mining import MinSupport
from topicsieve.operators.ordering import with_row_number, top_n_per_group
from topicsieve.runtime.scratch import materialize
from topicsieve.runtime.sizing import collect_small, create_local_dataframe

# A single term is too broad to identify an event, and more than four match too few records.
MIN_CANDIDATE_TERMS = 2
MAX_CANDIDATE_TERMS = 4
SHORTLIST_LENGTH = 20


def with_pattern_columns(itemsets: DataFrame) -> DataFrame:
    """Add `pattern`, the items joined by spaces, and `n_terms`."""
    return itemsets.withColumns(
        {"pattern": text.join_tokens("items"), "n_terms": size("items")}
    )


def choices(itemsets: DataFrame) -> DataFrame:
    """Filter itemsets to the size range of candidate patterns and add the pattern columns."""
    return with_pattern_columns(
        itemsets.filter(
            f"size(items) BETWEEN {MIN_CANDIDATE_TERMS} AND {MAX_CANDIDATE_TERMS}"
        )
    )


def mine_candidate_patterns(
    baskets: DataFrame,
    keys: tuple[str, ...] = COLLECTION_KEYS,
    support: MinSupport = MinSupport(),
) -> DataFrame:
    """Mine candidate patterns without generating itemsets longer than `MAX_CANDIDATE_TERMS`."""
    return choices(
        mining.frequent_itemsets(baskets, keys, support, MAX_CANDIDATE_TERMS)
    )


def top_candidate_patterns(
    baskets: DataFrame, n: int = SHORTLIST_LENGTH, support: MinSupport = MinSupport()
) -> DataFrame:
    """Mine only the top `n` candidate patterns of each collection."""
    return mining.top_itemsets(baskets, n, MAX_CANDIDATE_TERMS, support=support)


def rank_patterns(itemsets: DataFrame) -> DataFrame:
    """Rank each collection's itemsets by `freq`, then by `pattern`, both descending."""
    return with_row_number(
        with_pattern_columns(itemsets),
        COLLECTION_KEYS,
        [desc("freq"), desc("pattern")],
        "pattern_rank",
    )


def shortlist_patterns(
    itemsets: DataFrame, length: int = SHORTLIST_LENGTH
) -> DataFrame:
    """Return the most frequent candidate patterns of each collection."""
    order_by = [desc("freq"), desc("pattern")]
    return top_n_per_group(
        choices(itemsets), COLLECTION_KEYS, order_by, length, "shortlist_rank"
    ).selectExpr(
        "collection_id",
        "shortlist_rank",
        "pattern",
        "n_terms",
        "freq",
        "freq / n_records AS support",
    )


def closed_patterns(
    baskets: DataFrame, support: MinSupport = MinSupport()
) -> DataFrame:
    """Return each collection's closed frequent itemsets as patterns."""
    closed = with_pattern_columns(mining.closed_itemsets(baskets, support=support))
    return closed.select("collection_id", "pattern", "n_terms", "freq", "is_maximal")


def distinctive_patterns(
    baskets: DataFrame, support: MinSupport = MinSupport()
) -> DataFrame:
    """Return each collection's candidate patterns with their frequency in, and `lift` over, all other collections."""
    candidates = mine_candidate_patterns(baskets, support=support)
    collection_sizes = dict(collect_small(group_sizes(baskets)))
    all_collection_ids = explode(
        lit(list(collection_sizes)).cast("array<string>")
    ).alias("collection_id")
    global_counts = (
        count_itemsets(
            baskets,
            materialize(
                candidates.select("items")
                .distinct()
                .select(all_collection_ids, "items")
            ),
        )
        .groupBy("items")
        .agg(
            expr("sum(freq) AS total_freq"), expr("count(*) - 1 AS n_other_collections")
        )
    )
    return candidates.join(global_counts.hint("merge"), "items").selectExpr(
        "collection_id",
        "pattern",
        "freq",
        "total_freq - freq AS other_freq",
        "n_other_collections",
        f"(freq / n_records) / ((total_freq - freq + 1) / ({sum(collection_sizes.values())}L - n_records + 1)) AS lift",
    )


def weekly_patterns(
    baskets: DataFrame, support: MinSupport = MinSupport()
) -> DataFrame:
    """Mine candidate patterns per collection and `week_start`; `is_new` flags those not frequent the previous week."""
    week_window = Window.partitionBy("collection_id", "pattern").orderBy("week_start")
    return (
        mine_candidate_patterns(baskets, ("collection_id", "week_start"), support)
        .withColumn("last_frequent", lag("week_start").over(week_window))
        .selectExpr(
            "collection_id",
            "week_start",
            "pattern",
            "freq",
            "freq / n_records AS support",
            "NOT last_frequent <=> date_sub(week_start, 7) AS is_new",
        )
    )


def greedy_set_cover(
    baskets: DataFrame, max_patterns: int = 10, support: MinSupport = MinSupport()
) -> DataFrame:
    """Iteratively select the candidate pattern that matches the most uncovered records.

    Each round counts candidate matches among the uncovered records for all collections at once.
    """
    candidates = mine_candidate_patterns(baskets, support=support)
    shards = Shards.for_sets(baskets, candidates)
    selected_patterns: list[dict] = []
    for round_no in range(1, max_patterns + 1):
        counts = shards.count(candidates, {"n_new": "true"})
        best = counts.groupBy("collection_id").agg(
            expr("max(struct(n_new, items)) AS best")
        )
        best = materialize(best.select("collection_id", "best.*"))
        if not (rows := collect_small(best)):
            break
        selected_patterns += [{"round_no": round_no, **row.asDict()} for row in rows]
        shards = shards.without_holders(best)

    schema = "collection_id string, round_no int, items array<string>, n_new bigint"
    return (
        with_pattern_columns(
            create_local_dataframe(baskets.sparkSession, selected_patterns, schema)
        )
        .join(shards.sizes, "collection_id")
        .withColumn(
            "n_covered",
            F.sum("n_new").over(
                Window.partitionBy("collection_id").orderBy("round_no")
            ),
        )
        .selectExpr(
            "collection_id",
            "round_no",
            "pattern",
            "n_new",
            "n_covered",
            "n_covered / n_records AS coverage",
        )
    )
