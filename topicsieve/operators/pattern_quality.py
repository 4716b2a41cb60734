"""Evaluate how well a pattern labels its collection, using match statistics and human relevance judgments."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    count_if,
    desc,
    expr,
    row_number,
    try_divide,
    when,
)

from topicsieve.functions import text
from topicsieve.operators import mining
from topicsieve.operators.baskets import Shards
from topicsieve.operators.labeling import catalog_patterns
from topicsieve.operators.ordering import with_row_number
from topicsieve.operators.patterns import mine_candidate_patterns
from topicsieve.operators.records import join_catalog, filter_by_catalog
from topicsieve.runtime.scratch import materialize
from topicsieve.runtime.sizing import broadcast_if_small

_VERDICT_CONDITIONS = {"n_judged": "verdict IS NOT NULL", "n_relevant": "verdict = 1"}


def check_patterns(
    baskets: DataFrame, catalog: DataFrame, stop_words: Collection[str]
) -> DataFrame:
    """Validate each catalog pattern word, reporting its status, record count and the pattern's matches without it."""
    patterns = catalog_patterns(catalog)
    counts_by_missing_words = (
        join_catalog(baskets, patterns)
        .groupBy("collection_id", expr("array_except(pattern, basket) AS lacking"))
        .agg(expr("sum(copies) AS n"))
    )
    status = (
        when(expr("word RLIKE '[^a-z0-9]'"), "bad_characters")
        .when(expr("length(word) < 3"), "too_short")
        .when(text.is_stop_word("word", stop_words), "stop_word")
        .when(expr("n_records = 0"), "absent")
        .otherwise("ok")
    )
    return (
        patterns.selectExpr("collection_id", "explode(pattern) AS word")
        .join(counts_by_missing_words, "collection_id", "left")
        .groupBy("collection_id", "word")
        .agg(
            expr("sum(if(NOT array_contains(lacking, word), n, 0)) AS n_records"),
            expr(
                "sum(if(size(array_remove(lacking, word)) = 0, n, 0)) AS n_if_dropped"
            ),
        )
        .select(
            "collection_id", "word", status.alias("status"), "n_records", "n_if_dropped"
        )
    )


def basket_concentration(positive_baskets: DataFrame) -> DataFrame:
    """Compute the most frequent basket's share of each collection's positive class."""
    return (
        positive_baskets.groupBy(
            "collection_id", text.join_tokens("basket").alias("basket")
        )
        .agg(expr("count(*) AS n"))
        .groupBy("collection_id")
        .agg(
            expr("sum(n) AS n_positives"),
            expr("count(*) AS n_baskets"),
            expr("min(struct(-n, basket)).basket AS top_basket"),
            expr("max(n) AS top_count"),
            expr("max(n) / sum(n) AS top_share"),
        )
    )


def compare_candidates(
    judged_baskets: DataFrame, candidates: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute the positives each candidate pattern would gain and lose, and its precision and recall on `verdict`."""
    candidate_itemsets = _candidate_itemsets(candidates, catalog)
    baskets = join_catalog(judged_baskets, catalog_patterns(catalog)).withColumn(
        "chosen", expr("size(pattern) > 0") & text.contains_all("basket", "pattern")
    )
    return _count_matches(
        baskets,
        candidate_itemsets,
        {"n_matches": "true", "n_chosen": "chosen", **_VERDICT_CONDITIONS},
    ).selectExpr(
        "candidate_id",
        "collection_id",
        "n_matches",
        "n_matches - n_chosen AS n_gained",
        "all_n_chosen - n_chosen AS n_lost",
        "n_judged",
        "n_relevant",
        "try_divide(n_relevant, n_judged) AS match_precision",
        "try_divide(n_relevant, all_n_relevant) AS match_recall",
    )


def refine_patterns(
    judged_baskets: DataFrame, candidates: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Evaluate each collection's current pattern, then its candidates, until both classes exceed 50% agreement.

    All patterns are counted in one pass; rounds after the first accepted pattern are omitted from the result.
    """
    current_patterns = catalog.selectExpr(
        "CAST(NULL AS BIGINT) AS candidate_id", "collection_id", "pattern_words"
    )
    candidate_itemsets = _candidate_itemsets(
        current_patterns.unionByName(candidates), catalog
    ).filter("size(items) > 0")
    judged_negatives = expr("all_n_judged - n_judged")
    false_negatives = expr("all_n_relevant - n_relevant")
    agreement_cols = {
        "positive_agreement": try_divide("n_relevant", "n_judged"),
        "negative_agreement": try_divide(
            judged_negatives - false_negatives, judged_negatives
        ),
    }
    candidate_window = Window.partitionBy("collection_id").orderBy(
        asc_nulls_first("candidate_id")
    )
    return (
        _count_matches(
            judged_baskets,
            candidate_itemsets,
            {"n_positives": "true", **_VERDICT_CONDITIONS},
        )
        .filter("all_n_positives > 0")
        .withColumns(agreement_cols)
        .withColumn(
            "accepted",
            expr(
                "coalesce(positive_agreement > 0.5 AND negative_agreement > 0.5, false)"
            ),
        )
        .withColumns(
            {
                "round_no": row_number().over(candidate_window),
                "n_accepted": count_if("accepted").over(candidate_window),
                "pattern": text.join_tokens("items"),
            }
        )
        .filter("n_accepted = CAST(accepted AS INT)")
        .select(
            "collection_id",
            "round_no",
            "pattern",
            "n_positives",
            *agreement_cols,
            "accepted",
        )
    )


def rank_patterns_by_f1(
    judged_baskets: DataFrame, support: mining.MinSupport = mining.MinSupport()
) -> DataFrame:
    """Rank each collection's mined candidate patterns by their F1 score against `verdict`."""
    candidates = mine_candidate_patterns(judged_baskets, support=support)
    scored = _count_matches(
        judged_baskets.filter("verdict IS NOT NULL"), candidates, _VERDICT_CONDITIONS
    ).selectExpr(
        "collection_id",
        "pattern",
        "freq",
        "n_judged",
        "n_relevant",
        "coalesce(try_divide(2 * n_relevant, n_judged + all_n_relevant), 0D) AS f1",
    )
    return with_row_number(
        scored,
        ["collection_id"],
        [desc("f1"), desc("freq"), desc("pattern")],
        "quality_rank",
    )


def with_patterns(
    catalog: DataFrame, selected_patterns: DataFrame, keep_others: bool
) -> DataFrame:
    """Update the catalog from `selected_patterns`, clearing other collections' patterns unless `keep_others` is set."""
    fallback = "pattern_words" if keep_others else "array()"
    return (
        catalog.join(
            selected_patterns.select("collection_id", "pattern"),
            "collection_id",
            "left",
        )
        .withColumn("pattern_words", expr(f"coalesce(split(pattern, ' '), {fallback})"))
        .drop("pattern")
    )


def _candidate_itemsets(candidates: DataFrame, catalog: DataFrame) -> DataFrame:
    items = text.normalize_pattern("pattern_words").alias("items")
    return filter_by_catalog(candidates, catalog).select(
        "candidate_id", "collection_id", items
    )


def _count_matches(
    baskets: DataFrame, itemsets: DataFrame, conditions: Mapping[str, str]
) -> DataFrame:
    """Count the records meeting each condition among an itemset's matches and, as `all_<name>`, in its collection.

    The empty itemset provides the collection totals in the same pass. As a pattern, it matches nothing.
    """
    empty_itemsets = itemsets.selectExpr("collection_id", "array() AS items")
    itemsets_to_count = materialize(
        itemsets.select("collection_id", "items").union(empty_itemsets).distinct()
    )
    passthrough_cols = [
        column for column in ("verdict", "chosen") if column in baskets.columns
    ]
    counts = materialize(
        Shards.for_sets(baskets, itemsets_to_count, carried=passthrough_cols).count(
            itemsets_to_count, conditions
        )
    )
    totals = counts.filter("size(items) = 0").selectExpr(
        "collection_id", *(f"{name} AS all_{name}" for name in conditions)
    )
    return (
        itemsets.join(
            broadcast_if_small(counts.filter("size(items) > 0")),
            ["collection_id", "items"],
            "left",
        )
        .join(broadcast_if_small(totals), "collection_id", "left")
        .fillna(0, [*conditions, *(f"all_{name}" for name in conditions)])
    )
