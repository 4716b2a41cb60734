"""Operations on the keyed documents table shared with the search index, and on its `relevance` column."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr, lit

from topicsieve.functions.scores import is_relevant

# Absolute tolerance for comparing a stored relevance with a score.
SYNC_TOLERANCE = 1e-9


def upsert_relevance(documents: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` (one `run` and `probability` per record id) into `documents`, and add an `outcome` column.

    Each document tracks the `run` that produced its relevance and ignores updates from older runs, so updates are
    idempotent and order-independent. Extra columns in `updates` are passed through.
    """
    should_update = "new_run IS NOT NULL AND (run IS NULL OR new_run > run OR (new_run = run AND probability > relevance))"
    outcome = "CASE WHEN stored IS NULL THEN 'inserted' WHEN new_run IS NULL THEN 'kept' ELSE 'updated' END"
    return (
        documents.withColumn("stored", lit(True))
        .join(updates.withColumnRenamed("run", "new_run"), "record_id", "full")
        .withColumns(
            {
                "relevance": expr(f"if({should_update}, probability, relevance)"),
                "run": expr(f"if({should_update}, new_run, run)"),
                "outcome": expr(outcome),
            }
        )
        .drop("stored", "new_run", "probability")
    )


def documents_to_records(documents: DataFrame) -> DataFrame:
    """Convert documents with non-null text to the records schema."""
    return documents.filter("doc_text IS NOT NULL").selectExpr(
        "collection_id", "record_id", "doc_text AS raw_text"
    )


def relevance_facets(documents: DataFrame) -> DataFrame:
    """Count relevant, irrelevant and unscored documents by collection and type, by collection, and overall."""
    relevant = is_relevant("relevance")
    type_stats = documents.groupBy("collection_id", "doc_type").agg(
        count_if(relevant).alias("n_relevant"),
        count_if(~relevant).alias("n_irrelevant"),
        expr("count_if(relevance IS NULL) AS n_unscored"),
        expr("sum(relevance) AS relevance"),
    )
    metrics = [
        *(
            expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in ("n_relevant", "n_irrelevant", "n_unscored")
        ),
        expr(
            "try_divide(sum(relevance), sum(n_relevant + n_irrelevant)) AS mean_relevance"
        ),
    ]

    def aggregate_level(level: str, *keys: str) -> DataFrame:
        return (
            type_stats.groupBy(*keys)
            .agg(*metrics)
            .selectExpr(f"'{level}' AS facet_level", "*")
        )

    return (
        aggregate_level("type", "collection_id", "doc_type")
        .unionByName(
            aggregate_level("collection", "collection_id"), allowMissingColumns=True
        )
        .unionByName(aggregate_level("all"), allowMissingColumns=True)
    )


def reconcile_scores(documents: DataFrame, current_scores: DataFrame) -> DataFrame:
    """Count the current scores that are up to date, stale, unset or missing in `documents`, per collection."""
    score_matches = f"abs(relevance - probability) <= {SYNC_TOLERANCE}D"
    return (
        current_scores.join(
            documents.selectExpr("record_id", "relevance", "true AS stored"),
            "record_id",
            "left",
        )
        .groupBy("collection_id")
        .agg(
            expr("max(run) AS last_run"),
            expr(f"count_if({score_matches}) AS n_current"),
            expr(f"count_if(NOT {score_matches}) AS n_stale"),
            expr("count_if(stored AND relevance IS NULL) AS n_unset"),
            expr("count_if(stored IS NULL) AS n_missing"),
        )
        .withColumn("in_sync", expr("n_stale + n_unset + n_missing = 0"))
    )
