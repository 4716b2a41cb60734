"""DuckDB reference SQL for the queries in `documents`."""

from topicsieve.queries.shared_sql import SHARED_CTES, margins_sql, lowercase_words_sql

STORE_AFTER_IMPORT = f"""{SHARED_CTES}
SELECT record_id, collection_id, doc_type, doc_text, coalesce(probability, relevance) AS relevance,
       CASE WHEN d.record_id IS NULL THEN 'inserted' WHEN run IS NULL THEN 'kept' ELSE 'updated' END AS outcome
FROM document_store d FULL JOIN winning_scores USING (record_id)
"""

STORE_AFTER_BACKFILL = f"""{SHARED_CTES},
due AS (
    SELECT record_id AS row_no, model_id, {lowercase_words_sql("doc_text")} AS words
    FROM document_store JOIN newest_models USING (collection_id)
    WHERE relevance IS NULL AND doc_text IS NOT NULL
)
SELECT record_id, collection_id, coalesce(probability, relevance) AS relevance, row_no IS NOT NULL AS newly_scored
FROM document_store LEFT JOIN ({margins_sql("due")}) ON row_no = record_id
"""

FACETS = """
SELECT CASE grouping(collection_id, doc_type) WHEN 0 THEN 'type' WHEN 1 THEN 'collection' ELSE 'all' END AS facet_level,
       collection_id, doc_type, count(*) FILTER (relevance > 0.5) AS n_relevant,
       count(*) FILTER (relevance <= 0.5) AS n_irrelevant, count(*) - count(relevance) AS n_unscored,
       avg(relevance) AS mean_relevance
FROM document_store
GROUP BY ROLLUP (collection_id, doc_type)
"""

IMPORT_AUDIT = f"""{SHARED_CTES}
SELECT s.collection_id, max(run) AS last_run, count(*) FILTER (abs(relevance - probability) <= 1e-9) AS n_current,
       count(relevance) - n_current AS n_stale, count(d.record_id) - count(relevance) AS n_unset,
       count(*) - count(d.record_id) AS n_missing, n_current = count(*) AS in_sync
FROM current_scores s LEFT JOIN document_store d ON d.record_id = s.record_id
GROUP BY s.collection_id
"""
