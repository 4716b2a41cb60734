"""DuckDB reference SQL for the final results of the queries in `streams`, computed over the full tables."""

from topicsieve.queries import labels_sql, patterns_sql, scores_sql
from topicsieve.queries.shared_sql import SHARED_CTES, join_tokens_sql, utc_date_sql

INGESTED_RECORDS = f"""{SHARED_CTES}
SELECT collection_id, record_id, {utc_date_sql("delivered_at")} AS delivery_day, {join_tokens_sql("words")} AS words,
       {join_tokens_sql("terms")} AS terms
FROM tokens
"""

CLASS_COUNTS = f"SELECT * EXCLUDE (balanced_fraction) FROM ({labels_sql.CLASS_COUNTS})"

SHORTLIST = f"SELECT collection_id, shortlist_rank, pattern, freq FROM ({patterns_sql.SHORTLIST})"

DAILY_RELEVANCE = f"""{SHARED_CTES}
SELECT collection_id, {utc_date_sql("collected_at")} AS collected_day, count(*) AS n_records,
       count(*) FILTER (probability > 0.5) AS n_relevant, n_relevant / n_records AS relevant_share,
       avg(probability) AS mean_probability
FROM scored_records
WHERE collected_at IS NOT NULL
GROUP BY collection_id, collected_day
"""

FIXED_BIN_HISTOGRAMS = f"""{SHARED_CTES}
SELECT collection_id, run, CAST(least(10, floor(10 * probability) + 1) AS INTEGER) AS bin_no, count(*) AS n_scores
FROM saved_scores
GROUP BY ALL
"""

STORE_AFTER_UPSERTS = f"""{SHARED_CTES}
SELECT record_id, collection_id, coalesce(probability, relevance) AS relevance, run
FROM document_store FULL JOIN winning_scores USING (record_id)
"""

CONFUSION = f"SELECT collection_id, tp, fp, fn, tn, accuracy FROM ({scores_sql.CONFUSION_MATRIX})"

RUN_LINE_COUNTS = f"""{SHARED_CTES}
SELECT collection_id, run, n_lines, coalesce(n_valid, 0) AS n_scores, n_lines - n_scores AS n_rejected,
       coalesce(n_newest, 0) AS n_current, coalesce(n_above_half, 0) AS n_relevant
FROM (
    SELECT regexp_extract(file_name, '_([^_]+)_', 1) AS collection_id, file_name[1:15] AS run, count(*) AS n_lines
    FROM score_lines
    WHERE regexp_matches(file_name, '^[0-9]{{8}}-[0-9]{{6}}_[^_]+_')
    GROUP BY ALL
)
NATURAL LEFT JOIN (SELECT collection_id, run, count(*) AS n_valid FROM saved_scores GROUP BY ALL)
NATURAL LEFT JOIN (
    SELECT collection_id, run, count(*) AS n_newest, count(*) FILTER (prediction = 1) AS n_above_half
    FROM current_scores
    GROUP BY ALL
)
"""

STORE_AFTER_SCORING = f"""{SHARED_CTES}
SELECT record_id, collection_id, coalesce(best, relevance) AS relevance, coalesce(n, 0) AS n_scores
FROM document_store
FULL JOIN (SELECT record_id, max(probability) AS best, count(*) AS n FROM scored_records GROUP BY ALL) USING (record_id)
"""
