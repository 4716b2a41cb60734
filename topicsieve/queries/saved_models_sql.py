"""DuckDB reference SQL for the queries in `saved_models`."""

from topicsieve.queries.shared_sql import SHARED_CTES, margins_sql

RECORD_SCORES = f"""{SHARED_CTES}
SELECT collection_id, record_id, model_id, probability, CAST(probability > 0.5 AS INTEGER) AS prediction
FROM scored_records
"""

PROBABILITIES = f"SELECT collection_id, record_id, probability FROM ({RECORD_SCORES})"

NEW_RECORD_SCORES = (
    f"""{RECORD_SCORES} ANTI JOIN saved_scores USING (collection_id, record_id)"""
)

MODEL_EVALUATIONS = f"""{SHARED_CTES},
pairs AS (
    SELECT row_no, words, model_id, verdict
    FROM records JOIN verdicts USING (record_id) JOIN saved_models USING (collection_id)
),
margins AS (SELECT model_id, verdict, round(margin, 6) AS margin FROM ({margins_sql("pairs")})),
areas AS (
    SELECT model_id, avg(CASE WHEN a.margin > b.margin THEN 1 WHEN a.margin = b.margin THEN 0.5 ELSE 0 END) AS auc
    FROM margins a JOIN margins b USING (model_id)
    WHERE a.verdict = 1 AND b.verdict = 0
    GROUP BY ALL
)
SELECT model_id, collection_id, (SELECT count(*) FROM margins WHERE margins.model_id = m.model_id) AS n_judged, auc,
       auc IS NOT NULL AND row_number() OVER best_first = 1 AS is_best
FROM saved_models m JOIN collections USING (collection_id) LEFT JOIN areas USING (model_id)
WINDOW best_first AS (PARTITION BY collection_id ORDER BY auc DESC NULLS LAST, trained_at DESC, model_id DESC)
"""

BEST_COLLECTIONS = f"""{SHARED_CTES},
pairs AS (
    SELECT row_no, records.collection_id, record_id, words, model_id, models.collection_id AS owner
    FROM records, (FROM newest_models SEMI JOIN collections USING (collection_id)) models
)
SELECT collection_id, record_id,
       first(owner ORDER BY round(margin, 6) DESC, owner) AS best_collection,
       first(probability ORDER BY round(margin, 6) DESC, owner) AS best_probability,
       max(probability) FILTER (owner = collection_id) AS own_probability,
       best_collection <> collection_id AND best_probability > 0.5 AS misfiled
FROM ({margins_sql("pairs")})
GROUP BY row_no, collection_id, record_id
"""
