"""DuckDB reference SQL for the queries in `classifiers` that have a closed-form solution."""

from topicsieve.queries.shared_sql import SHARED_CTES

_CLASSES_CTE = """
classes AS (
    SELECT collection_id, sum(label) AS p, sum(1 - label) AS q FROM labelled GROUP BY ALL HAVING p > 0 AND q > 0
)"""

NAIVE_BAYES_LOG_ODDS = f"""{SHARED_CTES}, {_CLASSES_CTE},
uses AS (SELECT collection_id, row_no, label, unnest(terms) AS term FROM labelled),
likelihoods AS (
    SELECT collection_id, term,
           (a + 1) / (sum(a) OVER vocabulary + count(*) OVER vocabulary) AS if_positive,
           (b + 1) / (sum(b) OVER vocabulary + count(*) OVER vocabulary) AS if_negative
    FROM (SELECT collection_id, term, sum(label) AS a, sum(1 - label) AS b FROM uses GROUP BY ALL)
    WINDOW vocabulary AS (PARTITION BY collection_id)
),
evidence AS (
    SELECT row_no, sum(ln(if_positive / if_negative)) AS total
    FROM uses JOIN likelihoods USING (collection_id, term)
    GROUP BY ALL
)
SELECT collection_id, record_id, label, ln(p / q) + coalesce(total, 0) AS log_odds,
       CAST(log_odds > 1e-9 AS INTEGER) AS prediction
FROM labelled JOIN classes USING (collection_id) LEFT JOIN evidence USING (row_no)
"""

CENTROID_SIMILARITIES = f"""{SHARED_CTES}, {_CLASSES_CTE}
SELECT collection_id, record_id, label,
       coalesce(max(cosine) FILTER (side = 1), 0) AS positive_similarity,
       coalesce(max(cosine) FILTER (side = 0), 0) AS negative_similarity,
       CAST(positive_similarity - negative_similarity > 1e-9 AS INTEGER) AS prediction
FROM labelled JOIN classes USING (collection_id) LEFT JOIN cosines USING (row_no)
GROUP BY row_no, collection_id, record_id, label
"""
