"""DuckDB reference SQL for the queries in `words`."""

from topicsieve.queries.shared_sql import SHARED_CTES, utc_date_sql

WORD_FREQUENCIES = f"""{SHARED_CTES}
SELECT collection_id, word, CAST(sum(tf) AS BIGINT) AS n_occurrences, count(*) AS n_records, count(*) / n AS support,
       word IN (SELECT lower(word) FROM stop_words) AS is_stop_word
FROM word_counts JOIN collection_sizes USING (collection_id)
GROUP BY collection_id, word, n
"""

DAILY_GROWTH = f"""{SHARED_CTES},
dated AS (SELECT *, {utc_date_sql("delivered_at")} AS day FROM records),
id_days AS (SELECT collection_id, min(day) AS day FROM dated GROUP BY collection_id, record_id),
word_days AS (
    SELECT collection_id, min(day) AS day
    FROM (SELECT collection_id, day, unnest(words) AS word FROM dated)
    GROUP BY collection_id, word
),
days AS (
    SELECT collection_id, day AS delivery_day, n_records, coalesce(ids, 0) AS n_new_ids,
           coalesce(words, 0) AS n_new_words
    FROM (SELECT collection_id, day, count(*) AS n_records FROM dated GROUP BY ALL)
    LEFT JOIN (SELECT collection_id, day, count(*) AS ids FROM id_days GROUP BY ALL) USING (collection_id, day)
    LEFT JOIN (SELECT collection_id, day, count(*) AS words FROM word_days GROUP BY ALL) USING (collection_id, day)
)
SELECT *, CAST(sum(n_records) OVER so_far AS BIGINT) AS total_records,
       CAST(sum(n_new_ids) OVER so_far AS BIGINT) AS total_ids,
       CAST(sum(n_new_words) OVER so_far AS BIGINT) AS total_words
FROM days
WINDOW so_far AS (PARTITION BY collection_id ORDER BY delivery_day)
"""

TF_IDF = f"""{SHARED_CTES}
SELECT collection_id, record_id, word, tf, df, weight FROM word_weights
"""

TOP_TERMS_BY_CHI_SQUARE = f"""{SHARED_CTES},
classes AS (
    SELECT collection_id, sum(label) AS p, sum(1 - label) AS q FROM labelled GROUP BY ALL HAVING p > 0 AND q > 0
),
cells AS (
    SELECT collection_id, term, sum(label) AS a, sum(1 - label) AS b, p - a AS c, q - b AS d
    FROM (SELECT collection_id, label, unnest(basket) AS term FROM labelled) JOIN classes USING (collection_id)
    GROUP BY collection_id, term, p, q
),
tested AS (
    SELECT *, (a + b) * (c + d) * (a + c) * (b + d) AS divisor,
           CASE WHEN divisor = 0 THEN 0 ELSE (a + b + c + d) * (a * d - b * c) ** 2 / divisor END AS chi_square
    FROM cells
)
SELECT collection_id,
       CAST(row_number() OVER (PARTITION BY collection_id ORDER BY round(chi_square, 4) DESC, term) AS INTEGER)
           AS feature_rank,
       term, CAST(a AS BIGINT) AS n_positives, CAST(b AS BIGINT) AS n_negatives, chi_square
FROM tested
QUALIFY feature_rank <= 100
"""
