"""DuckDB reference SQL for the queries in `labels`."""

from topicsieve.queries.shared_sql import SHARED_CTES, normalize_pattern_sql

WEAK_LABELS = f"""{SHARED_CTES}
SELECT collection_id, record_id, label FROM labelled
"""

NEGATIVES = f"""{SHARED_CTES}
SELECT collection_id, record_id,
       array_to_string(list_filter(chosen, lambda w: NOT list_contains(terms, w)), ' ') AS lacking,
       CAST(len(list_intersect(chosen, terms)) AS INTEGER) AS n_held
FROM labelled
WHERE label = 0
"""

CLASS_COUNTS = f"""{SHARED_CTES}
SELECT collection_id, n AS n_records, p AS n_positives, p / n AS positive_fraction,
       CASE WHEN n > p THEN least(1, p / (n - p)) END AS balanced_fraction, p >= 5 AND n - p >= 5 AS trainable
FROM (SELECT collection_id, count(*) AS n, count(*) FILTER (label = 1) AS p FROM labelled GROUP BY ALL)
"""

REPRESENTATIVE_RECORDS = f"""{SHARED_CTES},
own AS (
    SELECT collection_id, label, record_id, coalesce(cosine, 0) AS similarity
    FROM labelled l LEFT JOIN cosines c ON c.row_no = l.row_no AND side = label
)
SELECT collection_id, label, CAST(row_number() OVER closest_first AS INTEGER) AS sample_rank, record_id, similarity
FROM own
WINDOW closest_first AS (PARTITION BY collection_id, label ORDER BY round(similarity, 9) DESC, record_id)
QUALIFY sample_rank <= 20
"""

LABEL_AGREEMENT = f"""{SHARED_CTES}
SELECT collection_id, label, count(*) AS n_records, count(verdict) AS n_judged,
       count(*) FILTER (verdict = label) AS n_agree, n_agree / nullif(n_judged, 0) AS agreement,
       agreement > 0.5 AS mostly_right
FROM labelled LEFT JOIN verdicts USING (record_id)
GROUP BY collection_id, label
"""

PATTERN_WORD_CHECKS = f"""{SHARED_CTES},
counted AS (
    SELECT collection_id, word, count(row_no) FILTER (list_contains(terms, word)) AS n_records,
           count(row_no) FILTER (list_has_all(terms, list_filter(chosen, lambda w: w <> word))) AS n_if_dropped
    FROM (SELECT *, unnest(chosen) AS word FROM chosen_patterns) LEFT JOIN tokens USING (collection_id)
    GROUP BY ALL
)
SELECT collection_id, word,
       CASE WHEN regexp_matches(word, '[^a-z0-9]') THEN 'bad_characters'
            WHEN length(word) < 3 THEN 'too_short'
            WHEN word IN (SELECT lower(word) FROM stop_words) THEN 'stop_word'
            WHEN n_records = 0 THEN 'absent'
            ELSE 'ok' END AS status,
       n_records, n_if_dropped
FROM counted
"""

POSITIVE_CONCENTRATION = f"""{SHARED_CTES}
SELECT collection_id, CAST(sum(n) AS BIGINT) AS n_positives, count(*) AS n_baskets,
       first(terms ORDER BY n DESC, terms) AS top_basket, max(n) AS top_count, max(n) / sum(n) AS top_share
FROM (
    SELECT collection_id, array_to_string(basket, ' ') AS terms, count(*) AS n
    FROM labelled
    WHERE label = 1
    GROUP BY collection_id, basket
)
GROUP BY collection_id
"""

CANDIDATE_COMPARISON = f"""{SHARED_CTES},
tried AS (
    SELECT candidate_id, collection_id, verdict,
           len(proposed) > 0 AND list_has_all(terms, proposed) AS hit,
           len(chosen) > 0 AND list_has_all(terms, chosen) AS chosen_hit
    FROM (SELECT *, {normalize_pattern_sql("pattern_words")} AS proposed FROM pattern_candidates)
    JOIN chosen_patterns USING (collection_id)
    LEFT JOIN tokens USING (collection_id)
    LEFT JOIN verdicts USING (record_id)
)
SELECT candidate_id, collection_id, count(*) FILTER (hit) AS n_matches,
       count(*) FILTER (hit AND NOT chosen_hit) AS n_gained, count(*) FILTER (chosen_hit AND NOT hit) AS n_lost,
       count(verdict) FILTER (hit) AS n_judged, count(*) FILTER (hit AND verdict = 1) AS n_relevant,
       n_relevant / nullif(n_judged, 0) AS match_precision,
       n_relevant / nullif(count(*) FILTER (verdict = 1), 0) AS match_recall
FROM tried
GROUP BY candidate_id, collection_id
"""

PATTERN_TRIALS = f"""{SHARED_CTES},
queue AS (
    SELECT collection_id, proposed,
           CAST(row_number() OVER (PARTITION BY collection_id ORDER BY candidate_id NULLS FIRST) AS INTEGER) AS round_no
    FROM (
        SELECT collection_id, NULL AS candidate_id, chosen AS proposed FROM chosen_patterns
        UNION ALL
        SELECT collection_id, candidate_id, {normalize_pattern_sql("pattern_words")} FROM pattern_candidates
    )
    WHERE len(proposed) > 0
),
tries AS (
    SELECT collection_id, round_no, array_to_string(proposed, ' ') AS pattern,
           count(*) FILTER (list_has_all(terms, proposed)) AS n_positives,
           avg(verdict) FILTER (list_has_all(terms, proposed)) AS positive_agreement,
           avg(1 - verdict) FILTER (NOT list_has_all(terms, proposed)) AS negative_agreement,
           coalesce(positive_agreement > 0.5 AND negative_agreement > 0.5, false) AS accepted
    FROM queue JOIN tokens USING (collection_id) LEFT JOIN verdicts USING (record_id)
    GROUP BY collection_id, round_no, proposed
)
SELECT * FROM tries t
WHERE NOT EXISTS (FROM tries e WHERE e.collection_id = t.collection_id AND e.round_no < t.round_no AND e.accepted)
"""
