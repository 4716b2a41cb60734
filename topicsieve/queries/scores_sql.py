"""DuckDB reference SQL for the queries in `scores`."""

from topicsieve.queries.shared_sql import SHARED_CTES

SAVED_SCORES = f"""{SHARED_CTES} SELECT * FROM saved_scores"""

CURRENT_SCORES = f"""{SHARED_CTES}
SELECT collection_id, record_id, run, probability, prediction, n_runs FROM current_scores
"""

HISTOGRAMS = f"""{SHARED_CTES},
ranges AS (SELECT collection_id, run, min(probability) AS lo, max(probability) AS hi FROM saved_scores GROUP BY ALL),
binned AS (
    SELECT collection_id, run, probability,
           CASE WHEN lo = hi THEN 6 ELSE least(10, floor(10 * (probability - lo) / (hi - lo)) + 1) END AS bin
    FROM saved_scores JOIN ranges USING (collection_id, run)
),
bins AS (
    SELECT collection_id, run, unnest(range(1, 11)) AS bin,
           CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS low, CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS high
    FROM ranges
)
SELECT collection_id, run, CAST(bin AS INTEGER) AS bin_no, low + (bin - 1) * (high - low) / 10 AS bin_low,
       low + bin * (high - low) / 10 AS bin_high, count(probability) AS n_scores
FROM bins LEFT JOIN binned USING (collection_id, run, bin)
GROUP BY ALL
"""

RELEVANT_SHARES = f"""{SHARED_CTES}
SELECT collection_id, collection_name, count(probability) AS n_scored,
       count(*) FILTER (probability > 0.5) AS n_relevant, n_relevant / nullif(n_scored, 0) AS relevant_share,
       avg(probability) AS mean_probability
FROM collections LEFT JOIN current_scores USING (collection_id)
GROUP BY collection_id, collection_name
"""

RUN_CHANGES = f"""{SHARED_CTES},
per_run AS (SELECT collection_id, run, record_id, max(probability) AS p FROM saved_scores GROUP BY ALL),
steps AS (
    SELECT collection_id, run, n, lag(run) OVER in_order AS previous_run, lag(n) OVER in_order AS previous_n
    FROM (SELECT collection_id, run, count(*) AS n FROM per_run GROUP BY ALL)
    WINDOW in_order AS (PARTITION BY collection_id ORDER BY run)
),
common AS (
    SELECT collection_id, a.run, b.run AS previous_run, a.p, b.p AS previous_p
    FROM per_run a JOIN per_run b USING (collection_id, record_id)
)
SELECT collection_id, run, previous_run, count(p) AS n_common, n - n_common AS n_added,
       previous_n - n_common AS n_removed, count(*) FILTER (p > 0.5 AND previous_p <= 0.5) AS n_now_relevant,
       count(*) FILTER (p <= 0.5 AND previous_p > 0.5) AS n_now_irrelevant, avg(abs(p - previous_p)) AS mean_abs_change
FROM steps LEFT JOIN common USING (collection_id, run, previous_run)
WHERE previous_run IS NOT NULL
GROUP BY collection_id, run, previous_run, n, previous_n
"""

CONFUSION_MATRIX = f"""{SHARED_CTES}
SELECT collection_id,
       count(*) FILTER (prediction = 1 AND verdict = 1) AS tp, count(*) FILTER (prediction = 1 AND verdict = 0) AS fp,
       count(*) FILTER (prediction = 0 AND verdict = 1) AS fn, count(*) FILTER (prediction = 0 AND verdict = 0) AS tn,
       (tp + tn) / count(*) AS accuracy, tp / nullif(tp + fp, 0) AS precision_score,
       tp / nullif(tp + fn, 0) AS recall_score, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM judged_scores
GROUP BY collection_id
"""

ROC_AUC = f"""{SHARED_CTES},
areas AS (
    SELECT collection_id, avg((sign(a.probability - b.probability) + 1) / 2) AS auc
    FROM judged_scores a JOIN judged_scores b USING (collection_id)
    WHERE a.verdict = 1 AND b.verdict = 0
    GROUP BY ALL
)
SELECT collection_id, count(*) FILTER (verdict = 1) AS n_relevant, count(*) FILTER (verdict = 0) AS n_irrelevant, auc
FROM judged_scores LEFT JOIN areas USING (collection_id)
GROUP BY ALL
"""

ROC_PR_CURVES = f"""{SHARED_CTES},
points AS (
    SELECT collection_id, threshold,
           count(*) FILTER (verdict = 1 AND probability >= threshold) AS tp, count(*) FILTER (verdict = 1) AS r,
           count(*) FILTER (verdict = 0 AND probability >= threshold) AS fp, count(*) FILTER (verdict = 0) AS i
    FROM (SELECT DISTINCT collection_id, probability AS threshold FROM judged_scores)
    JOIN judged_scores USING (collection_id)
    GROUP BY ALL
)
SELECT collection_id, row_number() OVER (PARTITION BY collection_id ORDER BY threshold DESC) AS point_no, threshold,
       tp, fp, tp / (tp + fp) AS precision_score, tp / nullif(r, 0) AS recall_score,
       fp / nullif(i, 0) AS false_positive_rate,
       row_number() OVER (PARTITION BY collection_id ORDER BY tp / (tp + fp + r) DESC, threshold DESC) = 1 AS is_best
FROM points
"""

PREDICTIONS_BY_LABEL = f"""{SHARED_CTES}
SELECT collection_id, count(*) FILTER (prediction = 1 AND label = 1) AS n_both,
       count(*) FILTER (prediction = 1 AND label = 0) AS n_model_only,
       count(*) FILTER (prediction = 0 AND label = 1) AS n_pattern_only,
       count(*) FILTER (prediction = 0 AND label = 0) AS n_neither, count(*) - count(prediction) AS n_unscored,
       n_model_only / nullif(n_both + n_model_only, 0) AS beyond_pattern_share
FROM labelled LEFT JOIN current_scores USING (collection_id, record_id)
GROUP BY collection_id
"""

RELEVANT_RECORDS = f"""{SHARED_CTES}
SELECT collection_id, record_id, raw_text, run, probability
FROM records JOIN current_scores USING (collection_id, record_id)
WHERE probability > 0.5
"""
