"""Shared CTEs and expression builders for the DuckDB reference SQL. DuckDB skips unused CTEs."""

_TRIM_REGEX = r"^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$"
# Cleaning replaces mentions, special characters and URLs with spaces. Alternatives are tried in that order.
_NOISE_REGEX = r"@[A-Za-z0-9]+|[^A-Za-z0-9 ]|\w+://[^\t-\r ]+"


def split_fields_sql(line: str) -> str:
    return f"string_split(regexp_replace({line}, '{_TRIM_REGEX}', '', 'g'), chr(9))"


def tokenize_sql(text: str) -> str:
    return f"list_filter(string_split(regexp_replace({text}, '{_NOISE_REGEX}', ' ', 'g'), ' '), lambda p: length(p) > 2)"


def lowercase_words_sql(text: str) -> str:
    return f"list_transform({tokenize_sql(text)}, lambda p: lower(p))"


def normalize_pattern_sql(pattern_words: str) -> str:
    return f"list_sort(list_distinct(list_transform(coalesce({pattern_words}, []), lambda w: lower(w))))"


def join_tokens_sql(tokens: str) -> str:
    return f"coalesce(array_to_string({tokens}, ' '), '')"


def utc_date_sql(timestamp: str) -> str:
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def margins_sql(table: str) -> str:
    """Build SQL that adds `margin` and `probability` to `table`, which must have `row_no`, `words` and `model_id`."""
    return f"""
    SELECT p.*, m.intercept + coalesce(s.total, 0) AS margin, 1 / (1 + exp(least(-margin, 700))) AS probability
    FROM {table} p
    JOIN saved_models m USING (model_id)
    LEFT JOIN (
        SELECT row_no, model_id, sum(idf * coefficient ORDER BY word) AS total
        FROM (SELECT row_no, model_id, unnest(words) AS word FROM {table})
        JOIN (SELECT model_id, unnest(weights, recursive := true) FROM saved_models) USING (model_id, word)
        GROUP BY ALL
    ) s USING (row_no, model_id)"""


SHARED_CTES = rf"""
WITH RECURSIVE
split_lines AS (SELECT *, {split_fields_sql("raw_line")} AS fields FROM tweet_lines),
records AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, collection_id, collection_name, collected_at, delivered_at,
           fields[1] AS record_id, fields[2] AS raw_text, {lowercase_words_sql("fields[2]")} AS words
    FROM split_lines JOIN collections USING (collection_id)
    WHERE len(fields) = 2
),
stop_list AS (SELECT coalesce(list(lower(word)), []) AS stops FROM stop_words),
tokens AS (
    SELECT *, list_sort(list_distinct(terms)) AS basket
    FROM (SELECT records.*, list_filter(words, lambda w: NOT list_contains(stops, w)) AS terms FROM records, stop_list)
),
chosen_patterns AS (SELECT collection_id, {normalize_pattern_sql("pattern_words")} AS chosen FROM collections),
labelled AS (
    SELECT *, CAST(list_has_all(terms, chosen) AS INTEGER) AS label
    FROM tokens JOIN chosen_patterns USING (collection_id)
    WHERE len(chosen) > 0
),
collection_sizes AS (SELECT collection_id, count(*) AS n FROM records GROUP BY ALL),
word_counts AS (
    SELECT collection_id, row_no, record_id, word, count(*) AS tf
    FROM (SELECT collection_id, row_no, record_id, unnest(words) AS word FROM records)
    GROUP BY ALL
),
word_weights AS (
    SELECT *, tf * ln((n + 1) / (df + 1)) AS weight
    FROM (SELECT *, count(*) OVER (PARTITION BY collection_id, word) AS df FROM word_counts)
    JOIN collection_sizes USING (collection_id)
),
unit_weights AS (
    SELECT w.collection_id, row_no, label, word, weight / sqrt(sum(weight * weight) OVER (PARTITION BY row_no)) AS unit
    FROM word_weights w JOIN labelled USING (row_no)
    WHERE weight > 0
),
centroids AS (
    SELECT collection_id, label AS side, word,
           total / sqrt(sum(total * total) OVER (PARTITION BY collection_id, label)) AS direction
    FROM (SELECT collection_id, label, word, sum(unit) AS total FROM unit_weights GROUP BY ALL)
),
cosines AS (
    SELECT row_no, side, sum(unit * direction) AS cosine
    FROM unit_weights JOIN centroids USING (collection_id, word)
    GROUP BY ALL
),
verdicts AS (
    SELECT record_id, CAST(avg(relevant) > 0.5 AS INTEGER) AS verdict
    FROM judgments
    WHERE relevant IN (0, 1)
    GROUP BY record_id
    HAVING avg(relevant) <> 0.5
),
saved_scores AS (
    SELECT regexp_extract(file_name, '_([^_]+)_', 1) AS collection_id, file_name[1:15] AS run, fields[1] AS record_id,
           TRY_CAST(fields[2] AS DOUBLE) AS probability
    FROM (SELECT file_name, {split_fields_sql("raw_line")} AS fields FROM score_lines)
    WHERE regexp_matches(file_name, '^[0-9]{{8}}-[0-9]{{6}}_[^_]+_')
      AND len(fields) = 2
      AND regexp_full_match(fields[2], '[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
      AND probability BETWEEN 0 AND 1
),
current_scores AS (
    SELECT *, CAST(probability > 0.5 AS INTEGER) AS prediction,
           count(DISTINCT run) OVER (PARTITION BY collection_id, record_id) AS n_runs
    FROM saved_scores
    QUALIFY row_number() OVER (PARTITION BY collection_id, record_id ORDER BY run DESC, probability DESC) = 1
),
winning_scores AS (
    SELECT record_id, run, probability
    FROM saved_scores
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY run DESC, probability DESC) = 1
),
judged_scores AS (SELECT * FROM current_scores JOIN verdicts USING (record_id)),
newest_models AS (
    SELECT collection_id, model_id
    FROM saved_models
    QUALIFY row_number() OVER (PARTITION BY collection_id ORDER BY trained_at DESC, model_id DESC) = 1
),
records_with_model AS (SELECT * FROM records JOIN newest_models USING (collection_id)),
scored_records AS ({margins_sql("records_with_model")}
)"""
