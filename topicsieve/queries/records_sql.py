"""DuckDB reference SQL for the queries in `records`."""

from topicsieve.queries.shared_sql import SHARED_CTES, tokenize_sql, join_tokens_sql

CATALOG_ENTRIES = f"""
SELECT collection_id, collection_name, collection_type,
       CASE WHEN pattern_words IS NOT NULL THEN {join_tokens_sql("pattern_words")} END AS pattern_text,
       CAST(coalesce(list_count(pattern_words), 0) AS INTEGER) AS n_words
FROM collections
"""

FOLDER_SIZES = f"""{SHARED_CTES}
SELECT collection_id,
       CASE WHEN count(collection_name) = 0 THEN 'unlisted' WHEN count(raw_line) = 0 THEN 'missing' ELSE 'loaded' END
           AS status,
       count(raw_line) AS n_lines,
       count(*) FILTER (len(fields) = 2) AS n_records,
       count(DISTINCT fields[1]) FILTER (len(fields) = 2) AS n_ids
FROM split_lines FULL JOIN collections USING (collection_id)
GROUP BY collection_id
"""

COLLECTIONS_WITHOUT_RECORDS = f"""{SHARED_CTES}
SELECT collection_id, collection_name FROM collections ANTI JOIN records USING (collection_id)
"""

RECORDS = f"""{SHARED_CTES}
SELECT collection_id, collection_name, record_id, raw_text FROM records
"""

MALFORMED_LINES = f"""{SHARED_CTES}
SELECT collection_id, raw_line, CAST(CASE WHEN fields = [''] THEN 0 ELSE len(fields) END AS INTEGER) AS n_fields,
       CASE WHEN n_fields = 0 THEN 'blank' WHEN n_fields = 1 THEN 'one_field' ELSE 'extra_fields' END AS reason
FROM split_lines JOIN collections USING (collection_id)
WHERE len(fields) <> 2
"""

CLEANED_TEXTS = f"""{SHARED_CTES}
SELECT collection_id, record_id, {join_tokens_sql(tokenize_sql("raw_text"))} AS clean_text FROM records
"""

TOKENS = f"""{SHARED_CTES}
SELECT collection_id, record_id, {join_tokens_sql("words")} AS words, {join_tokens_sql("terms")} AS terms, {join_tokens_sql("basket")} AS basket
FROM tokens
"""
