"""DuckDB equivalents of the queries that can be expressed in SQL."""

CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
), split AS MATERIALIZED (
    SELECT is_item, id, row_number() OVER () AS row_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM split WHERE is_item AND len(words) > 0
), placed AS MATERIALIZED (
    SELECT is_item, id, row_no, n_words, unnest(range(n_words)) AS first, unnest(words) AS word
    FROM (SELECT *, len(words) AS n_words FROM split)
), passages AS MATERIALIZED (
    SELECT is_item, id, row_no, width, first, string_agg(word, ' ') OVER (
        PARTITION BY row_no, width ORDER BY first ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING) AS passage
    FROM placed, widths
    WHERE NOT is_item OR width = least(n_words, 13)
    QUALIFY first + width <= n_words
), covered AS (
    SELECT doc.row_no, item.id::VARCHAR AS item_id, unnest(range(doc.first, doc.first + doc.width)) AS place
    FROM passages doc JOIN passages item USING (passage)
    WHERE item.is_item AND NOT doc.is_item
), hits AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM covered GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (row_no)
WHERE NOT is_item
"""
