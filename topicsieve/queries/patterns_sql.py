"""DuckDB reference SQL for the queries in `patterns`."""

from topicsieve.queries.shared_sql import SHARED_CTES, utc_date_sql, lowercase_words_sql


def _frequent_itemsets_ctes(
    name: str, baskets: str, keys: str = "collection_id", max_size: int | None = None
) -> str:
    """Build CTEs, ending in `name`, that mine frequent itemsets per group by recursively intersecting row ID lists."""
    return f"""
{name}_sizes AS (SELECT {keys}, count(*) AS n FROM {baskets} GROUP BY ALL),
{name}_terms AS MATERIALIZED (
    SELECT {keys}, n, term, list(row_no) AS term_holders
    FROM (SELECT {keys}, row_no, unnest(basket) AS term FROM {baskets}) JOIN {name}_sizes USING ({keys})
    GROUP BY ALL
    HAVING count(*) >= 8 AND 50 * count(*) >= n
),
{name}_grown AS (
    SELECT {keys}, n, [term] AS items, term_holders AS holders FROM {name}_terms
    UNION ALL
    SELECT * FROM (
        SELECT {keys}, n, list_append(items, term), list_intersect(holders, term_holders) AS common
        FROM {name}_grown JOIN {name}_terms USING ({keys}, n)
        WHERE term > items[-1] AND {f"len(items) < {max_size}" if max_size else "true"}
    )
    WHERE len(common) >= greatest(8, n / 50)
),
{name} AS (
    SELECT *, array_to_string(items, ' ') AS pattern, CAST(len(items) AS INTEGER) AS n_terms, len(holders) AS freq
    FROM {name}_grown
)"""


_RANKED_SELECT = """
SELECT collection_id, pattern, freq,
       row_number() OVER (PARTITION BY collection_id ORDER BY freq DESC, pattern DESC) AS pattern_rank
FROM mined
"""

RANKED_PATTERNS = (
    f"""{SHARED_CTES}, {_frequent_itemsets_ctes("mined", "tokens")} {_RANKED_SELECT}"""
)

PATTERN_COUNTS = f"SELECT collection_id, pattern, freq FROM ({RANKED_PATTERNS})"

RANKED_PAGE_PATTERNS = f"""{SHARED_CTES},
page_baskets AS MATERIALIZED (
    SELECT collection_id, row_number() OVER () AS row_no,
           list_filter(list_distinct({lowercase_words_sql("page_text")}), lambda w: NOT list_contains(stops, w)) AS basket
    FROM webpages JOIN collections USING (collection_id), stop_list
), {_frequent_itemsets_ctes("mined", "page_baskets", max_size=4)} {_RANKED_SELECT}"""

SHORTLIST = f"""{SHARED_CTES}, {_frequent_itemsets_ctes("mined", "tokens", max_size=4)}
SELECT collection_id,
       CAST(row_number() OVER (PARTITION BY collection_id ORDER BY freq DESC, pattern DESC) AS INTEGER)
           AS shortlist_rank,
       pattern, n_terms, freq, freq / n AS support
FROM mined
WHERE n_terms >= 2
QUALIFY shortlist_rank <= 20
"""

CLOSED_PATTERNS = f"""{SHARED_CTES}, {_frequent_itemsets_ctes("mined", "tokens")}
SELECT s.collection_id, s.pattern, s.n_terms, s.freq, count(larger.freq) = 0 AS is_maximal
FROM mined s
LEFT JOIN mined larger
    ON larger.collection_id = s.collection_id AND larger.n_terms > s.n_terms AND list_has_all(larger.items, s.items)
GROUP BY ALL
HAVING coalesce(max(larger.freq), 0) < s.freq
"""

PATTERN_LIFT = f"""{SHARED_CTES}, {_frequent_itemsets_ctes("mined", "tokens", max_size=4)},
elsewhere AS (
    SELECT m.collection_id, pattern, count(*) AS holders, count(DISTINCT t.collection_id) AS homes
    FROM mined m
    JOIN (SELECT collection_id, basket, unnest(basket) AS term FROM tokens) t ON term = items[1]
    WHERE t.collection_id <> m.collection_id AND list_has_all(basket, items)
    GROUP BY ALL
)
SELECT collection_id, pattern, freq, coalesce(e.holders, 0) AS other_freq, coalesce(homes, 0) AS n_other_collections,
       (freq / n) / ((other_freq + 1) / ((SELECT count(*) FROM records) - n + 1)) AS lift
FROM mined LEFT JOIN elsewhere e USING (collection_id, pattern)
WHERE n_terms >= 2
"""

RATED_PATTERNS = f"""{SHARED_CTES}, {_frequent_itemsets_ctes("mined", "tokens", max_size=4)},
judged AS (SELECT row_no, collection_id, verdict FROM records JOIN verdicts USING (record_id)),
rated AS (
    SELECT collection_id, pattern, freq, count(verdict) AS n_judged, count(*) FILTER (verdict = 1) AS n_relevant
    FROM (SELECT collection_id, pattern, freq, unnest(holders) AS row_no FROM mined WHERE n_terms >= 2)
    LEFT JOIN judged USING (collection_id, row_no)
    GROUP BY ALL
)
SELECT rated.*, coalesce(2 * n_relevant / nullif(n_judged + r, 0), 0) AS f1,
       row_number() OVER (PARTITION BY collection_id ORDER BY f1 DESC, freq DESC, pattern DESC) AS quality_rank
FROM rated LEFT JOIN (SELECT collection_id, sum(verdict) AS r FROM judged GROUP BY ALL) USING (collection_id)
"""

WEEKLY_PATTERNS = f"""{SHARED_CTES},
weekly AS (
    SELECT *, CAST(date_trunc('week', {utc_date_sql("collected_at")}) AS DATE) AS week_start
    FROM tokens
    WHERE collected_at IS NOT NULL
), {_frequent_itemsets_ctes("mined", "weekly", "collection_id, week_start", max_size=4)}
SELECT m.collection_id, m.week_start, m.pattern, m.freq, m.freq / m.n AS support, earlier.freq IS NULL AS is_new
FROM mined m
LEFT JOIN mined earlier
    ON earlier.collection_id = m.collection_id AND earlier.pattern = m.pattern AND earlier.week_start = m.week_start - 7
WHERE m.n_terms >= 2
"""

PATTERN_CHANGES = f"""{SHARED_CTES},
aged AS (
    SELECT *, epoch_us(delivered_at) <= (SELECT epoch_us(max(delivered_at)) FROM tweet_lines) - 604800000000 AS is_old
    FROM tokens
),
old_tokens AS (SELECT * FROM aged WHERE is_old), {_frequent_itemsets_ctes("earlier", "old_tokens")}, {_frequent_itemsets_ctes("later", "tokens")},
changes AS (
    SELECT collection_id, pattern, items,
           CASE WHEN earlier.freq IS NULL THEN 'added' WHEN later.freq IS NULL THEN 'dropped' ELSE 'kept' END AS status
    FROM earlier FULL JOIN later USING (collection_id, pattern, items)
)
SELECT collection_id, pattern, count(*) FILTER (is_old) AS old_freq, count(*) AS new_freq, status
FROM changes JOIN (SELECT collection_id, is_old, basket, unnest(basket) AS term FROM aged) USING (collection_id)
WHERE term = items[1] AND list_has_all(basket, items)
GROUP BY ALL
"""
