"""Column expressions for parsing TSV lines, cleaning and tokenizing text, and processing token arrays."""

import re
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    explode,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    split,
)

# The characters with Unicode's White_Space property.
WHITE_SPACE = "".join(
    chr(code)
    for code in [*range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)

# A single regex pass matches mentions, URLs and words; only words are captured. In Java these classes are ASCII only.
_MENTION_PATTERN = r"@\p{Alnum}+"
_URL_PATTERN = r"\p{Alnum}(?>\w*)://\S+"
_WORD_PATTERN = r"(\p{Alnum}{3,})"

_CLEAN_WORD_PATTERN = re.compile("[a-z0-9]{3,}")
_N_UNROLLED_CHECKS = 4


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated only once per row.

    The optimizer otherwise inlines it into every filter and lambda that references the column. A single-element
    generator is not inlined, and still supports whole-stage codegen.
    """
    return explode(array(expr))


def split_tsv_line(line: Column | str) -> Column:
    """Trim leading and trailing whitespace from a line and split it on tabs."""
    return split(btrim(line, lit(WHITE_SPACE)), "\t")


def _extract_raw_tokens(text: Column | str) -> Column:
    """Extract words in their original case, with an empty string per mention or URL. Null text gives an empty array."""
    return regexp_extract_all(
        coalesce(text, lit("")),
        lit(f"{_MENTION_PATTERN}|{_URL_PATTERN}|{_WORD_PATTERN}"),
        1,
    )


def cleaned(text: Column | str) -> Column:
    """Remove mentions, URLs, punctuation, non-ASCII characters and tokens shorter than three characters."""
    return array_join(array_remove(_extract_raw_tokens(text), ""), " ")


def words(text: Column | str) -> Column:
    """Clean and tokenize text into lowercase words, preserving order and duplicates."""
    return array_remove(
        split(lower(array_join(_extract_raw_tokens(text), " ")), " "), ""
    )


def _is_stop_word_sql(word_expr: str, stop_words: Collection[str]) -> str:
    """Build a SQL stop word predicate. Only stop words that can survive cleaning are listed, so none need escaping."""
    in_list = ", ".join(
        f"'{word}'"
        for word in sorted(stop_words)
        if _CLEAN_WORD_PATTERN.fullmatch(word)
    )
    return f"{word_expr} IN ({in_list})" if in_list else "false"


def is_stop_word(word_col: str, stop_words: Collection[str]) -> Column:
    """Check whether a cleaned word is a stop word. `stop_words` must be lowercase."""
    return F.expr(_is_stop_word_sql(word_col, stop_words))


def remove_stop_words(tokens_col: str, stop_words: Collection[str]) -> Column:
    """Remove stop words from a token array, preserving order and duplicates. `stop_words` must be lowercase."""
    return F.expr(
        f"filter({tokens_col}, token -> NOT ({_is_stop_word_sql('token', stop_words)}))"
    )


def sorted_distinct(tokens: Column | str) -> Column:
    """Deduplicate tokens and sort them in ascending order, so that equal sets compare as equal arrays."""
    return sort_array(array_distinct(tokens))


def join_tokens(tokens: Column | str) -> Column:
    """Join tokens with single spaces."""
    return array_join(tokens, " ")


def normalize_pattern(pattern_col: str) -> Column:
    """Lowercase, deduplicate and sort a user-defined pattern. Null words are dropped and a null array becomes empty."""
    return sorted_distinct(
        F.expr(
            f"transform(array_compact(coalesce({pattern_col}, array())), token -> lower(token))"
        )
    )


def contains_all(tokens_col: str, items_col: str) -> Column:
    """Check whether the token array contains every item.

    The checks for the first few items are unrolled, which resolves nearly every row in generated code without
    building a hash set.
    """
    checks = [
        f"coalesce(array_contains({tokens_col}, get({items_col}, {i})), true)"
        for i in range(_N_UNROLLED_CHECKS)
    ]
    checks.append(
        f"(size({items_col}) <= {_N_UNROLLED_CHECKS} OR size(array_except({items_col}, {tokens_col})) = 0)"
    )
    return F.expr(" AND ".join(checks))


def make_bigrams(tokens_col: str) -> Column:
    """Build space-separated bigrams from adjacent tokens."""
    return F.expr(
        f"array_compact(transform({tokens_col}, (token, place) -> concat(token, ' ', get({tokens_col}, place + 1))))"
    )


def value_counts(sorted_col: str) -> Column:
    """Count occurrences of each value in a sorted array column in linear time, returning (`value`, `n`) structs."""
    next_differs = f"get({sorted_col}, place + 1) IS DISTINCT FROM item"
    run_ends = f"array_compact(transform({sorted_col}, (item, place) -> if({next_differs}, place, NULL)))"
    run_struct = f"named_struct('value', {sorted_col}[place], 'n', CAST(place - coalesce(get(ends, k - 1), -1) AS BIGINT))"
    return F.expr(
        f"transform(array({run_ends}), ends -> transform(ends, (place, k) -> {run_struct}))[0]"
    )
