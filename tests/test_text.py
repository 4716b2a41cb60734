"""Tests for text parsing, cleaning and tokenization. The texts are synthetic."""

import string
from collections import Counter
from itertools import pairwise

import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import explode

from tests.support import table, collect_sorted_tuples
from topicsieve.functions import hashing, text
from topicsieve.operators import features, records
from topicsieve.sources.stop_words import load_english_stop_words

LETTERS_AND_DIGITS = string.ascii_letters + string.digits


def reference_clean_text(raw: str) -> str:
    """Clean text character by character, as a reference implementation without regular expressions."""

    def skip_while(position: int, predicate) -> int:
        while position < len(raw) and predicate(raw[position]):
            position += 1
        return position

    cleaned, position = "", 0
    while position < len(raw):
        scheme_end = skip_while(position, (LETTERS_AND_DIGITS + "_").__contains__)
        url_end = skip_while(scheme_end + 3, lambda char: char not in string.whitespace)
        if raw[position] == "@":
            cleaned, position = cleaned + " ", skip_while(
                position + 1, LETTERS_AND_DIGITS.__contains__
            )
        elif raw[position] not in LETTERS_AND_DIGITS:
            cleaned, position = cleaned + " ", position + 1
        elif raw.startswith("://", scheme_end) and url_end > scheme_end + 3:
            cleaned, position = cleaned + " ", url_end
        else:
            cleaned, position = cleaned + raw[position], position + 1
    return " ".join(token for token in cleaned.split() if len(token) >= 3)


def test_whitespace_matches_unicode_definition():
    assert text.WHITE_SPACE == "".join(
        regex.findall(r"\p{White_Space}", "".join(map(chr, range(0x10000))))
    )


def test_each_line_is_parsed_or_reported_as_malformed(spark):
    raw_lines = ["1-1\thello", "1-2\thello\t", " 1-3 \t !! "]
    raw_lines += ["1-4\ta\tb", "1-5\t\tb", "1-6\t", "\thello", "no tab", "", "\t "]
    lines_df = table(
        spark,
        "collection_id string, raw_line string",
        [("1", line) for line in raw_lines],
    )
    assert collect_sorted_tuples(records.parse_records(lines_df)) == [
        ("1", "1-1", "hello"),
        ("1", "1-2", "hello"),
        ("1", "1-3 ", " !!"),
    ]
    assert {
        row[1]: row[2:]
        for row in collect_sorted_tuples(records.malformed_lines(lines_df))
    } == {
        "1-4\ta\tb": (3, "extra_fields"),
        "1-5\t\tb": (3, "extra_fields"),
        "1-6\t": (1, "one_field"),
        "\thello": (1, "one_field"),
        "no tab": (1, "one_field"),
        "": (0, "blank"),
        "\t ": (0, "blank"),
    }


def test_cleans_text_and_extracts_terms(spark):
    cases = [
        (
            "RT @news: #Flood hits the city http://t.example/Ab1",
            "Flood hits the city",
            ["flood", "hits", "city"],
        ),
        ("@user_name thanks", "name thanks", ["name", "thanks"]),
        ("don't stop, it's 2016", "don stop 2016", ["stop", "2016"]),
        (
            "caf\N{LATIN SMALL LETTER E WITH ACUTE} &amp; bar",
            "caf amp bar",
            ["caf", "amp", "bar"],
        ),
        (
            "see www.example.com",
            "see www example com",
            ["see", "www", "example", "com"],
        ),
        ("readhttp://t.example/x now", "now", []),
        ("news:https://a.example/c", "news", ["news"]),
        ("mail bob@host.example", "mail bob example", ["mail", "bob", "example"]),
        ("ok :) a b", "", []),
        ("Rain rain RAIN", "Rain rain RAIN", ["rain", "rain", "rain"]),
        (
            "\N{KELVIN SIGN}elvin http:// gap",
            "elvin http gap",
            ["elvin", "http", "gap"],
        ),
    ]
    texts_df = table(spark, "raw_text string", [case[:1] for case in cases])
    tokens_df = records.with_terms(
        records.with_words(texts_df), load_english_stop_words()
    )
    assert collect_sorted_tuples(
        tokens_df.select("raw_text", text.cleaned("raw_text"), "terms")
    ) == sorted(cases)


def test_null_text_is_treated_as_empty(spark):
    texts_df = table(spark, "raw_text string", [(None,)])
    assert collect_sorted_tuples(
        texts_df.select(text.cleaned("raw_text"), text.words("raw_text"))
    ) == [("", [])]


FRAGMENTS = [
    "a",
    "Bc",
    "de9",
    "@",
    "_",
    "://",
    ":",
    "/",
    " ",
    "\t",
    "\n",
    "\x0b",
    "\xa0",
    "\xe9",
    "#",
    "\N{FIRE}",
]


@settings(max_examples=12, deadline=None, database=None)
@given(st.randoms(use_true_random=True))
def test_cleaning_matches_reference_and_is_idempotent(spark, rng):
    raw_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(2000)
    ]
    result_df = table(
        spark, "raw string", [(raw_text,) for raw_text in raw_texts]
    ).select(
        "raw", text.cleaned("raw"), text.cleaned(text.cleaned("raw")), text.words("raw")
    )
    for raw_text, cleaned_once, cleaned_twice, words in collect_sorted_tuples(
        result_df
    ):
        assert cleaned_once == cleaned_twice == reference_clean_text(raw_text)
        assert words == cleaned_once.lower().split()


def test_contains_all_handles_any_pattern_length(spark):
    cases = [
        (list("abcdef".replace(missing, "")), list("abcdef"[:size]))
        for missing in "adefz"
        for size in range(7)
    ]
    df = table(spark, "tokens array<string>, items array<string>", cases)
    result_df = df.select("*", text.contains_all("tokens", "items"))
    assert all(
        is_match == (set(items) <= set(tokens))
        for tokens, items, is_match in collect_sorted_tuples(result_df)
    )


def test_make_bigrams_joins_adjacent_words(spark):
    df = table(spark, "words array<string>", [([],), (["a"],), (["a", "b", "a"],)])
    for words, bigrams in collect_sorted_tuples(
        df.select("words", text.make_bigrams("words"))
    ):
        assert bigrams == [" ".join(pair) for pair in pairwise(words)]


TEXTS = [
    [],
    ["one"],
    ["two", "one", "two", "two"],
    [f"w{n * n % 997}" for n in range(30_000)],
]


def test_counts_words_in_short_and_long_texts(spark):
    counts_df = features.word_counts(
        table(spark, "id int, words array<string>", enumerate(TEXTS))
    )
    assert collect_sorted_tuples(counts_df) == sorted(
        (id_, *item)
        for id_, words in enumerate(TEXTS)
        for item in Counter(words).items()
    )


def test_term_frequencies_sum_counts_on_hash_collision(spark):
    df = table(spark, "id int, words array<string>", enumerate(TEXTS))
    bucket_by_word = dict(
        collect_sorted_tuples(
            df.select(explode("words").alias("word")).select(
                "word", hashing.bucket("word", 7)
            )
        )
    )
    expected = []
    for id_, words in enumerate(TEXTS):
        bucket_counts = Counter(bucket_by_word[word] for word in words)
        expected += [
            (id_, word, n, bucket_by_word[word], bucket_counts[bucket_by_word[word]])
            for word, n in Counter(words).items()
        ]
    assert collect_sorted_tuples(features.term_frequencies(df, width=7)) == sorted(
        expected
    )
