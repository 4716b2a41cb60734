"""Test language identification for held-out accuracy and against naive Bayes without feature hashing."""

import math
import random
import zlib
from collections import Counter

import pytest

from tests.llm.support import (
    documents,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import table, collect_sorted_tuples
from topicsieve.llm.language import (
    NGramHasher,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from topicsieve.llm.queries import predict_languages

LABELLED_SCHEMA = "lang string, text string"
# Syllables for three synthetic languages.
SYLLABLES = {"aa": "ka lo mi ren tu", "bb": "ka ré çu ren zo", "cc": "да не ко ли"}


@pytest.fixture(scope="module")
def examples() -> list[tuple]:
    rng = random.Random(1)
    return [
        (lang, random_text(rng, 40, SYLLABLES[lang]))
        for lang in rng.choices(list(SYLLABLES), k=30)
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    invalid_examples = [(None, "kalo mi"), ("dd", None), ("dd", "1234 ..."), ("aa", "")]
    return train_language_model(
        with_conflicting_columns(
            table(spark, LABELLED_SCHEMA, examples + invalid_examples)
        ),
        NGramHasher(bits=20),
    )


def ngrams(text: str) -> list[str]:
    words = [
        f" {word} "
        for word in "".join(c if c.isalpha() else " " for c in text.lower()).split()
    ]
    grams = (
        word[i : i + size]
        for word in words
        for size in (1, 2, 3)
        for i in range(len(word) - size + 1)
    )
    return [gram for gram in grams if gram != " "]


def test_score_is_naive_bayes_posterior_times_known_ngram_fraction(
    spark, examples, model
):
    counts = {
        lang: Counter(
            ngrams(" ".join(text for label, text in examples if label == lang))
        )
        for lang in SYLLABLES
    }
    vocabulary = set().union(*counts.values())
    priors = Counter(lang for lang, _ in examples)

    def predict_naive_bayes(text: str) -> tuple[str, float]:
        known_ngrams = [gram for gram in ngrams(text) if gram in vocabulary]
        scores = {
            lang: priors[lang]
            * math.prod(
                (lang_counts[gram] + 0.1)
                / (lang_counts.total() + 0.1 * len(vocabulary))
                for gram in known_ngrams
            )
            for lang, lang_counts in counts.items()
        }
        posterior = max(scores.values()) / sum(scores.values())
        return max(scores, key=scores.get), pytest.approx(
            posterior * len(known_ngrams) / len(ngrams(text)), abs=1e-4
        )

    texts = ["ka", "Ren, KA!", "kaRÉ", "ДА", "qqq", "ren7ka lo"]
    predictions_df = identify_languages(documents(spark, enumerate(texts)), model)
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            predictions_df.select("doc_id", "lang_pred", "score")
        )
    ] == list(map(predict_naive_bayes, texts))


def test_edge_case_rows(spark, model):
    long_text = "kalo " * 100 + "дане " * 100_000
    docs = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "12 😀 ½"),
            (4, "mitu"),
            (4, "mitu"),
            (None, long_text),
        ],
    )
    predictions_df = identify_languages(docs, model).selectExpr(
        "doc_id", "lang_pred", "round(score, 3)"
    )
    assert collect_sorted_tuples(predictions_df) == [
        (None, "cc", 1),
        *((n, "und", 0) for n in (1, 2, 3)),
        (4, "aa", 1),
        (4, "aa", 1),
    ]
    filtered_df = filter_by_language_score(docs, model, min_score=0)
    assert filtered_df.dtypes == docs.dtypes and collect_sorted_tuples(
        filtered_df.select("doc_id")
    ) == [(None,), (4,), (4,)]


def test_filters_out_unknown_script(spark, model):
    docs = documents(
        spark, [(1, "καλη μερα " * 50), (2, "kalo mi ren " * 50 + "καλη μερα")]
    )
    assert collect_sorted_tuples(
        filter_by_language_score(docs, model).select("doc_id")
    ) == [(2,)]


def test_breaks_ties_alphabetically(spark):
    tied_model = train_language_model(
        table(spark, LABELLED_SCHEMA, [(lang, "same") for lang in ("zz", "yy", "xx")])
    )
    docs = documents(spark, [(1, "same")])
    assert collect_sorted_tuples(
        identify_languages(docs, tied_model).select("lang_pred", "score")
    ) == [("xx", pytest.approx(1 / 3))]
    assert collect_sorted_tuples(filter_by_language_score(docs, tied_model)) == []


def test_empty_tables(spark, model):
    assert collect_sorted_tuples(identify_languages(documents(spark, []), model)) == []
    empty_model = train_language_model(table(spark, LABELLED_SCHEMA, []))
    docs = documents(spark, [(1, "word"), (2, "42")])
    assert collect_sorted_tuples(
        identify_languages(docs, empty_model).select("lang_pred", "score")
    ) == [("und", 0), ("und", 0)]
    assert collect_sorted_tuples(
        filter_by_language_score(docs, empty_model).select("doc_id")
    ) == [(1,)]


def test_query_is_accurate_on_held_out_split(spark, sample_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_sample_rows(sample_dir, "documents")
    }
    rows = predict_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: zlib.crc32(str(n).encode()) % 3 == 1 for n in labels
    }
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct) and all(
        0 <= row.score <= 1 for row in rows
    )
