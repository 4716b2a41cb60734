"""Test phrase search and contamination detection against a brute-force scan and DuckDB."""

import random
from collections import Counter

import duckdb

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_no_python_udfs,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, table, collect_sorted_tuples
from topicsieve.llm.decontamination import drop_contaminated, find_contamination
from topicsieve.llm.phrase_index import build_index
from topicsieve.llm.queries import measure_contamination
from topicsieve.llm.queries_sql import CONTAMINATION_SQL

BENCHMARK_SCHEMA = "item_id bigint, text string"


def run_reference_sql(data_dir: object) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return connection.execute(CONTAMINATION_SQL).fetchall()


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = measure_contamination(spark, sample_dir)
    assert_no_python_udfs(result_df)
    assert_same_rows(
        rows := collect_sorted_tuples(result_df), run_reference_sql(sample_dir)
    )
    assert any(row[-1] for row in rows)


def test_edge_case_rows_and_skewed_passage_match_reference_sql(
    spark, as_if_large, tmp_path
):
    # The benchmark items are synthetic.
    rng = random.Random(1)
    passage = random_text(rng, 30)
    other_passage = random_text(rng, 20, "a b")
    items = [
        (10, passage),
        (9, passage),
        (9, other_passage),
        (2, "SAME row"),
        (3, "Été"),
        (4, "..."),
        (5, None),
        (None, "id"),
    ]
    items.append((6, "ha " * 14))
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (20, "été"),
        (21, "ÉTé-Été"),
        (22, "ha " * 12),
        (23, "ha! " * 40),
        (24, other_passage.upper()),
    ]
    rows += [
        (25, " ".join(passage.split()[:12])),
        (26, f"{passage} {'x ' * 570}"),
        (27, f"{passage} {'x ' * 571}"),
    ]
    rows += [(100 + n, f"{random_text(rng, n % 7)}, {passage[n:]}") for n in range(120)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    with_conflicting_columns(table(spark, BENCHMARK_SCHEMA, items)).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    result = collect_sorted_tuples(measure_contamination(spark, str(tmp_path)))
    assert_same_rows(result, run_reference_sql(tmp_path))
    assert [row[0] for row in result if row[0] in range(20, 28) and row[-1]] == [
        21,
        23,
        24,
        26,
    ]


def test_proximity_search_matches_brute_force(spark, tmp_path):
    rng = random.Random(2)
    texts = [
        rng.choices("abcdefg", [30, 20, 9, 5, 3, 2, 1], k=rng.randrange(40))
        for _ in range(60)
    ]
    phrases = [rng.choices("abcdefgz", k=rng.randint(1, 5)) for _ in range(40)]
    term_counts = Counter(word for text in texts for word in text)

    def find_matches(phrase_id: int, doc_id: int):
        phrase, text = phrases[phrase_id], texts[doc_id]
        rarest_offset = min(
            range(len(phrase)), key=lambda offset: term_counts[phrase[offset]]
        )
        for start in (
            pos - rarest_offset
            for pos, word in enumerate(text)
            if word == phrase[rarest_offset]
        ):
            distance = max(
                min(
                    (
                        abs(pos - start - offset)
                        for pos, word in enumerate(text)
                        if word == term
                    ),
                    default=99,
                )
                for offset, term in enumerate(phrase)
            )
            if distance <= 2:
                yield phrase_id, doc_id, start, distance

    index = build_index(
        documents(spark, enumerate(map(" ".join, texts))), f"{tmp_path}/index"
    )
    phrases_df = table(
        spark,
        "phrase_id int, terms array<string>",
        [*enumerate(phrases), (97, None), (98, ["a", None])],
    )
    matches_df = index.search(phrases_df, slop=2).join(index.documents(), "doc_no")
    expected = [
        match
        for phrase_id in range(40)
        for doc_id in range(60)
        for match in find_matches(phrase_id, doc_id)
    ]
    assert_same_rows(
        collect_sorted_tuples(
            matches_df.select("phrase_id", "doc_id", "start", "distance")
        ),
        expected,
    )
    assert {match[-1] for match in expected} == {0, 1, 2}


def test_drops_by_row_not_id_and_slop_matches_inserted_word(spark):
    docs = documents(spark, EDGE_CASE_DOCUMENTS[:7])
    clean_df = drop_contaminated(
        docs,
        table(spark, BENCHMARK_SCHEMA, [(1, "the same twice"), (2, "row without")]),
        slop=1,
    )
    assert clean_df.dtypes == docs.dtypes
    assert_same_rows(
        (row[:2] for row in collect_sorted_tuples(clean_df)),
        (EDGE_CASE_DOCUMENTS[i] for i in (0, 1, 2, 5)),
    )


def test_empty_benchmark_yields_no_contamination(spark):
    assert collect_sorted_tuples(
        find_contamination(
            documents(spark, [(1, "a b")]), table(spark, BENCHMARK_SCHEMA, [])
        )
    ) == [(1, 2, 0, [], False)]
