"""Test incremental token counts against a full re-encoding of the edited text."""

import random

from pyspark.sql.functions import expr, lit

from tests.llm.support import (
    FRAGMENTS,
    EDGE_CASE_DOCUMENTS,
    documents,
    encode_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, table, collect_sorted_tuples
from topicsieve.llm.token_counts import (
    EDITS_TYPE,
    apply_edits,
    count_and_edit,
    count_tokens,
)


def apply_reference_edits(text: str, edits: list[tuple]) -> str:
    for position, removed, inserted in edits:
        text = text[:position] + inserted + text[position + removed :]
    return text


def test_persisted_trees_stay_correct_after_random_edits(
    spark, tmp_path, byte_level, byte_level_path
):
    rng = random.Random(1)

    def make_random_text(fragment_limit: int) -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(fragment_limit)))

    def make_random_edit(text: str) -> tuple:
        removed = rng.choice([0, 0, 1, 1, 3, 20, 700])
        fragment_limit = rng.choice([1, 2, 2, 4, 400])
        return rng.randrange(len(text) + 9), removed, make_random_text(fragment_limit)

    texts = {
        doc_id: make_random_text(rng.choice([5, 100, 900])) for doc_id in range(400)
    }
    trees_df = count_tokens(documents(spark, texts.items()), byte_level_path)
    for revision in range(2):
        edits = {
            doc_id: [make_random_edit(text) for _ in range(rng.randrange(25))]
            for doc_id, text in texts.items()
        }
        texts = {
            doc_id: apply_reference_edits(text, edits[doc_id])
            for doc_id, text in texts.items()
        }
        with_edits_df = trees_df.join(
            table(spark, f"doc_id bigint, edits {EDITS_TYPE}", edits.items()), "doc_id"
        )
        apply_edits(with_edits_df, byte_level_path).write.parquet(
            f"{tmp_path}/{revision}"
        )
        trees_df = spark.read.parquet(f"{tmp_path}/{revision}")

        expected = [
            (doc_id, text, len(encode_text(byte_level, text)), len(text))
            for doc_id, text in texts.items()
        ]
        assert (
            collect_sorted_tuples(
                trees_df.selectExpr("doc_id", "text", "n_tokens", "char_sums[1]")
            )
            == expected
        )


def test_detects_special_token_formed_by_edit_at_any_offset(
    spark, byte_level, byte_level_path
):
    texts = {
        length: "x y" * 30 + "z" * length + "<|endoftext|?> and more" * 9
        for length in range(140)
    }
    edits_col = expr(
        "array(struct(instr(text, '?') - 1 AS position, 1 AS removed, '' AS inserted))"
    )
    docs_df = documents(spark, texts.items()).withColumn("edits", edits_col)
    expected = [
        (doc_id, len(encode_text(byte_level, text.replace("?", "", 1))))
        for doc_id, text in texts.items()
    ]
    assert (
        collect_sorted_tuples(
            count_and_edit(docs_df, byte_level_path).select("doc_id", "n_tokens")
        )
        == expected
    )


def test_handles_edge_case_rows_and_edits(spark, byte_level, byte_level_path):
    edits = [
        None,
        (None, 5, "lost"),
        (-3, 4, None),
        (2**62, None, " end"),
        (2, -1, "'ll"),
    ]
    edits_col = table(spark, f"edits {EDITS_TYPE}", [(edits,)]).scalar()
    counts_df = count_tokens(documents(spark, EDGE_CASE_DOCUMENTS), byte_level_path)
    conflicting_df = with_conflicting_columns(counts_df).withColumn(
        "n_tokens", expr("bigint(token_sums[1])")
    )
    result_df = apply_edits(
        conflicting_df.withColumn("edits", edits_col), byte_level_path
    )

    def build_expected_row(doc_id: int | None, text: str | None) -> tuple:
        edited_text = apply_reference_edits(
            text or "", [(0, 1, ""), (2**62, 0, " end"), (2, 0, "'ll")]
        )
        return (
            doc_id,
            edited_text,
            len(encode_text(byte_level, text)),
            len(encode_text(byte_level, edited_text)),
            3,
        )

    rows = collect_sorted_tuples(
        result_df.select(
            "doc_id", "text", "n_tokens_before", "n_tokens", "n_edits", "encoded_chars"
        )
    )
    assert_same_rows(
        (row[:-1] for row in rows),
        (build_expected_row(*row) for row in EDGE_CASE_DOCUMENTS),
    )
    assert len(rows[-1][1]) > 200_000 and rows[-1][-1] < 1000


def test_empty_table(spark, byte_level_path):
    counts_df = count_tokens(documents(spark, []), byte_level_path)
    assert (
        collect_sorted_tuples(
            apply_edits(
                counts_df.withColumn("edits", lit(None).cast(EDITS_TYPE)),
                byte_level_path,
            )
        )
        == []
    )
