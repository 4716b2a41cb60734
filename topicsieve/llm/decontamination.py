"""Detect benchmark contamination by searching a positional index of the corpus for benchmark n-grams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    explode,
    expr,
    sort_array,
    transform,
)

from topicsieve.llm.phrase_index import as_term, build_index, words
from topicsieve.llm.selection import filter_by_row_keys
from topicsieve.operators.joins import join_by_key
from topicsieve.runtime.scratch import (
    materialize,
    materialize_numbered,
    create_scratch_folder,
)
from topicsieve.runtime.sizing import prepare_lookup_table


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 13,
    min_percent: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `item_ids` and `contaminated` for each document.

    Each benchmark item (`item_id`, `text`) is split into n-grams of `ngram_size` words. A shorter item forms a single
    n-gram, and an item without words has none. `n_hit` counts the document's words covered by a matching n-gram, and
    `item_ids` lists the matched items, sorted as strings. A document is contaminated if `n_hit` is positive and at
    least `min_percent` percent of its words. `slop` lets matched words be offset by up to that many positions.

    Null text has no words. Each document row produces one output row, including duplicates and rows with a null
    `doc_id`. Items sharing an id count as one; items with a null id match but are not listed. Other columns are ignored.
    """
    return _build_contamination_report(
        docs, benchmark, ngram_size, min_percent, slop
    ).drop("row_key")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 13,
    min_percent: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, leaving all columns unchanged."""
    report = _build_contamination_report(docs, benchmark, ngram_size, min_percent, slop)
    return filter_by_row_keys(
        docs, report.filter("contaminated").select("row_key").distinct(), listed=False
    )


def _build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int, min_percent: int, slop: int
) -> DataFrame:
    ngrams = materialize(_extract_benchmark_ngrams(benchmark, ngram_size))
    phrases = materialize_numbered(ngrams.select("terms").distinct()).withColumnRenamed(
        "row_no", "phrase_id"
    )
    index_path = f"{create_scratch_folder(docs.sparkSession)}/postings"
    index = build_index(
        docs, index_path, phrases.select(explode("terms").alias("term"))
    )
    matches = index.search(phrases, slop)

    positions = join_by_key(
        matches,
        phrases.selectExpr("phrase_id", "size(terms) AS n_terms"),
        ["phrase_id"],
        "inner",
    )
    positions = positions.selectExpr(
        "doc_no",
        "explode(sequence(greatest(start, 0), start + n_terms - 1)) AS position",
    )
    hits = positions.groupBy("doc_no").agg(
        count_distinct("position").alias("n"), F.max("position").alias("last")
    )
    phrase_to_item = join_by_key(ngrams, phrases, ["terms"], "inner").select(
        "phrase_id", "item_id"
    )
    doc_items = (
        join_by_key(matches, phrase_to_item, ["phrase_id"], "inner")
        .select("doc_no", "item_id")
        .distinct()
    )
    doc_items = doc_items.groupBy("doc_no").agg(
        sort_array(collect_list("item_id")).alias("item_ids")
    )
    return (
        index.documents()
        .join(
            prepare_lookup_table(hits.join(doc_items.hint("merge"), "doc_no")),
            "doc_no",
            "left",
        )
        .selectExpr(
            "doc_id",
            "row_key",
            "bigint(n_words) AS n_words",
            # A match with slop may extend past the end of its document.
            "coalesce(n - greatest(last + 1 - n_words, 0), 0) AS n_hit",
            "coalesce(item_ids, array()) AS item_ids",
        )
        .withColumn(
            "contaminated",
            expr(f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words"),
        )
    )


def _extract_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    terms = transform(words(col("text")), as_term)
    items = benchmark.select(
        col("item_id").cast("string"), terms.alias("terms")
    ).filter("size(terms) > 0")
    starts_expr = f"sequence(1, greatest(size(terms) - {ngram_size} + 1, 1))"
    ngrams_expr = (
        f"transform({starts_expr}, first -> slice(terms, first, {ngram_size}))"
    )
    return items.selectExpr("item_id", f"explode({ngrams_expr}) AS terms").distinct()
