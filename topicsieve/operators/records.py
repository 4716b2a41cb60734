"""Parse raw lines into records and tokenize their text."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from topicsieve.functions import text
from topicsieve.runtime.sizing import broadcast_if_small


def filter_by_catalog(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the rows whose collection is in the catalog."""
    return df.join(
        broadcast_if_small(catalog.select("collection_id")),
        "collection_id",
        "left_semi",
    )


def join_catalog(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join each row to its catalog entry, dropping unmatched rows."""
    return df.join(broadcast_if_small(catalog), "collection_id")


def missing_collections(catalog: DataFrame, df: DataFrame) -> DataFrame:
    """Return the catalog entries that have no rows in `df`."""
    return catalog.join(
        df.select("collection_id").distinct(), "collection_id", "left_anti"
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "fields", text.evaluate_once(text.split_tsv_line("raw_line"))
    )


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse `raw_line` into `record_id` and `raw_text`, keeping only lines with exactly two fields."""
    return (
        _with_fields(lines)
        .filter("size(fields) = 2")
        .selectExpr(
            "* EXCEPT (raw_line, fields)",
            "get(fields, 0) AS record_id",
            "get(fields, 1) AS raw_text",
        )
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that `parse_records` drops, with their field count and rejection reason."""
    reason = "CASE n_fields WHEN 0 THEN 'blank' WHEN 1 THEN 'one_field' ELSE 'extra_fields' END"
    return (
        _with_fields(lines)
        .filter("size(fields) != 2")
        .selectExpr(
            "collection_id",
            "raw_line",
            "if(fields[0] = '', 0, size(fields)) AS n_fields",
        )
        .withColumn("reason", expr(reason))
    )


def collection_inventory(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count lines, records and distinct IDs per collection, and report whether it has data, a catalog entry or both."""
    counts = (
        _with_fields(lines)
        .groupBy(
            "collection_id", expr("if(size(fields) = 2, fields[0], NULL) AS record_id")
        )
        .agg(expr("count(*) AS n"))
        .groupBy("collection_id")
        .agg(
            expr("sum(n) AS n_lines"),
            expr("sum(if(record_id IS NULL, 0, n)) AS n_records"),
            expr("count(record_id) AS n_ids"),
        )
    )
    status = "CASE WHEN listed IS NULL THEN 'unlisted' WHEN n_lines IS NULL THEN 'missing' ELSE 'loaded' END"
    return (
        catalog.selectExpr("collection_id", "true AS listed")
        .join(counts, "collection_id", "full")
        .selectExpr(
            "collection_id", f"{status} AS status", "n_lines", "n_records", "n_ids"
        )
        .fillna(0)
    )


def with_words(records: DataFrame) -> DataFrame:
    """Add `words`: the lowercase tokens of the cleaned `raw_text`, including stop words."""
    return records.withColumn("words", text.evaluate_once(text.words("raw_text")))


def with_terms(records: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Add `terms`: the `words` that are not stop words."""
    return records.withColumn("terms", text.remove_stop_words("words", stop_words))


def with_baskets(records: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Add `basket`: the distinct terms among the `words`, in ascending order."""
    return records.withColumn(
        "basket", text.sorted_distinct(text.remove_stop_words("words", stop_words))
    )
