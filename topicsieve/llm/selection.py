"""Filtering of full document rows by row key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from topicsieve.operators.joins import join_by_key


def row_key() -> Column:
    """Return a 128-bit hash of `doc_id` and `text`, which distinguishes rows even if ids are null or duplicated."""
    doc_id = col("doc_id").cast("bigint")
    text = coalesce(col("text").cast("string"), lit(""))
    return struct(
        xxhash64(doc_id, text).alias("high"),
        xxhash64(lit(1), text, doc_id).alias("low"),
    )


def filter_by_row_keys(docs: DataFrame, keys: DataFrame, listed: bool) -> DataFrame:
    """Semi-join (if `listed`) or anti-join documents with the distinct `keys` on `row_key`, preserving all columns."""
    keyed_docs = docs.select(struct("*").alias("row"), row_key().alias("row_key"))
    return join_by_key(
        keyed_docs, keys.select("row_key"), ["row_key"], "semi" if listed else "anti"
    ).select("row.*")
