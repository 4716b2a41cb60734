"""A positional inverted index with phrase and proximity search, using only DataFrame operations.

Each task writes the postings of its documents as one Parquet segment in which every posting list is contiguous, so
indexing needs no shuffle and a frequent term's postings are spread over all segments. A search starts from the posting
list of each phrase's rarest term, subtracts the term's offset from the positions, and intersects it with the list of
the next rarest term. The remaining terms are then checked only at the few candidate positions that are left.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    translate,
    when,
)

from topicsieve.llm.selection import row_key
from topicsieve.operators.joins import join_by_key
from topicsieve.runtime.scratch import materialize
from topicsieve.runtime.sizing import can_broadcast, create_local_dataframe

# A word is a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"

POSTINGS_SCHEMA = (
    "term_key int, term string, doc_no bigint, position int, "
    "document struct<doc_id: bigint, n_words: int, row_key: struct<high: bigint, low: bigint>>"
)

# Words are never empty, so the empty term is reserved for one metadata posting per document.
_DOCUMENT_TERM = ""
# Maximum number of terms to push down as a scan filter, which lets the scan skip the pages of other terms.
_MAX_PUSHDOWN_TERMS = 64


def words(text: Column) -> Column:
    """Split text into words, preserving case. Null text yields an empty array."""
    return regexp_extract_all(
        coalesce(text.cast("string"), lit("")), lit(WORD_PATTERN), 0
    )


def as_term(word: Column) -> Column:
    """Normalize a word to an index term by lowercasing A-Z only."""
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    is_ascii = octet_length(word) == length(word)
    return when(is_ascii, lower(word)).otherwise(
        translate(word, uppercase, uppercase.lower())
    )


def build_index(
    docs: DataFrame, index_dir: str, terms: DataFrame | None = None
) -> "PhraseIndex":
    """Index the full `text` of every document and write the postings to a new directory.

    If `terms` is given, only the values in its `term` column are guaranteed to be indexed. Every row is a separate
    document, even if it is a duplicate or its `doc_id` is null. Other columns are ignored.
    """
    spark = docs.sparkSession
    tokenized = docs.select(
        col("doc_id").cast("bigint"),
        row_key().alias("row_key"),
        words(col("text")).alias("words"),
    )
    postings = (
        tokenized.selectExpr(
            "*", "monotonically_increasing_id() AS doc_no", "size(words) AS n_words"
        )
        .select(
            "*",
            posexplode_outer(array_prepend("words", _DOCUMENT_TERM)).alias(
                "place", "word"
            ),
        )
        .select(
            as_term(col("word")).alias("term"),
            "doc_no",
            expr("place - 1 AS position"),
            expr("if(place = 0, struct(doc_id, n_words, row_key), NULL) AS document"),
        )
    )
    if terms is not None:
        metadata_term = create_local_dataframe(
            spark, [{"term": _DOCUMENT_TERM}], "term string"
        )
        postings = _prefilter_postings(
            postings, terms.select("term").union(metadata_term)
        )
    # `doc_no` is assigned in the writing task, so a retry replaces the numbers and all references to them together.
    postings.select(F.hash("term").alias("term_key"), "*").sortWithinPartitions(
        "term_key"
    ).write.parquet(index_dir)
    return PhraseIndex(spark, index_dir)


class PhraseIndex:
    """Reader for an index written by `build_index`. Documents in the index are identified by `doc_no`."""

    def __init__(self, spark: SparkSession, index_dir: str):
        self._postings = spark.read.schema(POSTINGS_SCHEMA).parquet(index_dir)

    def documents(self) -> DataFrame:
        """Return `doc_no`, `doc_id`, `n_words` and `row_key` for every document."""
        return self._lists_of([_DOCUMENT_TERM]).select("doc_no", "document.*")

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return `phrase_id`, `doc_no`, `start` and `distance` for every phrase match.

        Each row of `phrases` has a unique `phrase_id` and a `terms` array. `start` is the 0-based start position of the
        phrase, anchored on its rarest term. Every other term must occur within `slop` words of its expected position,
        and `distance` is the largest deviation, so 0 is an exact match. Phrases with no terms or a null term never match.
        """
        terms = materialize(
            phrases.select("phrase_id", posexplode("terms").alias("offset", "term"))
        )
        scan_terms = [
            row.term
            for row in terms.select("term")
            .distinct()
            .limit(_MAX_PUSHDOWN_TERMS + 1)
            .collect()
        ]
        postings = (
            self._lists_of(scan_terms)
            if len(scan_terms) <= _MAX_PUSHDOWN_TERMS
            else self._postings
        ).filter("position >= 0")
        postings = postings.select("term", "doc_no", "position")

        term_counts = (
            _prefilter_postings(postings, terms.select("term")).groupBy("term").count()
        )
        rarest_first = Window.partitionBy("phrase_id").orderBy(
            asc_nulls_first("count"), "offset"
        )
        plan = join_by_key(terms, term_counts, ["term"], "left").withColumn(
            "step", row_number().over(rarest_first)
        )
        plan = materialize(plan.drop("count"))

        anchors = join_by_key(postings, plan.filter("step = 1"), ["term"], "inner")
        matches = materialize(
            anchors.selectExpr(
                "phrase_id", "doc_no", "position - offset AS start", "0 AS distance"
            )
        )
        for step_filter in ("step = 2", "step > 2"):
            matches = materialize(
                _intersect_postings(matches, plan.filter(step_filter), postings, slop)
            )
        return matches

    def _lists_of(self, terms: list[str]) -> DataFrame:
        term_keys = [F.hash(lit(term)) for term in terms]
        return self._postings.filter(
            col("term_key").isin(term_keys) & col("term").isin(terms)
        )


def _intersect_postings(
    matches: DataFrame, terms: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Keep the matches with all their `terms` within `slop`. The join key includes the position to avoid hot keys."""
    match_keys = ["phrase_id", "doc_no", "start"]
    candidates = _prefilter_postings(
        _prefilter_postings(postings, matches.select("doc_no")), terms.select("term")
    )
    probes = (
        join_by_key(matches, terms, ["phrase_id"], "left")
        .withColumn("shift", explode(sequence(lit(-slop), lit(slop))))
        .withColumn("position", expr("start + offset + shift"))
        .join(
            candidates.withColumn("found", lit(True)).hint("merge"),
            ["doc_no", "position", "term"],
            "left",
        )
        .withColumn(
            "distance",
            expr(
                f"if(found OR step IS NULL, greatest(distance, abs(shift)), {slop + 1})"
            ),
        )
    )
    if slop:
        probes = probes.groupBy(*match_keys, "step").agg(
            F.min("distance").alias("distance")
        )
    return (
        probes.groupBy(*match_keys)
        .agg(F.max("distance").alias("distance"))
        .filter(col("distance") <= slop)
    )


def _prefilter_postings(postings: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join the postings with `keys` if they are small enough to broadcast; otherwise skip it to avoid a shuffle."""
    keys = materialize(keys.distinct())
    return (
        postings.join(broadcast(keys), keys.columns, "semi")
        if can_broadcast(keys)
        else postings
    )
