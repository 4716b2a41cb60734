"""Word counts, TF-IDF weights and feature selection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, arrays_zip, expr, sort_array, when

from topicsieve.functions import hashing, text
from topicsieve.operators.joins import WordLookupTable
from topicsieve.operators.ordering import top_n_per_group
from topicsieve.runtime.scratch import materialize
from topicsieve.runtime.sizing import prepare_lookup_table

_LONG_TEXT_THRESHOLD = 1000


def word_counts(records: DataFrame) -> DataFrame:
    """Return one row per record and distinct `word`, with its count as `tf`. Requires no shuffle.

    After sorting a record's words, each count follows from the word's first and last positions. Searching for the
    first position is fastest for short texts; long texts are counted in a single pass instead.
    """
    passthrough_cols = [column for column in records.columns if column != "words"]
    long_text_counts = when(
        expr(f"size(words) > {_LONG_TEXT_THRESHOLD}"), text.value_counts("words")
    )
    short_text_count = (
        "if(get(words, place - 1) = word, place + 2 - array_position(words, word), 1)"
    )
    return (
        records.withColumn("words", text.evaluate_once(sort_array("words")))
        .withColumn("swept", long_text_counts)
        .selectExpr("*", "posexplode(coalesce(swept.value, words)) AS (place, word)")
        .filter("swept IS NOT NULL OR get(words, place + 1) IS DISTINCT FROM word")
        .selectExpr(
            *passthrough_cols,
            "word",
            f"coalesce(swept[place].n, {short_text_count}) AS tf",
        )
    )


def term_frequencies(
    records: DataFrame, width: int = hashing.DEFAULT_HASH_WIDTH
) -> DataFrame:
    """Return one row per record and distinct word, with its hash `bucket` and the record's total count in that bucket.

    Sorting a record's words by bucket makes hash collisions adjacent, so no shuffle is needed.
    """
    passthrough_cols = [column for column in records.columns if column != "words"]
    sorted_by_bucket = sort_array(
        arrays_zip(hashing.buckets("words", width).alias("bucket"), "words")
    )
    bucket_ends = "transform(uses, (use, place) -> if(get(uses, place + 1).bucket <=> use.bucket, NULL, place + 1))"
    per_bucket = (
        records.withColumn("uses", text.evaluate_once(sorted_by_bucket))
        .withColumn("ends", text.evaluate_once(array_compact(expr(bucket_ends))))
        .selectExpr("*", "posexplode(ends) AS (k, end)")
        .selectExpr("*", "coalesce(get(ends, k - 1), 0) AS start")
        .selectExpr(
            *passthrough_cols,
            "uses[start].bucket AS bucket",
            "CAST(end - start AS BIGINT) AS bucket_count",
            "slice(uses, start + 1, end - start).words AS words",
        )
    )
    return per_bucket.selectExpr(
        "*", "explode(array_distinct(words)) AS word"
    ).selectExpr(
        *passthrough_cols,
        "word",
        "bucket_count - size(array_remove(words, word)) AS word_count",
        "bucket",
        "bucket_count",
    )


def inverse_document_frequencies(records: DataFrame) -> DataFrame:
    """Compute the document frequency `df` and `idf` = ln((n_records + 1) / (df + 1)) per collection and `word`."""
    collection_sizes = records.groupBy("collection_id").agg(
        expr("count(*) AS n_records")
    )
    return (
        records.selectExpr("collection_id", "explode(array_distinct(words)) AS word")
        .groupBy("collection_id", "word")
        .agg(expr("count(*) AS df"))
        .join(prepare_lookup_table(collection_sizes), "collection_id")
        .withColumn("idf", expr("ln((n_records + 1) / (df + 1))"))
    )


def tf_idf(records: DataFrame) -> DataFrame:
    """Return `word_counts` with `df` and the TF-IDF `weight`. Materialize `records` first: it is read three times."""
    idf_lookup = WordLookupTable(
        inverse_document_frequencies(records).drop("n_records"),
        ["collection_id", "word"],
        count="df",
    )
    return idf_lookup.attach_to(word_counts(records)).selectExpr(
        "* EXCEPT (idf)", "tf * idf AS weight"
    )


def token_counts_by_label(labelled: DataFrame, tokens_col: str) -> DataFrame:
    """Count the occurrences of each `token` in positive and negative records, per collection.

    Each collection also gets a row with a null token that holds its record counts. The counts are additive, so results
    from separate inputs can be summed.
    """
    return (
        labelled.selectExpr(
            "collection_id",
            "label",
            f"explode(array_append({tokens_col}, NULL)) AS token",
        )
        .groupBy("collection_id", "token")
        .agg(
            expr("count_if(label = 1) AS in_positives"),
            expr("count_if(label = 0) AS in_negatives"),
        )
    )


def select_features(labelled: DataFrame, n: int = 100) -> DataFrame:
    """Select each collection's top `n` terms by the chi-square statistic of presence in `basket` against the label."""
    counts = materialize(token_counts_by_label(labelled, "basket"))
    class_totals = counts.filter(
        "token IS NULL AND in_positives > 0 AND in_negatives > 0"
    ).selectExpr(
        "collection_id",
        "double(in_positives) AS positives",
        "double(in_negatives) AS negatives",
    )
    doc_freq = "(in_positives + in_negatives)"
    numerator = "(positives + negatives) * pow(in_positives * negatives - in_negatives * positives, 2)"
    denominator = (
        f"{doc_freq} * (positives + negatives - {doc_freq}) * positives * negatives"
    )
    scored = (
        counts.filter("token IS NOT NULL")
        .join(prepare_lookup_table(class_totals), "collection_id")
        .selectExpr(
            "collection_id",
            "token AS term",
            "in_positives AS n_positives",
            "in_negatives AS n_negatives",
            f"coalesce(try_divide({numerator}, {denominator}), 0D) AS chi_square",
        )
    )
    top_terms = top_n_per_group(
        scored,
        ["collection_id"],
        [F.round("chi_square", 4).desc(), "term"],
        n,
        "feature_rank",
    )
    return top_terms.select(
        "collection_id",
        "feature_rank",
        "term",
        "n_positives",
        "n_negatives",
        "chi_square",
    )
