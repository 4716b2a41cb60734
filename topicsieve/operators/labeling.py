"""Weak labels: a record is positive if it contains every word of its collection's pattern, and negative otherwise."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_except, col, expr, size, when

from topicsieve.functions import text
from topicsieve.functions.hashing import uniform
from topicsieve.operators.records import join_catalog, with_words
from topicsieve.operators.sampling import flag_exact_sample
from topicsieve.runtime.sizing import broadcast_if_small

# Minimum number of records per class required to train a model.
MIN_CLASS_SIZE = 5
NEGATIVE_SEED = 12345


def catalog_patterns(catalog: DataFrame) -> DataFrame:
    """Return each collection's `pattern` as a set of lowercase words, empty if no pattern has been chosen."""
    return catalog.select(
        "collection_id", text.normalize_pattern("pattern_words").alias("pattern")
    )


def label_records(
    records: DataFrame,
    catalog: DataFrame,
    stop_words: Collection[str],
    keep_unlabelled: bool = False,
) -> DataFrame:
    """Add the `pattern`, `words` and `label` columns.

    Patterns are matched against terms, so a pattern that contains a stop word matches nothing. Records in a collection
    without a pattern are dropped, or kept with a null label if `keep_unlabelled` is set.
    """
    patterns = catalog_patterns(catalog).withColumn(
        "can_match",
        size(text.remove_stop_words("pattern", stop_words)) == size("pattern"),
    )
    if not keep_unlabelled:
        patterns = patterns.filter("size(pattern) > 0")
    is_positive = col("can_match") & text.contains_all("words", "pattern")
    return (
        with_words(join_catalog(records, patterns))
        .withColumn("label", when(expr("size(pattern) > 0"), is_positive.cast("int")))
        .drop("can_match")
    )


def negatives(labelled: DataFrame) -> DataFrame:
    """Return the negatives, with the pattern words absent from `terms` (`lacking`) and the count present (`n_held`)."""
    return (
        labelled.filter("label = 0")
        .withColumn("lacking", array_except("pattern", "terms"))
        .withColumn("n_held", expr("size(pattern) - size(lacking)"))
    )


def class_counts(labelled: DataFrame) -> DataFrame:
    """Return each collection's record and positive counts, two negative sampling rates, and a `trainable` flag."""
    return (
        labelled.groupBy("collection_id")
        .agg(
            expr("count(*) AS n_records"),
            expr("count_if(label = 1) AS n_positives"),
            expr("count(label) > 0 AS has_pattern"),
        )
        .selectExpr(
            "*",
            "n_positives / n_records AS positive_fraction",
            "try_divide(least(n_positives, n_records - n_positives), n_records - n_positives) AS balanced_fraction",
            f"least(n_positives, n_records - n_positives) >= {MIN_CLASS_SIZE} AS trainable",
        )
    )


def class_sizes(counts: DataFrame) -> DataFrame:
    """Unpivot `class_counts` to one row per collection and label, with `group_size` and the minority class size."""
    return counts.selectExpr(
        "collection_id",
        "stack(2, 1, n_positives, 0, n_records - n_positives) AS (label, group_size)",
        "least(n_positives, n_records - n_positives) AS smaller_class",
    ).filter("group_size > 0")


def mark_training_set(
    labelled: DataFrame,
    counts: DataFrame,
    balanced: bool = False,
    seed: int = NEGATIVE_SEED,
) -> DataFrame:
    """Add `in_training`, flagging all positives and a sample of negatives drawn at the collection's positive rate.

    This yields somewhat fewer negatives than positives. With `balanced`, the expected class sizes are equal.
    """
    sampling_rates = counts.selectExpr(
        "collection_id",
        f"{'balanced_fraction' if balanced else 'positive_fraction'} AS rate",
    )
    return (
        labelled.join(broadcast_if_small(sampling_rates), "collection_id")
        .withColumn(
            "in_training", expr("label = 1") | (uniform("row_key", seed) < col("rate"))
        )
        .drop("rate")
    )


def mark_equal_classes(
    labelled: DataFrame, counts: DataFrame, seed: int = NEGATIVE_SEED
) -> DataFrame:
    """Add `in_training`, randomly undersampling each collection's majority class to exactly the minority class size."""
    quotas = class_sizes(counts).withColumnRenamed("smaller_class", "quota")
    return flag_exact_sample(
        labelled, quotas, ["collection_id", "label"], seed, "in_training"
    )
