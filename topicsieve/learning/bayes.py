"""Multinomial naive Bayes. The model is a table of counts that grows with the vocabulary, so it is never collected."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_position, col, expr, get, lit

from topicsieve.operators.joins import WordLookupTable
from topicsieve.operators.labeling import MIN_CLASS_SIZE, class_counts
from topicsieve.runtime.sizing import create_local_dataframe, prepare_lookup_table
from topicsieve.sources.catalog import collection_ids

# Quantize weights to multiples of 2^-40 so that their sums are exact and independent of summation order.
_WEIGHT_SCALE = 2**40

_MULTICLASS_NUM_FEATURES = 2**15
# Add-one smoothing over this many buckets would dominate the counts of a small class.
_MULTICLASS_SMOOTHING = 0.02
_MULTICLASS_RESULT_SCHEMA = "collection_id string, record_id string, is_example boolean, predicted_collection string, probability double"


def with_log_odds(
    records: DataFrame,
    tokens_col: str,
    token_counts: DataFrame,
    min_class_size: int = 1,
) -> DataFrame:
    """Replace `tokens_col` with each record's positive-class `log_odds`. Records must have a `row_no` column.

    `token_counts` is the materialized output of `features.token_counts_by_label`. Likelihoods use add-one smoothing.
    Collections with fewer than `min_class_size` records in either class are dropped.
    """
    class_totals = prepare_lookup_table(
        token_counts.groupBy("collection_id")
        .agg(
            expr("sum(in_positives) FILTER (WHERE token IS NULL) AS positives"),
            expr("sum(in_negatives) FILTER (WHERE token IS NULL) AS negatives"),
            expr(
                "sum(in_positives + 1) FILTER (WHERE token IS NOT NULL) AS positive_mass"
            ),
            expr(
                "sum(in_negatives + 1) FILTER (WHERE token IS NOT NULL) AS negative_mass"
            ),
        )
        .filter(f"least(positives, negatives) >= {min_class_size}")
    )
    likelihood_ratio_sql = (
        "((in_positives + 1) / positive_mass) / ((in_negatives + 1) / negative_mass)"
    )
    weight_sql = f"rint(ln({likelihood_ratio_sql}) * {_WEIGHT_SCALE}) / {_WEIGHT_SCALE}"
    weights = (
        token_counts.filter("token IS NOT NULL")
        .join(class_totals, "collection_id")
        .selectExpr(
            "collection_id",
            "token",
            f"{weight_sql} AS weight",
            "in_positives + in_negatives AS n_uses",
        )
    )
    passthrough_cols = [column for column in records.columns if column != tokens_col]
    priors = class_totals.selectExpr(
        "collection_id", "ln(positives / negatives) AS prior"
    )
    exploded = records.join(priors, "collection_id").selectExpr(
        *passthrough_cols, "prior", f"explode_outer({tokens_col}) AS token"
    )
    return (
        WordLookupTable(weights, ["collection_id", "token"], count="n_uses")
        .attach_to(exploded)
        .groupBy(*passthrough_cols)
        .agg(expr("max(prior) + coalesce(sum(weight), 0) AS log_odds"))
        .drop("row_no")
    )


def classify_across_collections(labeled_records: DataFrame) -> DataFrame:
    """Train a multiclass model on each collection's positive examples and predict a collection for every record.

    The classes are the collections with enough positives; the result is empty if there are fewer than two. The input
    is scanned three times, so materialize it first.
    """
    classes = collection_ids(
        class_counts(labeled_records).filter(f"n_positives >= {MIN_CLASS_SIZE}")
    )
    if len(classes) < 2:
        return create_local_dataframe(
            labeled_records.sparkSession, [], _MULTICLASS_RESULT_SCHEMA
        )

    class_names = lit(classes)
    featurized = HashingTF(
        inputCol="words", outputCol="features", numFeatures=_MULTICLASS_NUM_FEATURES
    ).transform(
        labeled_records.withColumn(
            "class_no", array_position(class_names, col("collection_id")) - 1
        ).withColumn("is_example", expr("label <=> 1 AND class_no >= 0"))
    )
    estimator = NaiveBayes(
        labelCol="class_no", probabilityCol="by_class", smoothing=_MULTICLASS_SMOOTHING
    )
    return (
        estimator.fit(featurized.filter("is_example"))
        .transform(featurized)
        .select(
            "collection_id",
            "record_id",
            "is_example",
            get(class_names, col("prediction").cast("int")).alias(
                "predicted_collection"
            ),
            array_max(vector_to_array(col("by_class"))).alias("probability"),
        )
    )
