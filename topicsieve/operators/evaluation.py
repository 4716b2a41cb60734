"""Evaluation metrics that compare labels, predictions and scores with human verdicts or with each other."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, try_divide

from topicsieve.operators.joins import join_by_key
from topicsieve.operators.ordering import with_running_totals
from topicsieve.operators.sketches import quantile_points
from topicsieve.runtime.scratch import materialize
from topicsieve.runtime.sizing import broadcast_if_small, prepare_lookup_table

# A judgment of 1 is a vote for relevance and 0 is a vote against. Any other value is ignored.
VOTE_EXPR = "CASE relevant WHEN 1 THEN 1 WHEN 0 THEN -1 ELSE 0 END"

# Maps each confusion matrix cell to its (prediction, verdict) pair.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}


def majority_verdicts(judgments: DataFrame) -> DataFrame:
    """Return the majority-vote `verdict` for each record id. Records with tied votes are dropped."""
    return (
        judgments.groupBy("record_id")
        .agg(expr(f"sum({VOTE_EXPR}) AS votes"))
        .filter("votes != 0")
        .selectExpr("record_id", "int(votes > 0) AS verdict")
    )


def with_verdicts(df: DataFrame, verdicts: DataFrame, how: str = "left") -> DataFrame:
    """Add the `verdict` column by joining on record id. An inner join keeps only the judged rows."""
    return join_by_key(df, verdicts, ["record_id"], how, sparse=True)


def _count_labels_by_id(labelled: DataFrame) -> DataFrame:
    """Count `positives` and `negatives` per collection and record id, so that later joins have no hot keys."""
    return labelled.groupBy("collection_id", "record_id").agg(
        expr("count_if(label = 1) AS positives"),
        expr("count_if(label = 0) AS negatives"),
    )


def evaluate_weak_labels(labelled: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Compute the fraction of judged records whose verdict matches their weak label, per collection and `label`."""
    return (
        _count_labels_by_id(labelled)
        .join(verdicts, "record_id", "left")
        .selectExpr(
            "collection_id",
            "verdict",
            "stack(2, 1, positives, 0, negatives) AS (label, n)",
        )
        .filter("n > 0")
        .groupBy("collection_id", "label")
        .agg(
            expr("sum(n) AS n_records"),
            expr("sum(if(verdict IS NULL, 0, n)) AS n_judged"),
            expr("sum(if(verdict = label, n, 0)) AS n_agree"),
        )
        .withColumn("agreement", try_divide("n_agree", "n_judged"))
        .withColumn("mostly_right", expr("agreement > 0.5"))
    )


def confusion_counts(judged: DataFrame, weight: str = "1") -> DataFrame:
    """Compute each collection's confusion matrix of `prediction` against `verdict`, weighting rows by `weight`."""
    cell_counts = (
        expr(
            f"sum(if(prediction = {predicted} AND verdict = {actual}, {weight}, 0)) AS {cell}"
        )
        for cell, (predicted, actual) in CONFUSION_CELLS.items()
    )
    return judged.groupBy("collection_id").agg(*cell_counts)


def with_classification_metrics(confusion: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and F1 to confusion counts. Undefined metrics are null."""
    return confusion.selectExpr(
        "*",
        "try_divide(tp + tn, tp + fp + fn + tn) AS accuracy",
        "try_divide(tp, tp + fp) AS precision_score",
        "try_divide(tp, tp + fn) AS recall_score",
        "try_divide(2 * tp, 2 * tp + fp + fn) AS f1",
    )


def label_agreement(labelled: DataFrame, current_predictions: DataFrame) -> DataFrame:
    """Cross-tabulate the current `prediction` against the weak `label` for each collection.

    `beyond_pattern_share` is the fraction of predicted positives that the pattern does not match.
    """
    return (
        _count_labels_by_id(labelled)
        .join(current_predictions, ["collection_id", "record_id"], "left")
        .groupBy("collection_id")
        .agg(
            expr("sum(if(prediction = 1, positives, 0)) AS n_both"),
            expr("sum(if(prediction = 1, negatives, 0)) AS n_model_only"),
            expr("sum(if(prediction = 0, positives, 0)) AS n_pattern_only"),
            expr("sum(if(prediction = 0, negatives, 0)) AS n_neither"),
            expr("sum(if(prediction IS NULL, positives + negatives, 0)) AS n_unscored"),
        )
        .withColumn(
            "beyond_pattern_share",
            expr("try_divide(n_model_only, n_both + n_model_only)"),
        )
    )


def training_error(scored_training_set: DataFrame, counts: DataFrame) -> DataFrame:
    """Count each collection's misclassified training records, with error rates per training record and per record."""
    return (
        scored_training_set.groupBy("collection_id")
        .agg(
            expr("count(*) AS n_training"),
            expr("count_if(prediction != label) AS n_errors"),
        )
        .join(broadcast_if_small(counts), "collection_id")
        .selectExpr(
            "collection_id",
            "n_records",
            "n_positives",
            "n_training",
            "n_errors",
            "n_errors / n_training AS error_rate",
            "n_errors / n_records AS error_per_record",
        )
    )


def _cumulative_counts_by_score(
    scored: DataFrame,
    keys: Sequence[str],
    score_col: str,
    label_col: str,
    weight: str = "1",
) -> DataFrame:
    """Return running and total counts of both classes per group and distinct score, accumulated by descending score."""
    score_counts = scored.groupBy(*keys, score_col).agg(
        expr(f"sum(if({label_col} = 1, {weight}, 0)) AS positives"),
        expr(f"sum(if({label_col} = 0, {weight}, 0)) AS negatives"),
        expr("1 AS levels"),
    )
    return with_running_totals(
        score_counts, keys, [desc(score_col)], ["positives", "negatives", "levels"]
    )


def area_under_roc(
    scored: DataFrame,
    keys: Sequence[str],
    score_col: str,
    label_col: str,
    weight: str = "1",
) -> DataFrame:
    """Compute `n_positives`, `n_negatives` and the exact ROC `auc` for each group, weighting rows by `weight`.

    The AUC is the probability that a positive scores higher than a negative, with ties counted as half. It is null
    unless both classes are present. A running count of higher-scoring positives avoids generating the pairs.
    """
    u_statistic = "sum(negatives * (running_positives - positives / 2))"
    return (
        _cumulative_counts_by_score(scored, keys, score_col, label_col, weight)
        .groupBy(*keys)
        .agg(
            expr("sum(positives) AS n_positives"),
            expr("sum(negatives) AS n_negatives"),
            expr(
                f"try_divide({u_statistic}, double(sum(positives)) * sum(negatives)) AS auc"
            ),
        )
    )


def compare_pattern_to_model(scored: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Compute true positives, false positives and AUC against verdicts for `label` and the model, per collection."""
    judged = materialize(with_verdicts(scored, verdicts, how="inner").drop("record_id"))
    count_exprs = {
        f"{classifier}_{cell}": expr(f"count_if({column} = 1 AND verdict = {verdict})")
        for classifier, column in (("pattern", "label"), ("model", "prediction"))
        for cell, verdict in (("tp", 1), ("fp", 0))
    }
    counts = judged.groupBy("collection_id").agg(
        *(count.alias(name) for name, count in count_exprs.items())
    )
    metrics = counts.join(
        area_under_roc(judged, ["collection_id"], "probability", "verdict"),
        "collection_id",
    )
    return (
        scored.select("collection_id")
        .distinct()
        .join(metrics, "collection_id", "left")
        .fillna(0, ["n_positives", "n_negatives", *count_exprs])
        .selectExpr(
            "collection_id",
            "n_positives AS n_relevant",
            "n_negatives AS n_irrelevant",
            "pattern_tp",
            "pattern_fp",
            "(1 + try_divide(pattern_tp, n_positives) - try_divide(pattern_fp, n_negatives)) / 2 AS pattern_auc",
            "model_tp",
            "model_fp",
            "auc AS model_auc",
        )
    )


def approx_area_under_roc(
    scored: DataFrame,
    keys: Sequence[str],
    score_col: str,
    label_col: str,
    n_points: int = 1000,
) -> DataFrame:
    """Approximate `area_under_roc` in one pass that shuffles only sketches. `est_auc` is within about 3 / `n_points`.

    Each class is represented by evenly spaced quantiles of its scores. Unlike fixed-width bins, quantiles adapt to the
    score distribution and preserve ties.
    """
    quantiles = quantile_points(scored, [*keys, label_col], score_col, n_points)
    return area_under_roc(quantiles, keys, "point", label_col, weight="n").selectExpr(
        *keys,
        *(
            f"{column} DIV {n_points} AS {column}"
            for column in ("n_positives", "n_negatives")
        ),
        "auc AS est_auc",
    )


def threshold_sweep(judged: DataFrame) -> DataFrame:
    """Compute each collection's ROC and precision-recall curves of `probability` against `verdict`.

    `is_best` flags the threshold with the highest F1.
    """
    curve = _cumulative_counts_by_score(
        judged, ["collection_id"], "probability", "verdict"
    ).withColumnsRenamed(
        {
            "running_levels": "point_no",
            "probability": "threshold",
            "running_positives": "tp",
            "running_negatives": "fp",
        }
    )
    best_thresholds = curve.groupBy("collection_id").agg(
        expr(
            "max(struct(2 * tp / (tp + fp + total_positives), threshold)).threshold AS best_threshold"
        )
    )
    return curve.join(
        prepare_lookup_table(best_thresholds), "collection_id"
    ).selectExpr(
        "collection_id",
        "point_no",
        "threshold",
        "tp",
        "fp",
        "try_divide(tp, tp + fp) AS precision_score",
        "try_divide(tp, total_positives) AS recall_score",
        "try_divide(fp, total_negatives) AS false_positive_rate",
        "threshold = best_threshold AS is_best",
    )
