"""Test metrics on examples small enough to verify by hand."""

import pytest

from tests.support import table, collect_sorted_tuples
from topicsieve.operators import evaluation, scores, vocabulary

SCORED_SCHEMA = "collection_id string, label int, probability double"
SAVED_SCORES_SCHEMA = (
    "collection_id string, run string, record_id string, probability double"
)


def test_auc_counts_ties_as_half_and_is_null_for_single_class(spark):
    scored_df = table(
        spark,
        SCORED_SCHEMA,
        [("a", 1, 0.9), ("a", 1, 0.6), ("a", 0, 0.6), ("a", 0, 0.2), ("b", 1, 0.5)],
    )
    auc_df = evaluation.area_under_roc(
        scored_df, ["collection_id"], "probability", "label"
    )
    assert collect_sorted_tuples(auc_df) == [("a", 2, 2, 0.875), ("b", 1, 0, None)]


def test_approx_auc_is_accurate_for_clustered_and_tied_scores(spark):
    distributions = (
        "'crowded', 1 - exp(-25 - signal), 'equal', 0.3D, 'coarse', rint(signal)"
    )
    scored_df = (
        spark.range(200_000)
        .selectExpr(
            "int(id % 2) AS label",
            "pmod(xxhash64(id), 1000) / 1000 + 0.3 * (id % 2) AS signal",
        )
        .selectExpr(
            "label", f"stack(3, {distributions}) AS (collection_id, probability)"
        )
    )
    args = (scored_df, ["collection_id"], "probability", "label")
    exact_aucs = [
        row[3] for row in collect_sorted_tuples(evaluation.area_under_roc(*args))
    ]
    assert [
        row[3] for row in collect_sorted_tuples(evaluation.approx_area_under_roc(*args))
    ] == pytest.approx(exact_aucs, abs=0.004)


def test_approx_quantiles_account_for_skewed_partitions(spark, as_if_large):
    ids_df = spark.range(0, 120_000, numPartitions=6).filter(
        "id < 40000 OR id % 100 = 0"
    )
    scores_df = ids_df.selectExpr(
        "'a' AS collection_id", "'r' AS run", "id / 120000 AS probability"
    )
    ranks = {row[2]: rank for rank, row in enumerate(collect_sorted_tuples(scores_df))}
    estimates = collect_sorted_tuples(
        scores.approx_quantiles(scores_df, [0, 1, 50, 99, 100])
    )
    assert [(row[2], row[4]) for row in estimates] == [
        (pct, len(ranks)) for pct in (0, 1, 50, 99, 100)
    ]
    assert [ranks[row[3]] / len(ranks) for row in estimates] == pytest.approx(
        [0, 0.01, 0.5, 0.99, 1], abs=0.0016
    )


def test_training_error_rates_over_training_set_and_all_records(spark):
    predictions = [("a", 1, 1), ("a", 1, 1), ("a", 0, 1), ("a", 0, 0)]
    training_df = table(
        spark, "collection_id string, label int, prediction int", predictions
    )
    counts_df = table(
        spark,
        "collection_id string, n_records bigint, n_positives bigint",
        [("a", 6, 2)],
    )
    assert collect_sorted_tuples(evaluation.training_error(training_df, counts_df)) == [
        ("a", 6, 2, 4, 1, 1 / 4, 1 / 6)
    ]


def test_histogram_includes_upper_bound_and_expands_zero_width_range(spark):
    rows = [("a", "1", "", p) for p in (0.0, 0.05, 0.25, 0.5, 0.95, 1.0)] + [
        ("a", "2", "", 0.3)
    ] * 2
    bins = collect_sorted_tuples(
        scores.probability_histogram(table(spark, SAVED_SCORES_SCHEMA, rows))
    )
    assert [row[5] for row in bins[:10]] == [2, 0, 1, 0, 0, 1, 0, 0, 0, 2]
    assert [row[5] for row in bins[10:]] == [0, 0, 0, 0, 0, 2, 0, 0, 0, 0]
    assert (bins[10][3], bins[19][4]) == pytest.approx((-0.2, 0.8))


def test_verdicts_use_majority_vote_of_valid_labels(spark):
    labels = {
        "yes": [1, 1, 0],
        "no": [0, 2, 2],
        "tied": [1, 0, None],
        "unmarked": [None, -1],
    }
    judgments_df = table(
        spark,
        "record_id string, relevant int",
        [(record_id, label) for record_id in labels for label in labels[record_id]],
    )
    assert collect_sorted_tuples(evaluation.majority_verdicts(judgments_df)) == [
        ("no", 0),
        ("yes", 1),
    ]


@pytest.fixture(scope="module")
def many_words(spark):
    """Build records whose vocabulary far exceeds the sketch capacity, with one word common to all records."""
    words_expr = (
        "array(concat('rare', id % 70000), concat('w', bigint(sqrt(id))), 'common')"
    )
    ids_df = spark.range(100_000, numPartitions=1)
    return ids_df.selectExpr(
        "'1' AS collection_id", "string(id) AS record_id", f"{words_expr} AS words"
    )


def test_approx_vocabulary_size_ignores_order_and_duplicates(many_words):
    baseline = collect_sorted_tuples(
        vocabulary.approx_vocabulary_size(many_words).drop("n_records")
    )
    with_duplicates = collect_sorted_tuples(
        vocabulary.approx_vocabulary_size(
            many_words.union(many_words).repartition(5)
        ).drop("n_records")
    )
    assert baseline == with_duplicates
    assert baseline[0][1:] == pytest.approx((70_318, 100_000), rel=0.03)


def test_finds_frequent_terms_when_cardinality_exceeds_sketch_capacity(many_words):
    terms_df = many_words.withColumnRenamed("words", "terms").repartition(3)
    exact_counts = dict(
        collect_sorted_tuples(
            terms_df.selectExpr("explode(terms) AS term").groupBy("term").count()
        )
    )
    approx_counts = {
        term: estimate
        for term, estimate, _ in collect_sorted_tuples(
            vocabulary.approx_frequent_terms(terms_df)
        )
    }
    assert {
        term for term, n in exact_counts.items() if n >= 300
    } <= approx_counts.keys()
    assert all(
        exact_counts[term] >= 240 and abs(estimate - exact_counts[term]) <= 30
        for term, estimate in approx_counts.items()
    )
