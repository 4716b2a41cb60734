"""Property checks for queries whose output depends on random sampling, hashing or a fitted model."""

import math
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pytest

from tests.support import assert_same_rows, group_rows, run_sql, select
from topicsieve.queries import (
    classifiers,
    documents,
    experiments,
    labels,
    patterns,
    patterns_sql,
    runs,
    scores,
    streams,
    words,
)
from topicsieve.queries.shared_sql import lowercase_words_sql


def of(query):
    """Parametrize a test with the query that supplies its `rows` fixture."""
    return pytest.mark.parametrize("query", [query])


class GroundTruth:
    """Expected (collection_id, record_id, label, words) records, computed independently of Spark."""

    def __init__(self, records):
        self.by_collection = defaultdict(list)
        for collection_id, *record in records:
            self.by_collection[collection_id].append(record)

    def sizes(self, collection_id):
        positives = sum(label for _, label, _ in self.by_collection[collection_id])
        return positives, len(self.by_collection[collection_id]) - positives

    def with_at_least(self, n):
        return {
            collection_id
            for collection_id in self.by_collection
            if min(self.sizes(collection_id)) >= n
        }

    def keys(self, n=0):
        return Counter(
            (id_, *record[:2])
            for id_ in self.with_at_least(n)
            for record in self.by_collection[id_]
        )


def load_ground_truth(data_dir, source, text_expr):
    return GroundTruth(
        select(
            data_dir,
            f"""
            SELECT collection_id, record_id,
                   (list_has_all(words, chosen) AND NOT list_has_any(chosen, stops))::INT, words
            FROM (SELECT *, {lowercase_words_sql(text_expr)} AS words FROM {source})
            JOIN chosen_patterns USING (collection_id), stop_list
            WHERE len(chosen) > 0 AND words IS NOT NULL
            """,
        )
    )


@pytest.fixture(scope="session")
def tweets(data_dir):
    return GroundTruth(
        select(data_dir, "SELECT collection_id, record_id, label, words FROM labelled")
    )


def brute_force_roc_auc(pairs):
    """Compute ROC AUC from (label, score) pairs by comparing every positive with every negative."""
    y_true, y_score = np.array(list(pairs), dtype=float).T
    return (
        np.sign(y_score[y_true == 1][:, None] - y_score[y_true == 0]).mean() + 1
    ) / 2


def count_record_keys(rows):
    return Counter((row.collection_id, row.record_id, row.label) for row in rows)


def assert_classification_quality(
    rows, ground_truth, min_auc, probability="probability"
):
    assert count_record_keys(rows) == ground_truth.keys(5)
    assert all(0 <= row[probability] <= 1 for row in rows)
    assert all(
        row.prediction == (row[probability] > 0.5)
        for row in rows
        if "prediction" in row
    )
    for collection_id, scored_rows in group_rows(rows, "collection_id").items():
        if collection_id in ground_truth.with_at_least(100):
            assert (
                brute_force_roc_auc(
                    (row.label, row[probability]) for row in scored_rows
                )
                >= min_auc
            )


def assert_word_order_is_ignored(rows, ground_truth):
    rows_by_id = group_rows(rows, "collection_id", "record_id")
    scores_by_words = defaultdict(set)
    for collection_id in ground_truth.with_at_least(5):
        for record_id, _, tokens in ground_truth.by_collection[collection_id]:
            if len(scored_rows := rows_by_id[collection_id, record_id]) == 1:
                scores_by_words[collection_id, *sorted(tokens)].add(
                    scored_rows[0].probability
                )
    assert all(len(probabilities) == 1 for probabilities in scores_by_words.values())


def assert_negative_count_within_tolerance(n_sampled, positives, negatives):
    expected = positives * negatives / (positives + negatives)
    assert abs(n_sampled - expected) <= 6 * math.sqrt(expected) + 3


@of(labels.label_collections)
def test_training_sets_keep_all_positives_and_downsample_negatives(
    rows, spark, data_dir, tweets
):
    assert count_record_keys(rows) == tweets.keys()
    assert all(row.in_training for row in rows if row.label)
    for collection_id, records in group_rows(rows, "collection_id").items():
        n_sampled = sum(row.in_training for row in records if not row.label)
        assert_negative_count_within_tolerance(n_sampled, *tweets.sizes(collection_id))

    # Row order differs between the table and the text directories, but both must produce the same sample.
    exported_rows = labels.write_training_set(spark, data_dir).collect()
    assert count_record_keys(exported_rows) == count_record_keys(
        row for row in rows if row.in_training
    )
    assert all(row.words == row.clean_text.lower() for row in exported_rows)


@of(labels.balanced_training_set)
def test_balanced_training_sets_have_equal_class_sizes(rows, tweets):
    assert count_record_keys(rows) == tweets.keys()
    for (collection_id, _), records in group_rows(
        rows, "collection_id", "label"
    ).items():
        assert sum(row.in_training for row in records) == min(
            tweets.sizes(collection_id)
        )


def assert_valid_sample(rows, population, class_column):
    class_sizes = Counter(record[:2] for record in population)
    samples = group_rows(rows, "collection_id", class_column)
    assert samples.keys() == class_sizes.keys()
    for key, sample in samples.items():
        assert sorted(row.sample_no for row in sample) == list(
            range(1, min(20, class_sizes[key]) + 1)
        )
        assert {row.n_in_class for row in sample} == {class_sizes[key]}


@of(labels.review_training_sample)
def test_training_samples_are_stratified_by_label(rows, data_dir):
    population = select(
        data_dir, "SELECT collection_id, label, record_id, raw_text FROM labelled"
    )
    assert_valid_sample(rows, population, "label")
    assert Counter(
        (row.collection_id, row.label, row.record_id, row.raw_text) for row in rows
    ) <= Counter(population)


@of(scores.review_prediction_sample)
def test_prediction_samples_match_source_scores_and_texts(rows, data_dir):
    population = select(
        data_dir,
        "SELECT collection_id, prediction, record_id, probability FROM current_scores "
        "SEMI JOIN records USING (collection_id, record_id)",
    )
    assert_valid_sample(rows, population, "prediction")
    sample_counts = Counter(
        (row.collection_id, row.prediction, row.record_id, row.probability)
        for row in rows
    )
    assert sample_counts <= Counter(population)
    texts = set(
        select(data_dir, "SELECT collection_id, record_id, raw_text FROM records")
    )
    assert {(row.collection_id, row.record_id, row.raw_text) for row in rows} <= texts


@of(words.term_frequencies)
def test_feature_hashing_preserves_counts_and_distributes_words_evenly(rows, data_dir):
    expected = select(
        data_dir, "SELECT collection_id, record_id, word, tf FROM word_counts"
    )
    assert Counter(row[:4] for row in rows) == Counter(expected)
    word_buckets = {(word, bucket) for _, _, word, _, bucket, _ in rows}
    assert len(word_buckets) == len(dict(word_buckets))
    used_buckets = {bucket for _, bucket in word_buckets}
    num_features = 2**18
    assert used_buckets <= set(range(num_features))
    assert len(used_buckets) >= 0.9 * num_features * (
        1 - math.exp(-len(word_buckets) / num_features)
    )


@of(patterns.greedy_pattern_cover)
def test_greedy_cover_equals_brute_force(rows, data_dir):
    candidates, expected = defaultdict(list), []
    for collection_id, pattern, *_ in run_sql(data_dir, patterns_sql.RANKED_PATTERNS)[
        1
    ]:
        if 2 <= len(pattern.split()) <= 4:
            candidates[collection_id].append(pattern)
    for collection_id, baskets in select(
        data_dir, "SELECT collection_id, list(basket) FROM tokens GROUP BY ALL"
    ):
        inverted_index, covered = defaultdict(set), set()
        for basket_id, basket in enumerate(baskets):
            for term in basket:
                inverted_index[term].add(basket_id)
        matches = {
            p: set.intersection(*map(inverted_index.get, p.split()))
            for p in candidates[collection_id]
        }
        for step in range(1, 11):
            n_new, pattern = max(
                ((len(ids - covered), pattern) for pattern, ids in matches.items()),
                default=(0, ""),
            )
            if n_new:
                covered |= matches[pattern]
                expected.append(
                    (
                        collection_id,
                        step,
                        pattern,
                        n_new,
                        len(covered),
                        len(covered) / len(baskets),
                    )
                )
    assert sorted(rows) == sorted(expected)


@of(runs.classify_collections)
def test_predict_mode(rows, tweets):
    assert_classification_quality(rows, tweets, 0.9)
    assert_word_order_is_ignored(rows, tweets)


@of(runs.classify_then_rescore)
def test_saved_models_reproduce_original_scores_and_score_new_records(
    rows, data_dir, tweets
):
    is_old = "epoch_us(delivered_at) <= (SELECT max(epoch_us(delivered_at)) - 168 * 3600e6 FROM tweet_lines)"
    old = GroundTruth(
        select(
            data_dir,
            f"SELECT collection_id, record_id, label, words FROM labelled WHERE {is_old}",
        )
    )
    current = GroundTruth(
        (id_, *record)
        for id_ in old.with_at_least(5)
        for record in tweets.by_collection[id_]
    )
    by_mode = group_rows(rows, "run_mode")
    assert_classification_quality(by_mode["predict"], old, 0.9)
    assert_classification_quality(by_mode["score"], current, 0.9)
    assert Counter(row[1:] for row in by_mode["predict"]) < Counter(
        row[1:] for row in by_mode["score"]
    )


@of(runs.evaluate_method)
def test_classifier_auc_is_at_least_pattern_auc(rows, data_dir, tweets):
    confusion = Counter(
        select(
            data_dir,
            "SELECT collection_id, verdict, label FROM labelled NATURAL JOIN verdicts",
        )
    )
    assert {row.collection_id for row in rows} == tweets.with_at_least(5)
    meets_baseline = []
    for row in rows:
        tp, fn, fp, tn = (
            confusion[row.collection_id, verdict, label]
            for verdict in (1, 0)
            for label in (1, 0)
        )
        assert (
            row[1:5] == (tp + fn, fp + tn, tp, fp)
            and row.model_tp <= tp + fn
            and row.model_fp <= fp + tn
        )
        if min(tp + fn, fp + tn) == 0:
            assert row.pattern_auc is None and row.model_auc is None
            continue
        assert row.pattern_auc == pytest.approx(
            (1 + tp / (tp + fn) - fp / (fp + tn)) / 2
        )
        if (
            min(tp + fn, fp + tn, *tweets.sizes(row.collection_id)) >= 100
            and row.pattern_auc >= 0.6
        ):
            meets_baseline.append(row.model_auc >= row.pattern_auc)
    assert all(meets_baseline)


@of(scores.calibrate_scores)
def test_calibrated_scores_match_isotonic_regression(rows, data_dir):
    scores_sql = "SELECT collection_id, record_id, probability, verdict FROM current_scores NATURAL LEFT JOIN verdicts"
    expected = []
    for records in group_rows(select(data_dir, scores_sql), 0).values():
        groups = sorted(
            group_rows((row for row in records if row[3] is not None), 2).items()
        )
        n = np.cumsum([0, *(len(group) for _, group in groups)])
        cum_positives = np.cumsum(
            [0, *(sum(row[3] for row in group) for _, group in groups)]
        )
        # Max-min formula: the fit at i is the max over start <= i of the min over end >= i of the interval mean.
        fitted = [
            (
                (cum_positives[i + 1 :] - cum_positives[: i + 1, None])
                / (n[i + 1 :] - n[: i + 1, None])
            )
            .min(axis=1)
            .max()
            for i in range(len(groups))
        ]
        knots = [score for score, _ in groups]
        expected += [
            (*row[:3], float(np.interp(row[2], knots, fitted)) if groups else None)
            for row in records
        ]
    assert_same_rows(rows, expected)


@of(runs.classify_webpages)
def test_webpages_are_classified_on_full_text(rows, data_dir):
    pages = load_ground_truth(data_dir, "webpages", "coalesce(page_text, '')")
    assert_classification_quality(rows, pages, 0.85)
    lengths = [
        (page[0], len(page[2]))
        for id_ in pages.with_at_least(5)
        for page in pages.by_collection[id_]
    ]
    assert Counter((row.record_id, row.n_words) for row in rows) == Counter(lengths)


@of(documents.classify_store)
def test_only_trainable_documents_are_rescored(rows, data_dir):
    stored_scores = dict(
        select(data_dir, "SELECT record_id, relevance FROM document_store")
    )
    assert sorted(row.record_id for row in rows) == sorted(stored_scores)
    ground_truth = load_ground_truth(data_dir, "document_store", "doc_text")
    assert_classification_quality(
        [row for row in rows if row.rescored],
        ground_truth,
        0.9,
        probability="relevance",
    )
    assert all(
        (row.label, row.relevance) == (None, stored_scores[row.record_id])
        for row in rows
        if not row.rescored
    )


@of(runs.mine_then_classify)
def test_top_mined_pattern_overrides_chosen_pattern(rows, data_dir):
    top_patterns = {
        id_: p
        for id_, rank, p, *_ in run_sql(data_dir, patterns_sql.SHORTLIST)[1]
        if rank == 1
    }
    records = select(data_dir, "SELECT collection_id, record_id, words FROM records")
    ground_truth = GroundTruth(
        (id_, record_id, int(set(top_patterns[id_].split()) <= set(tokens)), tokens)
        for id_, record_id, tokens in records
        if id_ in top_patterns
    )
    assert all(row.pattern == top_patterns[row.collection_id] for row in rows)
    assert_classification_quality(rows, ground_truth, 0.9)


@of(runs.run_modes)
def test_every_mode_reports_every_collection(rows, data_dir, tweets):
    sizes = dict(
        select(
            data_dir,
            "SELECT collection_id, coalesce(n, 0) FROM collections NATURAL LEFT JOIN collection_sizes",
        )
    )
    n_patterns = Counter(
        row[0] for row in run_sql(data_dir, patterns_sql.RANKED_PATTERNS)[1]
    )
    assert sorted(row[:2] for row in rows) == sorted(
        product(("FPM", "predict", "training"), sizes)
    )
    for mode, collection_id, n_records, status, output_name, n_written in rows:
        positives, negatives = tweets.sizes(collection_id)
        conditions = {
            "no_data": n_records == 0,
            "no_pattern": mode != "FPM" and positives + negatives == 0,
            "no_positives": mode != "FPM" and positives == 0,
            "too_few": mode == "predict" and min(positives, negatives) < 5,
            "done": True,
        }
        assert (n_records, status) == (
            sizes[collection_id],
            next(name for name, met in conditions.items() if met),
        )
        if status != "done":
            assert (output_name, n_written) == (None, 0)
            continue
        assert output_name.startswith(f"20240501-120000_{collection_id}_")
        assert output_name.endswith(".txt") == (mode == "FPM")
        if mode == "training":
            assert_negative_count_within_tolerance(
                n_written - positives, positives, negatives
            )
        else:
            assert n_written == (
                n_patterns[collection_id] if mode == "FPM" else n_records
            )


@of(runs.resume_classification)
def test_resumed_run_has_every_record_once(rows, tweets):
    record_ids = {
        id_: [record[0] for record in tweets.by_collection[id_]]
        for id_ in tweets.with_at_least(5)
    }
    expected = [
        (collection_id, len(ids), len(set(ids)), 0)
        for collection_id, ids in record_ids.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert {row[4] for row in rows} == {1, 2}


@of(classifiers.train_classifier)
def test_word_weights_predict_labels(rows, tweets):
    models = group_rows(rows, "collection_id")
    assert models.keys() == tweets.with_at_least(5)
    for collection_id, weight_rows in models.items():
        records, weights = tweets.by_collection[collection_id], {
            row.word: row.weight for row in weight_rows
        }
        assert sorted(row.word for row in weight_rows) == sorted(
            {word for *_, tokens in records for word in tokens}
        )
        assert len({row.intercept for row in weight_rows}) == 1
        assert len({(row.bucket, row.weight) for row in weight_rows}) == len(
            {row.bucket for row in weight_rows}
        )
        assert all(
            0 <= row.bucket < 10000 and math.isfinite(row.weight) for row in weight_rows
        )
        if collection_id in tweets.with_at_least(100):
            assert (
                brute_force_roc_auc(
                    (label, sum(map(weights.get, tokens)))
                    for _, label, tokens in records
                )
                >= 0.9
            )


@of(classifiers.training_error)
def test_training_error_is_small(rows, tweets):
    assert {row.collection_id for row in rows} == tweets.with_at_least(5)
    for row in rows:
        positives, negatives = tweets.sizes(row.collection_id)
        assert (row.n_records, row.n_positives) == (positives + negatives, positives)
        assert_negative_count_within_tolerance(
            row.n_training - positives, positives, negatives
        )
        assert (row.error_rate, row.error_per_record) == (
            row.n_errors / row.n_training,
            row.n_errors / row.n_records,
        )
        assert row.error_rate <= 0.15 or min(positives, negatives) < 100


@of(classifiers.persist_models)
def test_reloaded_models_give_the_same_scores(rows, tweets):
    assert_classification_quality(rows, tweets, 0.9)
    assert all(row.probability == row.reloaded_probability for row in rows)


@of(classifiers.converged_classifier)
def test_converged_coefficients_are_optimal(rows, tweets):
    models = group_rows(rows, "collection_id")
    assert models.keys() == tweets.with_at_least(5)
    for collection_id, coefficient_rows in models.items():
        records = tweets.by_collection[collection_id]
        n, doc_freqs = len(records), Counter(
            word for *_, tokens in records for word in set(tokens)
        )
        features = {
            word: doc_freq
            for word, doc_freq in doc_freqs.items()
            if 100 * doc_freq >= n
        }
        assert {row.word: row.df for row in coefficient_rows} == {
            **features,
            "(intercept)": n,
        }

        idf = np.log((n + 1) / (np.array(list(features.values())) + 1))
        term_freqs = (Counter(tokens) for *_, tokens in records)
        x = np.column_stack(
            [
                np.array([[tf[word] for word in features] for tf in term_freqs]) * idf,
                np.ones(n),
            ]
        )
        y, penalty_mask = np.array([label for _, label, _ in records]), np.append(
            np.ones(len(features)), 0
        )

        def objective(w):
            return np.mean(np.logaddexp(0, x @ w) - y * (x @ w)) + penalty_mask @ (
                0.008 * np.abs(w) + 0.001 * w**2
            )

        # Warm-start an independent solver (accelerated proximal gradient descent) from the returned coefficients.
        coefficients = {row.word: row.coefficient for row in coefficient_rows}
        w_initial = w_current = w_lookahead = np.array(
            [coefficients[word] for word in [*features, "(intercept)"]]
        )
        step_size = 4 * n / np.linalg.norm(x, 2) ** 2
        for k in range(300):
            w_updated = (
                w_lookahead
                - step_size * x.T @ (1 / (1 + np.exp(-x @ w_lookahead)) - y) / n
            )
            w_thresholded = np.sign(w_updated) * np.maximum(
                np.abs(w_updated) - step_size * 0.008 * penalty_mask, 0
            )
            w_current, w_previous = (
                w_thresholded / (1 + step_size * 0.002 * penalty_mask),
                w_current,
            )
            w_lookahead = w_current + k / (k + 3) * (w_current - w_previous)
        assert objective(w_initial) - objective(w_current) <= 1e-3


@of(classifiers.ensemble_classifier)
def test_ensemble_averages_better_than_random_base_models(rows, tweets):
    assert_classification_quality(rows, tweets, 0.85)
    assert all(
        math.isclose(row.probability, (row.p_words + row.p_pairs + row.p_context) / 3)
        for row in rows
    )
    by_collection = group_rows(rows, "collection_id")
    for collection_id in tweets.with_at_least(100):
        for score_column in ("p_words", "p_pairs", "p_context"):
            assert (
                brute_force_roc_auc(
                    (row.label, row[score_column])
                    for row in by_collection[collection_id]
                )
                > 0.5
            )


@of(streams.stream_update_classifier)
def test_online_classifier_learns_the_labels(rows, tweets):
    assert_classification_quality(rows, tweets, 0.85)
    assert_word_order_is_ignored(rows, tweets)


@of(classifiers.multiclass_classifier)
def test_multiclass_classifier_assigns_positives_to_their_collection(
    rows, data_dir, tweets
):
    classes = {
        id_: tweets.sizes(id_)[0]
        for id_ in list(tweets.by_collection)
        if tweets.sizes(id_)[0] >= 5
    }
    assert Counter(row[:2] for row in rows) == Counter(
        select(data_dir, "SELECT collection_id, record_id FROM records")
    )
    assert all(
        row.predicted_collection in classes and 1 / len(classes) <= row.probability <= 1
        for row in rows
    )
    examples = group_rows((row for row in rows if row.is_example), "collection_id")
    assert {
        collection_id: len(positives) for collection_id, positives in examples.items()
    } == classes
    for collection_id, positives in examples.items():
        assert (
            len(positives) < 100
            or np.mean([row.predicted_collection == collection_id for row in positives])
            >= 0.85
        )


@of(classifiers.train_on_judgments)
def test_classifier_predicts_held_out_verdicts(rows, data_dir):
    expected = select(
        data_dir,
        """
        SELECT collection_id, record_id, verdict FROM records LEFT JOIN verdicts USING (record_id)
        WINDOW collection AS (PARTITION BY collection_id)
        QUALIFY count(DISTINCT record_id) FILTER (verdict = 0) OVER collection >= 2
            AND count(DISTINCT record_id) FILTER (verdict = 1) OVER collection >= 2
        """,
    )
    assert Counter(row[:3] for row in rows) == Counter(expected)
    assert all(0 <= row.probability <= 1 for row in rows)
    for judged_rows in group_rows(
        (row for row in rows if row.verdict is not None), "collection_id"
    ).values():
        if min(Counter(row.verdict for row in judged_rows).values()) >= 100:
            assert (
                brute_force_roc_auc(
                    (row.verdict, row.probability) for row in judged_rows
                )
                >= 0.65
            )


@of(experiments.grid_search)
def test_grid_search_selects_best_of_eight_param_combinations(
    rows, spark, data_dir, tweets
):
    searches = group_rows(rows, "collection_id")
    best_models = {
        row.collection_id: row
        for row in experiments.select_best_model(spark, data_dir).collect()
    }
    assert searches.keys() == best_models.keys() == tweets.with_at_least(5)
    for collection_id, trials in searches.items():
        grid = sorted((row.num_features, row.penalty) for row in trials)
        assert grid == [
            (num_features, penalty)
            for num_features in (10, 100, 1000, 10000)
            for penalty in (0.01, 0.1)
        ]
        best = max(
            trials, key=lambda row: (row.mean_auc, -row.num_features, row.penalty)
        )
        assert [row for row in trials if row.is_best] == [best]
        assert best_models[collection_id][1:4] == pytest.approx(
            (best.num_features, best.penalty, best.mean_auc)
        )
        assert best.n_positives == tweets.sizes(collection_id)[0]
        assert best.mean_auc >= 0.9 or collection_id not in tweets.with_at_least(100)


@of(experiments.best_classifier)
def test_every_kind_of_classifier_learns(rows, tweets):
    searches = group_rows(rows, "collection_id")
    assert searches.keys() == tweets.with_at_least(5)
    for collection_id, trials in searches.items():
        assert sorted(row.classifier for row in trials) == [
            "linear_svm",
            "logistic_regression",
            "naive_bayes",
        ]
        best = min(trials, key=lambda row: (-row.mean_auc, row.classifier))
        assert [row for row in trials if row.is_best] == [best]
        if collection_id in tweets.with_at_least(100):
            assert best.mean_auc >= 0.9 and all(row.mean_auc >= 0.7 for row in trials)


@of(experiments.adaptive_tuning)
def test_adaptive_search_starts_from_defaults_and_selects_best_trial(rows, tweets):
    searches = group_rows(rows, "collection_id")
    assert searches.keys() == tweets.with_at_least(5)
    for trials in searches.values():
        step_by_params = {
            (row.num_features, row.penalty, row.l1_ratio): row.step_no for row in trials
        }
        assert len(step_by_params) == 9 and step_by_params[10000, 0.01, 0.8] == 1
        assert [row.mean_auc for row in trials if row.is_best] == [
            max(row.mean_auc for row in trials)
        ]


@of(experiments.compare_feature_sets)
def test_feature_sets_have_expected_vocabulary_sizes_and_auc(rows, data_dir, tweets):
    [(stop_words,)] = select(data_dir, "SELECT stops FROM stop_list")
    pattern_terms = dict(select(data_dir, "SELECT * FROM chosen_patterns"))
    assert {row.collection_id for row in rows} == tweets.with_at_least(5)
    for collection_id, results in group_rows(rows, "collection_id").items():
        vocab = {
            word
            for *_, tokens in tweets.by_collection[collection_id]
            for word in tokens
        }
        terms = vocab - set(stop_words)
        sizes = {
            "words": len(vocab),
            "terms": len(terms),
            "context": len(terms - set(pattern_terms[collection_id])),
        }
        assert {row.feature_set: row.n_vocabulary for row in results} == sizes
        if collection_id in tweets.with_at_least(100):
            auc = {row.feature_set: row.mean_auc for row in results}
            assert min(auc["words"], auc["terms"]) >= max(0.9, auc["context"] - 0.05)


@of(experiments.learning_curve)
def test_learning_curve_has_expected_split_sizes(rows, tweets):
    assert sorted(row[:2] for row in rows) == sorted(
        product(tweets.with_at_least(5), (10, 25, 50, 100))
    )
    for row in rows:
        class_sizes = tweets.sizes(row.collection_id)
        assert row.n_held_out == sum(size // 5 for size in class_sizes)
        assert row.n_training == 2 * math.ceil(
            min(size - size // 5 for size in class_sizes) * row.train_percent / 100
        )
        assert (
            (0.85 if row.train_percent == 100 and min(class_sizes) >= 100 else 0)
            <= row.auc
            <= 1
        )


@of(experiments.representative_training_gain)
def test_centroid_and_random_sampling_are_evaluated_on_judged_records(
    rows, data_dir, tweets
):
    expected = select(
        data_dir,
        """
        SELECT collection_id,
               2 * ceil(least(count_if(verdict IS NULL AND label = 1), count_if(verdict IS NULL AND label = 0)) / 2),
               count(verdict)
        FROM labelled LEFT JOIN verdicts USING (record_id)
        GROUP BY ALL
        """,
    )
    assert sorted(row[:3] for row in rows) == sorted(
        row for row in expected if row[0] in tweets.with_at_least(5)
    )
    evaluated_rows = [row for row in rows if row.gain is not None]
    assert all(
        row.gain == row.representative_auc - row.random_auc for row in evaluated_rows
    )
    assert (
        np.median(
            [min(row.representative_auc, row.random_auc) for row in evaluated_rows]
        )
        > 0.6
    )


@of(patterns.approx_frequent_patterns)
def test_approx_frequent_patterns_are_exact_for_small_collections(rows, data_dir):
    exact_patterns = run_sql(data_dir, patterns_sql.RANKED_PATTERNS)[1]
    expected = sorted(
        row[:3] for row in exact_patterns if 2 <= len(row[1].split()) <= 4
    )
    assert sorted(rows) == expected


@of(words.approx_frequent_words)
def test_approx_frequent_words_include_all_heavy_hitters(rows, data_dir):
    counts = dict(
        select(
            data_dir,
            "SELECT term, count(*) FROM (SELECT unnest(terms) AS term FROM tokens) GROUP BY 1",
        )
    )
    total = sum(counts.values())
    assert {row.term for row in rows} >= {
        term for term, n in counts.items() if n >= 0.001 * total
    }
    for term, estimate, total_terms in rows:
        assert total_terms == total
        assert (
            counts[term] >= 0.0008 * total
            and abs(estimate - counts[term]) <= 0.0002 * total
        )


@of(words.approx_vocabulary_size)
def test_approx_vocabulary_sizes_are_within_tolerance(rows, data_dir):
    expected = select(
        data_dir,
        """
        SELECT coalesce(r.collection_id, 'all'), count(DISTINCT row_no), count(DISTINCT word),
               count(DISTINCT r.record_id)
        FROM records r LEFT JOIN word_counts USING (row_no)
        GROUP BY ROLLUP (r.collection_id)
        """,
    )
    for row, exact in zip(sorted(rows), sorted(expected), strict=True):
        assert row[:2] == exact[:2] and row[2:] == pytest.approx(
            exact[2:], rel=0.05, abs=2
        )


@of(scores.approx_score_quantiles)
def test_approx_percentiles_have_bounded_rank_error(rows, data_dir):
    estimates = group_rows(rows, "collection_id", "run")
    run_scores = select(
        data_dir,
        "SELECT collection_id, run, list(probability) FROM saved_scores GROUP BY ALL",
    )
    assert len(estimates) == len(run_scores)
    for collection_id, run, values in run_scores:
        percentiles, n = sorted(estimates[collection_id, run]), len(values)
        assert [(row.pct, row.n_scores) for row in percentiles] == [
            (pct, n) for pct in (1, 5, 25, 50, 75, 95, 99)
        ]
        assert all(
            low.probability <= high.probability
            for low, high in combinations(percentiles, 2)
        )
        for row in percentiles:
            assert row.probability in values
            assert (
                sum(value < row.probability for value in values)
                <= (row.pct / 100 + 0.005) * n + 1
            )
            assert (
                sum(value <= row.probability for value in values)
                >= (row.pct / 100 - 0.005) * n - 1
            )
