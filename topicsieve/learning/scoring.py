"""Build tables of linear models (see `schemas.MODELS`) and score records with them."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr

from topicsieve.functions import text
from topicsieve.functions.scores import is_relevant, prediction, sigmoid
from topicsieve.learning.trainer import Model
from topicsieve.operators.evaluation import area_under_roc
from topicsieve.operators.joins import (
    WordLookupTable,
    dictionary_lookup_sql,
    pack_dictionaries,
)
from topicsieve.operators.ordering import top_n_per_group
from topicsieve.runtime.scratch import materialize_numbered
from topicsieve.runtime.sizing import (
    KIB,
    can_broadcast,
    collect_small,
    create_local_dataframe,
    estimate_input_bytes,
    task_count,
)
from topicsieve.sources import schemas

# Margins are rounded to this many decimals before being compared across models or records.
MARGIN_DECIMALS = 6

_MODEL_COLUMNS = ["collection_id", "model_id", "intercept", "num_features"]
# Maximum average stored model size at which inlining the model into each row is cheaper than a shuffle.
_MAX_INLINE_MODEL_BYTES = 256 * KIB
# SQL for a constant feature added once to every record. Words are never empty, so the empty string is a safe sentinel.
_INTERCEPT_FEATURE_SQL = "xxhash64('')"


def build_model_table(
    spark: SparkSession,
    models: Sequence[Model],
    trained_at: datetime | None = None,
    ids: Iterable[int] | None = None,
) -> DataFrame:
    """Convert fitted models to a DataFrame. By default, `ids` are derived from the training time and model index."""
    first_id = int(trained_at.timestamp()) * 1_000_000 if trained_at else 0
    rows = (
        {
            **vars(model.fit.setting),
            "model_id": model_id,
            "collection_id": model.fit.collection_id,
            "trained_at": trained_at,
            "intercept": model.weights.intercept,
            "weights": [
                {"bucket": bucket, "idf": idf, "coefficient": weight / idf}
                for bucket, weight, idf in zip(
                    model.weights.buckets, model.weights.values, model.idf
                )
            ],
        }
        for model_id, model in zip(
            ids or range(first_id, first_id + len(models)), models
        )
    )
    return create_local_dataframe(spark, rows, schemas.MODELS)


def newest_models(models: DataFrame) -> DataFrame:
    """Return the most recently trained model for each collection, breaking ties by highest model ID."""
    return top_n_per_group(
        models, ["collection_id"], [desc("trained_at"), desc("model_id")], 1, "place"
    ).drop("place")


def feature_weights(models: DataFrame) -> DataFrame:
    """Return each model's weight per occurrence of a `feature`. A model with no valid entries keeps one null row.

    A feature is the 64-bit hash of a word or, for a hashed model, of `num_features` and a bucket. Duplicate entries
    are summed.
    """
    is_valid_sql = (
        "idf * coefficient IS NOT NULL AND (word IS NOT NULL OR bucket IS NOT NULL)"
    )
    feature_sql = (
        "if(num_features IS NULL, xxhash64(word), xxhash64(num_features, bucket))"
    )
    return (
        models.repartition("collection_id")
        .selectExpr(*_MODEL_COLUMNS, "inline_outer(weights)")
        .groupBy(
            *_MODEL_COLUMNS, expr(f"if({is_valid_sql}, {feature_sql}, NULL) AS feature")
        )
        .agg(expr("sum(idf * coefficient) AS weight"), expr("min(idf) AS idf"))
    )


def _features_sql(tokens_col: str, num_features: int | str) -> str:
    """Build SQL that maps tokens to feature hashes. `num_features` is NULL for a word-based model."""
    feature_sql = f"if({num_features} IS NULL, xxhash64(token), xxhash64({num_features}, pmod(hash(token), {num_features})))"
    return f"transform({tokens_col}, token -> {feature_sql})"


class Scorer:
    """Scores any number of batch or streaming DataFrames against a model table that is prepared once.

    Small models are broadcast and inlined into each row, which avoids shuffling the records. Large models use a
    per-token weight lookup. Both strategies produce identical results.
    """

    def __init__(self, models: DataFrame):
        self._weights = feature_weights(models)
        self._packed = pack_dictionaries(self._weights, _MODEL_COLUMNS, "weight")
        size_ratio = estimate_input_bytes(self._packed) / _MAX_INLINE_MODEL_BYTES
        self._is_small = can_broadcast(self._packed) and (
            size_ratio <= 1 or size_ratio <= self._packed.count()
        )

    def collections(self) -> DataFrame:
        """Return the `collection_id` of each model."""
        return self._packed.select("collection_id")

    def margins(
        self,
        records: DataFrame,
        tokens_col: str = "words",
        on: Sequence[str] = ("collection_id",),
    ) -> DataFrame:
        """Join records to their models and add `model_id` and `margin`. Records without a model are dropped.

        Weights are summed in sorted feature order, so the result is identical regardless of token order.
        """
        features_sql = f"sort_array({_features_sql(tokens_col, 'num_features')})"
        if self._is_small:
            joined = records.join(self._packed, list(on))
        elif records.isStreaming:
            # Re-aggregating a stream requires state, so salt the join with one copy of the models per core instead.
            n_salts = records.sparkSession.sparkContext.defaultParallelism
            salted_models = self._packed.withColumn(
                "salt", expr(f"explode(sequence(0, {n_salts - 1}))")
            )
            joined = records.withColumn("salt", expr(f"pmod(hash(*), {n_salts})")).join(
                salted_models, [*on, "salt"]
            )
        else:
            return self._margins_by_token(records, features_sql, on)
        weight_sql = f"coalesce({dictionary_lookup_sql('feature')}, 0D)"
        margin = text.evaluate_once(
            expr(
                f"aggregate({features_sql}, intercept, (total, feature) -> total + {weight_sql})"
            )
        )
        return joined.withColumn("margin", margin).drop(
            "intercept", "num_features", "slots", "salt"
        )

    def _margins_by_token(
        self, records: DataFrame, features_sql: str, on: Sequence[str]
    ) -> DataFrame:
        joined = materialize_numbered(records.join(broadcast(self._heads), list(on)))
        exploded = joined.selectExpr(
            "row_no", "collection_id", "model_id", f"explode({features_sql}) AS feature"
        )
        matched_weights = (
            self._by_feature.attach_to(exploded)
            .filter("weight IS NOT NULL")
            .groupBy("row_no")
            .agg(
                expr(
                    "sort_array(collect_list(struct(feature, weight))).weight AS found"
                )
            )
        )
        margin = expr(
            "coalesce(aggregate(found, intercept, (total, weight) -> total + weight), intercept)"
        )
        scored = joined.join(
            matched_weights.hint("merge"), "row_no", "left"
        ).withColumn("margin", margin)
        return scored.drop("row_no", "intercept", "num_features", "found")

    @cached_property
    def _heads(self) -> DataFrame:
        metadata = self._packed.select(_MODEL_COLUMNS)
        return create_local_dataframe(
            metadata.sparkSession,
            (row.asDict() for row in collect_small(metadata)),
            metadata.schema.toDDL(),
        )

    @cached_property
    def _by_feature(self) -> WordLookupTable:
        """The feature weight lookup table. Feature frequency is estimated from IDF to identify hot join keys."""
        weights = self._weights.filter("feature IS NOT NULL").selectExpr(
            "collection_id",
            "model_id",
            "feature",
            "weight",
            "bigint(1e12 * exp(-greatest(idf, 0))) AS commonness",
        )
        return WordLookupTable(
            weights, ["collection_id", "model_id", "feature"], count="commonness"
        )

    def score(
        self,
        records: DataFrame,
        tokens_col: str = "words",
        on: Sequence[str] = ("collection_id",),
    ) -> DataFrame:
        """Score records as in `margins`, replacing the margin with the relevance `probability` and `prediction`."""
        return (
            self.margins(records, tokens_col, on)
            .withColumn("probability", sigmoid("margin"))
            .withColumn("prediction", prediction("probability"))
            .drop("margin")
        )


def evaluate_models(judged_records: DataFrame, models: DataFrame) -> DataFrame:
    """Compute each model's ROC AUC against `verdict` and flag the best per collection, breaking ties by recency."""
    margins = (
        Scorer(models)
        .margins(judged_records)
        .withColumn("margin", F.round("margin", MARGIN_DECIMALS))
    )
    auc_by_model = area_under_roc(margins, ["model_id"], "margin", "verdict")
    rank_sql = "row_number() OVER (PARTITION BY collection_id ORDER BY auc DESC, trained_at DESC, model_id DESC)"
    return models.join(auc_by_model, "model_id", "left").selectExpr(
        "model_id",
        "collection_id",
        "coalesce(n_positives + n_negatives, 0) AS n_judged",
        "auc",
        f"auc IS NOT NULL AND {rank_sql} = 1 AS is_best",
    )


def assign_best_collection(records: DataFrame, models: DataFrame) -> DataFrame:
    """Score every record against all models (one per collection) and assign it the highest-scoring collection.

    A single lookup per feature fetches its weights in all models, with intercepts treated as the weights of a constant
    feature. Records are repartitioned before being exploded, so the per-model sums need no additional shuffle.
    """
    weights = (
        feature_weights(models)
        .filter("feature IS NOT NULL")
        .select("collection_id", "feature", "weight")
    )
    weights_by_feature = (
        weights.union(
            models.selectExpr("collection_id", _INTERCEPT_FEATURE_SQL, "intercept")
        )
        .groupBy("feature")
        .agg(
            expr("collect_list(struct(collection_id AS owner, weight)) AS weights"),
            expr("count(*) AS n_models"),
        )
    )
    feature_dims = [
        row.num_features or "NULL"
        for row in collect_small(models.select("num_features").distinct())
    ]
    features_sql = ", ".join(
        [
            f"array({_INTERCEPT_FEATURE_SQL})",
            *(_features_sql("words", dim) for dim in feature_dims),
        ]
    )

    numbered = materialize_numbered(records)
    key_cols = ["row_no", "collection_id", "record_id"]
    repartitioned = numbered.repartition(task_count(numbered), "row_no")
    exploded = repartitioned.selectExpr(
        *key_cols, f"explode(sort_array(concat({features_sql}))) AS feature"
    )
    rounded_margin_sql = f"rint(margin * 1e{MARGIN_DECIMALS})"
    return (
        WordLookupTable(weights_by_feature, ["feature"], count="n_models")
        .attach_to(exploded)
        .selectExpr(*key_cols, "inline(weights)")
        .groupBy(*key_cols, "owner")
        .agg(expr("sum(weight) AS margin"))
        .groupBy(*key_cols)
        .agg(
            expr(
                f"min(struct(-{rounded_margin_sql}, owner AS best_collection, margin AS best_margin)) AS fit"
            ),
            expr("max(if(owner = collection_id, margin, NULL)) AS own_margin"),
        )
        .select(
            "collection_id",
            "record_id",
            "fit.best_collection",
            sigmoid("fit.best_margin").alias("best_probability"),
            sigmoid("own_margin").alias("own_probability"),
        )
        .withColumn(
            "misfiled",
            expr("best_collection != collection_id") & is_relevant("best_probability"),
        )
    )
