"""Validate saved scores, deduplicate them across runs, and compute summary statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, explode, expr, lag, lead, lit

from topicsieve.functions import text
from topicsieve.functions.scores import is_relevant, prediction
from topicsieve.operators.joins import join_by_key
from topicsieve.operators.sketches import quantile_points
from topicsieve.runtime.sizing import prepare_lookup_table

N_BINS = 10
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

_RUN_KEYS = ["collection_id", "run"]
_VALID_FILE_NAME_EXPR = r"file_name RLIKE r'\A\d{8}-\d{6}_[^_]+_'"
_NUMBER_REGEX = r"\A\d+(\.\d+)?([eE][-+]?\d+)?\z"


def validate_score_lines(lines: DataFrame) -> DataFrame:
    """Parse `raw_line` into `record_id` and `probability`, which is null unless the line is a valid score."""
    is_well_formed = f"{_VALID_FILE_NAME_EXPR} AND size(fields) = 2 AND get(fields, 1) RLIKE r'{_NUMBER_REGEX}'"
    parsed_score = expr(
        f"if({is_well_formed}, try_cast(get(fields, 1) AS DOUBLE), NULL)"
    )
    return (
        lines.withColumn("fields", text.evaluate_once(text.split_tsv_line("raw_line")))
        .withColumn("number", text.evaluate_once(parsed_score))
        .selectExpr(
            "file_name",
            "get(fields, 0) AS record_id",
            "if(number <= 1, number, NULL) AS probability",
        )
    )


def with_run(files: DataFrame) -> DataFrame:
    """Add `collection_id` and `run`, parsed from a valid `file_name`."""
    return files.selectExpr(
        "*",
        "split_part(file_name, '_', 2) AS collection_id",
        "left(file_name, 15) AS run",
    )


def accepted(validated_lines: DataFrame) -> DataFrame:
    """Return `collection_id`, `run`, `record_id` and `probability` for the valid scores from `validate_score_lines`."""
    return with_run(validated_lines.filter("probability IS NOT NULL")).select(
        *_RUN_KEYS, "record_id", "probability"
    )


def parse_scores(lines: DataFrame) -> DataFrame:
    """Parse scores from `file_name` and `raw_line`, dropping headers, malformed lines and files with invalid names."""
    return accepted(validate_score_lines(lines))


def audit_score_files(validated_lines: DataFrame) -> DataFrame:
    """Report whether each file's name is valid, along with its total and rejected line counts."""
    return (
        validated_lines.groupBy("file_name")
        .agg(
            expr("count(*) AS n_lines"),
            expr("count_if(probability IS NULL) AS n_rejected"),
        )
        .selectExpr(
            "file_name",
            f"{_VALID_FILE_NAME_EXPR} AS well_named",
            "n_lines",
            "n_rejected",
        )
    )


def latest_scores(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest `run` and its `probability` for each key, breaking ties by highest probability."""
    return (
        scores.groupBy(*keys)
        .agg(expr("max(struct(run, probability)) AS newest"))
        .select(*keys, "newest.*")
    )


def current_scores(scores: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Return each record's latest score with its `prediction` and the number of runs that scored the record.

    The `carried` columns are passed through and must be constant across all scores of a record.
    """
    keys = ["collection_id", "record_id", *carried]
    return (
        scores.groupBy(*keys)
        .agg(
            expr("max(struct(run, probability)) AS newest"),
            expr("bigint(size(collect_set(run))) AS n_runs"),
        )
        .select(
            *keys,
            "newest.*",
            prediction("newest.probability").alias("prediction"),
            "n_runs",
        )
    )


def with_current_scores(records: DataFrame, current_scores_df: DataFrame) -> DataFrame:
    """Inner-join records to their current scores, adding `run`, `probability` and `prediction`."""
    return join_by_key(
        records,
        current_scores_df.drop("n_runs"),
        ["collection_id", "record_id"],
        "inner",
    )


def unscored_records(records: DataFrame, scores: DataFrame) -> DataFrame:
    """Return the records that no run has scored."""
    scored_keys = scores.select("collection_id", "record_id").distinct()
    return join_by_key(
        records, scored_keys, ["collection_id", "record_id"], "left_anti"
    )


def probability_histogram(scores: DataFrame, n_bins: int = N_BINS) -> DataFrame:
    """Count each run's scores in equal-width bins from its minimum to its maximum probability, including empty bins.

    Only the last bin includes its upper edge. A run with a single distinct value gets a range of width 1 around it.
    """
    ranges = prepare_lookup_table(
        scores.groupBy(*_RUN_KEYS).agg(
            expr("min(probability) AS lo"), expr("max(probability) AS hi")
        )
    )
    bin_no = f"if(lo = hi, {n_bins // 2 + 1}, least({n_bins}, floor({n_bins} * (probability - lo) / (hi - lo)) + 1))"
    counts = (
        scores.join(ranges, _RUN_KEYS)
        .groupBy(*_RUN_KEYS, expr(f"int({bin_no}) AS bin_no"))
        .agg(expr("count(*) AS n_scores"))
    )
    bins = ranges.selectExpr(
        *_RUN_KEYS,
        "if(lo = hi, lo - 0.5D, lo) AS lo",
        "if(lo = hi, hi + 0.5D, hi) AS hi",
        f"explode(sequence(1, {n_bins})) AS bin_no",
    )
    return bins.join(counts, [*_RUN_KEYS, "bin_no"], "left").selectExpr(
        *_RUN_KEYS,
        "bin_no",
        f"lo + (bin_no - 1) * (hi - lo) / {n_bins} AS bin_low",
        f"lo + bin_no * (hi - lo) / {n_bins} AS bin_high",
        "coalesce(n_scores, 0) AS n_scores",
    )


def unit_histogram(scores: DataFrame, n_bins: int = N_BINS) -> DataFrame:
    """Count each run's scores in fixed bins over [0, 1]. Needs no min/max pass, so it also works on a stream."""
    bin_no = expr(f"int(least({n_bins}, floor({n_bins} * probability) + 1)) AS bin_no")
    return scores.groupBy(*_RUN_KEYS, bin_no).agg(expr("count(*) AS n_scores"))


def approx_quantiles(
    scores: DataFrame, percentiles: Sequence[int] = PERCENTILES, n_points: int = 1000
) -> DataFrame:
    """Estimate percentiles of each run's probabilities, with a rank error of 1.5 / `n_points`."""
    run_window = Window.partitionBy(*_RUN_KEYS)
    return (
        quantile_points(scores, _RUN_KEYS, "probability", n_points)
        .withColumns(
            {
                "reached": F.sum("n").over(run_window.orderBy("point")),
                "total": F.sum("n").over(run_window),
            }
        )
        .withColumn("pct", explode(lit(list(percentiles))))
        .filter("100 * reached >= pct * total")
        .groupBy(*_RUN_KEYS, "pct")
        .agg(
            F.min("point").alias("probability"),
            expr(f"max(total) DIV {n_points} AS n_scores"),
        )
    )


def collection_relevance(current_scores_df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each catalog entry's share of relevant predictions and mean probability from its current scores."""
    stats = current_scores_df.groupBy("collection_id").agg(
        expr("count(*) AS n_scored"),
        expr("count_if(prediction = 1) AS n_relevant"),
        expr("avg(prediction) AS relevant_share"),
        expr("avg(probability) AS mean_probability"),
    )
    entries = catalog.select("collection_id", "collection_name")
    return entries.join(stats, "collection_id", "left").fillna(
        0, ["n_scored", "n_relevant"]
    )


def compare_runs(scores: DataFrame) -> DataFrame:
    """Summarize score changes between consecutive runs of each collection.

    Each score is emitted once for each of its two adjacent run pairs, replacing a self-join with one aggregation.
    """
    run_order_window = Window.partitionBy("collection_id").orderBy("run")
    adjacent_runs = (
        scores.select(*_RUN_KEYS)
        .distinct()
        .withColumns(
            {
                "earlier": lag("run").over(run_order_window),
                "later": lead("run").over(run_order_window),
            }
        )
    )
    stack_expr = "stack(2, run, earlier, probability, NULL, later, run, NULL, probability) AS (run, previous_run, now, was)"
    now_relevant = is_relevant("now")
    was_relevant = is_relevant("was")
    return (
        scores.join(prepare_lookup_table(adjacent_runs), _RUN_KEYS)
        .selectExpr("collection_id", "record_id", stack_expr)
        .filter("run IS NOT NULL AND previous_run IS NOT NULL")
        .groupBy(*_RUN_KEYS, "previous_run", "record_id")
        .agg(expr("max(now) AS now"), expr("max(was) AS was"))
        .groupBy(*_RUN_KEYS, "previous_run")
        .agg(
            expr("count(now - was) AS n_common"),
            expr("count_if(was IS NULL) AS n_added"),
            expr("count_if(now IS NULL) AS n_removed"),
            count_if(now_relevant & ~was_relevant).alias("n_now_relevant"),
            count_if(~now_relevant & was_relevant).alias("n_now_irrelevant"),
            expr("avg(abs(now - was)) AS mean_abs_change"),
        )
    )
