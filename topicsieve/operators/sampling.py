"""Deterministic random sampling that is unaffected by row order, partitioning and task retries.

Every draw hashes a row's `row_key` with a seed. Different seeds give independent draws.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, row_number

from topicsieve.functions.hashing import uniform
from topicsieve.operators.ordering import with_row_number
from topicsieve.runtime.scratch import materialize
from topicsieve.runtime.sizing import (
    BROADCAST_BYTES,
    broadcast_if_small,
    prepare_lookup_table,
)

_COPIES_PER_CHUNK = 10_000
# Size of a broadcast row holding one 64-bit bitmap word.
_BYTES_PER_WORD = 32
# The k-th smallest of n uniform draws is within this margin of k / n, except with probability of about 1e-14.
_MARGIN = "(8 * sqrt(quota) + 40) / group_size"


def with_row_keys(rows: DataFrame, content: str = "xxhash64(*)") -> DataFrame:
    """Add a `row_key` to stored rows, derived from `content` (SQL for a 64-bit row hash) and a duplicate index.

    Numbering duplicates lets each be sampled independently, so a heavily duplicated line cannot skew a sample. Only
    the hashes are counted. A fixed-size bitmap flags duplicate hashes, and unflagged rows are not shuffled. A false
    positive gets index 0, and therefore the same key it would have had unflagged.
    """
    n_words = max(1, BROADCAST_BYTES.of(rows.sparkSession) // _BYTES_PER_WORD)
    word_index = f"pmod(content_hash >> 6, {n_words}) AS bitmap_word"
    bit_mask = "shiftleft(1L, int(content_hash & 63))"
    hashed = rows.selectExpr("*", f"{content} AS content_hash")
    duplicate_hashes = hashed.groupBy("content_hash").count().filter("count > 1")
    bitmap = materialize(
        duplicate_hashes.groupBy(expr(word_index)).agg(
            expr(f"bit_or({bit_mask}) AS bitmap")
        )
    )
    joined = hashed.selectExpr("*", word_index).join(
        broadcast(bitmap), "bitmap_word", "left"
    )
    maybe_duplicate = expr(f"coalesce(bitmap, 0) & {bit_mask} != 0")
    unique_rows = joined.filter(~maybe_duplicate).selectExpr(
        *hashed.columns, "0L AS copy_no"
    )
    numbered = unique_rows.union(
        materialize(
            _numbered_copies(joined.filter(maybe_duplicate).select(hashed.columns))
        )
    )
    return numbered.selectExpr(
        *rows.columns, "xxhash64(content_hash, copy_no) AS row_key"
    )


def _numbered_copies(rows: DataFrame) -> DataFrame:
    """Number duplicates by counting them before the shuffle and exploding after it, splitting large groups across tasks."""
    columns = rows.columns
    counts = rows.groupBy(*columns).agg(expr("count(*) AS copies"))
    small_groups = counts.filter(f"copies <= {_COPIES_PER_CHUNK}").selectExpr(
        "*", "0L AS first_copy"
    )
    large_group_chunks = (
        counts.filter(f"copies > {_COPIES_PER_CHUNK}")
        .selectExpr(
            "*", f"explode(sequence(0L, copies - 1, {_COPIES_PER_CHUNK})) AS first_copy"
        )
        .repartition(
            rows.sparkSession.sparkContext.defaultParallelism, *columns, "first_copy"
        )
    )
    copy_numbers = (
        f"sequence(first_copy, least(first_copy + {_COPIES_PER_CHUNK}, copies) - 1)"
    )
    return small_groups.union(large_group_chunks).selectExpr(
        *columns, f"explode({copy_numbers}) AS copy_no"
    )


def sample_per_group(
    rows: DataFrame,
    group_sizes: DataFrame,
    keys: Sequence[str],
    n: int,
    seed: int | str,
) -> DataFrame:
    """Sample `n` rows per group, or all rows of a smaller group, adding `sample_no` and `group_size`.

    `group_sizes` holds each group's `group_size`, which allows nearly all rows to be filtered out before the shuffle.
    If that leaves a group below its quota, all rows are ranked instead, so the filter never changes the result.
    """
    quotas = materialize(
        group_sizes.selectExpr(*keys, "group_size", f"least(group_size, {n}) AS quota")
    )
    rows_with_draws = rows.join(broadcast_if_small(quotas), list(keys)).withColumn(
        "draw", uniform("row_key", seed)
    )

    def limit_to_quota(candidates: DataFrame) -> DataFrame:
        return with_row_number(
            candidates, keys, ["draw", "row_key"], "sample_no"
        ).filter("sample_no <= quota")

    sample = limit_to_quota(
        rows_with_draws.filter(f"draw < quota / group_size + {_MARGIN}")
    )
    if not quotas.join(
        sample.filter("sample_no = quota"), list(keys), "left_anti"
    ).isEmpty():
        sample = limit_to_quota(rows_with_draws)
    return sample.withColumn("sample_no", expr("int(sample_no)")).drop("draw", "quota")


def flag_exact_sample(
    rows: DataFrame,
    quotas: DataFrame,
    keys: Sequence[str],
    seed: int | str,
    flag_col: str,
) -> DataFrame:
    """Flag exactly `quota` random rows of each group, however large the quota, without sorting the whole group.

    `quotas` holds each group's `group_size` and `quota`. The rows with the smallest draws are flagged. Draws are
    bucketed as below, within or above a narrow band around the expected cutoff; the three buckets are counted, and
    only the one containing the cutoff is ranked.
    """
    offset = "draw - quota / group_size"
    bucketed = (
        rows.join(
            prepare_lookup_table(quotas.select(*keys, "group_size", "quota")),
            list(keys),
        )
        .withColumn("draw", uniform("row_key", seed))
        .withColumn(
            "zone",
            expr(f"if(abs({offset}) <= {_MARGIN}, 0, CAST(sign({offset}) AS INT))"),
        )
    )
    cutoffs = (
        bucketed.groupBy(*keys, "quota", "zone")
        .agg(expr("count(*) AS n"))
        .withColumn(
            "before",
            F.sum("n").over(Window.partitionBy(*keys).orderBy("zone")) - col("n"),
        )
        .filter("before < quota AND quota <= before + n")
        .selectExpr(*keys, "zone AS cut_zone", "quota - before AS still_needed")
    )
    joined = bucketed.join(prepare_lookup_table(cutoffs), list(keys), "left")
    rank_in_bucket = row_number().over(
        Window.partitionBy(*keys).orderBy("draw", "row_key")
    )
    cutoff_bucket = joined.filter("zone = cut_zone").withColumn(
        flag_col, rank_in_bucket <= col("still_needed")
    )
    other_buckets = joined.filter("NOT zone <=> cut_zone").withColumn(
        flag_col, expr("coalesce(zone < cut_zone, false)")
    )
    return other_buckets.union(cutoff_bucket).select(*rows.columns, flag_col)
