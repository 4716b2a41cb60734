"""Lookup joins for large DataFrames with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, desc, expr, lit, map_from_entries

from topicsieve.functions.text import evaluate_once
from topicsieve.runtime.scratch import materialize
from topicsieve.runtime.sizing import (
    BROADCAST_BYTES,
    ConfigurableLimit,
    broadcast_if_small,
    can_broadcast,
    collect_small,
    compact_partitions,
    prepare_lookup_table,
    estimate_input_bytes,
)

# Target number of rows per task for a single join key. Keys with more rows are salted.
HOT_KEY_ROWS = ConfigurableLimit("spark.topicsieve.keyRows", 1_000_000)

# Caps the broadcast list of hot keys. Any key left out accounts for less than 1/100,000 of the rows.
_MAX_HOT_KEYS = 100_000
# Spark map lookups are linear scans, so each dictionary is split into this many small maps.
_NUM_SLOTS = 256
# Size in bytes of one 64-bit bitmap word as a broadcast row.
_BYTES_PER_WORD = 32


def join_by_key(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str, sparse: bool = False
) -> DataFrame:
    """Join `df` to a computed lookup table that has one or a few rows per key.

    A small table is broadcast, and a large one uses a salted shuffle join. Set `sparse` when most rows have no match:
    a bitmap of the table's keys is broadcast first, and the rows that it rules out skip the shuffle.
    """
    keys = list(keys)
    table = compact_partitions(table)
    if can_broadcast(table):
        return df.join(broadcast(table), keys, how)
    if not sparse:
        return _salted_join(df, table, keys, how)

    candidates, unmatched = _split_by_bitmap(df, table, keys)
    joined = _salted_join(candidates, table, keys, how)
    return joined.unionByName(unmatched.join(table.limit(0), keys, how))


def _split_by_bitmap(
    df: DataFrame, table: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that may match a materialized table and rows that cannot, using a fixed-size bitmap."""
    # Equal keys of different types have different hashes.
    if df.select(keys).dtypes != table.select(keys).dtypes:
        return df, df.limit(0)

    n_words = max(1, BROADCAST_BYTES.of(df.sparkSession) // _BYTES_PER_WORD)
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"pmod({key_hash} >> 6, {n_words}) AS bitmap_word"
    bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
    bitmap = materialize(
        table.groupBy(expr(word_index)).agg(expr(f"bit_or({bit_mask}) AS bitmap"))
    )
    probed = df.selectExpr("*", word_index).join(
        broadcast(bitmap), "bitmap_word", "left"
    )
    might_match = expr(f"coalesce(bitmap, 0) & {bit_mask} != 0")
    return probed.filter(might_match).select(df.columns), probed.filter(
        ~might_match
    ).select(df.columns)


def _salted_join(
    df: DataFrame, table: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Run a shuffle join with hot keys salted, after a first pass that counts the rows per key.

    A hot key gets one salt per `HOT_KEY_ROWS` rows, and its lookup rows are replicated for each salt. This spreads the
    join and downstream work across tasks. Adaptive query execution would miss this skew: it measures partitions in
    bytes, and duplicate rows compress to almost nothing.
    """
    salt_counts = df.groupBy(*keys).agg(
        ceil(F.count("*") / HOT_KEY_ROWS.of(df.sparkSession)).alias("n_salts")
    )
    hot_keys = broadcast(
        materialize(
            salt_counts.filter("n_salts > 1")
            .orderBy(desc("n_salts"))
            .limit(_MAX_HOT_KEYS)
        )
    )

    def add_salt(side: DataFrame, salt_expr: str) -> DataFrame:
        return (
            side.join(hot_keys, keys, "left")
            .withColumn("salt", expr(salt_expr))
            .drop("n_salts")
        )

    replicated = add_salt(table, "explode(sequence(0, coalesce(n_salts, 1) - 1))").hint(
        "merge"
    )
    return (
        add_salt(df, "spark_partition_id() % coalesce(n_salts, 1)")
        .join(replicated, [*keys, "salt"], how)
        .drop("salt")
    )


def pack_dictionaries(
    entries: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Pack each group's mapping from bigint `feature` to value into a single `slots` column, ready for joining.

    Intended for dictionaries of bounded size, such as model weights. Once joined, a record can look up all of its
    tokens without being exploded and regrouped. Entries with a null feature only keep their group in the output.
    """
    return prepare_lookup_table(
        entries.groupBy(
            *keys, expr(f"{_slot_index_sql('coalesce(feature, 0)')} AS slot")
        )
        .agg(
            expr(
                f"collect_list(struct(feature, {value_col})) FILTER (WHERE feature IS NOT NULL) AS entries"
            )
        )
        .groupBy(*keys)
        .agg(expr("collect_list(struct(slot, map_from_entries(entries))) AS slots"))
        .withColumn("slots", evaluate_once(map_from_entries("slots")))
        .withColumn(
            "slots",
            expr(f"transform(sequence(0, {_NUM_SLOTS - 1}), slot -> slots[slot])"),
        )
    )


def dictionary_lookup_sql(feature: str) -> str:
    """Return a SQL expression that looks up a feature in the row's packed dictionary, giving null if it is absent."""
    return f"slots[{_slot_index_sql(feature)}][{feature}]"


def _slot_index_sql(feature: str) -> str:
    return f"int({feature} & {_NUM_SLOTS - 1})"


class WordLookupTable:
    """A materialized lookup table with one row per collection and word, where `count` names the frequency column.

    The table grows with the data, and its most frequent words are hot keys. If it is too large to broadcast, only those
    words are broadcast. Most lookups then need no shuffle, and the remaining shuffle join has no hot keys.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], count: str):
        self.rows = materialize(table)
        self._keys = list(keys)
        self._common = broadcast_if_small(self.rows)
        self._rare = None
        if not can_broadcast(self.rows):
            is_common = self._is_common(count)
            self._common = prepare_lookup_table(self.rows.filter(is_common))
            self._rare = broadcast_if_small(self.rows.filter(~is_common))

    def _is_common(self, count: str) -> Column:
        """Return a predicate that selects the most frequent words, up to half of the broadcast size limit."""
        bit_length = expr(f"length(bin({count}))")
        histogram = dict(collect_small(self.rows.groupBy(bit_length).count()))
        broadcast_fraction = (
            BROADCAST_BYTES.of(self.rows.sparkSession)
            / 2
            / max(1, estimate_input_bytes(self.rows))
        )
        row_budget = broadcast_fraction * sum(histogram.values())
        for n_bits in sorted(histogram, reverse=True):
            row_budget -= histogram[n_bits]
            if row_budget < 0:
                return bit_length > n_bits
        return lit(True)

    def attach_to(self, df: DataFrame) -> DataFrame:
        """Left-join the lookup columns onto `df`. They are null where the word is null or unknown."""
        if self._rare is None:
            return df.join(self._common, self._keys, "left")
        keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in self._keys)
        common = df.join(
            self._common.withColumn("found", lit(True)), self._keys, "left"
        )
        rare = (
            df.filter(keys_not_null)
            .join(self._common, self._keys, "left_anti")
            .join(self._rare, self._keys, "left")
        )
        return (
            common.filter(f"found OR NOT ({keys_not_null})")
            .drop("found")
            .unionByName(rare)
        )
