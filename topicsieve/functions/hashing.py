"""Feature hashing and deterministic pseudorandom values."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, shiftrightunsigned, xxhash64

DEFAULT_HASH_WIDTH = 2**18


def bucket(token_col: str, width: int | str) -> Column:
    """Return a token's feature bucket, from 0 to `width` - 1. `width` is an integer or a column name."""
    return expr(f"pmod(hash({token_col}), {width})")


def buckets(tokens_col: str, width: int | str) -> Column:
    """Return the feature bucket of each token in an array."""
    return expr(f"transform({tokens_col}, token -> pmod(hash(token), {width}))")


def hash_codes(tokens_col: str) -> Column:
    """Return each token's raw hash, before the modulo, so models with different hash widths can share one column."""
    return expr(f"transform({tokens_col}, token -> hash(token))")


def uniform(key_col: str, seed: int | str) -> Column:
    """Return a pseudorandom value in [0, 1) from the key and seed alone, independent of row order and partitioning."""
    return shiftrightunsigned(xxhash64(lit(seed), key_col), 11) / float(2**53)
