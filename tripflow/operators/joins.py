"""Joins that handle skewed keys and null keys.

Spark compares a side's measured size with `spark.sql.autoBroadcastJoinThreshold` and shuffles both
sides when it is larger. Only `prefilter_by_join_key` uses a broadcast hint, and only on a side
whose row count is known.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

# As eight-byte hashes, this many keys take 32 MB.
MAX_BROADCAST_KEYS = 4_000_000


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a `lookup` of any size that has one row per key, splitting skewed partitions.

    Adaptive query execution splits a skewed join partition across tasks, but only if both sides
    come directly from a shuffle and no later step reuses the join's partitioning. A lookup that
    was just grouped by its key, or a later grouping by that key, silently disables this.
    Adding the keys' hash as an extra join key gives the join its own partitioning, so skew
    handling always applies. The hash also sorts faster than long string keys.
    """
    key_hash = xxhash64(*keys)
    return (
        df.withColumn("key_hash", key_hash)
        .join(lookup.withColumn("key_hash", key_hash), ["key_hash", *keys], how)
        .drop("key_hash")
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on same-named keys with null-safe equality. Supports inner, left, semi and anti joins."""
    right_names = {key: f"right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(name)) for key, name in right_names.items()]
    joined = left.join(right.withColumnsRenamed(right_names), conditions, how)
    return joined.drop(*right_names.values())


def prefilter_by_join_key(
    df: DataFrame, keys_df: DataFrame, key: str, key_count: int
) -> DataFrame:
    """Before a join on `key`, drop nearly all rows with no match in `keys_df`, without a shuffle.

    `key_count` is the row count of `keys_df`. If there are too many key hashes to broadcast, `df`
    is returned unfiltered.
    """
    if key_count > MAX_BROADCAST_KEYS:
        return df
    hashes = broadcast(keys_df.select(xxhash64(key).alias("wanted_hash")))
    return df.join(hashes, xxhash64(key) == col("wanted_hash"), "left_semi")
