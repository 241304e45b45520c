"""Joins for skewed data, where one key may account for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def skew_join(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on `key` so that adaptive query execution (AQE) can always split skewed partitions.

    AQE skips skew join optimization if the join shares its partitioning with an adjacent operator,
    such as a `groupBy` on `key` that produces `lookup_df` or consumes the result. Adding one bit of
    the key's hash to the join key matches the same rows under a partitioning that nothing else
    uses. Unlike a full hash, that bit compresses to almost nothing in the shuffle. A small
    `lookup_df` is still broadcast.
    """
    hash_bit = xxhash64(*key).bitwiseAND(1)
    left_df = df.withColumn("_hash", hash_bit)
    right_df = lookup_df.withColumn("_hash", hash_bit)
    return left_df.join(right_df, [*key, "_hash"], how).drop("_hash")
