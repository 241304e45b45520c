"""Row-level operators that follow SQL null semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, min_by, when

from carehouse.functions.conditions import any_null


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def delete_where(df: DataFrame, *conditions: Column) -> DataFrame:
    """Remove rows for which any condition is true. As in SQL's DELETE, null is not a match."""
    for condition in conditions:
        df = df.filter(~condition | condition.isNull())
    return df


def drop_nulls(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in `columns`. Unlike `dropna`, this supports predicate pushdown."""
    return df.filter(~any_null(columns))


def with_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add missing columns from `defaults`. Nulls in existing columns are not filled."""
    existing_cols = set(df.columns)
    missing_cols = {
        name: value for name, value in defaults.items() if name not in existing_cols
    }
    return df.withColumns(missing_cols) if missing_cols else df


def anti_join(df: DataFrame, existing_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return rows whose key is not in `existing_df`. Duplicates are kept; null keys never match."""
    return df.join(existing_df.select(*key), list(key), "left_anti")


def keep_first(df: DataFrame, key: Sequence[str], order_col: str) -> DataFrame:
    """Deduplicate on `key`, keeping the row with the lowest `order_col`, which must have no ties.

    Rows with a null in the key are never considered duplicates, so they are all kept.
    """
    return _deduplicate(df, key, order_col, min_by)


def keep_last(df: DataFrame, key: Sequence[str], order_col: str) -> DataFrame:
    """Deduplicate like `keep_first`, but keep the row with the highest `order_col`."""
    return _deduplicate(df, key, order_col, max_by)


def _deduplicate(
    df: DataFrame,
    key: Sequence[str],
    order_col: str,
    agg_func: Callable[[str, str], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in key]
    grouped = df.groupBy(*key, when(any_null(key), col(order_col)))
    return grouped.agg(
        *(agg_func(name, order_col).alias(name) for name in value_cols)
    ).select(*df.columns)
