"""Column expressions and row selection helpers shared by the corpus operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    row_number,
    struct,
    transform,
    translate,
    xxhash64,
)

# Duplicates of a row are numbered in chunks of this size, which are distributed across tasks.
COPIES_PER_CHUNK = 1024


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only ASCII letters, so the result does not depend on the Unicode version."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def deduplicate_by_key(df: DataFrame, *key_columns: str) -> DataFrame:
    """Keep one row per key, chosen by content hash. Duplicates are pruned before the shuffle."""
    rank_column = unused_column_name(df, "place")
    window = Window.partitionBy(*key_columns).orderBy(
        xxhash64(struct("*").cast("string"))
    )
    return (
        df.withColumn(rank_column, row_number().over(window))
        .filter(f"{rank_column} = 1")
        .drop(rank_column)
    )


def number_duplicates(df: DataFrame, column: str) -> DataFrame:
    """Add `column`, which numbers identical rows from 0.

    Duplicates are counted and re-expanded, so they never have to be collected in one partition.
    """
    counts = (
        df.selectExpr("struct(*) AS row").groupBy("row").agg(count("*").alias("copies"))
    )
    chunks = counts.selectExpr(
        "*", f"explode(sequence(0, copies - 1, {COPIES_PER_CHUNK})) AS first"
    )
    # An explicit partition count stops AQE from coalescing chunks that look small until exploded.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    indices = expr(f"sequence(first, least(first + {COPIES_PER_CHUNK}, copies) - 1)")
    return chunks.repartition(num_partitions, "row", "first").select(
        "row.*", explode(indices).alias(column)
    )


def select_rows_by_key(
    df: DataFrame, key_expr: Column, keys_df: DataFrame
) -> DataFrame:
    """Return one row for each `key_expr` value listed in the single-column `keys_df`.

    The rows of `df`, including their texts, are shuffled only once.
    """
    join_key = unused_column_name(df, "identity")
    distinct_keys = keys_df.toDF(join_key).distinct().hint("merge")
    return (
        deduplicate_by_key(df.withColumn(join_key, key_expr), join_key)
        .join(distinct_keys, join_key)
        .drop(join_key)
    )


def format_spans(spans: Column) -> Column:
    """Format an array of spans as comma-separated `kind:start:end` entries."""
    return array_join(
        transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
    )
