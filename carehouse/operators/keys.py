"""Deterministic surrogate keys, independent of input order, partitioning and task retries."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from carehouse.sources.folders import checkpoint, materialize
from carehouse.sources.literals import create_literal_df

# Enough hash buckets (stripes) for several per core on a large cluster.
NUM_STRIPES = 2**16
# `number_records` sorts at most 2 ** CHUNK_BITS consecutive record numbers together.
CHUNK_BITS = 16


def assign_keys(
    rows: DataFrame, column: str, identity: Sequence[str], above: int = 0
) -> DataFrame:
    """Assign each row a unique surrogate key greater than `above`, in one pass. Keys have gaps.

    Rows are hashed into stripes on `identity`, the columns that uniquely identify them. Stripe `s`
    uses the key offsets `s`, `s + NUM_STRIPES`, `s + 2 * NUM_STRIPES` and so on, so no stripe
    depends on the row count of another.
    """
    striped_df = rows.withColumn("_stripe", pmod(xxhash64(*identity), lit(NUM_STRIPES)))
    row_index = (
        row_number().over(Window.partitionBy("_stripe").orderBy(*identity)).cast("long")
        - 1
    )
    key = row_index * NUM_STRIPES + col("_stripe") + (above + 1)
    return striped_df.withColumn(column, key).drop("_stripe")


def number_rows(
    rows: DataFrame,
    column: str,
    order: Sequence[str],
    above: int = 0,
    within: Sequence[str] = (),
) -> DataFrame:
    """Assign consecutive row numbers in `order`, starting at `above + 1`.

    Numbering restarts for each value of `within`, which must be non-null and low-cardinality. Rows
    are range-partitioned, sorted and checkpointed, so that the sampled partition bounds cannot
    change on a task retry. Only per-partition counts are collected, to compute each partition's
    offset.
    """
    sorted_df = checkpoint(
        rows.repartitionByRange(*within, *order)
        .sortWithinPartitions(*within, *order)
        .withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    partition_key = ["_range", *within]
    counts_df = sorted_df.groupBy(*partition_key).agg(
        F.min("_place").alias("_shift"), count("*").alias("_n")
    )
    offsets, running_counts = [], Counter()
    for *key_values, first_position, row_count in sorted(counts_df.collect()):
        group = tuple(key_values[1:])
        offsets.append(
            (*key_values, above + 1 + running_counts[group] - first_position)
        )
        running_counts[group] += row_count
    offsets_df = create_literal_df(
        rows.sparkSession, offsets, counts_df.drop("_n").schema
    )
    return (
        sorted_df.join(broadcast(offsets_df), partition_key)
        .withColumn(column, col("_place") + col("_shift"))
        .drop("_range", "_place", "_shift")
    )


def number_records(
    rows: DataFrame,
    column: str,
    within: Sequence[str],
    file_key: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Assign row numbers like `number_rows`, ordered by `file_key` and then `order`.

    The first `order` column must be a non-null record number within the file. Files are split into
    chunks by record number range. Chunks without gaps or duplicates only need an offset, so their
    rows are not shuffled. Other chunks are sorted. `rows` is scanned several times.
    """
    record_number_col = order[0]
    chunk_key = [*within, *file_key, "_chunk"]
    chunked_df = rows.withColumn("_chunk", shiftright(record_number_col, CHUNK_BITS))
    # Detect duplicate record numbers with a bitmap, which shuffles one row for up to 64 records.
    bitmap_stats_df = chunked_df.groupBy(
        *chunk_key, shiftright(record_number_col, 6)
    ).agg(
        count("*").alias("size"),
        expr(
            f"bit_count(bit_or(shiftleft(1L, int({record_number_col} & 63)))) AS numbers"
        ),
        F.min(record_number_col).alias("low"),
        F.max(record_number_col).alias("high"),
    )
    is_contiguous_sql = (
        "sum(size) = sum(numbers) AND sum(size) = max(high) - min(low) + 1"
    )
    chunk_stats_df = bitmap_stats_df.groupBy(*chunk_key).agg(
        F.sum("size").alias("size"),
        expr(f"if({is_contiguous_sql}, min(low), NULL) AS _first"),
    )
    offset = F.sum("size").over(Window.partitionBy(*within).orderBy(*chunk_key)) - col(
        "size"
    )
    key_aliases = [f"_of_{name}" for name in chunk_key]
    offsets_df = materialize(
        chunk_stats_df.select(*chunk_key, "_first", offset).toDF(
            *key_aliases, "_first", "_before"
        )
    )

    def apply_offsets(chunk_filter: str, position: Column) -> DataFrame:
        join_condition = [
            col(left).eqNullSafe(col(right))
            for left, right in zip(chunk_key, key_aliases)
        ]
        joined_df = chunked_df.join(offsets_df.filter(chunk_filter), join_condition)
        return joined_df.select(
            *rows.columns, (col("_before") + position).alias(column)
        )

    contiguous_df = apply_offsets(
        "_first IS NOT NULL", col(record_number_col) - col("_first") + 1
    )
    chunk_window = Window.partitionBy(*chunk_key).orderBy(*order)
    return contiguous_df.union(
        apply_offsets("_first IS NULL", row_number().over(chunk_window))
    )
