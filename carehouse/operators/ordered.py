"""Window calculations over groups that may be too large for one task.

Each group is split into chunks by the `chunk` columns, which must be consistent with the sort
order: a row in an earlier chunk must also sort earlier. Windows are evaluated within each chunk,
and results are combined across the group using only one or two rows per chunk.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    from_json,
    get,
    lag,
    lead,
    lit,
    struct,
    when,
)

from carehouse.operators.skew import skew_join

CHUNKS_PER_PARTITION = 4
# Enough to use every core of a large cluster, but few enough to inline the bounds in a query plan.
MAX_CHUNKS = 2**14


def id_chunk(df: DataFrame, id_col: str) -> Column:
    """Return a chunk index that splits `df` into id ranges of about equal row count.

    The bounds are approximate quantiles, so the ids need not be evenly distributed.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_chunks = min(CHUNKS_PER_PARTITION * num_partitions, MAX_CHUNKS)
    probabilities_sql = ", ".join(
        f"{chunk / num_chunks}D" for chunk in range(num_chunks)
    )
    quantiles_sql = (
        f"percentile_approx({id_col}, array({probabilities_sql}), {10 * num_chunks})"
    )
    return range_index(
        col(id_col), sorted(set(df.selectExpr(quantiles_sql).first()[0] or []))
    )


def range_index(value: Column, lower_bounds: Sequence[int]) -> Column:
    """Return the index of the last bound that is at most `value`, or 0 if there is none.

    This is a binary search, so `lower_bounds` must be sorted in ascending order.
    """
    bounds = from_json(lit(json.dumps(lower_bounds)), "array<long>")
    steps = lit([2**power for power in range(len(lower_bounds).bit_length(), -1, -1)])

    def advance(index: Column, step: Column) -> Column:
        return when(get(bounds, index + step) <= value, index + step).otherwise(index)

    return aggregate(steps, lit(0), advance)


def with_lag(
    df: DataFrame,
    column: str,
    value: Column | str,
    group: Sequence[str],
    order: Sequence[Column | str],
    chunk: Sequence[Column | str],
) -> DataFrame:
    """Add `column` with the `value` of the group's previous row in `order`, null for the first row.

    `chunk` lists levels from coarse to fine, such as a day and then an id range. The first pass
    computes the lag within the finest chunks. Each later pass drops one level and compares only the
    boundary rows, those still first or last in their chunk. Groups known to be small can use an
    empty `chunk`.
    """
    if not chunk:
        group_window = Window.partitionBy(*group).orderBy(*order)
        return df.withColumn(column, lag(value).over(group_window))
    flagged_df = df.withColumns(
        {column: lit(None), "_first": lit(True), "_last": lit(True)}
    )
    interior_chunk_key = when(expr("NOT (_first OR _last)"), struct(*chunk))
    chunk_window = Window.partitionBy(*group, "_chunk").orderBy(*order)
    column_updates = {
        column: when(col("_first"), lag(value).over(chunk_window)).otherwise(
            col(column)
        ),
        "_first": col("_first") & lag(lit(False), default=True).over(chunk_window),
        "_last": col("_last") & lead(lit(False), default=True).over(chunk_window),
    }
    for num_levels in reversed(range(len(chunk) + 1)):
        flagged_df = flagged_df.withColumn(
            "_chunk", struct(*chunk[:num_levels], interior_chunk_key)
        )
        flagged_df = flagged_df.withColumns(column_updates)
    return flagged_df.drop("_chunk", "_first", "_last")


def chunk_totals(
    df: DataFrame, weight: Column, group: Sequence[str], chunk: str
) -> DataFrame:
    """Return one row per chunk with sums of `weight`.

    `chunk_total` covers the chunk, `total_before` the group's earlier chunks, and `group_total` the
    whole group.
    """
    group_window = Window.partitionBy(*group)
    running_total = F.sum("chunk_total").over(group_window.orderBy(chunk))
    return (
        df.groupBy(*group, chunk)
        .agg(F.sum(weight).alias("chunk_total"))
        .withColumns(
            {
                "total_before": running_total - col("chunk_total"),
                "group_total": F.sum("chunk_total").over(group_window),
            }
        )
    )


def with_running_total(
    df: DataFrame,
    column: str,
    weight: Column,
    group: Sequence[str],
    order: Sequence[Column | str],
    chunk: Column,
    keep_chunks: Column | None = None,
) -> DataFrame:
    """Add `column`, the group's cumulative sum of `weight` through this row, and `group_total`.

    `group` columns must not be null. `keep_chunks` is a predicate on the columns of `chunk_totals`.
    Rows in other chunks still count towards the totals, but are filtered out before sorting.
    """
    chunked_df = df.withColumn("_chunk", chunk)
    totals_df = chunk_totals(chunked_df, weight, group, "_chunk")
    if keep_chunks is not None:
        totals_df = totals_df.filter(keep_chunks)
    running_window = (
        Window.partitionBy(*group, "_chunk")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        skew_join(chunked_df, totals_df, [*group, "_chunk"])
        .withColumn(column, col("total_before") + F.sum(weight).over(running_window))
        .drop("_chunk", "chunk_total", "total_before")
    )
