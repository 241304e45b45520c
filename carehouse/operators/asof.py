"""As-of joins at daily granularity, implemented with a single sort instead of a range join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_first, desc_nulls_first, last, lit

from carehouse.operators.rows import drop_nulls, union_all


def lookup_as_of(
    daily_df: DataFrame,
    timeline_df: DataFrame,
    column: str,
    key: Sequence[str],
    date_col: str,
    forward: bool = False,
) -> DataFrame:
    """Add `column` from the key's latest timeline row on or before `date_col`, or null if none.

    With `forward`, use the earliest row on or after that date instead. Nulls in `key` or `date_col`
    never match. Both inputs must be aggregated to one row per key and day, so that the number of
    days bounds the window partition size, even for hot keys.
    """
    lookup_df = drop_nulls(timeline_df, [*key, date_col]).select(*key, date_col, column)
    combined_df = union_all(
        [
            daily_df.withColumn("_probe", lit(True)),
            lookup_df.withColumn("_probe", lit(False)),
        ]
    )
    fill_window = (
        Window.partitionBy(*key)
        .orderBy(
            desc_nulls_first(date_col) if forward else asc_nulls_first(date_col),
            "_probe",
        )
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled_df = combined_df.withColumn(
        column, last(column, ignorenulls=True).over(fill_window)
    )
    return filled_df.filter("_probe").drop("_probe")
