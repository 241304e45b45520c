"""Aggregates with the data types and rounding that the reports require."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

MONEY_TOTAL_TYPE = "decimal(20,2)"


def total(amount: Column | str) -> Column:
    """Return the exact sum of monetary amounts, or null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Return the exact sum of monetary amounts, or 0 if there are none."""
    return coalesce(total(amount), lit(0).cast(MONEY_TOTAL_TYPE))


def rounded_mean(value_sum: Column, count: Column) -> Column:
    """Return the mean of integers to two decimal places, or null if there are no values.

    Rounds once, half away from zero. Spark's built-in decimal average rounds to four places first,
    and that double rounding turns 1.004999 into 1.01.
    """
    return F.round(try_divide(value_sum.cast("decimal(20,0)"), count), 2).cast(
        "decimal(12,2)"
    )
