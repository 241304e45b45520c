"""Date and timestamp helpers. Run timestamps are naive and ignore the session time zone."""

from __future__ import annotations

import calendar
from collections.abc import Iterable
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit


def subtract_months(timestamp: datetime, months: int) -> datetime:
    """Subtract calendar months, clamping the day to the end of the resulting month."""
    year, month = divmod(timestamp.year * 12 + timestamp.month - 1 - months, 12)
    last_day = calendar.monthrange(year, month + 1)[1]
    return timestamp.replace(
        year=year, month=month + 1, day=min(timestamp.day, last_day)
    )


def ceil_to_date(timestamp: datetime) -> date:
    """Round `timestamp` up to the first date whose midnight is at or after it.

    A date compared with a timestamp is treated as midnight. Comparing with the rounded date gives
    the same result and allows predicate pushdown.
    """
    return (
        timestamp.date()
        if timestamp.time() == time.min
        else timestamp.date() + timedelta(days=1)
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return `timestamp` as a timestamp literal without time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def month_index(date_col: Column | str) -> Column:
    """Return the number of months since year 0, for computing calendar month differences."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def is_in_dates(column: str, dates: Iterable[date]) -> Column:
    """Build the equivalent of `isin` with one Py4J call instead of one per date."""
    date_literals = ", ".join(f"DATE '{day}'" for day in dates) or "NULL"
    return expr(f"{column} IN ({date_literals})")
