"""Null-aware conditions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, isnull, when


def any_null(columns: Iterable[Column | str]) -> Column:
    return reduce(or_, map(isnull, columns))


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if all are false or null."""
    return coalesce(
        *(when(condition, label) for label, condition in conditions.items())
    )
