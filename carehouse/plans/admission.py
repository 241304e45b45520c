"""Validate source text against warehouse length limits, which the sources may not enforce."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from carehouse.model.operational import WAREHOUSE_SOURCES
from carehouse.operators.constraints import (
    MAX_ERROR_EXAMPLES,
    ConstraintError,
    find_overlong_values,
)
from carehouse.operators.rows import union_all


class OverlongTextError(ConstraintError):
    """Raised when source text exceeds a length limit.

    `findings` lists every violation, in the format returned by `find_overlong_values`.
    """

    def __init__(self, message: str, findings: DataFrame):
        super().__init__(message)
        self.findings = findings


def find_overlong_text(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return all values over their length limit, even in rows that cleansing would drop."""
    tables = [table for table in WAREHOUSE_SOURCES if table.name in sources]
    return union_all(
        find_overlong_values(sources[table.name], table) for table in tables
    )


def validate_text_lengths(sources: Mapping[str, DataFrame]) -> None:
    violations = find_overlong_text(sources)
    if examples := violations.orderBy(*violations.columns).take(MAX_ERROR_EXAMPLES):
        details = "; ".join(
            f"{row.table_name}.{row.column_name} is longer than {row.max_length} at id {row.row_id}"
            for row in examples
        )
        raise OverlongTextError(details, violations)
