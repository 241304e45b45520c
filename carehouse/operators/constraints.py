"""Checks for the primary key, NOT NULL and length constraints that Parquet does not enforce."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, get, isnull, lit, when

from carehouse.model.spec import Field, Table

MAX_ERROR_EXAMPLES = 5


class ConstraintError(ValueError):
    """Raised when rows violate a table constraint."""


def find_violations(df: DataFrame, table: Table, lengths: bool = True) -> DataFrame:
    """Return one row per primary key that violates a constraint, with the first failed `rule`."""
    key = [table.id] if table.id else list(table.natural_key)
    required_cols = [*key, *(field.name for field in table.fields if field.required)]
    rules = {f"{name} is null": isnull(name) for name in required_cols}
    if lengths:
        rules |= {
            _length_violation_message(field): expr(_is_too_long_sql(field))
            for field in _fields_with_max_length(table)
        }
    failed_rule_index = coalesce(
        *(when(rule, index) for index, rule in enumerate(rules.values()))
    )
    key_stats_df = df.groupBy(*key).agg(
        count("*").alias("copies"), F.min(failed_rule_index).alias("broken")
    )
    rule = when(col("copies") > 1, "key is repeated").otherwise(
        get(lit(list(rules)), "broken")
    )
    return key_stats_df.select(*key, rule.alias("rule")).filter("rule IS NOT NULL")


def enforce_constraints(df: DataFrame, table: Table, lengths: bool = True) -> None:
    """Raise `ConstraintError` with example keys if any row violates a constraint."""
    violations_df = find_violations(df, table, lengths)
    examples = violations_df.orderBy(*violations_df.columns).take(MAX_ERROR_EXAMPLES)
    if examples:
        details = "; ".join(f"{row.rule} at key {row[0]!r}" for row in examples)
        raise ConstraintError(f"{table.name}: {details}")


def enforce_max_lengths(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns. A value over its max length fails the job when evaluated."""
    checked_exprs = {
        field.name: f"if({_is_too_long_sql(field)}, raise_error('{table.name}: {_length_violation_message(field)}'),"
        f" {field.name}) AS {field.name}"
        for field in _fields_with_max_length(table)
    }
    return df.selectExpr(*(checked_exprs.get(name, name) for name in table.columns))


def find_overlong_values(df: DataFrame, table: Table) -> DataFrame:
    """Return one row per value that exceeds its max length.

    The output columns are table_name, row_id, column_name, text_length and max_length.
    """
    length_structs_sql = ", ".join(
        f"('{field.name}' AS column_name, length({field.name}) AS text_length,"
        f" {field.max_length} AS max_length)"
        for field in _fields_with_max_length(table)
    )
    return (
        df.filter(" OR ".join(map(_is_too_long_sql, _fields_with_max_length(table))))
        .selectExpr(
            f"'{table.name}' AS table_name",
            f"bigint({table.id}) AS row_id",
            f"inline(array({length_structs_sql}))",
        )
        .filter("text_length > max_length")
    )


def _fields_with_max_length(table: Table) -> list[Field]:
    return [field for field in table.fields if field.max_length]


def _is_too_long_sql(field: Field) -> str:
    # Check the byte length first: it needs no scan of the string and rules out nearly every value.
    name, limit = field.name, field.max_length
    return f"(octet_length({name}) > {limit} AND length({name}) > {limit})"


def _length_violation_message(field: Field) -> str:
    return f"{field.name} is longer than {field.max_length}"
