"""Validate incoming CSV records against the schemas of their target tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    struct,
    transform,
    when,
    xxhash64,
)

from carehouse.functions.csv_fields import (
    is_well_formed,
    is_invalid_sql,
    cast_sql,
    split_fields,
    unquote,
)
from carehouse.model.operational import CSV_FILE_KEY, OPERATIONAL_TABLES
from carehouse.model.spec import Table
from carehouse.operators.skew import skew_join


def filter_data_records(records_df: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Return the records that target `tables`, excluding header rows."""
    table_names = [table.name for table in tables]
    return records_df.filter(
        (col("recordno") != 0) & col("tablename").isin(table_names)
    )


def validate_records(
    records_df: DataFrame, tables: Sequence[Table] = OPERATIONAL_TABLES
) -> DataFrame:
    """Validate the data records for `tables`, adding string `values`, `problem` and `column_name`.

    `problem` is null for a valid record. Otherwise it is 'quoting', 'field_count', or, for the
    leftmost column with an invalid value, 'too_long' or 'bad_value'.
    """
    parsed_df = (
        filter_data_records(records_df, tables)
        .withColumn("fields", split_fields(col("rawtext")))
        .withColumn("values", transform("fields", unquote))
    )
    well_formed = is_well_formed(col("rawtext"), col("fields"))
    error = when(well_formed, build_per_table_expr(tables, _first_error_sql)).otherwise(
        expr(_error_struct_sql("quoting"))
    )
    # As a plain column, the checks would compile into one method too large for the JVM to optimize,
    # and a filter on `problem` would be pushed down, re-parsing each record for every check.
    error_columns = inline(transform(array("csvid"), lambda _: error))
    return parsed_df.select(
        "csvid", *CSV_FILE_KEY, "recordno", record_hash(), "values", error_columns
    )


def record_hash() -> Column:
    """Hash a record's position and content. The sum over a file identifies the file's version."""
    return xxhash64("recordno", "rawtext").alias("record_hash")


def build_per_table_expr(
    tables: Sequence[Table], build_sql: Callable[[Table], str]
) -> Column:
    """Build a CASE expression that evaluates the SQL for each record's target table."""
    branches = " ".join(
        f"WHEN '{table.name}' THEN {build_sql(table)}" for table in tables
    )
    return expr(f"CASE tablename {branches} END")


def text_value_sql(table: Table, column_name: str) -> str:
    """Return SQL that extracts one column of `table` from a validated record's `values`."""
    return f"get(`values`, {table.field_names.index(column_name)})"


def typed_value_sql(table: Table, column_name: str) -> str:
    """Return the `text_value_sql` expression cast to the column's data type."""
    return cast_sql(
        text_value_sql(table, column_name),
        table.fields[table.field_names.index(column_name)],
    )


def typed_select_exprs(table: Table) -> list[str]:
    """Return select expressions that convert valid records to rows of `table`, without the id."""
    return [f"{typed_value_sql(table, name)} AS {name}" for name in table.field_names]


def mark_rejected(
    validated_df: DataFrame, invalid_df: DataFrame | None = None
) -> DataFrame:
    """Add a `rejected` flag that is true if the record's file contains any invalid record.

    Pass a small, materialized list of invalid files as `invalid_df` to avoid shuffling the records.
    """
    invalid_df = (
        validated_df.filter("problem IS NOT NULL") if invalid_df is None else invalid_df
    )
    rejected_files_df = invalid_df.selectExpr(
        *CSV_FILE_KEY, "true AS rejected"
    ).distinct()
    return skew_join(validated_df, rejected_files_df, CSV_FILE_KEY, "left").fillna(
        False, "rejected"
    )


def rejected_files(validated_df: DataFrame) -> DataFrame:
    """Return one row per rejected file, with its invalid record count and first error."""
    return (
        validated_df.filter("problem IS NOT NULL")
        .groupBy(*CSV_FILE_KEY)
        .agg(
            count("*").alias("invalid_records"),
            F.min(struct("recordno", "problem", "column_name")).alias("first"),
        )
        .select(*CSV_FILE_KEY, "invalid_records", "first.*")
    )


def _first_error_sql(table: Table) -> str:
    branches = [
        f"WHEN size(`values`) <> {len(table.fields)} THEN {_error_struct_sql('field_count')}"
    ]
    for field in table.fields:
        error_sql = _error_struct_sql(
            "too_long" if field.max_length else "bad_value", field.name
        )
        branches.append(
            f"WHEN {is_invalid_sql(text_value_sql(table, field.name), field)} THEN {error_sql}"
        )
    return f"CASE {' '.join(branches)} END"


def _error_struct_sql(error_code: str, column_name: str | None = None) -> str:
    name_sql = f"'{column_name}'" if column_name else "string(NULL)"
    return f"struct('{error_code}' AS problem, {name_sql} AS column_name)"
