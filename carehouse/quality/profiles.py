"""Column profiling, for comparing copied tables with their originals."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when
from pyspark.sql.types import DateType, StringType, StructField

from carehouse.model.spec import Table, boolean, integer, text
from carehouse.operators.rows import union_all
from carehouse.sources.literals import create_literal_df

COLUMN_METADATA = Table(
    "columns",
    (integer("column_no"), text("table_name"), text("column_name"), boolean("is_text")),
)


def profile_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts per column, plus total code points for text."""
    metadata_rows, unpivoted_dfs = [], []
    for table_name, df in tables.items():
        indexed_fields = list(enumerate(df.schema, start=len(metadata_rows)))
        metadata_rows += [
            (n, table_name, field.name, field.dataType == StringType())
            for n, field in indexed_fields
        ]
        stack_args = ", ".join(
            f"{n}, {_as_text_sql(field)}" for n, field in indexed_fields
        )
        unpivoted_dfs.append(
            df.selectExpr(
                f"stack({len(indexed_fields)}, {stack_args}) AS (column_no, value)"
            )
        )
    stats_df = (
        union_all(unpivoted_dfs)
        .groupBy("column_no", "value")
        .count()
        .groupBy("column_no")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(count) FILTER (WHERE value IS NULL) AS null_count"),
            expr("count(value) AS distinct_count"),
            expr("sum(count * length(value)) AS char_count"),
        )
    )
    return (
        create_literal_df(spark, metadata_rows, COLUMN_METADATA.schema)
        .join(stats_df, "column_no", "left")
        .fillna(0)
        .withColumn("char_count", when(col("is_text"), col("char_count")))
        .drop("column_no", "is_text")
    )


def _as_text_sql(field: StructField) -> str:
    """Return SQL for a lossless string cast. Dates use epoch days, as formatting is slower."""
    quoted_name = f"`{field.name}`"
    return (
        f"string(unix_date({quoted_name}))"
        if field.dataType == DateType()
        else f"string({quoted_name})"
    )
