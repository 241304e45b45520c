"""Check referential integrity of a stored warehouse, since Parquet does not enforce it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, when

from carehouse.model.spec import Table
from carehouse.model.warehouse import WAREHOUSE_TABLES
from carehouse.operators.rows import union_all
from carehouse.plans.warehouse import Warehouse

# Foreign keys are inferred by name: a column named after another table's key references it.
FOREIGN_KEYS = tuple(
    (table, dimension)
    for table in WAREHOUSE_TABLES
    for dimension in WAREHOUSE_TABLES
    if dimension.id in table.field_names
)


def compute_foreign_key_coverage(warehouse: Warehouse) -> DataFrame:
    """Return the total, null-key and dangling-key row counts for each foreign key."""

    def compute_coverage(table: Table, dimension: Table) -> DataFrame:
        key = dimension.id
        key_counts = warehouse.read(table).groupBy(key).count()
        dimension_keys = warehouse.read(dimension).selectExpr(key, "true AS found")
        is_dangling = isnotnull(key) & isnull("found")
        return key_counts.join(dimension_keys, key, "left").select(
            lit(table.name).alias("table_name"),
            lit(key).alias("key_column"),
            expr("sum(count) AS row_count"),
            expr(f"sum(count) FILTER (WHERE {key} IS NULL) AS null_keys"),
            F.sum(when(is_dangling, col("count"))).alias("dangling_keys"),
        )

    return union_all(
        compute_coverage(*foreign_key) for foreign_key in FOREIGN_KEYS
    ).fillna(0)
