"""Read source tables stored under one directory as `<table>.parquet` files or directories."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from carehouse.model.spec import Table


def table_path(folder: str, table: Table) -> str:
    return f"{folder}/{table.name}.parquet"


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(table.schema).parquet(table_path(folder, table))


def read_tables(
    spark: SparkSession, folder: str, tables: Iterable[Table]
) -> Mapping[str, DataFrame]:
    """Return DataFrames keyed by table name. File listing is deferred until first access."""
    return _LazyTables(spark, folder, tables)


class _LazyTables(Mapping):
    def __init__(self, spark: SparkSession, folder: str, tables: Iterable[Table]):
        self._scans = {
            t.name: cache(partial(read_table, spark, folder, t)) for t in tables
        }

    def __getitem__(self, name: str) -> DataFrame:
        return self._scans[name]()

    def __contains__(self, name: object) -> bool:
        return name in self._scans

    def __iter__(self) -> Iterator[str]:
        return iter(self._scans)

    def __len__(self) -> int:
        return len(self._scans)
