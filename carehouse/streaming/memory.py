"""Parquet-backed streaming state: running aggregates and previously seen rows."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc

from carehouse.functions.dates import is_in_dates
from carehouse.model.spec import Table
from carehouse.operators.rows import keep_last
from carehouse.sources.folders import Folder, held
from carehouse.sources.literals import create_empty_df
from carehouse.sources.stored import BATCH_COLUMN, StoredTable

BATCHES_PER_FULL_COPY = 32
PARTS_PER_COMPACTION = 4
MANIFEST_FILE = "_parts.json"

# Maps each month's start date to the [batch ID, row count] of its parts, oldest first.
PartsByMonth = dict[str, list[list[int]]]


class RunningTotals(StoredTable):
    """Aggregates upserted by natural key in each batch. Reads return the latest row per key.

    A batch stores only the keys it changed. Periodic full snapshots limit the number of batches
    that a read has to scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        table: Table,
        maxima: Sequence[str] = (),
    ):
        super().__init__(spark, location, table)
        self._key = list(table.natural_key)
        self._maxima = maxima

    def read(self) -> DataFrame:
        return self._newest(self._since_full_copy())

    def add(self, batch: int, increments_df: DataFrame) -> None:
        """Merge increments into the stored measures, using max for `maxima` and sum otherwise."""
        stored_df = self._since_full_copy()
        # Cache for accurate size statistics, so a small set of changed keys is broadcast
        # and unchanged keys are not shuffled.
        with held(self._combine(increments_df)) as aggregated_df:
            if batch % BATCHES_PER_FULL_COPY:
                stored_df = stored_df.join(aggregated_df, self._key, "left_semi")
            self.write(
                batch, self._combine(self._newest(stored_df).unionByName(aggregated_df))
            )

    def _since_full_copy(self) -> DataFrame:
        batch_ids = self.batches()
        last_snapshot_id = max(
            (n for n in batch_ids if n % BATCHES_PER_FULL_COPY == 0), default=0
        )
        return self.read_batches([n for n in batch_ids if n >= last_snapshot_id])

    def _newest(self, rows: DataFrame) -> DataFrame:
        return keep_last(rows, self._key, BATCH_COLUMN).drop(BATCH_COLUMN)

    def _combine(self, rows: DataFrame) -> DataFrame:
        measure_cols = [name for name in self.table.columns if name not in self._key]
        return rows.groupBy(*self._key).agg(
            *(
                (F.max if name in self._maxima else F.sum)(name).alias(name)
                for name in measure_cols
            )
        )


class MonthlyStateStore:
    """All rows seen so far, partitioned by month, for joining to later rows with the same date.

    Each batch appends a part to every month it touches, and compacts a month's latest parts once
    enough of similar size have accumulated. This keeps both the part count per month and write
    amplification low, however long the stream runs. Each batch writes a manifest of active parts.
    """

    def __init__(self, spark: SparkSession, location: str, table: Table, day: str):
        self._spark = spark
        self._table = table
        self._day = day
        self._folder = Folder(spark, f"{location}/{table.name}")
        self._schema = table.schema.add("arrival", "long")

    def record(self, batch: int, rows: DataFrame) -> DataFrame:
        """Write a batch of dated rows unless it is already committed, then read it back."""
        batch_dir = f"{BATCH_COLUMN}={batch}"
        if not self._folder.has(batch_dir):
            with self._folder.publishing(batch_dir) as path:
                self._write(path, batch, rows)
        stored_df = self._scan([f"{self._folder.path}/{batch_dir}"])
        return stored_df.filter(col("arrival") == batch).select(*self._table.columns)

    def earlier(self, batch: int, rows: DataFrame) -> DataFrame:
        """Return rows from earlier batches for the dates in `rows`, scanning only those months."""
        manifest = self._parts_before(batch)
        # Safe to collect: at most one row per calendar day.
        dates = (
            [day for (day,) in rows.select(self._day).distinct().collect()]
            if manifest
            else []
        )
        months = {str(day.replace(day=1)) for day in dates}
        stored_df = self._read(
            {month: manifest[month] for month in months.intersection(manifest)}
        )
        return stored_df.filter(is_in_dates(self._day, dates)).select(
            *self._table.columns
        )

    def _write(self, path: str, batch: int, rows: DataFrame) -> None:
        manifest = self._parts_before(batch)
        parts_to_compact = {
            month: _select_parts_to_compact(parts) for month, parts in manifest.items()
        }
        (
            rows.to(self._table.schema)
            .withColumn("arrival", lit(batch).cast("long"))
            .unionByName(self._read(parts_to_compact))
            .withColumn("month", trunc(self._day, "month").cast("string"))
            .hint("rebalance", "month")
            .sortWithinPartitions("month", self._day)
            .write.parquet(path, partitionBy="month")
        )
        for month, compacted_parts in parts_to_compact.items():
            manifest[month] = [
                part for part in manifest[month] if part not in compacted_parts
            ]
        written_df = self._spark.read.schema("arrival long, month string").parquet(path)
        for month, row_count in written_df.groupBy("month").count().collect():
            manifest.setdefault(month, []).append([batch, row_count])
        Folder(self._spark, path).write(MANIFEST_FILE, json.dumps(manifest).encode())

    def _parts_before(self, batch: int) -> PartsByMonth:
        for batch_id in reversed(range(batch)):
            if self._folder.has(f"{BATCH_COLUMN}={batch_id}"):
                return json.loads(
                    self._folder.read(f"{BATCH_COLUMN}={batch_id}/{MANIFEST_FILE}")
                )
        return {}

    def _read(self, parts_by_month: PartsByMonth) -> DataFrame:
        return self._scan(
            [
                f"{self._folder.path}/{BATCH_COLUMN}={batch}/month={month}"
                for month, parts in parts_by_month.items()
                for batch, _ in parts
            ]
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )


def _select_parts_to_compact(parts: list[list[int]]) -> list[list[int]]:
    """Return the longest suffix whose first part has no more rows than the rest combined.

    Return an empty list if no such suffix has at least `PARTS_PER_COMPACTION` parts.
    """
    for start in range(len(parts) - PARTS_PER_COMPACTION + 1):
        if parts[start][1] <= sum(row_count for _, row_count in parts[start + 1 :]):
            return parts[start:]
    return []
