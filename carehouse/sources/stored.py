"""Append-only Parquet tables partitioned by batch ID.

Each batch is written to a hidden staging path, validated, and renamed to `batch=<id>`. Commits are
therefore atomic for readers, and a restarted job can tell which batches it already committed.
Committed files are never modified or deleted. Concurrent writers to a table are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from carehouse.model.spec import Table
from carehouse.sources.folders import Folder
from carehouse.sources.literals import create_empty_df

BATCH_COLUMN = "batch"
INITIAL_BATCH = 0
EXTERNAL_POINTER_NAME = "_adopted"
COMPACTED_DIR = "_merged"
COMPRESSION_CODEC = "zstd"
# Compact FAN_IN consecutive parts into one, provided none exceeds SMALL_PART_BYTES.
FAN_IN, SMALL_PART_BYTES = 8, 64 * 2**20


class StoredTable:
    """An append-only table that reads as the union of its committed batches."""

    def __init__(self, spark: SparkSession, location: str, table: Table):
        self.spark = spark
        self.table = table
        self.folder = Folder(spark, f"{location}/{table.name}")

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        split_names = (name.partition("=") for name in self.folder.names())
        return sorted(
            int(batch_id)
            for prefix, _, batch_id in split_names
            if prefix == BATCH_COLUMN
        )

    def next_batch(self) -> int:
        return max(self.batches(), default=0) + 1

    def read(self) -> DataFrame:
        """Read the current rows with their `batch` column. Later commits are not visible."""
        return self.read_batches(self.batches())

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        schema = self.table.schema.add(BATCH_COLUMN, "integer")
        if not batch_ids:
            return create_empty_df(self.spark, schema)
        paths = [f"{self.folder.path}/{BATCH_COLUMN}={batch}" for batch in batch_ids]
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )

    def write(
        self,
        batch: int,
        rows: DataFrame,
        validate: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Write `rows` as one batch. Do nothing if the batch is already committed.

        `validate` receives the staged rows before the commit and can raise to abort it.
        """
        if self.folder.has(f"{BATCH_COLUMN}={batch}"):
            return
        with self.folder.publishing(f"{BATCH_COLUMN}={batch}") as path:
            typed_df = rows.to(self.table.schema)
            if self.table.sort_by:
                typed_df = typed_df.sortWithinPartitions(
                    *self.table.partition_by, *self.table.sort_by
                )
            typed_df.write.parquet(
                path,
                partitionBy=list(self.table.partition_by),
                compression=COMPRESSION_CODEC,
            )
            if validate:
                validate(self.spark.read.schema(self.table.schema).parquet(path))

    def highest_id(self) -> int:
        """Return the high-water mark for new IDs: the maximum stored ID, floored at 0.

        IDs increase across batches, so only the latest non-empty batch is scanned.
        """
        for batch_df in self._newest_first():
            if (
                max_id_row := batch_df.select(self.table.id)
                .orderBy(desc(self.table.id))
                .first()
            ):
                return max(max_id_row[0], 0)
        return 0

    def _newest_first(self) -> Iterator[DataFrame]:
        return (self.read_batches([batch]) for batch in reversed(self.batches()))

    def register(self, database: str) -> None:
        """Register the batches committed so far in the catalog as `<database>.<table>`."""
        self._register_batches(database, self.table.name)

    def _register_batches(self, database: str, name: str) -> None:
        self.folder.create()
        location = self.folder.path.rpartition("/")[0]
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location!r}"
        )
        self._release(f"{database}.{name}")
        self.spark.sql(f"""CREATE TABLE {database}.{name}
            ({self.table.schema.toDDL()}, {BATCH_COLUMN} INT) USING parquet
            PARTITIONED BY ({", ".join([BATCH_COLUMN, *self.table.partition_by])})
            LOCATION {self.folder.path!r}""")
        self.spark.catalog.recoverPartitions(f"{database}.{name}")

    def _release(self, name: str) -> None:
        """Drop a possibly stale external table or view from the catalog, leaving its files."""
        if self.spark.catalog.tableExists(name):
            table_type = self.spark.catalog.getTable(name).tableType
            if table_type not in ("EXTERNAL", "VIEW"):
                raise ValueError(f"the name {name} is taken")
            self.spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")


class CompactingTable(StoredTable):
    """A table that compacts small batches to keep reads fast under streaming writes.

    Reads scan *parts*. A part is either a single batch or a compacted copy of `FAN_IN` consecutive
    small parts with equal batch counts, so the number of parts is logarithmic in the number of
    small batches. Large batches are never compacted. Compacted parts are stored in a hidden
    directory, so other Parquet readers still see only the original batches.
    """

    def read(self) -> DataFrame:
        return self._read_parts(self._parts())

    def write(
        self,
        batch: int,
        rows: DataFrame,
        validate: Callable[[DataFrame], None] | None = None,
    ) -> None:
        super().write(batch, rows, validate)
        while self._are_due(latest_parts := self._parts()[-FAN_IN:]):
            partition_cols = self.table.partition_by
            merged_df = self._read_parts(latest_parts).hint(
                "rebalance", *partition_cols
            )
            sorted_df = merged_df.sortWithinPartitions(
                *partition_cols, *self.table.sort_by, BATCH_COLUMN
            )
            with self._merged().publishing(
                _compacted_part_name(sum(latest_parts, []))
            ) as path:
                sorted_df.write.parquet(
                    path,
                    partitionBy=list(partition_cols),
                    compression=COMPRESSION_CODEC,
                )

    def _newest_first(self) -> Iterator[DataFrame]:
        return (self._read_parts([part]) for part in reversed(self._parts()))

    def _merged(self) -> Folder:
        return Folder(self.spark, f"{self.folder.path}/{COMPACTED_DIR}")

    def _parts(self) -> list[list[int]]:
        """Group batch IDs by the largest compacted part that contains them."""
        batch_ids, parts, start = self.batches(), [], 0
        compacted_names = (
            set(self._merged().names()) if len(batch_ids) >= FAN_IN else set()
        )
        while start < len(batch_ids):
            part = batch_ids[start : start + 1]
            while (candidate := batch_ids[start : start + FAN_IN * len(part)]) != part:
                if _compacted_part_name(candidate) not in compacted_names:
                    break
                part = candidate
            parts.append(part)
            start += len(part)
        return parts

    def _are_due(self, parts: list[list[int]]) -> bool:
        if len(parts) < FAN_IN or len(set(map(len, parts))) > 1:
            return False
        return all(
            self.folder.size(_part_path(part)) <= SMALL_PART_BYTES for part in parts
        )

    def _read_parts(self, parts: list[list[int]]) -> DataFrame:
        uncompacted_df = self.read_batches(
            [part[0] for part in parts if len(part) == 1]
        )
        paths = [
            f"{self.folder.path}/{_part_path(part)}" for part in parts if len(part) > 1
        ]
        if not paths:
            return uncompacted_df
        reader = self.spark.read.schema(uncompacted_df.schema).option(
            "basePath", self._merged().path
        )
        # Put partition columns last to match the column order of `read_batches`.
        partition_cols = [BATCH_COLUMN, *self.table.partition_by]
        columns = [
            *(column for column in self.table.columns if column not in partition_cols),
            *partition_cols,
        ]
        return reader.parquet(*paths).select(*columns).unionByName(uncompacted_df)


class ExternalBackedTable(StoredTable):
    """A table whose initial batch can reference external Parquet files without copying them."""

    def adopt(self, path: str) -> None:
        """Use `path` as the initial batch if there are no batches. Missing columns read as null."""
        if not self.batches():
            with self.folder.publishing(
                f"{BATCH_COLUMN}={INITIAL_BATCH}"
            ) as staging_path:
                Folder(self.spark, staging_path).write(
                    EXTERNAL_POINTER_NAME, Folder(self.spark, path).path.encode()
                )

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        if INITIAL_BATCH not in batch_ids or not (path := self._adopted_path()):
            return super().read_batches(batch_ids)
        external_df = self.spark.read.schema(self.table.schema).parquet(path)
        appended_df = super().read_batches(
            [batch for batch in batch_ids if batch != INITIAL_BATCH]
        )
        return appended_df.unionByName(
            external_df.withColumn(BATCH_COLUMN, lit(INITIAL_BATCH))
        )

    def register(self, database: str) -> None:
        if not (path := self._adopted_path()):
            return super().register(database)
        name = f"{database}.{self.table.name}"
        self._register_batches(database, f"{self.table.name}_added")
        self._release(f"{name}_adopted")
        self.spark.catalog.createTable(
            f"{name}_adopted", path, "parquet", self.table.schema
        )
        self._release(name)
        self.spark.sql(
            f"""CREATE VIEW {name} AS
            SELECT * FROM {name}_added UNION ALL SELECT *, {INITIAL_BATCH} FROM {name}_adopted"""
        )

    def _adopted_path(self) -> str | None:
        pointer_file = f"{BATCH_COLUMN}={INITIAL_BATCH}/{EXTERNAL_POINTER_NAME}"
        return (
            self.folder.read(pointer_file).decode()
            if self.folder.has(pointer_file)
            else None
        )


class SnapshotTable(StoredTable):
    """A mutable table that stores a full snapshot in each batch."""

    def read(self) -> DataFrame:
        return self.read_batches(self.batches()[-1:])

    def register(self, database: str) -> None:
        """Register the latest snapshot as the view `<table>` and all as `<table>_snapshots`."""
        name = self.table.name
        self._register_batches(database, f"{name}_snapshots")
        self.spark.sql(
            f"""CREATE OR REPLACE VIEW {database}.{name} AS
            SELECT * FROM {database}.{name}_snapshots WHERE {BATCH_COLUMN} = {self.next_batch() - 1}"""
        )


def _compacted_part_name(batch_ids: Sequence[int]) -> str:
    """Name a part by batch count and range, so backfilling a batch in that range invalidates it."""
    return f"batches={len(batch_ids)}-from-{batch_ids[0]}-to-{batch_ids[-1]}"


def _part_path(batch_ids: Sequence[int]) -> str:
    return (
        f"{COMPACTED_DIR}/{_compacted_part_name(batch_ids)}"
        if len(batch_ids) > 1
        else f"{BATCH_COLUMN}={batch_ids[0]}"
    )
