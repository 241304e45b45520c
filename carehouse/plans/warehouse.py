"""Warehouse storage: the tables and the history of the runs that loaded them."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from carehouse.model.spec import Table
from carehouse.model.warehouse import (
    ALLOWED_SPECIALTIES,
    DEFAULT_SPECIALTIES,
    DIM_DOCTOR,
    WAREHOUSE_TABLES,
)
from carehouse.operators.constraints import enforce_constraints, enforce_max_lengths
from carehouse.sources.folders import Folder
from carehouse.sources.literals import create_literal_df
from carehouse.sources.stored import CompactingTable, SnapshotTable, StoredTable

FINISHED_MARKER = "finished"


class Warehouse:
    """The namespaces `dwh` (dimensions and facts) and `lookup` (the allow-list) in one location.

    Runs are numbered from 1. Each writes at most one batch per table, with its run number as the
    batch id. Empty marker files in `runs` record each run's arguments and whether it finished.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._runs = Folder(spark, f"{location}/runs")
        self.stored: dict[Table, StoredTable] = {}
        for table in (*WAREHOUSE_TABLES, ALLOWED_SPECIALTIES):
            table_cls = SnapshotTable if table is DIM_DOCTOR else CompactingTable
            self.stored[table] = table_cls(
                spark, f"{location}/{_get_namespace(table)}", table
            )

    def create(self) -> None:
        """Create any namespaces and tables that do not exist yet."""
        self._runs.create()
        for stored_table in self.stored.values():
            stored_table.folder.create()

    def read(self, table: Table) -> DataFrame:
        """Read a table. The `batch` column holds the number of the run that wrote each row."""
        return self.stored[table].read()

    def write(
        self,
        table: Table,
        run_number: int,
        df: DataFrame,
        pre_commit: Callable[[], None] | None = None,
    ) -> None:
        """Store a run's rows, unless a key is repeated, a required column is null or text too long.

        `admit` is called last before the rows become visible, and keeps them out by raising.
        """

        def validate_batch(written_df: DataFrame) -> None:
            # Lengths were checked during the write, so the text columns need not be read again.
            enforce_constraints(written_df, table, lengths=False)
            if pre_commit:
                pre_commit()

        self.stored[table].write(
            run_number, enforce_max_lengths(df, table), validate_batch
        )

    def allowed_specialties(self) -> list[str]:
        """Return the default specialties plus those added to the allow-list."""
        return sorted(self._listed_specialties().union(DEFAULT_SPECIALTIES))

    def allow_specialties(self, specialties: Iterable[str]) -> None:
        """Add specialties to the stored allow-list, skipping those already present."""
        missing = sorted(set(specialties) - self._listed_specialties())
        if missing:
            df = create_literal_df(
                self.spark, zip(missing), ALLOWED_SPECIALTIES.schema
            ).coalesce(1)
            self.write(
                ALLOWED_SPECIALTIES, self.stored[ALLOWED_SPECIALTIES].next_batch(), df
            )

    def _listed_specialties(self) -> set[str]:
        # Safe to collect: the list is maintained manually and does not grow with the data.
        return {row.specialty for row in self.read(ALLOWED_SPECIALTIES).collect()}

    def begin_run(self, label: str) -> int:
        run_number = _get_last_run_number(self._runs.names()) + 1
        self._runs.touch(f"{run_number}-{label}")
        return run_number

    def stopped_run(self, label: str) -> int | None:
        """Return the last run's number if it started with `label` and did not finish."""
        markers = self._runs.names()
        last_run = _get_last_run_number(markers)
        return (
            last_run
            if f"{last_run}-{label}" in markers
            and f"{last_run}-{FINISHED_MARKER}" not in markers
            else None
        )

    def finish_run(self, run_number: int) -> None:
        self._runs.touch(f"{run_number}-{FINISHED_MARKER}")

    def run_labels(self) -> list[str]:
        """Return the label of each run, oldest first."""
        marker_parts = (marker.partition("-") for marker in self._runs.names())
        started_runs = sorted(
            (int(run), label)
            for run, _, label in marker_parts
            if label != FINISHED_MARKER
        )
        return [label for _, label in started_runs]

    def is_complete(self) -> bool:
        """Return whether at least one run exists and the last one finished."""
        markers = self._runs.names()
        return f"{_get_last_run_number(markers)}-{FINISHED_MARKER}" in markers

    def register(self, prefix: str = "") -> None:
        """Register the current state of each table in the session catalog for SQL queries."""
        for table, stored_table in self.stored.items():
            stored_table.register(prefix + _get_namespace(table))


def _get_namespace(table: Table) -> str:
    return "lookup" if table is ALLOWED_SPECIALTIES else "dwh"


def _get_last_run_number(markers: Iterable[str]) -> int:
    return max((int(marker.partition("-")[0]) for marker in markers), default=0)
