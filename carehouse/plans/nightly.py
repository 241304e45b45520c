"""End-to-end nightly job: CSV ingestion, warehouse load and the four standard reports."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from carehouse.model.spec import Field, Table
from carehouse.plans.ingest import OperationalStore, load_csv
from carehouse.plans.parallel import parallel_map
from carehouse.plans.reports import build_standard_reports
from carehouse.plans.warehouse_load import load_warehouse
from carehouse.sources.stored import SnapshotTable


def run_nightly(
    records: DataFrame,
    location: str,
    as_of: datetime,
    initial: Mapping[str, DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Update `operational`, `warehouse` and `reports` in `location`; return the stored reports.

    Every step is resumable, so the whole job can be rerun after a failure.
    """
    return refresh_reports(
        load_csv(records, f"{location}/operational", initial), location, as_of
    )


def refresh_reports(
    store: OperationalStore, location: str, as_of: datetime
) -> dict[str, DataFrame]:
    """Update `warehouse` and `reports` in `location` from the operational tables."""
    spark, sources = store.spark, store.sources()
    warehouse = load_warehouse(spark, sources, f"{location}/warehouse", as_of)
    reports = build_standard_reports(sources, warehouse, as_of)
    stored_reports = parallel_map(
        spark,
        lambda name: store_report(reports[name], f"{location}/reports", name),
        reports,
    )
    return dict(zip(reports, stored_reports))


def store_report(report: DataFrame, location: str, name: str) -> DataFrame:
    """Write a new snapshot of a report, keeping the earlier ones, and read it back."""
    table = Table(
        name, tuple(Field(column.name, column.dataType) for column in report.schema)
    )
    snapshots = SnapshotTable(report.sparkSession, location, table)
    snapshots.write(snapshots.next_batch(), report)
    return snapshots.read().select(*report.columns)
