"""Jobs for the four standard reports, including the loads they depend on."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_first

from carehouse.model.operational import (
    APPOINTMENTS,
    BILLING,
    CSV_RECORDS,
    DOCTOR_EXTRACTS,
    DOCTORS,
    FEEDBACK,
    OPERATIONAL_TABLES,
    PATIENTS,
)
from carehouse.model.warehouse import WAREHOUSE_TABLES
from carehouse.plans import reports
from carehouse.plans.history import replay_loads
from carehouse.plans.nightly import run_nightly
from carehouse.queries import SNAPSHOT_TIME
from carehouse.queries.warehouse_tables import run_initial_load
from carehouse.sources.folders import new_workspace_path
from carehouse.sources.parquet import read_table, read_tables

SATISFACTION_SOURCES = (DOCTORS, PATIENTS, APPOINTMENTS, FEEDBACK)


def report_billing_by_doctor(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Load a new warehouse and return this calendar year's billing per doctor, highest first."""
    warehouse = run_initial_load(spark, data_dir, as_of, [DOCTORS, PATIENTS, BILLING])
    return reports.billing_by_doctor(warehouse, as_of)


def report_satisfaction_by_specialty(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Load a new warehouse and return the mean rating per specialty, highest first."""
    warehouse = run_initial_load(
        spark, data_dir, as_of, SATISFACTION_SOURCES, WAREHOUSE_TABLES
    )
    return reports.satisfaction_by_specialty(warehouse)


def satisfaction_after_repeated_loads(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Replay a load for each extract date and `as_of`, then return the mean rating per specialty.

    Each rating is attributed to the doctor's specialty as of the run that loaded it.
    """
    sources = read_tables(spark, data_dir, SATISFACTION_SOURCES)
    extracts = read_table(spark, data_dir, DOCTOR_EXTRACTS)
    warehouse = replay_loads(
        spark, sources, extracts, new_workspace_path(spark, "warehouse"), as_of
    )
    return reports.satisfaction_by_specialty(warehouse)


def report_top_patients(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the top five patient names by appointment count since three months before `as_of`."""
    return reports.top_patients(read_table(spark, data_dir, APPOINTMENTS), as_of)


def report_upcoming_appointments(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return upcoming appointments with registered doctors, earliest first."""
    appointments = read_table(spark, data_dir, APPOINTMENTS)
    return reports.upcoming_appointments(
        appointments, read_table(spark, data_dir, DOCTORS), as_of
    )


def csv_to_reports_run(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    location: str | None = None,
) -> DataFrame:
    """Run the CSV and warehouse loads, write all four reports and return the billing report."""
    stored_reports = run_nightly(
        read_table(spark, data_dir, CSV_RECORDS),
        location or new_workspace_path(spark, "nightly"),
        as_of,
        initial=read_tables(spark, data_dir, OPERATIONAL_TABLES),
    )
    return stored_reports["billing_by_doctor"].orderBy(
        desc_nulls_first("total_billing")
    )
