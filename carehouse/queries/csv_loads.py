"""Jobs that ingest, validate and export the operational tables as CSV."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from carehouse.model.operational import (
    APPOINTMENTS,
    BILLING,
    CSV_RECORDS,
    DOCTORS,
    FEEDBACK,
    INSURANCE,
    MEDICAL_RECORDS,
    OPERATIONAL_TABLES,
    PATIENTS,
    PRESCRIPTIONS,
)
from carehouse.model.spec import Table
from carehouse.plans import ingest
from carehouse.plans.export import export_tables, read_export
from carehouse.plans.validation import rejected_files, validate_records
from carehouse.quality.profiles import profile_columns
from carehouse.quality.source_checks import find_ignored_changes
from carehouse.sources.folders import new_workspace_path
from carehouse.sources.parquet import read_table, read_tables
from carehouse.sources.stored import INITIAL_BATCH


def operational_csv_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load all CSV deliveries into the eight tables and count records by table and outcome."""
    return ingest.load_summary(
        _load_deliveries(spark, data_dir, OPERATIONAL_TABLES, location)
    )


def operational_csv_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure after half the tables of the last daily load, then rerun it twice.

    Returns the rows inserted per day and table, which match those of an uninterrupted load.
    """
    records = read_table(spark, data_dir, CSV_RECORDS)
    location = new_workspace_path(spark, "operational")
    ingest.OperationalStore(spark, location).adopt(data_dir)
    last_delivery_date = records.agg(F.max("delivered")).first()[0]

    partial_store = ingest.load_csv(
        records.filter(col("delivered") < last_delivery_date), location
    )
    ingest.journal_deliveries(records, partial_store)
    ingest.publish_journal(partial_store, OPERATIONAL_TABLES[::2])

    ingest.load_csv(records, location)
    return ingest.delivery_summary(ingest.load_csv(records, location))


def load_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and return incoming doctors whose name is not already registered."""
    return _read_inserted_rows(spark, data_dir, DOCTORS)


def load_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and return incoming patients whose name and birth date are not already registered."""
    return _read_inserted_rows(spark, data_dir, PATIENTS)


def load_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and return incoming appointments for visits that are not already stored."""
    return _read_inserted_rows(spark, data_dir, APPOINTMENTS)


def load_medical_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and return incoming medical records with a new (patient, doctor, date) key."""
    return _read_inserted_rows(spark, data_dir, MEDICAL_RECORDS)


def load_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and return incoming bills for visits with no existing bill."""
    return _read_inserted_rows(spark, data_dir, BILLING)


def load_prescriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and return incoming prescriptions for medical records that have none yet."""
    return _read_inserted_rows(spark, data_dir, PRESCRIPTIONS)


def load_insurance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and return incoming policies that are not already stored for their patient."""
    return _read_inserted_rows(spark, data_dir, INSURANCE)


def load_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and return incoming ratings for visits with no existing feedback."""
    return _read_inserted_rows(spark, data_dir, FEEDBACK)


def csv_validation_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invalid record that would cause its file to be rejected, with the reason."""
    return (
        validate_records(read_table(spark, data_dir, CSV_RECORDS))
        .filter("problem IS NOT NULL")
        .select("csvid", "tablename", "filename", "recordno", "problem", "column_name")
    )


def csv_rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected files that must be resent, each with its first invalid record."""
    return rejected_files(validate_records(read_table(spark, data_dir, CSV_RECORDS)))


def csv_ignored_patient_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find updates to existing patients that the insert-only load silently drops."""
    records = read_table(spark, data_dir, CSV_RECORDS)
    return find_ignored_changes(
        records, read_table(spark, data_dir, PATIENTS), PATIENTS
    )


def csv_export_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the eight tables as CSV and profile the exported columns to check for data loss."""
    export_dir = new_workspace_path(spark, "export")
    export_tables(spark, read_tables(spark, data_dir, OPERATIONAL_TABLES), export_dir)
    return profile_columns(spark, read_export(spark, export_dir))


def _load_deliveries(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[Table],
    location: str | None = None,
) -> ingest.OperationalStore:
    records = read_table(spark, data_dir, CSV_RECORDS)
    location = location or new_workspace_path(spark, "operational")
    ingest.OperationalStore(spark, location, tables).adopt(data_dir)
    return ingest.load_csv(records, location, tables=tables)


def _read_inserted_rows(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    stored_df = _load_deliveries(spark, data_dir, [table]).read(table)
    return stored_df.filter(col("batch") > INITIAL_BATCH).select(
        "csvid", *table.columns
    )
