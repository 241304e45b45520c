"""Jobs that load individual staging and warehouse tables with only their dependencies."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from carehouse.model.operational import (
    APPOINTMENTS,
    BILLING,
    DOCTOR_EXTRACTS,
    DOCTORS,
    FEEDBACK,
    INSURANCE,
    PATIENTS,
    WAREHOUSE_SOURCES,
)
from carehouse.model.spec import Table, bigint
from carehouse.model.staging import STG_BILLING
from carehouse.model.warehouse import (
    DIM_APPOINTMENT,
    DIM_DATETIME,
    DIM_DOCTOR,
    DIM_INSURANCE,
    DIM_PATIENT,
    DIM_SPECIALTY,
    TRACKED_DOCTOR_COLUMNS,
    WAREHOUSE_TABLES,
)
from carehouse.operators.keys import number_rows
from carehouse.operators.rows import delete_where
from carehouse.plans.facts import backfill_appointment_ids
from carehouse.plans.history import get_doctor_snapshot, merge_extracts
from carehouse.plans.staging import Staging, write_staging
from carehouse.plans.star import StoredStarSchema
from carehouse.plans.warehouse import Warehouse
from carehouse.plans.warehouse_load import load_warehouse
from carehouse.queries import PREVIOUS_RUN_TIME, SNAPSHOT_TIME
from carehouse.sources.folders import new_workspace_path
from carehouse.sources.parquet import read_table, read_tables
from carehouse.sources.stored import StoredTable

# No table references the specialty dimension, so it is loaded only when explicitly requested.
LINKED_TABLES = tuple(table for table in WAREHOUSE_TABLES if table is not DIM_SPECIALTY)

KEYED_BILLS = Table(
    "keyed_bills", id="billing_id", fields=(bigint("billid"), *BILLING.fields)
)


def run_initial_load(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime,
    sources: Sequence[Table] = WAREHOUSE_SOURCES,
    tables: Sequence[Table] = LINKED_TABLES,
) -> Warehouse:
    """Load a new warehouse with the subset of `tables` that is populated from `sources`."""
    source_dfs = read_tables(spark, data_dir, sources)
    return load_warehouse(
        spark, source_dfs, new_workspace_path(spark, "warehouse"), as_of, tables=tables
    )


def staging_extract(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Write all six staging tables without cleansing and return the staged bills."""
    sources = read_tables(spark, data_dir, WAREHOUSE_SOURCES)
    return write_staging(spark, sources, new_workspace_path(spark, "staging"), as_of)[
        STG_BILLING.name
    ]


def dim_specialty_load(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Load the specialty dimension from the allow-listed specialties of valid doctors."""
    return _load_single_table(spark, data_dir, as_of, [DOCTORS], DIM_SPECIALTY)


def dim_doctor_load(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Load the doctor dimension. Even a single load can produce multiple versions per name."""
    return _load_single_table(spark, data_dir, as_of, [DOCTORS], DIM_DOCTOR)


def dim_doctor_merge(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    previous: datetime = PREVIOUS_RUN_TIME,
) -> DataFrame:
    """Merge the current doctors into the SCD Type 2 dimension from the previous run.

    Returns the current version for each name with its merge outcome: 'inserted', 'changed',
    'unchanged', or 'absent' if the name is missing from the cleansed source.
    """
    location = new_workspace_path(spark, "warehouse")
    extracts = read_table(spark, data_dir, DOCTOR_EXTRACTS)
    previous_sources = {DOCTORS.name: get_doctor_snapshot(extracts, previous.date())}
    current_sources = read_tables(spark, data_dir, [DOCTORS])
    load_warehouse(spark, previous_sources, location, previous, tables=[DIM_DOCTOR])
    versions = load_warehouse(
        spark, current_sources, location, as_of, tables=[DIM_DOCTOR]
    ).read(DIM_DOCTOR)

    staged_names = (
        Staging(current_sources, as_of)
        .doctors.selectExpr("fullname", "true AS offered")
        .distinct()
    )
    first_seen_dates = versions.groupBy("fullname").agg(
        F.min("effective_date").alias("known_since")
    )
    outcome = (
        when(isnull("offered"), "absent")
        .when(col("known_since") == as_of.date(), "inserted")
        .when(col("effective_date") == as_of.date(), "changed")
        .otherwise("unchanged")
    )
    return (
        versions.filter("iscurrent")
        .join(first_seen_dates, "fullname")
        .join(staged_names, "fullname", "left")
        .withColumn("outcome", outcome)
        .select(
            "fullname",
            "outcome",
            *TRACKED_DOCTOR_COLUMNS,
            "effective_date",
            "doctor_id",
        )
    )


def dim_doctor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all archived extracts into the doctor dimension and return its full history."""
    warehouse = Warehouse(spark, new_workspace_path(spark, "warehouse"))
    merge_extracts(warehouse, read_table(spark, data_dir, DOCTOR_EXTRACTS))
    return warehouse.read(DIM_DOCTOR).select(*DIM_DOCTOR.columns)


def dim_patient_load(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Load the patient dimension, assigning a new surrogate key to each valid registration."""
    return _load_single_table(spark, data_dir, as_of, [PATIENTS], DIM_PATIENT)


def dim_insurance_load(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Load the insurance dimension and return each policy with its patient's source ID."""
    warehouse = run_initial_load(spark, data_dir, as_of, [PATIENTS, INSURANCE])
    policies = warehouse.read(DIM_INSURANCE).join(
        warehouse.read(DIM_PATIENT), "patient_id"
    )
    return policies.select(
        "insurance_id",
        "insuranceid",
        "patientid",
        "provider",
        "policy_number",
        "expiration_date",
    )


def dim_datetime_load(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Load the date dimension from the dates of appointments, cleansed bills and feedback."""
    return _load_single_table(
        spark, data_dir, as_of, [APPOINTMENTS, BILLING, FEEDBACK], DIM_DATETIME
    )


def dim_appointment_load(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Load the appointment dimension and join it to the patient and doctor dimensions."""
    warehouse = run_initial_load(
        spark, data_dir, as_of, [DOCTORS, PATIENTS, APPOINTMENTS]
    )
    return StoredStarSchema(warehouse).appointments.select(
        "appointment_id",
        "appointmentid",
        "patientid",
        "doctor_name",
        "specialty",
        "appointment_date",
        "reason",
        "status",
    )


def billing_appointment_backfill(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Backfill the source appointment ID on each cleansed bill, or null if there is no match."""
    warehouse = run_initial_load(
        spark, data_dir, as_of, [DOCTORS, PATIENTS, APPOINTMENTS]
    )
    bills = Staging(read_tables(spark, data_dir, [BILLING]), as_of).bills
    backfilled_bills = backfill_appointment_ids(bills, warehouse.read(DIM_APPOINTMENT))
    return backfilled_bills.select("billid", "appointmentid")


def fact_billing_load(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Load the billing fact and join it to the patient, doctor and appointment dimensions."""
    warehouse = run_initial_load(
        spark, data_dir, as_of, [DOCTORS, PATIENTS, APPOINTMENTS, BILLING]
    )
    return StoredStarSchema(warehouse).bills.select(
        "billing_id",
        "billid",
        "patientid",
        "doctor_name",
        "specialty",
        "appointmentid",
        "amount",
        "billing_date",
        "status",
    )


def fact_satisfaction_load(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Load the satisfaction fact and join it to the patient, doctor and appointment dimensions."""
    warehouse = run_initial_load(
        spark, data_dir, as_of, [DOCTORS, PATIENTS, APPOINTMENTS, FEEDBACK]
    )
    return StoredStarSchema(warehouse).ratings.select(
        "satisfaction_id",
        "feedbackid",
        "patientid",
        "appointmentid",
        "doctor_name",
        "specialty",
        "rating",
        "comments",
        "feedback_date",
    )


def surrogate_key_assignment(
    spark: SparkSession, data_dir: str, previous: datetime = PREVIOUS_RUN_TIME
) -> DataFrame:
    """Assign consecutive surrogate keys from 1 to bills dated up to `previous`, then the rest."""
    billing = read_table(spark, data_dir, BILLING)
    target_table = StoredTable(spark, new_workspace_path(spark, "keys"), KEYED_BILLS)
    in_previous_run = col("billingdate") <= previous.date()
    batches = [billing.filter(in_previous_run), delete_where(billing, in_previous_run)]
    for batch_id, bills in enumerate(batches, start=1):
        target_table.write(
            batch_id,
            number_rows(
                bills, "billing_id", ["billid"], above=target_table.highest_id()
            ),
        )
    return target_table.read().selectExpr("billid", "batch AS load_run", "billing_id")


def _load_single_table(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime,
    sources: Sequence[Table],
    table: Table,
) -> DataFrame:
    return (
        run_initial_load(spark, data_dir, as_of, sources, [table])
        .read(table)
        .select(*table.columns)
    )
