"""End-to-end warehouse jobs: initial load, incremental load, reruns and failure recovery."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, max_by, min_by

from carehouse.functions.measures import total
from carehouse.model.operational import (
    BILLING,
    DOCTOR_EXTRACTS,
    DOCTORS,
    WAREHOUSE_SOURCES,
)
from carehouse.model.warehouse import (
    DIM_APPOINTMENT,
    DIM_DATETIME,
    DIM_DOCTOR,
    FACT_BILLING,
    FACT_SATISFACTION,
    WAREHOUSE_TABLES,
)
from carehouse.operators.rows import union_all
from carehouse.operators.skew import skew_join
from carehouse.plans.history import get_rows_as_of, get_doctor_snapshot
from carehouse.plans.repair import repair_duplicates
from carehouse.plans.star import StoredStarSchema
from carehouse.plans.warehouse import Warehouse
from carehouse.plans.warehouse_load import ReloadMode, WarehouseRun, load_warehouse
from carehouse.queries import PREVIOUS_RUN_TIME, SNAPSHOT_TIME
from carehouse.sources.folders import new_workspace_path
from carehouse.sources.parquet import read_table, read_tables


def warehouse_first_load(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    location: str | None = None,
) -> DataFrame:
    """Run an initial warehouse load and return the row count of each of its eight tables."""
    location = location or new_workspace_path(spark, "warehouse")
    sources = read_tables(spark, data_dir, WAREHOUSE_SOURCES)
    warehouse = load_warehouse(spark, sources, location, as_of)
    return union_all(
        warehouse.read(table).selectExpr(
            f"'{table.name}' AS table_name", "count(*) AS row_count"
        )
        for table in WAREHOUSE_TABLES
    )


def warehouse_incremental_load(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    previous: datetime = PREVIOUS_RUN_TIME,
) -> DataFrame:
    """Load with doctors and bills as of `previous`, then incrementally load the current sources.

    Returns each billing fact with the run that loaded it and its doctor's specialty at that time.
    """
    location = new_workspace_path(spark, "warehouse")
    current_sources = read_tables(spark, data_dir, WAREHOUSE_SOURCES)
    previous_sources = {
        **current_sources,
        DOCTORS.name: get_doctor_snapshot(
            read_table(spark, data_dir, DOCTOR_EXTRACTS), previous.date()
        ),
        BILLING.name: get_rows_as_of(current_sources, BILLING.name, previous.date()),
    }
    load_warehouse(spark, previous_sources, location, previous)
    bills = StoredStarSchema(
        load_warehouse(spark, current_sources, location, as_of)
    ).bills
    return bills.selectExpr(
        "billid", "patientid", "batch AS load_run", "specialty", "amount"
    )


def warehouse_append_rerun(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Load the same sources twice in append mode and count the resulting fact rows per bill."""
    location = new_workspace_path(spark, "warehouse")
    sources = read_tables(spark, data_dir, WAREHOUSE_SOURCES)
    load_warehouse(spark, sources, location, as_of, ReloadMode.APPEND)
    facts = load_warehouse(spark, sources, location, as_of, ReloadMode.APPEND).read(
        FACT_BILLING
    )
    bill_patient_totals = facts.groupBy("billid", "patient_id").agg(
        count("*").alias("facts"), F.sum("amount").alias("amount")
    )
    return bill_patient_totals.groupBy("billid").agg(
        F.sum("facts").alias("fact_rows"),
        count("*").alias("patient_keys"),
        total("amount").alias("total_amount"),
    )


def warehouse_load_restart(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Simulate a failure before the last table of an initial load, then restart the load.

    Returns monthly billing fact aggregates, joined on the stored date, patient and doctor keys.
    """
    location = new_workspace_path(spark, "warehouse")
    sources = read_tables(spark, data_dir, WAREHOUSE_SOURCES)
    interrupted_run = WarehouseRun(Warehouse(spark, location), sources, as_of)
    interrupted_run.load(
        [table for table in WAREHOUSE_TABLES if table is not FACT_SATISFACTION]
    )

    warehouse = load_warehouse(spark, sources, location, as_of)
    months = warehouse.read(DIM_DATETIME).selectExpr(
        "datetime_id", "trunc(date, 'month') AS billing_month"
    )
    bills = StoredStarSchema(warehouse).bills.join(months, "datetime_id")
    return bills.groupBy("billing_month").agg(
        count("*").alias("fact_rows"),
        count_distinct("patientid").alias("patient_rows"),
        count_distinct("doctor_name").alias("doctor_names"),
        total("amount").alias("total_amount"),
    )


def allow_list_extension(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    specialties: Sequence[str] = ("Oncology",),
) -> DataFrame:
    """Load a warehouse, add `specialties` to the allow list and backfill their doctors' rows.

    Returns each doctor with the run that first loaded them, their initial and current specialty,
    and their billing fact count and total.
    """
    location = new_workspace_path(spark, "warehouse")
    sources = read_tables(spark, data_dir, WAREHOUSE_SOURCES)
    load_warehouse(spark, sources, location, as_of).allow_specialties(specialties)
    warehouse = load_warehouse(spark, sources, location, as_of)

    snapshots = warehouse.stored[DIM_DOCTOR]
    doctors = (
        snapshots.read_batches(snapshots.batches())
        .filter("iscurrent")
        .groupBy(col("fullname").alias("doctor_name"))
        .agg(
            F.min("batch").alias("load_run"),
            min_by("specialty", "batch").alias("loaded_specialty"),
            max_by("specialty", "batch").alias("current_specialty"),
        )
    )
    grouped_bills = StoredStarSchema(warehouse).bills.groupBy("doctor_name")
    bill_totals = grouped_bills.agg(
        count("*").alias("fact_rows"), total("amount").alias("total_amount")
    )
    return doctors.join(bill_totals, "doctor_name", "left").fillna(0, "fact_rows")


def warehouse_duplicate_repair(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Load the same sources twice in append mode, deduplicate, and return the billing facts."""
    location = new_workspace_path(spark, "warehouse")
    sources = read_tables(spark, data_dir, WAREHOUSE_SOURCES)
    load_warehouse(spark, sources, location, as_of, ReloadMode.APPEND)
    with_duplicates = load_warehouse(spark, sources, location, as_of, ReloadMode.APPEND)
    repaired = repair_duplicates(with_duplicates, new_workspace_path(spark, "repaired"))

    appointments = repaired.read(DIM_APPOINTMENT).select(
        "appointment_id", "appointment_date"
    )
    return skew_join(
        StoredStarSchema(repaired).bills, appointments, ["appointment_id"], "left"
    ).selectExpr(
        "billid",
        "patient_fullname AS patient_name",
        "patient_birthdate AS birthdate",
        "doctor_name",
        "appointment_date",
        "amount",
    )
