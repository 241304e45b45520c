"""The four standard reports, sorted for display: two on the warehouse and two on source tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc, desc_nulls_first

from carehouse.functions.dates import ceil_to_date, subtract_months
from carehouse.functions.measures import rounded_mean, total
from carehouse.model.warehouse import (
    DIM_DOCTOR,
    DIM_SPECIALTY,
    FACT_BILLING,
    FACT_SATISFACTION,
)
from carehouse.plans.warehouse import Warehouse


def billing_by_doctor(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Return total billing per doctor for the full year of `as_of`, descending with nulls first.

    Includes all bill statuses and doctor versions. Only that calendar year's partitions are scanned.
    """
    per_version = (
        warehouse.read(FACT_BILLING)
        .filter(col("billing_year") == as_of.year)
        .groupBy("doctor_id")
        .agg(F.sum("amount").alias("amount"))
    )
    return (
        per_version.join(warehouse.read(DIM_DOCTOR), "doctor_id")
        .groupBy(col("fullname").alias("doctor_name"))
        .agg(total("amount").alias("total_billing"))
        .orderBy(desc_nulls_first("total_billing"), "doctor_name")
    )


def satisfaction_by_specialty(warehouse: Warehouse) -> DataFrame:
    """Return the average rating per specialty, descending with nulls first.

    Each rating is attributed to the doctor's specialty at the time the rating was loaded.
    """
    per_version = (
        warehouse.read(FACT_SATISFACTION)
        .groupBy("doctor_id")
        .agg(F.sum("rating").alias("points"), count("rating").alias("ratings"))
    )
    return (
        per_version.join(warehouse.read(DIM_DOCTOR), "doctor_id")
        .groupBy("specialty")
        .agg(rounded_mean(F.sum("points"), F.sum("ratings")).alias("avg_rating"))
        .join(warehouse.read(DIM_SPECIALTY).select("specialty"), "specialty")
        .orderBy(desc_nulls_first("avg_rating"), "specialty")
    )


def top_patients(
    appointments: DataFrame, as_of: datetime, months: int = 3, limit: int = 5
) -> DataFrame:
    """Return the patient names with the most appointments since `months` before `as_of`.

    Patients with the same name are grouped together, and cancelled and future appointments are
    included. Ties are broken by name, with nulls last.
    """
    start_date = subtract_months(as_of, months).date()
    return (
        appointments.filter(col("appointmentdate") >= start_date)
        .groupBy(col("patientfullname").alias("patient_name"))
        .agg(count("*").alias("total_appointments"))
        .orderBy(desc("total_appointments"), asc_nulls_last("patient_name"))
        .limit(limit)
    )


def upcoming_appointments(
    appointments: DataFrame, doctors: DataFrame, as_of: datetime
) -> DataFrame:
    """Return appointments on days starting at or after `as_of`, sorted by date.

    Each appointment appears once per matching row in `doctors`.
    """
    return (
        appointments.filter(col("appointmentdate") >= ceil_to_date(as_of))
        .withColumnRenamed("doctorfullname", "doctor_name")
        .join(doctors.selectExpr("fullname AS doctor_name"), "doctor_name")
        # Include the id in the sort key so a skewed date can be split across tasks.
        .orderBy("appointmentdate", "appointmentid")
        .select("doctor_name", "appointmentdate", "reason", "status")
    )


def build_standard_reports(
    sources: Mapping[str, DataFrame], warehouse: Warehouse, as_of: datetime
) -> dict[str, DataFrame]:
    """Return all four reports, keyed by name."""
    appointments = sources["appointments"]
    return {
        "billing_by_doctor": billing_by_doctor(warehouse, as_of),
        "satisfaction_by_specialty": satisfaction_by_specialty(warehouse),
        "top_patients": top_patients(appointments, as_of),
        "upcoming_appointments": upcoming_appointments(
            appointments, sources["doctors"], as_of
        ),
    }
