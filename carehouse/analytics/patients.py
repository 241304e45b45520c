"""Patient history analytics. Patients are keyed by name and birth date, both non-null."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    expr,
    lag,
    row_number,
    trunc,
    when,
)

from carehouse.functions.dates import month_index
from carehouse.functions.measures import total
from carehouse.model.operational import PATIENT_KEY, RECORD_KEY
from carehouse.operators.rows import drop_nulls
from carehouse.operators.skew import skew_join


def completed_visits(appointments: DataFrame) -> DataFrame:
    """Return completed appointments with a date and a patient key, registered patient or not."""
    completed = appointments.filter("status = 'Completed'")
    return drop_nulls(completed, [*PATIENT_KEY, "appointmentdate"])


def summaries(sources: Mapping[str, DataFrame], today: date) -> DataFrame:
    """Summarise visits, diagnoses, medications, bills and insurance per registered patient."""

    def aggregate_by_patient(df: DataFrame, *measures: Column) -> DataFrame:
        return drop_nulls(df, PATIENT_KEY).groupBy(*PATIENT_KEY).agg(*measures)

    registrations = (
        sources["patients"].select("fullname", "birthdate").toDF(*PATIENT_KEY)
    )
    diagnoses = drop_nulls(sources["medicalrecords"], ["recorddate", "diagnosis"])
    aggregates = [
        aggregate_by_patient(
            sources["appointments"],
            count("*").alias("appointment_count"),
            expr(
                "max(appointmentdate) FILTER (WHERE status = 'Completed') AS last_visit"
            ),
        ),
        aggregate_by_patient(
            diagnoses,
            expr("max_by(diagnosis, struct(recorddate, recordid)) AS last_diagnosis"),
        ),
        aggregate_by_patient(
            sources["prescriptions"], count_distinct("medication").alias("medications")
        ),
        aggregate_by_patient(sources["billing"], total("amount").alias("total_billed")),
        aggregate_by_patient(
            sources["insurancedetails"],
            (F.max("expirationdate") >= today).alias("insured"),
        ),
    ]
    summary = aggregate_by_patient(registrations, count("*").alias("registrations"))
    for aggregate in aggregates:
        summary = summary.join(aggregate, list(PATIENT_KEY), "left")
    return summary.fillna(
        {"appointment_count": 0, "medications": 0, "insured": False}
    ).withColumnsRenamed(
        {"patientfullname": "fullname", "patientbirthdate": "birthdate"}
    )


def uncovered_appointments(
    appointments: DataFrame, policies: DataFrame, start_date: date
) -> DataFrame:
    """Return non-cancelled appointments from `start_date` on with no policy valid on their date."""
    coverage = policies.groupBy(*PATIENT_KEY).agg(
        count("*").alias("policies"), F.max("expirationdate").alias("last_expiration")
    )
    upcoming = appointments.filter(col("appointmentdate") >= start_date)
    return (
        skew_join(
            upcoming.filter("status IS DISTINCT FROM 'Cancelled'"),
            coverage,
            PATIENT_KEY,
            "left",
        )
        .filter("last_expiration IS NULL OR last_expiration < appointmentdate")
        .fillna(0, "policies")
        .select(
            "appointmentid",
            "patientfullname",
            "appointmentdate",
            "policies",
            "last_expiration",
        )
    )


def prescribed_for_diagnosis(prescriptions: DataFrame, records: DataFrame) -> DataFrame:
    """Count prescriptions and distinct patients per diagnosis and medication."""
    diagnoses = (
        records.filter("diagnosis IS NOT NULL")
        .select(*RECORD_KEY, "diagnosis")
        .distinct()
    )
    medication_counts = (
        prescriptions.filter("medication IS NOT NULL")
        .groupBy(*RECORD_KEY, "medication")
        .count()
    )
    diagnosis_total = F.sum("prescription_count").over(Window.partitionBy("diagnosis"))
    return (
        skew_join(medication_counts, diagnoses, RECORD_KEY)
        .groupBy("diagnosis", "medication")
        .agg(
            F.sum("count").alias("prescription_count"),
            count_distinct(*PATIENT_KEY).alias("patient_count"),
        )
        .withColumn("share", col("prescription_count") / diagnosis_total)
    )


def episodes(appointments: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Sessionise each patient's completed visits into episodes with gaps of at most `max_gap_days`.

    The window runs over distinct visit dates, which bounds its partition size. The doctors are
    joined back afterwards.
    """
    visit_day_key = [*PATIENT_KEY, "appointmentdate"]
    visits = completed_visits(appointments).select(*visit_day_key, "doctorfullname")
    window = Window.partitionBy(*PATIENT_KEY).orderBy("appointmentdate")
    gap_days = datediff("appointmentdate", lag("appointmentdate").over(window))
    episode_start = when(gap_days <= max_gap_days, None).otherwise(
        col("appointmentdate")
    )
    visit_days = (
        visits.select(*visit_day_key)
        .distinct()
        .withColumns(
            {
                "opens": episode_start,
                "day_number": row_number().over(window).cast("long"),
            }
        )
        .withColumn("first_date", F.max("opens").over(window))
    )
    return (
        skew_join(visits, visit_days, visit_day_key)
        .groupBy(*PATIENT_KEY, "first_date")
        .agg(
            F.max("appointmentdate").alias("last_date"),
            expr("max(day_number) - min(day_number) + 1 AS visit_days"),
            count_distinct("doctorfullname").alias("doctor_count"),
        )
    )


def cohort_retention(appointments: DataFrame) -> DataFrame:
    """Compute monthly retention for patient cohorts, defined by month of first completed visit."""
    active_months = (
        completed_visits(appointments)
        .select(*PATIENT_KEY, trunc("appointmentdate", "month").alias("month"))
        .distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy(*PATIENT_KEY))
        )
    )
    months_since = month_index("month") - month_index("cohort_month")
    return (
        active_months.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_patients"))
        .withColumn(
            "cohort_size",
            F.max("active_patients").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", col("active_patients") / col("cohort_size"))
    )
