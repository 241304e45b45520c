"""Analytics jobs for revenue, doctors and patients."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from carehouse.analytics import doctors, network, patients, revenue, sketches
from carehouse.functions.dates import ceil_to_date
from carehouse.model.operational import (
    APPOINTMENTS,
    BILLING,
    DOCTOR_EXTRACTS,
    INSURANCE,
    MEDICAL_RECORDS,
    OPERATIONAL_TABLES,
    PRESCRIPTIONS,
    WAREHOUSE_SOURCES,
)
from carehouse.plans.history import clean_extracts
from carehouse.plans.star import PreviewStarSchema
from carehouse.queries import SNAPSHOT_TIME
from carehouse.sources.parquet import read_table, read_tables


def build_preview_star(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> PreviewStarSchema:
    """Build a preview of the star schema that an initial load of `data_dir` would produce."""
    return PreviewStarSchema(read_tables(spark, data_dir, WAREHOUSE_SOURCES), as_of)


def revenue_rollup(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Roll up billing by specialty, year and month, with subtotals and a grand total."""
    return revenue.rollup_by_specialty(build_preview_star(spark, data_dir, as_of))


def top_doctors_by_specialty(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the top five doctors by billing in each specialty for the year of `as_of`."""
    return revenue.top_doctors(build_preview_star(spark, data_dir, as_of), as_of.year)


def doctor_billing_year_to_date(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return each doctor's monthly billing for the year to date, with a running total."""
    return revenue.year_to_date(
        build_preview_star(spark, data_dir, as_of), as_of.date()
    )


def billing_by_insurer(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Aggregate billing by the insurer that covered the patient on the billing date."""
    policies = read_table(spark, data_dir, INSURANCE)
    return revenue.by_insurer(build_preview_star(spark, data_dir, as_of), policies)


def revenue_by_historic_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate billing by each doctor's specialty as of the visit date."""
    history = clean_extracts(read_table(spark, data_dir, DOCTOR_EXTRACTS))
    return revenue.by_specialty_at_visit(read_table(spark, data_dir, BILLING), history)


def receivables_aging(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Aggregate unpaid bills by doctor and age, including bills too old for the warehouse."""
    return revenue.aged_receivables(read_table(spark, data_dir, BILLING), as_of.date())


def doctor_scorecard(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return billing and satisfaction metrics for each doctor."""
    return doctors.scorecard(build_preview_star(spark, data_dir, as_of))


def attendance_by_specialty(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Count completed, cancelled and no-show appointments by specialty and month."""
    return doctors.attendance(build_preview_star(spark, data_dir, as_of))


def doctor_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes to each doctor's specialty, phone or email between consecutive extracts."""
    return doctors.change_log(
        clean_extracts(read_table(spark, data_dir, DOCTOR_EXTRACTS))
    )


def doctor_patient_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each doctor's centrality in the doctor-to-doctor patient flow graph."""
    return network.flow_rank(read_table(spark, data_dir, APPOINTMENTS))


def doctor_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of doctors who share many patients (informal care teams)."""
    return network.care_teams(read_table(spark, data_dir, APPOINTMENTS))


def patient_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Summarize visits, diagnoses, medications, bills and insurance per registered patient."""
    return patients.summaries(
        read_tables(spark, data_dir, OPERATIONAL_TABLES), as_of.date()
    )


def uninsured_upcoming_appointments(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Find upcoming appointments whose patient has no policy valid on the appointment date."""
    appointments = read_table(spark, data_dir, APPOINTMENTS)
    policies = read_table(spark, data_dir, INSURANCE)
    return patients.uncovered_appointments(appointments, policies, ceil_to_date(as_of))


def medications_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the medications prescribed for each diagnosis."""
    prescriptions = read_table(spark, data_dir, PRESCRIPTIONS)
    records = read_table(spark, data_dir, MEDICAL_RECORDS)
    return patients.prescribed_for_diagnosis(prescriptions, records)


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each patient's completed visits into episodes with a maximum gap of 30 days."""
    return patients.episodes(read_table(spark, data_dir, APPOINTMENTS))


def patient_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count returning patients in each month after their first completed visit."""
    return patients.cohort_retention(read_table(spark, data_dir, APPOINTMENTS))


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patient counts per month and over a trailing 12-month window."""
    return sketches.monthly_patients(read_table(spark, data_dir, APPOINTMENTS))


def approx_bill_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of bill amounts per month."""
    return sketches.monthly_bill_quantiles(read_table(spark, data_dir, BILLING))


def approx_frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find doctor and patient names on at least 0.1% of appointments, such as placeholders."""
    appointments = read_table(spark, data_dir, APPOINTMENTS)
    frequent_names = sketches.frequent_values(
        appointments, ["doctorfullname", "patientfullname"]
    )
    return frequent_names.withColumnRenamed("value", "fullname")
