"""Build fact rows with dimension keys from staged bills and feedback."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by, year

from carehouse.functions.dates import is_in_dates
from carehouse.model.staging import STAGED_VISIT_KEY
from carehouse.operators.skew import skew_join
from carehouse.plans.dimensions import with_datetime_id, with_doctor_id

# Join key that identifies a visit once `patient_id` has been resolved.
PATIENT_VISIT_KEY = ("patient_id", "doctor_fullname", "appointment_date")


def backfill_appointment_ids(
    bills: DataFrame,
    dim_appointment: DataFrame,
    visit_key: Sequence[str] = STAGED_VISIT_KEY,
) -> DataFrame:
    """Backfill null `appointment_id` values in staged bills without dropping or duplicating rows.

    If a visit has several appointments, the lowest source id is used and added as `appointmentid`.
    If that appointment has several dimension rows, an arbitrary one is chosen.
    """
    first_appointments = dim_appointment.groupBy(*visit_key).agg(
        F.min("appointmentid").alias("appointmentid"),
        min_by("appointment_id", "appointmentid").alias("booked_as"),
    )
    joined = skew_join(bills, first_appointments, visit_key, "left")
    backfilled_id = coalesce("appointment_id", "booked_as")
    return joined.withColumn("appointment_id", backfilled_id).drop("booked_as")


def build_billing_facts(
    bills: DataFrame,
    dim_doctor: DataFrame,
    dim_datetime: DataFrame,
    dim_appointment: DataFrame,
) -> DataFrame:
    """Build billing facts from bills that already have a patient key.

    The date key refers to the billing date. Bills without a billing date or a known doctor are
    dropped; bills without an appointment are kept.
    """
    resolved = with_doctor_id(
        with_datetime_id(bills, dim_datetime, "billing_date"), dim_doctor
    )
    backfilled = backfill_appointment_ids(resolved, dim_appointment, PATIENT_VISIT_KEY)
    return backfilled.withColumn("billing_year", year("billing_date"))


def build_satisfaction_facts(
    feedback: DataFrame,
    dim_doctor: DataFrame,
    dim_datetime: DataFrame,
    dim_appointment: DataFrame,
) -> DataFrame:
    """Build satisfaction facts from feedback that already has a patient key.

    Each rating of a known doctor yields one row per matching appointment. `appointment_id` is null
    for a same-name patient who had no such visit. The date key refers to the feedback date and is
    null if that date is missing.
    """
    with_date_key = with_datetime_id(
        feedback, dim_datetime, "feedback_date", how="left"
    )
    visits = dim_appointment.select("appointment_id", *PATIENT_VISIT_KEY)
    return skew_join(
        with_doctor_id(with_date_key, dim_doctor), visits, PATIENT_VISIT_KEY, "left"
    )


def prune_to_visit_dates(dim_appointment: DataFrame, visits: DataFrame) -> DataFrame:
    """Prune the appointment scan to the years and dates present in `visits`."""
    # Safe to collect: at most one row per calendar day.
    dates = [
        day
        for (day,) in visits.select("appointment_date").dropna().distinct().collect()
    ]
    year_filter = col("appointment_year").isin({day.year for day in dates})
    return dim_appointment.filter(year_filter & is_in_dates("appointment_date", dates))
