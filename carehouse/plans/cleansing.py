"""Data quality rules that filter staged doctors, patients and bills before the warehouse load.

Each rule set maps a rejection reason to its condition, in priority order. A row is dropped only if
a condition evaluates to true, so a null specialty, amount or billing date alone does not drop it.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from carehouse.functions.conditions import any_null
from carehouse.functions.dates import ceil_to_date, subtract_months
from carehouse.model.warehouse import DEFAULT_SPECIALTIES
from carehouse.operators.rows import delete_where, keep_first

BILL_RETENTION_MONTHS = 12

# Within one extract, doctor rows that match on these columns are duplicates.
DOCTOR_DUPLICATE_KEY = ("effective_date", "fullname", "specialty")


def doctor_rules(allowed: Collection[str] = DEFAULT_SPECIALTIES) -> dict[str, Column]:
    return {
        "specialty_not_allowed": ~col("specialty").isin(*allowed),
        "missing_value": any_null(["fullname", "phone", "email"]),
    }


def patient_rules(as_of: datetime) -> dict[str, Column]:
    return {
        "missing_value": any_null(["fullname", "birthdate"]),
        "future_birthdate": col("birthdate") > as_of.date(),
    }


def bill_rules(
    as_of: datetime, months: int = BILL_RETENTION_MONTHS
) -> dict[str, Column]:
    return {
        "too_old": col("billing_date") < ceil_to_date(subtract_months(as_of, months)),
        "negative_amount": col("amount") < 0,
    }


def clean_doctors(
    doctors: DataFrame, allowed: Collection[str] = DEFAULT_SPECIALTIES
) -> DataFrame:
    """Drop invalid doctors, then deduplicate by name and specialty, keeping the first row."""
    valid_df = delete_where(doctors, *doctor_rules(allowed).values())
    return keep_first(valid_df, DOCTOR_DUPLICATE_KEY, "doctorid")


def clean_patients(patients: DataFrame, as_of: datetime) -> DataFrame:
    """Drop patients with a null name, or a null or future birth date. Duplicates are kept."""
    return delete_where(patients, *patient_rules(as_of).values())


def clean_bills(
    bills: DataFrame, as_of: datetime, months: int = BILL_RETENTION_MONTHS
) -> DataFrame:
    """Drop bills that have a negative amount or are older than `months`. Duplicates are kept."""
    return delete_where(bills, *bill_rules(as_of, months).values())
