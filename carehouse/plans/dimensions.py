"""Build dimension rows from staged data and look up dimension keys.

The resulting rows have no surrogate key of their own yet; the warehouse load assigns it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, year

from carehouse.model.staging import STAGED_PATIENT_KEY
from carehouse.model.warehouse import DIM_DOCTOR, TRACKED_DOCTOR_COLUMNS
from carehouse.operators.keys import assign_keys
from carehouse.operators.rows import keep_last, drop_nulls, union_all
from carehouse.operators.skew import skew_join
from carehouse.operators.versions import merge_scd2


def with_patient_id(rows: DataFrame, dim_patient: DataFrame) -> DataFrame:
    """Add `patient_id` by name and birth date, one row per match. Unmatched rows are dropped."""
    patients = dim_patient.selectExpr(
        "patient_id", "fullname AS patient_fullname", "birthdate AS patient_birthdate"
    )
    return skew_join(rows, patients, STAGED_PATIENT_KEY)


def with_patient_id_by_name(rows: DataFrame, dim_patient: DataFrame) -> DataFrame:
    """Add `patient_id` by name only, one row per match, for feedback, which has no birth date."""
    patients = dim_patient.selectExpr("patient_id", "fullname AS patient_fullname")
    return skew_join(rows, patients, ["patient_fullname"])


def with_doctor_id(rows: DataFrame, dim_doctor: DataFrame) -> DataFrame:
    """Add the `doctor_id` of the doctor's current version. Unmatched rows are dropped."""
    doctors = dim_doctor.filter("iscurrent").selectExpr(
        "doctor_id", "fullname AS doctor_fullname"
    )
    return skew_join(rows, doctors, ["doctor_fullname"])


def with_datetime_id(
    rows: DataFrame, dim_datetime: DataFrame, date_col: str, how: str = "inner"
) -> DataFrame:
    """Look up the date key for `date_col`."""
    # Safe to broadcast: at most one row per calendar day, regardless of fact table size.
    dates = broadcast(
        dim_datetime.selectExpr("datetime_id", f"full_datetime AS {date_col}")
    )
    return rows.join(dates, date_col, how)


def build_specialty_rows(doctors: DataFrame) -> DataFrame:
    """Return the distinct specialties of the cleansed doctors, rather than the full allowlist."""
    return doctors.filter("specialty <> ''").select("specialty").distinct()


def build_datetime_rows(date_dfs: Iterable[DataFrame]) -> DataFrame:
    """Build one row per distinct date in the single-column DataFrames. Gaps are not filled."""
    dates = union_all(df.toDF("date") for df in date_dfs)
    return (
        drop_nulls(dates, ["date"])
        .distinct()
        .selectExpr(
            "date AS full_datetime",
            "date",
            "year(date) AS year",
            "month(date) AS month",
            "day(date) AS day",
        )
    )


def build_appointment_rows(
    appointments: DataFrame, dim_doctor: DataFrame, dim_datetime: DataFrame
) -> DataFrame:
    """Add doctor and date keys to appointments that have a patient key, dropping unmatched rows."""
    with_date_key = with_datetime_id(appointments, dim_datetime, "appointment_date")
    resolved = with_doctor_id(with_date_key, dim_doctor)
    return resolved.withColumn("appointment_year", year("appointment_date"))


def deduplicate_existing_doctors(
    doctors: DataFrame, dim_doctor: DataFrame
) -> DataFrame:
    """Keep only the last staged row for each name that is already in the dimension.

    Otherwise, a name registered under two specialties would alternate between them on every run.
    """
    existing = dim_doctor.filter("iscurrent").selectExpr("fullname", "true AS known")
    flagged = skew_join(doctors, existing, ["fullname"], "left")
    # `known` is null for new names, and `keep_last` keeps all rows that have a null in the key.
    return keep_last(flagged, ["fullname", "known"], "doctorid").drop("known")


def merge_doctors(
    dim_doctor: DataFrame,
    doctors: DataFrame,
    max_id: int,
    source: DataFrame | None = None,
) -> DataFrame:
    """Merge staged `doctors` and return the full dimension, with new keys starting after `max_id`.

    Pass the uncleansed doctors as `source` to size the merge without running the cleansing twice.
    """
    changes = doctors.select(
        "doctorid", "fullname", *TRACKED_DOCTOR_COLUMNS, "effective_date"
    )
    versions = merge_scd2(
        dim_doctor.select(*DIM_DOCTOR.columns),
        changes,
        key=DIM_DOCTOR.natural_key,
        tracked=TRACKED_DOCTOR_COLUMNS,
        sequence="doctorid",
        drawn_from=source,
    )
    keyed = assign_keys(
        versions, "new_id", ["doctorid", "effective_date", "doctor_id"], max_id
    )
    return keyed.withColumn("doctor_id", coalesce("doctor_id", "new_id")).drop("new_id")
