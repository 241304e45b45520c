"""Denormalized star schema views for analysis, built from a stored warehouse or its sources.

Joins can fan out: registering a patient twice doubles their facts, and a rating matches every
patient with the same name. Each row in these views therefore represents `fact_rows` identical
facts, and measures are weighted by that column.

- `doctors`: doctor_name, specialty
- `appointments`: appointmentid, doctor_name, specialty, appointment_date, reason, status, fact_rows
- `bills`: billid, patient_fullname, patient_birthdate, doctor_name, specialty, amount,
  billing_date, status, fact_rows
- `ratings`: feedbackid, doctor_name, specialty, rating, comments, feedback_date, fact_rows
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import datetime
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from carehouse.model.staging import STAGED_PATIENT_KEY, STAGED_VISIT_KEY
from carehouse.model.warehouse import (
    DEFAULT_SPECIALTIES,
    DIM_APPOINTMENT,
    DIM_DOCTOR,
    DIM_PATIENT,
    FACT_BILLING,
    FACT_SATISFACTION,
)
from carehouse.operators.rows import keep_last
from carehouse.operators.skew import skew_join
from carehouse.plans.parallel import parallel_map
from carehouse.plans.staging import Staging
from carehouse.plans.warehouse import Warehouse
from carehouse.sources.folders import materialize

# Join key that identifies a visit in feedback, which has no birth date.
FEEDBACK_VISIT_KEY = ("patient_fullname", "doctor_fullname", "appointment_date")


def fact_amount() -> Column:
    """Return the amount of a `bills` row, weighted by `fact_rows`."""
    return expr("amount * fact_rows")


def sum_ratings() -> Column:
    """Return the sum of ratings, weighted by `fact_rows`."""
    return expr("sum(rating * fact_rows)")


def count_ratings() -> Column:
    """Return the count of non-null ratings, weighted by `fact_rows`, or null if there are none."""
    return expr("sum(fact_rows) FILTER (WHERE rating IS NOT NULL)")


class StarSchema(Protocol):
    """Views used by the analyses. Each has at least the columns listed in the module docstring."""

    doctors: DataFrame
    appointments: DataFrame
    bills: DataFrame
    ratings: DataFrame


class StoredStarSchema:
    """Views over a loaded warehouse, with one row per fact and the source ids of its dimensions."""

    def __init__(self, warehouse: Warehouse):
        self._read = warehouse.read

    @cached_property
    def doctors(self) -> DataFrame:
        current = self._read(DIM_DOCTOR).filter("iscurrent")
        return current.selectExpr("fullname AS doctor_name", "specialty")

    @cached_property
    def appointments(self) -> DataFrame:
        return self._with_people(self._read(DIM_APPOINTMENT).drop(*STAGED_PATIENT_KEY))

    @cached_property
    def bills(self) -> DataFrame:
        return self._with_booking(self._with_people(self._read(FACT_BILLING)))

    @cached_property
    def ratings(self) -> DataFrame:
        return self._with_booking(self._with_people(self._read(FACT_SATISFACTION)))

    def _with_people(self, df: DataFrame) -> DataFrame:
        doctors = self._read(DIM_DOCTOR).selectExpr(
            "doctor_id", "fullname AS doctor_name", "specialty"
        )
        patients = self._read(DIM_PATIENT).selectExpr(
            "patient_id",
            "patientid",
            "fullname AS patient_fullname",
            "birthdate AS patient_birthdate",
        )
        joined = skew_join(
            skew_join(df, doctors, ["doctor_id"]), patients, ["patient_id"]
        )
        return joined.withColumn("fact_rows", lit(1).cast("long"))

    def _with_booking(self, facts: DataFrame) -> DataFrame:
        # Aggregating tells Spark the join key is unique, so it can eliminate the join if unused.
        source_id = F.min("appointmentid").alias("appointmentid")
        appointment_ids = (
            self._read(DIM_APPOINTMENT).groupBy("appointment_id").agg(source_id)
        )
        return skew_join(facts, appointment_ids, ["appointment_id"], "left")


class PreviewStarSchema:
    """Views that an initial load of `sources` would produce, computed without writing anything.

    Join fan-out is counted rather than expanded, so duplicate patient names add no extra cost.
    """

    def __init__(
        self,
        sources: Mapping[str, DataFrame],
        as_of: datetime,
        allowed: Collection[str] = DEFAULT_SPECIALTIES,
    ):
        self.staging = Staging(sources, as_of, allowed)
        self._pinned: set[str] = set()

    @classmethod
    def for_warehouse(
        cls, warehouse: Warehouse, sources: Mapping[str, DataFrame], as_of: datetime
    ) -> PreviewStarSchema:
        """Build the views with a warehouse's specialty allowlist, for audits and live reports."""
        return cls(sources, as_of, warehouse.allowed_specialties())

    @cached_property
    def doctors(self) -> DataFrame:
        staged = self.staging.doctors.select("doctorid", "fullname", "specialty")
        current = keep_last(staged, ["fullname"], "doctorid")
        return current.selectExpr("fullname AS doctor_name", "specialty")

    @cached_property
    def registrations(self) -> DataFrame:
        """Count of valid patient rows per name and birth date, as `registrations`."""
        patients = self.staging.patients.select("fullname", "birthdate").toDF(
            *STAGED_PATIENT_KEY
        )
        return patients.groupBy(*STAGED_PATIENT_KEY).agg(
            count("*").alias("registrations")
        )

    @cached_property
    def namesakes(self) -> DataFrame:
        """Count of valid patient rows per name, regardless of birth date, as `patient_rows`."""
        names = self.staging.patients.selectExpr("fullname AS patient_fullname")
        return names.groupBy("patient_fullname").agg(count("*").alias("patient_rows"))

    @cached_property
    def rated_visits(self) -> DataFrame:
        """Counts of warehouse appointments and their patients per `FEEDBACK_VISIT_KEY`."""
        appointment_counts = self.staging.appointments.groupBy(
            *STAGED_VISIT_KEY
        ).count()
        joined = skew_join(appointment_counts, self.registrations, STAGED_PATIENT_KEY)
        return joined.groupBy(*FEEDBACK_VISIT_KEY).agg(
            F.sum(col("count") * col("registrations")).alias("linked_rows"),
            F.sum("registrations").alias("linked_patients"),
        )

    @cached_property
    def appointments(self) -> DataFrame:
        return self._weighted(
            self.staging.appointments.filter("appointment_date IS NOT NULL")
        )

    @cached_property
    def bills(self) -> DataFrame:
        return self.resolve_bills(self.staging.bills)

    @cached_property
    def ratings(self) -> DataFrame:
        return self.resolve_feedback(self.staging.feedback)

    def pin(self, *lookups: str) -> None:
        """Materialize the named lookups once, for jobs that join many batches against them."""
        pending = {
            name: getattr(self, name) for name in lookups if name not in self._pinned
        }
        for name, df in zip(
            pending,
            parallel_map(self.doctors.sparkSession, materialize, pending.values()),
        ):
            setattr(self, name, df)
            self._pinned.add(name)

    def resolve_bills(self, bills: DataFrame) -> DataFrame:
        """Build the `bills` view from the given cleansed staged bills."""
        return self._weighted(bills.filter("billing_date IS NOT NULL"))

    def resolve_feedback(self, feedback: DataFrame) -> DataFrame:
        """Build the `ratings` view from staged feedback, adding `patient_rows` and `linked_rows`.

        Each patient with a matching name contributes one fact per matching appointment, or a single
        fact if they have none.
        """
        matched_df = skew_join(feedback, self.namesakes, ["patient_fullname"])
        weighted_df = (
            skew_join(matched_df, self.rated_visits, FEEDBACK_VISIT_KEY, "left")
            .fillna(0, ["linked_rows", "linked_patients"])
            .withColumn(
                "fact_rows", expr("linked_rows + patient_rows - linked_patients")
            )
        )
        return self._with_doctor(weighted_df)

    def _weighted(self, df: DataFrame) -> DataFrame:
        joined = skew_join(df, self.registrations, STAGED_PATIENT_KEY)
        return self._with_doctor(joined.withColumnRenamed("registrations", "fact_rows"))

    def _with_doctor(self, df: DataFrame) -> DataFrame:
        renamed = df.withColumnRenamed("doctor_fullname", "doctor_name")
        return skew_join(renamed, self.doctors, ["doctor_name"])
