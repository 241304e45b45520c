"""Incrementally updated reports that handle out-of-order and arbitrarily late data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr
from pyspark.sql.streaming import StreamingQuery

from carehouse.functions.measures import rounded_mean
from carehouse.model.operational import VISIT_KEY
from carehouse.model.spec import Table, bigint, money, text
from carehouse.model.spec import date as date_field
from carehouse.model.staging import STG_BILLING, STG_FEEDBACK
from carehouse.operators.rows import drop_nulls
from carehouse.plans.cleansing import clean_bills
from carehouse.plans.staging import stage_table
from carehouse.plans.star import (
    PreviewStarSchema,
    fact_amount,
    count_ratings,
    sum_ratings,
)
from carehouse.streaming.feeds import start
from carehouse.streaming.memory import MonthlyStateStore, RunningTotals

DOCTOR_TOTALS = Table(
    "billing_by_doctor",
    fields=(
        text("doctor_name"),
        bigint("fact_rows"),
        money("total_billing", 20),
        date_field("last_billing_date"),
    ),
    natural_key=("doctor_name",),
)

SPECIALTY_RATINGS = Table(
    "satisfaction_by_specialty",
    fields=(text("specialty"), bigint("ratings"), bigint("points")),
    natural_key=("specialty",),
)

WEEKLY_WORKLOAD = Table(
    "weekly_workload",
    fields=(
        text("doctor_name"),
        date_field("week_start"),
        bigint("bookings"),
        bigint("visits"),
    ),
    natural_key=("doctor_name", "week_start"),
)

BOOKED_VISITS = Table(
    "booked_visits",
    fields=(
        text("patientfullname"),
        date_field("patientbirthdate"),
        text("doctorfullname"),
        date_field("appointmentdate"),
        bigint("bookings"),
        bigint("visits"),
    ),
)


class LiveBilling:
    """Billing fact count, total amount and latest billing date per doctor for one year.

    The year comes from the `as_of` timestamp. Use a separate location for each year.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._location = location
        self._totals = RunningTotals(
            spark, location, DOCTOR_TOTALS, maxima=["last_billing_date"]
        )

    def read(self) -> DataFrame:
        return self._totals.read()

    def follow(
        self, billing_df: DataFrame, star: PreviewStarSchema, every: str | None = None
    ) -> StreamingQuery:
        """Aggregate streamed bills using the doctors, patients and `as_of` timestamp of `star`."""
        as_of = star.staging.as_of
        in_report_year = col("billing_date").between(
            date(as_of.year, 1, 1), date(as_of.year, 12, 31)
        )
        bills_df = clean_bills(
            stage_table(billing_df, STG_BILLING, as_of), as_of
        ).filter(in_report_year)
        star.pin("doctors", "registrations")

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            increments_df = (
                star.resolve_bills(batch_df)
                .groupBy("doctor_name")
                .agg(
                    F.sum("fact_rows").alias("fact_rows"),
                    F.sum(fact_amount()).alias("total_billing"),
                    F.max("billing_date").alias("last_billing_date"),
                )
            )
            self._totals.add(batch_id, increments_df)

        return start(bills_df, process_batch, self._location, DOCTOR_TOTALS.name, every)


class LiveSatisfaction:
    """Rating count and average rating per specialty."""

    def __init__(self, spark: SparkSession, location: str):
        self._location = location
        self._totals = RunningTotals(spark, location, SPECIALTY_RATINGS)

    def read(self) -> DataFrame:
        avg_rating = rounded_mean(col("points"), col("ratings")).alias("avg_rating")
        return (
            self._totals.read()
            .fillna(0, "ratings")
            .select("specialty", "ratings", avg_rating)
        )

    def follow(
        self, feedback_df: DataFrame, star: PreviewStarSchema, every: str | None = None
    ) -> StreamingQuery:
        """Aggregate streamed feedback using the doctors, patients and appointments of `star`."""
        ratings_df = stage_table(feedback_df, STG_FEEDBACK, star.staging.as_of).drop(
            "comments"
        )
        star.pin("doctors", "namesakes", "rated_visits")

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            facts_df = star.resolve_feedback(batch_df).filter("specialty IS NOT NULL")
            increments_df = facts_df.groupBy("specialty").agg(
                count_ratings().alias("ratings"), sum_ratings().alias("points")
            )
            self._totals.add(batch_id, increments_df)

        return start(
            ratings_df, process_batch, self._location, SPECIALTY_RATINGS.name, every
        )


class LiveWorkload:
    """Booking and distinct visit counts per doctor and week (Monday to Sunday)."""

    def __init__(self, spark: SparkSession, location: str):
        self._location = location
        self._totals = RunningTotals(spark, location, WEEKLY_WORKLOAD)
        self._ledger = MonthlyStateStore(
            spark, location, BOOKED_VISITS, "appointmentdate"
        )

    def read(self) -> DataFrame:
        return self._totals.read()

    def follow(
        self, appointments_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Aggregate streamed bookings. Each with an incomplete patient key is a distinct visit."""
        valid_df = drop_nulls(
            appointments_df.select(*VISIT_KEY), ["doctorfullname", "appointmentdate"]
        )
        return start(valid_df, self._add, self._location, WEEKLY_WORKLOAD.name, every)

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        seen_visits_df = self._ledger.earlier(batch_id, batch_df).filter("visits > 0")
        new_visit_count = expr(
            """CASE WHEN patientfullname IS NULL OR patientbirthdate IS NULL THEN bookings
                    WHEN seen THEN 0 ELSE 1 END"""
        )
        visit_counts_df = (
            batch_df.groupBy(*VISIT_KEY)
            .agg(count("*").alias("bookings"))
            .join(
                seen_visits_df.selectExpr(*VISIT_KEY, "true AS seen"),
                list(VISIT_KEY),
                "left",
            )
            .withColumn("visits", new_visit_count)
        )
        increments_df = self._ledger.record(batch_id, visit_counts_df).selectExpr(
            "doctorfullname AS doctor_name",
            "trunc(appointmentdate, 'week') AS week_start",
            "bookings",
            "visits",
        )
        self._totals.add(batch_id, increments_df)
