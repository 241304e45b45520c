"""Performance metrics for doctors and specialties."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, struct, trunc, when

from carehouse.functions.measures import total
from carehouse.model.warehouse import TRACKED_DOCTOR_COLUMNS
from carehouse.operators.rows import keep_last
from carehouse.plans.star import StarSchema, fact_amount, count_ratings, sum_ratings


def scorecard(star: StarSchema) -> DataFrame:
    """Return billing and satisfaction metrics per doctor, aggregated before joining."""
    billing_totals = star.bills.groupBy("doctor_name").agg(
        F.sum("fact_rows").alias("billing_facts"),
        total(fact_amount()).alias("total_billing"),
    )
    rating_stats = star.ratings.groupBy("doctor_name").agg(
        F.sum("fact_rows").alias("satisfaction_facts"),
        (sum_ratings() / count_ratings()).alias("avg_rating"),
    )
    return (
        star.doctors.select("doctor_name")
        .join(billing_totals, "doctor_name", "left")
        .join(rating_stats, "doctor_name", "left")
        .fillna(0, ["billing_facts", "satisfaction_facts"])
    )


def attendance(star: StarSchema) -> DataFrame:
    """Count booked, completed, cancelled and no-show appointments per specialty and month."""

    def count_with_status(status: str) -> Column:
        return F.sum(when(col("status") == status, col("fact_rows")).otherwise(0))

    return (
        star.appointments.groupBy(
            "specialty", trunc("appointment_date", "month").alias("visit_month")
        )
        .agg(
            F.sum("fact_rows").alias("booked"),
            count_with_status("Completed").alias("completed"),
            count_with_status("Cancelled").alias("cancelled"),
            count_with_status("No-show").alias("no_shows"),
        )
        .withColumn("no_show_rate", expr("try_divide(no_shows, completed + no_shows)"))
    )


def change_log(doctor_history: DataFrame) -> DataFrame:
    """Return one row per doctor, day and tracked column whose value changed on that day.

    `doctor_history` is the doctor dimension or cleansed extracts. Only the last version of each
    day is compared, so versions that opened and closed on the same day are omitted.
    """
    daily_versions = keep_last(
        doctor_history, ["fullname", "effective_date"], "doctorid"
    )
    window = Window.partitionBy("fullname").orderBy("effective_date")
    stack_args = ", ".join(
        f"'{name}', earlier.{name}, {name}" for name in TRACKED_DOCTOR_COLUMNS
    )
    return (
        daily_versions.withColumn(
            "earlier", lag(struct(*TRACKED_DOCTOR_COLUMNS)).over(window)
        )
        .filter("earlier IS NOT NULL")
        .selectExpr(
            "fullname",
            "effective_date",
            f"stack({len(TRACKED_DOCTOR_COLUMNS)}, {stack_args})",
        )
        .toDF("doctor_name", "changed_on", "column_name", "old_value", "new_value")
        .filter("old_value IS DISTINCT FROM new_value")
    )
