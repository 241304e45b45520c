"""Revenue and accounts receivable analytics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    datediff,
    desc,
    explode,
    expr,
    grouping_id,
    isnotnull,
    lit,
    month,
    row_number,
    sequence,
    struct,
    when,
)

from carehouse.functions.measures import total, sum_or_zero
from carehouse.model.operational import PATIENT_KEY
from carehouse.model.staging import STAGED_PATIENT_KEY
from carehouse.operators.asof import lookup_as_of
from carehouse.operators.rows import keep_first, keep_last
from carehouse.plans.star import StarSchema, fact_amount


def rollup_by_specialty(star: StarSchema) -> DataFrame:
    """Roll up billing by specialty, year and month; `grain` gives each row's aggregation level."""
    rollup_columns = ["specialty", "billing_year", "billing_month"]
    monthly_totals = star.bills.groupBy(
        "specialty",
        F.year("billing_date").alias("billing_year"),
        month("billing_date").alias("billing_month"),
    ).agg(F.sum("fact_rows").alias("facts"), total(fact_amount()).alias("amount"))
    grain = lit(["month", "year", "specialty", "total"])[bit_count(grouping_id())]
    return (
        monthly_totals.rollup(*rollup_columns)
        .agg(
            grain.alias("grain"),
            F.sum("facts").alias("fact_rows"),
            total("amount").alias("total_amount"),
        )
        .filter("fact_rows > 0")
        .select("grain", *rollup_columns, "fact_rows", "total_amount")
    )


def top_doctors(star: StarSchema, year: int, top_n: int = 5) -> DataFrame:
    """Return each specialty's `top_n` doctors by billing in `year`, and their share of it."""
    doctor_totals = (
        star.bills.filter(
            col("billing_date").between(date(year, 1, 1), date(year, 12, 31))
        )
        .filter("specialty IS NOT NULL AND amount IS NOT NULL")
        .groupBy("specialty", "doctor_name")
        .agg(total(fact_amount()).alias("total_billing"))
    )
    specialty_totals = doctor_totals.groupBy("specialty").agg(
        F.sum("total_billing").alias("whole")
    )
    rank_window = Window.partitionBy("specialty").orderBy(
        desc("total_billing"), "doctor_name"
    )
    return (
        doctor_totals.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .join(specialty_totals, "specialty")
        .selectExpr(
            "specialty",
            "place",
            "doctor_name",
            "total_billing",
            "try_divide(double(total_billing), double(whole)) AS share",
        )
    )


def year_to_date(star: StarSchema, today: date) -> DataFrame:
    """Return monthly and running totals for every month so far, per doctor with bills this year."""
    monthly_totals = (
        star.bills.filter(
            col("billing_date").between(today.replace(month=1, day=1), today)
        )
        .groupBy("doctor_name", month("billing_date").alias("month"))
        .agg(total(fact_amount()).alias("amount"))
    )
    return (
        monthly_totals.withColumn(
            "billing_month", explode(sequence(lit(1), lit(today.month)))
        )
        .groupBy("doctor_name", "billing_month")
        .agg(
            sum_or_zero(expr("if(month = billing_month, amount, 0)")).alias(
                "month_amount"
            ),
            sum_or_zero(expr("if(month <= billing_month, amount, 0)")).alias(
                "ytd_amount"
            ),
        )
    )


def by_insurer(star: StarSchema, policies: DataFrame) -> DataFrame:
    """Aggregate billing by the insurer that covered the patient on the billing date.

    Policies have no start date, so a forward as-of join picks the first policy to expire on or
    after that date. Each fact is counted once.
    """
    daily_totals = star.bills.groupBy(
        *STAGED_PATIENT_KEY, col("billing_date").alias("day")
    ).agg(
        F.sum("fact_rows").alias("facts"),
        total(fact_amount()).alias("amount"),
        total(when(col("status") == "Overdue", fact_amount())).alias("overdue"),
    )
    deduped_policies = keep_first(
        policies, [*PATIENT_KEY, "expirationdate"], "insuranceid"
    )
    timeline = deduped_policies.select(
        *PATIENT_KEY, "expirationdate", struct("provider")
    ).toDF(*STAGED_PATIENT_KEY, "day", "policy")
    return (
        lookup_as_of(
            daily_totals, timeline, "policy", STAGED_PATIENT_KEY, "day", forward=True
        )
        .groupBy(isnotnull("policy").alias("insured"), "policy.provider")
        .agg(
            F.sum("facts").alias("fact_rows"),
            sum_or_zero("amount").alias("total_amount"),
            sum_or_zero("overdue").alias("overdue_amount"),
        )
    )


def by_specialty_at_visit(billing: DataFrame, doctor_history: DataFrame) -> DataFrame:
    """Aggregate all bills by the doctor's specialty as of the visit date.

    `doctor_history` is the doctor dimension or cleansed extracts. Rows with the same name and
    `effective_date` are deduplicated, keeping the highest `doctorid`.
    """
    daily_totals = billing.groupBy(
        col("doctorfullname").alias("fullname"), col("appointmentdate").alias("day")
    ).agg(count("*").alias("bills"), F.sum("amount").alias("amount"))
    timeline = keep_last(
        doctor_history, ["fullname", "effective_date"], "doctorid"
    ).selectExpr("fullname", "effective_date AS day", "struct(specialty) AS version")
    return (
        lookup_as_of(daily_totals, timeline, "version", ["fullname"], "day")
        .groupBy(isnotnull("version").alias("has_version"), "version.specialty")
        .agg(F.sum("bills").alias("bills"), total("amount").alias("total_amount"))
    )


def aged_receivables(billing: DataFrame, today: date) -> DataFrame:
    """Aggregate pending and overdue bills by doctor and age band, with no limit on age."""
    age_days = datediff(lit(today), "billingdate")
    age_band = (
        when(age_days < 0, "future")
        .when(age_days <= 30, "0-30")
        .when(age_days <= 60, "31-60")
        .when(age_days <= 90, "61-90")
        .when(age_days > 90, "91+")
        .otherwise("undated")
    )
    return (
        billing.filter(col("status").isin("Pending", "Overdue"))
        .groupBy(col("doctorfullname").alias("doctor_name"), age_band.alias("age_band"))
        .agg(
            count("*").alias("bills"),
            total("amount").alias("open_amount"),
            F.min("billingdate").alias("oldest_date"),
        )
    )
