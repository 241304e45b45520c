"""Reconcile the warehouse with its sources, accounting for dropped rows and join fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, trunc

from carehouse.functions.conditions import first_matching_label
from carehouse.functions.measures import rounded_mean, sum_or_zero
from carehouse.model.staging import STAGED_PATIENT_KEY
from carehouse.operators.rows import anti_join, union_all
from carehouse.operators.skew import skew_join
from carehouse.plans.cleansing import bill_rules, doctor_rules, patient_rules
from carehouse.plans.staging import Staging
from carehouse.plans.star import (
    PreviewStarSchema,
    StarSchema,
    count_ratings,
    sum_ratings,
)


def find_rejected_rows(staging: Staging) -> DataFrame:
    """Return each doctor, patient and bill that cleansing rejects, with the first matching reason."""
    rejected_doctors_df = anti_join(
        staging.extract("doctors"), staging.doctors, ["doctorid"]
    )
    doctor_reasons = {**doctor_rules(staging.allowed), "duplicate": lit(True)}
    checks = [
        ("doctors", "doctorid", rejected_doctors_df, doctor_reasons),
        (
            "patients",
            "patientid",
            staging.extract("patients"),
            patient_rules(staging.as_of),
        ),
        ("billing", "billid", staging.extract("billing"), bill_rules(staging.as_of)),
    ]
    labeled_df = union_all(
        df.select(
            lit(table_name).alias("table_name"),
            col(id_column).alias("row_id"),
            first_matching_label(rules).alias("reason"),
        )
        for table_name, id_column, df, rules in checks
    )
    return labeled_df.filter("reason IS NOT NULL")


def reconcile_billing(star: PreviewStarSchema) -> DataFrame:
    """Reconcile source and fact row counts and amounts by billing month and load outcome."""
    doctors_df = star.doctors.withColumn("doctor_fullname", col("doctor_name"))
    bills_df = skew_join(
        star.staging.extract("billing"), star.registrations, STAGED_PATIENT_KEY, "left"
    )
    bills_df = skew_join(bills_df, doctors_df, ["doctor_fullname"], "left")
    outcome = first_matching_label(
        {
            **bill_rules(star.staging.as_of),
            "undated": isnull("billing_date"),
            "no_patient": isnull("registrations"),
            "no_doctor": isnull("doctor_name"),
            "loaded": lit(True),
        }
    )
    return (
        bills_df.withColumn("outcome", outcome)
        .withColumn("facts", expr("if(outcome = 'loaded', registrations, 0)"))
        .groupBy(trunc("billing_date", "month").alias("billing_month"), "outcome")
        .agg(
            count("*").alias("bills"),
            sum_or_zero("amount").alias("source_amount"),
            F.sum("facts").alias("fact_rows"),
            sum_or_zero(expr("amount * facts")).alias("fact_amount"),
        )
    )


def find_feedback_fanout(star: PreviewStarSchema) -> DataFrame:
    """Return feedback that fans out to several facts via same-name patients or duplicate bookings."""
    return star.ratings.filter("fact_rows > 1").select(
        "feedbackid", "rating", "fact_rows", "patient_rows", "linked_rows"
    )


def compute_rating_bias(star: StarSchema) -> DataFrame:
    """Compare each specialty's reported mean rating with the mean over deduplicated feedback."""
    per_feedback_df = (
        star.ratings.filter("specialty IS NOT NULL AND rating IS NOT NULL")
        .groupBy("specialty", "feedbackid", "rating")
        .agg(F.sum("fact_rows").alias("fact_rows"))
    )
    return per_feedback_df.groupBy("specialty").agg(
        count("*").alias("ratings"),
        count_ratings().alias("rating_facts"),
        rounded_mean(F.sum("rating"), count("*")).alias("avg_rating_once"),
        rounded_mean(sum_ratings(), count_ratings()).alias("avg_rating_reported"),
    )
