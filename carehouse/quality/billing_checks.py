"""Find missing, duplicate and outlier bills, and sample bills for auditing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    datediff,
    expr,
    floor,
    least,
    lit,
    log,
    min_by,
    sha2,
    struct,
    substring,
    when,
)

from carehouse.model.operational import VISIT_KEY
from carehouse.operators.ordered import with_running_total
from carehouse.operators.rows import drop_nulls, union_all
from carehouse.operators.skew import skew_join


def find_unbilled_visits(
    appointments_df: DataFrame, billing_df: DataFrame, today: date
) -> DataFrame:
    """Return completed visits up to `today` with no bill, each under its lowest appointment id."""
    completed_df = appointments_df.filter(
        (col("status") == "Completed") & (col("appointmentdate") <= today)
    )
    combined_df = union_all(
        [
            completed_df.select(*VISIT_KEY, "appointmentid"),
            billing_df.select(*VISIT_KEY),
        ]
    )
    return (
        drop_nulls(combined_df, VISIT_KEY)
        .groupBy(*VISIT_KEY)
        .agg(
            F.min("appointmentid").alias("first"),
            expr("any(appointmentid IS NULL) AS billed"),
        )
        .filter("NOT billed")
        .select(
            col("first").alias("appointmentid"),
            *VISIT_KEY,
            datediff(lit(today), "appointmentdate").alias("days_unbilled"),
        )
    )


def find_duplicate_charges(billing_df: DataFrame) -> DataFrame:
    """Return bills with the same visit and positive amount as a bill with a lower id."""
    charge_key = [*VISIT_KEY, "amount"]
    bills_df = (
        drop_nulls(billing_df, VISIT_KEY)
        .filter("amount > 0")
        .withColumn("paid", expr("status <=> 'Paid'"))
    )
    originals_df = bills_df.groupBy(*charge_key).agg(
        count("*").alias("copies"),
        F.min("billid").alias("original_billid"),
        min_by("billingdate", "billid").alias("original_date"),
        min_by("paid", "billid").alias("original_paid"),
    )
    return (
        skew_join(bills_df, originals_df.filter("copies > 1"), charge_key)
        .filter("billid <> original_billid")
        .selectExpr(
            "billid",
            "original_billid",
            "amount",
            "datediff(billingdate, original_date) AS days_apart",
            "paid AND original_paid AS paid_twice",
        )
    )


def find_outlier_bills(billing_df: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return positive bills above Q3 + `iqr_multiplier` * IQR, with quartiles taken per doctor."""
    bills_df = billing_df.filter(
        "doctorfullname IS NOT NULL AND amount > 0"
    ).selectExpr("billid", "doctorfullname AS doctor_name", "amount")
    return (
        skew_join(bills_df, _compute_quartiles(bills_df), ["doctor_name"])
        .filter(col("amount") > col("q3") + iqr_multiplier * (col("q3") - col("q1")))
        .select("billid", "doctor_name", "amount", "q1", "q3")
    )


def draw_audit_sample(billing_df: DataFrame, sampling_interval: int = 50) -> DataFrame:
    """Sample ceil(n / sampling_interval) of each doctor's n bills, by lowest SHA-256 of the id.

    The sample is reproducible from the ids alone. `weight` is the number of bills that each sampled
    bill represents. Bills without a doctor form their own stratum.
    """
    hashed_df = billing_df.select(
        "billid",
        struct("doctorfullname").alias("doctor"),
        "amount",
        sha2(col("billid").cast("string"), 256).alias("digest"),
    )
    sample_size = ceil(col("group_total") / sampling_interval)
    # Digests are uniform, so their first three hex digits split a doctor's bills into even chunks.
    # Prefixes beyond three times the sampling fraction share one chunk: only small groups need it.
    overflow_prefix = f"{min(3 * 16**3 // sampling_interval, 16**3 - 1):03x}"
    ranked_df = with_running_total(
        hashed_df,
        "place",
        lit(1),
        group=["doctor"],
        order=["digest"],
        chunk=least(substring("digest", 1, 3), lit(overflow_prefix)),
        keep_chunks=col("total_before") < sample_size,
    )
    return ranked_df.filter(col("place") <= sample_size).select(
        "billid",
        col("doctor.doctorfullname").alias("doctor_name"),
        "amount",
        (col("group_total") / sample_size).alias("weight"),
    )


def _compute_quartiles(bills_df: DataFrame) -> DataFrame:
    """Compute each doctor's exact `q1` and `q3`: the amounts at ranks ceil(n/4) and ceil(3n/4)."""
    ranks = {
        "q1": expr("(group_total + 3) DIV 4"),
        "q3": expr("(3 * group_total + 3) DIV 4"),
    }

    def is_in_chunk(rank: Column) -> Column:
        return (rank - col("total_before")).between(1, col("chunk_total"))

    amount_counts_df = bills_df.groupBy("doctor_name", "amount").count()
    # Log-scale chunks are about 3% wide, so they stay small even for the busiest doctor.
    cumulative_df = with_running_total(
        amount_counts_df,
        "through",
        col("count"),
        group=["doctor_name"],
        order=["amount"],
        chunk=floor(log("amount") * 32),
        keep_chunks=is_in_chunk(ranks["q1"]) | is_in_chunk(ranks["q3"]),
    )
    quartile_exprs = (
        F.min(when(col("through") >= rank, col("amount"))).alias(name)
        for name, rank in ranks.items()
    )
    return cumulative_df.groupBy("doctor_name").agg(*quartile_exprs)
