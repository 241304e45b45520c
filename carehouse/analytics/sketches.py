"""Approximate aggregates that scan once and shuffle mergeable sketches instead of rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
    trunc,
    xxhash64,
)

from carehouse.model.operational import PATIENT_KEY
from carehouse.operators.rows import drop_nulls

# 2**14 registers give a standard error below 1%.
HLL_PRECISION_BITS = 14

# Maximum rank error of a reported quantile, as a fraction of the row count.
QUANTILE_RANK_ERROR = 0.0005

# Top-k sketches are large, so they are pre-aggregated in this many groups before the final merge.
NUM_MERGE_GROUPS = 256


def monthly_patients(appointments: DataFrame, trailing_months: int = 12) -> DataFrame:
    """Count appointments per month and estimate distinct patients, monthly and trailing."""
    monthly_sketches = (
        drop_nulls(appointments, [*PATIENT_KEY, "appointmentdate"])
        .groupBy(trunc("appointmentdate", "month").alias("month"))
        .agg(
            count("*").alias("appointments"),
            hll_sketch_agg(xxhash64(*PATIENT_KEY), HLL_PRECISION_BITS).alias(
                "patients"
            ),
        )
    )
    return (
        monthly_sketches.withColumn(
            "ahead", explode(sequence(lit(0), lit(trailing_months - 1)))
        )
        .groupBy(add_months("month", col("ahead")).alias("visit_month"))
        .agg(
            expr("sum(appointments) FILTER (WHERE ahead = 0) AS appointment_count"),
            expr(
                "sum(hll_sketch_estimate(patients)) FILTER (WHERE ahead = 0) AS month_patients"
            ),
            hll_sketch_estimate(hll_union_agg("patients")).alias("year_patients"),
        )
        .filter("appointment_count IS NOT NULL")
    )


def monthly_bill_quantiles(billing: DataFrame) -> DataFrame:
    """Return the monthly count and approximate p50, p90 and p99 of non-negative bill amounts."""
    quantiles = percentile_approx(
        "amount", [0.5, 0.9, 0.99], round(1 / QUANTILE_RANK_ERROR)
    )
    return (
        billing.filter("billingdate IS NOT NULL AND amount >= 0")
        .groupBy(trunc("billingdate", "month").alias("billing_month"))
        .agg(count("*").alias("bills"), quantiles.alias("at"))
        .selectExpr(
            "billing_month", "bills", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99"
        )
    )


def frequent_values(
    df: DataFrame, columns: list[str], min_support: float = 0.001
) -> DataFrame:
    """Find the values of each string column that occur in at least `min_support` of all rows.

    There are no false negatives, and values below half of `min_support` are never reported. The
    error in `estimated_rows` is less than a quarter of `min_support` times the row count.
    """
    # The sketch's error is at most 3.5 / slots of the row count, with slots = 4/3 * max_items.
    max_items = math.ceil(11 / min_support)
    sketches = df.groupBy(pmod(spark_partition_id(), lit(NUM_MERGE_GROUPS))).agg(
        count("*").alias("rows"),
        *(
            expr(f"approx_top_k_accumulate({name}, {max_items}) AS {name}")
            for name in columns
        ),
    )
    return (
        sketches.unpivot("rows", columns, "column_name", "sketch")
        .groupBy("column_name")
        .agg(
            expr("sum(rows) AS rows"),
            expr(f"approx_top_k_combine(sketch, {max_items}) AS sketch"),
        )
        .selectExpr(
            "rows", "column_name", f"inline(approx_top_k_estimate(sketch, {max_items}))"
        )
        .filter(isnotnull("item") & (col("count") >= col("rows") * min_support * 0.75))
        .selectExpr("column_name", "item AS value", "count AS estimated_rows")
    )
