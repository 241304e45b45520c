"""Predict the billed amount of a visit."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    exp,
    expr,
    lit,
    log,
    lower,
    max_by,
    median,
    min_by,
    rint,
    trim,
)

from carehouse.model.operational import VISIT_KEY
from carehouse.operators.skew import skew_join
from carehouse.sources.folders import materialize

# Fitted in this order, each on the residuals of the previous factors.
PRICE_FACTORS = ("reason", "specialty", "doctorfullname")

# Shrinkage prior: a factor level seen this many times gets half its observed effect.
PRIOR_VISITS = 1


def estimate_bills(
    appointments: DataFrame, billing: DataFrame, doctors: DataFrame, cutoff: date
) -> DataFrame:
    """Predict `estimated_amount` for appointments from `cutoff` on, training on earlier visits.

    The estimate is a base amount times one multiplier each for reason, specialty and doctor.
    Multipliers are based on medians, so they are robust to outliers such as bills that are 100
    times too large. Unseen values get a multiplier of 1.
    """
    specialties = doctors.groupBy(col("fullname").alias("doctorfullname")).agg(
        max_by("specialty", "doctorid").alias("specialty")
    )
    normalized_df = appointments.withColumn("reason", lower(trim("reason")))
    visits = skew_join(normalized_df, specialties, ["doctorfullname"], "left")
    before_cutoff = col("appointmentdate") < cutoff
    first_bills = (
        billing.filter(before_cutoff & (col("amount") > 0))
        .groupBy(*VISIT_KEY)
        .agg(log(min_by("amount", "billid")).alias("actual"))
    )
    completed = visits.filter(before_cutoff & (col("status") == "Completed"))
    train_df = materialize(
        skew_join(completed, first_bills, VISIT_KEY).select(*PRICE_FACTORS, "actual")
    )
    scoring_df = visits.filter(~before_cutoff)

    intercept = train_df.agg(_rounded_median(col("actual"))).first()[0]
    if intercept is None:
        return scoring_df.select("appointmentid", lit(0.0).alias("estimated_amount"))
    train_df, scoring_df = (
        df.withColumn("fitted", lit(intercept)) for df in (train_df, scoring_df)
    )
    for factor in PRICE_FACTORS:
        median_residual = _rounded_median(col("actual") - col("fitted"))
        shrinkage = count("*") / (count("*") + PRIOR_VISITS)
        effects = materialize(
            train_df.groupBy(factor).agg((median_residual * shrinkage).alias("effect"))
        )
        train_df, scoring_df = (
            _apply_effects(df, effects, factor) for df in (train_df, scoring_df)
        )
    return scoring_df.select("appointmentid", exp("fitted").alias("estimated_amount"))


def _rounded_median(log_ratio: Column) -> Column:
    """Return the median of log values, accurate to 1% on the original scale.

    Rounding first limits the aggregation to a few thousand distinct values.
    """
    return median(rint(log_ratio * 100)) / 100


def _apply_effects(df: DataFrame, effects: DataFrame, factor: str) -> DataFrame:
    joined = skew_join(df, effects, [factor], "left")
    return joined.withColumn("fitted", expr("fitted + nvl(effect, 0)")).drop("effect")
