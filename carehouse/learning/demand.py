"""Appointment demand forecasting per doctor."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, isnotnull, lit, posexplode

# Half-life of the exponential decay that weights appointments by recency.
HALF_LIFE_DAYS = 180

# Trailing window whose mean gives the current demand level.
LEVEL_WINDOW_DAYS = 28

# A year in whole weeks, so that weekdays line up.
SEASONAL_LAG_DAYS = 364

# Smoothing prior: last year's seasonal change gets 50% weight when its baseline window had this
# many appointments.
PRIOR_APPOINTMENTS = 200


def forecast_demand(
    appointments: DataFrame, as_of_date: date, horizon_days: int = 28
) -> DataFrame:
    """Forecast daily `expected_appointments` for each known doctor after `as_of_date`.

    Per-doctor series are too sparse to model, so the hospital's daily total is forecast and then
    allocated by each doctor's recency-weighted share. Rows after `as_of_date` are ignored.
    """
    history = appointments.filter(
        isnotnull("doctorfullname") & (col("appointmentdate") <= as_of_date)
    ).select(
        col("doctorfullname").alias("doctor_name"),
        datediff(lit(as_of_date), "appointmentdate").alias("age"),
    )
    # Safe to collect: at most one row per calendar day.
    daily_counts = dict(history.groupBy("age").count().collect())
    weighted_total = (
        sum(count * _recency_weight(age) for age, count in daily_counts.items()) or 1.0
    )
    demand_per_weight = [
        total / weighted_total
        for total in _forecast_daily_totals(daily_counts, horizon_days)
    ]
    return (
        history.groupBy("doctor_name")
        .agg(F.sum(_recency_weight(col("age"))).alias("weight"))
        .select(
            "doctor_name",
            "weight",
            posexplode(lit(demand_per_weight)).alias("ahead", "per_unit"),
        )
        .select(
            "doctor_name",
            date_add(lit(as_of_date), col("ahead") + 1).alias("forecast_date"),
            (col("weight") * col("per_unit")).alias("expected_appointments"),
        )
    )


def _recency_weight(age_days: int | Column) -> float | Column:
    return 0.5 ** (age_days / HALF_LIFE_DAYS)


def _forecast_daily_totals(
    daily_counts: Mapping[int, int], horizon_days: int
) -> list[float]:
    """Forecast daily totals from the current level, adjusted for yearly and weekday seasonality.

    `daily_counts` maps age in days (0 for the as-of date) to the number of appointments.
    """

    def window_mean(min_age: int, days: int) -> float:
        return (
            sum(daily_counts.get(age, 0) for age in range(min_age, min_age + days))
            / days
        )

    level = window_mean(0, LEVEL_WINDOW_DAYS)
    if (
        max(daily_counts, default=0) >= SEASONAL_LAG_DAYS + LEVEL_WINDOW_DAYS
        and horizon_days <= SEASONAL_LAG_DAYS
    ):
        prior = PRIOR_APPOINTMENTS / LEVEL_WINDOW_DAYS
        mean_after = window_mean(SEASONAL_LAG_DAYS - horizon_days, horizon_days)
        mean_before = window_mean(SEASONAL_LAG_DAYS, LEVEL_WINDOW_DAYS)
        level *= (mean_after + prior) / (mean_before + prior)

    weekday_weights = [1.0] * 7
    for age, count in daily_counts.items():
        weekday_weights[-age % 7] += count * _recency_weight(age)
    return [
        level * 7 * weekday_weights[step % 7] / sum(weekday_weights)
        for step in range(1, horizon_days + 1)
    ]
