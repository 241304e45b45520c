"""Machine learning jobs. Predictive models train on data before the run year and score the rest."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from carehouse.learning import comments, costs, demand, risks, segments, themes
from carehouse.model.operational import (
    APPOINTMENTS,
    BILLING,
    DOCTORS,
    FEEDBACK,
    INSURANCE,
)
from carehouse.queries import SNAPSHOT_TIME
from carehouse.sources.parquet import read_table

CUTOFF = date(SNAPSHOT_TIME.year, 1, 1)

# Forecast the four weeks leading up to the snapshot so results can be backtested against actuals.
FORECAST_ORIGIN = SNAPSHOT_TIME.date() - timedelta(weeks=4)


def no_show_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the no-show probability of each appointment on or after `cutoff`."""
    return risks.no_show_risk(read_table(spark, data_dir, APPOINTMENTS), cutoff)


def overdue_bill_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the probability that each bill on or after `cutoff` is overdue rather than paid."""
    billing = read_table(spark, data_dir, BILLING)
    return risks.overdue_risk(billing, read_table(spark, data_dir, INSURANCE), cutoff)


def bill_amount_estimate(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the bill amount for each appointment on or after `cutoff`."""
    source_dfs = (
        read_table(spark, data_dir, table) for table in (APPOINTMENTS, BILLING, DOCTORS)
    )
    return costs.estimate_bills(*source_dfs, cutoff)


def rating_from_comments(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict ratings from comments for feedback from `cutoff` on or without a valid rating."""
    return comments.estimate_ratings(read_table(spark, data_dir, FEEDBACK), cutoff)


def feedback_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract recurring topics from feedback comments, with their associated ratings."""
    return themes.recurring_themes(read_table(spark, data_dir, FEEDBACK))


def appointment_demand_forecast(
    spark: SparkSession, data_dir: str, last_day: date = FORECAST_ORIGIN
) -> DataFrame:
    """Forecast daily appointments per doctor for the four weeks after `last_day`."""
    return demand.forecast_demand(read_table(spark, data_dir, APPOINTMENTS), last_day)


def patient_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patients into five segments by appointments, no-shows and billing."""
    appointments = read_table(spark, data_dir, APPOINTMENTS)
    return segments.segment_patients(appointments, read_table(spark, data_dir, BILLING))
