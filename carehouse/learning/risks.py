"""Risk models for appointment no-shows and overdue bills."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    dayofweek,
    expr,
    floor,
    isnotnull,
    lit,
    log,
    log2,
    lower,
    trim,
)

from carehouse.model.operational import PATIENT_KEY
from carehouse.operators.skew import skew_join
from carehouse.sources.folders import checkpoint

NUM_FEATURES = 2**12

# Smoothing prior: at this many outcomes, a patient's history and the base rate have equal weight.
PRIOR_OUTCOMES = 5


def no_show_risk(appointments: DataFrame, cutoff: date) -> DataFrame:
    """Predict `no_show_probability` for each appointment on or after `cutoff`.

    The model is trained on earlier appointments, using reason, weekday, age and attendance history.
    """
    age_in_years = datediff("appointmentdate", "patientbirthdate") / 365.25
    features = {
        "reason": lower(trim("reason")),
        "weekday": dayofweek("appointmentdate"),
        "age_band": floor(age_in_years / 8),
    }
    label = expr("CASE status WHEN 'No-show' THEN 1 WHEN 'Completed' THEN 0 END")
    predictions = _fit_and_predict(
        appointments, "appointmentid", "appointmentdate", cutoff, label, features
    )
    return predictions.toDF("appointmentid", "no_show_probability")


def overdue_risk(billing: DataFrame, policies: DataFrame, cutoff: date) -> DataFrame:
    """Predict `overdue_probability` for each bill dated on or after `cutoff`.

    The model is trained on earlier bills, using amount, insurance coverage and payment history.
    """
    coverage = policies.groupBy(*PATIENT_KEY).agg(
        count("*").alias("policies"), F.max("expirationdate").alias("expiry")
    )
    features = {
        "amount_band": floor(log2("amount") * 1.5),
        "cover": expr(
            "CASE WHEN expiry >= billingdate THEN 'valid' WHEN policies > 0 THEN 'lapsed' END"
        ),
    }
    label = expr("CASE status WHEN 'Overdue' THEN 1 WHEN 'Paid' THEN 0 END")
    bills = skew_join(billing, coverage, PATIENT_KEY, "left")
    predictions = _fit_and_predict(
        bills, "billid", "billingdate", cutoff, label, features
    )
    return predictions.toDF("billid", "overdue_probability")


def _fit_and_predict(
    df: DataFrame,
    id_column: str,
    date_column: str,
    cutoff: date,
    label: Column,
    features: Mapping[str, Column],
) -> DataFrame:
    """Fit a logistic regression on rows before `cutoff` and score the rows on or after it.

    Returns `id_column` and a probability. The model uses the categorical `features` and a target
    encoding of the patient: their smoothed positive rate before the cutoff. Training rows use
    leave-one-out encoding to avoid target leakage.
    """
    feature_columns = [
        coalesce(feature.cast("string"), lit("")).alias(name)
        for name, feature in features.items()
    ]
    features_df = df.select(
        id_column, date_column, *PATIENT_KEY, label.alias("label"), *feature_columns
    )
    history_df = features_df.filter((col(date_column) < cutoff) & isnotnull("label"))
    future_df = features_df.filter(col(date_column) >= cutoff).drop("label")

    num_labeled, num_positive = history_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    base_rate = (num_positive + 1) / (num_labeled + 2)
    if num_positive in (0, num_labeled):
        return future_df.select(id_column, lit(base_rate))

    def smoothed_log_odds(positives: Column, total: Column) -> Column:
        rate = (positives + PRIOR_OUTCOMES * base_rate) / (total + PRIOR_OUTCOMES)
        return F.round(log(rate / (1 - rate)), 1)

    patient_stats = history_df.groupBy(*PATIENT_KEY).agg(
        F.sum("label").alias("hits"), count("*").alias("tries")
    )
    # Collapse rows with the same features and label into one weighted row to keep iterations cheap.
    training_df = checkpoint(
        skew_join(history_df, patient_stats, PATIENT_KEY, "left")
        .withColumn(
            "record",
            smoothed_log_odds(expr("nvl(hits - label, 0)"), expr("nvl(tries - 1, 0)")),
        )
        .groupBy(*features, "record", "label")
        .count()
    )
    scoring_df = skew_join(future_df, patient_stats, PATIENT_KEY, "left").withColumn(
        "record", smoothed_log_odds(expr("nvl(hits, 0)"), expr("nvl(tries, 0)"))
    )
    hasher = FeatureHasher(
        inputCols=[*features, "record"], outputCol="features", numFeatures=NUM_FEATURES
    )
    estimator = LogisticRegression(
        weightCol="count", regParam=0.002, maxIter=30, tol=1e-4
    )
    predictions = estimator.fit(hasher.transform(training_df)).transform(
        hasher.transform(scoring_df)
    )
    return predictions.select(id_column, vector_to_array(col("probability"))[1])
