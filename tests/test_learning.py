"""Test models for holdout accuracy, data leakage, and handling of edge-case or missing input."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from carehouse.learning import comments, costs, demand, risks, segments, themes
from carehouse.model.operational import (
    APPOINTMENTS,
    BILLING,
    DOCTORS,
    FEEDBACK,
    INSURANCE,
    VISIT_KEY,
)
from carehouse.queries import learning
from carehouse.queries.learning import CUTOFF, FORECAST_ORIGIN
from carehouse.sources.parquet import read_table
from tests.support import assert_matches_sql, to_multiset, make_df, read_rows, run_sql


@pytest.fixture
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def query_to_pandas(data_dir, query):
    return run_sql(data_dir, query).to_pandas()


def area_under_curve(scores, is_positive):
    n_pos = is_positive.sum()
    return (scores.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(scores) - n_pos)
    )


def assert_scores(result_df, expected_ids, min_score, max_score):
    scores = result_df.collect()
    assert sorted(row[0] for row in scores) == sorted(expected_ids)
    assert all(
        math.isfinite(row[1]) and min_score <= row[1] <= max_score for row in scores
    )


def get_ids_from_cutoff(data_dir, table, date_column):
    return [
        row[table.id]
        for row in read_rows(data_dir, table)
        if row[date_column] and row[date_column] >= CUTOFF
    ]


def mask_future_values(df, date_column, column):
    return df.withColumn(column, when(col(date_column) < CUTOFF, col(column)))


@pytest.mark.parametrize(
    "job, table, positive, negative",
    [
        (learning.no_show_prediction, APPOINTMENTS, "No-show", "Completed"),
        (learning.overdue_bill_prediction, BILLING, "Overdue", "Paid"),
    ],
)
def test_risk_models_meet_auc_and_calibration_targets_on_holdout(
    spark, data_dir, job, table, positive, negative
):
    labels_pdf = query_to_pandas(
        data_dir, f"FROM {table.name} WHERE status IN ('{positive}', '{negative}')"
    )
    scored_pdf = (
        job(spark, data_dir).toDF(table.id, "risk").toPandas().merge(labels_pdf)
    )
    is_positive = scored_pdf.status == positive
    assert area_under_curve(scored_pdf.risk, is_positive) >= 0.68
    assert scored_pdf.risk.mean() == pytest.approx(is_positive.mean(), abs=0.03)


def test_no_show_risk_scores_edge_cases_without_label_leakage(spark, odd_dir):
    appointments_df = read_table(spark, odd_dir, APPOINTMENTS)
    scored_df = risks.no_show_risk(appointments_df, CUTOFF)
    assert_scores(
        scored_df, get_ids_from_cutoff(odd_dir, APPOINTMENTS, "appointmentdate"), 0, 1
    )
    masked_scored_df = risks.no_show_risk(
        mask_future_values(appointments_df, "appointmentdate", "status"), CUTOFF
    )
    assert dict(masked_scored_df.collect()) == pytest.approx(
        dict(scored_df.collect()), abs=1e-9
    )


def test_overdue_risk_scores_edge_cases_without_label_leakage(spark, odd_dir):
    billing_df = read_table(spark, odd_dir, BILLING)
    policies_df = read_table(spark, odd_dir, INSURANCE)
    scored_df = risks.overdue_risk(billing_df, policies_df, CUTOFF)
    assert_scores(scored_df, get_ids_from_cutoff(odd_dir, BILLING, "billingdate"), 0, 1)
    masked_scored_df = risks.overdue_risk(
        mask_future_values(billing_df, "billingdate", "status"), policies_df, CUTOFF
    )
    assert dict(masked_scored_df.collect()) == pytest.approx(
        dict(scored_df.collect()), abs=1e-9
    )


def test_bill_estimates_beat_median_baseline(spark, data_dir):
    labels_pdf = query_to_pandas(
        data_dir,
        f"""SELECT appointmentid, appointmentdate, arg_min(amount, billid)::DOUBLE AS amount
            FROM appointments a JOIN billing USING ({', '.join(VISIT_KEY)})
            WHERE a.status = 'Completed' AND amount > 0 GROUP BY ALL""",
    )
    train_median = labels_pdf[labels_pdf.appointmentdate < CUTOFF].amount.median()
    scored_pdf = (
        learning.bill_amount_estimate(spark, data_dir).toPandas().merge(labels_pdf)
    )
    error = scored_pdf.amount - scored_pdf.estimated_amount
    baseline_error = scored_pdf.amount - train_median
    assert error.abs().median() <= 0.5 * baseline_error.abs().median()


def test_bill_estimates_cover_edge_cases_without_label_leakage(spark, odd_dir):
    appointments_df, billing_df, doctors_df = (
        read_table(spark, odd_dir, t) for t in (APPOINTMENTS, BILLING, DOCTORS)
    )
    scored_df = costs.estimate_bills(appointments_df, billing_df, doctors_df, CUTOFF)
    assert_scores(
        scored_df,
        get_ids_from_cutoff(odd_dir, APPOINTMENTS, "appointmentdate"),
        0,
        math.inf,
    )
    masked_billing_df = mask_future_values(billing_df, "appointmentdate", "amount")
    assert to_multiset(
        costs.estimate_bills(appointments_df, masked_billing_df, doctors_df, CUTOFF)
    ) == to_multiset(scored_df)


def test_rating_estimates_beat_mean_baseline(spark, data_dir):
    labels_pdf = query_to_pandas(
        data_dir,
        "FROM appointmentfeedback WHERE rating BETWEEN 1 AND 5 AND comments IS NOT NULL",
    )
    scored_pdf = (
        learning.rating_from_comments(spark, data_dir).toPandas().merge(labels_pdf)
    )
    train_mean = labels_pdf[
        ~labels_pdf.feedbackid.isin(scored_pdf.feedbackid)
    ].rating.mean()
    error = scored_pdf.rating - scored_pdf.predicted_rating
    baseline_error = scored_pdf.rating - train_mean
    assert error.abs().mean() <= 0.5 * baseline_error.abs().mean()
    assert scored_pdf.groupby("comments").predicted_rating.nunique().max() == 1


def test_rating_estimates_use_untruncated_comments_and_cover_edge_cases(spark):
    train_date = date(2024, 1, 1)
    feedback_df = make_df(
        spark,
        FEEDBACK,
        {"comments": "Awful", "rating": 2, "feedbackdate": train_date},
        {"comments": "отлично 🙂", "rating": 5, "feedbackdate": train_date},
        {"comments": None},
        {
            "comments": "well " * 20_000 + "AWFUL",
            "rating": 9,
            "feedbackdate": train_date,
        },
        {"comments": "🙂", "feedbackdate": None},
        {"comments": "", "rating": None, "feedbackdate": train_date},
    )
    estimates = dict(comments.estimate_ratings(feedback_df, CUTOFF).collect())
    assert estimates == pytest.approx({4: 2, 5: 5, 6: 3.5}, abs=0.05)


def test_models_return_scores_without_training_data(spark):
    appointments_df = make_df(spark, APPOINTMENTS, {})
    billing_df = make_df(spark, BILLING, {})
    assert_scores(risks.no_show_risk(appointments_df, CUTOFF), [1], 0, 1)
    assert_scores(
        risks.overdue_risk(billing_df, make_df(spark, INSURANCE), CUTOFF), [1], 0, 1
    )
    assert_scores(
        costs.estimate_bills(
            appointments_df, billing_df, make_df(spark, DOCTORS), CUTOFF
        ),
        [1],
        0,
        0,
    )
    assert_scores(
        comments.estimate_ratings(make_df(spark, FEEDBACK, {"comments": ""}), CUTOFF),
        [1],
        3,
        3,
    )


def test_forecast_beats_constant_baselines(spark, data_dir):
    daily_pdf = query_to_pandas(
        data_dir,
        """SELECT doctorfullname AS doctor_name, appointmentdate AS forecast_date,
               count(*) AS actual
           FROM appointments WHERE doctorfullname IS NOT NULL AND appointmentdate IS NOT NULL
           GROUP BY ALL""",
    )
    history_pdf = daily_pdf[daily_pdf.forecast_date <= FORECAST_ORIGIN]
    recent_mean = (
        history_pdf[
            history_pdf.forecast_date > FORECAST_ORIGIN - timedelta(28)
        ].actual.sum()
        / 28
    )
    forecast_pdf = learning.appointment_demand_forecast(spark, data_dir).toPandas()
    assert len(forecast_pdf) == 28 * history_pdf.doctor_name.nunique()

    comparison_pdf = forecast_pdf.merge(daily_pdf, how="left").fillna(0)
    for group_key in ("forecast_date", "doctor_name"):
        totals_pdf = comparison_pdf.groupby(group_key)[
            ["actual", "expected_appointments"]
        ].sum()
        baseline = (
            recent_mean if group_key == "forecast_date" else totals_pdf.actual.mean()
        )
        error = totals_pdf.actual - totals_pdf.expected_appointments
        baseline_error = totals_pdf.actual - baseline
        assert error.abs().mean() <= 0.8 * baseline_error.abs().mean()


def test_forecast_ignores_future_rows_and_handles_very_old_dates(spark):
    past_rows = [
        {"appointmentdate": date(1, 1, 1)},
        {"appointmentdate": None},
        {"doctorfullname": None},
    ]
    future_row = {"appointmentdate": FORECAST_ORIGIN + timedelta(1)}
    forecast = to_multiset(
        demand.forecast_demand(
            make_df(spark, APPOINTMENTS, *past_rows), FORECAST_ORIGIN
        )
    )
    assert forecast == {
        ("Doc", FORECAST_ORIGIN + timedelta(n), 0.0): 1 for n in range(1, 29)
    }
    with_future_df = demand.forecast_demand(
        make_df(spark, APPOINTMENTS, *past_rows, future_row), FORECAST_ORIGIN
    )
    assert to_multiset(with_future_df) == forecast


def test_segments_explain_most_of_the_variance(spark, data_dir):
    patients_pdf = learning.patient_segments(spark, data_dir).toPandas()
    features_pdf = pd.DataFrame(
        {
            "visits": np.log1p(patients_pdf.appointment_count),
            "missed": patients_pdf.no_show_share,
            "billed": np.log1p(patients_pdf.billed.astype(float)),
        }
    )
    residuals = (
        features_pdf - features_pdf.groupby(patients_pdf.segment).transform("mean")
    ) / features_pdf.std(ddof=0)
    assert set(patients_pdf.segment) == set(range(5))
    assert (residuals**2).to_numpy().mean() <= 0.25


def test_segment_features_match_sql_on_edge_cases(spark, odd_dir):
    patients_df = learning.patient_segments(spark, odd_dir)
    assert_matches_sql(patients_df.drop("segment"), odd_dir, segments.PATIENT_USAGE_SQL)
    assert set(to_multiset(patients_df, "segment")) <= set(range(5))


@pytest.mark.parametrize(
    "visits, expected", [([], []), ([1, 1], [0, 0]), ([1, 1, 9], [0, 0, 1])]
)
def test_segmentation_with_fewer_distinct_feature_vectors_than_segments(
    spark, visits, expected
):
    rows = [
        {"patientfullname": str(n)}
        for n, visit_count in enumerate(visits)
        for _ in range(visit_count)
    ]
    patients_df = segments.segment_patients(
        make_df(spark, APPOINTMENTS, *rows), make_df(spark, BILLING)
    )
    assert [
        row.segment for row in patients_df.orderBy("patientfullname").collect()
    ] == expected


def test_detects_synthetic_themes_with_their_ratings(spark):
    # Synthetic comments, each with three terms from one theme and that theme's rating.
    terms_by_rating = {
        1: ["parking", "garage", "fees", "full", "ticket"],
        3: ["queue", "delay", "hours", "waiting"],
        5: ["kind", "gentle", "nurse", "🙂"],
        99: ["invoice", "amount", "insurer"],
    }
    rng = random.Random(6)
    rows = [
        {
            "comments": "The {}, and {} was {}!".format(*rng.sample(terms, 3)).upper(),
            "rating": rating,
        }
        for rating, terms in terms_by_rating.items()
        for _ in range(200)
    ]
    rows += [{"comments": text, "rating": 1} for text in ("", "it was", None)]
    *theme_rows, no_theme_row = themes.recurring_themes(
        make_df(spark, FEEDBACK, *rows)
    ).collect()
    assert no_theme_row[:4] == (None, None, 2, 1.0)
    assert theme_rows[0].theme in terms_by_rating[1]
    assert {frozenset(row.terms.split(", ")): row[2:] for row in theme_rows} == {
        frozenset(terms_by_rating[1]): (200, 1.0, 1.0, 3.0),
        frozenset(terms_by_rating[3]): (200, 3.0, 0.0, 0.0),
        frozenset(terms_by_rating[5]): (200, 5.0, 0.0, 0.0),
        frozenset(terms_by_rating[99]): (200, None, None, None),
    }


def test_detects_rare_theme_among_thirty_thousand_comments(spark, data_root):
    # Synthetic complaints.
    complaint = {"comments": "sepsis overdose negligence", "rating": 1}
    complaints_df = make_df(
        spark, FEEDBACK, *({**complaint, "feedbackid": -n} for n in range(1, 41))
    )
    feedback_df = read_table(spark, f"{data_root}/sf0.1", FEEDBACK).union(complaints_df)
    worst_theme = themes.recurring_themes(feedback_df).first()
    assert worst_theme[1:4] == ("negligence, overdose, sepsis", 40, 1.0)


def test_empty_feedback_returns_no_themes(spark, empty_dir):
    assert learning.feedback_topics(spark, empty_dir).collect() == []
