"""Test that sketch estimates stay within their documented error bounds of the exact values."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from carehouse.analytics.sketches import frequent_values
from carehouse.model.operational import APPOINTMENTS, BILLING
from carehouse.queries import analytics
from tests.support import read_rows


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request, data_root, odd_dir, empty_dir):
    return {"sample": f"{data_root}/sf0.1", "odd": odd_dir, "empty": empty_dir}[
        request.param
    ]


def test_approx_distinct_patients_within_error_bounds(spark, data_dir):
    patients_by_month = defaultdict(list)
    for row in read_rows(data_dir, APPOINTMENTS):
        patient, day = (row["patientfullname"], row["patientbirthdate"]), row[
            "appointmentdate"
        ]
        if None not in (*patient, day):
            patients_by_month[day.year * 12 + day.month].append(patient)

    estimates = analytics.approx_distinct_patients(spark, data_dir).collect()
    assert len(estimates) == len(patients_by_month)
    for month_start, appointment_count, month_estimate, year_estimate in estimates:
        month = month_start.year * 12 + month_start.month
        trailing_year_patients = {
            patient
            for lag in range(12)
            for patient in patients_by_month.get(month - lag, [])
        }
        assert appointment_count == len(patients_by_month[month])
        assert month_estimate == pytest.approx(
            len(set(patients_by_month[month])), rel=0.05, abs=2
        )
        assert year_estimate == pytest.approx(
            len(trailing_year_patients), rel=0.05, abs=2
        )


def test_approx_bill_quantiles_within_error_bounds(spark, data_dir):
    amounts_by_month = defaultdict(list)
    for row in read_rows(data_dir, BILLING):
        if row["billingdate"] and row["amount"] is not None and row["amount"] >= 0:
            amounts_by_month[row["billingdate"].replace(day=1)].append(row["amount"])

    estimates = analytics.approx_bill_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(amounts_by_month)
    for month, bill_count, *values in estimates:
        amounts = sorted(amounts_by_month[month])
        assert bill_count == len(amounts) and values == sorted(values)
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            lower_rank = bisect_left(amounts, value)
            upper_rank = bisect_right(amounts, value)
            assert lower_rank < upper_rank
            assert lower_rank <= (quantile + 0.002) * bill_count + 1
            assert upper_rank >= (quantile - 0.002) * bill_count - 1


def test_approx_frequent_names_within_error_bounds(spark, data_dir):
    rows = read_rows(data_dir, APPOINTMENTS)
    counts = Counter(
        (column, row[column])
        for row in rows
        for column in ("doctorfullname", "patientfullname")
        if row[column] is not None
    )
    estimates = {
        row[:2]: row[2]
        for row in analytics.approx_frequent_names(spark, data_dir).collect()
    }
    assert set(estimates) >= {
        name for name, count in counts.items() if count >= 0.001 * len(rows)
    }
    for name, estimate in estimates.items():
        assert counts[name] >= 0.0005 * len(rows) >= abs(estimate - counts[name])


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(0, 400_000, numPartitions=5).selectExpr(
        "CASE WHEN id % 1000 = 0 THEN 'frequent' WHEN id % 2500 = 1 THEN 'rare'"
        " WHEN id % 10 <> 2 THEN string(id) END AS name"
    )
    ((_, value, estimate),) = frequent_values(df, ["name"]).collect()
    assert value == "frequent" and abs(estimate - 400) < 100
