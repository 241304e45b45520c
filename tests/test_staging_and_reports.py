"""Test staging cleansing rules and report boundary conditions."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.functions import col

from carehouse.functions.dates import subtract_months
from carehouse.functions.measures import rounded_mean
from carehouse.model.operational import APPOINTMENTS, DOCTORS
from carehouse.plans import reports
from carehouse.plans.staging import Staging, write_staging
from carehouse.plans.warehouse_load import load_warehouse
from tests.support import NOW, to_multiset, make_df, make_sources, override_conf

MIDNIGHT = datetime(2025, 5, 31)


def test_subtract_months_clamps_to_end_of_shorter_month():
    assert subtract_months(NOW, 3) == datetime(2025, 2, 28, 12)
    assert subtract_months(datetime(2024, 2, 29), 12) == datetime(2023, 2, 28)
    assert subtract_months(datetime(2025, 1, 15), 1) == datetime(2024, 12, 15)


def test_staged_rows_use_run_timestamp_regardless_of_session_time_zone(spark, location):
    with override_conf(spark, {"spark.sql.session.timeZone": "Pacific/Kiritimati"}):
        staged_dfs = write_staging(spark, make_sources(spark), location, NOW)
        assert [to_multiset(df, "last_modified") for df in staged_dfs.values()] == [
            {NOW: 1}
        ] * 6
        assert to_multiset(staged_dfs["stg_doctor"], "effective_date") == {
            NOW.date(): 1
        }


def test_doctor_cleansing(spark):
    doctors = [
        {"email": None},
        {"phone": ""},
        {"phone": "a duplicate"},
        {"specialty": None},
        {"specialty": None},
        {"specialty": ""},
        {"specialty": "Oncology"},
        {"fullname": None},
    ]
    staging = Staging(make_sources(spark, doctors=doctors), NOW)
    assert set(to_multiset(staging.doctors, "doctorid")) == {2, 4, 5}


def test_bill_on_twelve_month_cutoff_is_retained_only_by_midnight_run(spark):
    dates = [date(2024, 5, 31), date(2024, 6, 1), None]
    amounts = [Decimal("-0.01"), Decimal(0), None]
    sources = make_sources(
        spark,
        billing=[{"billingdate": d} for d in dates] + [{"amount": a} for a in amounts],
    )
    assert set(to_multiset(Staging(sources, NOW).bills, "billid")) == {2, 3, 5, 6}
    assert set(to_multiset(Staging(sources, MIDNIGHT).bills, "billid")) == {
        1,
        2,
        3,
        5,
        6,
    }


def test_top_patients_breaks_ties_by_code_point_with_nulls_last(spark):
    names = [None, "𝒟", "￦", "b", "B", "z", "z"]
    rows = [
        {"patientfullname": name, "appointmentdate": date(2025, 2, 28)}
        for name in names
    ]
    rows += [
        {"patientfullname": "A", "appointmentdate": d}
        for d in (date(2025, 2, 27), None)
    ]
    top_df = reports.top_patients(make_df(spark, APPOINTMENTS, *rows), NOW)
    assert list(map(tuple, top_df.collect())) == [
        ("z", 2),
        ("B", 1),
        ("b", 1),
        ("￦", 1),
        ("𝒟", 1),
    ]


def test_upcoming_appointments_are_sorted_with_one_row_per_matching_doctor(spark):
    dates = [date(2025, 7, 1), date(2025, 5, 31), date(2025, 6, 1), None]
    rows = [{"appointmentdate": d} for d in dates]
    rows.append({"appointmentdate": dates[0], "doctorfullname": "Unknown"})
    appointments_df = make_df(spark, APPOINTMENTS, *rows)
    doctors_df = make_df(spark, DOCTORS, {}, {})

    def get_upcoming_dates(as_of):
        report_df = reports.upcoming_appointments(appointments_df, doctors_df, as_of)
        return [row.appointmentdate for row in report_df.collect()]

    assert get_upcoming_dates(NOW) == [dates[2]] * 2 + [dates[0]] * 2
    assert get_upcoming_dates(MIDNIGHT) == [dates[1]] * 2 + get_upcoming_dates(NOW)


def test_warehouse_reports_sort_nulls_first_and_cover_full_calendar_year(
    spark, location
):
    sources = make_sources(
        spark,
        doctors=[
            {"fullname": "Low", "specialty": "Cardiology"},
            {"fullname": "High", "specialty": "Neurology"},
            {"fullname": "None", "specialty": "Pediatrics"},
            {"fullname": "General", "specialty": None},
        ],
        billing=[
            {"doctorfullname": "Low"},
            {
                "doctorfullname": "Low",
                "amount": Decimal(99),
                "billingdate": date(2024, 12, 31),
            },
            {
                "doctorfullname": "High",
                "amount": Decimal(20),
                "billingdate": date(2025, 12, 31),
            },
            {"doctorfullname": "None", "amount": None},
        ],
        appointmentfeedback=[
            {"doctorfullname": name, "rating": rating}
            for name, rating in {
                "Low": 1,
                "High": 5,
                "None": None,
                "General": 3,
            }.items()
        ],
    )
    warehouse = load_warehouse(spark, sources, location, NOW)
    billing_rows = reports.billing_by_doctor(warehouse, NOW).collect()
    rating_rows = reports.satisfaction_by_specialty(warehouse).collect()
    assert list(map(tuple, billing_rows)) == [("None", None), ("High", 20), ("Low", 10)]
    assert list(map(tuple, rating_rows)) == [
        ("Pediatrics", None),
        ("Neurology", 5),
        ("Cardiology", 1),
    ]


def test_rounded_mean_rounds_once_half_away_from_zero(spark):
    sums_df = spark.createDataFrame(
        [(20101, 20001), (201, 200), (-201, 200), (None, 0)], "s long, n long"
    )
    means = to_multiset(sums_df.select(rounded_mean(col("s"), col("n"))))
    assert means == Counter([Decimal("1.00"), Decimal("1.01"), Decimal("-1.01"), None])
