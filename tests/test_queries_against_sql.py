"""Test that every job with a reference SQL query returns exactly the same result as that query."""

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import pytest

from carehouse.queries import (
    analytics,
    csv_loads,
    quality,
    reports,
    sql,
    warehouse_runs,
    warehouse_tables,
)
from tests.support import assert_matches_sql

MODULES = (analytics, csv_loads, quality, reports, warehouse_runs, warehouse_tables)
JOBS = sorted(
    path.name.removesuffix(".sql")
    for path in files(sql).iterdir()
    if path.name.endswith(".sql") and path.name != "shared_views.sql"
)

GENERATED_KEYS = {
    "load_doctors": "doctorid",
    "load_patients": "patientid",
    "load_appointments": "appointmentid",
    "load_medical_records": "recordid",
    "load_billing": "billid",
    "load_prescriptions": "prescriptionid",
    "load_insurance": "insuranceid",
    "load_feedback": "feedbackid",
    "dim_specialty_load": "specialty_id",
    "dim_doctor_load": "doctor_id",
    "dim_doctor_merge": "doctor_id",
    "dim_doctor_history": "doctor_id",
    "dim_patient_load": "patient_id",
    "dim_insurance_load": "insurance_id",
    "dim_datetime_load": "datetime_id",
    "dim_appointment_load": "appointment_id",
    "fact_billing_load": "billing_id",
    "fact_satisfaction_load": "satisfaction_id",
}


def check(spark, name, data_dir):
    (job,) = {getattr(module, name) for module in MODULES if hasattr(module, name)}
    result_df = job(spark, data_dir)
    assert_matches_sql(
        result_df, data_dir, sql.get_expected_sql(name), GENERATED_KEYS.get(name)
    )


@pytest.fixture(scope="module")
def checks(request, spark, data_root, odd_dir, empty_dir):
    """Run the selected comparisons in a thread pool, since a job on small data uses only one core."""
    data_dirs = {"sample": f"{data_root}/sf0.01", "odd": odd_dir, "empty": empty_dir}
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                check, spark, case["name"], data_dirs[case["tables"]]
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(checks, name, tables):
    checks[name, tables].result()
