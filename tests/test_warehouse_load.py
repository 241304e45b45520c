"""Tests for the warehouse load job: reruns, failure recovery and invalid input."""

import re
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from carehouse.analytics import doctors, revenue
from carehouse.cli import main
from carehouse.model.operational import BILLING, DOCTORS, WAREHOUSE_SOURCES
from carehouse.model.warehouse import (
    ALLOWED_SPECIALTIES,
    DIM_DATETIME,
    DIM_DOCTOR,
    DIM_INSURANCE,
    DIM_PATIENT,
    DIM_SPECIALTY,
    FACT_BILLING,
    FACT_SATISFACTION,
    WAREHOUSE_TABLES,
)
from carehouse.operators.constraints import ConstraintError
from carehouse.operators.keys import assign_keys
from carehouse.operators.rows import keep_first
from carehouse.plans.admission import OverlongTextError
from carehouse.plans.facts import build_billing_facts
from carehouse.plans.parallel import parallel_map
from carehouse.plans.repair import repair_duplicates
from carehouse.plans.star import PreviewStarSchema, StoredStarSchema
from carehouse.plans.warehouse import Warehouse
from carehouse.plans.warehouse_load import (
    FACT_BUILDERS,
    ReloadMode,
    WarehouseRun,
    load_warehouse,
)
from carehouse.quality.load_audits import find_rejected_rows
from carehouse.quality.warehouse_checks import compute_foreign_key_coverage
from carehouse.sources.parquet import read_tables
from tests.support import NOW, to_multiset, get_final_plan, make_df, make_sources

LATER = datetime(2025, 6, 30, 12)


def read_warehouse_contents(warehouse):
    tables = list(warehouse.stored)
    rows = parallel_map(
        warehouse.spark, lambda t: to_multiset(warehouse.read(t), *t.columns), tables
    )
    return dict(zip(tables, rows))


@pytest.fixture(scope="module")
def odd_sources(spark, odd_dir):
    return read_tables(spark, odd_dir, WAREHOUSE_SOURCES)


@pytest.fixture(scope="module")
def loaded(spark, odd_sources, tmp_path_factory):
    return load_warehouse(
        spark, odd_sources, str(tmp_path_factory.mktemp("warehouse")), NOW
    )


def test_resumed_and_repeated_load_matches_single_load_including_keys(
    spark, odd_sources, loaded, location
):
    repartitioned = {name: df.repartition(7) for name, df in odd_sources.items()}
    partial_run = WarehouseRun(Warehouse(spark, location), repartitioned, NOW)
    partial_run.load(set(WAREHOUSE_TABLES) - {FACT_SATISFACTION})

    resumed = load_warehouse(spark, repartitioned, location, NOW)
    assert {
        tuple(stored_table.batches()) for stored_table in resumed.stored.values()
    } == {(1,)}
    assert read_warehouse_contents(
        load_warehouse(spark, repartitioned, location, NOW)
    ) == read_warehouse_contents(loaded)


def test_date_keys_match_billing_and_feedback_dates(loaded):
    for fact_table, date_column in (
        (FACT_BILLING, "billing_date"),
        (FACT_SATISFACTION, "feedback_date"),
    ):
        joined_df = loaded.read(fact_table).join(
            loaded.read(DIM_DATETIME), "datetime_id", "left"
        )
        assert set(
            to_multiset(joined_df.selectExpr(f"{date_column} <=> full_datetime"))
        ) == {True}


@pytest.mark.parametrize(
    "analysis", [revenue.rollup_by_specialty, doctors.scorecard, doctors.attendance]
)
def test_analyses_match_between_stored_and_preview_star_schemas(
    odd_sources, loaded, analysis
):
    assert to_multiset(analysis(StoredStarSchema(loaded))) == to_multiset(
        analysis(PreviewStarSchema(odd_sources, NOW))
    )


def test_tables_can_be_queried_in_sql(spark, loaded):
    loaded.register("odd_")
    joined_df = spark.sql(
        "FROM odd_dwh.fact_billing JOIN odd_dwh.dim_doctor USING (doctor_id)"
    )
    assert joined_df.count() == loaded.read(FACT_BILLING).count() > 0


@pytest.mark.parametrize("reload", [ReloadMode.INCREMENTAL, ReloadMode.RECENT])
def test_second_run_versions_doctors_and_preserves_existing_fact_keys(
    spark, location, reload
):
    initial_sources = make_sources(
        spark, doctors=[{}, {"fullname": "Same"}, {"fullname": "Gone"}]
    )
    updated_sources = make_sources(
        spark,
        doctors=[{"specialty": None}, {"fullname": "Same"}, {"fullname": "New"}],
        billing=[{}, {"billingdate": date(2025, 1, 1)}],
        appointmentfeedback=[{}, {}],
    )
    first_snapshot = read_warehouse_contents(
        load_warehouse(spark, initial_sources, location, NOW)
    )
    warehouse = load_warehouse(spark, updated_sources, location, LATER, reload)

    assert set(
        to_multiset(warehouse.read(DIM_DOCTOR), "fullname", *DIM_DOCTOR.columns[-3:])
    ) == {
        ("Doc", NOW.date(), LATER.date(), False),
        ("Doc", LATER.date(), None, True),
        ("Same", NOW.date(), None, True),
        ("Gone", NOW.date(), None, True),
        ("New", LATER.date(), None, True),
    }
    star = StoredStarSchema(warehouse)
    for fact_df in (star.bills, star.ratings):
        assert to_multiset(fact_df, "specialty", "appointmentid") == Counter(
            [("Cardiology", 1), (None, 1)]
        )
    second_snapshot = read_warehouse_contents(warehouse)
    for table in WAREHOUSE_TABLES:
        old_keys, keys = (
            sorted(row[0] for row in snapshot[table])
            for snapshot in (first_snapshot, second_snapshot)
        )
        assert keys[: len(old_keys)] == old_keys


def test_append_mode_reloads_all_but_lookup_values_and_unchanged_doctors(
    spark, location
):
    sources = make_sources(spark)
    load_warehouse(spark, sources, location, NOW, ReloadMode.APPEND)
    WarehouseRun(Warehouse(spark, location), sources, NOW, ReloadMode.APPEND).load(
        [DIM_PATIENT]
    )
    contents = read_warehouse_contents(
        load_warehouse(spark, sources, location, NOW, ReloadMode.APPEND)
    )

    assert contents.pop(ALLOWED_SPECIALTIES).total() == 5
    assert all(
        len({row[0] for row in rows}) == rows.total() for rows in contents.values()
    )
    assert {table.name: rows.total() for table, rows in contents.items()} == {
        "dim_specialty": 1,
        "dim_doctor": 1,
        "dim_datetime": 1,
        "dim_patient": 2,
        "dim_insurance": 3,
        "dim_appointment": 3,
        "fact_billing": 3,
        "fact_satisfaction": 4,
    }


def test_reregistering_exposes_latest_run_to_sql(spark, location):
    for as_of, phone, patients in ((NOW, "old", [{}]), (LATER, "new", [{}, {}])):
        sources = make_sources(spark, doctors=[{"phone": phone}], patients=patients)
        warehouse = load_warehouse(
            spark, sources, location, as_of, tables=[DIM_DOCTOR, DIM_PATIENT]
        )
        warehouse.register("twice_")
        assert spark.table("twice_dwh.dim_patient").count() == len(patients)
        assert to_multiset(
            spark.sql("SELECT phone FROM twice_dwh.dim_doctor WHERE iscurrent")
        ) == {phone: 1}


def test_stored_allow_list_can_be_extended(spark, location):
    Warehouse(spark, location).allow_specialties(["Oncology", "Neurology"])
    sources = {
        "doctors": make_df(
            spark, DOCTORS, {}, {"specialty": "Oncology"}, {"specialty": "Other"}
        )
    }
    warehouse = load_warehouse(spark, sources, location, NOW, tables=[DIM_SPECIALTY])
    assert set(to_multiset(warehouse.read(DIM_SPECIALTY), "specialty")) == {
        "Cardiology",
        "Oncology",
    }
    assert warehouse.read(ALLOWED_SPECIALTIES).count() == 6


@pytest.mark.parametrize(
    "spoilt, rule",
    [({"patient_id": 1}, "key is repeated"), ({"fullname": None}, "fullname is null")],
)
def test_constraint_violation_fails_run_without_committing_batch(
    spark, location, monkeypatch, spoilt, rule
):
    def faulty_assign_keys(*args):
        return assign_keys(*args).withColumns({k: lit(v) for k, v in spoilt.items()})

    monkeypatch.setattr(
        "carehouse.plans.warehouse_load.assign_keys", faulty_assign_keys
    )
    sources = make_sources(spark, patients=[{}, {}])
    with pytest.raises(ConstraintError, match=rule):
        load_warehouse(spark, sources, location, NOW, tables=[DIM_PATIENT])
    assert Warehouse(spark, location).read(DIM_PATIENT).isEmpty()


def test_failed_dimension_blocks_only_dependent_tables(spark, location, monkeypatch):
    def failing_merge(*_):
        raise RuntimeError("made-up failure")

    sources = make_sources(spark)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up failure"
    ):
        patch.setattr("carehouse.plans.dimensions.merge_doctors", failing_merge)
        load_warehouse(spark, sources, location, NOW)
    stored_tables = Warehouse(spark, location).stored
    written_tables = {
        table for table in WAREHOUSE_TABLES if stored_tables[table].batches()
    }
    assert written_tables == {DIM_SPECIALTY, DIM_PATIENT, DIM_DATETIME, DIM_INSURANCE}
    resumed = StoredStarSchema(load_warehouse(spark, sources, location, NOW))
    assert to_multiset(resumed.bills, "appointmentid", "batch") == {(1, 1): 1}


def test_overlong_text_fails_entire_load_even_if_row_would_be_dropped(spark, location):
    sources = make_sources(
        spark,
        patients=[{"gender": "🙂"}, {"gender": "F "}],
        billing=[{}, {"doctorfullname": "Unknown", "status": "x" * 51}],
    )
    with pytest.raises(OverlongTextError, match="gender is longer than 1") as exc_info:
        load_warehouse(spark, sources, location, NOW)
    assert to_multiset(exc_info.value.findings) == Counter(
        [("patients", 2, "gender", 2, 1), ("billing", 2, "status", 51, 50)]
    )
    assert not any(
        Warehouse(spark, location).stored[t].batches() for t in WAREHOUSE_TABLES
    )
    assert (
        load_warehouse(spark, make_sources(spark), location, NOW)
        .read(FACT_BILLING)
        .count()
        == 1
    )


def test_overlong_text_fails_warehouse_write_and_check_command(spark, location):
    warehouse = Warehouse(spark, location)
    invalid_df = make_df(
        spark, DIM_PATIENT, {"patientid": 1, "fullname": "Pat", "gender": "unknown"}
    )
    with pytest.raises(Exception, match="gender is longer than 1"):
        warehouse.write(DIM_PATIENT, 1, invalid_df)
    assert not warehouse.stored[DIM_PATIENT].batches()

    warehouse.stored[DIM_PATIENT].write(1, invalid_df)
    with pytest.raises(ConstraintError, match="gender is longer than 1"):
        main(["check", location])


def test_allowing_specialty_backfills_rejected_rows_and_clears_audit(spark, location):
    rows_for_both_doctors = [{"doctorfullname": "Late"}, {}]
    sources = make_sources(
        spark,
        doctors=[{"fullname": "Late", "specialty": "Oncology"}, {}],
        appointments=rows_for_both_doctors,
        billing=rows_for_both_doctors,
        appointmentfeedback=rows_for_both_doctors,
    )
    load_warehouse(spark, sources, location, NOW)
    main(["allow", location, "Oncology"])
    warehouse = load_warehouse(spark, sources, location, NOW)

    stored = StoredStarSchema(warehouse)
    preview = PreviewStarSchema.for_warehouse(warehouse, sources, NOW)
    for fact_df in (stored.appointments, stored.bills, stored.ratings):
        assert to_multiset(fact_df, "appointmentid", "specialty", "batch") == Counter(
            [(1, "Oncology", 2), (2, "Cardiology", 1)]
        )
    assert to_multiset(doctors.scorecard(preview)) == to_multiset(
        doctors.scorecard(stored)
    )
    assert find_rejected_rows(preview.staging).isEmpty()


@pytest.mark.parametrize("reload", [ReloadMode.INCREMENTAL, ReloadMode.RECENT])
def test_join_inputs_are_pruned_to_new_bills_and_matching_appointments(
    spark, location, monkeypatch, reload
):
    appointment_rows = [
        {"appointmentdate": date(2023 + n % 3, 1, 1 + n // 3)} for n in range(60)
    ]
    load_warehouse(
        spark,
        make_sources(spark, appointments=appointment_rows, billing=appointment_rows),
        location,
        NOW,
    )
    captured = {}

    def spy_build_billing_facts(bills, dim_doctor, dim_datetime, appointments):
        captured.update(
            bills=to_multiset(bills, "billid"),
            bookings=to_multiset(appointments, "appointmentid"),
        )
        captured["plan"] = get_final_plan(appointments)
        return build_billing_facts(bills, dim_doctor, dim_datetime, appointments)

    monkeypatch.setitem(FACT_BUILDERS, FACT_BILLING, spy_build_billing_facts)
    new_bill = {"billid": 99, **appointment_rows[7]}
    bills_df = make_df(
        spark,
        BILLING,
        *(appointment_rows if reload is ReloadMode.INCREMENTAL else []),
        new_bill,
    )
    warehouse = load_warehouse(spark, {"billing": bills_df}, location, NOW, reload)

    assert (captured["bills"], captured["bookings"]) == ({99: 1}, {8: 1})
    assert re.search("BroadcastHashJoin .*LeftSemi", captured["plan"])
    year_filter_match = re.search(r"appointment_year#\d+ = 2024", captured["plan"])
    assert bool(year_filter_match) == (reload is ReloadMode.RECENT)
    assert to_multiset(
        StoredStarSchema(warehouse).bills.filter("batch = 2"), "appointmentid"
    ) == {8: 1}


def test_repair_matches_single_load_of_deduplicated_patients(
    spark, odd_sources, tmp_path
):
    load_warehouse(spark, odd_sources, f"{tmp_path}/inflated", NOW, ReloadMode.APPEND)
    duplicated = load_warehouse(
        spark, odd_sources, f"{tmp_path}/inflated", NOW, ReloadMode.APPEND
    )
    repaired = repair_duplicates(duplicated, f"{tmp_path}/repaired")
    deduplicated_patients_df = keep_first(
        odd_sources["patients"], ["fullname", "birthdate"], "patientid"
    )
    clean = load_warehouse(
        spark,
        {**odd_sources, "patients": deduplicated_patients_df},
        f"{tmp_path}/clean",
        NOW,
    )

    column_by_view = {
        "appointments": "status",
        "bills": "billid",
        "ratings": "feedbackid",
    }
    for view, view_column in column_by_view.items():
        actual_df, expected_df = (
            getattr(StoredStarSchema(warehouse), view)
            for warehouse in (repaired, clean)
        )
        columns = view_column, "patientid", "appointmentid"
        assert to_multiset(actual_df, *columns) == to_multiset(expected_df, *columns)
    before = read_warehouse_contents(duplicated)
    after = read_warehouse_contents(repaired)
    assert after[DIM_DOCTOR] == before[DIM_DOCTOR]
    assert after[DIM_INSURANCE].total() == clean.read(DIM_INSURANCE).count()
    assert all(
        {row[:2] for row in after[t]} <= {row[:2] for row in before[t]} for t in after
    )
    assert compute_foreign_key_coverage(repaired).filter("dangling_keys > 0").isEmpty()
    assert (
        read_warehouse_contents(repair_duplicates(repaired, f"{tmp_path}/again"))
        == after
    )
    with pytest.raises(ValueError, match="already holds"):
        repair_duplicates(duplicated, f"{tmp_path}/clean")


def test_dangling_keys_are_counted(spark, location):
    warehouse = Warehouse(spark, location)
    orphan_df = make_df(
        spark, FACT_BILLING, {"billid": 1, "doctor_id": 9, "billing_year": 2025}
    )
    warehouse.write(FACT_BILLING, 1, orphan_df)
    dangling_df = compute_foreign_key_coverage(warehouse).filter("dangling_keys > 0")
    assert to_multiset(dangling_df) == {("fact_billing", "doctor_id", 1, 0, 1): 1}
