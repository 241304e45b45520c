import re
from collections import Counter
from datetime import date

import pytest

from carehouse.model.operational import (
    APPOINTMENTS,
    BILLING,
    DOCTORS,
    FEEDBACK,
    INSURANCE,
    MEDICAL_RECORDS,
    OPERATIONAL_TABLES,
    PATIENTS,
    PRESCRIPTIONS,
)
from carehouse.model.warehouse import DEFAULT_SPECIALTIES
from carehouse.plans.synthetic import SyntheticDataGenerator, ParentKeys
from carehouse.quality.source_checks import FOREIGN_KEYS
from carehouse.queries import synthetic
from carehouse.sources.parquet import read_table
from tests.support import NOW, to_multiset, make_df, read_rows

TODAY = NOW.date()


@pytest.fixture
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def get_generated_rows(all_rows, table, data_dir):
    """Return a table's synthetic rows, asserting they are numbered 1 to the source row count."""
    rows = [row for row in all_rows if row.table_name == table.name]
    assert sorted(row.row_no for row in rows) == list(
        range(1, len(read_rows(data_dir, table)) + 1)
    )
    return rows


def get_sampled_parents(parent_ids, table, data_dir):
    """Return the parent row for each ID, asserting about half are below the median parent ID."""
    parents_by_id = {row[table.id]: row for row in read_rows(data_dir, table)}
    median_id = sorted(parents_by_id)[len(parents_by_id) // 2]
    assert 0.43 <= sum(i < median_id for i in parent_ids) / len(parent_ids) <= 0.57
    return [parents_by_id[i] for i in parent_ids]


def test_people_have_uniform_category_distribution_and_adult_ages(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    people = synthetic.synthesize_people(spark, data_dir).collect()
    doctors = get_generated_rows(people, DOCTORS, data_dir)
    patients = get_generated_rows(people, PATIENTS, data_dir)
    for rows, column, values in (
        (doctors, "specialty", DEFAULT_SPECIALTIES),
        (patients, "gender", "MF"),
    ):
        proportions = {
            value: n / len(rows)
            for value, n in Counter(row[column] for row in rows).items()
        }
        assert proportions == pytest.approx(
            dict.fromkeys(values, 1 / len(values)), abs=0.06
        )
    assert all(
        date(1934, 6, 1) <= row.birthdate <= date(2007, 5, 31) for row in patients
    )
    assert all(row.address and row.specialty is None for row in patients)
    assert {(row.birthdate, row.gender, row.address) for row in doctors} == {
        (None, None, None)
    }


def test_encounters_copy_doctor_and_patient_attributes(spark, data_dir):
    encounters = synthetic.synthesize_encounters(spark, data_dir).collect()
    for table in (APPOINTMENTS, MEDICAL_RECORDS):
        rows = get_generated_rows(encounters, table, data_dir)
        doctors = get_sampled_parents([row.doctorid for row in rows], DOCTORS, data_dir)
        patients = get_sampled_parents(
            [row.patientid for row in rows], PATIENTS, data_dir
        )
        assert [
            (r.doctorfullname, r.patientfullname, r.patientbirthdate) for r in rows
        ] == [
            (d["fullname"], p["fullname"], p["birthdate"])
            for d, p in zip(doctors, patients)
        ]
        event_dates = {row.event_date for row in rows}
        assert (min(event_dates), max(event_dates)) == (date(2025, 1, 1), TODAY)


def test_dependent_rows_copy_parent_natural_key(spark, data_dir):
    child_rows = synthetic.synthesize_dependent_rows(spark, data_dir).collect()
    for table, parent_table, key_columns in (
        (BILLING, APPOINTMENTS, APPOINTMENTS.natural_key),
        (
            FEEDBACK,
            APPOINTMENTS,
            ("patientfullname", None, "doctorfullname", "appointmentdate"),
        ),
        (PRESCRIPTIONS, MEDICAL_RECORDS, MEDICAL_RECORDS.natural_key),
        (INSURANCE, PATIENTS, ("fullname", "birthdate", None, None)),
    ):
        rows = get_generated_rows(child_rows, table, data_dir)
        parents = get_sampled_parents(
            [row.parent_id for row in rows], parent_table, data_dir
        )
        assert [row[3:7] for row in rows] == [
            tuple(map(parent.get, key_columns)) for parent in parents
        ]
        assert all(
            100 <= r.amount <= 500 if table is BILLING else r.amount is None
            for r in rows
        )
        assert {row.rating for row in rows} == (
            {1, 2, 3, 4, 5} if table is FEEDBACK else {None}
        )


def test_output_depends_on_seed_but_not_on_partitioning(spark, odd_dir):
    appointments_df = read_table(spark, odd_dir, APPOINTMENTS)
    single_partition_keys, multi_partition_keys = (
        ParentKeys.of(appointments_df.repartition(n), APPOINTMENTS) for n in (1, 7)
    )
    bills = to_multiset(
        SyntheticDataGenerator(spark, 1, TODAY).bills(200, single_partition_keys)
    )
    assert bills == to_multiset(
        SyntheticDataGenerator(spark, 1, TODAY).bills(200, multi_partition_keys)
    )
    assert bills != to_multiset(
        SyntheticDataGenerator(spark, 2, TODAY).bills(200, single_partition_keys)
    )


def test_empty_parent_table_generates_no_child_rows(spark):
    empty_keys = ParentKeys.of(make_df(spark, PATIENTS), PATIENTS)
    assert (
        SyntheticDataGenerator(spark, 1, TODAY).policies(10, empty_keys).collect() == []
    )


def test_full_dataset_satisfies_row_counts_constraints_and_foreign_keys(spark):
    row_counts = {table.name: 40 + n for n, table in enumerate(OPERATIONAL_TABLES)}
    rows_by_table = {
        name: df.collect()
        for name, df in SyntheticDataGenerator(spark, 3, TODAY)
        .hospital(row_counts)
        .items()
    }
    assert {name: len(rows) for name, rows in rows_by_table.items()} == row_counts
    for table in OPERATIONAL_TABLES:
        for field in table.fields:
            values = [row[field.name] for row in rows_by_table[table.name]]
            assert all(
                value and len(str(value)) <= (field.max_length or 200)
                for value in values
            )
    for child, child_columns, parent, parent_columns in FOREIGN_KEYS:
        parent_keys = {
            tuple(row[name] for name in parent_columns)
            for row in rows_by_table[parent.name]
        }
        assert {
            tuple(row[name] for name in child_columns)
            for row in rows_by_table[child.name]
        } <= parent_keys
    assert all(
        re.fullmatch(r"[A-Za-z]{2}-\d{5}-\d{4}", r.policynumber)
        for r in rows_by_table[INSURANCE.name]
    )
