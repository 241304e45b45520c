"""Tests that jobs avoid unnecessary data movement. All names, texts and records are synthetic."""

import random
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from carehouse.model.operational import BILLING, CSV_RECORDS, DOCTORS
from carehouse.model.warehouse import DIM_APPOINTMENT, DIM_PATIENT, FACT_SATISFACTION
from carehouse.operators import graphs, sieve
from carehouse.operators.keys import number_records, number_rows
from carehouse.operators.skew import skew_join
from carehouse.plans.repair import repair_duplicates
from carehouse.plans.star import StoredStarSchema
from carehouse.plans.warehouse import Warehouse
from carehouse.plans.warehouse_load import ReloadMode, load_warehouse
from carehouse.sources.folders import Folder
from tests.support import (
    NOW,
    VISIT_DATE,
    to_multiset,
    make_df,
    make_sources,
    override_conf,
    measure_shuffle_write,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def make_incompressible_texts(count, length):
    """Generate distinct random strings that shuffle compression cannot shrink."""
    rng = random.Random(1)
    return [rng.randbytes(length // 2).hex() for _ in range(count)]


@pytest.mark.parametrize(
    "most_words, most_rows", [(sieve.MOST_WORDS, 2_000), (4, 50_000)]
)
def test_bloom_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, most_words, most_rows
):
    monkeypatch.setattr(sieve, "MOST_WORDS", most_words)
    candidates = to_multiset(
        sieve.bloom_prefilter(spark.range(50_000), spark.range(0, 50_000, 50), ["id"])
    )
    assert all(candidates[key] == 1 for key in range(0, 50_000, 50))
    assert candidates.total() <= most_rows


def test_number_records_matches_number_rows_with_gaps_duplicates_and_null_filenames(
    spark,
):
    numbers_by_file = {
        "unbroken": range(65_400, 65_700),
        "gaps": range(-70, 200, 3),
        "a repeat that hides a gap": [1, 2, 2, 4],
        None: [3, 4, 5],
    }
    records = [
        (part, file, n)
        for part in "ab"
        for file, numbers in numbers_by_file.items()
        for n in numbers
    ]
    df = spark.createDataFrame(
        [(*record, -tiebreaker) for tiebreaker, record in enumerate(records)],
        "part string, file string, n int, tie long",
    )
    expected_df = number_rows(df, "place", ["file", "n", "tie"], within=["part"])
    numbered_df = number_records(df, "place", ["part"], ["file"], ["n", "tie"])
    assert to_multiset(numbered_df) == to_multiset(expected_df, *numbered_df.columns)


def test_rerun_does_not_shuffle_text_of_loaded_rows(spark, location):
    feedback = [{"comments": text} for text in make_incompressible_texts(200, 10_000)]
    load_warehouse(
        spark, make_sources(spark, appointmentfeedback=feedback[:-1]), location, NOW
    )
    sources = make_sources(spark, appointmentfeedback=feedback)

    def rerun():
        load_warehouse(spark, sources, location, NOW, tables=[FACT_SATISFACTION])

    with override_conf(spark, NO_BROADCAST_CONF):
        assert measure_shuffle_write(spark, rerun) < 200 * 10_000 / 10
    assert to_multiset(Warehouse(spark, location).read(FACT_SATISFACTION), "batch") == {
        1: 199,
        2: 1,
    }


def test_repair_does_not_shuffle_text_of_dropped_duplicates(spark, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/inflated")
    warehouse.write(
        DIM_PATIENT, 1, make_df(spark, DIM_PATIENT, {"patientid": 1, "fullname": "Pat"})
    )
    base_row = {"appointmentid": 1, "patient_id": 1, "appointment_year": 2025}
    duplicates = [
        {**base_row, "doctor_fullname": text}
        for text in make_incompressible_texts(200, 10_000)
    ]
    warehouse.write(DIM_APPOINTMENT, 1, make_df(spark, DIM_APPOINTMENT, *duplicates))
    with override_conf(spark, NO_BROADCAST_CONF):
        shuffle_bytes = measure_shuffle_write(
            spark, lambda: repair_duplicates(warehouse, f"{tmp_path}/repaired")
        )
    assert shuffle_bytes < 200 * 10_000 / 10
    repaired_df = Warehouse(spark, f"{tmp_path}/repaired").read(DIM_APPOINTMENT)
    assert to_multiset(repaired_df, "appointment_id", "patient_id") == {(1, 1): 1}


def make_memberships(spark, names):
    rng = random.Random(3)
    rows = [
        (name, group)
        for group in range(60)
        for name in rng.sample(names, 2 + group % 3)
    ]
    return spark.createDataFrame(rows, "node string, group long")


def test_community_detection_does_not_shuffle_names_every_iteration(spark):
    memberships_df = make_memberships(spark, make_incompressible_texts(20, 40_000))
    shuffle_bytes = measure_shuffle_write(
        spark, lambda: graphs.affiliation_communities(memberships_df).collect()
    )
    assert shuffle_bytes < 3 * memberships_df.count() * 40_000


def test_incremental_votes_and_large_group_handling_give_same_communities(
    spark, monkeypatch
):
    memberships_df = make_memberships(spark, make_incompressible_texts(20, 8))
    monkeypatch.setattr(graphs, "FEW_MOVES", 0)
    full_recount_result = to_multiset(graphs.affiliation_communities(memberships_df))
    monkeypatch.setattr(graphs, "FEW_MOVES", 2)
    monkeypatch.setattr(graphs, "SMALL_GROUP", 3)
    assert (
        to_multiset(graphs.affiliation_communities(memberships_df))
        == full_recount_result
    )


def test_folder_listing_avoids_per_file_jvm_calls(spark, tmp_path, monkeypatch):
    filenames = sorted(f"file {n} %+é.csv" for n in range(500))
    for filename in [*filenames, "_SUCCESS"]:
        (tmp_path / filename).touch()
    folder, calls = Folder(spark, str(tmp_path)), []
    client = spark.sparkContext._gateway._gateway_client
    original_send_command = client.send_command

    def spy_send_command(command, *args, **kwargs):
        calls.append(command.startswith("c\n"))
        return original_send_command(command, *args, **kwargs)

    monkeypatch.setattr(client, "send_command", spy_send_command)
    assert folder.files() == filenames
    assert 0 < sum(calls) < 50


def count_shuffled_rows_for_one_bill(spark, location, reload_mode):
    """Count the rows shuffled when loading one bill for the first of 5,000 stored appointments."""
    appointments = [
        {"appointmentdate": VISIT_DATE - timedelta(n % 1_000)} for n in range(5_000)
    ]
    load_warehouse(spark, make_sources(spark, appointments=appointments), location, NOW)
    billing_sources = {"billing": make_df(spark, BILLING, {"billid": 99})}
    with override_conf(spark, NO_BROADCAST_CONF):
        shuffled_row_count = measure_shuffle_write(
            spark,
            lambda: load_warehouse(spark, billing_sources, location, NOW, reload_mode),
            "Records",
        )
    bills_df = StoredStarSchema(Warehouse(spark, location)).bills
    assert to_multiset(bills_df.filter("batch = 2"), "billid", "appointmentid") == {
        (99, 1): 1
    }
    return shuffled_row_count


def test_append_load_shuffles_only_appointments_matching_its_bills(spark, location):
    assert count_shuffled_rows_for_one_bill(spark, location, ReloadMode.APPEND) < 2_500


def make_large_doctors_df(spark):
    columns = [f"string(id) AS {name}" for name in DOCTORS.field_names]
    return spark.range(50_000).selectExpr("id AS doctorid", *columns)


def make_existing_and_new_doctor_records(spark):
    file_metadata = {
        "delivered": date(2025, 5, 1),
        "tablename": "doctors",
        "filename": "a.csv",
    }
    records = enumerate(["header", "7,,,", "New,,,"])
    return make_df(
        spark,
        CSV_RECORDS,
        *({**file_metadata, "recordno": n, "rawtext": text} for n, text in records),
    )


def test_incremental_load_shuffles_only_appointments_matching_new_bills(
    spark, location
):
    assert (
        count_shuffled_rows_for_one_bill(spark, location, ReloadMode.INCREMENTAL)
        < 2_500
    )


def test_rows_of_rejected_doctors_are_not_shuffled_until_specialty_is_allowed(
    spark, location
):
    feedback = [
        {"doctorfullname": "Late", "comments": text}
        for text in make_incompressible_texts(200, 10_000)
    ]
    doctors = [{}, {"fullname": "Late", "specialty": "Oncology"}]
    sources = make_sources(spark, doctors=doctors, appointmentfeedback=feedback)
    warehouse = load_warehouse(spark, sources, location, NOW)

    def rerun():
        load_warehouse(spark, sources, location, NOW, tables=[FACT_SATISFACTION])

    with override_conf(spark, NO_BROADCAST_CONF):
        assert measure_shuffle_write(spark, rerun) < 200 * 10_000 / 10
    warehouse.allow_specialties(["Oncology"])
    load_warehouse(spark, sources, location, NOW)
    assert to_multiset(warehouse.read(FACT_SATISFACTION), "batch") == {3: 200}


def test_skew_join_adds_little_shuffle_overhead_over_plain_join(spark):
    df = spark.range(100_000).selectExpr("xxhash64(id) AS k")
    with override_conf(spark, NO_BROADCAST_CONF):
        plain_join_bytes = measure_shuffle_write(spark, df.join(df, "k").count)
        assert (
            measure_shuffle_write(spark, skew_join(df, df, ["k"]).count)
            < 1.3 * plain_join_bytes
        )
