"""Test that streaming jobs match the batch result regardless of arrival order and restarts."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from carehouse.model.operational import (
    APPOINTMENTS,
    BILLING,
    DOCTOR_EXTRACTS,
    DOCTORS,
    FEEDBACK,
    PATIENTS,
    VISIT_KEY,
)
from carehouse.model.warehouse import DIM_DOCTOR, FACT_BILLING
from carehouse.plans.star import PreviewStarSchema, StoredStarSchema
from carehouse.plans.warehouse import Warehouse
from carehouse.plans.warehouse_load import load_warehouse
from carehouse.queries.analytics import build_preview_star
from carehouse.queries.sql import get_expected_sql, with_shared_views
from carehouse.sources.parquet import read_tables
from carehouse.streaming import loads, memory
from carehouse.streaming.feeds import read_feed
from carehouse.streaming.live_reports import (
    SPECIALTY_RATINGS,
    LiveBilling,
    LiveSatisfaction,
    LiveWorkload,
)
from carehouse.streaming.matching import VisitBillMatcher
from tests.odd_tables import EXTRACT_DATES
from tests.support import (
    NOW,
    assert_matches_sql,
    to_multiset,
    fill_defaults,
    make_df,
    make_sources,
    read_rows,
    write_parquet,
)


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a function that writes rows to landing directories and runs a streaming job on them.

    With `crash`, the job fails after writing a micro-batch but before committing it,
    and is then restarted.
    """
    file_numbers = count()
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise OSError("lost before the commit")

        return original_foreach_batch(writer, process_then_fail)

    def run(start_job, rows_by_table, crash=False):
        streams = []
        for table, rows in rows_by_table.items():
            landing_dir = tmp_path / table.name
            landing_dir.mkdir(exist_ok=True)
            write_parquet(landing_dir / f"{next(file_numbers)}.parquet", table, rows)
            streams.append(read_feed(spark, str(landing_dir), table))
        if crash:
            with monkeypatch.context() as patch:
                patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
                with pytest.raises(
                    StreamingQueryException, match="lost before the commit"
                ):
                    start_job(*streams).awaitTermination()
        start_job(*streams).awaitTermination()

    return run


def test_doctor_extract_stream_builds_scd2_history(spark, location, deliver):
    first, second, third = EXTRACT_DATES
    extracts = fill_defaults(
        DOCTOR_EXTRACTS,
        [
            {
                "extractdate": first,
                "specialty": "Neurology",
                "phone": "not the last row",
            },
            {"extractdate": first, "phone": "1"},
            {"extractdate": first, "fullname": "Gone"},
            {"extractdate": second, "phone": "2"},
            {"extractdate": second, "fullname": "Gone", "email": None},
            {"extractdate": third, "phone": "1"},
        ],
    )
    for rows, crash in ((extracts[:3], False), (extracts[3:], True)):
        deliver(
            lambda stream_df: loads.start_doctor_extract_stream(stream_df, location),
            {DOCTOR_EXTRACTS: rows},
            crash,
        )
    versions_df = Warehouse(spark, location).read(DIM_DOCTOR)
    assert to_multiset(
        versions_df, "fullname", "phone", *DIM_DOCTOR.columns[-3:]
    ) == Counter(
        [
            ("Doc", "1", first, second, False),
            ("Doc", "2", second, third, False),
            ("Doc", "1", third, None, True),
            ("Gone", "000", first, None, True),
        ]
    )


def test_billing_stream_matches_batch_fact_load(
    spark, odd_dir, location, deliver, monkeypatch
):
    monkeypatch.setattr("carehouse.sources.stored.FAN_IN", 2)
    dimension_sources = read_tables(spark, odd_dir, [DOCTORS, PATIENTS, APPOINTMENTS])
    warehouse = load_warehouse(spark, dimension_sources, location, NOW)
    bills = read_rows(odd_dir, BILLING)
    for rows, crash in ((bills[:400], True), (bills[400:], False)):
        deliver(
            lambda stream_df: loads.start_billing_stream(stream_df, location, NOW),
            {BILLING: rows},
            crash,
        )
    columns = ["billid", "patientid", "appointmentid", "amount"]
    facts_df = StoredStarSchema(warehouse).bills.select("billing_id", *columns)
    expected_sql = (
        f"SELECT {', '.join(columns)} FROM ({get_expected_sql('fact_billing_load')})"
    )
    assert_matches_sql(facts_df, odd_dir, expected_sql, generated_key="billing_id")
    assert any(
        "/_merged/" in file for file in warehouse.read(FACT_BILLING).inputFiles()
    )


def test_live_billing_totals_match_batch_report(spark, odd_dir, location, deliver):
    star = build_preview_star(spark, odd_dir, NOW)
    bills = read_rows(odd_dir, BILLING)
    for rows, crash in (
        (bills[:20], False),
        (bills[20:680], True),
        (bills[680:], False),
    ):
        deliver(
            lambda stream_df: LiveBilling(spark, location).follow(stream_df, star),
            {BILLING: rows},
            crash,
        )
    totals_df = LiveBilling(spark, location).read()
    billing_df = totals_df.select("doctor_name", "total_billing")
    assert_matches_sql(
        billing_df, odd_dir, get_expected_sql("report_billing_by_doctor")
    )
    current_year_df = star.bills.filter("year(billing_date) = 2025")
    expected_df = current_year_df.groupBy("doctor_name").agg(
        F.sum("fact_rows"), F.max("billing_date")
    )
    assert to_multiset(totals_df.drop("total_billing")) == to_multiset(expected_df)


def test_live_mean_ratings_match_batch_report(spark, odd_dir, location, deliver):
    star = build_preview_star(spark, odd_dir, NOW)
    feedback = read_rows(odd_dir, FEEDBACK)
    report = LiveSatisfaction(spark, location)
    for rows, crash in ((feedback[:300], False), (feedback[300:], True)):
        deliver(
            lambda stream_df: report.follow(stream_df, star), {FEEDBACK: rows}, crash
        )
    means_df = report.read().drop("ratings")
    assert_matches_sql(
        means_df, odd_dir, get_expected_sql("report_satisfaction_by_specialty")
    )
    counts_sql = """SELECT specialty, count(rating) AS ratings FROM satisfaction_facts
        WHERE specialty IS NOT NULL GROUP BY specialty"""
    assert_matches_sql(
        report.read().drop("avg_rating"), odd_dir, with_shared_views(counts_sql)
    )


def test_live_reports_use_warehouse_specialty_allowlist(
    spark, tmp_path, location, deliver
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.allow_specialties(["Oncology"])
    sources = make_sources(spark, doctors=[{"specialty": "Oncology"}])
    star = PreviewStarSchema.for_warehouse(warehouse, sources, NOW)
    report = LiveSatisfaction(spark, location)
    deliver(
        lambda stream_df: report.follow(stream_df, star),
        {FEEDBACK: fill_defaults(FEEDBACK, [{}])},
    )
    assert to_multiset(report.read(), "specialty", "ratings") == {("Oncology", 1): 1}


def test_live_workload_counts_weekly_bookings_and_distinct_visits(
    spark, odd_dir, location, deliver
):
    appointments = read_rows(odd_dir, APPOINTMENTS)
    weekly_visits = defaultdict(list)
    for row in appointments:
        doctor = row["doctorfullname"]
        day = row["appointmentdate"]
        if doctor is not None and day is not None:
            visit_key = tuple(row[name] for name in VISIT_KEY)
            week_start = day - timedelta(day.weekday())
            weekly_visits[doctor, week_start].append(
                row["appointmentid"] if None in visit_key else visit_key
            )

    report = LiveWorkload(spark, location)
    for start in (0, 250, 500):
        deliver(
            report.follow,
            {APPOINTMENTS: appointments[start : start + 250]},
            crash=start == 250,
        )
    assert to_multiset(report.read()) == Counter(
        (*k, len(v), len(set(v))) for k, v in weekly_visits.items()
    )


def test_visit_bill_matcher_joins_out_of_order_streams(
    spark, odd_dir, location, deliver
):
    appointments = read_rows(odd_dir, APPOINTMENTS)
    bills = read_rows(odd_dir, BILLING)
    expected = Counter(
        (visit["appointmentid"], bill["billid"], delay_days, bill["amount"])
        for bill in bills
        if all(bill[name] is not None for name in (*VISIT_KEY, "billingdate"))
        and 0
        <= (delay_days := (bill["billingdate"] - bill["appointmentdate"]).days)
        <= 30
        for visit in appointments
        if all(visit[name] == bill[name] for name in VISIT_KEY)
    )

    matcher = VisitBillMatcher(spark, location)
    deliver(matcher.follow, {APPOINTMENTS: [], BILLING: bills[:250]})
    deliver(
        matcher.follow,
        {APPOINTMENTS: appointments[:400], BILLING: bills[250:500]},
        crash=True,
    )
    deliver(matcher.follow, {APPOINTMENTS: appointments[400:], BILLING: bills[500:]})
    assert expected and to_multiset(matcher.read()) == expected


def test_running_stream_processes_one_file_per_micro_batch(spark, tmp_path, location):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for file_number, row in enumerate(fill_defaults(APPOINTMENTS, [{}, {}])):
        write_parquet(landing_dir / f"{file_number}.parquet", APPOINTMENTS, [row])
    report = LiveWorkload(spark, location)
    stream_df = read_feed(spark, str(landing_dir), APPOINTMENTS, files_per_batch=1)
    query = report.follow(stream_df, every="200 milliseconds")
    try:
        query.processAllAvailable()
        assert query.isActive and query.lastProgress.batchId >= 1
    finally:
        query.stop()
    assert to_multiset(report.read(), "bookings", "visits") == {(2, 1): 1}


def test_running_totals_store_only_changed_keys_between_snapshots(
    spark, location, monkeypatch
):
    monkeypatch.setattr(memory, "BATCHES_PER_FULL_COPY", 3)
    totals = memory.RunningTotals(spark, location, SPECIALTY_RATINGS)
    for batch_id, specialty in enumerate("abaca"):
        totals.add(
            batch_id,
            spark.createDataFrame([(specialty, 1, None)], SPECIALTY_RATINGS.schema),
        )
    assert to_multiset(totals.read_batches(totals.batches()), "batch") == {
        0: 1,
        1: 1,
        2: 1,
        3: 3,
        4: 1,
    }
    assert to_multiset(totals.read()) == Counter(
        [("a", 3, None), ("b", 1, None), ("c", 1, None)]
    )


def test_state_store_reads_bounded_number_of_files(spark, location):
    state_store = memory.MonthlyStateStore(
        spark, location, APPOINTMENTS, "appointmentdate"
    )
    march_df = make_df(spark, APPOINTMENTS, {})
    file_counts = []
    for batch_id in range(24):
        rows = [{"appointmentid": batch_id}, {"appointmentdate": date(1, 1, 1)}]
        assert (
            state_store.record(batch_id, make_df(spark, APPOINTMENTS, *rows)).count()
            == 2
        )
        file_counts.append(len(state_store.earlier(batch_id, march_df).inputFiles()))
    assert max(file_counts) <= memory.PARTS_PER_COMPACTION + 2
    assert to_multiset(state_store.earlier(23, march_df), "appointmentid") == Counter(
        range(23)
    )
