"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, shiftright, spark_partition_id

from carehouse.model.operational import BILLING
from carehouse.operators.ordered import id_chunk, with_lag
from carehouse.operators.skew import skew_join
from carehouse.operators.versions import merge_scd2
from carehouse.queries import analytics, csv_loads, quality, reports
from tests.support import NOW, get_final_plan, override_conf

# Lower the thresholds so that small test tables behave like tables too large to broadcast.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "64",
}

LAZY_JOBS = [
    analytics.attendance_by_specialty,
    analytics.billing_by_insurer,
    analytics.care_episodes,
    analytics.doctor_billing_year_to_date,
    analytics.doctor_scorecard,
    analytics.medications_by_diagnosis,
    analytics.patient_cohort_retention,
    analytics.patient_summary,
    analytics.revenue_by_historic_specialty,
    analytics.revenue_rollup,
    analytics.top_doctors_by_specialty,
    csv_loads.csv_ignored_patient_changes,
    quality.bill_audit_sample,
    quality.billing_reconciliation,
    quality.duplicate_bills,
    quality.natural_key_duplicates,
    quality.orphan_references,
    quality.outlier_bills,
    reports.report_upcoming_appointments,
]


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with override_conf(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


@pytest.fixture
def hot_rows(spark):
    return spark.range(0, 90_000, numPartitions=12).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS k"
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS)
def test_no_python_udf_cross_join_single_partition_or_forced_broadcast(
    spark, odd_dir, job
):
    with override_conf(spark, LARGE_DATA_CONF):
        plan = get_physical_plan(job(spark, odd_dir))
    assert not re.findall(
        "EvalPython|Cartesian|NestedLoop|SinglePartition|BroadcastExchange", plan
    )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, hot_rows):
    key_counts_df = hot_rows.groupBy("k").count()

    def get_aggregation_plan(joined_df):
        return get_final_plan(
            joined_df.groupBy("k").agg(expr("sum(id * count)")).limit(1)
        )

    with override_conf(spark, LARGE_DATA_CONF):
        assert "skew=true" not in get_aggregation_plan(
            hot_rows.join(key_counts_df, "k")
        )
        assert "skew=true" in get_aggregation_plan(
            skew_join(hot_rows, key_counts_df, ["k"])
        )


def test_chunked_window_distributes_hot_key_across_tasks(spark, hot_rows):
    with override_conf(spark, LARGE_DATA_CONF):
        lagged_df = with_lag(
            hot_rows, "before", "id", ["k"], ["id"], [shiftright("id", 9)]
        )
        assert get_max_task_size(lagged_df, "before") < 90_000 / 20


def get_max_task_size(df, computed_col):
    task_stats = (
        df.groupBy(spark_partition_id()).agg(count("*"), F.max(computed_col)).collect()
    )
    return max(task[1] for task in task_stats)


def test_chunked_window_distributes_hot_key_with_sparse_ids(spark, hot_rows):
    sparse_df = hot_rows.withColumn("id", expr("id * id * 1000000"))
    with override_conf(spark, LARGE_DATA_CONF):
        lagged_df = with_lag(
            sparse_df, "before", "id", ["k"], ["id"], [id_chunk(sparse_df, "id")]
        )
        assert get_max_task_size(lagged_df, "before") < 90_000 / 20


def test_scd2_merge_distributes_hot_key_and_shuffles_small_batch_once(spark, hot_rows):
    changes_df = hot_rows.selectExpr(
        "id", "k", "id AS v", "DATE '2025-01-01' AS effective_date"
    )
    empty_df = changes_df.selectExpr(
        "*", "date(NULL) AS expiration_date", "true AS iscurrent"
    ).limit(0)
    with override_conf(spark, LARGE_DATA_CONF):
        skewed_merge_df = merge_scd2(
            empty_df, changes_df.filter("k = 0"), ["k"], ["v"], "id", changes_df
        )
        assert get_max_task_size(skewed_merge_df, "expiration_date") < 90_000 / 20
        small_merge_df = merge_scd2(
            empty_df, changes_df.filter("id < 100"), ["k"], ["v"], "id"
        )
        assert get_physical_plan(small_merge_df).count("Exchange") == 1


def test_cleansing_filters_are_pushed_down_to_scan(spark, odd_dir):
    plan = get_physical_plan(
        analytics.build_preview_star(spark, odd_dir, NOW).staging.bills.select(
            BILLING.id
        )
    )
    assert "Or(GreaterThanOrEqual(billingdate,2024-06-01),IsNull(billingdate))" in plan
    assert "Or(GreaterThanOrEqual(amount,0.00),IsNull(amount))" in plan
    assert (
        "ReadSchema: struct<billid:bigint,amount:decimal(10,2),billingdate:date>"
        in plan
    )


def test_billing_report_prunes_partitions_and_columns(spark, odd_dir):
    plan = get_physical_plan(reports.report_billing_by_doctor(spark, odd_dir))
    assert re.search(r"PartitionFilters: \[[^]]*billing_year#\d+ = 2025", plan)
    assert "ReadSchema: struct<doctor_id:bigint,amount:decimal(10,2)>" in plan


def test_csv_validation_parses_each_record_once_without_shuffle(spark, odd_dir):
    plan = get_physical_plan(csv_loads.csv_validation_errors(spark, odd_dir))
    assert plan.count("regexp_extract_all") == 1 and "Exchange" not in plan
