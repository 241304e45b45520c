import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit

from carehouse.operators.keys import assign_keys, number_rows
from tests.support import to_multiset, get_final_plan, override_conf


@pytest.fixture(autouse=True)
def several_partitions(spark):
    with override_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_assigned_keys_are_unique_above_offset_and_independent_of_partitioning(spark):
    df = spark.range(150_000)
    single_partition_df = assign_keys(df.repartition(1), "key", ["id"], above=2**40)
    multi_partition_df = assign_keys(df.repartition(7), "key", ["id"], above=2**40)
    distinct_count, min_key = single_partition_df.agg(
        count_distinct("key"), F.min("key")
    ).first()
    assert distinct_count == 150_000 and min_key > 2**40
    assert single_partition_df.exceptAll(multi_partition_df).isEmpty()


def test_duplicate_rows_get_distinct_keys(spark):
    keys = to_multiset(
        assign_keys(spark.range(5).select(lit(1).alias("id")), "key", ["id"]), "key"
    )
    assert len(keys) == 5


def test_row_numbers_are_consecutive_regardless_of_id_distribution(spark):
    ids = [-(2**62), -1, *range(0, 600, 3), 2**33, 2**62]
    df = spark.createDataFrame([(i,) for i in reversed(ids)], "id long").repartition(5)
    numbered_df = number_rows(df, "n", ["id"], above=10)
    assert dict(numbered_df.collect()) == {i: n for n, i in enumerate(ids, start=11)}
    assert "SinglePartition" not in get_final_plan(numbered_df)


def test_row_numbers_restart_within_each_group(spark):
    df = spark.range(300).selectExpr("id", "if(id < 250, 'large', 'small') AS part")
    numbered_df = number_rows(df, "n", ["id"], within=["part"])
    assert dict(numbered_df.select("id", "n").collect()) == {
        i: i + 1 if i < 250 else i - 249 for i in range(300)
    }


@pytest.mark.parametrize("issue", [assign_keys, number_rows])
def test_keys_are_stable_when_shuffle_output_is_lost(spark, issue):
    keyed_df = issue(spark.range(20_000).repartition(5), "key", ["id"])
    expected = to_multiset(keyed_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert to_multiset(keyed_df) == expected


def test_number_rows_handles_empty_input(spark):
    assert number_rows(spark.range(0), "n", ["id"]).collect() == []
