import os
from collections import Counter
from types import SimpleNamespace

import pytest

from carehouse.model.operational import DOCTORS
from carehouse.model.spec import Table, integer
from carehouse.sources import stored
from carehouse.sources.folders import Folder, get_shared_folder
from carehouse.sources.stored import CompactingTable, SnapshotTable, StoredTable
from tests.support import to_multiset, make_df

YEAR_PARTITIONED_TABLE = Table(
    "yearly", (integer("year"),), id="id", partition_by=("year",)
)


def test_batch_writes_are_idempotent_and_reads_are_snapshot_isolated(spark, location):
    table = StoredTable(spark, location, DOCTORS)
    assert table.read().collect() == [] and table.highest_id() == 0
    table.write(1, make_df(spark, DOCTORS, {"doctorid": 5}))
    snapshot_df = table.read()
    table.write(1, make_df(spark, DOCTORS, {"doctorid": 6}))
    table.write(2, make_df(spark, DOCTORS, {"doctorid": 7}))
    table.write(10, make_df(spark, DOCTORS))

    assert table.batches() == [1, 2, 10] and table.highest_id() == 7
    assert to_multiset(snapshot_df, "doctorid") == {5: 1}
    assert to_multiset(spark.read.parquet(table.folder.path), "doctorid", "batch") == {
        (5, 1): 1,
        (7, 2): 1,
    }


def test_small_batches_are_compacted_into_fewer_files(spark, location, monkeypatch):
    monkeypatch.setattr(stored, "FAN_IN", 2)
    table = CompactingTable(spark, location, YEAR_PARTITIONED_TABLE)
    expected = Counter()
    for batch_id in range(1, 10):
        table.write(
            batch_id,
            make_df(spark, YEAR_PARTITIONED_TABLE, {"id": batch_id, "year": 2025}),
        )
        expected[batch_id, 2025, batch_id] = 1
        assert to_multiset(table.read(), "id", "year", "batch") == expected
        assert len(table.read().inputFiles()) == batch_id.bit_count()
    table.register("merging")
    for df in (spark.read.parquet(table.folder.path), spark.table("merging.yearly")):
        assert to_multiset(df, "id", "year", "batch") == expected


def test_compaction_preserves_empty_and_late_batches(spark, location, monkeypatch):
    monkeypatch.setattr(stored, "FAN_IN", 2)
    table = CompactingTable(spark, location, YEAR_PARTITIONED_TABLE)
    table.write(1, make_df(spark, YEAR_PARTITIONED_TABLE, {"id": 7, "year": None}))
    columns = table.read().columns
    for batch_id in (3, 4, 5, 6, 7):
        table.write(batch_id, make_df(spark, YEAR_PARTITIONED_TABLE))
    assert table.highest_id() == 7 and table.read().columns == columns
    table.write(2, make_df(spark, YEAR_PARTITIONED_TABLE, {"id": 8, "year": 2024}))
    assert to_multiset(table.read(), "id", "year", "batch") == {
        (7, None, 1): 1,
        (8, 2024, 2): 1,
    }


def test_compaction_skips_large_batches(spark, location, monkeypatch):
    monkeypatch.setattr(stored, "FAN_IN", 2)
    monkeypatch.setattr(stored, "SMALL_PART_BYTES", 10_000)
    table = CompactingTable(spark, location, YEAR_PARTITIONED_TABLE)
    table.write(1, spark.range(-50_000, 0).selectExpr("id", "2025 AS year"))
    initial_files = set(table.read().inputFiles())
    for batch_id in (2, 3):
        table.write(
            batch_id,
            make_df(spark, YEAR_PARTITIONED_TABLE, {"id": batch_id, "year": 2025}),
        )
    assert len(initial_files.symmetric_difference(table.read().inputFiles())) == 1
    assert table.read().count() == 50_002


def test_snapshot_table_reads_latest_batch(spark, location):
    table = SnapshotTable(spark, location, DOCTORS)
    table.write(1, make_df(spark, DOCTORS, {"phone": "old"}))
    table.write(2, make_df(spark, DOCTORS, {"phone": "new"}))
    assert to_multiset(table.read(), "phone") == {"new": 1}


def test_table_with_relative_path_can_be_registered(spark, location):
    table = StoredTable(spark, os.path.relpath(f"{location}/ward 7"), DOCTORS)
    table.write(1, make_df(spark, DOCTORS, {}))
    table.register("relative")
    assert (
        to_multiset(spark.table("relative.doctors")) == to_multiset(table.read()) != {}
    )


def test_rename_fails_if_destination_exists(spark, tmp_path):
    (tmp_path / "old").mkdir()
    (tmp_path / "new").mkdir()
    with pytest.raises(OSError):
        Folder(spark, str(tmp_path)).rename("old", "new")


def make_fake_cluster_session(conf):
    """Return a stub SparkSession that reports YARN as its master."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        get_shared_folder(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///s"})
        )
        == "hdfs:///s"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_cluster_session({}))
