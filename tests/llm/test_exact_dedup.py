from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import unhex

from carehouse.llm import queries
from carehouse.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from carehouse.llm.sql import EXACT_DUPLICATE_GROUPS_SQL
from tests.llm.support import assert_same_as_sql, corpus
from tests.support import to_multiset, get_final_plan

DECISION_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_duplicate_groups_match_reference_sql(spark, sample_dir):
    groups = queries.exact_copy_groups(spark, sample_dir)
    assert_same_as_sql(groups, sample_dir, "documents", EXACT_DUPLICATE_GROUPS_SQL)


def test_later_batches_are_deduplicated_against_persisted_index(spark, location):
    first_batch = corpus(spark, [(1, "Old"), (2, "old"), (3, "É")])
    second_batch = corpus(spark, [(9, "OLD"), (3, "É"), (4, "é"), (5, "é")])
    DigestIndex(spark, location, buckets=3).add(first_batch)
    spark.sql(f"DROP TABLE {DigestIndex(spark, location).table}")

    index = DigestIndex(spark, location, buckets=50)
    expected = Counter(
        [(9, 2, 1, False), (3, 3, 1, False), (4, 5, 2, False), (5, 5, 2, True)]
    )
    assert to_multiset(index.add(second_batch), *DECISION_COLUMNS) == expected
    assert to_multiset(index.add(second_batch, batch=2), *DECISION_COLUMNS) == expected
    assert index.buckets == 3
    assert to_multiset(index.read(), "keep_id", "batch") == Counter(
        [(2, 1), (3, 1), (5, 2)]
    )
    with pytest.raises(Exception, match="batch 2 holds other documents"):
        index.add(corpus(spark, [(7, "never seen")]), batch=2).collect()


def test_index_is_sorted_and_not_shuffled_in_sort_merge_join(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=3)
    decisions = index.add(corpus(spark, [(n, f"text {n}") for n in range(200)]))
    files = list(tmp_path.glob("batch=1/*.parquet"))
    digests = [pq.ParquetFile(file).read()["digest"].to_pylist() for file in files]
    assert len(files) == 3 and all(bucket == sorted(bucket) for bucket in digests)

    plan = get_final_plan(
        index.unseen(spark.range(9).select(unhex(F.hex("id")).alias("digest")))
    )
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1
    assert "Python" not in plan + get_final_plan(decisions)


def test_edge_case_rows(spark, tmp_path):
    long_text = "x" * 2_000_000
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "a"),
        (4, "a"),
        (None, "A"),
        (None, "b"),
        (None, "b"),
    ]
    docs = corpus(spark, [*rows, (5, long_text + "1"), (5, long_text + "2")])
    assert to_multiset(
        DigestIndex(spark, f"{tmp_path}/a").add(docs), *DECISION_COLUMNS
    ) == {
        (1, 2, 2, False): 1,
        (2, 2, 2, True): 1,
        (3, 3, 1, True): 1,
        (4, 4, 3, True): 2,
        (None, 4, 3, False): 1,
        (None, None, 2, True): 2,
        (5, 5, 1, True): 2,
    }
    deduplicated = drop_exact_duplicates(docs, DigestIndex(spark, f"{tmp_path}/b"))
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated, "doc_id", "kept") == Counter(
        (n, "theirs") for n in [2, 3, 4, None, 5, 5]
    )


def test_empty_table(spark, location):
    assert (
        drop_exact_duplicates(corpus(spark, []), DigestIndex(spark, location)).count()
        == 0
    )
