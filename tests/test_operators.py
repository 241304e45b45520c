"""Test generic operators against plain Python reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import product

import pytest
from pyspark.sql.functions import col, expr, floor, lit

from carehouse.model.warehouse import DIM_PATIENT
from carehouse.operators.asof import lookup_as_of
from carehouse.operators.constraints import (
    ConstraintError,
    enforce_constraints,
    find_violations,
)
from carehouse.operators.fuzzy import fuzzy_join
from carehouse.operators.ordered import with_lag, with_running_total
from carehouse.operators.rows import anti_join, delete_where, keep_first, with_defaults
from carehouse.operators.versions import ROWS_PER_TASK, merge_scd2
from tests.support import to_multiset, edit_distance, make_df


def day(number):
    return date(2025, 1, 1) + timedelta(days=number)


def test_delete_where_keeps_rows_with_null_condition(spark):
    df = spark.createDataFrame([(-1,), (0,), (None,)], "amount int")
    assert to_multiset(delete_where(df, col("amount") < 0)) == Counter([0, None])


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    df = spark.createDataFrame([(None,)], "given int")
    assert to_multiset(with_defaults(df, {"given": lit(1), "added": lit(2)})) == {
        (None, 2): 1
    }


def test_anti_join_preserves_duplicates_and_null_keys(spark):
    df = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "k string")
    existing_df = spark.createDataFrame([("a",), (None,)], "k string")
    assert to_multiset(anti_join(df, existing_df, ["k"])) == Counter(["b", "b", None])


def test_keep_first_preserves_whole_rows_and_all_null_keys(spark):
    df = spark.createDataFrame(
        [(2, "a", "x"), (1, "a", None), (3, None, "y"), (4, None, "y")],
        "id long, k string, v string",
    )
    assert set(to_multiset(keep_first(df, ["k"], "id"))) == {
        (1, "a", None),
        (3, None, "y"),
        (4, None, "y"),
    }


@pytest.mark.parametrize("chunk_size", [1, 7, 10_000])
def test_chunked_windows_match_unchunked_windows(spark, chunk_size):
    rng = random.Random(2)
    rows = [(rng.choice("aab"), n, rng.choice([None, 1, 2, 3])) for n in range(200)]
    previous, totals, expected = {}, Counter(), {}
    for group, n, value in rows:
        totals[group] += value or 0
        expected[n] = (previous.get(group), totals[group])
        previous[group] = value

    df = spark.createDataFrame(rows, "g string, n int, v int")
    chunk = floor(col("n") / chunk_size)
    lagged_df = with_lag(df, "before", "v", ["g"], ["n"], [floor(chunk / 5), chunk])
    result_df = with_running_total(
        lagged_df, "so_far", expr("nvl(v, 0)"), ["g"], ["n"], chunk
    )
    assert {row.n: (row.before, row.so_far) for row in result_df.collect()} == expected


@pytest.mark.parametrize("task_rows", [0, ROWS_PER_TASK])
def test_scd2_merge_matches_applying_changes_sequentially(spark, task_rows):
    rng = random.Random(3)
    ids = rng.sample(range(2**62), 900)
    changes = [
        (
            i,
            rng.choice([0, 0, 0, *range(40)]),
            rng.choice(["x", "x", "y", None]),
            day(rng.randrange(4)),
        )
        for i in ids
    ]
    history = defaultdict(list)
    for i, key, value, effective_date in sorted(
        changes, key=lambda change: (change[3], change[0])
    ):
        versions = history[key]
        if not versions or versions[-1][2] != value:
            if versions:
                versions[-1][4:] = [effective_date, False]
            versions.append([i, key, value, effective_date, None, True])

    schema = "id long, k int, v string, effective_date date"
    changes_df = spark.createDataFrame(changes, schema)
    dim_df = spark.createDataFrame(
        [], f"{schema}, expiration_date date, iscurrent boolean"
    )
    for batch_filter in (
        col("effective_date") < day(2),
        col("effective_date") >= day(2),
    ):
        batch_df = changes_df.filter(batch_filter)
        dim_df = merge_scd2(dim_df, batch_df, ["k"], ["v"], "id", task_rows=task_rows)
    assert to_multiset(dim_df) == Counter(
        tuple(v) for versions in history.values() for v in versions
    )


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_lookup_matches_linear_search(spark, forward):
    lookup_rows = [
        ("a", day(2), 1),
        ("a", day(5), 2),
        ("b", day(0), 3),
        (None, day(1), 4),
        ("a", None, 5),
    ]
    probes = list(product(["a", "b", "c", None], [None, *map(day, range(8))]))

    def linear_search(key, as_of):
        matches = [
            (abs(d - as_of), value)
            for k, d, value in lookup_rows
            if key
            and as_of
            and d
            and k == key
            and (d >= as_of if forward else d <= as_of)
        ]
        return min(matches)[1] if matches else None

    result_df = lookup_as_of(
        spark.createDataFrame(probes, "k string, d date"),
        spark.createDataFrame(lookup_rows, "k string, d date, v int"),
        "v",
        ["k"],
        "d",
        forward,
    )
    assert to_multiset(result_df) == Counter(
        (key, as_of, linear_search(key, as_of)) for key, as_of in probes
    )


def test_fuzzy_join_returns_exactly_the_pairs_within_edit_distance_two(spark):
    rng = random.Random(4)

    def apply_random_edits(text):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", "a", "🙂"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    candidates = {
        "".join(rng.choices("abé🙂", k=length)) for length in [*range(24)] * 4
    }
    probes = {apply_random_edits(text) for text in sorted(candidates) for _ in range(5)}
    distances = {
        (probe, text): edit_distance(probe, text)
        for probe, text in product(probes, candidates)
        if abs(len(probe) - len(text)) <= 2
    }

    pairs_df = fuzzy_join(
        spark.createDataFrame(zip(probes), "p string"),
        spark.createDataFrame(zip(candidates), "c string"),
        "p",
        "c",
    )
    assert set(to_multiset(pairs_df)) == {
        (*pair, edits) for pair, edits in distances.items() if edits <= 2
    }


def test_each_constraint_violation_is_reported(spark):
    valid_row = {"patientid": 1, "fullname": "🙂" * 100}
    df = make_df(
        spark,
        DIM_PATIENT,
        valid_row,
        {**valid_row, "fullname": None},
        {**valid_row, "gender": "FF"},
        {**valid_row, "patient_id": 9},
        {**valid_row, "patient_id": 9},
        {**valid_row, "patient_id": None},
    )
    assert dict(find_violations(df, DIM_PATIENT).collect()) == {
        2: "fullname is null",
        3: "gender is longer than 1",
        9: "key is repeated",
        None: "patient_id is null",
    }
    with pytest.raises(ConstraintError, match="key is repeated at key 9"):
        enforce_constraints(df, DIM_PATIENT)
    enforce_constraints(make_df(spark, DIM_PATIENT, valid_row), DIM_PATIENT)
