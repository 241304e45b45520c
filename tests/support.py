"""Helpers for building small tables and comparing results."""

import math
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from carehouse.model.operational import CSV_RECORDS, DOCTOR_EXTRACTS, OPERATIONAL_TABLES
from carehouse.sources.literals import create_literal_df
from carehouse.sources.parquet import table_path

SOURCE_TABLES = (*OPERATIONAL_TABLES, DOCTOR_EXTRACTS, CSV_RECORDS)

NOW = datetime(2025, 5, 31, 12)
BIRTH_DATE = date(1980, 1, 1)
VISIT_DATE = date(2025, 3, 10)

# Synthetic values. Rows built only from these defaults are valid and all describe the same visit.
DEFAULTS = {
    "specialty": "Cardiology",
    "phone": "000",
    "email": "someone@example.org",
    "birthdate": BIRTH_DATE,
    "doctorfullname": "Doc",
    "patientfullname": "Pat",
    "patientbirthdate": BIRTH_DATE,
    "appointmentdate": VISIT_DATE,
    "recorddate": VISIT_DATE,
    "billingdate": VISIT_DATE,
    "feedbackdate": VISIT_DATE,
    "amount": Decimal("10.00"),
    "rating": 3,
    "provider": "Mutual",
    "policynumber": "P-1",
}
DEFAULT_NAMES = {"doctors": "Doc", "doctor_extracts": "Doc", "patients": "Pat"}


def fill_defaults(table, rows):
    """Fill partial rows with default values and sequential IDs starting at 1."""
    defaults = {**DEFAULTS, "fullname": DEFAULT_NAMES.get(table.name)}
    merged = [
        {**defaults, table.columns[0]: n, **row} for n, row in enumerate(rows, start=1)
    ]
    assert all(set(row) <= set(table.columns) for row in rows)
    return [{name: row.get(name) for name in table.columns} for row in merged]


def make_df(spark, table, *rows):
    """Build a DataFrame with the schema of `table` from partial rows."""
    return create_literal_df(
        spark, [list(row.values()) for row in fill_defaults(table, rows)], table.schema
    )


def make_sources(spark, **rows_by_table):
    """Build a DataFrame per operational table from the given partial rows, or one default row."""
    return {
        table.name: make_df(spark, table, *rows_by_table.get(table.name, [{}]))
        for table in OPERATIONAL_TABLES
    }


def write_parquet(path, table, rows):
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(table.schema)), path)


def write_tables(data_dir, rows_by_table):
    """Write every source table to `data_dir`. Tables missing from `rows_by_table` are empty."""
    for table in SOURCE_TABLES:
        write_parquet(
            table_path(str(data_dir), table), table, rows_by_table.get(table.name, [])
        )
    return str(data_dir)


def read_rows(data_dir, table):
    """Read a source table as a list of dictionaries, without using Spark."""
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def to_multiset(df, *columns):
    """Collect a DataFrame into a multiset of tuples, or of scalars for a single column."""
    rows = (df.select(*columns) if columns else df).collect()
    return Counter(row[0] if len(row) == 1 else tuple(row) for row in rows)


def run_sql(data_dir, query):
    with duckdb.connect() as connection:
        for table in SOURCE_TABLES:
            connection.read_parquet(table_path(data_dir, table)).create_view(table.name)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result_df, data_dir, query, generated_key=None):
    """Assert that column names, types and rows match the result of a DuckDB query.

    The `generated_key` column only needs to be positive and unique.
    """
    actual, expected = result_df.toArrow(), run_sql(data_dir, query)
    if generated_key:
        keys = actual[generated_key].to_pylist()
        assert len(set(keys)) == len(keys) and all(key > 0 for key in keys)
        actual = actual.drop_columns(generated_key)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _sorted_rows(table):
    rows = [tuple(row.values()) for row in table.to_pylist()]
    return sorted(
        rows, key=lambda row: [repr(v) for v in row if not isinstance(v, float)]
    )


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12)
    return got == wanted


@contextmanager
def override_conf(spark, values):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_final_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_shuffle_write(spark, action, unit="Bytes"):
    """Return a local session's shuffle write, in `Bytes` or `Records`, while `action` runs."""
    metrics = spark._jvm.org.apache.spark.SparkEnv.get().metricsSystem()
    registry = metrics.getSourcesByName("executor").head().metricRegistry()
    counter = registry.getCounters()[f"shuffle{unit}Written"]
    initial_count = counter.getCount()
    action()
    return counter.getCount() - initial_count


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        diagonal, costs[0] = costs[0], i
        for j, right_char in enumerate(right, start=1):
            min_cost = min(
                costs[j] + 1, costs[j - 1] + 1, diagonal + (left_char != right_char)
            )
            diagonal, costs[j] = costs[j], min_cost
    return costs[-1]
