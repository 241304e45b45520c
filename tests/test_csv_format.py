"""Tests for the CSV delivery format. All records are synthetic, some deliberately malformed."""

import random
import re
from datetime import date
from decimal import Decimal
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from carehouse.model.operational import BILLING, CSV_RECORDS, DOCTORS, FEEDBACK
from carehouse.plans.validation import typed_select_exprs, validate_records
from tests.odd_tables import format_csv_record
from tests.support import make_df, override_conf


def validate_texts(spark, table, texts):
    rows = [{"tablename": table.name, "recordno": 1, "rawtext": text} for text in texts]
    return validate_records(make_df(spark, CSV_RECORDS, *rows), [table]).orderBy(
        "csvid"
    )


def get_validation_results(spark, table, texts):
    rows = (
        validate_texts(spark, table, texts).select("problem", "column_name").collect()
    )
    return dict(zip(texts, map(tuple, rows)))


def parse_values(spark, table, column, texts):
    """Map each text to its parsed value, or to 'bad_value' if it is rejected.

    Each text is parsed as `column` of an otherwise empty record.
    """
    position = table.field_names.index(column)
    records = [
        "," * position + text + "," * (len(table.fields) - position - 1)
        for text in texts
    ]
    rows = (
        validate_texts(spark, table, records)
        .selectExpr("problem", *typed_select_exprs(table))
        .collect()
    )
    return {text: row.problem or row[column] for text, row in zip(texts, rows)}


def test_validates_quoting_field_count_and_length(spark):
    valid = (None, None)
    quoting_error = ("quoting", None)
    field_count_error = ("field_count", None)
    cases = {
        ",,,": valid,
        '"a ""b""","c,d","e\r\nf",back\\': valid,
        f",,{'🙂' * 25},": valid,
        ',,"' + '""' * 25 + '",': valid,
        'a"b,,,': quoting_error,
        '"a"b,,,': quoting_error,
        ' "a",,,': quoting_error,
        ',,,"cut off': quoting_error,
        ',,,"""': quoting_error,
        ",,,\n": quoting_error,
        "a\rb,,,": quoting_error,
        "": field_count_error,
        ",,": field_count_error,
        f"{'x' * 101},,,,": field_count_error,
        f",,{'1' * 25} ,{'x' * 101}": ("too_long", "phone"),
    }
    assert get_validation_results(spark, DOCTORS, list(cases)) == cases


def test_parses_dates(spark):
    valid = {"": None, '"2024-02-29"': date(2024, 2, 29), "0001-01-01": date(1, 1, 1)}
    invalid = [
        '""',
        "2025",
        "2025-1-1",
        "2025-02-29",
        "0000-01-01",
        " 2025-01-01",
        '"2025-01-01\n"',
    ]
    cases = {
        **valid,
        **dict.fromkeys([*invalid, "2025-01-01T00", "٢٠٢٥-01-01"], "bad_value"),
    }
    assert parse_values(spark, BILLING, "billingdate", list(cases)) == cases


def test_parses_amounts(spark):
    valid = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.00" + "4" * 50: "1.00",
        "0" * 50 + "7": "7",
    }
    valid["99999999.994"] = "99999999.99"
    invalid = [
        '"1,5"',
        "1e3",
        "+1",
        ".5",
        "5.",
        "99999999.995",
        "9" * 50,
        "NaN",
        '""',
        "1 ",
    ]
    cases = {
        **{k: Decimal(v) for k, v in valid.items()},
        **dict.fromkeys(invalid, "bad_value"),
    }
    assert parse_values(spark, BILLING, "amount", list(cases)) == cases


def test_parses_integers(spark):
    valid = {"-2147483648": -(2**31), "0" * 20 + "5": 5, "-0": 0}
    cases = {
        **valid,
        **dict.fromkeys(["2147483648", "4.0", "+4", " 4", "-", "NULL"], "bad_value"),
    }
    assert parse_values(spark, FEEDBACK, "rating", list(cases)) == cases


def test_long_field_with_many_quotes_is_parsed_intact(spark):
    comment = 'a "b",\n' * 100_000
    field = format_csv_record([comment])
    assert parse_values(spark, FEEDBACK, "comments", [field]) == {field: comment}


@hypothesis_settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(*[st.none() | st.text('a",\r\n\\ é', max_size=6)] * 4), min_size=30
    )
)
def test_values_round_trip_through_quoting(spark, rows):
    validated_rows = validate_texts(
        spark, DOCTORS, [format_csv_record(row) for row in rows]
    ).collect()
    assert [(row.problem, tuple(row["values"])) for row in validated_rows] == [
        (None, row) for row in rows
    ]


def reference_record_numbers(lines):
    """Yield (record number, line) for the lines after the header, using a quote state machine."""
    state, record_number = "start", 0
    for line in lines:
        if state != "quoted":
            state, record_number = "start", record_number + 1
        yield record_number, line
        for char in line:
            if state == "quoted":
                state = "closed" if char == '"' else state
            elif char == '"' and state != "plain":
                state = "quoted"
            else:
                state = "start" if char == "," else "plain"
