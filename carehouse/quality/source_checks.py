"""Check key uniqueness and referential integrity, which the operational tables do not enforce."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, sha2, struct, when

from carehouse.functions.conditions import any_null
from carehouse.model.operational import (
    APPOINTMENTS,
    BILLING,
    DOCTORS,
    FEEDBACK,
    INSURANCE,
    MEDICAL_RECORDS,
    OPERATIONAL_TABLES,
    PATIENT_KEY,
    PATIENTS,
    PRESCRIPTIONS,
    RECORD_KEY,
    VISIT_KEY,
)
from carehouse.model.spec import Table, text
from carehouse.operators.rows import keep_last, drop_nulls, union_all
from carehouse.operators.skew import skew_join
from carehouse.plans.validation import (
    mark_rejected,
    typed_select_exprs,
    validate_records,
)


class ForeignKey(NamedTuple):
    child: Table
    columns: tuple[str, ...]
    parent: Table
    parent_columns: tuple[str, ...]


FOREIGN_KEYS = (
    ForeignKey(APPOINTMENTS, ("doctorfullname",), DOCTORS, DOCTORS.natural_key),
    ForeignKey(MEDICAL_RECORDS, ("doctorfullname",), DOCTORS, DOCTORS.natural_key),
    ForeignKey(APPOINTMENTS, PATIENT_KEY, PATIENTS, PATIENTS.natural_key),
    ForeignKey(MEDICAL_RECORDS, PATIENT_KEY, PATIENTS, PATIENTS.natural_key),
    ForeignKey(BILLING, PATIENT_KEY, PATIENTS, PATIENTS.natural_key),
    ForeignKey(INSURANCE, PATIENT_KEY, PATIENTS, PATIENTS.natural_key),
    ForeignKey(BILLING, VISIT_KEY, APPOINTMENTS, VISIT_KEY),
    ForeignKey(FEEDBACK, FEEDBACK.natural_key, APPOINTMENTS, FEEDBACK.natural_key),
    ForeignKey(PRESCRIPTIONS, RECORD_KEY, MEDICAL_RECORDS, RECORD_KEY),
)


def find_broken_references(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per child row and violated foreign key, as 'null_key' or 'no_parent'."""

    def find_violations(foreign_key: ForeignKey) -> DataFrame:
        child, columns, parent, parent_columns = foreign_key
        parent_keys_df = (
            sources[parent.name].select(*parent_columns).distinct().toDF(*columns)
        )
        return skew_join(
            sources[child.name], parent_keys_df, columns, "left_anti"
        ).select(
            lit(child.name).alias("child_table"),
            col(child.id).alias("row_id"),
            lit(parent.name).alias("parent_table"),
            when(any_null(columns), "null_key").otherwise("no_parent").alias("problem"),
        )

    return union_all(map(find_violations, FOREIGN_KEYS))


def find_duplicate_keys(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per duplicated natural key. `variants` is 1 for exact duplicates."""

    def find_duplicates(table: Table) -> DataFrame:
        # Free text can be long, so shuffle its hash instead.
        group_columns = [
            sha2(field.name, 256) if field == text(field.name) else field.name
            for field in table.fields
        ]
        variants_df = (
            drop_nulls(sources[table.name], table.natural_key)
            .groupBy(*group_columns)
            .agg(
                F.min(table.id).alias("low"),
                F.max(table.id).alias("high"),
                expr("count(*) n"),
            )
        )
        key_stats_df = variants_df.groupBy(*table.natural_key).agg(
            expr(f"'{table.name}' AS table_name"),
            expr("min(low) AS first_id"),
            expr("max(high) AS last_id"),
            expr("sum(n) AS row_count"),
            expr("count(*) AS variants"),
        )
        return key_stats_df.filter("row_count > 1").drop(*table.natural_key)

    return union_all(map(find_duplicates, OPERATIONAL_TABLES))


def find_ignored_changes(
    records_df: DataFrame, existing_df: DataFrame, table: Table
) -> DataFrame:
    """Return incoming values that the insert-only load ignores because their key already exists.

    There is one row per record of a valid file and column that differs from the key's latest row.
    """
    key_columns = list(table.natural_key)
    non_key_columns = [name for name in table.field_names if name not in key_columns]
    accepted_df = mark_rejected(validate_records(records_df, [table])).filter(
        "NOT rejected"
    )
    incoming_df = accepted_df.selectExpr("csvid", *typed_select_exprs(table)).alias(
        "delivered"
    )
    latest_df = keep_last(
        drop_nulls(existing_df, key_columns), key_columns, table.id
    ).alias("stored")
    comparisons = (
        struct(
            lit(name).alias("column_name"),
            col(f"stored.{name}").cast("string").alias("stored_value"),
            col(f"delivered.{name}").cast("string").alias("delivered_value"),
        )
        for name in non_key_columns
    )
    return (
        skew_join(incoming_df, latest_df, key_columns)
        .select("csvid", table.id, inline(array(*comparisons)))
        .filter("stored_value IS DISTINCT FROM delivered_value")
        .select("csvid", "column_name", table.id, "stored_value", "delivered_value")
    )
