"""Federated SQL queries across the warehouse, the operational tables and a remote schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from carehouse.plans.ingest import OperationalStore
from carehouse.plans.warehouse import Warehouse
from carehouse.sources.remote import attach_schema

# Billing per diagnosis. The warehouse never loads medical records, so they are read at the source.
# A fact counts once for each distinct diagnosis of its visit, or once under null if it has none.
BILLING_BY_DIAGNOSIS_SQL = """
    WITH diagnoses AS (
        SELECT DISTINCT visit.appointment_id, record.diagnosis
        FROM dwh.dim_appointment visit
        JOIN source_medicalrecords record
            ON record.patientfullname = visit.patient_fullname
            AND record.patientbirthdate = visit.patient_birthdate
            AND record.doctorfullname = visit.doctor_fullname
            AND record.recorddate = visit.appointment_date
        WHERE record.diagnosis IS NOT NULL
    )
    SELECT diagnosis, count(*) AS fact_rows, CAST(sum(amount) AS DECIMAL(20, 2)) AS total_amount
    FROM dwh.fact_billing fact
    -- Keys are positive, so facts without a visit match nothing and spread over all tasks.
    LEFT JOIN diagnoses ON diagnoses.appointment_id = nvl(fact.appointment_id, -fact.billing_id)
    GROUP BY diagnosis
"""


def run_federated_query(
    spark: SparkSession,
    query: str,
    warehouse_path: str | None = None,
    store_path: str | None = None,
    remote_url: str | None = None,
    schema: str = "public",
    credentials: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run a Spark SQL query against any combination of the three sources.

    The warehouse is exposed as `dwh.<table>`, the operational store as `operational.<table>`, and
    `schema` in the database at `remote_url` as `source_<table>`.
    """
    if warehouse_path:
        Warehouse(spark, warehouse_path).register()
    if store_path:
        OperationalStore(spark, store_path).register()
    if remote_url:
        attach_schema(spark, remote_url, schema, credentials)
    previous_database = spark.catalog.currentDatabase()
    # Allow unqualified names for operational tables.
    spark.catalog.setCurrentDatabase("operational" if store_path else previous_database)
    try:
        return spark.sql(query)
    finally:
        spark.catalog.setCurrentDatabase(previous_database)
