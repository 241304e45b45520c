"""Generate synthetic data matching the source row counts and write it as loadable CSV files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from carehouse.model.operational import (
    APPOINTMENTS,
    BILLING,
    DOCTORS,
    FEEDBACK,
    INSURANCE,
    MEDICAL_RECORDS,
    PATIENT_KEY,
    PATIENTS,
    PRESCRIPTIONS,
)
from carehouse.model.spec import Table
from carehouse.operators.rows import union_all
from carehouse.plans.export import export_tables
from carehouse.plans.parallel import parallel_map
from carehouse.plans.synthetic import SyntheticDataGenerator, ParentKeys
from carehouse.queries import SNAPSHOT_TIME
from carehouse.sources.folders import new_workspace_path
from carehouse.sources.parquet import read_table

SEED = 1
TODAY = SNAPSHOT_TIME.date()


def synthesize_people(
    spark: SparkSession, data_dir: str, seed: int = SEED, today: date = TODAY
) -> DataFrame:
    """Generate synthetic doctors and patients."""
    generator = SyntheticDataGenerator(spark, seed, today)
    num_doctors, num_patients = _count_rows(spark, data_dir, [DOCTORS, PATIENTS])
    table_dfs = {
        DOCTORS: generator.doctors(num_doctors),
        PATIENTS: generator.patients(num_patients),
    }
    detail_columns = [
        "fullname",
        "specialty",
        "birthdate",
        "gender",
        "phone",
        "email",
        "address",
    ]
    return _export_tables(spark, table_dfs).select(
        "table_name", "row_no", *detail_columns
    )


def synthesize_encounters(
    spark: SparkSession, data_dir: str, seed: int = SEED, today: date = TODAY
) -> DataFrame:
    """Generate synthetic appointments and medical records for existing doctors and patients."""
    generator = SyntheticDataGenerator(spark, seed, today)
    num_appointments, num_records = _count_rows(
        spark, data_dir, [APPOINTMENTS, MEDICAL_RECORDS]
    )
    parent_keys = _load_parent_keys(spark, data_dir, [DOCTORS, PATIENTS])
    table_dfs = {
        APPOINTMENTS: generator.appointments(num_appointments, *parent_keys),
        MEDICAL_RECORDS: generator.medical_records(num_records, *parent_keys),
    }
    return _export_tables(spark, table_dfs).selectExpr(
        "table_name",
        "row_no",
        "doctorid",
        "patientid",
        "doctorfullname",
        *PATIENT_KEY,
        "coalesce(appointmentdate, recorddate) AS event_date",
    )


def synthesize_dependent_rows(
    spark: SparkSession, data_dir: str, seed: int = SEED, today: date = TODAY
) -> DataFrame:
    """Generate synthetic bills, feedback, prescriptions and policies for existing parent rows."""
    generator = SyntheticDataGenerator(spark, seed, today)
    num_bills, num_ratings, num_prescriptions, num_policies = _count_rows(
        spark, data_dir, [BILLING, FEEDBACK, PRESCRIPTIONS, INSURANCE]
    )
    appointment_keys, record_keys, patient_keys = _load_parent_keys(
        spark, data_dir, [APPOINTMENTS, MEDICAL_RECORDS, PATIENTS]
    )
    table_dfs = {
        BILLING: generator.bills(num_bills, appointment_keys),
        FEEDBACK: generator.feedback(num_ratings, appointment_keys),
        PRESCRIPTIONS: generator.prescriptions(num_prescriptions, record_keys),
        INSURANCE: generator.policies(num_policies, patient_keys),
    }
    return _export_tables(spark, table_dfs).selectExpr(
        "table_name",
        "row_no",
        "coalesce(appointmentid, recordid, patientid) AS parent_id",
        *PATIENT_KEY,
        "doctorfullname",
        "coalesce(appointmentdate, recorddate) AS parent_date",
        "amount",
        "rating",
    )


def _count_rows(
    spark: SparkSession, data_dir: str, tables: Sequence[Table]
) -> list[int]:
    return parallel_map(
        spark, lambda table: read_table(spark, data_dir, table).count(), tables
    )


def _load_parent_keys(
    spark: SparkSession, data_dir: str, tables: Sequence[Table]
) -> list[ParentKeys]:
    def load_keys(table: Table) -> ParentKeys:
        return ParentKeys.of(read_table(spark, data_dir, table), table)

    return parallel_map(spark, load_keys, tables)


def _export_tables(
    spark: SparkSession, table_dfs: Mapping[Table, DataFrame]
) -> DataFrame:
    """Write the tables as CSV and return their union with a `table_name` column."""
    dfs_by_name = {table.name: df for table, df in table_dfs.items()}
    export_tables(spark, dfs_by_name, new_workspace_path(spark, "invented"))
    return union_all(
        df.withColumn("table_name", lit(name)) for name, df in dfs_by_name.items()
    )
