"""Data quality audits."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from carehouse.model.operational import (
    APPOINTMENTS,
    BILLING,
    OPERATIONAL_TABLES,
    PATIENTS,
)
from carehouse.quality import (
    billing_checks,
    identity,
    load_audits,
    source_checks,
    warehouse_checks,
)
from carehouse.queries import SNAPSHOT_TIME
from carehouse.queries.analytics import build_preview_star
from carehouse.queries.warehouse_tables import run_initial_load
from carehouse.sources.parquet import read_table, read_tables


def cleansing_rejects(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return each doctor, patient and bill rejected during cleansing, with the reason."""
    return load_audits.find_rejected_rows(
        build_preview_star(spark, data_dir, as_of).staging
    )


def billing_reconciliation(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Reconcile source bills with billing facts, reporting differences by month and cause."""
    return load_audits.reconcile_billing(build_preview_star(spark, data_dir, as_of))


def feedback_fanout_audit(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Find feedback duplicated by join fan-out in the warehouse, which biases mean ratings."""
    return load_audits.find_feedback_fanout(build_preview_star(spark, data_dir, as_of))


def satisfaction_fanout_bias(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Measure how much join fan-out biases each specialty's mean rating."""
    return load_audits.compute_rating_bias(build_preview_star(spark, data_dir, as_of))


def warehouse_integrity_check(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Load a warehouse and check that every foreign key matches a dimension row."""
    return warehouse_checks.compute_foreign_key_coverage(
        run_initial_load(spark, data_dir, as_of)
    )


def natural_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate natural keys in each table and flag whether their rows conflict."""
    return source_checks.find_duplicate_keys(
        read_tables(spark, data_dir, OPERATIONAL_TABLES)
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that reference a nonexistent doctor, patient, visit or medical record."""
    return source_checks.find_broken_references(
        read_tables(spark, data_dir, OPERATIONAL_TABLES)
    )


def unbilled_visits(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Find completed visits with no matching bill."""
    appointments = read_table(spark, data_dir, APPOINTMENTS)
    billing = read_table(spark, data_dir, BILLING)
    return billing_checks.find_unbilled_visits(appointments, billing, as_of.date())


def duplicate_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate bills with the same visit and amount."""
    return billing_checks.find_duplicate_charges(read_table(spark, data_dir, BILLING))


def outlier_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bills far above their doctor's typical amount, which distort the billing report."""
    return billing_checks.find_outlier_bills(read_table(spark, data_dir, BILLING))


def bill_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic 2% sample of each doctor's bills that an auditor can reproduce."""
    return billing_checks.draw_audit_sample(read_table(spark, data_dir, BILLING))


def orphan_patient_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match misspelled names on appointments the warehouse drops to registered patients."""
    appointments = read_table(spark, data_dir, APPOINTMENTS)
    return identity.match_orphans(appointments, read_table(spark, data_dir, PATIENTS))


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate registrations, which fan out facts or split a patient's history."""
    return identity.cluster_registrations(read_table(spark, data_dir, PATIENTS))
