"""Remove warehouse duplicates caused by append-mode reruns and repeated patient registrations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, min_by, struct

from carehouse.model.spec import Table
from carehouse.model.warehouse import (
    DIM_APPOINTMENT,
    DIM_INSURANCE,
    DIM_PATIENT,
    FACT_BILLING,
    FACT_SATISFACTION,
)
from carehouse.operators.sieve import bloom_prefilter
from carehouse.operators.skew import skew_join
from carehouse.plans.parallel import parallel_map
from carehouse.plans.warehouse import Warehouse
from carehouse.sources.folders import materialize

REPAIR_MARKER = "repair"


def repair_duplicates(source: Warehouse, location: str) -> Warehouse:
    """Write a deduplicated copy of the `source` warehouse, its only input, to a new `location`.

    Patients with the same name and birth date are merged into their first registration. Policies,
    appointments and bills are deduplicated by source id, and feedback by source id, patient and
    appointment. Surviving rows keep their keys, and foreign keys are remapped to them. Other tables
    are copied unchanged. Rerunning resumes an interrupted repair and is otherwise a no-op.

    A later load reintroduces any duplicate registrations still present in the operational tables.
    """
    repaired = Warehouse(source.spark, location)
    read = source.read
    if repaired.run_labels() not in ([], [REPAIR_MARKER]):
        raise ValueError(f"{location} already holds a loaded warehouse")
    repaired.create()
    if not repaired.run_labels():
        repaired.begin_run(REPAIR_MARKER)

    patient_map, appointment_map = parallel_map(
        source.spark,
        materialize,
        [
            _build_survivor_map(
                read(DIM_PATIENT), DIM_PATIENT, ["fullname", "birthdate"]
            ),
            _build_survivor_map(
                read(DIM_APPOINTMENT), DIM_APPOINTMENT, ["appointmentid"]
            ),
        ],
    )

    def read_survivors(table: Table, survivor_map: DataFrame) -> DataFrame:
        keys = survivor_map.filter(f"{table.id} = survivor")
        return bloom_prefilter(read(table), keys, [table.id]).join(
            keys, table.id, "left_semi"
        )

    def prune_appointment_map(fact: Table) -> DataFrame:
        matched_df = read(fact).filter("appointment_id IS NOT NULL")
        return bloom_prefilter(appointment_map, matched_df, ["appointment_id"])

    policies = _deduplicate(read(DIM_INSURANCE), ["insuranceid"], col("insurance_id"))
    # Prefer a duplicate that matched an appointment over an earlier one that did not.
    matched_first = expr("(isnull(appointment_id), billing_id)")
    bills = _deduplicate(read(FACT_BILLING), ["billid"], matched_first)
    ratings = _remap_foreign_keys(
        read(FACT_SATISFACTION), patient_map, prune_appointment_map(FACT_SATISFACTION)
    )
    tables = {table: read(table) for table in repaired.stored} | {
        DIM_PATIENT: read_survivors(DIM_PATIENT, patient_map),
        DIM_APPOINTMENT: _remap_foreign_keys(
            read_survivors(DIM_APPOINTMENT, appointment_map), patient_map
        ),
        DIM_INSURANCE: _remap_foreign_keys(policies, patient_map),
        FACT_BILLING: _remap_foreign_keys(
            bills, patient_map, prune_appointment_map(FACT_BILLING)
        ),
        FACT_SATISFACTION: _deduplicate_ratings(ratings),
    }
    parallel_map(
        source.spark, lambda table: repaired.write(table, 1, tables[table]), tables
    )
    repaired.finish_run(1)
    return repaired


def _build_survivor_map(df: DataFrame, table: Table, keys: Sequence[str]) -> DataFrame:
    """Map each surrogate key to `survivor`, that of the lowest source id in its `keys` group."""
    survivor = min_by(table.id, struct(table.natural_key[0], table.id)).alias(
        "survivor"
    )
    return skew_join(df, df.groupBy(*keys).agg(survivor), keys).select(
        table.id, "survivor"
    )


def _remap_foreign_keys(df: DataFrame, *survivor_maps: DataFrame) -> DataFrame:
    for survivor_map in survivor_maps:
        key = survivor_map.columns[0]
        df = (
            skew_join(df, survivor_map, [key], "left")
            .drop(key)
            .withColumnRenamed("survivor", key)
        )
    return df


def _deduplicate(df: DataFrame, keys: Sequence[str], order_by: Column) -> DataFrame:
    """Keep the row with the lowest `order_by` value per `keys` group, treating nulls as equal."""
    return (
        df.groupBy(*keys)
        .agg(min_by(struct("*"), order_by).alias("row"))
        .select("row.*")
    )


def _deduplicate_ratings(ratings: DataFrame) -> DataFrame:
    """Keep one row per feedback, patient and appointment.

    A row without an appointment is kept only if no row for that feedback and patient has one.
    """
    rating_key = ["feedbackid", "patient_id"]
    deduped_df = _deduplicate(
        ratings, [*rating_key, "appointment_id"], col("satisfaction_id")
    )
    # Materialize so the three uses below do not each recompute the key remapping and aggregation.
    deduped_df = materialize(deduped_df, compact=True)
    matched_df = deduped_df.filter("appointment_id IS NOT NULL")
    unmatched_df = deduped_df.filter("appointment_id IS NULL")
    return matched_df.unionByName(
        unmatched_df.join(matched_df.select(*rating_key), rating_key, "left_anti")
    )
