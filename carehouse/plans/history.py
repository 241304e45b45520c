"""Backfill warehouse history from archived doctor extracts."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from carehouse.model.warehouse import DEFAULT_SPECIALTIES, DIM_DOCTOR
from carehouse.operators.rows import delete_where, keep_last
from carehouse.operators.skew import skew_join
from carehouse.plans.cleansing import clean_doctors
from carehouse.plans.dimensions import merge_doctors
from carehouse.plans.warehouse import Warehouse
from carehouse.plans.warehouse_load import load_warehouse

# Creation date column of each source table that has one.
CREATION_DATE_COLUMNS = {
    "billing": "billingdate",
    "appointmentfeedback": "feedbackdate",
}


def clean_extracts(
    extracts: DataFrame, allowed: Collection[str] = DEFAULT_SPECIALTIES
) -> DataFrame:
    """Cleanse each extract independently, using its extract date as `effective_date`."""
    return clean_doctors(
        extracts.withColumnRenamed("extractdate", "effective_date"), allowed
    )


def merge_extracts(
    warehouse: Warehouse, extracts: DataFrame, every_row: bool = True
) -> None:
    """Merge any number of doctor extracts into the stored doctor dimension in a single run.

    If `every_row` is true, each row for a name within an extract can create a version; otherwise
    only the last row can. An extract that is no newer than a name's current version is ignored for
    that name, which makes the merge idempotent.
    """
    warehouse.create()
    run = warehouse.begin_run("extracts")
    target = warehouse.stored[DIM_DOCTOR]
    dimension = target.read()
    doctors = clean_extracts(extracts, warehouse.allowed_specialties())
    if not every_row:
        doctors = keep_last(doctors, ["fullname", "effective_date"], "doctorid")
    current = dimension.filter("iscurrent").selectExpr(
        "fullname", "effective_date AS current_since"
    )
    newer = delete_where(
        skew_join(doctors, current, ["fullname"], "left"),
        expr("effective_date <= current_since"),
    )
    warehouse.write(
        DIM_DOCTOR, run, merge_doctors(dimension, newer, target.highest_id(), extracts)
    )
    warehouse.finish_run(run)


def get_doctor_snapshot(extracts: DataFrame, day: date) -> DataFrame:
    """Return the snapshot of the doctors table extracted on `day`."""
    return extracts.filter(col("extractdate") == day).drop("extractdate")


def get_rows_as_of(
    sources: Mapping[str, DataFrame], source_name: str, day: date
) -> DataFrame:
    """Return the billing or feedback rows created on or before `day`."""
    return sources[source_name].filter(col(CREATION_DATE_COLUMNS[source_name]) <= day)


def replay_loads(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    extracts: DataFrame,
    location: str,
    as_of: datetime,
) -> Warehouse:
    """Backfill a warehouse by running one load per past extract date, then one at `as_of`.

    Each historical run uses that date's doctor snapshot and the bills and feedback created by then,
    so facts reference the doctor version in effect at the time rather than the current one.
    """
    past_dates = (
        extracts.filter(col("extractdate") < as_of.date())
        .select("extractdate")
        .distinct()
    )
    for day in sorted(row.extractdate for row in past_dates.collect()):
        snapshots = {
            name: (
                get_rows_as_of(sources, name, day)
                if name in CREATION_DATE_COLUMNS
                else df
            )
            for name, df in sources.items()
        }
        snapshots["doctors"] = get_doctor_snapshot(extracts, day)
        load_warehouse(spark, snapshots, location, datetime.combine(day, as_of.time()))
    return load_warehouse(spark, sources, location, as_of)
