"""The warehouse job: extract, cleanse, and load six dimensions and two facts."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from contextlib import ExitStack
from datetime import datetime
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from carehouse.model.spec import Table
from carehouse.model.warehouse import (
    ALLOWED_SPECIALTIES,
    DEFAULT_SPECIALTIES,
    DIM_APPOINTMENT,
    DIM_DATETIME,
    DIM_DOCTOR,
    DIM_INSURANCE,
    DIM_PATIENT,
    DIM_SPECIALTY,
    FACT_BILLING,
    FACT_SATISFACTION,
    WAREHOUSE_TABLES,
)
from carehouse.operators.keys import assign_keys
from carehouse.operators.rows import anti_join
from carehouse.operators.sieve import bloom_prefilter
from carehouse.operators.skew import skew_join
from carehouse.plans import dimensions, facts
from carehouse.plans.admission import validate_text_lengths
from carehouse.plans.parallel import run_in_background
from carehouse.plans.staging import Staging
from carehouse.plans.star import FEEDBACK_VISIT_KEY
from carehouse.plans.warehouse import Warehouse
from carehouse.sources.folders import held


class ReloadMode(Enum):
    """How a run handles source rows that an earlier run already loaded."""

    # Skip them, so reruns are idempotent.
    INCREMENTAL = "incremental"
    # Same result, but faster for sources with only recent rows: older stored files are pruned.
    RECENT = "recent"
    # Load them again with new surrogate keys, as a plain insert-only job would.
    APPEND = "append"


# Source tables for each target table. A run that has none of a table's sources skips that table.
SOURCES_BY_TABLE = {
    ALLOWED_SPECIALTIES: ("doctors",),
    DIM_SPECIALTY: ("doctors",),
    DIM_DOCTOR: ("doctors",),
    DIM_PATIENT: ("patients",),
    DIM_DATETIME: ("appointments", "billing", "appointmentfeedback"),
    DIM_INSURANCE: ("insurancedetails",),
    DIM_APPOINTMENT: ("appointments",),
    FACT_BILLING: ("billing",),
    FACT_SATISFACTION: ("appointmentfeedback",),
}

# Dimensions of distinct values, which are deduplicated in every reload mode.
VALUE_DIMENSIONS = (DIM_SPECIALTY, DIM_DATETIME)

# Tables that reference patients, mapped to their staging attribute and patient id lookup function.
PATIENT_LINKED_DIMENSIONS = {
    DIM_INSURANCE: ("policies", dimensions.with_patient_id),
    DIM_APPOINTMENT: ("appointments", dimensions.with_patient_id),
    FACT_BILLING: ("bills", dimensions.with_patient_id),
    FACT_SATISFACTION: ("feedback", dimensions.with_patient_id_by_name),
}
FACT_BUILDERS = {
    FACT_BILLING: facts.build_billing_facts,
    FACT_SATISFACTION: facts.build_satisfaction_facts,
}


def load_warehouse(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    location: str,
    as_of: datetime,
    reload: ReloadMode = ReloadMode.INCREMENTAL,
    tables: Collection[Table] = WAREHOUSE_TABLES,
) -> Warehouse:
    """Load the warehouse in `location` from the operational tables in `sources`, as of a run time.

    To resume an interrupted run, call this again with the same arguments; completed tables are not
    recomputed. Sources must not change during a run. If any source text exceeds its length limit,
    the run raises `OverlongTextError` and leaves all dimensions and facts unchanged.
    """
    warehouse = Warehouse(spark, location)
    run = WarehouseRun(warehouse, sources, as_of, reload)
    run.load(tables)
    run.finish()
    return warehouse


class WarehouseRun:
    """One run of the warehouse job, for callers that load its tables in separate steps."""

    def __init__(
        self,
        warehouse: Warehouse,
        sources: Mapping[str, DataFrame],
        as_of: datetime,
        reload: ReloadMode = ReloadMode.INCREMENTAL,
    ):
        warehouse.create()
        self.warehouse = warehouse
        self.reload = reload
        label = f"{reload.value}-{as_of:%Y%m%dT%H%M%S}"
        self.number = warehouse.stopped_run(label) or warehouse.begin_run(label)
        allowed_specialties = (
            warehouse.allowed_specialties() if "doctors" in sources else ()
        )
        self.staging = Staging(sources, as_of, allowed_specialties)
        self._waits: dict[Table, Callable[[], None]] = {}

    def load(self, tables: Collection[Table] = WAREHOUSE_TABLES) -> None:
        """Load each of `tables` that this run has not written yet.

        The loads run concurrently, and each blocks only when it reads a table that it depends on.
        """
        requested_tables = [
            ALLOWED_SPECIALTIES,
            *(table for table in WAREHOUSE_TABLES if table in tables),
        ]
        tables_to_load = [
            t
            for t in requested_tables
            if any(source in self.staging.sources for source in SOURCES_BY_TABLE[t])
        ]
        if not tables_to_load:
            return
        with ExitStack() as stack:

            def submit(func: Callable[..., None], *args: object) -> Callable[[], None]:
                job = run_in_background(self.warehouse.spark, partial(func, *args))
                return stack.enter_context(job)

            # Validate sources concurrently with the first writes, which commit only if it passes.
            wait_for_validation = submit(validate_text_lengths, self.staging.sources)
            self._waits.clear()
            for table in tables_to_load:
                self._waits[table] = submit(
                    self._load_table, table, wait_for_validation
                )

    def finish(self) -> None:
        self.warehouse.finish_run(self.number)

    def _when_loaded(self, table: Table) -> DataFrame:
        """Wait for this run's load of an upstream table, if any, then read the table."""
        if wait := self._waits.get(table):
            wait()
        return self.warehouse.read(table)

    def _load_table(self, table: Table, pre_commit: Callable[[], None]) -> None:
        if table is ALLOWED_SPECIALTIES:
            self.warehouse.allow_specialties(DEFAULT_SPECIALTIES)
        elif self.number not in self.warehouse.stored[table].batches():
            with ExitStack() as cleanup_stack:
                if table is DIM_DOCTOR:
                    df = self._merged_doctors()
                else:
                    df = self._keyed(table, cleanup_stack)
                self.warehouse.write(table, self.number, df, pre_commit)

    def _merged_doctors(self) -> DataFrame:
        stored_table = self.warehouse.stored[DIM_DOCTOR]
        doctors_df = self.staging.doctors
        dimension_df = stored_table.read()
        source_df = self.staging.sources["doctors"]
        if stored_table.batches() and self.reload is not ReloadMode.APPEND:
            doctors_df = dimensions.deduplicate_existing_doctors(
                doctors_df, dimension_df
            )
        return dimensions.merge_doctors(
            dimension_df, doctors_df, stored_table.highest_id(), source_df
        )

    def _keyed(self, table: Table, cleanup_stack: ExitStack) -> DataFrame:
        max_id = self.warehouse.stored[table].highest_id()
        df = (
            self._patients_rows(table, cleanup_stack)
            if table in PATIENT_LINKED_DIMENSIONS
            else self._members(table)
        )
        grain = table.natural_key + (
            ("appointment_id",) if table is FACT_SATISFACTION else ()
        )
        return assign_keys(df, table.id, grain, max_id)

    def _members(self, table: Table) -> DataFrame:
        """Return the new rows for a dimension that has no foreign keys."""
        if table is DIM_SPECIALTY:
            df = dimensions.build_specialty_rows(self.staging.doctors)
        elif table is DIM_DATETIME:
            df = dimensions.build_datetime_rows(self.staging.event_dates())
        else:
            df = self.staging.patients
        return self._not_loaded(df, table) if self._adds_only_new(table) else df

    def _patients_rows(self, table: Table, cleanup_stack: ExitStack) -> DataFrame:
        """Return the new rows for a table whose grain is source row and warehouse patient.

        New rows are identified first, using only the source id and the patient and visit keys. Only
        those rows are joined to the other dimensions, and only their appointments are shuffled.
        A high-water mark is not enough: a newly accepted doctor or patient makes old rows loadable.
        """
        read, (staging_attr, add_patient_id) = (
            self._when_loaded,
            PATIENT_LINKED_DIMENSIONS[table],
        )
        staged_df = getattr(self.staging, staging_attr)
        patients_df, new_keys_df = read(DIM_PATIENT), None
        if self._adds_only_new(table):
            source_id = table.natural_key[0]
            key_columns = (
                facts.PATIENT_VISIT_KEY if table in FACT_BUILDERS else ["patient_id"]
            )
            eligible_df = (
                staged_df
                if table is DIM_INSURANCE
                else self._of_likely_doctors(staged_df)
            )
            keys_df = add_patient_id(eligible_df, patients_df).select(
                source_id, *key_columns
            )
            new_keys_df = cleanup_stack.enter_context(
                held(self._not_loaded(keys_df, table))
            )
            prefiltered_df = bloom_prefilter(staged_df, new_keys_df, [source_id])
            df = prefiltered_df.join(new_keys_df.select(*table.natural_key), source_id)
        else:
            df = add_patient_id(staged_df, patients_df)
        if table is DIM_INSURANCE:
            return df
        dates_df = read(DIM_DATETIME)
        doctors_df = read(DIM_DOCTOR)
        if table is DIM_APPOINTMENT:
            return dimensions.build_appointment_rows(df, doctors_df, dates_df)
        return FACT_BUILDERS[table](
            df,
            doctors_df,
            dates_df,
            self._linkable_appointments(staged_df, new_keys_df),
        )

    def _of_likely_doctors(self, staged_df: DataFrame) -> DataFrame:
        """Bloom-filter out rows of unknown doctors, which never load and would always look new."""
        current_doctors_df = self._when_loaded(DIM_DOCTOR).filter("iscurrent")
        doctor_names_df = current_doctors_df.selectExpr("fullname AS doctor_fullname")
        return bloom_prefilter(staged_df, doctor_names_df, ["doctor_fullname"])

    def _adds_only_new(self, table: Table) -> bool:
        """Return False if all source rows must be loaded: in append mode or a first full load."""
        if self.reload is ReloadMode.APPEND and table not in VALUE_DIMENSIONS:
            return False
        return self.reload is ReloadMode.RECENT or bool(
            self.warehouse.stored[table].batches()
        )

    def _not_loaded(self, df: DataFrame, table: Table) -> DataFrame:
        return anti_join(df, self._loaded_before(table), table.natural_key)

    def _linkable_appointments(
        self, staged_df: DataFrame, visits_df: DataFrame | None
    ) -> DataFrame:
        """Return the appointments that new facts may reference, limited to `visits_df` if given.

        An append run reloads each appointment under its doctor's current version. Other modes load
        it only once, so a late-arriving bill must match it under the doctor version of that time.
        """
        appointments_df = self._when_loaded(DIM_APPOINTMENT)
        if visits_df is None and self.warehouse.stored[DIM_APPOINTMENT].batches():
            appointments_df = bloom_prefilter(
                appointments_df, staged_df, FEEDBACK_VISIT_KEY
            )
        if self.reload is ReloadMode.APPEND:
            current_doctors_df = self._when_loaded(DIM_DOCTOR).filter("iscurrent")
            return appointments_df.join(current_doctors_df, "doctor_id", "left_semi")
        if visits_df is None:
            return appointments_df
        if self.reload is ReloadMode.RECENT:
            appointments_df = facts.prune_to_visit_dates(appointments_df, visits_df)
        prefiltered_df = bloom_prefilter(
            appointments_df, visits_df, facts.PATIENT_VISIT_KEY
        )
        return skew_join(
            prefiltered_df, visits_df, facts.PATIENT_VISIT_KEY, "left_semi"
        )

    def _loaded_before(self, table: Table) -> DataFrame:
        """Return the existing rows that this run's sources could duplicate."""
        existing_df = self.warehouse.read(table)
        if self.reload is not ReloadMode.RECENT or table in VALUE_DIMENSIONS:
            return existing_df
        (source,), source_id = SOURCES_BY_TABLE[table], table.natural_key[0]
        id_range = (
            self.staging.sources[source].agg(F.min(source_id), F.max(source_id)).first()
        )
        return existing_df.filter(col(source_id).between(*id_range))
