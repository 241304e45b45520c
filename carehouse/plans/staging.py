"""Extract operational tables into the staging schema.

The warehouse load stages lazily, so cleansing filters are pushed down to the source scans and no
staged rows are persisted. Use `write_staging` to save an extract for archiving or inspection.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from carehouse.functions.dates import timestamp_ntz_literal
from carehouse.model.spec import Table
from carehouse.model.staging import STAGING_TABLES
from carehouse.model.warehouse import DEFAULT_SPECIALTIES
from carehouse.operators.rows import with_defaults
from carehouse.plans.cleansing import clean_bills, clean_doctors, clean_patients
from carehouse.plans.parallel import parallel_map
from carehouse.sources.parquet import read_table, table_path


def stage_table(source: DataFrame, table: Table, as_of: datetime) -> DataFrame:
    """Conform an operational table to the schema of the staging `table`, keeping all rows.

    Each staging column maps to the source column of the same name without underscores. Columns
    missing from the source get their default value.
    """
    renamed = source.withColumnsRenamed(
        {name.replace("_", ""): name for name in table.columns}
    )
    defaults = {
        "effective_date": lit(as_of.date()),
        "appointment_id": lit(None).cast("long"),
        "last_modified": timestamp_ntz_literal(as_of),
    }
    return with_defaults(renamed, defaults).to(table.schema)


def write_staging(
    spark: SparkSession, sources: Mapping[str, DataFrame], folder: str, as_of: datetime
) -> dict[str, DataFrame]:
    """Write an uncleansed extract of each source to `folder`; return them by staging table name."""

    def write(source_name: str) -> tuple[str, DataFrame]:
        table = STAGING_TABLES[source_name]
        stage_table(sources[source_name], table, as_of).write.parquet(
            table_path(folder, table)
        )
        return table.name, read_table(spark, folder, table)

    return dict(
        parallel_map(spark, write, [name for name in STAGING_TABLES if name in sources])
    )


class Staging:
    """Staged and cleansed DataFrames for one run. Only sources that are accessed are required."""

    def __init__(
        self,
        sources: Mapping[str, DataFrame],
        as_of: datetime,
        allowed: Collection[str] = DEFAULT_SPECIALTIES,
    ):
        self.sources = sources
        self.as_of = as_of
        self.allowed = allowed

    def extract(self, source_name: str) -> DataFrame:
        """Return one source in its staging schema, before cleansing."""
        return stage_table(
            self.sources[source_name], STAGING_TABLES[source_name], self.as_of
        )

    @cached_property
    def doctors(self) -> DataFrame:
        return clean_doctors(self.extract("doctors"), self.allowed)

    @cached_property
    def patients(self) -> DataFrame:
        return clean_patients(self.extract("patients"), self.as_of)

    @cached_property
    def bills(self) -> DataFrame:
        return clean_bills(self.extract("billing"), self.as_of)

    @cached_property
    def appointments(self) -> DataFrame:
        return self.extract("appointments")

    @cached_property
    def policies(self) -> DataFrame:
        return self.extract("insurancedetails")

    @cached_property
    def feedback(self) -> DataFrame:
        return self.extract("appointmentfeedback")

    def event_dates(self) -> Iterator[DataFrame]:
        """Yield the date columns that populate the date dimension, skipping absent sources."""
        if "appointments" in self.sources:
            yield self.appointments.select("appointment_date")
        if "billing" in self.sources:
            yield self.bills.select("billing_date")
        if "appointmentfeedback" in self.sources:
            yield self.feedback.select("feedback_date")
