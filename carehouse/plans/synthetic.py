"""Generate synthetic operational tables of any size with referential integrity.

Rows are numbered from 1 in `row_no`. The output depends only on the seed, the run date and the
parent rows, never on partitioning. Each child row samples its parent uniformly, with replacement.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime, time, timedelta
from string import ascii_letters

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws

from carehouse.functions import invented
from carehouse.functions.dates import subtract_months
from carehouse.functions.draws import DeterministicSampler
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
from carehouse.model.warehouse import DEFAULT_SPECIALTIES
from carehouse.operators.keys import number_rows

# Value pools for the generated columns.
GENDERS = ("M", "F")
REASONS = (
    "Routine checkup",
    "Follow-up visit",
    "Flu symptoms",
    "Injury",
    "General consultation",
)
VISIT_STATUSES = ("Completed", "Cancelled", "No-show")
DIAGNOSES = ("Hypertension", "Diabetes", "Asthma", "Back pain", "Skin rash")
TREATMENTS = (
    "Medication prescribed",
    "Physical therapy",
    "Lifestyle changes advised",
    "Surgery recommended",
)
BILL_STATUSES = ("Paid", "Pending", "Overdue")
MEDICATIONS = ("Aspirin", "Metformin", "Ibuprofen", "Amoxicillin", "Lisinopril")
DOSAGES = (
    "1 tablet daily",
    "2 tablets twice a day",
    "5 mg once a day",
    "10 mg twice a day",
)
FREQUENCIES = ("Daily", "Twice a day", "Once a week", "As needed")
PROVIDERS = ("Blue Cross", "Aetna", "Cigna", "United Health", "Kaiser")
YOUNGEST_AGE, OLDEST_AGE = 18, 90
LOWEST_BILL_CENTS = 100_00
HIGHEST_BILL_CENTS = 500_00

ROWS_PER_TASK = 1_000_000

# Foreign key columns that child tables use to reference a doctor's or patient's natural key.
PARENT_KEY_COLUMNS = {DOCTORS: ("doctorfullname",), PATIENTS: PATIENT_KEY}


class ParentKeys:
    """A parent table's ids and natural keys, numbered consecutively for sampling."""

    def __init__(self, numbered_df: DataFrame, table: Table, count: int):
        key_columns = PARENT_KEY_COLUMNS.get(table, table.natural_key)
        keys_df = numbered_df.select("row_no", table.id, *table.natural_key)
        self._keys = keys_df.toDF("parent_no", table.id, *key_columns)
        self._name = table.name
        self._count = count

    @classmethod
    def of(cls, df: DataFrame, table: Table) -> ParentKeys:
        """Build parent keys from existing rows, whose ids may have gaps."""
        numbered_df = number_rows(
            df.select(table.id, *table.natural_key), "row_no", [table.id]
        )
        return cls(numbered_df, table, df.count())

    def draw_for(self, child_df: DataFrame, sampler: DeterministicSampler) -> DataFrame:
        """Add a sampled parent key to each child row. Return no rows if there are no parents."""
        assigned_df = child_df.withColumn(
            "parent_no", sampler.integer(self._name, 1, max(self._count, 1))
        )
        return assigned_df.join(self._keys, "parent_no").drop("parent_no")


class SyntheticDataGenerator:
    """Generates rows for each operational table from a single seed, as of `today`."""

    def __init__(self, spark: SparkSession, seed: int, today: date):
        self.spark = spark
        self.seed = seed
        self.today = today

    def doctors(self, count: int) -> DataFrame:
        people_df, sampler = self._people(DOCTORS, count)
        return people_df.withColumn(
            "specialty", sampler.choice("specialty", DEFAULT_SPECIALTIES)
        )

    def patients(self, count: int) -> DataFrame:
        people_df, sampler = self._people(PATIENTS, count)
        min_birthdate = self._years_ago(OLDEST_AGE + 1) + timedelta(days=1)
        return people_df.withColumns(
            {
                "birthdate": sampler.day(
                    "birthdate", min_birthdate, self._years_ago(YOUNGEST_AGE)
                ),
                "gender": sampler.choice("gender", GENDERS),
                "address": invented.address(sampler),
            }
        )

    def appointments(
        self, count: int, doctors: ParentKeys, patients: ParentKeys
    ) -> DataFrame:
        df, sampler = self._rows(APPOINTMENTS, count, [doctors, patients])
        return df.withColumns(
            {
                "appointmentdate": self._day_this_year(sampler),
                "reason": sampler.choice("reason", REASONS),
                "status": sampler.choice("status", VISIT_STATUSES),
            }
        )

    def medical_records(
        self, count: int, doctors: ParentKeys, patients: ParentKeys
    ) -> DataFrame:
        df, sampler = self._rows(MEDICAL_RECORDS, count, [doctors, patients])
        return df.withColumns(
            {
                "recorddate": self._day_this_year(sampler),
                "diagnosis": sampler.choice("diagnosis", DIAGNOSES),
                "treatment": sampler.choice("treatment", TREATMENTS),
                "notes": invented.generate_text(sampler, "notes", max_length=100),
            }
        )

    def bills(self, count: int, appointments: ParentKeys) -> DataFrame:
        df, sampler = self._rows(BILLING, count, [appointments])
        cents = sampler.integer("amount", LOWEST_BILL_CENTS, HIGHEST_BILL_CENTS)
        return df.withColumns(
            {
                "amount": (cents.cast("decimal(10,0)") / 100).cast("decimal(10,2)"),
                "billingdate": self._day_this_year(sampler),
                "status": sampler.choice("status", BILL_STATUSES),
            }
        )

    def feedback(self, count: int, appointments: ParentKeys) -> DataFrame:
        df, sampler = self._rows(FEEDBACK, count, [appointments])
        return df.drop("patientbirthdate").withColumns(
            {
                "rating": sampler.integer("rating", 1, 5).cast("int"),
                "comments": invented.generate_text(sampler, "comments", max_length=200),
                "feedbackdate": self._day_this_year(sampler),
            }
        )

    def prescriptions(self, count: int, records: ParentKeys) -> DataFrame:
        df, sampler = self._rows(PRESCRIPTIONS, count, [records])
        return df.withColumns(
            {
                "medication": sampler.choice("medication", MEDICATIONS),
                "dosage": sampler.choice("dosage", DOSAGES),
                "frequency": sampler.choice("frequency", FREQUENCIES),
                "notes": invented.generate_text(sampler, "notes", max_length=100),
            }
        )

    def policies(self, count: int, patients: ParentKeys) -> DataFrame:
        df, sampler = self._rows(INSURANCE, count, [patients])
        letters = concat(
            *(sampler.choice(f"letter/{n}", ascii_letters) for n in range(2))
        )
        decade_start = date(self.today.year // 10 * 10, 1, 1)
        return df.withColumns(
            {
                "provider": sampler.choice("provider", PROVIDERS),
                "policynumber": concat_ws(
                    "-",
                    letters,
                    sampler.digits("series", 5),
                    sampler.digits("serial", 4),
                ),
                "expirationdate": sampler.day("expiry", decade_start, self.today),
            }
        )

    def hospital(self, row_counts: Mapping[str, int]) -> dict[str, DataFrame]:
        """Generate all eight tables, keyed by name, with `row_counts[name]` rows and ids from 1."""
        generated: dict[Table, DataFrame] = {}

        def generate_table(
            table: Table, generate_rows, *parents: ParentKeys
        ) -> ParentKeys:
            count = row_counts[table.name]
            generated[table] = generate_rows(count, *parents).withColumn(
                table.id, col("row_no")
            )
            return ParentKeys(generated[table], table, count)

        doctors = generate_table(DOCTORS, self.doctors)
        patients = generate_table(PATIENTS, self.patients)
        appointments = generate_table(
            APPOINTMENTS, self.appointments, doctors, patients
        )
        records = generate_table(
            MEDICAL_RECORDS, self.medical_records, doctors, patients
        )
        generate_table(BILLING, self.bills, appointments)
        generate_table(FEEDBACK, self.feedback, appointments)
        generate_table(PRESCRIPTIONS, self.prescriptions, records)
        generate_table(INSURANCE, self.policies, patients)
        return {
            table.name: df.select(*table.columns) for table, df in generated.items()
        }

    def _rows(
        self, table: Table, count: int, parents: Sequence[ParentKeys] = ()
    ) -> tuple[DataFrame, DeterministicSampler]:
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism, count // ROWS_PER_TASK
        )
        df = self.spark.range(1, count + 1, numPartitions=num_partitions).toDF("row_no")
        sampler = DeterministicSampler(self.seed, table.name)
        for parent_keys in parents:
            df = parent_keys.draw_for(df, sampler)
        return df, sampler

    def _people(
        self, table: Table, count: int
    ) -> tuple[DataFrame, DeterministicSampler]:
        df, sampler = self._rows(table, count)
        people_df = (
            df.withColumn("fullname", invented.generate_full_name(sampler))
            .withColumn("phone", invented.phone(sampler))
            .withColumn("email", invented.email(sampler, col("fullname")))
        )
        return people_df, sampler

    def _day_this_year(self, sampler: DeterministicSampler) -> Column:
        return sampler.day("date", self.today.replace(month=1, day=1), self.today)

    def _years_ago(self, years: int) -> date:
        return subtract_months(
            datetime.combine(self.today, time.min), 12 * years
        ).date()
