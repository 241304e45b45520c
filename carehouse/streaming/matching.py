"""Stream-stream join of bills and appointments, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff
from pyspark.sql.streaming import StreamingQuery

from carehouse.model.operational import VISIT_KEY
from carehouse.model.spec import Table, bigint, date, integer, money, text
from carehouse.operators.rows import drop_nulls, union_all
from carehouse.sources.stored import StoredTable
from carehouse.streaming.feeds import start
from carehouse.streaming.memory import MonthlyStateStore

# Each row is either an appointment or a bill; columns specific to the other type are null.
ARRIVALS = Table(
    "visit_arrivals",
    fields=(
        text("patientfullname"),
        date("patientbirthdate"),
        text("doctorfullname"),
        date("appointmentdate"),
        bigint("appointmentid"),
        bigint("billid"),
        integer("days_to_bill"),
        money("amount"),
    ),
)

MATCHES = Table(
    "visit_bill_matches",
    fields=(
        bigint("appointmentid"),
        bigint("billid"),
        integer("days_to_bill"),
        money("amount"),
    ),
)


class VisitBillMatcher:
    """Join appointments on the visit key to all bills issued within the billing window."""

    def __init__(self, spark: SparkSession, location: str):
        self._location = location
        self._ledger = MonthlyStateStore(spark, location, ARRIVALS, "appointmentdate")
        self._matches = StoredTable(spark, location, MATCHES)

    def read(self) -> DataFrame:
        return self._matches.read().select(*MATCHES.columns)

    def follow(
        self,
        appointments: DataFrame,
        billing_df: DataFrame,
        within_days: int = 30,
        every: str | None = None,
    ) -> StreamingQuery:
        """Join streamed appointments to streamed bills dated 0 to `within_days` days later."""
        bills_in_window_df = billing_df.withColumn(
            "days_to_bill", datediff("billingdate", "appointmentdate")
        ).filter(col("days_to_bill").between(0, within_days))
        combined_df = union_all([appointments, bills_in_window_df])
        events_df = drop_nulls(combined_df.select(*ARRIVALS.columns), VISIT_KEY)
        return start(events_df, self._add, self._location, MATCHES.name, every)

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = self._ledger.record(batch_id, batch_df)
        prior_df = self._ledger.earlier(batch_id, new_df)
        # Emit each match once, in the batch where the later of its two rows arrives.
        matches_df = _join_visits_to_bills(
            appointments=prior_df.union(new_df), bills=new_df
        ).union(_join_visits_to_bills(new_df, bills=prior_df))
        self._matches.write(batch_id, matches_df)


def _join_visits_to_bills(appointments: DataFrame, bills: DataFrame) -> DataFrame:
    visits_df = appointments.filter("appointmentid IS NOT NULL").select(
        *VISIT_KEY, "appointmentid"
    )
    bills_df = bills.filter("billid IS NOT NULL").drop("appointmentid")
    return visits_df.join(bills_df, list(VISIT_KEY)).select(*MATCHES.columns)
