"""Run the operational and warehouse loads as streaming jobs.

The batch jobs already skip previously loaded data, so they are reused unchanged.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from carehouse.plans.history import merge_extracts
from carehouse.plans.ingest import load_csv
from carehouse.plans.warehouse import Warehouse
from carehouse.plans.warehouse_load import ReloadMode, load_warehouse
from carehouse.streaming.feeds import start


def start_delivery_stream(
    records_df: DataFrame, location: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Stream CSV records into the operational tables. A day must not span micro-batches."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        load_csv(batch_df, location)

    return start(records_df, process_batch, location, "deliveries", trigger_interval)


def start_doctor_extract_stream(
    extracts_df: DataFrame, location: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Merge streamed extracts into the doctor history, using each extract's last row per name.

    Extracts must arrive oldest first and must not span micro-batches.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        merge_extracts(
            Warehouse(batch_df.sparkSession, location), batch_df, every_row=False
        )

    return start(
        extracts_df, process_batch, location, "doctor_extracts", trigger_interval
    )


def start_billing_stream(
    billing_df: DataFrame,
    location: str,
    as_of: datetime | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append streamed bills to the billing fact table, using the dimensions in `location`.

    If `as_of` is omitted, each micro-batch uses its own start time.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        run_time = as_of or datetime.now()
        load_warehouse(
            batch_df.sparkSession,
            {"billing": batch_df},
            location,
            run_time,
            ReloadMode.RECENT,
        )

    return start(billing_df, process_batch, location, "bills", trigger_interval)
