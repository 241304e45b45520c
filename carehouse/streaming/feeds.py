"""Read a landing directory as a stream and process its micro-batches with `foreachBatch`."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from carehouse.model.spec import Table


def read_feed(
    spark: SparkSession,
    landing_dir: str,
    table: Table,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from `landing_dir`, oldest first, with the table's declared schema."""
    reader = spark.readStream.schema(table.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    location: str,
    job_name: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls `process_batch` on each micro-batch.

    Without `trigger_interval`, the query processes all available data and stops. Its checkpoint
    is stored under `location`, next to the tables that use its batch IDs, and a restarted job
    resumes from that checkpoint.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{location}/progress/{job_name}")
        .trigger(**trigger)
        .start()
    )
