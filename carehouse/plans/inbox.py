"""Ingest a folder of arbitrarily named CSV files and log the outcome for each file."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from carehouse.operators.rows import anti_join, union_all
from carehouse.operators.skew import skew_join
from carehouse.plans.ingest import (
    OperationalStore,
    file_digests,
    file_verdicts,
    load_deliveries,
)
from carehouse.sources.deliveries import ROUTES, read_records
from carehouse.sources.folders import Folder, materialize
from carehouse.sources.literals import create_literal_df
from carehouse.sources.routing import TablePaths, route_files

# A file can stay in the inbox for days, so the date is not part of its key.
FILE_VERSION_KEY = ["tablename", "filename", "digest"]

OUTCOME_SQL = """CASE WHEN tablename IS NULL THEN 'unmapped' WHEN rejected THEN 'rejected'
    WHEN reported THEN 'unchanged' ELSE 'loaded' END"""


def process_inbox(
    folder: str, store: OperationalStore, day: date, paths: TablePaths | None = None
) -> DataFrame:
    """Load new and changed files as one batch, and return this run's intake log entries.

    Each file gets one row with an `outcome`: 'unmapped' if `route_files` finds no table for it,
    'unchanged' if it was already loaded with the same records, 'rejected' if it contains an invalid
    record, and 'loaded' otherwise. A rejected file is loaded once it has been corrected in place.
    Files are never moved or deleted, and an interrupted run is completed by the next one.
    """
    spark = store.spark
    store.create()
    routes = route_files(
        Folder(spark, folder).files(), [t.name for t in store.tables], paths
    )
    records = materialize(read_records(spark, folder, day, routes))
    digests = file_digests(records, store.tables).select("filename", "digest")
    routes_df = create_literal_df(spark, routes.items(), ROUTES)
    files = materialize(routes_df.join(digests, "filename", "left").fillna(0, "digest"))

    pending = materialize(
        anti_join(files, _get_processed_file_versions(store), FILE_VERSION_KEY).select(
            "filename"
        )
    )
    load_deliveries(skew_join(records, pending, ["filename"], "left_semi"), store)

    report = (
        files.join(_get_processed_file_versions(store), FILE_VERSION_KEY, "left")
        .withColumn("outcome", expr(OUTCOME_SQL))
        .withColumns(
            {
                "day": lit(day),
                "rows_inserted": expr(
                    "if(outcome = 'loaded', nvl(rows_inserted, 0), 0)"
                ),
                "journal_batch": lit(store.journal.next_batch() - 1),
            }
        )
    )
    batch_id = store.intake_log.next_batch()
    store.intake_log.write(batch_id, report)
    return store.intake_log.read_batches([batch_id])


def _get_processed_file_versions(store: OperationalStore) -> DataFrame:
    """Return loaded or rejected file versions from the intake log and any later journal batches."""
    log = store.intake_log.read()
    watermark = log.agg(F.max("journal_batch")).first()[0] or 0
    unlogged = store.journal.read_batches(
        [n for n in store.journal.batches() if n > watermark]
    )
    logged = log.filter("outcome IN ('loaded', 'rejected')").selectExpr(
        *FILE_VERSION_KEY, "outcome = 'rejected' AS rejected", "true AS reported"
    )
    return (
        union_all([logged, file_verdicts(unlogged)])
        .groupBy(*FILE_VERSION_KEY)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("rejected", "reported", "rows_inserted")
            )
        )
    )
