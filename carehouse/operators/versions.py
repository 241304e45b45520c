"""Set-based merge for slowly changing dimensions (SCD Type 2)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, isnull, lit, struct

from carehouse.operators.ordered import id_chunk, with_lag
from carehouse.operators.rows import union_all

# A single task can handle this many changes, even if they all share one key.
ROWS_PER_TASK = 2**16


def merge_scd2(
    dimension: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    tracked: Sequence[str],
    sequence: str,
    drawn_from: DataFrame | None = None,
    task_rows: int = ROWS_PER_TASK,
) -> DataFrame:
    """Apply `changes` ordered by `effective_date` and `sequence`, and return the full dimension.

    `dimension` must have `effective_date`, `expiration_date` and `iscurrent`. A change creates a
    new version unless its tracked columns match the key's previous state (null-safe comparison).
    Each version expires on the effective date of the next, so every key has exactly one current
    version. Keys without changes are left as is. In new versions, columns missing from `changes`,
    such as the surrogate key, are null.

    With more than `task_rows` changes, each key's changes are split into chunks across tasks. If
    the changes derive from a DataFrame that is cheaper to count and chunk, pass it as `drawn_from`.
    """
    timeline = union_all(
        [
            dimension.filter("iscurrent").withColumn("_incoming", lit(False)),
            changes.withColumn("_incoming", lit(True)),
        ]
    )
    order_by = ["_incoming", "effective_date", sequence]
    state = struct(*tracked)
    sizing_df = changes if drawn_from is None else drawn_from
    chunk_cols = []
    if sizing_df.count() > task_rows:
        timeline = timeline.withColumn("_ids", id_chunk(sizing_df, sequence))
        chunk_cols = [struct("_incoming", "effective_date", "_ids")]

    lagged = with_lag(timeline, "_before", state, key, order_by, chunk_cols)
    changed = lagged.filter(~state.eqNullSafe(col("_before")))
    order_desc = [desc(name) for name in order_by]
    with_expiry = with_lag(
        changed, "expiration_date", "effective_date", key, order_desc, chunk_cols
    )
    versions = with_expiry.withColumn("iscurrent", isnull("expiration_date"))
    return versions.select(*dimension.columns).unionByName(
        dimension.filter("NOT iscurrent")
    )
