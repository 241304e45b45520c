"""Exact deduplication against a persistent digest index, using only DataFrame operations."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lower,
    raise_error,
    sha2,
    struct,
    unhex,
)

from carehouse.llm.rows import ascii_lower, select_rows_by_key, text_or_empty
from carehouse.operators.skew import skew_join
from carehouse.sources.folders import Folder, materialize


def text_digest(text_column: str) -> Column:
    """Return the hex SHA-256 digest of the ASCII-lowercased text."""
    return sha2(ascii_lower(text_or_empty(text_column)), 256)


class DigestIndex:
    """Index of all ingested texts: each `digest`, its retained row (`keep_id`) and its `batch`.

    The index is a Parquet table bucketed and sorted by digest. Each new batch is repartitioned to
    match the buckets and sort-merge joined, so the stored digests are never shuffled. Batches are
    committed atomically. Concurrent writers are not supported.

    `buckets` applies only when the index is created, and defaults to the session's shuffle
    partitions. Allow one bucket for every few million texts the index is expected to hold.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int | None = None):
        self.spark = spark
        self.folder = Folder(spark, location)
        if not self._numbered("_buckets-"):
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            self.folder.touch(f"_buckets-{buckets}")
        (self.buckets,) = self._numbered("_buckets-")
        # Register a table, because Spark reads bucketing metadata only from the catalog.
        self.table = (
            f"digest_index_{hashlib.sha256(self.folder.path.encode()).hexdigest()[:24]}"
        )
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT, batch INT)
            USING parquet PARTITIONED BY (batch)
            CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS
            LOCATION {self.folder.path!r}"""
        )

    def batches(self) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        return self._numbered("batch=")

    def read(self) -> DataFrame:
        self.spark.catalog.recoverPartitions(self.table)
        return self.spark.table(self.table)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose `digest` is not in the index, partitioned to match its buckets."""
        repartitioned = df.repartition(self.buckets, "digest")
        return repartitioned.join(self.read().hint("merge"), "digest", "left_anti")

    def add(
        self,
        docs: DataFrame,
        batch: int | None = None,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Append new digests to the index and return a keep/drop decision for each row of `docs`.

        The columns are `doc_id`, `keep_id`, `group_size` (rows of this batch with the same text),
        `kept` and `text_sha256`. A text indexed by an earlier batch retains its original `keep_id`;
        for a new text, the row with the largest id is kept. Retrying with the same `batch` number
        is idempotent: nothing is appended twice and the decisions are the same.

        Null and empty texts are treated as equal. Null ids rank lowest. Rows with the same id and
        text are all counted and share one decision; `drop_exact_duplicates` keeps one of them.
        """
        batch = max(self.batches(), default=0) + 1 if batch is None else batch
        doc_digests = materialize(
            docs.select(
                col(id_column).cast("long").alias("doc_id"),
                unhex(text_digest(text_column)).alias("digest"),
            )
        )
        grouped_by_digest = doc_digests.groupBy("digest")
        if batch not in self.batches():
            self._append(
                batch,
                self.unseen(grouped_by_digest.agg(F.max("doc_id").alias("keep_id"))),
            )

        group_sizes = grouped_by_digest.agg(count("*").alias("group_size")).repartition(
            self.buckets, "digest"
        )
        entries = group_sizes.join(self.read().hint("merge"), "digest", "left")
        first_batch = coalesce(
            "batch", raise_error(f"batch {batch} holds other documents")
        )
        return skew_join(doc_digests, entries, ["digest"]).select(
            "doc_id",
            "keep_id",
            "group_size",
            ((first_batch == batch) & col("doc_id").eqNullSafe(col("keep_id"))).alias(
                "kept"
            ),
            lower(F.hex("digest")).alias("text_sha256"),
        )

    def _append(self, batch: int, entries: DataFrame) -> None:
        staging_table = f"{self.table}_{uuid.uuid4().hex}"
        writer = entries.repartition(self.buckets, "digest").write.format("parquet")
        with self.folder.publishing(f"batch={batch}") as path:
            writer.bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(
                staging_table, path=path
            )
            self.spark.sql(f"DROP TABLE {staging_table}")

    def _numbered(self, prefix: str) -> list[int]:
        names = (name for name in self.folder.names() if name.startswith(prefix))
        return sorted(int(name.removeprefix(prefix)) for name in names)


def drop_exact_duplicates(
    docs: DataFrame,
    index: DigestIndex,
    batch: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `docs` to the index and return one row per new text, with all input columns."""
    retained = index.add(docs, batch, id_column, text_column).filter("kept")
    row_key = struct(
        col(id_column).cast("long").alias("doc_id"),
        text_digest(text_column).alias("text_sha256"),
    )
    return select_rows_by_key(
        docs, row_key, retained.select(struct("doc_id", "text_sha256"))
    )
