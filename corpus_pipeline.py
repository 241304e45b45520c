"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the source table directory.
All stages except the last preserve the input columns, regardless of their names, and return an
empty DataFrame for empty input. Null text is treated as an empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from carehouse.llm import queries
from carehouse.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from carehouse.llm.minhash import MinHash
from carehouse.llm.near_dedup import drop_near_duplicates
from carehouse.llm.packing import pack_documents
from carehouse.llm.pii import redact_pii
from carehouse.llm.quality import drop_low_quality
from carehouse.sources.folders import Folder, new_workspace_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, scoring their text with a model trained on `sf_dir` labels.

    The threshold is inclusive. Duplicate rows and rows with null IDs are scored like any other.
    """
    return drop_low_quality(
        docs, queries.train_quality_model(spark, sf_dir), queries.MIN_QUALITY
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest ID.

    Null IDs rank lowest. Identical rows are reduced to one.
    """
    return drop_exact_duplicates(
        docs, DigestIndex(spark, new_workspace_path(spark, "digests"))
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID per near-duplicate cluster (similarity >= 0.8 on five-word shingles).

    Rows with no words or a null ID are kept. Identical rows are reduced to one.
    """
    return drop_near_duplicates(docs, MinHash(shingle_words=5, threshold=0.8))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update `n_chars`. Rows without PII are unchanged."""
    length_column = "n_chars" if "n_chars" in docs.columns else None
    return redact_pii(docs, length_column=length_column)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every input row into sequences, returning one row of token IDs per document segment."""
    tokenizer_path = queries.resolve_vocabulary_path(queries.TOKENIZER)
    segments_df = pack_documents(
        docs, tokenizer_path, queries.END_OF_DOCUMENT, queries.SEQUENCE_TOKENS
    )
    return segments_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, location: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed segments.

    Each stage writes Parquet to `location/<stage_name>`, which the next stage reads. Pass the
    `location` of an interrupted run to resume it without recomputing completed stages.
    """
    output_dir = Folder(spark, location or new_workspace_path(spark, "corpus"))
    docs = queries.read_corpus(spark, sf_dir)
    for stage_name, stage in STAGES:
        if stage_name not in output_dir.names():
            with output_dir.publishing(stage_name) as staging_path:
                stage(spark, docs, sf_dir).write.parquet(staging_path)
        docs = spark.read.parquet(f"{output_dir.path}/{stage_name}")
    return docs
