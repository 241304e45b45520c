"""Predefined corpus jobs over a directory of Parquet tables, called as `job(spark, data_dir)`.

The tables are `documents` (doc_id, text, ...), `labels` (doc_id, quality) and `pages` (page_id,
url, html). Each job applies one operator to a full table and summarizes the output as counts and
digests, which can be used to compare two runs or two versions of a corpus.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_list,
    crc32,
    expr,
    lit,
    sha2,
    size,
    struct,
)
from pyspark.sql.types import StructType

from carehouse.llm import bpe, credentials, pii
from carehouse.llm.exact_dedup import DigestIndex
from carehouse.llm.minhash import MinHash
from carehouse.llm.near_dedup import find_near_duplicates
from carehouse.llm.packing import pack_documents
from carehouse.llm.quality import RuleEnsemble, fit_rules, score_quality
from carehouse.llm.rows import format_spans
from carehouse.llm.url_filter import ALLOW, BLOCK, build_rule_list, classify_urls
from carehouse.llm.warc.pages import archive_pages, list_pages
from carehouse.operators.skew import skew_join
from carehouse.sources.folders import new_workspace_path
from carehouse.sources.literals import create_literal_df

MIN_QUALITY = 0.3
SEQUENCE_TOKENS, END_OF_DOCUMENT = 2048, 1
TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def resolve_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of `name` in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{name}"


def train_quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Train the quality model on the labelled documents, excluding the holdout set."""
    labels = read_corpus(spark, data_dir, "labels").filter(~_is_holdout())
    return fit_rules(read_corpus(spark, data_dir), labels)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near duplicates at a Jaccard similarity threshold of 0.8 over four-word shingles."""
    minhash = MinHash(shingle_words=4, threshold=0.8)
    return find_near_duplicates(read_corpus(spark, data_dir), minhash).drop("text_hash")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 20% of documents for model evaluation."""
    scored = score_quality(
        read_corpus(spark, data_dir), train_quality_model(spark, data_dir)
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored.select("doc_id", _is_holdout().alias("held_out"), "score", predicted)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's secrets and linked credential parts, ordered by position."""
    docs = read_corpus(spark, data_dir)
    kind_rank = array_position(
        lit([pattern.name for pattern in credentials.CREDENTIAL_PATTERNS]), col("kind")
    )
    sorted_spans = array_sort(collect_list(struct("start", kind_rank, "kind", "end")))
    findings = (
        credentials.find_credentials(docs)
        .groupBy("document")
        .agg(sorted_spans.alias("parts"))
    )
    strong_kinds = [
        pattern.name for pattern in credentials.CREDENTIAL_PATTERNS if pattern.strong
    ]
    return skew_join(
        docs.select(credentials.document_key()), findings, ["document"], "left"
    ).select(
        "document.doc_id", *_span_summary(coalesce("parts", array()), strong_kinds)
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into cost-balanced 2,048-token sequences and return each piece's placement."""
    tokenizer_path = resolve_vocabulary_path(TOKENIZER, tokenizer_dir)
    docs = read_corpus(spark, data_dir)
    pieces = pack_documents(docs, tokenizer_path, END_OF_DOCUMENT, SEQUENCE_TOKENS)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, most specific matching rule in `URL_RULES`, and verdict."""
    schema = StructType.fromDDL("verdict string, host string, path string")
    rule_list_path = new_workspace_path(spark, "url-rules")
    build_rule_list(create_literal_df(spark, URL_RULES, schema), rule_list_path)
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, rule_list_path).drop("url")


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's PII spans, ordered by kind and then by position."""
    scanned = pii.find_pii(read_corpus(spark, data_dir))
    return scanned.select(
        "doc_id", *_span_summary(col("personal_data"), pii.BASE_KINDS)
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    ranks_path = resolve_vocabulary_path(RANKS, tokenizer_dir)
    return bpe.encode_and_decode(read_corpus(spark, data_dir), ranks_path).select(
        "doc_id",
        expr("octet_length(ids) DIV 4").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, then list the archived pages."""
    location = location or new_workspace_path(spark, "archive")
    archive_pages(read_corpus(spark, data_dir, "pages"), location, min_revisit_bytes=0)
    return list_pages(spark, location).drop("url")


def exact_copy_groups(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Deduplicate against the digest index at `location`, or a new one, and flag kept documents.

    All documents are added to the index.
    """
    index = DigestIndex(spark, location or new_workspace_path(spark, "digests"))
    return index.add(read_corpus(spark, data_dir))


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def _span_summary(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    """Build columns for the count per base kind, a digest of base spans, and all spans as text."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span.kind.isin(*kinds))

    return [
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
