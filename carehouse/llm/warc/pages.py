"""Archive web pages with payload deduplication, and list the contents of an archive."""

from __future__ import annotations

from datetime import UTC, datetime
from string import ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    lit,
    lpad,
    md5,
    octet_length,
    regexp_replace,
    sha1,
    sha2,
    struct,
    substring,
    transform,
    translate,
    when,
)

from carehouse.llm.rows import text_or_empty
from carehouse.llm.warc.source import read_warc, write_warc
from carehouse.operators.skew import skew_join

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADERS = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def sha1_base32(payload: Column) -> Column:
    """Return the Base32 SHA-1 digest used in WARC files, converted 40 bits at a time."""

    def hex_to_base32(hex_digest: Column) -> Column:
        groups = (
            conv(substring(hex_digest, pos, 10), 16, 32) for pos in (1, 11, 21, 31)
        )
        joined = concat(*(lpad(group, 8, "0") for group in groups))
        return translate(
            joined, digits + ascii_uppercase[:22], ascii_uppercase + "234567"
        )

    # Wrap the digest in an array so the payload is hashed once rather than once per group.
    return transform(array(sha1(payload)), hex_to_base32)[0]


def archive_pages(
    pages_df: DataFrame,
    location: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one record per row, with the page's id in the header WARC-Page-ID.

    Of pages with equal payloads of at least `min_revisit_bytes`, the one with the largest id is the
    response, and the others are revisits that refer to it. Smaller pages are all responses.

    A null page is empty, a null URL is written as `about:blank`, and a null id ranks lowest. Rows
    that repeat id, URL and page are written as copies of one record.
    """
    payload = col("payload")
    payload_bytes = octet_length("payload")
    captures_df = pages_df.select(
        col(id_column).cast("long").alias("page_id"),
        coalesce(col(url_column), lit("about:blank")).alias("url"),
        text_or_empty(html_column).cast("binary").alias("payload"),
    ).withColumns({"page": struct("page_id", "url"), "content": sha2(payload, 256)})
    dedup_candidates_df = captures_df.filter(payload_bytes >= min_revisit_bytes)
    canonical_df = dedup_candidates_df.groupBy("content").agg(
        F.max("page").alias("holder")
    )
    is_revisit = coalesce(col("holder") != col("page"), lit(False))
    date = lit(f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    records_df = skew_join(
        captures_df, canonical_df.hint("shuffle_hash"), ["content"], "left"
    ).select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page", date).alias("record_id"),
        date.alias("date"),
        col("url").alias("target_uri"),
        "page_id",
        concat(lit("sha1:"), sha1_base32(payload)).alias("payload_digest"),
        when(is_revisit, REVISIT_PROFILE).alias("profile"),
        when(is_revisit, _record_id("holder", date)).alias("refers_to"),
        when(is_revisit, col("holder.url")).alias("refers_to_target_uri"),
        when(is_revisit, date).alias("refers_to_date"),
        lit("application/http; msgtype=response").alias("content_type"),
        concat(lit(HTTP_HEADERS), payload_bytes.cast("string")).alias("http_headers"),
        when(~is_revisit, payload).alias("payload"),
    )
    write_warc(records_df, location)


def list_pages(spark: SparkSession, location: str) -> DataFrame:
    """List archived pages, with the size and digest recomputed from each stored payload.

    The columns are `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` (for a
    revisit, the ID of the page that stores its payload) and `url`. If a revisit's response is not
    at `location`, its `payload_bytes`, `payload_digest` and `refers_to` are null. Sizes and digests
    are computed during the scan, so payloads are never shuffled.
    """
    responses_df = read_warc(
        spark,
        location,
        "record_type string, record_id string, page_id long, payload binary",
        "record_type = 'response'",
    )
    payload_stats_df = responses_df.select(
        col("record_id").alias("holder"),
        col("page_id").alias("holder_id"),
        octet_length("payload").cast("long").alias("payload_bytes"),
        sha1_base32(col("payload")).alias("payload_digest"),
    ).distinct()
    captures_df = read_warc(
        spark,
        location,
        "record_type string, record_id string, refers_to string, page_id long, target_uri string",
        "record_type IN ('response', 'revisit')",
    ).withColumn("holder", coalesce("refers_to", "record_id"))
    return skew_join(captures_df, payload_stats_df, ["holder"], "left").select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        when(col("record_type") == "revisit", col("holder_id")).alias("refers_to"),
        col("target_uri").alias("url"),
    )


def _record_id(page_column: str, date: Column) -> Column:
    """Build a deterministic, name-based UUID.

    This lets a revisit derive the ID of its response, and makes retries produce the same IDs.
    """
    digest = md5(concat_ws(" ", date, "content", col(page_column).cast("string")))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
