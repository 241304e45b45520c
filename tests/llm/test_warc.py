import base64
import gzip
import hashlib
from collections import Counter

import pytest
from pyspark.sql import datasource
from pyspark.sql.types import BinaryType, LongType, StringType, StructType

from carehouse.llm import queries
from carehouse.llm.warc.pages import archive_pages, list_pages
from carehouse.llm.warc.records import encode_record, gzip_member
from carehouse.llm.warc.source import WarcReader, read_warc, write_warc
from tests.llm.support import generate_text, read_rows, table, with_conflicting_columns
from tests.support import to_multiset, get_final_plan

HTTP = {"Content-Type": "application/http; msgtype=response"}
CHUNKED_RESPONSE = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nhe\r\n3;x\r\nllo\r\n0\r\n\r\n"
RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nX: a\r\n b\r\nX: c\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n",
    encode_record(
        {"WARC-Type": "response", "WARC-Page-ID": "1", **HTTP}, CHUNKED_RESPONSE
    ),
    encode_record(
        {"WARC-Type": "resource", "WARC-Page-ID": "2"}, b"\r\n\r\nWARC/1.1\r\n\xff"
    ),
]
FILE_LAYOUTS = {
    "plain.warc": b"".join(RECORDS),
    "whole.warc.gz": gzip.compress(b"".join(RECORDS)),
    "members.warc.gz": b"".join(map(gzip.compress, RECORDS)),
    "lengths.warc.gz": b"".join(gzip_member(record, 6) for record in RECORDS),
}


def make_reader(path, partition_bytes=2**20):
    schema = StructType().add("record_type", StringType()).add("page_id", LongType())
    return WarcReader(
        str(path), schema.add("payload", BinaryType()), partition_bytes, 1
    )


def read(path, *filters):
    reader = make_reader(path)
    assert reader.pushFilters(list(filters)) == []
    batches = (
        batch for partition in reader.partitions() for batch in reader.read(partition)
    )
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


def pages(spark, rows):
    return with_conflicting_columns(
        table(spark, "page_id long, url string, html string", rows)
    )


def get_length_and_digest(html):
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_sample_round_trips(spark, sample_dir):
    html = {row["page_id"]: row["html"] for row in read_rows(sample_dir, "pages")}
    canonical_ids = {html[n]: n for n in sorted(html)}
    type_and_ref = {n: ("revisit", canonical_ids[page]) for n, page in html.items()}
    type_and_ref |= dict.fromkeys(canonical_ids.values(), ("response", None))
    expected = Counter(
        (n, *get_length_and_digest(html[n]), *type_and_ref[n]) for n in html
    )
    assert to_multiset(queries.archive_round_trip(spark, sample_dir)) == expected


@pytest.mark.parametrize("name", FILE_LAYOUTS)
def test_reads_and_filters_each_file_layout(tmp_path, name):
    (tmp_path / name).write_bytes(FILE_LAYOUTS[name])
    warcinfo, response, resource = read(tmp_path)
    assert (warcinfo, response) == (
        ("warcinfo", None, b"hi"),
        ("response", 1, b"hello"),
    )
    assert resource == ("resource", 2, b"\r\n\r\nWARC/1.1\r\n\xff")
    assert read(tmp_path / name, datasource.EqualTo(("record_type",), "resource")) == [
        resource
    ]
    assert read(tmp_path, datasource.Not(datasource.GreaterThan(("page_id",), 1))) == [
        response
    ]
    assert read(tmp_path, datasource.Not(datasource.In(("page_id",), (1, None)))) == []
    assert read(tmp_path, datasource.IsNull(("page_id",))) == [warcinfo]


@pytest.mark.parametrize("name", FILE_LAYOUTS)
def test_truncated_file_raises(tmp_path, name):
    # Deliberately truncate the file.
    (tmp_path / name).write_bytes(FILE_LAYOUTS[name][:-12])
    with pytest.raises(ValueError, match=name):
        read(tmp_path, datasource.IsNull(("page_id",)))


def test_filtered_out_payloads_are_not_decompressed(tmp_path):
    # Deliberately corrupt the end of the first record so that decompressing it would fail.
    large_member = gzip_member(
        encode_record({"WARC-Type": "resource"}, generate_text(1, 90_000).encode()), 6
    )
    (tmp_path / "a.warc.gz").write_bytes(
        large_member[:-500] + bytes(500) + gzip_member(RECORDS[1], 6)
    )
    assert read(tmp_path, datasource.StringEndsWith(("record_type",), "nse")) == [
        ("response", 1, b"hello")
    ]
    with pytest.raises(ValueError, match="a.warc.gz"):
        read(tmp_path)


def test_files_roll_over_and_are_grouped_into_partitions(spark, tmp_path):
    records = spark.range(0, 30, 1, 1).selectExpr(
        "'resource' AS record_type", "id AS page_id"
    )
    write_warc(records, str(tmp_path), file_bytes=1)
    (tmp_path / "_pending" / "failed.warc").write_bytes(RECORDS[0])
    file_groups = [
        partition.value for partition in make_reader(tmp_path, 500).partitions()
    ]
    assert sum(map(len, file_groups)) == 30 and 4 <= len(file_groups) <= 10
    assert sorted(page_id for _, page_id, _ in read(tmp_path)) == list(range(30))


def test_header_predicates_are_pushed_down_and_dataframe_is_reusable(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(FILE_LAYOUTS["plain.warc"])
    records = read_warc(
        spark, str(tmp_path), where="record_type <> 'resource' AND payload <> X''"
    )
    post_scan_filters = "".join(
        line for line in get_final_plan(records).splitlines() if " Filter " in line
    )
    assert "payload" in post_scan_filters and "record_type" not in post_scan_filters
    assert to_multiset(records.filter("record_type = 'warcinfo'"), "headers.x") == {
        "a b, c": 1
    }
    assert to_multiset(records, "record_type") == {"warcinfo": 1, "response": 1}


def test_edge_case_rows(spark, tmp_path):
    long_html = "é" + generate_text(1, 300_000)
    rows = [
        (1, None, None),
        (2, "u\r\nWARC-Type: x", ""),
        (3, "u", long_html),
        (4, "u", long_html),
    ]
    rows += [
        (None, "u", long_html),
        (4, "u", long_html),
        (5, "u", "\r\n\r\nWARC/1.1\r\n"),
    ]
    archive_pages(pages(spark, rows), f"{tmp_path}/a b")
    assert to_multiset(list_pages(spark, f"{tmp_path}/a b")) == {
        (1, *get_length_and_digest(""), "revisit", 2, "about:blank"): 1,
        (2, *get_length_and_digest(""), "response", None, "u%0D%0AWARC-Type: x"): 1,
        (3, *get_length_and_digest(long_html), "revisit", 4, "u"): 1,
        (None, *get_length_and_digest(long_html), "revisit", 4, "u"): 1,
        (4, *get_length_and_digest(long_html), "response", None, "u"): 2,
        (5, *get_length_and_digest(rows[-1][2]), "response", None, "u"): 1,
    }
    files = list(tmp_path.glob("a b/*.warc.gz"))
    assert files and all(
        gzip.decompress(f.read_bytes()).startswith(b"WARC/1.1\r\n") for f in files
    )


def test_small_payloads_are_not_written_as_revisit_records(spark, location):
    rows = [(1, "u", "é"), (2, "u", "é"), (3, "u", "e"), (4, "u", "e")]
    archive_pages(pages(spark, rows), location, min_revisit_bytes=2)
    assert read(location, datasource.EqualTo(("record_type",), "revisit")) == [
        ("revisit", 1, b"")
    ]


def test_empty_table(spark, location):
    archive_pages(pages(spark, []), location)
    assert list_pages(spark, location).collect() == []
