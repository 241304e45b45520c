"""Encode and parse WARC records. Headers are parsed eagerly; content blocks are read lazily."""

from __future__ import annotations

import gzip
import io
import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with a single extra field, `sl`: the member's compressed and uncompressed lengths.
MEMBER_START = GZIP_MAGIC + b"\x08\x04"
SKIP_FIELD = b"\x0c\x00sl\x08\x00"
MEMBER_HEADER = struct.Struct("<4s6x6sII")
MEMBER_TRAILER = struct.Struct("<II")
END_OF_RECORD = b"\r\n\r\n"
CONTROL_CHARACTER = re.compile(r"[\x00-\x1f\x7f]")
BLANK_LINE = re.compile(rb"\r?\n\r?\n")


class Record:
    """A WARC record, with `headers` keyed by lowercase name.

    The content block can be read only once, and only before advancing to the next record.
    """

    def __init__(self, headers: dict[str, str], stream: BinaryIO):
        if not headers.get("content-length", "").isdigit():
            raise ValueError("a record has no valid Content-Length")
        self.headers = headers
        self.length = int(headers["content-length"])
        self.was_read = False
        self._stream = stream

    def read(self) -> tuple[str | None, bytes]:
        """Return the HTTP headers, if any, and the payload with chunked encoding removed."""
        self.was_read = True
        block = self._stream.read(self.length)
        if not self.headers.get("content-type", "").startswith("application/http"):
            return None, block
        http_headers, *rest = BLANK_LINE.split(block, maxsplit=1)
        payload = b"".join(rest)
        chunked = re.search(rb"(?im)^transfer-encoding:.*chunked", http_headers)
        return http_headers.decode("latin-1"), (
            _decode_chunked(payload) if chunked else payload
        )


def encode_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize one record, percent-encoding control characters in header values."""
    lines = [
        f"{name}: {CONTROL_CHARACTER.sub(lambda match: f'%{ord(match[0]):02X}', value)}"
        for name, value in headers.items()
    ]
    header_text = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
    )
    return header_text.encode() + block + END_OF_RECORD


def gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member that stores its own length, so readers can skip it."""
    deflated = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    length = MEMBER_HEADER.size + len(deflated) + MEMBER_TRAILER.size
    header = MEMBER_HEADER.pack(MEMBER_START, SKIP_FIELD, length, len(record))
    return header + deflated + MEMBER_TRAILER.pack(zlib.crc32(record), len(record))


def read_records(file: io.BufferedReader) -> Iterator[Record]:
    """Yield the records of a plain or gzipped archive. Raises an error if it is corrupt."""
    if not file.peek(2).startswith(GZIP_MAGIC):
        yield from _parse_records(file)
        return
    while header := file.read(MEMBER_HEADER.size):
        prefix, extra_field, length, _ = MEMBER_HEADER.unpack(
            header.ljust(MEMBER_HEADER.size)
        )
        if (prefix, extra_field) != (MEMBER_START, SKIP_FIELD):
            # Without stored member lengths, a block can only be skipped by decompressing it.
            file.seek(-len(header), io.SEEK_CUR)
            yield from _parse_records(gzip.GzipFile(fileobj=file, mode="rb"))
            return
        member = header + file.read(length - len(header))
        if len(member) != length:
            raise ValueError("the last record is cut off")
        for record in _parse_records(gzip.GzipFile(fileobj=io.BytesIO(member))):
            yield record
            if not record.was_read:
                break


def _parse_records(stream: BinaryIO) -> Iterator[Record]:
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected the start of a record, found {line[:40]!r}")
        record = Record(_parse_headers(stream), stream)
        yield record
        if not record.was_read:
            stream.seek(record.length, io.SEEK_CUR)
        if stream.readline(2) not in (b"\r\n", b"\n"):
            raise ValueError("a record does not end where its Content-Length says")


def _parse_headers(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields up to the first blank line.

    Continuation lines are unfolded, and the values of repeated fields are joined with commas.
    """
    headers, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip(" \t")
            continue
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


def _decode_chunked(body: bytes) -> bytes:
    """Decode HTTP chunked transfer encoding.

    Crawlers often store the decoded body but keep the original header, so a body that is not
    validly chunked is returned unchanged.
    """
    stream, chunks = io.BytesIO(body), []
    while size_match := re.fullmatch(
        rb"([0-9A-Fa-f]{1,8})(;.*)?\r\n", stream.readline()
    ):
        if not int(size_match[1], 16):
            return b"".join(chunks)
        chunks.append(stream.read(int(size_match[1], 16)))
        stream.readline()
    return body
