"""A Spark data source that reads and writes WARC files.

String and integer columns map to WARC headers by name: `target_uri` to WARC-Target-URI,
`ip_address` to WARC-IP-Address, and so on. The exceptions are listed in `HEADER_NAMES` and
`NON_HEADER_COLUMNS`.
"""

from __future__ import annotations

import io
import operator
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from carehouse.llm.warc.records import Record, encode_record, gzip_member, read_records
from carehouse.llm.workers import PORTION_BYTES, resolve_filesystem, ship_package
from carehouse.sources.folders import Folder

DEFAULT_COLUMNS = (
    "record_type string, record_id string, target_uri string, date string, content_type string,"
    " content_length long, payload_digest string, refers_to string, headers map<string, string>,"
    " file string, http_headers string, payload binary"
)
HEADER_NAMES = {
    "record_type": "WARC-Type",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}
BLOCK_COLUMNS = {"http_headers", "payload"}
NON_HEADER_COLUMNS = {"headers", "file", *BLOCK_COLUMNS}
BATCH_ROWS = 2048

COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, values: value in values
    or (None if None in values else False),
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}


def read_warc(
    spark: SparkSession,
    location: str,
    schema: str = DEFAULT_COLUMNS,
    where: Column | str = "true",
    partition_bytes: int = 128 * 2**20,
) -> DataFrame:
    """Read records from a file, or from all `.warc` and `.warc.gz` files under a directory.

    Predicates on header columns in `where` are pushed down and evaluated as soon as a record's
    headers are parsed. Its content block is read only if they pass and `schema` includes `payload`
    or `http_headers`. Whole files are packed into partitions of up to `partition_bytes`. A missing
    header is read as null, and a corrupt file fails the read with an error that names the file.
    """
    _register_data_source(spark)
    records_df = spark.read.load(
        Folder(spark, location).path,
        WarcSource.name(),
        schema,
        partitionBytes=partition_bytes,
        minPartitions=spark.sparkContext.defaultParallelism,
    )
    # Spark 4.1 reuses one reader per loaded source, so filters pushed down by one query would leak
    # into other queries on the same DataFrame. A non-deterministic filter blocks further pushdown.
    return records_df.where(where).where(spark_partition_id() >= 0)


def write_warc(
    df: DataFrame, location: str, file_bytes: int = 128 * 2**20, gzip_level: int = 3
) -> None:
    """Append one record per row to a directory, in files of about `file_bytes`.

    Each record is gzipped separately. Headers with null values are omitted, and a null payload is
    written as empty. Files from failed task attempts are never committed.
    """
    _register_data_source(df.sparkSession)
    path = Folder(df.sparkSession, location).path
    df.write.save(
        path, WarcSource.name(), "append", fileBytes=file_bytes, level=gzip_level
    )


def header_name(column: str) -> str:
    words = (
        w.upper() if w in ("id", "ip", "uri") else w.title() for w in column.split("_")
    )
    return HEADER_NAMES.get(column) or "-".join(["WARC", *words])


class WarcSource(datasource.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return DEFAULT_COLUMNS

    def reader(self, schema: StructType) -> WarcReader:
        reader_args = (
            int(self.options[name]) for name in ("partitionBytes", "minPartitions")
        )
        return WarcReader(self.options["path"], schema, *reader_args)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives can be added to a folder, but not overwritten")
        writer_args = (int(self.options[name]) for name in ("fileBytes", "level"))
        return WarcWriter(self.options["path"], *writer_args)


class WarcReader(datasource.DataSourceReader):
    def __init__(
        self,
        location: str,
        schema: StructType,
        partition_bytes: int,
        min_partitions: int,
    ):
        self.location, self.schema = location, schema
        self.partition_bytes = partition_bytes
        self.tasks = min_partitions
        self.header_of = {
            c: header_name(c).lower()
            for c in schema.names
            if c not in NON_HEADER_COLUMNS
        }
        self.numeric = [
            field.name for field in schema if isinstance(field.dataType, IntegralType)
        ]
        self.filters: list[datasource.Filter] = []

    def pushFilters(self, filters: list[datasource.Filter]) -> list[datasource.Filter]:
        self.filters = [
            predicate for predicate in filters if self._is_on_header(predicate)
        ]
        return [predicate for predicate in filters if not self._is_on_header(predicate)]

    def partitions(self) -> list[datasource.InputPartition]:
        archives = sorted(self._archives(), key=lambda file: (-file.size, file.path))
        max_bytes = min(
            self.partition_bytes, sum(file.size for file in archives) / self.tasks
        )
        file_groups, group_bytes = [[]], 0
        for file in archives:
            if group_bytes and group_bytes + file.size > max_bytes:
                file_groups.append([])
                group_bytes = 0
            file_groups[-1].append(file.path)
            group_bytes += file.size
        return [datasource.InputPartition(paths) for paths in file_groups]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        filesystem, _ = resolve_filesystem(self.location)
        for path in partition.value:
            with io.BufferedReader(filesystem.open_input_file(path), 2**20) as file:
                try:
                    yield from self._batches(read_records(file), path)
                except (ValueError, EOFError, OSError, zlib.error) as error:
                    raise ValueError(f"cannot read {path}: {error}") from error

    def _batches(
        self, records: Iterator[Record], path: str
    ) -> Iterator[pa.RecordBatch]:
        arrow_schema = to_arrow_schema(self.schema)
        needs_block = not BLOCK_COLUMNS.isdisjoint(self.schema.names)
        rows, buffered_bytes = [], 0
        for record in records:
            row = {
                column: record.headers.get(name)
                for column, name in self.header_of.items()
            }
            row |= {
                column: int(row[column]) if row[column] else None
                for column in self.numeric
            }
            if not all(_evaluate_filter(predicate, row) for predicate in self.filters):
                continue
            if needs_block:
                row["http_headers"], row["payload"] = record.read()
                buffered_bytes += record.length
            rows.append(row | {"headers": record.headers, "file": path})
            if buffered_bytes >= PORTION_BYTES or len(rows) == BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    def _archives(self) -> list[fs.FileInfo]:
        filesystem, root = resolve_filesystem(self.location)
        if (root_info := filesystem.get_file_info(root)).is_file:
            return [root_info]
        return [
            file
            for file in filesystem.get_file_info(fs.FileSelector(root, recursive=True))
            if file.is_file
            and file.path.endswith((".warc", ".warc.gz"))
            and not any(
                hidden_prefix in file.path[len(root) :]
                for hidden_prefix in ("/_", "/.")
            )
        ]

    def _is_on_header(self, predicate: datasource.Filter) -> bool:
        if isinstance(predicate, datasource.Not):
            return self._is_on_header(predicate.child)
        supported = isinstance(
            predicate, (datasource.IsNull, datasource.IsNotNull, *COMPARISONS)
        )
        return supported and predicate.attribute[0] in self.header_of


@dataclass
class WarcCommitMessage(datasource.WriterCommitMessage):
    names: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes WARC files through a hidden staging directory.

    On commit, only files from successful task attempts are moved to the output directory.
    """

    def __init__(self, location: str, file_bytes: int, gzip_level: int):
        self.location = location
        self.file_bytes = file_bytes
        self.gzip_level = gzip_level

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        filesystem, root = resolve_filesystem(self.location)
        filesystem.create_dir(f"{root}/_pending")
        members = (member for batch in iterator for member in self._members(batch))
        filenames = []
        for first_member in members:
            filenames.append(f"{uuid.uuid4().hex}.warc.gz")
            path = f"{root}/_pending/{filenames[-1]}"
            with filesystem.open_output_stream(
                path, compression=None, buffer_size=2**20
            ) as sink:
                bytes_written = sink.write(first_member)
                while bytes_written < self.file_bytes and (
                    member := next(members, None)
                ):
                    bytes_written += sink.write(member)
        return WarcCommitMessage(filenames)

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        filesystem, root = resolve_filesystem(self.location)
        filesystem.create_dir(root)
        for message in messages:
            for filename in message.names:
                filesystem.move(f"{root}/_pending/{filename}", f"{root}/{filename}")

    def _members(self, batch: pa.RecordBatch) -> Iterator[bytes]:
        columns = [
            c
            for c in batch.schema.names
            if c not in {"content_length", *NON_HEADER_COLUMNS}
        ]
        header_names = {column: header_name(column) for column in columns}
        for row in batch.to_pylist():
            headers = {
                name: str(row[c])
                for c, name in header_names.items()
                if row[c] is not None
            }
            block = row.get("payload") or b""
            if (http_headers := row.get("http_headers")) is not None:
                block = http_headers.encode("latin-1") + b"\r\n\r\n" + block
            yield gzip_member(encode_record(headers, block), self.gzip_level)


def _evaluate_filter(predicate: datasource.Filter, row: dict) -> bool | None:
    """Evaluate a pushed-down filter using SQL's three-valued logic."""
    if isinstance(predicate, datasource.Not):
        child_result = _evaluate_filter(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, (datasource.IsNull, datasource.IsNotNull)):
        return (value is None) == isinstance(predicate, datasource.IsNull)
    return (
        None if value is None else COMPARISONS[type(predicate)](value, predicate.value)
    )


def _register_data_source(spark: SparkSession) -> None:
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
