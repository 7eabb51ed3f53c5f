"""The ``warc`` data source, which reads and writes ``.warc`` and ``.warc.gz`` files.

The reader bin-packs whole files into partitions and parses records lazily. Pushed-down predicates are evaluated on the
WARC headers first and the HTTP headers second. The payload is read and decoded only if the record passes both and the
schema includes it. Files are accessed through ``pyarrow.fs``: a mounted directory, HDFS, S3 or GCS.
"""

import io
import operator
import os
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from medlattice.functions.columns import prevent_filter_pushdown
from medlattice.llm.warc import records

# Columns that each hold one header field, mapped to that field's name in the WARC standard.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
COLUMNS = {
    "file": "string",
    **dict.fromkeys(FIELDS, "string"),
    "content_length": "bigint",
    "other_fields": "map<string, string>",
    "http_status": "int",
    "http_content_type": "string",
    "http_headers": "map<string, string>",
    "payload": "binary",
}

_HTTP_COLUMNS = {"http_status", "http_content_type", "http_headers", "payload"}
_BATCH_BYTES = 1 << 22
_FILE_BYTES = 1 << 27
_FILE_OPEN_COST_BYTES = 1 << 16
_HIDDEN_PATH_PATTERN = re.compile(r"/[._]")
_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.In: lambda value, values: value in values or (None if None in values else False),
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}


def register(spark: SparkSession) -> None:
    """Register ``format("warc")`` and enable filter pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Iterable[str] = COLUMNS,
    where: Column | str = "true",
) -> DataFrame:
    """Read one row per record from an archive, or from all archives under a directory (no rows if it is empty).

    Missing fields are null, and the keys of both map columns are lowercase. Payloads are read only if ``columns``
    includes ``payload``. A corrupt file raises an error that includes its path. As in Spark's built-in sources, files
    and subdirectories whose names start with a dot or an underscore are ignored.

    ``where`` is pushed down, but later filters are not: Spark 4.1 caches the filters last pushed into a Python
    source, and would apply them to every other query on the same DataFrame.
    """
    register(spark)
    partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    partition_options = {
        "partitionBytes": partition_bytes,
        "minPartitions": spark.sparkContext.defaultParallelism,
    }
    schema = ", ".join(f"{name} {COLUMNS[name]}" for name in columns)
    df = (
        spark.read.format("warc")
        .schema(schema)
        .options(**partition_options, pushDown=True)
        .load(path)
        .where(where)
    )
    return df.select(prevent_filter_pushdown(F.struct("*")).alias("record")).select(
        "record.*"
    )


def write_warc(
    df: DataFrame, path: str, compress: bool = True, file_bytes: int = _FILE_BYTES
) -> None:
    """Append rows with any subset of the reader's columns to a directory, as new archives of about ``file_bytes``.

    A row with an ``http_status`` becomes an HTTP response. A null payload is written as empty, and a missing type, id,
    date or payload digest is generated. Files become visible only after every task has succeeded, and output from
    failed attempts is never committed.
    """
    register(df.sparkSession)
    df.write.format("warc").options(compress=compress, fileBytes=file_bytes).mode(
        "append"
    ).save(path)


class WarcDataSource(ds.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{name} {data_type}" for name, data_type in COLUMNS.items())

    def reader(self, schema: StructType) -> "WarcReader":
        partition_args = int(self.options.get("partitionBytes", _FILE_BYTES)), int(
            self.options.get("minPartitions", 1)
        )
        push_down = self.options.get("pushDown", "false").lower() == "true"
        return WarcReader(
            self.options["path"], to_arrow_schema(schema), *partition_args, push_down
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("Archives are never overwritten; use the append mode")
        compress = self.options.get("compress", "true").lower() == "true"
        return WarcWriter(
            self.options["path"],
            compress,
            int(self.options.get("fileBytes", _FILE_BYTES)),
        )


@dataclass
class WarcReader(ds.DataSourceReader):
    path: str
    schema: pa.Schema
    partition_bytes: int
    min_partitions: int
    push_down: bool
    head_filters: Sequence[ds.Filter] = ()
    http_filters: Sequence[ds.Filter] = ()

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        if not self.push_down:
            return filters
        pushed_filters = [
            f
            for f in filters
            if COLUMNS.get(_get_filter_column(f)) in ("string", "int", "bigint")
        ]
        self.head_filters = [
            f for f in pushed_filters if _get_filter_column(f) not in _HTTP_COLUMNS
        ]
        self.http_filters = [
            f for f in pushed_filters if _get_filter_column(f) in _HTTP_COLUMNS
        ]
        return [f for f in filters if f not in pushed_filters]

    def partitions(self) -> list[ds.InputPartition]:
        archives = sorted(
            _list_archives(self.path), key=lambda archive: (-archive.size, archive.path)
        )
        costs = [archive.size + _FILE_OPEN_COST_BYTES for archive in archives]
        target_bytes = min(self.partition_bytes, sum(costs) / self.min_partitions)
        file_groups, group_bytes = [[]], 0
        for archive, cost in zip(archives, costs):
            if group_bytes and group_bytes + cost > target_bytes:
                file_groups.append([])
                group_bytes = 0
            file_groups[-1].append(archive.path)
            group_bytes += cost
        return [ds.InputPartition(group) for group in file_groups]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            batch_bytes += len(row.get("payload", b"")) + 1024
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self.schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _rows(self, file: str) -> Iterator[dict[str, Any]]:
        filesystem, _ = _resolve_filesystem(self.path)
        stream = (
            filesystem.open_input_stream(file, "gzip")
            if file.endswith(".gz")
            else filesystem.open_input_file(file)
        )
        needs_payload = "payload" in self.schema.names
        needs_http = self.http_filters or _HTTP_COLUMNS.intersection(self.schema.names)
        try:
            for fields, block in records.read_records(
                io.BufferedReader(stream, 1 << 16)
            ):
                row = {
                    column: fields.pop(name.lower(), None)
                    for column, name in FIELDS.items()
                }
                row |= {
                    "file": file,
                    "content_length": int(fields.pop("content-length")),
                    "other_fields": fields,
                }
                if not all(_evaluate_filter(f, row) for f in self.head_filters):
                    continue
                if needs_http and (row["content_type"] or "").lower().startswith(
                    "application/http"
                ):
                    row["http_status"], row["http_headers"] = records.read_http_head(
                        block
                    )
                    row["http_content_type"] = row["http_headers"].get("content-type")
                if all(_evaluate_filter(f, row) for f in self.http_filters):
                    if needs_payload:
                        row["payload"] = records.decoded_body(
                            block.read(block.remaining), row.get("http_headers", {})
                        )
                    yield row
        except (ValueError, OSError) as error:
            raise ValueError(f"Cannot read {file}: {error}") from error
        finally:
            stream.close()


@dataclass
class WarcCommitMessage(ds.WriterCommitMessage):
    names: list[str]


@dataclass
class WarcWriter(ds.DataSourceArrowWriter):
    """Stages task output in uniquely named hidden files, and renames those of successful attempts on commit."""

    path: str
    compress: bool
    file_bytes: int

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        filesystem, output_dir = _resolve_filesystem(self.path)
        filesystem.create_dir(output_dir)
        now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        rows = (
            row
            for batch in iterator
            for i in range(0, len(batch), 64)
            for row in batch[i : i + 64].to_pylist()
        )
        # Compress each record as a separate gzip member so that other tools can seek to it.
        encoded = (
            (
                zlib.compress(_serialize_row(row, now), 3, 31)
                if self.compress
                else _serialize_row(row, now)
            )
            for row in rows
        )
        file_names = []
        for first_record in encoded:
            file_names.append(f"part-{uuid.uuid4().hex}.warc{'.gz' * self.compress}")
            with filesystem.open_output_stream(
                f"{output_dir}/.{file_names[-1]}", None, buffer_size=1 << 20
            ) as archive:
                bytes_written = archive.write(first_record)
                while bytes_written < self.file_bytes and (
                    record := next(encoded, None)
                ):
                    bytes_written += archive.write(record)
        return WarcCommitMessage(file_names)

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        filesystem, output_dir = _resolve_filesystem(self.path)
        filesystem.create_dir(output_dir)
        for name in chain.from_iterable(message.names for message in messages):
            filesystem.move(f"{output_dir}/.{name}", f"{output_dir}/{name}")

    def abort(self, messages: list[WarcCommitMessage | None]) -> None:
        filesystem, output_dir = _resolve_filesystem(self.path)
        for name in chain.from_iterable(
            message.names for message in messages if message
        ):
            with suppress(FileNotFoundError):
                filesystem.delete_file(f"{output_dir}/.{name}")


def _serialize_row(row: dict[str, Any], now: str) -> bytes:
    block = payload = row.get("payload") or b""
    status = row.get("http_status")
    if status:
        headers = dict(row.get("http_headers") or ())
        if payload:
            headers = records.headers_for_payload(payload, headers)
        block = records.format_http_head(status, headers) + payload
    resolved_values = {
        "record_type": row.get("record_type") or ("response" if status else "resource"),
        "record_id": row.get("record_id") or f"<{uuid.uuid4().urn}>",
        "date": row.get("date") or now,
        "payload_digest": row.get("payload_digest") or records.payload_digest(payload),
        "content_type": records.HTTP_RESPONSE if status else row.get("content_type"),
    }
    fields = {
        name: resolved_values.get(column, row.get(column))
        for column, name in FIELDS.items()
    }
    return records.format_record(fields | dict(row.get("other_fields") or ()), block)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        path.replace("s3a://", "s3://") if ":/" in path else os.path.abspath(path)
    )


def _list_archives(path: str) -> list[fs.FileInfo]:
    filesystem, location = _resolve_filesystem(path)
    if (info := filesystem.get_file_info(location)).is_file:
        return [info]
    entries = filesystem.get_file_info(fs.FileSelector(location, recursive=True))
    visible_files = (
        info
        for info in entries
        if info.is_file
        and not _HIDDEN_PATH_PATTERN.search(info.path, len(location.rstrip("/")))
    )
    return [
        info
        for info in visible_files
        if info.base_name.removesuffix(".gz").endswith((".warc", ".wet", ".wat"))
    ]


def _get_filter_column(predicate: ds.Filter) -> str:
    return (
        _get_filter_column(predicate.child)
        if isinstance(predicate, ds.Not)
        else ".".join(predicate.attribute)
    )


def _evaluate_filter(predicate: ds.Filter, row: dict[str, Any]) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, where ``None`` means unknown."""
    if isinstance(predicate, ds.Not):
        child_result = _evaluate_filter(predicate.child, row)
        return None if child_result is None else not child_result
    value = row.get(predicate.attribute[0])
    if isinstance(predicate, (ds.IsNull, ds.IsNotNull)):
        return (value is None) == isinstance(predicate, ds.IsNull)
    if isinstance(predicate, ds.EqualNullSafe):
        return value == predicate.value
    return (
        None if value is None else _COMPARISONS[type(predicate)](value, predicate.value)
    )
