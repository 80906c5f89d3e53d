"""WARC web archives as a Spark data source: ``spark.read.format("warc")`` and ``df.write.format("warc")``.

Reading plans one task per group of files, takes over filters on the record
type and other header fields, and decides from a record's header whether its
payload is wanted.  Unwanted payloads are skipped, not decoded: plain files by
their length, compressed ones by the skip lengths that the writer leaves in
the gzip header of each record (files of other writers are inflated instead).

Writing stores each payload as the body of an HTTP response.  A revisit
record keeps only the HTTP header, whose ``Content-Length`` still tells the
payload's size.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition,
                                    WriterCommitMessage)

from weekcast.llm.storage import list_files, locate

RESPONSE, REVISIT = "response", "revisit"
# Columns that come from one header field each.
HEADERS = {"record_type": "WARC-Type", "record_id": "WARC-Record-ID", "refers_to": "WARC-Refers-To",
           "target_uri": "WARC-Target-URI", "date": "WARC-Date", "payload_digest": "WARC-Payload-Digest"}
RECORD_IDS = ("record_id", "refers_to")
SCHEMA = ", ".join(f"{x} string" for x in HEADERS) + ", payload_bytes long, payload binary"
GZIP_MAGIC, BLOCK = b"\x1f\x8b", 1 << 20


class WarcFiles(InputPartition):
    """The files of one task."""

    def __init__(self, uris: list[str]):
        self.uris = uris


class WarcSource(DataSource):
    """Options: ``path`` (a file or folder) and ``split_bytes``, the size up to which files share a task."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], [f.name for f in schema.fields],
                          int(self.options.get("split_bytes", 64 << 20)))

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"], int(self.options.get("file_bytes", 1 << 30)))


class WarcReader(DataSourceReader):
    def __init__(self, path: str, columns: list[str], split_bytes: int):
        self.path, self.columns, self.split_bytes = path, columns, split_bytes
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters) -> Iterator:
        """Take over equality and membership tests on header fields; Spark applies the rest."""
        for test in filters:
            column = test.attribute[0] if len(getattr(test, "attribute", ())) == 1 else None
            if column in HEADERS and isinstance(test, (EqualTo, In)):
                values = {test.value} if isinstance(test, EqualTo) else set(test.value)
                self.wanted[column] = self.wanted.get(column, values) & values
            else:
                yield test

    def partitions(self) -> list[WarcFiles]:
        groups, size = [WarcFiles([])], 0
        for uri, length in list_files(self.path, (".warc", ".warc.gz")):
            if groups[-1].uris and size + length > self.split_bytes:
                groups.append(WarcFiles([]))
                size = 0
            groups[-1].uris.append(uri)
            size += length
        return groups

    def read(self, partition: WarcFiles) -> Iterator[pa.RecordBatch]:
        kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
        schema = pa.schema([(c, kinds.get(c, pa.string())) for c in self.columns])
        rows, size = [], 0
        for uri in partition.uris:
            for header, block in records(uri, self._accepts, "payload" in self.columns):
                rows.append(self._row(header, block))
                size += len(block)
                if size > 4 << 20 or len(rows) == 5000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _accepts(self, header: dict[str, str]) -> bool:
        return all(field(header, c) in values for c, values in self.wanted.items())

    @staticmethod
    def _row(header: dict[str, str], block: bytes) -> dict:
        http, body, before = {}, block, 0
        if is_http(header):
            head, mark, body = block.partition(b"\r\n\r\n")
            http, before = parse_fields(head), len(head + mark)
        length = http.get("content-length", "")
        row = {column: field(header, column) for column in HEADERS}
        revisit = row["record_type"] == REVISIT
        return row | {"payload": None if revisit else body, "payload_bytes": int(length) if length.isdigit() else
                      None if revisit else max(0, int(header["content-length"]) - before)}


def parse_fields(head: bytes) -> dict[str, str]:
    """Named fields after the first line of a header, their names in lower case."""
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def field(header: dict[str, str], column: str) -> str | None:
    """The header field of a column; record ids lose their angle brackets."""
    value = header.get(HEADERS[column].lower())
    return value[1:-1] if column in RECORD_IDS and value and value[0] + value[-1] == "<>" else value


def is_http(header: dict[str, str]) -> bool:
    return header.get("content-type", "").lower().startswith("application/http")


def records(uri: str, accepts, want_payload: bool) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header and block of the accepted records; a block whose payload nobody wants ends with its HTTP header."""
    store, path = locate(uri)
    with store.open_input_file(path) as file:
        end, at = file.size(), 0
        while at < end:
            start = file.read_at(min(BLOCK, end - at), at)
            if start[:2] == GZIP_MAGIC:
                source: Inflated | Plain = Inflated(file, at, start)
            else:
                source = Plain(file, at)
            head = source.until(b"\r\n\r\n")
            if not head.strip():
                return
            header = parse_fields(head.lstrip(b"\r\n"))
            length = int(header["content-length"])
            if accepts(header):
                whole = want_payload or not is_http(header)
                yield header, source.take(length) if whole else source.until(b"\r\n\r\n", length)
            at = source.next_record(length)


class Plain:
    """A record in an uncompressed file."""

    def __init__(self, file: pa.NativeFile, at: int):
        self.file, self.at, self.body = file, at, 0

    def until(self, mark: bytes, most: int = 1 << 40) -> bytes:
        data, size = b"", 4096
        while mark not in data and len(data) < min(size, most):
            data = self.file.read_at(min(size, most), self.at + self.body)
            if len(data) < size:
                break
            size *= 4
        data = data[:data.find(mark) + len(mark)] if mark in data else data
        if most == 1 << 40:
            self.body = len(data)
        return data

    def take(self, length: int) -> bytes:
        return self.file.read_at(length, self.at + self.body)

    def next_record(self, length: int) -> int:
        return self.at + self.body + length + 4


class Inflated:
    """A record that is a gzip member of its own, inflated only as far as it is asked for."""

    def __init__(self, file: pa.NativeFile, at: int, start: bytes):
        self.file, self.at, self.read, self.rest = file, at, at + len(start), start
        self.engine, self.data, self.body = zlib.decompressobj(31), b"", 0
        self.skip = 0
        if start[3] & 4 and start[12:16] == b"sl\x08\x00":
            self.skip = struct.unpack("<I", start[16:20])[0]

    def _more(self, size: int) -> bool:
        if not self.rest:
            self.rest = self.file.read_at(BLOCK, self.read)
            self.read += len(self.rest)
        if self.engine.eof or not self.rest:
            return False
        self.data += self.engine.decompress(self.rest, size)
        self.rest = self.engine.unconsumed_tail or self.engine.unused_data
        return True

    def until(self, mark: bytes, most: int = 1 << 40) -> bytes:
        while (found := self.data.find(mark, self.body)) < 0 and len(self.data) - self.body < most and self._more(4096):
            pass
        stop = found + len(mark) if found >= 0 else len(self.data)
        data = self.data[self.body:stop]
        if most == 1 << 40:
            self.body = stop
        return data

    def take(self, length: int) -> bytes:
        parts, have = [self.data], len(self.data)
        while have < self.body + length:
            self.data = b""
            if not self._more(BLOCK):
                break
            parts.append(self.data)
            have += len(self.data)
        self.data = b"".join(parts)
        return self.data[self.body:self.body + length]

    def next_record(self, length: int) -> int:
        if self.skip:
            return self.at + self.skip
        while not self.engine.eof and self._more(BLOCK):
            self.data = b""
        return self.read - len(self.rest)


def gzip_member(data: bytes) -> bytes:
    """``data`` as one gzip member that states its own compressed and plain length (0: too long to state)."""
    engine = zlib.compressobj(1, zlib.DEFLATED, -15)
    packed = engine.compress(data) + engine.flush()
    size = 24 + len(packed) + 8
    lengths = (size, len(data)) if max(size, len(data)) < 1 << 32 else (0, 0)
    return (b"\x1f\x8b\x08\x04" + bytes(6) + struct.pack("<H2sHII", 12, b"sl", 8, *lengths) + packed
            + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF))


def format_record(row: dict, date: str) -> bytes:
    """One WARC record; line breaks inside header values become spaces, and record ids get angle brackets."""
    revisit = row["record_type"] == REVISIT
    body = row["payload"] or b""
    length = row["payload_bytes"] if row["payload_bytes"] is not None else len(body)
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
             + (b"" if revisit else body))
    fields = {name: f"<{row[column]}>" if column in RECORD_IDS and row.get(column) is not None else row.get(column)
              for column, name in HEADERS.items()}
    fields["WARC-Date"] = fields["WARC-Date"] or date
    if revisit:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = [f"{k}: {' '.join(v.split())}" for k, v in fields.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


class Written(WriterCommitMessage):
    def __init__(self, names: list[str]):
        self.names = names


class WarcWriter(DataSourceArrowWriter):
    """Writes files under hidden names and gives those of finished tasks their final ones on commit."""

    def __init__(self, path: str, file_bytes: int):
        self.path, self.file_bytes = path, file_bytes
        self.date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        store, folder = locate(path)
        store.create_dir(folder)

    def write(self, batches: Iterator[pa.RecordBatch]) -> Written:
        store, folder = locate(self.path)
        names, file = [], None
        for row in (x for batch in batches for x in batch.to_pylist()):
            if file is None or file.tell() >= self.file_bytes:
                if file is not None:
                    file.close()
                names.append(f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz")
                file = store.open_output_stream(f"{folder}/.{names[-1]}", compression=None)
            file.write(gzip_member(format_record(row, self.date)))
        if file is not None:
            file.close()
        return Written(names)

    def commit(self, messages) -> None:
        store, folder = locate(self.path)
        for name in (x for message in messages if message for x in message.names):
            store.move(f"{folder}/.{name}", f"{folder}/{name}")

    def abort(self, messages) -> None:
        store, folder = locate(self.path)
        for name in (x for message in messages if message for x in message.names):
            store.delete_file(f"{folder}/.{name}")


def register(spark: SparkSession) -> None:
    """Make the format name ``warc`` known to the session, and let it hand filters to Python sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def with_revisits(payloads: DataFrame, order: str, least_bytes: int = 100) -> DataFrame:
    """Mark repeated payloads: adds ``payload_digest``, ``payload_bytes``, ``record_type`` and ``first``.

    Of the rows whose ``payload`` is equal and has ``least_bytes`` or more, the
    one with the smallest ``order`` is a response; the others revisit it and
    name its ``order`` in ``first``.  Rows that share an ``order`` and a payload
    are alike.  A null payload is empty.  Only digests are
    grouped; payloads then move once, spread by ``order``.
    """
    body = F.coalesce(F.col("payload"), F.lit(b""))
    sized = payloads.withColumns({"payload": body, "payload_digest": F.sha2(body, 256),
                                  "payload_bytes": F.octet_length(body).cast("long")})
    large = sized.where(F.col("payload_bytes") >= least_bytes).select(F.col(order).alias("own"), "payload_digest")
    firsts = large.groupBy("payload_digest").agg(F.min("own").alias("first"), F.count("*").alias("n")).where("n > 1")
    repeats = large.join(firsts, "payload_digest").where("own > first")
    repeats = repeats.select("own", F.col("payload_digest").alias("same"), "first").distinct()
    marked = sized.join(repeats, (F.col(order) == F.col("own")) & (F.col("payload_digest") == F.col("same")),
                        "left").drop("own", "same")
    return marked.withColumn("record_type", F.when(F.col("first").isNull(), RESPONSE).otherwise(REVISIT))
