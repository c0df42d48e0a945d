"""WARC archives as a PySpark data source, and web pages archived with their repeated payloads as revisits.

An archive is a folder of ``.warc.gz`` files in which every record is its own
gzip member. Each member names its own compressed length in the ``sl`` extra
field of the WARC standard's annex on compression, so a reader inflates the
first bytes of a record, looks at the headers, and jumps over a payload that
nobody asked for. Folders of other ``.warc.gz`` files, which have no manifest,
are read by inflating them from start to end.
"""

from __future__ import annotations

import gzip
import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    WriterCommitMessage,
)

from decisio.llm.common import read_table, shared_path, text_of

HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "full_length": "X-Full-Payload-Length",
}
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", payload binary"
FILE_BYTES = 64 << 20  # a writer starts its next file beyond this, which bounds a reader's partition
GZIP_HEAD = "<4sIBBH2sHII"  # magic, time, flags, system, extra length, field id, field length, sizes
GZIP_HEAD_BYTES = struct.calcsize(GZIP_HEAD)
MANIFEST = "manifest.json"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"  # profile of a revisit


def as_header(value: str) -> str:
    """A header value on one line: percent signs and control characters are percent-encoded."""
    return "".join(f"%{ord(c):02X}" if c == "%" or c < " " or c == "\x7f" else c for c in value)


def from_header(value: str) -> str:
    head, *rest = value.split("%")
    return head + "".join(chr(int(part[:2], 16)) + part[2:] for part in rest)


def pack_record(fields: dict[str, str | None], payload: bytes) -> bytes:
    """One record as a gzip member that states its compressed and its full length."""
    lines = ["WARC/1.1", f"WARC-Date: {datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"]
    if fields.get("record_type") == "revisit":
        lines.append(f"WARC-Profile: {SAME_PAYLOAD}")
    lines += [f"{HEADERS[name]}: {as_header(value)}" for name, value in fields.items() if value is not None]
    head = "\r\n".join([*lines, f"Content-Length: {len(payload)}", "", ""]).encode()
    record = head + payload + b"\r\n\r\n"
    squeeze = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = squeeze.compress(record) + squeeze.flush()
    total = GZIP_HEAD_BYTES + len(body) + 8
    if max(total, len(record)) >= 1 << 32:
        raise ValueError("a record of 4 GB or more does not fit the sl field")
    start = struct.pack(GZIP_HEAD, b"\x1f\x8b\x08\x04", 0, 0, 255, 12, b"sl", 8, total, len(record))
    return start + body + struct.pack("<II", zlib.crc32(record), len(record))


@dataclass
class ArchiveFile(InputPartition):
    path: str
    listed: bool  # in a manifest, so written here


def plain_records(file: pa.NativeFile) -> Iterator[tuple[dict[str, str], gzip.GzipFile, int]]:
    """Headers (names in lower case), the stream at the start of the block, and its length, for each record of any ``.warc.gz``."""
    with gzip.GzipFile(fileobj=file) as stream:
        while line := stream.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"a record that starts with {line[:40]!r}")
            headers, name = {}, ""
            while (line := stream.readline()).strip():
                text = line.decode("utf-8", "replace")
                if text[0] in " \t" and name:  # goes on with the line before
                    headers[name] += " " + text.strip()
                else:
                    name, _, value = text.partition(":")
                    name = name.strip().lower()
                    headers[name] = value.strip()
            length = int(headers["content-length"])
            end = stream.tell() + length
            yield headers, stream, length
            stream.seek(end)


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


class ArchiveWriter(DataSourceArrowWriter):
    """Each task writes files under names of its own; only those of successful tasks enter the manifest."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(folder, recursive=True)
        files, out, size = [], None, 0
        for batch in iterator:
            columns = {name: batch.column(name) for name in batch.schema.names}
            for i in range(batch.num_rows):
                if out is None:
                    files.append(f"{uuid.uuid4().hex}.warc.gz")
                    out, size = store.open_output_stream(f"{folder}/{files[-1]}", compression=None), 0
                fields = {name: columns[name][i].as_py() for name in HEADERS}
                record = pack_record(fields, columns["payload"][i].as_py() or b"")
                out.write(record)
                size += len(record)
                if size >= FILE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        return Written(files)

    def commit(self, messages: list[Written]) -> None:
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(folder, recursive=True)
        with store.open_output_stream(f"{folder}/{MANIFEST}") as out:
            out.write(json.dumps([name for m in messages if m for name in m.files]).encode())

    def abort(self, messages: list[Written]) -> None:
        store, folder = fs.FileSystem.from_uri(self.path)
        for name in (name for m in messages if m for name in m.files):
            store.delete_file(f"{folder}/{name}")


class ArchiveReader(DataSourceReader):
    """One partition per file; tests on headers are answered before a payload is inflated."""

    def __init__(self, path: str, with_payload: bool):
        self.path, self.with_payload = path, with_payload
        self.wanted: dict[str, list[set]] = {}
        self.present: set[str] = set()

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            name = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else None
            if name in HEADERS and isinstance(f, (EqualTo, In)):
                values = f.value if isinstance(f, In) else [f.value]
                self.wanted.setdefault(name, []).append(set(values) - {None})
            elif name in HEADERS and isinstance(f, IsNotNull):
                self.present.add(name)
            else:
                yield f

    def partitions(self) -> list[ArchiveFile]:
        store, folder = fs.FileSystem.from_uri(self.path)
        if store.get_file_info(f"{folder}/{MANIFEST}").type == fs.FileType.NotFound:
            names = sorted(f.base_name for f in store.get_file_info(fs.FileSelector(folder)) if f.is_file)
            return [ArchiveFile(f"{self.path}/{name}", False) for name in names if name.endswith(".warc.gz")]
        with store.open_input_stream(f"{folder}/{MANIFEST}") as text:
            return [ArchiveFile(f"{self.path}/{name}", True) for name in json.loads(text.read())]

    def fits(self, row: dict[str, str]) -> bool:
        return self.present <= row.keys() and all(
            row.get(name) in values for name, sets in self.wanted.items() for values in sets
        )

    def read_plain(self, file: pa.NativeFile) -> Iterator[tuple]:
        for headers, stream, length in plain_records(file):
            row = {name: headers[header.lower()] for name, header in HEADERS.items() if header.lower() in headers}
            if self.fits(row):
                payload = stream.read(length) if self.with_payload else None
                if payload is not None and len(payload) < length:
                    raise ValueError(f"record {row.get('record_id')} ends early")
                yield (*(row.get(name) for name in HEADERS), payload)

    def read(self, partition: ArchiveFile | None) -> Iterator[tuple]:
        if partition is None:  # an archive without files
            return
        store, path = fs.FileSystem.from_uri(partition.path)
        names = {header: name for name, header in HEADERS.items()}
        with store.open_input_file(path) as file:
            if not partition.listed:
                yield from self.read_plain(file)
                return
            at, end = 0, file.size()
            while at < end:
                file.seek(at)
                start = file.read(GZIP_HEAD_BYTES)
                total = struct.unpack(GZIP_HEAD, start)[7]
                inflate, record, left = zlib.decompressobj(-15), b"", total - GZIP_HEAD_BYTES
                while b"\r\n\r\n" not in record:
                    part = file.read(min(left, 1024))
                    if not part:
                        raise ValueError(f"a record without an end of headers at byte {at} of {path}")
                    left -= len(part)
                    record += inflate.decompress(part)
                head, _, payload = record.partition(b"\r\n\r\n")
                lines = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                row = {names[key]: from_header(value) for key, value in lines.items() if key in names}
                if self.fits(row):
                    if self.with_payload:
                        payload = (payload + inflate.decompress(file.read(left)))[: int(lines["Content-Length"])]
                    yield (*(row.get(name) for name in HEADERS), payload if self.with_payload else None)
                at += total


class WarcSource(DataSource):
    """``spark.read.format("warc")`` and ``df.write.format("warc")``; option ``payload=false`` reads headers only."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> ArchiveReader:
        return ArchiveReader(self.options["path"], self.options.get("payload", "true").lower() != "false")

    def writer(self, schema, overwrite: bool) -> ArchiveWriter:
        return ArchiveWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the ``warc`` format known to the session, with filters pushed into it."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def page_records(pages: DataFrame, shortest: int = 100) -> DataFrame:
    """A WARC record per page; equal payloads of at least ``shortest`` bytes are stored once.

    Of such pages the one with the smallest id is the response, the others are
    revisits that refer to it and carry no payload. Shorter payloads are always
    responses. A NULL html is an empty payload. Rows that repeat the smallest
    id and its payload are all responses. A NULL id counts as larger than any
    other; a group with no id at all stays responses.
    """
    rows = pages.select("page_id", "url", F.encode(text_of("html"), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256)).withColumn("length", F.octet_length("payload"))
    firsts = (
        rows.where(F.col("length") >= shortest)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1 AND first IS NOT NULL")
        .drop("copies")
    )
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    return rows.join(firsts, "digest", "left").select(
        F.col("page_id").cast("string").alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.when(revisit, F.col("first").cast("string")).alias("refers_to"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.col("length").cast("string").alias("full_length"),
        F.when(~revisit, F.col("payload")).alias("payload"),
    )


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back, and report each page's record.

    Length and digest of responses are taken from the payload that was read;
    revisits are read by their headers alone.
    """
    register(spark)
    path = shared_path(spark, "pages-warc")
    page_records(read_table(spark, root, "pages")).write.format("warc").mode("append").save(path)
    responses = spark.read.format("warc").load(path).where("record_type = 'response'")
    revisits = spark.read.format("warc").option("payload", "false").load(path).where("record_type = 'revisit'")
    found = responses.select(
        "record_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"), "record_type", "refers_to", "target_uri",
    ).unionByName(revisits.select(
        "record_id", F.col("full_length").cast("long").alias("payload_bytes"),
        F.regexp_replace("payload_digest", "^sha256:", "").alias("payload_digest"), "record_type", "refers_to", "target_uri",
    ))
    return found.select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), F.col("target_uri").alias("url"),
    )
