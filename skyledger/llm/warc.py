"""Web archives (WARC 1.1) as a Spark data source.

``WarcSource`` writes one gzip member a record and reads archives back, one
task a file.  Conditions on record type and other header columns are pushed down
to the reader: it parses a record's headers first and leaves the payload of a
record that nobody wants undecoded.  Members carry their length in the ``sl``
extra field of gzip; where it is present, the reader skips them unread.

Files lie wherever pyarrow can write: local or shared folders, HDFS, S3, GCS.
"""

from __future__ import annotations

import base64
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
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
    WriterCommitMessage,
)

SCHEMA = (
    "page_id long, record_type string, url string, payload_digest string, payload_bytes long, refers_to long, payload binary"
)
HEADER_COLUMNS = ("page_id", "record_type", "url", "payload_digest", "payload_bytes", "refers_to")
FILE_BYTES = 1 << 30
BLOCK = 1 << 16
_ID = re.compile(r"<urn:page:(-?\d+)>")


def pack_member(data: bytes) -> bytes:
    """One gzip member whose ``sl`` extra field holds its packed and unpacked lengths."""
    squeeze = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = squeeze.compress(data) + squeeze.flush()
    lengths = struct.pack("<II", (24 + len(body) + 8) & 0xFFFFFFFF, len(data) & 0xFFFFFFFF)
    head = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H", 12) + b"sl" + struct.pack("<H", 8) + lengths
    return head + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


def record(row: dict, date: str) -> bytes:
    """A response or revisit record of a page; a revisit holds the HTTP headers only."""
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if row["record_type"] == "revisit" else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {row['record_type']}",
        f"WARC-Record-ID: <urn:page:{row['page_id']}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{row['payload_digest']}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if row["url"] is not None:
        # Control characters would end the header line.
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["url"]))
    if row["refers_to"] is not None:
        lines.append(f"WARC-Refers-To: <urn:page:{row['refers_to']}>")
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(data: bytes) -> dict[str, str]:
    lines = data.decode("utf-8", "replace").split("\r\n")
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}


class Unpacker:
    """Unpacks one gzip member step by step, reading only as far as asked."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.start = file, file.tell()
        head = file.read(24)
        self.ended = not head
        sized = head[3:4] == b"\x04" and head[12:14] == b"sl"
        self.length = struct.unpack("<I", head[16:20])[0] if sized else 0
        self.inflate, self.data = zlib.decompressobj(31), b""
        if head:
            self.data = self.inflate.decompress(head)

    def until(self, mark: bytes, start: int = 0) -> int:
        """End of the first ``mark`` from ``start``, or the end of the member."""
        while (at := self.data.find(mark, start)) < 0 and self._more():
            pass
        return at + len(mark) if at >= 0 else len(self.data)

    def rest(self) -> None:
        parts = [self.data]
        self.data = b""
        while self._more():
            parts.append(self.data)
            self.data = b""
        self.data = b"".join([*parts, self.data])

    def _more(self) -> bool:
        packed = b"" if self.inflate.eof else self.file.read(BLOCK)
        self.data += self.inflate.decompress(packed)
        return bool(packed)

    def skip(self) -> None:
        """Move the file to the next member."""
        if self.length:
            self.file.seek(self.start + self.length)
            return
        while not self.inflate.eof and self._more():
            self.data = b""
        self.file.seek(self.file.tell() - len(self.inflate.unused_data))


class Written(WriterCommitMessage):
    def __init__(self, files: list[str]):
        self.files = files


class WarcWriter(DataSourceArrowWriter):
    """Writes numbered files; only those that the finished job lists in a manifest count."""

    def __init__(self, path: str, date: str):
        self.path, self.date = path, date

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, folder = fs.FileSystem.from_uri(self.path)
        files, out = [], None
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None:
                    files.append(f"pages-{uuid.uuid4().hex}.warc.gz")
                    out = store.open_output_stream(f"{folder}/{files[-1]}", compression=None)
                out.write(pack_member(record(row, self.date)))
                if out.tell() >= FILE_BYTES:
                    out = out.close()
        if out is not None:
            out.close()
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        store, folder = fs.FileSystem.from_uri(self.path)
        names = [name for m in messages if m for name in m.files]
        with store.open_output_stream(f"{folder}/files-{uuid.uuid4().hex}.txt") as out:
            out.write("".join(f"{name}\n" for name in names).encode())


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: bool):
        self.path, self.payload, self.wanted = path, payload, {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            if isinstance(f, EqualTo | In) and f.attribute[0] in HEADER_COLUMNS:
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[f.attribute[0]] = self.wanted.get(f.attribute[0], values) & values
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        """One for each file that a manifest lists, or for every archive where there is none."""
        store, folder = fs.FileSystem.from_uri(self.path)
        found = [f.path for f in store.get_file_info(fs.FileSelector(folder))]
        lists = [p for p in found if re.search(r"/files-[0-9a-f]{32}\.txt$", p)]
        names = []
        for path in lists:
            with store.open_input_stream(path) as file:
                names += [f"{folder}/{name}" for name in file.read().decode().split()]
        return [InputPartition(p) for p in (names if lists else [p for p in found if p.endswith(".warc.gz")])]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        if partition is None:  # no file at all
            return
        store, _ = fs.FileSystem.from_uri(self.path)
        with store.open_input_file(partition.value) as file:
            while not (member := Unpacker(file)).ended:
                end = member.until(b"\r\n\r\n")
                head = _headers(member.data[:end])
                if head.get("warc-type") in ("response", "revisit"):
                    begin = member.until(b"\r\n\r\n", end)
                    http = _headers(member.data[end:begin])
                    own, refers = (_ID.fullmatch(head.get(k, "")) for k in ("warc-record-id", "warc-refers-to"))
                    row = {
                        "page_id": int(own[1]) if own else None,
                        "record_type": head["warc-type"],
                        "url": head.get("warc-target-uri"),
                        "payload_digest": head.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                        "payload_bytes": int(http["content-length"]) if "content-length" in http else None,
                        "refers_to": int(refers[1]) if refers else None,
                    }
                    if all(row[k] in values for k, values in self.wanted.items()):
                        payload = None
                        if self.payload and row["record_type"] == "response":
                            member.rest()
                            payload = member.data[begin : end + int(head["content-length"])]
                        yield (*row.values(), payload)
                member.skip()


class WarcSource(DataSource):
    """Options: path; payload (``false`` leaves all payloads undecoded and null); date of the records written."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true") == "true")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to; write to a new folder instead")
        return WarcWriter(self.options["path"], self.options["date"])


def _base32(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in parts:
        names = [base64.b32encode(bytes.fromhex(x)).decode() for x in batch.column("payload_digest").to_pylist()]
        at = batch.schema.get_field_index("payload_digest")
        yield batch.set_column(at, "payload_digest", pa.array(names, pa.string()))


def write_warc(pages: DataFrame, path: str, least_bytes: int = 0, date: datetime | None = None) -> None:
    """Write a record for each row of ``pages`` (integer page_id, url, html) to archives in the folder ``path``.

    Of records with equal payloads of at least ``least_bytes`` bytes, the one
    with the smallest page_id is a response and the others are revisits that
    refer to it.  Digests are SHA-1 in base32.

    - A null html is an empty payload; a null url has no target header.
    - Control characters and spaces in urls are percent-encoded.
    - Rows that repeat the response's page_id are responses too.
    - An empty table writes no records; other columns are ignored.
    """
    store, folder = fs.FileSystem.from_uri(path)
    store.create_dir(folder)
    pages.sparkSession.dataSource.register(WarcSource)
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    full = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    hashed = full.withColumn("payload_digest", F.sha1("payload"))
    first = (
        hashed.where(F.octet_length("payload") >= least_bytes)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("payload_digest", "first_id")
    )
    later = F.col("page_id") > F.col("first_id")
    rows = hashed.join(first, "payload_digest", "left").select(
        "page_id",
        F.when(later, "revisit").otherwise("response").alias("record_type"),
        "url",
        "payload_digest",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(later, F.col("first_id")).alias("refers_to"),
        "payload",
    )
    stamp = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows.mapInArrow(_base32, SCHEMA).write.format("warc").option("date", stamp).mode("append").save(path)


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Response and revisit records of all archives in ``path``; revisits have no payload of their own.

    Records of other types, and headers that a record lacks, give no row and null.
    """
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)
