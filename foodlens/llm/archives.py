"""Web archives packaged as ZIP files: write pages into them, and read single records back.

A package holds the WARC records of some pages in one stored member, each
record compressed by itself, and a sorted index that says where each record
lies. The reader parses the ZIP directory (ZIP64 too), finds both members and
reads just the byte ranges it needs; nothing is extracted.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import re
import struct
import zipfile
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PACKAGE_BYTES = 8 << 20
RECORDS, INDEX = "archive/pages.warc.gz", "indexes/index.cdxj"
_DATE = "2024-01-01T00:00:00Z"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None = None) -> bytes:
    """One WARC record. A revisit keeps the HTTP headers, the payload's length among them, but not the payload."""
    revisit = refers_to is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    body = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            f"WARC-Date: {_DATE}", f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_REVISIT}"]
    return "\r\n".join([*head, f"Content-Length: {len(body)}", "", ""]).encode() + body + b"\r\n\r\n"


def package(records: list[tuple[str, bytes]]) -> bytes:
    """A ZIP file of compressed records and their index; ``records`` are (key, WARC record)."""
    data, lines = io.BytesIO(), []
    for key, content in records:
        at = data.tell()
        data.write(gzip.compress(content, 3, mtime=0))
        lines.append(f"{key} {json.dumps({'offset': at, 'length': data.tell() - at})}\n")
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as file:
        for name, content in ((RECORDS, data.getvalue()), (INDEX, "".join(sorted(lines)).encode())):
            file.writestr(zipfile.ZipInfo(name, (2024, 1, 1, 0, 0, 0)), content)
        file.comment = b"\n"
    return out.getvalue()


@dataclass
class Member:
    name: str
    method: int
    header: int
    size: int


class Package:
    """A ZIP file behind ``read(offset, length)``, which may be a range request."""

    def __init__(self, read: Callable[[int, int], bytes], size: int):
        self.read = read
        self.members = {m.name: m for m in self._directory(size)}

    def _directory(self, size: int) -> Iterator[Member]:
        start = max(0, size - 22 - 65535)
        tail = self.read(start, size - start)
        at = tail.rfind(b"PK\5\6")
        while at >= 0 and at + 22 + int.from_bytes(tail[at + 20:at + 22], "little") != len(tail):
            at = tail.rfind(b"PK\5\6", 0, at)
        if at < 0:
            raise ValueError("not a ZIP file, or cut off")
        number, length, offset = struct.unpack("<HII", tail[at + 10:at + 20])
        if number == 0xFFFF or 0xFFFFFFFF in (length, offset):
            signature, _, where = struct.unpack("<4sIQ", self.read(start + at - 20, 16))
            if signature != b"PK\6\7":
                raise ValueError("the ZIP64 locator is missing")
            number, length, offset = struct.unpack("<QQQ", self.read(where + 32, 24))
        entries, at = self.read(offset, length), 0
        for _ in range(number):
            (signature, method, packed, size, n_name, n_extra, n_comment, header) = struct.unpack("<4s6xH8xIIHHH8xI", entries[at:at + 46])
            if signature != b"PK\1\2":
                raise ValueError("the ZIP directory is damaged")
            name = entries[at + 46:at + 46 + n_name].decode()
            extra = entries[at + 46 + n_name:at + 46 + n_name + n_extra]
            packed, header = _zip64(extra, size, packed, header)
            yield Member(name, method, header, packed)
            at += 46 + n_name + n_extra + n_comment

    def range(self, name: str, offset: int = 0, length: int | None = None) -> bytes:
        """Bytes of a stored member."""
        member = self.members[name]
        if member.method:
            raise ValueError(f"{name} is compressed; only stored members can be read in parts")
        n_name, n_extra = struct.unpack("<HH", self.read(member.header + 26, 4))
        length = member.size - offset if length is None else length
        return self.read(member.header + 30 + n_name + n_extra + offset, length)

    def records(self) -> Iterator[tuple[str, bytes]]:
        """Key and WARC record of each index line."""
        for line in self.range(INDEX).decode().splitlines():
            key, place = line.split(" ", 1)
            place = json.loads(place)
            yield key, gzip.decompress(self.range(RECORDS, place["offset"], place["length"]))


def _zip64(extra: bytes, size: int, packed: int, header: int) -> tuple[int, int]:
    """Packed size and header offset, from the ZIP64 field where the directory has no room for them."""
    at = 0
    while at + 4 <= len(extra):
        kind, length = struct.unpack("<HH", extra[at:at + 4])
        if kind == 1:
            values = iter(struct.unpack(f"<{length // 8}Q", extra[at + 4:at + 4 + length // 8 * 8]))
            if size == 0xFFFFFFFF:
                next(values)
            packed = next(values) if packed == 0xFFFFFFFF else packed
            header = next(values) if header == 0xFFFFFFFF else header
        at += 4 + length
    return packed, header


def parse_record(content: bytes) -> dict:
    """Type, page, reference, digest and length of the payload, and the payload (null for a revisit)."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    page = lambda name: int(x) if (x := fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")) else None
    return {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"),
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
            "payload": None if revisit else payload}


def write_archives(pages: DataFrame, path: str, least_bytes: int = 100, package_bytes: int = PACKAGE_BYTES) -> None:
    """Write every row (page_id, url, html) as a WARC record into packages under ``path``.

    Of the pages with equal payloads of at least ``least_bytes``, the one of
    the smallest id is a response and the others revisit it; rows with that
    same id are responses too. A null html is an empty payload, a null id or
    url is left out of the record, and a null id never is the smallest.
    """
    pages = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    long = F.octet_length("payload") >= least_bytes
    first = pages.filter(long).groupBy("digest").agg(F.min("page_id").alias("first_id")).withColumnRenamed("digest", "of")
    marked = pages.join(first, long & (pages["digest"] == first["of"]), "left").select(
        "page_id", "url", "payload", "digest", F.expr("if(page_id <=> first_id, null, first_id)").alias("refers_to"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for row in zip(*(batch[c] for c in ("page_id", "url", "payload", "digest", "refers_to"))):
                page_id, url, payload, digest, refers_to = (x.as_py() for x in row)
                waiting.append((f"urn:page:{page_id}", record(page_id, url, payload, digest, refers_to)))
                size += len(payload)
                if size >= package_bytes:
                    # The writer ends each value with a line feed, which is the ZIP file's comment.
                    yield pa.RecordBatch.from_arrays([pa.array([package(waiting)[:-1]], pa.binary())], ["content"])
                    waiting, size = [], 0
        if waiting:
            yield pa.RecordBatch.from_arrays([pa.array([package(waiting)[:-1]], pa.binary())], ["content"])

    (marked.mapInArrow(pack, "content binary").select(F.col("content").cast("string").alias("value"))
     .write.option("maxRecordsPerFile", 1).option("lineSep", "\n").option("compression", "none").text(path))


def read_archives(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """One row for each record in the packages under ``path``; with ``payloads`` their bytes too."""
    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string" + ", payload binary" * payloads

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                view = memoryview(content.as_buffer())
                file = Package(lambda at, n: bytes(view[at:at + n]), len(view))
                rows = [parse_record(r) for _, r in file.records()]
                names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest"] + ["payload"] * payloads
                kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], k) for n, k in zip(names, kinds)], names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(unpack, schema)
