"""Web pages as WARC archives: a writer that stores equal payloads once, and a
reader that salvages what it can from damaged files."""

from __future__ import annotations

import base64
import hashlib
import re
import urllib.parse
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillticker.llm.storage import settled, text_of

# An empty gzip member.  Like every member of less than 16 MB it ends with a zero byte.
EMPTY_MEMBER = bytes.fromhex("1f8b08000000000000ff03000000000000000000")
RECORDS_PER_FILE = 5_000
MEMBER = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
PACKED_BYTES = 16 << 10  # given to the unpacker at a time, as it copies what is left after a member
RECORDS = ("file string, position long, end long, problem string, record_id string, record_type string, "
           "target_uri string, payload_digest string, payload_bytes long, refers_to string, payload binary")


def _record(page: int, url: str | None, html: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    uri = urllib.parse.quote(url or f"urn:page:{page}", safe="%/:=&?~#+!$,;'@()*[]")
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + html
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page}>", f"WARC-Target-URI: {uri}", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"WARC-Block-Digest: sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}"]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:page:{refers_to}>"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, date: str = "2026-01-01T00:00:00Z") -> None:
    """Writes a record for each row of ``pages`` (page_id, url, html) to
    gzipped WARC files in ``path``, each record a member of its own.

    Of pages whose payloads are equal and have at least ``least_bytes``
    bytes, the one with the smallest page_id is a response; the others are
    revisit records that refer to it and have no payload.  A null html is an
    empty payload, a null url becomes ``urn:page:<page_id>``.  Rows that repeat
    a page_id each give a record.
    """
    def records(batches):
        for batch in batches:
            made = []
            for page, url, html, first in zip(*(batch.column(c).to_pylist()
                                                for c in ("page_id", "url", "html", "first_page"))):
                digest = base64.b32encode(hashlib.sha1(html).digest()).decode()
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                member = packer.compress(_record(page, url, html, digest, first, date)) + packer.flush()
                made.append((member if member[-1] == 0 else member + EMPTY_MEMBER)[:-1])
            yield pa.record_batch({"member": pa.array(made, pa.binary())})

    rows = pages.select(F.col("page_id").cast("long"), "url", text_of("html").cast("binary").alias("html")) \
        .withColumn("digest", F.sha1("html"))
    firsts = settled(rows.select("page_id", "digest", F.length("html").alias("size"))
                     .where(F.col("size") >= least_bytes)
                     .groupBy("digest").agg(F.min("page_id").alias("first_page"), F.count("*").alias("copies"))
                     .where("copies > 1").drop("copies"))
    later = F.when(F.col("page_id") > F.col("first_page"), F.col("first_page"))
    # Spark's text writer puts the last byte, always zero, after each member, so
    # archives land on any file system with its protection against failed tasks.
    (rows.join(firsts, "digest", "left").select("page_id", "url", "html", later.alias("first_page"))
     .mapInArrow(records, "member binary").select(F.col("member").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _parse(data: bytes, at: int) -> tuple[dict, int] | None:
    """The record that begins ``at`` and where it ends, if it is whole and its
    block digest holds."""
    head = data.find(b"\r\n\r\n", at)
    if not data.startswith(VERSION, at) or head < 0:
        return None
    fields = {k.strip().lower(): v.strip() for k, _, v in
              (line.partition(":") for line in data[at:head].decode("utf-8", "replace").split("\r\n")[1:])}
    size = fields.get("content-length", "")
    if not size.isdecimal() or data[head + 4 + int(size):head + 8 + int(size)] != b"\r\n\r\n":
        return None
    block = data[head + 4:head + 4 + int(size)]
    digest = fields.get("warc-block-digest", "").removeprefix("sha1:")
    if digest and digest != base64.b32encode(hashlib.sha1(block).digest()).decode():
        return None
    return fields | {"block": block}, head + 8 + int(size)


def _unpacked(data: bytes, at: int) -> tuple[bytes, int] | None:
    """What the gzip member that begins ``at`` holds and where it ends, if it is whole."""
    unpacker, parts, view = zlib.decompressobj(31), [], memoryview(data)
    try:
        while not unpacker.eof and at < len(data):
            parts.append(unpacker.decompress(view[at:at + PACKED_BYTES]))
            at = min(len(data), at + PACKED_BYTES)
    except zlib.error:
        return None
    return (b"".join(parts), at - len(unpacker.unused_data)) if unpacker.eof else None


def salvage(data: bytes, gzipped: bool = True):
    """Yields (start, end, fields) for each record of an archive, gzipped or
    plain, and (start, end, None) for each span of bytes that holds no whole
    record.

    After a failed check the search goes on at the next gzip member or
    version line that begins a valid record.  What a gzip member holds, records
    and spans without one, has the start and end of the member.  Without
    ``gzipped`` only plain records are looked for.
    """
    at = lost = 0
    marks = re.compile((re.escape(MEMBER) + b"|" if gzipped else b"") + re.escape(VERSION))
    while at < len(data):
        found, end = [], at
        if gzipped and data.startswith(MEMBER, at):
            if member := _unpacked(data, at):
                plain, after = member
                found = [fields for _, _, fields in salvage(plain, gzipped=False)]
                if any(found) or not plain:
                    end = after
        elif parsed := _parse(data, at):
            found, end = [parsed[0]], parsed[1]
        if end > at:
            if lost < at:
                yield lost, at, None
            for fields in found:
                yield at, end, fields
            at = lost = end
        else:
            following = marks.search(data, at + 1)
            at = following.start() if following else len(data)
    if lost < len(data):
        yield lost, len(data), None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in ``path``, and a row with ``problem`` set
    for each span of bytes from ``position`` to ``end`` that was skipped.

    A revisit has the digest and the size of the payload it refers to, and no
    payload of its own.  Spark reads each archive as one row, so a file has to
    be smaller than 2 GB; larger ones stop the job with an error.
    """
    def read(batches):
        names = [f.split()[0] for f in RECORDS.split(", ")]
        types = [{"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[f.split()[1]]
                 for f in RECORDS.split(", ")]

        def batch_of(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            for file, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows, size = [], 0
                for start, end, fields in salvage(content.as_py()):
                    if fields is None:
                        rows.append((file, start, end, "no whole record", *[None] * 7))
                        continue
                    http, _, payload = fields["block"].partition(b"\r\n\r\n")
                    length = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", http)
                    kind = fields.get("warc-type")
                    rows.append((file, start, end, None, fields.get("warc-record-id"), kind,
                                 fields.get("warc-target-uri"),
                                 fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                                 int(length[1]) if length else len(payload), fields.get("warc-refers-to"),
                                 None if kind == "revisit" else payload))
                    size += len(payload)
                    if size > 8 << 20:
                        yield batch_of(rows)
                        rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
            .select("path", "content").mapInArrow(read, RECORDS))
