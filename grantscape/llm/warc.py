"""Web pages as WARC archives, and a reader that saves what damaged archives still hold.

Archives hold one gzip member per record.  Of equal payloads one record keeps the bytes and
the others are ``revisit`` records that refer to it.  The reader checks every member and
record: compression, header, length and digests.  Where a check fails, it searches for the
next gzip member or version line that passes all of them, goes on from there, and reports
the bytes between as a gap, so every byte of a file belongs to a record or to a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from grantscape.llm.binary_files import read_binary_files, write_binary_files
from grantscape.llm.texts import slices
from grantscape.storage import materialize, new_run_dir

#: A new file starts when the records of the last have this many compressed bytes.
FILE_BYTES = 16 << 20
#: A payload with more than a thousandth of all copies is joined by broadcast: there are at most a thousand such.
HOT_SHARE = 1000
#: Longer record headers count as damage.
HEADER_BYTES = 1 << 20
#: What every record's header must hold beside its length.
REQUIRED = {"warc-type", "warc-record-id", "warc-date"}

_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_EMPTY_MEMBER = bytes.fromhex("1f8b08000000000000ff03000000000000000000")
_START = re.compile(rb"\x1f\x8b\x08[\x00-\x1f]|WARC/1\.[01]\r?\n")
_UNPRINTED = re.compile(r"[\x00-\x20\x7f]")


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(kind: str, record_id: str, date: str, url: str | None, payload: bytes, refers_to: str | None = None) -> bytes:
    """One record as a gzip member: a page's HTTP response, or a ``revisit`` of an equal one without its bytes."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head + payload if refers_to is None else head
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
              "WARC-Target-URI": url and _UNPRINTED.sub(lambda c: f"%{ord(c[0]):02X}", url), "WARC-Payload-Digest": _digest(payload),
              "WARC-Refers-To": refers_to and f"<{refers_to}>", "WARC-Profile": refers_to and _REVISIT, "WARC-Block-Digest": _digest(block),
              "Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress(b"".join((b"WARC/1.1\r\n", header.encode(), b"\r\n", block, b"\r\n\r\n"))) + packer.flush()


def write_warc(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 0) -> None:
    """Archive every row's html under ``path``.

    Of payloads that are equal and have at least ``least_bytes`` bytes, the row with the
    greatest id is the response (all rows that repeat this id, if any) and the others
    revisit it.  Null html is empty, null urls are left out, and white space and control characters
    in urls are percent-encoded.  An empty table gives an empty folder.
    """
    rows = pages.select(F.col(page_id).alias("id"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    copies = rows.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(F.max("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = materialize(copies, new_run_dir(pages.sparkSession, "warc_copies"))
    limit = (copies.agg(F.sum("n")).first()[0] or 0) / HOT_SHARE
    hot, rest = copies.where(F.col("n") > limit), copies.where(F.col("n") <= limit)
    rows = rows.join(F.broadcast(hot.select("digest", F.col("first").alias("hot"))), "digest", "left")
    # Rows settled by then need no partner: their own ids spread them over all tasks.
    key = F.when(F.col("hot").isNull(), F.col("digest")).otherwise(F.concat(F.lit("-"), F.col("id").cast("string")))
    rows = rows.withColumn("key", key).join(rest.select(F.col("digest").alias("key"), "first"), "key", "left")
    refers_to = F.coalesce("hot", "first")
    name = lambda x: F.concat(F.lit("urn:page:"), F.coalesce(F.url_encode(x.cast("string")), F.lit("")))
    rows = rows.select(name(F.col("id")).alias("id"), "url", "html", F.when(refers_to.isNotNull() & ~refers_to.eqNullSafe(F.col("id")), name(refers_to)).alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, size = [], 0
        for part in (x for batch in batches for x in slices(batch, "html")):
            for name, place, text, first in zip(*(part.column(c).to_pylist() for c in ("id", "url", "html", "refers_to"))):
                members.append(record("revisit" if first else "response", name, date, place, text.encode(), first))
                size += len(members[-1])
                if size >= FILE_BYTES:
                    yield pa.RecordBatch.from_pydict({"file": pa.array([b"".join(members)], pa.binary())})
                    members, size = [], 0
        if members:
            yield pa.RecordBatch.from_pydict({"file": pa.array([b"".join(members)], pa.binary())})

    write_binary_files(rows.mapInArrow(files, "file binary"), path, _EMPTY_MEMBER)


class Found(NamedTuple):
    """A record, or a gap if ``problem`` says what was wrong there; offset and length are those in the file."""

    offset: int
    length: int
    problem: str | None = None
    fields: dict[str, str] = {}
    block: bytes = b""

    def http(self) -> tuple[int | None, bytes]:
        """The payload's full length by the HTTP header, and the bytes that the record holds of it."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return len(self.block), self.block
        head, _, payload = self.block.partition(b"\r\n\r\n")
        length = re.search(rb"\r\ncontent-length:\s*(\d+)", head, re.I)
        return int(length[1]) if length else len(payload), payload


def _member(data: memoryview, at: int) -> tuple[bytes, int] | str:
    """The content and end of the gzip member at ``at``, or what is wrong with it."""
    unpacker, parts, end, step = zlib.decompressobj(31), [], at, 1 << 14
    try:
        while not unpacker.eof:
            if end >= len(data):
                return "gzip member is cut off"
            parts.append(unpacker.decompress(data[end:end + step]))
            end, step = min(end + step, len(data)), min(2 * step, 1 << 22)
    except zlib.error:
        return "gzip member is damaged"
    return b"".join(parts), end - len(unpacker.unused_data)


def _plain(data: bytes | memoryview, at: int) -> Found:
    """The record whose version line starts at ``at``; a gap if any check fails."""
    head = bytes(data[at:at + 4096])
    if b"\r\n\r\n" not in head:
        head = bytes(data[at:at + HEADER_BYTES])
    head, blank, _ = head.partition(b"\r\n\r\n")
    if not blank:
        return Found(at, 0, "header does not end")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        return Found(at, 0, "no length")
    start = at + len(head) + 4
    end = start + int(fields["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        return Found(at, 0, "length does not fit")
    found = Found(at, end + 4 - at, None, fields, bytes(data[start:end]))
    if not REQUIRED.issubset(fields):
        return Found(at, found.length, "a required field is missing")
    payload = None if fields["warc-type"] == "revisit" else found.http()[1]
    for name, content in (("warc-block-digest", found.block), ("warc-payload-digest", payload)):
        if content is not None and fields.get(name, "").startswith("sha1:") and fields[name] != _digest(content):
            return Found(at, found.length, f"{name} differs")
    return found


def salvage(data: bytes) -> Iterator[Found]:
    """All records of an archive, compressed or not, and the gaps between them."""
    data = memoryview(data).cast("B")
    at, gap = 0, None
    while at < len(data):
        inside: list[Found] = []
        if data[at:at + 3] == b"\x1f\x8b\x08":
            member = _member(data, at)
            if isinstance(member, str):
                problem, end = member, None
            else:  # usually one record; where there are more, each is checked by itself
                inside, end = [x._replace(offset=at, length=member[1] - at) for x in salvage(member[0])], member[1]
                problem = inside[0].problem if inside and all(x.problem for x in inside) else None
        elif _START.match(data, at):
            found = _plain(data, at)
            inside, problem, end = [found], found.problem, at + found.length if found.length else None
        elif data[at:at + 2] == b"\r\n":
            problem, end = None, at + 2
        else:
            problem, end = "no record starts here", None
        if problem is None:
            if gap:
                yield Found(gap[0], at - gap[0], gap[1])
            yield from inside
            at, gap = end, None
            continue
        gap = gap or (at, problem)
        if end is not None and (end == len(data) or _START.match(data, end)):
            at = end  # the damage lies within the record: the next one starts where it should
        else:
            at = (following := _START.search(data, at + 1)) and following.start() or len(data)
    if gap:
        yield Found(gap[0], len(data) - gap[0], gap[1])


_COLUMNS = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("problem", pa.string()), ("record_type", pa.string()), ("record_id", pa.string()), ("url", pa.string()),
                      ("date", pa.string()), ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def scan_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """A row per record and per gap of the archives under ``path``, with ``file``, ``offset`` and ``length``.

    Gaps say what was wrong in ``problem``, which is null for records, and have no other
    values.  ``payload_bytes`` counts the full payload, also where a revisit holds none of
    it.  A file is read by one task, up to Spark's limit of 2 GB.  Without ``payloads``, ``payload`` is null.
    """
    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        flush = lambda: pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), _COLUMNS.types)], schema=_COLUMNS)
        for batch in batches:
            for file, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                for x in salvage(content.as_buffer()):
                    get, bare = x.fields.get, lambda name: x.fields[name].strip("<>") if name in x.fields else None
                    n, payload = (None, None) if x.problem else x.http()
                    rows.append((file, x.offset, x.length, x.problem, get("warc-type"), bare("warc-record-id"), bare("warc-target-uri"), get("warc-date"), bare("warc-refers-to"),
                                 get("warc-payload-digest", "").removeprefix("sha1:") or None, n, payload if payloads else None))
                    size += len(payload or b"") if payloads else 0
                    if len(rows) == 1024 or size > 1 << 22:
                        yield flush()
                        rows, size = [], 0
        if rows:
            yield flush()

    kinds = {pa.string(): "string", pa.int64(): "long", pa.binary(): "binary"}
    return read_binary_files(spark, path).select("path", "content").mapInArrow(scanned, ", ".join(f"{x.name} {kinds[x.type]}" for x in _COLUMNS))
