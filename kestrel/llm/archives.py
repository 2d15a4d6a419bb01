"""Write web pages as WARC archives and read archives back, damaged ones included.

Each record is written as its own gzip member, so a reader can start at any of them.  Pages with equal
payloads are stored once: the page with the smallest id is the response, the others are
revisit records that refer to it.  The reader verifies every record; after a failed check it
searches for the next valid member or version line, goes on from there and reports the bytes
in between as a quarantined gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass, field
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table
from kestrel.sources.workspace import new_work_dir

VERSION = b"WARC/1.1\r\n"
RECORD_PREFIX = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Archive files end after so many records, which bounds what one reading task holds.
RECORDS_PER_FILE = 256
_STEP_BYTES = 1 << 15
_GZIP = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")


def gzip_member(data: bytes, level: int = 6) -> bytes:
    packer = zlib.compressobj(level, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def warc_record(
    page_id: int | None, url: str | None, payload: bytes, date: str, refers_to: int | None = None
) -> bytes:
    """One WARC record with its HTTP headers; a revisit of ``refers_to`` leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{RECORD_PREFIX}{'' if page_id is None else page_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", re.sub(r"[\x00-\x20]", "", url or "") or "about:blank"),
        ("Content-Type", "application/http; msgtype=response"),
        ("WARC-Payload-Digest", f"sha1:{sha1_base32(payload)}"),
        ("WARC-Block-Digest", f"sha1:{sha1_base32(block)}"),
        ("Content-Length", str(len(block))),
    ]
    if refers_to is not None:
        fields[1:1] = [("WARC-Refers-To", f"<{RECORD_PREFIX}{refers_to}>"), ("WARC-Profile", SAME_PAYLOAD)]
    return VERSION + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, date: str | None = None, least_bytes: int = 0) -> None:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``) to ``path``.

    A null html is an empty payload.  Payloads smaller than ``least_bytes`` are always stored
    whole.  Rows that repeat the smallest ``page_id`` of their payload are responses too.
    An empty table gives a folder without archives.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    payloads = pages.where(F.octet_length(html) >= least_bytes).select("page_id", F.sha1(html).alias("digest"))
    # one small row per payload that occurs more than once; copies are combined before the shuffle
    repeated = payloads.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = payloads.join(repeated, "digest").where("page_id <> refers_to").select("page_id", "digest", "refers_to")
    records = (
        pages.select("page_id", "url", "html", F.sha1(html).alias("digest"))
        .join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to")
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to")))
            yield pa.RecordBatch.from_arrays([pa.array(
                [gzip_member(warc_record(i, url, (html or "").encode(), date, of)) for i, url, html, of in rows], pa.binary()
            )], names=["member"])

    # the text writer puts a separator after each row; an empty gzip member is one that any
    # reader of concatenated members skips
    (
        records.mapInArrow(pack, "member binary").select(F.col("member").cast("string"))
        .write.option("encoding", "ISO-8859-1").option("lineSep", gzip_member(b"").decode("latin-1"))
        .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)
    )


@dataclass
class Record:
    """A verified record, or a gap when ``problem`` is set; offsets count bytes of the file."""

    offset: int
    length: int
    problem: str | None = None
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes = b""
    payload_bytes: int = 0


def _parse(data: bytes, at: int = 0) -> tuple[Record, int]:
    """The record at ``at`` of plain bytes and the offset after it; ValueError if a check fails."""
    if not _VERSION_LINE.match(data, at):
        raise ValueError("no version line")
    head = data.find(b"\r\n\r\n", at)
    # a header may be of any length, but the next record's version line is not part of it
    if head < 0 or _VERSION_LINE.search(data, at + len(VERSION), head):
        raise ValueError("header without end")
    lines = data[at:head].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    size = headers.get("content-length", "")
    if not size.isdecimal():
        raise ValueError("no content length")
    start, end = head + 4, head + 4 + int(size)
    if data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("record is cut or longer than stated")
    block = data[start:end]
    stated = headers.get("warc-block-digest", "")
    if stated.startswith("sha1:") and stated[5:] != sha1_base32(block):
        raise ValueError("block digest differs")
    record = Record(at, end + 4 - at, headers=headers, payload=block, payload_bytes=len(block))
    if headers.get("content-type", "").startswith("application/http"):
        http, _, record.payload = block.partition(b"\r\n\r\n")
        length = re.search(rb"(?im)^content-length:\s*(\d+)", http)
        record.payload_bytes = int(length[1]) if headers.get("warc-type") == "revisit" and length else len(record.payload)
    stated = headers.get("warc-payload-digest", "")
    if headers.get("warc-type") == "response" and stated.startswith("sha1:") and stated[5:] != sha1_base32(record.payload):
        raise ValueError("payload digest differs")
    return record, end + 4


def _member(data: bytes, at: int) -> tuple[bytes, int | None, str | None]:
    """The content of the gzip member at ``at``, the offset after it, and what is wrong with it.

    The file is unpacked in small steps, so reading costs the member and not the rest of the
    file.  A damaged member gives what comes before the damage, and no offset.
    """
    reader, parts = zlib.decompressobj(31), []
    for start in range(at, len(data), _STEP_BYTES):
        before = reader.copy()
        try:
            parts.append(reader.decompress(data[start : start + _STEP_BYTES]))
        except zlib.error as e:
            with suppress(zlib.error):
                for i in range(start, start + _STEP_BYTES, 64):
                    parts.append(before.decompress(data[i : i + 64]))
            return b"".join(parts), None, f"gzip: {e}"
        if reader.eof:
            return b"".join(parts), min(len(data), start + _STEP_BYTES) - len(reader.unused_data), None
    return b"".join(parts), None, "gzip member is cut"


def _read_at(data: bytes, at: int) -> tuple[list[Record], int | None, str | None]:
    """All records that start at ``at``, the offset after them, and what is wrong there."""
    if not data.startswith(_GZIP, at):
        try:
            record, after = _parse(data, at)
        except ValueError as e:
            return [], None, str(e)
        return [record], after, None
    content, after, problem = _member(data, at)
    found = list(salvage(content))
    problem = problem or next((r.problem for r in found if r.problem), None)
    records = [r for r in found if not r.problem]
    for r in records:
        r.offset, r.length = at, (after or len(data)) - at
    return records, after, problem


def salvage(data: bytes) -> Iterator[Record]:
    """Every valid record of an archive file, and a gap for each damaged stretch between them.

    Plain and gzipped archives, also mixed, are read in one pass, whether a gzip member holds
    one record or many; its records all have the member's offset and length.  A gap covers all
    bytes from the first failed check to the next place where a whole record can be read.  What
    could be read of a damaged member comes before the gap that covers it.
    """
    at, gap, problem = 0, None, None
    marks = dict.fromkeys((_GZIP, b"WARC/1."), -1)
    while at < len(data):
        found, after, wrong = _read_at(data, at)
        if found and gap is not None:
            yield Record(gap, at - gap, problem)
            gap = None
        yield from found
        if wrong and gap is None:
            gap, problem = at, wrong
        elif not wrong and not found and gap is not None:  # an empty member is sound
            yield Record(gap, at - gap, problem)
            gap = None
        if after is None:
            for mark, place in marks.items():
                if place <= at:
                    next_place = data.find(mark, at + 1)
                    marks[mark] = next_place if next_place >= 0 else len(data)
            after = min(marks.values())
        at = after
    if gap is not None:
        yield Record(gap, len(data) - gap, problem)


def _page(headers: dict[str, str], name: str) -> int | None:
    value = headers.get(name, "").strip("<>").removeprefix(RECORD_PREFIX)
    return int(value) if re.fullmatch(r"-?\d+", value) else None


RECORD_SCHEMA = (
    "file string, offset bigint, length bigint, problem string, page_id bigint, url string, record_type string, "
    "payload_bytes bigint, payload_digest string, refers_to bigint"
)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records and gaps of all archives in ``path``: ``problem`` is null for records.

    ``payload`` (binary; left out with ``payloads=False``) is empty for revisits, whose size
    and digest are those of the page they refer to.  A gap has only ``file, offset, length``
    and the first failed check as ``problem``.
    """
    schema = RECORD_SCHEMA + (", payload binary" if payloads else "")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows = []
                for r in salvage(content.as_py()):
                    h = r.headers
                    digest = h.get("warc-payload-digest", "").removeprefix("sha1:") or None
                    row = [name, r.offset, r.length, r.problem, _page(h, "warc-record-id"), h.get("warc-target-uri"),
                           h.get("warc-type"), None if r.problem else r.payload_bytes, digest, _page(h, "warc-refers-to")]
                    rows.append([*row, r.payload] if payloads else row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), _ARROW)] if rows else [pa.array([], t) for t in _ARROW[: 10 + payloads]],
                    names=[f.split()[0] for f in schema.split(", ")],
                )

    files = spark.read.format("binaryFile").schema("path string, modificationTime timestamp, length bigint, content binary").load(path)
    return files.select("path", "content").mapInArrow(read, schema)


_TEXT, _LONG = pa.string(), pa.int64()
_ARROW = [_TEXT, _LONG, _LONG, _TEXT, _LONG, _TEXT, _TEXT, _LONG, _TEXT, _LONG, pa.binary()]


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list the records found when the archives are read back."""
    path = new_work_dir(spark, "warc")
    write_archives(read_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path, payloads=False).where("problem IS NULL").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file", "offset", "length"
    )
