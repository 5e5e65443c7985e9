"""WARC archives of web pages: write records, read them back, reassemble segments.

A page is stored as an HTTP response in chunked transfer framing.  A response
longer than a segment continues in further records that name the first one
and their number; the last also gives the total length.  Of pages with equal
payloads, one is stored and the others are revisit records that refer to it.

Reading parses each archive file by its records' lengths.  Only segments are
gathered, by the record that they continue: never more than one response.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.llm.binary_files import read_binary, write_binary

SEGMENT_BYTES = 32 << 10
CHUNK_BYTES = 8 << 10
RECORDS_PER_FILE = 5000
# Payloads shorter than this are stored again instead of revisited.
LEAST_REVISIT_BYTES = 0

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

PIECE_SCHEMA = ("origin string, segment int, total long, block binary, record_type string, page_id long, "
                "refers_to long, payload_bytes long, payload_digest string")
RECORD_SCHEMA = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"

_PAGE = re.compile(r"<urn:page:(-?\d+)?(?:#.*)?>")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """Chunked transfer framing: each chunk after its length in hexadecimal, then an empty one."""
    parts = [payload[i:i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in parts) + b"0\r\n\r\n"


def unchunked(framed: bytes) -> bytes:
    """The payload of a chunked body; a body that breaks off or goes on too long is an error."""
    parts, at = [], 0
    while True:
        end = framed.index(b"\r\n", at)
        size = int(framed[at:end].split(b";")[0], 16)
        at = end + 2 + size
        if framed[at:at + 2] != b"\r\n":
            raise ValueError(f"chunk of {size} bytes at {end + 2} isn't followed by a line end")
        if not size:
            return b"".join(parts)
        parts.append(framed[end + 2:at])
        at += 2


def warc_record(kind: str, record_id: str, block: bytes, **fields: object) -> bytes:
    """One record without the two line ends after it; ``fields`` are further WARC headers."""
    head = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Date": "1970-01-01T00:00:00Z",
            **{f"WARC-{name.replace('_', '-')}": value for name, value in fields.items() if value is not None},
            "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block


def page_records(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, mark: str,
                 segment_bytes: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """The records of one page; ``mark`` tells repeated rows of a page apart."""
    name = "" if page_id is None else page_id
    record_id = f"<urn:page:{name}#{mark}>"
    about = {"Target_URI": " ".join(url.split()) if url else None, "Payload_Digest": f"sha1:{payload_digest(payload)}"}
    if refers_to is not None:
        yield warc_record("revisit", record_id, b"", **about, Refers_To=f"<urn:page:{refers_to}>", Profile=REVISIT_PROFILE)
        return
    block = HTTP_HEAD + chunked(payload)
    if len(block) <= segment_bytes:
        yield warc_record("response", record_id, block, **about)
        return
    yield warc_record("response", record_id, block[:segment_bytes], **about, Segment_Number=1)
    for number, at in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        last = at + segment_bytes >= len(block)
        yield warc_record("continuation", f"<urn:page:{name}#{mark}-{number}>", block[at:at + segment_bytes],
                          Segment_Origin_ID=record_id, Segment_Number=number,
                          Segment_Total_Length=len(block) if last else None)


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record in an uncompressed or gzipped archive file."""
    stream = gzip.open(io.BytesIO(archive)) if archive[:2] == b"\x1f\x8b" else io.BytesIO(archive)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
        head = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            head[name.lower()] = value.strip()
        size = int(head["content-length"])
        block = stream.read(size)
        if len(block) != size or stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {head.get('warc-record-id')} doesn't have its length of {size}")
        yield head, block


def _page(uri: str | None) -> int | None:
    found = _PAGE.fullmatch(uri or "")
    return int(found[1]) if found and found[1] else None


def _body(block: bytes) -> tuple[int, str]:
    """Length and digest of a response's payload."""
    head, _, body = block.partition(b"\r\n\r\n")
    payload = unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body
    return len(payload), payload_digest(payload)


def _write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, row = TaskContext.get().partitionId(), 0
    for batch in batches:
        records: list[bytes] = []
        for page_id, url, html, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            row += 1
            records += page_records(page_id, url, html, first, f"{part}-{row}")
        yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])


def _pack(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], field.type)
                                       for i, field in enumerate(schema)], schema=schema)


_PIECES = pa.schema([("origin", pa.string()), ("segment", pa.int32()), ("total", pa.int64()), ("block", pa.binary()),
                     ("record_type", pa.string()), ("page_id", pa.int64()), ("refers_to", pa.int64()),
                     ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])


def _parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per record: whole responses with length and digest, segments with their blocks."""
    for batch in batches:
        for archive in batch.column(0):
            rows = []
            for head, block in parse_records(archive.as_py()):
                kind, own = head["warc-type"], head["warc-record-id"]
                number = head.get("warc-segment-number")
                total = head.get("warc-segment-total-length")
                size, digest = None, head.get("warc-payload-digest", "").removeprefix("sha1:") or None
                if kind == "response" and not number:
                    size, found = _body(block)
                    if digest and found != digest:
                        raise ValueError(f"record {own} doesn't have the digest that it states")
                    digest = found
                rows.append((head.get("warc-segment-origin-id", own), int(number) if number else None,
                             int(total) if total else None, block if number else None, kind, _page(own),
                             _page(head.get("warc-refers-to")), size, digest))
                if len(rows) == 500:
                    yield _pack(rows, _PIECES)
                    rows = []
            if rows:
                yield _pack(rows, _PIECES)


def _reassemble(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the segments of each response in order, after checking that none is missing."""
    for batch in batches:
        sizes, digests = [], []
        for origin, segments in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
            block = b"".join(s["block"] for s in segments)
            if [s["segment"] for s in segments] != list(range(1, len(segments) + 1)) or segments[-1]["total"] != len(block):
                raise ValueError(f"segments of {origin} are incomplete")
            size, digest = _body(block)
            sizes.append(size)
            digests.append(digest)
        yield pa.RecordBatch.from_arrays(
            [batch.column(1), pa.array(sizes, pa.int64()), pa.array(digests, pa.string()),
             pa.array(["response"] * len(sizes)), pa.nulls(len(sizes), pa.int64())],
            ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])


def write_archives(pages: DataFrame, path: str, least_revisit_bytes: int = LEAST_REVISIT_BYTES) -> None:
    """Write every row of ``pages`` (``page_id, url, html``) to gzipped WARC files under ``path``.

    The payload is the html in UTF-8, null as empty.  Of equal payloads of at
    least ``least_revisit_bytes``, the one with the largest id is stored.  Rows that
    repeat this id, and rows of a group without any id, are stored each.
    """
    own = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                       F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8").alias("html"))
    copied = (own.where(F.length("html") >= least_revisit_bytes).groupBy(F.sha1("html").alias("sha"))
              .agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("sha", "first"))
    placed = own.join(copied, (F.sha1("html") == F.col("sha")) & (F.length("html") >= least_revisit_bytes), "left")
    records = placed.select("page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")))
    write_binary(records.mapInArrow(_write, "record binary"), "record", path, "\r\n\r\n", RECORDS_PER_FILE, "gzip")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived page: id, length and digest of its payload, record type, and what a revisit refers to."""
    pieces = read_binary(spark, path).mapInArrow(_parse, PIECE_SCHEMA)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    segments = (pieces.where("segment is not null").groupBy("origin")
                .agg(F.first(F.when(F.col("segment") == 1, F.col("page_id")), ignorenulls=True).alias("page_id"),
                     F.sort_array(F.collect_list(F.struct("segment", "total", "block"))).alias("segments")))
    responses = (pieces.where("segment is null and record_type = 'response'").select(*columns)
                 .unionByName(segments.mapInArrow(_reassemble, RECORD_SCHEMA)))
    revisits = pieces.where("record_type = 'revisit'").drop("payload_bytes").select(
        "page_id", "payload_digest", "record_type", "refers_to")
    lengths = responses.select(F.col("payload_digest").alias("stored"), "payload_bytes").dropDuplicates(["stored"])
    return responses.unionByName(
        revisits.join(lengths, revisits["payload_digest"] == lengths["stored"], "left").select(*columns))
