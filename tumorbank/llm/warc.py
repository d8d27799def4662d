"""WARC archives: writing pages as segmented, chunked records, and reading archives back whole.

A response longer than ``SEGMENT_BYTES`` is written as a first record and continuation records. The reader groups the
continuations by the record they began with, orders them by segment number, checks the total length and takes the
chunked transfer framing off. Pages with equal payloads are stored once; the others are revisit records.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumorbank.session import scratch_path
from tumorbank.sources.tables import read_table

SEGMENT_BYTES = 32 * 1024
CHUNK_BYTES = 8 * 1024
BREAK = b"\r\n"
SEPARATOR = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_PARSED = "record_id string, record_type string, uri string, origin string, segment int, total long, refers_to string, digest string, block binary"


def _cut(data: bytes, size: int) -> Iterator[bytes]:
    """Pieces of about ``size`` bytes that end between two characters of UTF-8."""
    at = 0
    while at < len(data):
        end = min(at + size, len(data))
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end += 1
        yield data[at:end]
        at = end


def _record(fields: dict[str, str], block: bytes) -> str:
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n" + block.decode()


def page_records(page_id: int, url: str | None, payload: bytes, digest: str, response_id: int) -> Iterator[str]:
    """The WARC records of one page. A page whose payload another one holds becomes a revisit of that one."""
    origin = f"<urn:page:{page_id}>"
    target = "".join(c if "!" <= c <= "~" else "".join(f"%{b:02X}" for b in c.encode()) for c in url or "about:blank")
    fields = {"WARC-Type": "response", "WARC-Record-ID": origin, "WARC-Target-URI": target, "WARC-Date": "1970-01-01T00:00:00Z",
              "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http;msgtype=response"}
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if response_id != page_id:
        fields |= {"WARC-Type": "revisit", "WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{response_id}>"}
        yield _record(fields, head + b"Content-Length: %d\r\n\r\n" % len(payload))
        return
    chunks = b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in _cut(payload, CHUNK_BYTES))
    block = head + b"Transfer-Encoding: chunked\r\n\r\n" + chunks + b"0\r\n\r\n"
    segments = list(_cut(block, SEGMENT_BYTES))
    if len(segments) == 1:
        yield _record(fields, block)
        return
    yield _record(fields | {"WARC-Segment-Number": "1"}, segments[0])
    for i, part in enumerate(segments[1:], 2):
        own = {"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:page:{page_id}:segment:{i}>", "WARC-Target-URI": target,
               "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Segment-Origin-ID": origin, "WARC-Segment-Number": str(i)}
        yield _record(own | ({"WARC-Segment-Total-Length": str(len(block))} if i == len(segments) else {}), part)


def write_warc(pages: DataFrame, path: str) -> None:
    """Write ``page_id``, ``url`` and ``html`` as gzipped WARC files below ``path``, one per task.

    A null page has an empty payload, a null address becomes ``about:blank``. Of pages with equal payloads the one
    with the largest id holds it. Rows without an id can't be named and are left out; repeated rows are written
    repeatedly.
    """
    pages = pages.where(F.col("page_id").isNotNull()).select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    pages = pages.withColumn("_digest", F.sha1(F.col("html").cast("binary")))
    holders = pages.groupBy(F.col("_digest").alias("_same")).agg(F.max("page_id").alias("_holder"), F.count(F.lit(1)).alias("_pages"))
    holders = holders.where(F.col("_pages") > 1).drop("_pages")
    rows = pages.join(holders, F.col("_digest") == F.col("_same"), "left").drop("_same")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                record for page_id, url, html, digest, holder in zip(*(c.to_pylist() for c in batch.columns))
                for record in page_records(page_id, url, html.encode(), base64.b32encode(bytes.fromhex(digest)).decode(), page_id if holder is None else holder)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["value"])

    rows.mapInArrow(records, "value string").write.option("lineSep", SEPARATOR).option("compression", "gzip").text(path)


class RecordStream:
    """Cuts the bytes of one archive into records by their stated lengths."""

    def __init__(self) -> None:
        self.parts: list[bytes] = []
        self.held, self.wanted = 0, 0
        self.fields: dict[str, str] | None = None

    def feed(self, data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
        self.parts.append(data)
        self.held += len(data)
        while self.held >= self.wanted:
            data = b"".join(self.parts)
            if self.fields is None:
                data = data.lstrip(BREAK)
                head, found, data = data.partition(BREAK * 2)
                if not found:
                    self._keep(head, len(head) + 1)
                    return
                lines = head.decode("utf-8", "replace").split("\r\n")
                self.fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
                self._keep(data, int(self.fields.get("content-length", 0)))
            else:
                yield self.fields, data[: self.wanted]
                self.fields = None
                self._keep(data[self.wanted :], 1)

    def _keep(self, data: bytes, wanted: int) -> None:
        self.parts, self.held, self.wanted = [data], len(data), wanted


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the gzipped archives below ``path``.

    An archive is read as a stream by one task, as gzip can't be split; no more than one record is held at a time. A
    record cut off at the end of its file is left out.
    """
    lines = spark.read.option("lineSep", SEPARATOR).text(path).select(F.col("value").cast("binary"), F.col("_metadata.file_path"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream, current = RecordStream(), None
        for batch in batches:
            rows = []
            for value, file in zip(*(c.to_pylist() for c in batch.columns)):
                if file != current:
                    stream, current = RecordStream(), file
                for f, block in stream.feed(value + BREAK * 2):
                    rows.append((f.get("warc-record-id"), f.get("warc-type"), f.get("warc-target-uri"), f.get("warc-segment-origin-id", f.get("warc-record-id")),
                                 int(f.get("warc-segment-number", 0)), int(f.get("warc-segment-total-length", 0)), f.get("warc-refers-to"),
                                 f.get("warc-payload-digest", "").rpartition(":")[2], block))
            names = [x.split()[0] for x in _PARSED.split(", ")]
            kinds = [pa.string(), pa.string(), pa.string(), pa.string(), pa.int32(), pa.int64(), pa.string(), pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * len(kinds), kinds)], names)

    return lines.mapInArrow(parse, _PARSED)


def http_payload(block: bytes) -> tuple[int, bytes]:
    """Stated length and payload of an HTTP response, without its chunked framing."""
    head, _, body = block.partition(BREAK * 2)
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(b":") for x in head.split(BREAK)[1:])}
    if fields.get(b"transfer-encoding", b"").lower() == b"chunked":
        parts, at = [], 0
        while True:
            end = body.index(BREAK, at)
            size = int(body[at:end].partition(b";")[0], 16)
            if not size:
                break
            parts.append(body[end + 2 : end + 2 + size])
            at = end + 4 + size
        body = b"".join(parts)
    return int(fields.get(b"content-length", len(body))), body


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The responses and revisits of the archives below ``path``, whole.

    Columns: ``record_id``, ``record_type``, ``uri``, ``refers_to``, ``stated_digest``, ``payload_bytes``,
    ``payload_digest`` (base32 SHA-1 of what was read; of a revisit, the one stated) and ``payload``. Only segmented
    records are shuffled. One whose segments are missing or don't add up to the stated length raises an error.
    """
    records = read_records(spark, path).where(F.col("record_type").isin("response", "revisit", "continuation"))
    segmented = records.where(F.col("segment") > 0)
    pieces = F.array_sort(F.collect_list(F.struct("segment", "total", "block")))
    first = F.max(F.when(F.col("segment") == 1, F.struct("record_id", "record_type", "uri", "refers_to", "digest")))
    joined = segmented.dropDuplicates(["origin", "segment"]).groupBy("origin").agg(first.alias("f"), pieces.alias("pieces"))
    whole = records.where(F.col("segment") == 0).select("record_id", "record_type", "uri", "refers_to", "digest", F.array(F.struct("segment", "total", "block")).alias("pieces"))
    whole = whole.unionByName(joined.select("f.*", "pieces"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, payloads = [], [], []
            for record, kind, digest, pieces in zip(*(batch.column(i).to_pylist() for i in (0, 1, 4, 5))):
                block = b"".join(p["block"] for p in pieces)
                if pieces[-1]["segment"] and (pieces[-1]["total"] != len(block) or pieces[-1]["segment"] != len(pieces)):
                    raise ValueError(f"{record}: {len(pieces)} segments of {len(block)} bytes; {pieces[-1]['total']} bytes are stated")
                size, payload = http_payload(block)
                sizes.append(size)
                digests.append(digest if kind == "revisit" else base64.b32encode(hashlib.sha1(payload).digest()).decode())
                payloads.append(payload)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sizes, pa.int64()), pa.array(digests, pa.string()), pa.array(payloads, pa.binary())],
                ["record_id", "record_type", "uri", "refers_to", "stated_digest", "payload_bytes", "payload_digest", "payload"])

    return whole.mapInArrow(
        decode, "record_id string, record_type string, uri string, refers_to string, stated_digest string, payload_bytes long, payload_digest string, payload binary")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and say what each record holds."""
    path = scratch_path(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), path)
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).cast("long")
    return read_warc(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.when(F.col("record_type") == "revisit", page("refers_to")).alias("refers_to"), "uri")
