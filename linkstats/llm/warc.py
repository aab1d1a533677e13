"""Web archives: writing pages as WARC files and putting segmented records together again.

A long payload is split over several records: the first names its number 1, the continuations name
the first record as their origin and their own number, and the last also the total length. The records
of one payload may lie in different files; reading groups them by origin, orders them by number, checks
the total length and takes the chunked transfer framing off.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.llm.tables import stored

#: Bytes of a record's content; a longer payload continues in further records.
SEGMENT_BYTES = 64 << 10
CHUNK_BYTES = 16 << 10
#: Payloads below this size are never stored as a reference to an equal one.
LEAST_SHARED = 100
RECORDS_PER_FILE = 500
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
RECORD = "record_id string, origin string, segment int, total_length long, type string, uri string, refers_to string, payload_digest string, content binary, truncated boolean"


def chunked(payload: bytes) -> bytes:
    """The payload in chunked transfer framing, cut between characters of UTF-8."""
    out, at = [], 0
    while at < len(payload):
        to = _cut(payload, at, CHUNK_BYTES)
        out.append(b"%x\r\n%b\r\n" % (to - at, payload[at:to]))
        at = to
    return b"".join(out) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """What stands in chunked framing; None where the framing is broken."""
    out, at = [], 0
    while True:
        line = body.find(b"\r\n", at)
        try:
            size = int(body[at:line].split(b";")[0], 16) if line >= 0 else -1
        except ValueError:
            size = -1
        if size < 0 or line + 2 + size > len(body):
            return None
        if size == 0:
            return b"".join(out)
        out.append(body[line + 2 : line + 2 + size])
        at = line + 2 + size + 2


def _cut(data: bytes, at: int, most: int) -> int:
    to = min(at + most, len(data))
    while to < len(data) and data[to] & 0xC0 == 0x80:
        to -= 1
    return to


def _record(fields: list[tuple[str, str]], content: bytes) -> str:
    head = "".join(f"{name}: {value}\r\n" for name, value in [*fields, ("Content-Length", str(len(content)))])
    return f"WARC/1.1\r\n{head}\r\n" + content.decode("utf-8")


def _write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ident = f"<urn:page:{row['record']}>"
            uri = "".join(c for c in row["url"] or "" if c > " ") or "urn:none"
            fields = [("WARC-Target-URI", uri), ("WARC-Date", "1970-01-01T00:00:00Z"), ("WARC-Payload-Digest", f"sha256:{row['payload_digest']}")]
            if row["refers_to"] is not None:
                own = [("WARC-Type", "revisit"), ("WARC-Record-ID", ident), ("WARC-Refers-To", f"<urn:page:{row['refers_to']}>"), ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
                records = [_record([*own, *fields, ("Content-Type", "application/http; msgtype=response")], HTTP)]
            else:
                body, parts, at = HTTP + chunked((row["html"] or "").encode()), [], 0
                while at < len(body):
                    to = _cut(body, at, SEGMENT_BYTES)
                    parts.append(body[at:to])
                    at = to
                records = []
                for number, part in enumerate(parts, 1):
                    own = [("WARC-Type", "response" if number == 1 else "continuation"), ("WARC-Record-ID", ident if number == 1 else f"<urn:page:{row['record']}:{number}>")]
                    if len(parts) > 1:
                        own.append(("WARC-Segment-Number", str(number)))
                    if number > 1:
                        own.append(("WARC-Segment-Origin-ID", ident))
                        if number == len(parts):
                            own.append(("WARC-Segment-Total-Length", str(len(body))))
                    records.append(_record([*own, *fields, ("Content-Type", "application/http; msgtype=response")], part))
            yield pa.RecordBatch.from_pydict({"value": records})


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``pages`` (``record, url, html, payload_digest, refers_to``) as WARC files below ``path``.

    A page with ``refers_to`` becomes a revisit of that record; every other one is stored in full.
    Spark commits the gzipped files, ``RECORDS_PER_FILE`` records to each.
    """
    records = pages.mapInArrow(_write, "value string")
    records.write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", RECORDS_PER_FILE).option("compression", "gzip").text(path)


def _parse(batches: Iterator[pa.RecordBatch], split: bool) -> Iterator[pa.RecordBatch]:
    """The records of whole files: the segments of split payloads, or all other records."""
    names = [c.split()[0] for c in RECORD.split(", ")]
    schema = pa.schema([(n, {"segment": pa.int32(), "total_length": pa.int64(), "content": pa.binary(), "truncated": pa.bool_()}.get(n, pa.string())) for n in names])
    for batch in batches:
        for data in batch.column("content").to_pylist():
            data = gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data
            at, rows, size = 0, [], 0
            while (at := data.find(b"WARC/", at)) >= 0:
                end = data.find(b"\r\n\r\n", at)
                if end < 0:
                    break
                lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
                head = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
                length = int(head["content-length"]) if head.get("content-length", "").isdigit() else 0
                at = end + 4 + length
                if ("warc-segment-number" in head) != split:
                    continue
                content = data[end + 4 : at]
                ident, total = head.get("warc-record-id"), head.get("warc-segment-total-length", "")
                rows.append(
                    {
                        "record_id": ident,
                        "origin": head.get("warc-segment-origin-id", ident),
                        "segment": int(head.get("warc-segment-number", "1")),
                        "total_length": int(total) if total.isdigit() else None,
                        "type": head.get("warc-type"),
                        "uri": head.get("warc-target-uri"),
                        "refers_to": head.get("warc-refers-to"),
                        "payload_digest": head.get("warc-payload-digest"),
                        "content": content,
                        "truncated": len(content) < length,
                    }
                )
                size += length
                if size > 4 << 20:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


_WHOLE = pa.schema([("record_id", pa.string()), ("type", pa.string()), ("uri", pa.string()), ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload", pa.binary()), ("complete", pa.bool_())])


def _joined(row: dict, segments: list[dict]) -> dict:
    """A record from its segments in order; without a payload where they don't add up."""
    body = segments[0]["content"] if len(segments) == 1 else b"".join(s["content"] for s in segments)
    total = next((s["total_length"] for s in segments if s["total_length"] is not None), None)
    whole = [s["segment"] for s in segments] == list(range(1, len(segments) + 1)) and not any(s["truncated"] for s in segments)
    whole = whole and (total == len(body) if len(segments) > 1 or total is not None else True)
    head, found, rest = body.partition(b"\r\n\r\n")
    payload = rest if found else body
    if whole and row["type"] == "response" and b"transfer-encoding: chunked" in head.lower():
        payload = unchunked(rest)
    return {c: row[c] for c in _WHOLE.names[:5]} | {"payload": payload if whole else None, "complete": whole and payload is not None}


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            yield pa.RecordBatch.from_pylist([_joined(row, row["segments"])], _WHOLE)


def _single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _parse(batches, split=False):
        yield pa.RecordBatch.from_pylist([_joined(row, [row]) for row in batch.to_pylist()], _WHOLE)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of WARC files, plain or gzipped, with split payloads put together.

    ``record_id, type, uri, refers_to, payload_digest, payload, complete``. A record that lacks a segment,
    has another length than it says or breaks its framing has a null payload and isn't ``complete``.
    A file is read by one task as a whole, so files should stay well below an executor's memory.
    The files are read twice: records in one piece are finished where they are read, and only the
    segments of split payloads are shuffled.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "[!_.]*").load(path).select("content")
    records = files.mapInArrow(partial(_parse, split=True), RECORD)
    segment = F.struct("segment", "content", "total_length", "truncated")
    lead = F.col("segment") == 1
    first = {c: F.max(F.when(lead, F.col(c))).alias(c) for c in ("type", "uri", "refers_to", "payload_digest")}
    whole = records.groupBy(F.col("origin").alias("record_id")).agg(*first.values(), F.array_sort(F.collect_list(segment)).alias("segments"))
    schema = "record_id string, type string, uri string, refers_to string, payload_digest string, payload binary, complete boolean"
    return files.mapInArrow(_single, schema).union(whole.mapInArrow(_join, schema))


def archive_pages(pages: DataFrame, path: str) -> DataFrame:
    """Archive ``pages`` (``page_id, url, html``) below ``path`` and report what the archives hold.

    One row per row of ``pages``: ``page_id``, ``payload_bytes`` and ``payload_digest`` (SHA-256) of the
    full payload, ``record_type`` and ``refers_to``. Of equal payloads of at least 100 bytes that of the
    smallest ``page_id`` is stored and the others refer to it. A null html is an empty payload; a row
    without an id, and each row repeated under the smallest one, is stored in full.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    rows = rows.withColumn("payload_digest", F.sha2("html", 256))
    shared = (F.octet_length("html") >= LEAST_SHARED) & F.col("page_id").isNotNull()
    least = rows.where(shared).groupBy("payload_digest").agg(F.min("page_id").alias("least"))
    rows = rows.join(least, "payload_digest", "left")
    name = F.concat(F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit("/"), F.monotonically_increasing_id())
    write_archives(rows.select("url", "html", "payload_digest", name.alias("record"), F.when(shared & (F.col("page_id") != F.col("least")), F.col("least")).alias("refers_to")), path)

    page = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)", 1).try_cast("long")
    again = F.col("type") == "revisit"
    digest = F.when(again, F.substring_index("payload_digest", ":", -1)).otherwise(F.sha2("payload", 256))
    size = F.when(~again, F.octet_length("payload").cast("long"))
    found = read_archives(pages.sparkSession, path).where("type in ('response', 'revisit')").select(
        page("record_id").alias("page_id"), size.alias("payload_bytes"), digest.alias("payload_digest"), F.col("type").alias("record_type"), page("refers_to").alias("refers_to")
    )
    found = stored(found, "archived_pages")
    kept = found.where("record_type = 'response'").withColumn("refers_to", F.lit(None).cast("long"))
    sizes = kept.where(F.col("payload_bytes") >= LEAST_SHARED).select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest").distinct()
    again = found.where("record_type = 'revisit'").drop("payload_bytes").join(sizes, ["refers_to", "payload_digest"], "left")
    return kept.unionByName(again)
