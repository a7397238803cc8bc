"""Writing and reading web archives (WARC files) with segmented records.

Archives are text files to Spark: every record starts with its version, which
separates records when reading.  Files are read as streams, by any number of
tasks, wherever Spark can read.

A long record is cut into segments: the first keeps its type, and the others are
``continuation`` records that name it as their origin.  The reader groups them
by origin, orders them by number, checks the total length, and undoes the
chunked transfer framing of the HTTP message inside.
"""
from __future__ import annotations

import re
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_RECORD_END = "\r\n\r\n"
# Readers can miss a separator that starts like the text before it, so this one begins with a letter.
_NEXT_RECORD = "WARC/1."
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, segment_bytes: int = 1 << 20, chunk_bytes: int = 8192) -> None:
    """Write one response for each row of ``pages`` (key, uri, payload) into gzipped archives.

    ``payload`` is binary, null counts as empty.  ``key`` comes back when reading.
    No record holds more than ``segment_bytes`` of its message.  A ``WARC/1.`` in a key
    or uri is written with ``%2F``.
    """
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, uri, payload in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                block = _HTTP + _chunked(payload or b"", chunk_bytes)
                yield pa.RecordBatch.from_pydict({"record": pa.array(list(_segments(key, uri, block, segment_bytes)), pa.binary())})

    (pages.select(F.col("key").cast("string"), F.col("uri").cast("string"), F.col("payload").cast("binary"))
     .mapInArrow(records, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", _RECORD_END).option("compression", "gzip").text(folder))


def _chunked(payload: bytes, size: int) -> bytes:
    """HTTP chunks.  A payload that quotes the start of a record is cut there, so readers
    that look for record starts never find one inside a record."""
    parts = re.split(rb"(?<=WAR)(?=C/1\.)", payload)
    chunks = [part[i:i + size] for part in parts for i in range(0, len(part), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in chunks) + b"0\r\n\r\n"


def _segments(key: str | None, uri: str | None, block: bytes, size: int) -> Iterator[bytes]:
    origin = f"<urn:uuid:{uuid4()}>"
    count = -(-len(block) // size)
    for number in range(1, count + 1):
        part = block[(number - 1) * size:number * size]
        head = {"WARC-Type": "response" if number == 1 else "continuation",
                "WARC-Record-ID": origin if number == 1 else f"<urn:uuid:{uuid4()}>",
                "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": uri, "Record-Key": key,
                "Content-Type": "application/http; msgtype=response", "Content-Length": len(part)}
        if count > 1:
            head["WARC-Segment-Number"] = number
        if number > 1:
            head["WARC-Segment-Origin-ID"] = origin
        if number == count > 1:
            head["WARC-Segment-Total-Length"] = len(block)
        lines = [f"{name}: {re.sub(r'[\r\n]+', ' ', str(value)).replace(_NEXT_RECORD, 'WARC%2F1.')}" for name, value in head.items() if value is not None]
        yield "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + part


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of all archives in a folder, each put together from its segments.

    Returns (key, uri, record_type, payload, complete).  ``complete`` is false when
    bytes or segments are missing or the chunks are damaged; ``payload`` then holds
    what could be read.  Repeated segments count once, and continuations whose
    first segment is missing form a record of type ``continuation``.  A foreign
    record that quotes ``WARC/1.`` is read up to there and not complete.
    """
    lines = spark.read.option("lineSep", _NEXT_RECORD).text(folder).select(F.col("value").cast("binary").alias("record"))
    parts = lines.mapInArrow(_parse, "origin string, segment int, total long, key string, uri string, "
                             "record_type string, block binary, complete boolean")
    single = parts.filter("segment is null").drop("origin", "segment", "total")
    segments = parts.filter("segment is not null").groupBy("origin", "segment").agg(
        *(F.max(c).alias(c) for c in ("total", "key", "uri", "record_type", "block", "complete")))
    ordered = F.array_sort(F.collect_list(F.struct("segment", "block", "record_type", "key", "uri")))
    joined = segments.groupBy("origin").agg(
        ordered.alias("s"), F.max("total").alias("total"), F.min("complete").alias("complete"))
    size = F.aggregate("s", F.lit(0).cast("long"), lambda n, x: n + F.length(x["block"]))
    whole = (F.col("complete") & (F.element_at("s", -1)["segment"] == F.size("s"))
             & F.coalesce(size == F.col("total"), F.lit(False)))
    block = F.aggregate("s", F.lit(b""), lambda all_, x: F.concat(all_, x["block"]))
    joined = joined.select(*(F.col("s")[0][c].alias(c) for c in ("key", "uri", "record_type")), block.alias("block"),
                           whole.alias("complete"))
    return single.unionByName(joined).mapInArrow(
        _payloads, "key string, uri string, record_type string, payload binary, complete boolean")


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["origin", "segment", "total", "key", "uri", "record_type", "block", "complete"]
    types = [pa.string(), pa.int32(), pa.int64(), *[pa.string()] * 3, pa.binary(), pa.bool_()]
    for batch in batches:
        rows = []
        for record in batch.column(0).to_pylist():
            head, _, block = record.partition(b"\r\n\r\n")
            head = dict(re.findall(r"^([^:\r\n]+):[ \t]*(.*?)\r?$", head.decode("utf-8", "replace"), re.M))
            head = {name.lower(): value for name, value in head.items()}
            if "warc-type" not in head:  # the end of an archive, or no record at all
                continue
            length, segment, total = (int(head[n]) if head.get(n, "").isdigit() else None for n in
                                      ("content-length", "warc-segment-number", "warc-segment-total-length"))
            rows.append((head.get("warc-segment-origin-id", head.get("warc-record-id")), segment, total,
                         head.get("record-key"), head.get("warc-target-uri"), head["warc-type"],
                         block[:length], length is not None and len(block) >= length))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def _payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bodies = [_body(block) for block in batch.column("block").to_pylist()]
        complete = [a and b for a, (_, b) in zip(batch.column("complete").to_pylist(), bodies, strict=True)]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("key", "uri", "record_type")), pa.array([b for b, _ in bodies], pa.binary()),
             pa.array(complete)], ["key", "uri", "record_type", "payload", "complete"])


def _body(block: bytes) -> tuple[bytes, bool]:
    """The body of an HTTP message, and whether all of it is there; other blocks stay as they are."""
    if not block.startswith(b"HTTP/"):
        return block, True
    head, _, body = block.partition(b"\r\n\r\n")
    if not re.search(rb"(?im)^transfer-encoding:.*chunked", head):
        return body, True
    chunks, at = [], 0
    while size := re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n").match(body, at):
        length = int(size[1], 16)
        if not length:
            return b"".join(chunks), True
        chunks.append(body[size.end():size.end() + length])
        at = size.end() + length + 2
    return b"".join(chunks), False


def mark_revisits(records: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Say which records repeat the payload of another one.

    ``records`` has (page_id, payload_bytes, payload_digest).  Of those with one
    digest and at least ``least_bytes``, the smallest page_id is the ``response``
    and the others are a ``revisit`` that refers to it; rows that repeat the
    smallest id are responses too.
    """
    first = (records.filter(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
             .agg(F.min("page_id").alias("first_id")))
    again = (F.col("payload_bytes") >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    return records.join(first, "payload_digest", "left").select(
        "page_id", "payload_bytes", "payload_digest", F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.when(again, F.col("first_id")).alias("refers_to"))
