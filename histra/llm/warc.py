"""Writing web payloads as WARC archives and reading archives back.

Records longer than a segment are split: the first segment keeps the
record's type, ``continuation`` records name its identifier, their number
and, on the last, the total length. Reading groups segments by origin,
orders them by number, verifies that none is missing and that the lengths
add up, and then undoes the chunked transfer framing of the HTTP body.

Archives are written and read through Spark's own file sources, so any store
that Spark reaches will do, and an interrupted task leaves no half archive.
Limits on the segment and on the records of an archive bound its size.
Foreign archives, gzipped or not, can be read too, if each fits a task.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Longest block of a record, records of an archive, and longest chunk of an HTTP body.
SEGMENT_BYTES = 16 * 1024
ARCHIVE_RECORDS = 4096
CHUNK_BYTES = 4096
#: Shorter payloads are always stored, never replaced by a revisit record.
LEAST_REVISIT_BYTES = 1000

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
END = b"\r\n\r\n"
#: Record identifier of a key and the digest of its payload.
ID = "<urn:record:{}:{}>"


class BrokenRecord(ValueError):
    """An archive does not hold what its headers announce."""


def chunked(payload: bytes) -> bytes:
    """Chunked transfer framing of ``payload``."""
    parts = [payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def http_payload(block: bytes) -> bytes:
    """Body of an HTTP response, without transfer framing."""
    head, found, body = block.partition(END)
    if not found:
        raise BrokenRecord("an HTTP response without end of headers")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    out, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].partition(b";")[0], 16)
        except ValueError:
            raise BrokenRecord(f"no chunk length at byte {at} of the body") from None
        if size == 0:
            return b"".join(out)
        at = end + 2
        out.append(body[at : at + size])
        if body[at + size : at + size + 2] != b"\r\n":
            raise BrokenRecord(f"the chunk at byte {at} of the body has another length")
        at += size + 2


def records(key: int, uri: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> Iterator[bytes]:
    """The WARC records of one payload, without their closing line breaks."""
    block = b"" if refers_to is not None else HTTP_HEAD + chunked(payload)
    pieces = [block[i : i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)] or [b""]
    for n, piece in enumerate(pieces, 1):
        head = {"WARC-Type": "continuation" if n > 1 else "response" if refers_to is None else "revisit"}
        head |= {"WARC-Record-ID": ID.format(key, digest if n == 1 else f"{digest}/{n}"), "WARC-Date": date}
        if uri is not None:
            head["WARC-Target-URI"] = "".join(uri.split())
        if n == 1:
            head |= {"WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http;msgtype=response"}
        if refers_to is not None:
            head |= {"WARC-Refers-To": ID.format(refers_to, digest), "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
        if len(pieces) > 1:
            head["WARC-Segment-Number"] = str(n)
        if n > 1:
            head["WARC-Segment-Origin-ID"] = ID.format(key, digest)
            if n == len(pieces):
                head["WARC-Segment-Total-Length"] = str(len(block))
        head["Content-Length"] = str(len(piece))
        yield b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + piece


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write ``pages`` (key long, uri string, payload binary) to ``folder``.

    Of equal payloads of at least ``LEAST_REVISIT_BYTES`` bytes the one with
    the largest key is stored, the others as revisit records that refer to
    it. A null payload is empty. Rows that repeat a key and its payload are
    one record written several times.
    """
    spark = pages.sparkSession
    pages = pages.select("key", "uri", F.coalesce("payload", F.lit(b"")).alias("payload"))
    hashed = pages.withColumn("digest", F.sha1("payload"))
    # repeated payloads only; as a table with known size, so that a short list is broadcast and the pages stay where they are
    (
        hashed.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.max("key").alias("stored"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("digest", "stored")
        .write.parquet(f"{folder}/repeated")
    )
    repeated = spark.read.parquet(f"{folder}/repeated")
    marked = hashed.join(repeated, "digest", "left").withColumn("refers_to", F.expr("if(stored <> key, stored, null)"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256).to_pylist()
                made = [r for x in rows for r in records(x["key"], x["uri"], x["payload"], x["digest"], x["refers_to"], date)]
                yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["value"])

    text = marked.select("key", "uri", "payload", "digest", "refers_to").mapInArrow(lines, "value binary").select(F.col("value").cast("string"))
    text.write.option("lineSep", END.decode()).option("compression", "gzip").option("maxRecordsPerFile", ARCHIVE_RECORDS).text(f"{folder}/archives")


def parse(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers in lower case, block) of every record of an archive."""
    stream = io.BytesIO(archive)
    if archive[:2] == b"\x1f\x8b":
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 16)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise BrokenRecord(f"a record starts with {line[:40]!r}")
        head = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            head[name.strip().lower()] = value.strip()
        block = stream.read(size := int(head["content-length"]))
        if len(block) != size:
            raise BrokenRecord(f"{head.get('warc-record-id')} ends after {len(block)} of {size} bytes")
        yield head, block


_PART = "id string, type string, uri string, digest string, refers_to string, number int, total long, block binary"


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every response and revisit record under ``folder``: id, type, uri,
    digest (of the header), refers_to and payload (null for revisits).
    Segments are put together again; a missing one raises ``BrokenRecord``."""
    files = spark.read.format("binaryFile").load(f"{folder}/archives").select("content")

    def parts(batches: Iterator[pa.RecordBatch], segmented: bool) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in _PART.split(", ")]
        types = [pa.string()] * 5 + [pa.int32(), pa.int64(), pa.binary()]
        for batch in batches:
            for archive in batch.column(0):
                rows = []
                for head, block in parse(archive.as_py()):
                    kind, number = head["warc-type"], head.get("warc-segment-number")
                    if (number is not None) != segmented or kind not in ("response", "revisit", "continuation"):
                        continue
                    if not segmented:
                        block = http_payload(block) if kind == "response" else None
                    total = head.get("warc-segment-total-length")
                    key = head["warc-segment-origin-id"] if kind == "continuation" else head["warc-record-id"]
                    rows.append((key, kind, head.get("warc-target-uri"), head.get("warc-payload-digest"), head.get("warc-refers-to"), int(number or 1), total and int(total), block))
                    if len(rows) == 256:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = []
            for row in batch.select(["id", "total", "pieces"]).to_pylist():
                block = b"".join(p["block"] for p in row["pieces"])
                if [p["number"] for p in row["pieces"]] != list(range(1, len(row["pieces"]) + 1)) or len(block) != row["total"]:
                    raise BrokenRecord(f"segments of {row['id']} are missing or cut: {len(block)} of {row['total']} bytes")
                payloads.append(http_payload(block))
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(5)), pa.array(payloads, pa.binary())], ["id", "type", "uri", "digest", "refers_to", "payload"])

    whole = files.mapInArrow(lambda x: parts(x, False), _PART).select("id", "type", "uri", "digest", "refers_to", F.col("block").alias("payload"))
    first = lambda c: F.max(F.when(F.col("number") == 1, F.col(c))).alias(c)
    segments = (
        files.mapInArrow(lambda x: parts(x, True), _PART)
        .groupBy("id")
        .agg(*map(first, ("type", "uri", "digest", "refers_to")), F.max("total").alias("total"), F.sort_array(F.collect_set(F.struct("number", "block"))).alias("pieces"))
    )
    return whole.unionAll(segments.mapInArrow(join_up, whole.schema))


def stored_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to archives in ``folder``, read
    them back, and tell for each page how it is stored: page_id,
    payload_bytes, payload_digest, record_type and refers_to. Null html is an
    empty payload; rows repeated in full are one page."""
    write_archives(pages.select(F.col("page_id").alias("key"), F.col("url").alias("uri"), F.encode("html", "UTF-8").alias("payload")), folder)
    number = lambda c: F.regexp_extract(c, r"<urn:record:(-?\d+):", 1).try_cast("long")
    read = read_archives(pages.sparkSession, folder).select(
        number("id").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), F.substring_index("digest", ":", -1)).alias("payload_digest"),
        F.col("type").alias("record_type"),
        F.when(F.col("refers_to").isNotNull(), number("refers_to")).alias("refers_to"),
    )
    read = read.distinct().checkpoint()
    origin = read.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), "payload_digest", F.col("payload_bytes").alias("bytes"))
    revisits = read.where("record_type = 'revisit'").drop("payload_bytes").join(origin, ["refers_to", "payload_digest"])
    return read.where("record_type = 'response'").unionByName(revisits.withColumnRenamed("bytes", "payload_bytes"))
